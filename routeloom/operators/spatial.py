"""Distance joins implemented as equi-joins on grid cells.

Cells are cubes in earth-centred (ECEF) coordinates, avoiding a discontinuity at the antimeridian and
distortion at the poles. A chord is never longer than its arc, so no pair within the radius is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.functions.columns import ColumnOrName, to_column
from routeloom.functions.geo import EARTH_RADIUS_M, point, point_distance

CELL_KEYS = ["cell_x", "cell_y", "cell_z"]


def to_ecef(point_col: ColumnOrName) -> list[Column]:
    """Convert a point to earth-centred (ECEF) x, y and z coordinates in metres."""
    lon, lat = (F.radians(to_column(point_col)[axis]) for axis in ("lon", "lat"))
    xy_radius = F.cos(lat) * EARTH_RADIUS_M
    return [xy_radius * F.cos(lon), xy_radius * F.sin(lon), F.sin(lat) * EARTH_RADIUS_M]


def centroid(point_col: ColumnOrName, weight: ColumnOrName | None = None) -> Column:
    """Aggregate nearby points into their centroid, rounded to seven decimals. Handles the antimeridian."""
    x, y, z = (
        F.sum(coord if weight is None else coord * to_column(weight))
        for coord in to_ecef(point_col)
    )
    return point(
        F.round(F.degrees(F.atan2(y, x)), 7),
        F.round(F.degrees(F.atan2(z, F.hypot(x, y))), 7),
    )


def with_grid_cell(
    df: DataFrame, point_col: ColumnOrName, cell_size_m: float
) -> DataFrame:
    """Add the keys of the grid cell containing each row's point."""
    return df.withColumns(
        {
            name: F.floor(coord / cell_size_m)
            for name, coord in zip(CELL_KEYS, to_ecef(point_col))
        }
    )


def explode_cells_in_radius(
    df: DataFrame, point_col: ColumnOrName, radius_m: float, cell_size_m: float
) -> DataFrame:
    """Replicate each row to every grid cell that may be within ``radius_m`` of its point."""
    df = df.withColumns(dict(zip(CELL_KEYS, to_ecef(point_col))))
    for name in CELL_KEYS:
        low, high = (
            F.floor((F.col(name) + offset) / cell_size_m)
            for offset in (-radius_m, radius_m)
        )
        df = df.withColumn(name, F.explode(F.sequence(low, high)))
    return df


def join_within(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_point_col: str,
    right_point_col: str,
    radius_m: float,
    radii_per_cell: float = 3,
    join: Callable[..., DataFrame] = DataFrame.join,
) -> DataFrame:
    """Join rows on ``keys`` where their points are at most ``radius_m`` apart, adding ``distance_m``.

    Each pair appears once. ``left`` is replicated about five times, so it should be the smaller side.
    Larger cells reduce replication, which helps when the join keys are already selective.
    """
    cell_size_m = radii_per_cell * radius_m
    replicated_left = explode_cells_in_radius(
        left, left_point_col, radius_m, cell_size_m
    )
    return (
        join(
            replicated_left,
            with_grid_cell(right, right_point_col, cell_size_m),
            [*keys, *CELL_KEYS],
        )
        .withColumn("distance_m", point_distance(left_point_col, right_point_col))
        .filter(F.col("distance_m") <= radius_m)
        .drop(*CELL_KEYS)
    )
