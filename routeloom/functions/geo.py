"""Geometry in WGS-84 degrees. A point is ``struct<lon, lat>`` and a line is an array of points."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from routeloom.functions.columns import ColumnOrName, to_column

EARTH_RADIUS_M = 6_371_008.8
MERCATOR_RADIUS_M = 6_378_137.0
METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)

_WKT_COORDINATES = "%.7f %.7f"


def point(lon: ColumnOrName = "lon", lat: ColumnOrName = "lat") -> Column:
    """Build a point struct from longitude and latitude."""
    return F.struct(to_column(lon).alias("lon"), to_column(lat).alias("lat"))


def is_valid_point(lon: ColumnOrName = "lon", lat: ColumnOrName = "lat") -> Column:
    """Return true for in-range coordinates other than (0, 0), which devices send for "unknown"."""
    lon, lat = to_column(lon), to_column(lat)
    in_range = (
        lon.isNotNull()
        & lat.isNotNull()
        & lon.between(-180, 180)
        & lat.between(-90, 90)
    )
    return in_range & ((lon != 0) | (lat != 0))


def to_web_mercator(lon: ColumnOrName, lat: ColumnOrName) -> tuple[Column, Column]:
    """Project a position to EPSG:3857 x and y, in metres."""
    x = F.radians(lon) * MERCATOR_RADIUS_M
    y = F.log(F.tan(F.radians(lat) / 2 + math.pi / 4)) * MERCATOR_RADIUS_M
    return x, y


def point_distance(a: ColumnOrName, b: ColumnOrName, compat: bool = False) -> Column:
    """Return the haversine distance between two points, in metres.

    ``compat`` uses the legacy metric: Euclidean distance in Web Mercator with the axes swapped,
    or 0 where an absolute longitude of 90 degrees or more makes that undefined.
    """
    a, b = to_column(a), to_column(b)
    if compat:
        ax, ay = to_web_mercator(a["lat"], a["lon"])
        bx, by = to_web_mercator(b["lat"], b["lon"])
        is_undefined = (F.abs(a["lon"]) >= 90) | (F.abs(b["lon"]) >= 90)
        return F.when(is_undefined, 0.0).otherwise(F.hypot(bx - ax, by - ay))
    hav_dlat = F.pow(F.sin(F.radians(b["lat"] - a["lat"]) / 2), 2)
    hav_dlon = F.pow(F.sin(F.radians(b["lon"] - a["lon"]) / 2), 2)
    half_chord = F.sqrt(
        hav_dlat + F.cos(F.radians(a["lat"])) * F.cos(F.radians(b["lat"])) * hav_dlon
    )
    # For antipodal points, floating-point error can push the half chord just above 1.
    return F.nanvl(F.asin(half_chord), F.lit(math.pi / 2)) * (2 * EARTH_RADIUS_M)


def distance_to_segment(
    origin: ColumnOrName, start: ColumnOrName, end: ColumnOrName
) -> Column:
    """Return the point-to-segment distance in metres, in a planar projection centred on ``origin``."""
    origin = to_column(origin)
    start = to_column(start)
    end = to_column(end)
    lon_scale = F.cos(F.radians(origin["lat"]))
    x = (start["lon"] - origin["lon"]) * lon_scale
    y = start["lat"] - origin["lat"]
    dx = (end["lon"] - start["lon"]) * lon_scale
    dy = end["lat"] - start["lat"]
    fraction = F.try_divide(-(x * dx + y * dy), dx * dx + dy * dy)
    clamped_fraction = F.least(F.greatest(fraction, F.lit(0.0)), F.lit(1.0))
    return (
        F.hypot(x + clamped_fraction * dx, y + clamped_fraction * dy)
        * METRES_PER_DEGREE
    )


def kmh_to_ms(speed_kmh: ColumnOrName) -> Column:
    """Convert km/h to m/s, as the 32-bit float that realtime feeds use."""
    return (to_column(speed_kmh) * 1000 / 3600).cast("float")


def line_num_vertices(line: ColumnOrName) -> Column:
    """Return the number of vertices."""
    return F.array_size(line)


def line_vertex(line: ColumnOrName, index: int) -> Column:
    """Return the vertex at a 1-based index (from the end if negative), or null if out of bounds."""
    return F.try_element_at(line, F.lit(index))


def line_endpoints(line: ColumnOrName) -> tuple[Column, Column]:
    """Return the first and last vertices."""
    return line_vertex(line, 1), line_vertex(line, -1)


def line_reverse(line: ColumnOrName) -> Column:
    """Reverse the vertex order."""
    return F.reverse(line)


def line_segments(line: ColumnOrName) -> Column:
    """Return the ``(start, end)`` pairs of consecutive vertices."""
    num_segments = F.greatest(line_num_vertices(line) - 1, F.lit(0))
    return F.arrays_zip(
        F.slice(line, 1, num_segments).alias("start"),
        F.slice(line, 2, num_segments).alias("end"),
    )


def line_length(line: ColumnOrName) -> Column:
    """Sum the haversine distances between consecutive vertices, in metres."""
    return F.aggregate(
        line_segments(line),
        F.lit(0.0),
        lambda total, segment: total + point_distance(segment["start"], segment["end"]),
    )


def line_merge(parts: ColumnOrName) -> Column:
    """Concatenate lines, deduplicating shared endpoints. Return null if they are not contiguous."""
    parts = to_column(parts)
    is_contiguous = F.transform(
        parts,
        lambda part, i: (i == 0)
        | (line_vertex(part, 1) == line_vertex(F.get(parts, i - 1), -1)),
    )
    trimmed = F.transform(
        parts,
        lambda part, i: F.when(i == 0, part).otherwise(
            F.slice(part, 2, line_num_vertices(part))
        ),
    )
    return F.when(F.array_min(is_contiguous), F.flatten(trimmed))


def point_wkt(vertex: ColumnOrName) -> Column:
    """Format a point as WKT ``POINT(lon lat)`` with seven decimal places."""
    vertex = to_column(vertex)
    wkt = F.format_string(f"POINT({_WKT_COORDINATES})", vertex["lon"], vertex["lat"])
    return F.when(vertex.isNotNull(), wkt)


def line_wkt(line: ColumnOrName) -> Column:
    """Format a line as WKT ``LINESTRING(lon lat, ...)`` with seven decimal places."""
    coords = F.transform(
        line, lambda v: F.format_string(_WKT_COORDINATES, v["lon"], v["lat"])
    )
    return F.concat(F.lit("LINESTRING("), F.array_join(coords, ", "), F.lit(")"))
