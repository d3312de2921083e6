"""Train prediction models on the archive and infer stops, paths and shapes from vehicle tracks.

Models are trained on data before ``holdout_from``; the remaining rows are scored and returned. Each
model is saved under ``models/``, and its holdout error and the baseline error under ``reports/``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routeloom.functions.geo import is_valid_point, point
from routeloom.functions.times import to_epoch
from routeloom.jobs import job
from routeloom.operators import countdowns, forecasts, matching, shape_tracing
from routeloom.operators.edits import TRIP_KEY
from routeloom.operators.forecasts import (
    ARRIVAL_CORRECTION_MODEL,
    RUNNING_TIME_MODEL,
    DurationFactorModel,
)
from routeloom.operators.map_matching import MatchLimits, match_tracks
from routeloom.operators.routes import find_route_breaks
from routeloom.operators.service import select_complete_trips
from routeloom.operators.shapes import (
    SHAPE_KEYS,
    Shapes,
    orient_ways,
    get_route_ways,
    shapes_from_ways,
)
from routeloom.operators.stop_discovery import detect_stop_locations
from routeloom.operators.street_map import build_way_lines
from routeloom.plans.operations import read_archived_fixes, schedule_adherence
from routeloom.plans.realtime import read_distinct_positions
from routeloom.plans.service import read_trip_details
from routeloom.sinks.tables import write_table
from routeloom.sources.tables import read_table, read_tables
from routeloom.workspace import resolve_output_folder, run_concurrently, stage

HOLDOUT_FROM = "2024-04-04T00:00:00Z"

_TRIP_RUN_KEYS = ["feed_id", "service", "trip_id", "due_at"]


@job
def learn_arrival_correction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    holdout_from: str = HOLDOUT_FROM,
) -> DataFrame:
    """Train a model to correct optimistic bias in the source's arrival estimates before they are published."""
    errors = countdowns.compute_estimate_errors(
        read_table(spark, data_dir, "estimates")
    )
    labeled = errors.select(
        "record_id", "feed_id", "line", "observed_at", "eta1_sec", "actual_sec"
    )
    training, holdout = _split_by_time(
        stage(forecasts.with_arrival_features(labeled)), "observed_at", holdout_from
    )
    out_dir = resolve_output_folder(spark, out_dir)
    scored = _fit_and_score_duration_model(
        ARRIVAL_CORRECTION_MODEL, training, holdout, out_dir, "arrival_correction"
    )
    return scored.select(
        "record_id", "feed_id", "eta1_sec", "actual_sec", "predicted_sec"
    )


@job
def learn_running_times(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    holdout_from: str = HOLDOUT_FROM,
) -> DataFrame:
    """Train a model of actual running times between timing points, for revising travel-time templates."""
    legs = stage(forecasts.build_observed_legs(schedule_adherence(spark, data_dir)))
    training, holdout = _split_by_time(legs, "due_at", holdout_from)
    out_dir = resolve_output_folder(spark, out_dir)
    scored = _fit_and_score_duration_model(
        RUNNING_TIME_MODEL, training, holdout, out_dir, "running_times"
    )
    return scored.select(
        *_TRIP_RUN_KEYS,
        "from_stop_id",
        "to_stop_id",
        "scheduled_sec",
        "actual_sec",
        "predicted_sec",
    )


@job
def learn_late_trips(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    holdout_from: str = HOLDOUT_FROM,
) -> DataFrame:
    """Predict at a trip's first observed timing point whether it will be late at its last."""
    out_dir = resolve_output_folder(spark, out_dir)
    passages = stage(schedule_adherence(spark, data_dir))
    training_legs = forecasts.build_observed_legs(
        _split_by_time(passages, "due_at", holdout_from)[0]
    )
    running_times = write_table(
        RUNNING_TIME_MODEL.fit(training_legs),
        f"{out_dir}/models/late_trips/running_times",
    )
    runs = forecasts.summarize_observed_runs(
        passages, read_table(spark, data_dir, "duty_schedule")
    )
    training, holdout = _split_by_time(
        stage(RUNNING_TIME_MODEL.predict(running_times, runs)), "due_at", holdout_from
    )

    label = F.col("is_late").cast("double")
    late_rate = training.agg(F.avg(label)).first()[0]
    if late_rate is None:
        scored = holdout.withColumn("late_probability", F.lit(0.5))
    else:
        model = forecasts.fit_lateness(training)
        model.write().overwrite().save(f"{out_dir}/models/late_trips/classifier")
        scored = forecasts.predict_lateness(model, holdout)
    errors = [
        F.pow(prediction - label, 2)
        for prediction in (F.col("late_probability"), F.lit(late_rate))
    ]
    _write_error_metrics(
        scored, "mean_squared_error", *errors, f"{out_dir}/reports/late_trips"
    )
    return scored.select(
        *_TRIP_RUN_KEYS, "first_delay_sec", "is_late", "late_probability"
    )


@job
def discover_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer stop locations from stationary vehicles to help identify missing or misplaced stops."""
    return detect_stop_locations(read_archived_fixes(spark, data_dir))


@job
def map_match_tracks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: MatchLimits = MatchLimits(),
) -> DataFrame:
    """Map-match each vehicle's noisy GPS fixes to the most likely connected sequence of ways.

    Fixes that cannot be matched within ``limits`` and breaks between tracks are each reported with a reason.
    """
    way_lines = build_way_lines(read_table(spark, data_dir, "map_elements"))
    matched = match_tracks(read_archived_fixes(spark, data_dir), way_lines, limits)
    _write_reports(
        spark,
        out_dir,
        unmatched_fixes=lambda: matched.unmatched,
        track_breaks=lambda: matched.breaks,
    )
    return matched.ways


@job
def learn_shapes_from_tracks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Infer shapes from tracks alone and label each one's map relation ``missing``, ``broken`` or ``sound``.

    Inferred shapes can serve as a fallback for missing or broken relations. Reports list the excluded
    shapes and fixes, and how closely the ``sound`` shapes match their map geometry.
    """
    schedule, elements, relations = read_tables(
        spark, data_dir, "duty_schedule", "map_elements", "route_relations"
    )

    def infer_shapes() -> tuple[DataFrame, DataFrame]:
        positions = read_distinct_positions(spark, data_dir, "lat", "lon").filter(
            is_valid_point()
        )
        trip_shapes = select_complete_trips(
            read_trip_details(spark, data_dir), "shape_id"
        )
        run_id = F.xxhash64(
            "vehicle_id",
            "trip_id",
            F.unix_seconds("observed_at") - F.col("elapsed_sec"),
        ).alias("run")
        fixes = matching.match_current_trip(positions, schedule).join(
            trip_shapes, TRIP_KEY
        )
        fixes = stage(
            fixes.select(
                "record_id", *SHAPE_KEYS, point().alias("point"), "elapsed_sec", run_id
            )
        )
        return fixes, stage(shape_tracing.trace_shapes(fixes))

    def build_map_shapes() -> tuple[Shapes, DataFrame]:
        ways = stage(get_route_ways(elements, relations))
        map_shapes = shapes_from_ways(
            ways, relations, read_table(spark, data_dir, "edit_rules")
        )
        return map_shapes, stage(
            shape_tracing.map_status(
                map_shapes.catalog, find_route_breaks(orient_ways(ways))
            )
        )

    (fixes, inferred), (map_shapes, status) = run_concurrently(
        spark, infer_shapes, build_map_shapes
    )
    result = stage(
        inferred.join(status, SHAPE_KEYS, "left").fillna("missing", "map_status")
    )
    fix_counts = fixes.groupBy(*SHAPE_KEYS).agg(F.count("*").alias("fix_count"))
    comparable = result.filter(F.col("map_status") == "sound")
    map_points = stage(
        Shapes(
            map_shapes.relation_points,
            map_shapes.catalog.join(comparable, SHAPE_KEYS, "left_semi"),
        ).points()
    )
    _write_reports(
        spark,
        out_dir,
        undrawn_shapes=lambda: fix_counts.join(
            inferred, SHAPE_KEYS, "left_anti"
        ).withColumn("reason", F.lit("single_place")),
        fixes_left_out=lambda: shape_tracing.fixes_left_out(fixes, inferred),
        shape_agreement=lambda: shape_tracing.compare_shapes(
            comparable, map_points
        ).join(fix_counts, SHAPE_KEYS),
    )
    return result


def _write_reports(
    spark: SparkSession, out_dir: str | None, **reports: Callable[[], DataFrame]
) -> None:
    reports_dir = f"{resolve_output_folder(spark, out_dir)}/reports"

    def write_report(name: str) -> None:
        write_table(reports[name](), f"{reports_dir}/{name}")

    run_concurrently(spark, *(partial(write_report, name) for name in reports))


def _split_by_time(
    df: DataFrame, time_col: str, holdout_from: str
) -> tuple[DataFrame, DataFrame]:
    parse_error = F.raise_error(
        f"{holdout_from!r} is no instant such as {HOLDOUT_FROM}"
    )
    is_training = F.unix_seconds(time_col) < F.coalesce(
        to_epoch(F.lit(holdout_from)), parse_error
    )
    return df.filter(is_training), df.filter(~is_training)


def _fit_and_score_duration_model(
    estimator: DurationFactorModel,
    training: DataFrame,
    holdout: DataFrame,
    out_dir: str,
    name: str,
) -> DataFrame:
    model = write_table(estimator.fit(training), f"{out_dir}/models/{name}")
    scored = stage(estimator.predict(model, holdout))
    errors = [
        F.abs(F.col(pred_col) - F.col("actual_sec"))
        for pred_col in ("predicted_sec", estimator.promised)
    ]
    _write_error_metrics(
        scored, "mean_absolute_error_sec", *errors, f"{out_dir}/reports/{name}"
    )
    return scored


def _write_error_metrics(
    scored: DataFrame,
    metric: str,
    model_error: Column,
    baseline_error: Column,
    path: str,
) -> None:
    summary = scored.agg(
        F.lit(metric).alias("metric"),
        F.count("*").alias("held_out_rows"),
        F.avg(model_error).alias("model_error"),
        F.avg(baseline_error).alias("baseline_error"),
    )
    write_table(summary, path)
