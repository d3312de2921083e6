"""Travel time and lateness models trained on archived data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routeloom.functions.times import (
    HOUR_SEC,
    scheduled_timestamp,
    second_of_day,
    service_date,
)
from routeloom.operators.matching import TIMING_POINT_EVENT, filter_scheduled_events
from routeloom.operators.punctuality import LATE_SEC

RUN_KEYS = ["feed_id", "service", "trip_id", "service_date"]

# Added to the numerator and denominator so the duration ratio is defined for a zero-second baseline.
_PADDING_SEC = 30


@dataclass(frozen=True)
class DurationFactorModel:
    """Predicts ``actual_sec`` by scaling the baseline duration column ``promised`` by a learned factor.

    The model is a table with the median factor of every group in a rollup over ``levels``. A
    prediction starts from the global median and is blended with the median of each finer group,
    weighted by the group's row count relative to ``prior_rows``. A busy line thus gets its own
    factor, while a new one falls back to its agency or hour. Fitting is a single aggregation.
    """

    promised: str
    levels: Sequence[str]
    prior_rows: int

    def fit(self, training_df: DataFrame) -> DataFrame:
        """Return the model table with each group's rollup ``depth``, ``row_count`` and ``factor``."""
        factor = (F.col("actual_sec") + _PADDING_SEC) / self._padded_promise()
        depth = len(self.levels) - F.bit_count(F.grouping_id())
        return training_df.rollup(*self.levels).agg(
            depth.alias("depth"),
            F.count("*").alias("row_count"),
            F.percentile_approx(factor, 0.5, 1000).alias("factor"),
        )

    def predict(self, model: DataFrame, df: DataFrame) -> DataFrame:
        """Add ``predicted_sec``. An empty model falls back to the baseline duration."""
        global_row = model.filter(F.col("depth") == 0).select("factor").first()
        scored = df.withColumn(
            "estimate", F.lit(global_row and global_row.factor or 1.0)
        )
        weight = F.col("row_count") / (F.col("row_count") + self.prior_rows)
        blended = F.col("estimate") + F.zeroifnull(
            weight * (F.col("factor") - F.col("estimate"))
        )
        for depth in range(1, len(self.levels) + 1):
            keys = list(self.levels[:depth])
            group_factors = model.filter(F.col("depth") == depth).select(
                *keys, "row_count", "factor"
            )
            scored = scored.join(group_factors, keys, "left").select(
                *df.columns, blended.alias("estimate")
            )
        predicted = F.col("estimate") * self._padded_promise() - _PADDING_SEC
        lower_bound = F.least(F.col(self.promised), F.lit(1.0))
        return scored.select(
            *df.columns, F.greatest(predicted, lower_bound).alias("predicted_sec")
        )

    def _padded_promise(self) -> Column:
        return F.col(self.promised).cast("double") + _PADDING_SEC


ARRIVAL_CORRECTION_MODEL = DurationFactorModel(
    "eta1_sec", ("hour", "horizon", "feed_id", "line"), prior_rows=30
)
RUNNING_TIME_MODEL = DurationFactorModel(
    "scheduled_sec", ("hour", "feed_id", "line"), prior_rows=30
)


def hour_of_day(timestamp_col: str) -> Column:
    """Extract the UTC hour as the models' ``hour`` feature."""
    return F.floor(second_of_day(timestamp_col) / HOUR_SEC).cast("int").alias("hour")


def with_arrival_features(estimates: DataFrame) -> DataFrame:
    """Add the :data:`ARRIVAL_CORRECTION_MODEL` features: ``hour`` and ``horizon``, a log2 ETA bucket."""
    horizon = F.floor(F.log2(F.col("eta1_sec") / 60 + 1)).alias("horizon")
    return estimates.select("*", hour_of_day("observed_at"), horizon)


def build_observed_legs(passages: DataFrame) -> DataFrame:
    """Pair consecutive passages of each run and compute the scheduled and actual time between them."""
    run_window = Window.partitionBy(*RUN_KEYS).orderBy("due_at", "stop_id")

    def seconds_to_next(timestamp_col: str) -> Column:
        return F.unix_seconds(F.lead(timestamp_col).over(run_window)) - F.unix_seconds(
            timestamp_col
        )

    return (
        passages.withColumn("service_date", service_date("due_at"))
        .select(
            *RUN_KEYS,
            "line",
            "due_at",
            hour_of_day("due_at"),
            F.col("stop_id").alias("from_stop_id"),
            F.lead("stop_id").over(run_window).alias("to_stop_id"),
            seconds_to_next("due_at").alias("scheduled_sec"),
            seconds_to_next("passed_at").alias("actual_sec"),
        )
        .filter((F.col("scheduled_sec") > 0) & (F.col("actual_sec") > 0))
    )


def summarize_observed_runs(passages: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return the initial delay and final ``is_late`` label of runs observed at two or more timing points.

    ``scheduled_sec`` is the planned time from the first passage to the trip's last timing point.
    It comes from the schedule, so it is available as soon as the first passage is observed.
    """
    scheduled_ends = (
        filter_scheduled_events(schedule, [TIMING_POINT_EVENT])
        .withColumnRenamed("duty", "service")
        .withColumn("due_at", scheduled_timestamp("modified_at", "sched_sec"))
        .withColumn("service_date", service_date("due_at"))
        .groupBy(*RUN_KEYS)
        .agg(F.max("due_at").alias("ends_at"))
    )
    passage = F.struct("due_at", "stop_id", "delay_sec", "line")
    return (
        passages.withColumn("service_date", service_date("due_at"))
        .groupBy(*RUN_KEYS)
        .agg(
            F.min(passage).alias("first"),
            F.max(passage).alias("last"),
            F.count("*").alias("seen"),
        )
        .filter(F.col("seen") >= 2)
        .join(scheduled_ends, RUN_KEYS)
        .select(
            *RUN_KEYS,
            "first.line",
            "first.due_at",
            hour_of_day("first.due_at"),
            (F.unix_seconds("ends_at") - F.unix_seconds("first.due_at")).alias(
                "scheduled_sec"
            ),
            F.col("first.delay_sec").alias("first_delay_sec"),
            (F.col("last.delay_sec") > LATE_SEC).alias("is_late"),
        )
    )


def fit_lateness(runs: DataFrame) -> LogisticRegressionModel:
    """Fit an ``is_late`` classifier on runs with ``predicted_sec`` from :data:`RUNNING_TIME_MODEL`."""
    features = array_to_vector(F.array(*_lateness_features())).alias("features")
    training_df = runs.select(features, F.col("is_late").cast("double").alias("label"))
    return LogisticRegression(
        family="binomial", regParam=0.003, maxIter=25, tol=1e-4
    ).fit(training_df)


def predict_lateness(model: LogisticRegressionModel, runs: DataFrame) -> DataFrame:
    """Add ``late_probability`` using a plain column expression, so it also works on streaming DataFrames."""
    weights = model.coefficients.toArray().tolist()
    terms = (weight * feature for weight, feature in zip(weights, _lateness_features()))
    log_odds = sum(terms, F.lit(model.intercept))
    return runs.withColumn("late_probability", 1 / (1 + F.exp(-log_odds)))


def _lateness_features() -> list[Column]:
    """Return initial lateness (capped), initial earliness and predicted additional delay, in minutes."""
    delay = F.col("first_delay_sec")
    features_sec = [
        F.least(F.greatest(delay, F.lit(0)), F.lit(2 * LATE_SEC)),
        F.greatest(-delay, F.lit(0)),
        F.col("predicted_sec") - F.col("scheduled_sec"),
    ]
    return [feature / 60 for feature in features_sec]
