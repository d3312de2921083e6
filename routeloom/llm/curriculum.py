"""Mixing sources by weights that change over the course of training.

A source's *schedule* is a piecewise linear function defined by knots ``(at, weight)``, where ``at`` runs
from 0 at the start of training to 1 at its end. The area under the schedule determines how many words the
source contributes, and the area up to a position how many are consumed by then. A document is placed
where that cumulative word count reaches its midpoint. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.llm.partitioning import (
    salted_join,
    add_exclusive_prefix_sum,
    repartition_small_input,
)
from routeloom.llm.texts import (
    attach_documents,
    let,
    row_key,
    text_or_empty,
    word_count,
)
from routeloom.workspace import stage

Knots = Sequence[tuple[float, float]]
SCHEDULE_SCHEMA = "source string, knots array<struct<at: double, weight: double>>"
_SEGMENTS = "array<struct<at: double, width: double, first: double, last: double, before: double, after: double>>"
_MAX_BROADCAST_FILES = 500_000


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    budget_ratio: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each document is sampled, and at which training positions.

    ``schedules`` has one row of ``SCHEDULE_SCHEMA`` per source. A budget of ``budget_ratio`` times the
    total word count is allocated in proportion to schedule area. Each source is capped at ``max_epochs``
    times its size, and the excess is redistributed to the others. Documents are sampled whole, in an order
    that depends only on ``seed``, so a source misses its target by at most half a document.

    Returns one row per document: its ``size`` in words, its source's ``source_size`` and ``target``, the
    words ``taken`` from it, and the training ``positions`` of its copies.

    Null is treated as a regular source. Sources without a schedule and null or blank texts are never
    sampled. Rows are deduplicated by id, source and text.
    """
    rows = repartition_small_input(docs.select("doc_id", "text", "source"))
    doc_sizes = rows.select(
        row_key("source"), _source_key(), word_count(text_or_empty()).alias("size")
    )
    doc_sizes = stage(
        doc_sizes.distinct().withColumn("draw", F.xxhash64("row_key", F.lit(seed)))
    )
    sources = _compute_source_targets(doc_sizes, schedules, budget_ratio, max_epochs)
    doc_offsets = add_exclusive_prefix_sum(
        doc_sizes, ["source_key"], ["draw", "row_key"], F.col("size"), "words_before"
    )

    size, target = F.col("size"), F.col("target")
    epochs = F.sequence(F.lit(0), F.lit(max_epochs - 1))
    midpoints = F.transform(
        epochs,
        lambda epoch: epoch * F.col("source_size") + F.col("words_before") + size / 2,
    )
    sampled_midpoints = F.filter(
        midpoints, lambda midpoint: (size > 0) & (midpoint < target)
    )
    positions = F.transform(
        sampled_midpoints,
        lambda midpoint: let(
            midpoint / target * F.col("weight"), _invert_schedule_integral
        ),
    )
    return salted_join(
        doc_offsets, sources, ["source_key"], "documents", salt="row_key"
    ).select(
        "row_key.doc_id",
        "size",
        "source_size",
        "target",
        (size * F.size(sampled_midpoints)).alias("taken"),
        "source_key.source",
        positions.alias("positions"),
        "row_key",
    )


def apply_mix_plan(
    docs: DataFrame, plan: DataFrame, position_col: str | None = None
) -> DataFrame:
    """Return each row of ``docs`` once per position in ``plan``, range-sorted by training position.

    All columns are passed through. If ``position_col`` is given, a column of that name holds the position.
    """
    sampled = stage(plan.select("row_key", "positions")).filter(F.size("positions") > 0)
    copies = attach_documents(sampled, docs, "source").withColumn(
        "position", F.explode("positions")
    )
    if position_col:
        copies = copies.withColumn(
            "document", F.col("document").withField(position_col, F.col("position"))
        )
    return copies.orderBy("position", "row_key").select("document.*")


def add_parquet_row_index(df: DataFrame, index_col: str) -> DataFrame:
    """Add a zero-based row index to a Parquet table in file order, without shuffling its rows.

    Spark reads files in arbitrary order, so this index is used to restore the order of a saved mix.
    The index is null if ``df`` isn't read directly from files.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return df.withColumn(index_col, F.lit(None).cast("long"))
    rows_with_metadata = df.select(
        F.struct("*").alias("row"),
        metadata.file_path.alias("file"),
        metadata.row_index.alias("index"),
    )
    file_offsets = add_exclusive_prefix_sum(
        stage(rows_with_metadata.groupBy("file").count()),
        [],
        ["file"],
        F.col("count"),
        "first",
    )
    file_offsets = stage(file_offsets.select("file", "first"))
    file_offsets = (
        F.broadcast(file_offsets)
        if file_offsets.count() <= _MAX_BROADCAST_FILES
        else file_offsets
    )
    indexed_row = F.col("row").withField(index_col, F.col("first") + F.col("index"))
    return (
        rows_with_metadata.join(file_offsets, "file")
        .select(indexed_row.alias("row"))
        .select("row.*")
    )


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Knots]
) -> DataFrame:
    """Assign ``schedules`` round-robin to the sources, sorted in code point order with null last."""
    sources = stage(
        docs.select(
            F.col("source").cast("string"), F.isnull("source").alias("unnamed")
        ).distinct()
    )
    ranked = add_exclusive_prefix_sum(
        sources, [], ["unnamed", "source"], F.lit(1), "rank"
    )

    def build_knot(at: float, weight: float) -> Column:
        return F.struct(
            F.lit(float(at)).alias("at"), F.lit(float(weight)).alias("weight")
        )

    schedule_array = F.array(
        *(F.array(*(build_knot(*point) for point in knots)) for knots in schedules)
    )
    return ranked.select(
        "source",
        schedule_array[(F.col("rank") % len(schedules)).cast("int")].alias("knots"),
    )


def _source_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("source_key")


def _compute_source_targets(
    doc_sizes: DataFrame, schedules: DataFrame, budget_ratio: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size, integrated schedule and target. Only totals are collected to the driver."""
    source_sizes = doc_sizes.groupBy("source_key").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    single_schedule = F.when(F.count("*") == 1, F.first("knots")).otherwise(
        F.raise_error("a source has two schedules")
    )
    integrated = schedules.groupBy(_source_key()).agg(single_schedule.alias("knots"))
    integrated = integrated.select(
        "source_key", _integrate_schedule(F.col("knots")).alias("segments")
    )
    area = F.coalesce(F.try_element_at("segments", F.lit(-1)).after, F.lit(0.0))
    sources = stage(
        source_sizes.join(integrated, "source_key", "left").withColumn("weight", area)
    )

    cap = max_epochs * F.col("source_size")
    weight = F.col("weight")
    words_per_weight, num_exhausted = 0.0, -1
    while True:
        is_exhausted = cap <= words_per_weight * weight
        totals = sources.agg(
            (
                budget_ratio * F.sum("source_size")
                - F.sum(F.when(is_exhausted, cap).otherwise(0))
            ).alias("words"),
            F.sum(F.when(~is_exhausted, weight)).alias("weight"),
            F.count_if(is_exhausted).alias("exhausted"),
        ).first()
        if totals.exhausted <= num_exhausted or not totals.weight:
            return sources.withColumn(
                "target", F.least(cap.cast("double"), words_per_weight * weight)
            )
        words_per_weight = totals.words / totals.weight
        num_exhausted = totals.exhausted


def _integrate_schedule(knots: Column) -> Column:
    """Return the linear segments of a schedule, each with the cumulative area ``before`` and ``after`` it."""

    def append_segment(segments: Column, end: Column) -> Column:
        start = knots[F.size(segments)]
        width = end.at - start.at
        area_before = F.coalesce(
            F.try_element_at(segments, F.lit(-1)).after, F.lit(0.0)
        )
        area_after = area_before + width * (start.weight + end.weight) / 2
        segment = F.array(
            F.struct(start.at, width, start.weight, end.weight, area_before, area_after)
        ).cast(_SEGMENTS)
        is_valid = (width >= 0) & (start.weight >= 0) & (end.weight >= 0)
        validation_error = F.raise_error(
            "a schedule needs knots in order and weights of at least zero"
        )
        return F.when(is_valid, F.concat(segments, segment)).otherwise(validation_error)

    return F.reduce(
        F.slice(knots, 2, F.size(knots)), F.array().cast(_SEGMENTS), append_segment
    )


def _invert_schedule_integral(area: Column) -> Column:
    """Find the position where the integral of ``segments`` reaches ``area`` by solving that segment's quadratic."""

    def solve(segment: Column) -> Column:
        remaining_area = area - segment.before
        slope = (segment.last - segment.first) / segment.width
        weight_at_root = F.sqrt(
            F.greatest(
                segment.first * segment.first + 2 * slope * remaining_area, F.lit(0.0)
            )
        )
        return segment.at + 2 * remaining_area / (segment.first + weight_at_root)

    candidate_segments = F.filter(
        "segments",
        lambda segment: (segment.before < area) & (segment.before < segment.after),
    )
    return let(F.element_at(candidate_segments, -1), solve)
