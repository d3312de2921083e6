"""Near-duplicate detection using SimHash fingerprints, compared as bit planes.

Fingerprints are deduplicated, then bucketed using the pigeonhole principle: if the bits are split into
``radius + 1`` bands, two fingerprints within the Hamming radius match on at least one band. Oversized
buckets are split recursively on the bits that may still differ, until each fits in a task. Buckets are
never truncated, so no matching pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.llm.batches import chunk_by_size, sizes_to_offsets
from routeloom.llm.bit_planes import find_pairs_within_radius
from routeloom.llm.partitioning import salted_join, repartition_small_input
from routeloom.llm.texts import (
    ROW_KEY_TYPE,
    filter_kept_documents,
    let,
    lower_ascii,
    row_key,
    text_or_empty,
    words,
)
from routeloom.operators.components import connected_components, union_components
from routeloom.workspace import stage

SHINGLE_WORDS = 3
HAMMING_RADIUS = 2
BUCKET_SIZE = 16_384
_BUCKET_KEY = ["free_bits", "shared_bits"]
_HASHES_PER_BATCH = 1 << 17


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Assign each row a ``fingerprint`` and ``component_id``, and flag each component's first row as ``kept``.

    Rows are connected if their fingerprints differ in at most ``radius`` bits, and each connected component
    is identified by its lowest document id. Null, empty and blank texts have fingerprint zero and are matched
    like any other text. Null ids sort last. Duplicate rows get identical results.
    """
    return group_fingerprints(
        stage(fingerprint_documents(docs, shingle_words)), radius, bucket_size
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group, preserving all columns."""
    return filter_kept_documents(
        find_near_duplicates(docs, shingle_words, radius), docs
    )


def fingerprint_documents(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each ``row_key`` and its ``fingerprint``: the bits set in over half of its XXH64 shingle hashes.

    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words is treated as one shingle.
    """

    def hash_shingles(tokens: Column) -> Column:
        def build_shingle(token: Column, index: Column) -> Column:
            return F.concat_ws(
                " ", token, *(F.get(tokens, index + n) for n in range(1, shingle_words))
            )

        start_tokens = F.slice(
            tokens, 1, F.greatest(F.size(tokens) - (shingle_words - 1), F.lit(1))
        )
        return F.transform(
            start_tokens, lambda token, index: F.xxhash64(build_shingle(token, index))
        )

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            batch.set_column(1, "fingerprint", _majority_bits(batch["hashes"]))
            for batch in batches
        )

    texts_df = repartition_small_input(docs.select("doc_id", "text"))
    hashes_df = texts_df.select(
        row_key(),
        let(words(lower_ascii(text_or_empty())), hash_shingles).alias("hashes"),
    )
    return hashes_df.mapInArrow(
        compute_fingerprints, f"row_key {ROW_KEY_TYPE}, fingerprint long"
    )


def group_fingerprints(
    df: DataFrame, radius: int = HAMMING_RADIUS, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Group staged rows of ``row_key`` and ``fingerprint`` as described in :func:`find_near_duplicates`."""
    if radius < 0 or bucket_size < 2**radius:
        raise ValueError(
            "the radius must not be negative, and a bucket must hold 2 ** radius fingerprints"
        )
    grouped_df = df.groupBy("fingerprint").agg(
        F.min("row_key").alias("first"), F.count("*").alias("copies")
    )
    distinct_df = stage(grouped_df)

    edges_df = stage(
        _build_similarity_edges(
            _assign_buckets(distinct_df.select("fingerprint"), radius, bucket_size),
            radius,
        )
    )
    components_df = connected_components(edges_df.withColumn("feed_id", F.lit("")))
    connected_df = stage(
        distinct_df.join(
            components_df.withColumnRenamed("node", "fingerprint"), "fingerprint"
        )
    )
    canonical_df = connected_df.groupBy("component").agg(
        F.min("first").alias("leader"), F.count("*").alias("members")
    )
    with_canonical_df = salted_join(
        connected_df, canonical_df, ["component"], "members", salt="fingerprint"
    )
    resolved_df = distinct_df.join(
        with_canonical_df.select("fingerprint", "leader"), "fingerprint", "left"
    )
    resolved_df = stage(
        resolved_df.select(
            "fingerprint", "copies", F.coalesce("leader", "first").alias("leader")
        )
    )

    return salted_join(
        df, resolved_df, ["fingerprint"], "copies", salt="row_key"
    ).select(
        "row_key.doc_id",
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        (F.col("row_key") == F.col("leader")).alias("kept"),
        "row_key",
    )


def _majority_bits(hashes: pa.Array) -> pa.Array:
    sizes = hashes.value_lengths().to_numpy()
    majority = np.zeros((len(sizes), 64), bool)
    for chunk in chunk_by_size(sizes, _HASHES_PER_BATCH):
        nonempty = chunk.start + np.flatnonzero(sizes[chunk])
        if len(nonempty):
            values = hashes[chunk].flatten().to_numpy().view("<u8")
            majority[nonempty] = (
                2 * _bit_counts(values, sizes_to_offsets(sizes[nonempty])[:-1])
                > sizes[nonempty, None]
            )
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def _bit_counts(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Count how often each bit is set per segment. Each addition updates eight one-byte counters (max 255)."""
    block_starts = np.union1d(starts, np.arange(0, len(values), 255))
    sums = [
        np.add.reduceat(values >> shift & 0x0101010101010101, block_starts)
        for shift in range(8)
    ]
    counts = np.stack([total.view(np.uint8) for total in sums], axis=1).reshape(-1, 64)
    return np.add.reduceat(
        counts, np.searchsorted(block_starts, starts), dtype=np.int64
    )


def _assign_buckets(
    fingerprints_df: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Replicate fingerprints into size-bounded buckets so that any pair within the radius shares a bucket."""
    completed_dfs, masks = [], {-1}
    pending_df = fingerprints_df.withColumn("free_bits", F.lit(-1).cast("long"))
    while True:
        submasks = {
            mask: _leave_one_band_out_masks(mask, radius + 1) for mask in sorted(masks)
        }
        masks = {mask for children in submasks.values() for mask in children}
        submask_map = F.map_from_arrays(
            F.lit(list(submasks)).cast("array<long>"), F.lit(list(submasks.values()))
        )
        bucketed_df = pending_df.select(
            "fingerprint",
            F.explode(submask_map[F.col("free_bits")].cast("array<long>")).alias(
                "free_bits"
            ),
        ).withColumn(
            "shared_bits", F.col("fingerprint").bitwiseAND(F.bitwise_not("free_bits"))
        )

        oversized_df = stage(
            bucketed_df.groupBy(*_BUCKET_KEY)
            .count()
            .filter(F.col("count") > bucket_size)
        )
        if oversized_df.isEmpty():
            return reduce(DataFrame.unionByName, completed_dfs, bucketed_df)
        flagged_df = stage(
            salted_join(
                bucketed_df,
                oversized_df,
                _BUCKET_KEY,
                "count",
                salt="fingerprint",
                how="left",
            )
        )
        completed_dfs.append(flagged_df.filter(F.col("count").isNull()).drop("count"))
        pending_df = flagged_df.filter(F.col("count").isNotNull())


def _leave_one_band_out_masks(mask: int, num_bands: int) -> list[int]:
    """Clear each band of a signed mask in turn. Bands interleave so shared bits never fill consecutive planes."""
    bits = [
        -(1 << bit) if bit == 63 else 1 << bit for bit in range(64) if mask >> bit & 1
    ]
    return [mask - sum(bits[band::num_bands]) for band in range(num_bands)]


def _build_similarity_edges(bucketed_df: DataFrame, radius: int) -> DataFrame:
    """Return spanning-forest edges ``(a, b)`` for the pairs within the radius, at most one per bucket member."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fingerprints, sizes in _iter_complete_buckets(batches):
            roots = np.arange(len(fingerprints))
            for a, b in find_pairs_within_radius(
                fingerprints.view(np.uint64), np.repeat(np.cumsum(sizes), sizes), radius
            ):
                roots = union_components(roots, a, b)
            is_non_root = roots != np.arange(len(fingerprints))
            yield pa.record_batch(
                {"a": fingerprints[roots[is_non_root]], "b": fingerprints[is_non_root]}
            )

    partitioned_df = bucketed_df.select(*_BUCKET_KEY, "fingerprint").repartition(
        *_BUCKET_KEY
    )
    return partitioned_df.sortWithinPartitions(*_BUCKET_KEY, "fingerprint").mapInArrow(
        find_edges, "a long, b long"
    )


def _iter_complete_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield fingerprints and bucket sizes from sorted batches, buffering the last bucket until it is complete."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, np.stack([column.to_numpy() for column in batch.columns])]
        )
        bucket_ends = (
            np.flatnonzero((buffer[:2, 1:] != buffer[:2, :-1]).any(axis=0)) + 1
        )
        if len(bucket_ends):
            yield buffer[2, : bucket_ends[-1]], np.diff(bucket_ends, prepend=0)
            buffer = buffer[:, bucket_ends[-1] :]
    if buffer.size:
        yield buffer[2], np.array([buffer.shape[1]])
