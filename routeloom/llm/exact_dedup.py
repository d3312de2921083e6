"""Exact deduplication against a history index stored as minimal perfect hash tables.

Texts are duplicates if they are identical after removing ASCII whitespace. A group's canonical record
(``winner``) has the longest raw text, with ties broken by lowest id. Rows are pre-aggregated by digest
before the shuffle, so a text with any number of duplicates costs one lookup.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routeloom.llm.batches import to_list_array, utf8_bytes
from routeloom.llm.partitioning import salted_join, repartition_small_input
from routeloom.llm.perfect_hash import PerfectHash
from routeloom.llm.texts import (
    ROW_KEY_TYPE,
    filter_kept_documents,
    row_key,
    text_or_empty,
    remove_whitespace,
)
from routeloom.workspace import stage

DIGESTS_PER_SHARD = 8_192
_MIN_SHARDS = 64
_WINNER = f"struct<shortness: int, row_key: {ROW_KEY_TYPE}>"
_SLOT = f"struct<digest: binary, winner: {_WINNER}, copies: bigint>"
_SHARD = f"shard bigint, level_words array<bigint>, bits binary, slots array<{_SLOT}>"


@dataclass(frozen=True)
class DigestIndex:
    """An index of the distinct texts seen so far, hash-partitioned by digest with one row per shard.

    A shard is a perfect hash function and its slots. A slot holds a full digest, the row key of its
    canonical record and the group size. No task holds more than one shard, and none is broadcast.
    """

    shards: DataFrame
    shard_count: int

    @classmethod
    def of_documents(cls, docs: DataFrame) -> DigestIndex:
        """Index the texts of ``docs``."""
        return cls.of_groups(stage(_aggregate_duplicate_groups(_compute_digests(docs))))

    @classmethod
    def of_groups(cls, groups: DataFrame) -> DigestIndex:
        """Index rows of ``digest``, ``winner`` and ``copies``. Digests must be unique."""
        shard_count = max(_MIN_SHARDS, -(-groups.count() // DIGESTS_PER_SHARD))
        slots = groups.select(
            _shard_id(shard_count), F.struct("digest", "winner", "copies").alias("slot")
        )
        return cls(
            stage(slots.groupBy("shard").applyInArrow(_build_shard, _SHARD)),
            shard_count,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DigestIndex:
        """Load an index written by :meth:`save`."""
        stored = spark.read.parquet(path)
        first_row = stored.select("shard_count").first()
        return cls(
            stored.drop("shard_count"),
            first_row.shard_count if first_row else _MIN_SHARDS,
        )

    def save(self, path: str) -> None:
        """Write the index as a new Parquet table."""
        self.shards.withColumn("shard_count", F.lit(self.shard_count)).write.parquet(
            path
        )

    def extended(self, docs: DataFrame) -> DigestIndex:
        """Return a new index that also includes ``docs``, which must not already be indexed."""
        return self.of_groups(
            stage(
                self.updated_groups(
                    self.look_up(
                        stage(_aggregate_duplicate_groups(_compute_digests(docs)))
                    )
                )
            )
        )

    def look_up(self, groups: DataFrame) -> DataFrame:
        """Merge each new group with the indexed group that has the same digest, if any.

        ``seen_before`` marks the matches. A batch much larger than the history is salted, with the shards
        replicated for each salt value (``lane``), so that each task's input stays about the size of a shard.
        """
        num_salts = max(1, -(-groups.count() // (self.shard_count * DIGESTS_PER_SHARD)))
        salt = F.pmod(F.hash("digest"), F.lit(num_salts)).alias("lane")
        probes = groups.select(
            _shard_id(self.shard_count), salt, "digest", "winner", "copies"
        )
        shards = self.shards.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
        )
        cogrouped = probes.groupBy("shard", "lane").cogroup(
            shards.groupBy("shard", "lane")
        )
        schema = f"digest binary, winner {_WINNER}, copies bigint, slot {_SLOT}"
        return stage(
            cogrouped.applyInArrow(_probe_shard, schema).select(
                "digest",
                F.least("winner", "slot.winner").alias("winner"),
                (F.col("copies") + F.coalesce("slot.copies", F.lit(0))).alias("copies"),
                F.col("slot").isNotNull().alias("seen_before"),
            )
        )

    def updated_groups(self, lookup_results: DataFrame) -> DataFrame:
        """Return all indexed groups with the results of :meth:`look_up` upserted by digest."""
        unchanged = self.shards.select(F.inline("slots")).join(
            lookup_results, "digest", "left_anti"
        )
        return unchanged.unionByName(lookup_results.drop("seen_before"))


def find_exact_duplicates(
    docs: DataFrame, max_history_id: int | None = None
) -> DataFrame:
    """Return the ``keep_id``, ``group_size``, ``text_sha256`` and ``kept`` flag for every row.

    Rows with ids up to ``max_history_id``, by default the median, are indexed as the history, and the
    others are looked up in it. The result doesn't depend on this cutoff. Every duplicate is then
    compared byte for byte with its canonical record.

    Null, empty and blank texts are all equal. Null ids sort last when breaking ties. Identical rows each
    count towards the group size and get the same result.
    """
    digests = stage(_compute_digests(docs))
    if max_history_id is None:
        max_history_id = digests.agg(
            F.percentile_approx("row_key.doc_id", 0.5)
        ).first()[0]
    is_history = F.coalesce(
        F.col("row_key.doc_id") <= F.lit(max_history_id), F.lit(False)
    )
    history = DigestIndex.of_groups(
        stage(_aggregate_duplicate_groups(digests.filter(is_history)))
    )
    groups = stage(
        history.updated_groups(
            history.look_up(
                stage(_aggregate_duplicate_groups(digests.filter(~is_history)))
            )
        )
    )
    return _select_dedup_results(
        _resolve_hash_collisions(_join_duplicate_groups(digests, groups), docs)
    )


def find_incremental_duplicates(
    docs: DataFrame, history: DigestIndex, archive: DataFrame | None = None
) -> DataFrame:
    """Flag duplicates in a new batch as :func:`find_exact_duplicates` would with the history included.

    ``seen_before`` marks texts already in the history; such a row is only ``kept`` if it outranks the
    previous canonical record. Digests are always compared in full. If the history's documents are passed
    as ``archive``, texts are compared as well.
    """
    digests = stage(_compute_digests(docs))
    assignments = _join_duplicate_groups(
        digests, history.look_up(stage(_aggregate_duplicate_groups(digests)))
    )
    if archive is not None:
        assignments = _resolve_hash_collisions(
            assignments,
            docs.select("doc_id", "text").union(archive.select("doc_id", "text")),
        )
    return _select_dedup_results(assignments, "seen_before")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one row per distinct text, preserving all columns."""
    return filter_kept_documents(find_exact_duplicates(docs), docs)


def text_digest(normalised: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a normalised text."""
    return F.unhex(F.sha2(normalised, 256))


def _compute_digests(docs: DataFrame) -> DataFrame:
    text = text_or_empty()
    digest = text_digest(remove_whitespace(text)).alias("digest")
    rows = repartition_small_input(docs.select("doc_id", "text"))
    return rows.select(row_key(), (-F.length(text)).alias("shortness"), digest)


def _aggregate_duplicate_groups(digests: DataFrame, key: str = "digest") -> DataFrame:
    canonical = F.min(F.struct("shortness", "row_key")).alias("winner")
    return digests.groupBy(key).agg(canonical, F.count("*").alias("copies"))


def _join_duplicate_groups(digests: DataFrame, groups: DataFrame) -> DataFrame:
    return stage(salted_join(digests, groups, ["digest"], "copies", salt="row_key"))


def _resolve_hash_collisions(assignments: DataFrame, docs: DataFrame) -> DataFrame:
    """Compare each duplicate's normalised text with its canonical record's, and regroup any that differ."""
    duplicates = assignments.filter(F.col("row_key") != F.col("winner.row_key"))
    exploded_key = F.explode(F.array("row_key", "winner.row_key")).alias("row_key")
    keys_to_fetch = duplicates.select(
        exploded_key, F.col("winner.row_key").alias("locator")
    ).distinct()
    texts = docs.select(
        row_key(), remove_whitespace(text_or_empty()).alias("bytes")
    ).join(keys_to_fetch, "row_key")
    has_canonical = F.bool_or(F.col("row_key") == F.col("locator")).alias("has_winner")
    collisions = stage(
        texts.groupBy("locator", "bytes")
        .agg(has_canonical)
        .filter(~F.col("has_winner"))
    )
    if collisions.isEmpty():
        return assignments
    if not collisions.join(
        texts.select(F.col("row_key").alias("locator")), "locator", "left_anti"
    ).isEmpty():
        raise ValueError(
            "the archive lacks a document that the history names as a winner"
        )

    colliding_rows = assignments.join(
        texts.join(collisions, ["locator", "bytes"], "left_semi").distinct(), "row_key"
    )
    regrouped = colliding_rows.drop("winner", "copies").join(
        _aggregate_duplicate_groups(colliding_rows, "bytes"), "bytes"
    )
    collision_counts = colliding_rows.groupBy("digest").agg(
        F.count("*").alias("departed")
    )
    remaining = assignments.join(colliding_rows, "row_key", "left_anti").join(
        collision_counts, "digest", "left"
    )
    remaining = remaining.withColumn(
        "copies", F.col("copies") - F.coalesce("departed", F.lit(0))
    )
    regrouped = regrouped.withColumn("seen_before", F.lit(False))
    return remaining.select(assignments.columns).union(
        regrouped.select(assignments.columns)
    )


def _select_dedup_results(assignments: DataFrame, *more: str) -> DataFrame:
    return assignments.select(
        "row_key.doc_id",
        F.col("winner.row_key.doc_id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("row_key") == F.col("winner.row_key")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        *more,
        "row_key",
    )


def _shard_id(count: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(count)).alias("shard")


def _digests_to_uint64(digests: pa.Array) -> np.ndarray:
    return utf8_bytes(digests.cast(pa.binary()))[0].view("<u8").reshape(-1, 4)


def _build_shard(members: pa.Table) -> pa.Table:
    slots = members["slot"].combine_chunks()
    keys = _digests_to_uint64(slots.field("digest"))
    perfect_hash = PerfectHash.build(keys)
    return pa.table(
        {
            "shard": members["shard"][:1],
            "level_words": [perfect_hash.level_words],
            "bits": [perfect_hash.bits.tobytes()],
            "slots": to_list_array(
                slots.take(np.argsort(perfect_hash.slots(keys))),
                np.array([0, len(slots)]),
            ),
        }
    )


def _probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
    slots = shard["slots"].combine_chunks().flatten()
    slot_indices = np.full(probes.num_rows, -1)
    if probes.num_rows and shard.num_rows:
        bits = np.frombuffer(shard["bits"][0].as_py(), "<u8")
        keys = _digests_to_uint64(probes["digest"].combine_chunks())
        slot_indices = PerfectHash(bits, shard["level_words"][0].as_py()).slots(keys)
        slot_indices[
            (_digests_to_uint64(slots.field("digest"))[slot_indices] != keys).any(
                axis=1
            )
        ] = -1
    matches = slots.take(pa.array(slot_indices, mask=slot_indices < 0))
    return probes.drop_columns(["shard", "lane"]).append_column("slot", matches)
