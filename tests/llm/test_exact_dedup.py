"""Tests for exact deduplication and its perfect hash. The inline texts are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from routeloom.llm import exact_dedup
from routeloom.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
    find_incremental_duplicates,
)
from routeloom.llm.perfect_hash import PerfectHash
from routeloom.llm.queries import exact_copy_groups
from routeloom.llm.queries_sql import EXACT_COPY_GROUPS
from tests.comparison import assert_same_rows, run_sql, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    document,
    make_documents_df,
    make_documents,
    read_rows,
    write_documents,
)

DEDUP_RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.mark.parametrize("count", [0, 1, 2, 65, 20_000])
def test_hash_is_minimal_perfect_and_compact(count):
    keys = np.random.default_rng(count).integers(
        2**64, size=(count, 4), dtype=np.uint64
    )
    keys[:, :3] = keys[:1, :3]
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert 64 * len(perfect_hash.bits) <= 4 * count + 512
    assert set(perfect_hash.slots(~keys)) <= set(range(-1, count))


def test_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones((2, 4), np.uint64))


def test_exact_copy_groups_matches_reference_sql(spark, medium_dir, tmp_path):
    hot_key_texts = ["the same" + " " * (n % 7) for n in range(600)]
    data_dir = write_documents(
        tmp_path,
        read_rows(medium_dir)
        + make_documents(EDGE_CASE_TEXTS * 2 + hot_key_texts, first=5_000),
    )
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").toArrow()
    expected = run_sql(data_dir, EXACT_COPY_GROUPS, documents=documents)
    assert_same_rows(exact_copy_groups(spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize("history_ends", [-1, 1, 99])
def test_keeps_longest_text_then_lowest_id_for_any_history_cutoff(spark, history_ends):
    docs_df = make_documents_df(
        spark, make_documents(["ab", "Ab", "a b", "a\nb", "a b"])
    )
    assert values(
        find_exact_duplicates(docs_df, history_ends), *DEDUP_RESULT_COLUMNS
    ) == [
        (0, 2, 3, False),
        (1, 1, 1, True),
        (2, 2, 3, True),
        (3, 2, 3, False),
        (4, 4, 1, True),
    ]


def test_saved_index_detects_duplicates_in_incremental_loads(
    spark, tmp_path, monkeypatch
):
    first_batch = make_documents(["old one", "oldtwo"])
    second_batch = make_documents(["old one", "third"], first=2)
    DigestIndex.of_documents(make_documents_df(spark, first_batch)).extended(
        make_documents_df(spark, second_batch)
    ).save(str(tmp_path / "index"))
    index = DigestIndex.load(spark, str(tmp_path / "index"))

    monkeypatch.setattr(exact_dedup, "DIGESTS_PER_SHARD", 1)
    new_batch = make_documents(
        ["oldone", "old two", "new", "n e w", "third", *map(str, range(200))], first=10
    )
    result_df = find_incremental_duplicates(
        make_documents_df(spark, new_batch),
        index,
        archive=make_documents_df(spark, first_batch + second_batch),
    )
    assert values(result_df, *DEDUP_RESULT_COLUMNS, "seen_before") == [
        (10, 0, 3, False, True),
        (11, 11, 2, True, True),
        (12, 13, 2, False, False),
        (13, 13, 2, True, False),
        (14, 3, 2, False, True),
        *((doc_id, doc_id, 1, True, False) for doc_id in range(15, 215)),
    ]


def test_digest_collisions_are_resolved_by_comparing_bytes(spark, monkeypatch):
    original_digest = exact_dedup.text_digest
    monkeypatch.setattr(
        exact_dedup, "text_digest", lambda text: original_digest(F.left(text, F.lit(1)))
    )
    docs_df = make_documents_df(
        spark, make_documents(["ax", "ay", "a x", "a y", "az", "b"])
    )
    assert values(
        find_exact_duplicates(docs_df), "doc_id", "keep_id", "group_size"
    ) == [
        (0, 2, 2),
        (1, 3, 2),
        (2, 2, 2),
        (3, 3, 2),
        (4, 4, 1),
        (5, 5, 1),
    ]


def test_keeps_one_row_per_text_with_nulls_and_duplicate_rows(spark):
    expected = [
        document(1, "twice"),
        document(2, "tie"),
        document(None, "nameless"),
        document(3, " "),
        document(1, "b"),
    ]
    duplicates = [
        document(1, "twice"),
        document(None, "tie"),
        document(4, None),
        document(5, ""),
    ]
    assert values(
        drop_exact_duplicates(make_documents_df(spark, expected + duplicates))
    ) == values(make_documents_df(spark, expected))
