"""Tests comparing SimHash grouping with a brute-force reference. Inline texts are synthetic."""

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from routeloom.llm import simhash
from routeloom.llm.bit_planes import find_pairs_within_radius
from routeloom.llm.queries import near_copy_groups
from routeloom.llm.texts import row_key
from tests.comparison import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    document,
    make_documents_df,
    ascii_lowercase,
    make_documents,
    generate_text,
    read_rows,
    words,
    write_documents,
)


def fingerprint(text):
    tokens = words(ascii_lowercase(text))
    shingles = [
        " ".join(tokens[start : start + 3])
        for start in range(max(len(tokens) - 2, min(len(tokens), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def compute_component_labels(fingerprints, radius):
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    labels = np.arange(len(fingerprints))
    while (
        (min_labels := np.where(adjacency, labels, len(labels)).min(axis=1)) != labels
    ).any():
        labels = min_labels
    return labels.tolist()


def generate_similar_fingerprints(count, seed, bits=64):
    """Generate fingerprints, each within Hamming distance 4 of an earlier one."""
    rng = np.random.default_rng(seed)
    fingerprints = [int(rng.integers(2**64, dtype=np.uint64))]
    while len(fingerprints) < count:
        flip_masks = {
            1 << 63 - int(bit) for bit in rng.integers(bits, size=rng.integers(5))
        }
        fingerprints.append(
            fingerprints[rng.integers(len(fingerprints))] ^ sum(flip_masks)
        )
    return np.array(fingerprints, np.uint64)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9])
def test_pairs_within_radius_match_brute_force_per_bucket(radius):
    bucket_sizes = np.array([1, 63, 64, 1, 65, 2, 700, 128])
    fingerprints = generate_similar_fingerprints(bucket_sizes.sum(), radius)
    bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    actual = sorted(
        pair
        for a, b in find_pairs_within_radius(fingerprints, bucket_ends, radius)
        for pair in zip(a, b)
    )
    pairs_within_radius = zip(
        *np.nonzero(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius)
    )
    assert (
        actual
        == [(a, b) for a, b in pairs_within_radius if a < b < bucket_ends[a]]
        != []
    )


def test_near_duplicate_groups_match_brute_force(spark, medium_dir, tmp_path):
    base_text = generate_text(1, 2_000)
    near_duplicates = [
        f"{base_text} {generate_text(seed, seed % 9)}" for seed in range(60)
    ]
    texts = (
        [row["text"] for row in read_rows(medium_dir)]
        + EDGE_CASE_TEXTS
        + near_duplicates
        + ["a b c d", "same one"] * 200
    )
    expected = np.array([fingerprint(text) for text in texts], np.uint64)
    labels = compute_component_labels(expected, 2)
    assert len(set(labels)) < len(set(expected))

    groups_df = near_copy_groups(
        spark, write_documents(tmp_path, make_documents(texts))
    )
    assert values(groups_df) == [
        (n, f"{expected[n]:016x}", label, label == n) for n, label in enumerate(labels)
    ]


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    fingerprints = generate_similar_fingerprints(1_500, seed=5, bits=24)
    fingerprints_df = spark.createDataFrame(
        list(enumerate(fingerprints.view(np.int64).tolist())),
        "doc_id long, fingerprint long",
    )
    fingerprints_df = fingerprints_df.withColumn("text", F.lit("")).select(
        row_key(), "fingerprint"
    )

    buckets_df = simhash._assign_buckets(
        fingerprints_df.select("fingerprint").distinct(), radius=2, bucket_size=24
    )
    bucket_sizes = values(
        buckets_df.groupBy("free_bits", "shared_bits").count(), "count", "free_bits"
    )
    assert bucket_sizes[-1][0] <= 24 and len({mask for _, mask in bucket_sizes}) > 3
    groups_df = simhash.group_fingerprints(fingerprints_df, radius=2, bucket_size=24)
    assert values(groups_df, "doc_id", "component_id") == list(
        enumerate(compute_component_labels(fingerprints, 2))
    )


def test_dedup_keeps_one_row_per_group_with_nulls_and_duplicates(spark):
    expected = [
        document(1, generate_text(1)),
        document(2, None),
        document(None, generate_text(2)),
    ]
    duplicates = [
        document(1, generate_text(1)),
        document(None, generate_text(1).upper()),
        document(3, " "),
        document(4, generate_text(1) + "\n"),
    ]
    assert values(
        simhash.drop_near_duplicates(make_documents_df(spark, expected + duplicates))
    ) == values(make_documents_df(spark, expected))
