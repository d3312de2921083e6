"""Tests for the additive quality classifier. Inline texts are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from routeloom.llm.additive_model import AdditiveModel, BoostingConfig
from routeloom.llm.quality import (
    extract_document_features,
    score_documents,
    train_classifier,
)
from routeloom.llm.queries import quality_scores
from routeloom.llm.text_features import FEATURES, text_features
from tests.comparison import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    document,
    make_documents_df,
    make_documents,
    read_rows,
    write_documents,
)


def test_text_features_match_hand_computed_values():
    features = text_features(
        pa.array(["go go", "go go Home 42\n\ngo go Home 42\n#é.", ""])
    )
    assert dict(zip(FEATURES, features[:, 1])) == pytest.approx(
        {
            "lower_share": 14 / 33,
            "upper_share": 2 / 33,
            "digit_share": 4 / 33,
            "stop_share": 1 / 33,
            "exclamation_share": 0,
            "symbol_share": 1 / 33,
            "non_ascii_share": 2 / 33,
            "words": 9,
            "word_length": 24 / 9,
            "short_word_share": 6 / 9,
            "distinct_word_share": 4 / 9,
            "top_word_share": 4 / 9,
            "stutter_share": 2 / 9,
            "repeated_trigram_share": 2 / 9,
            "words_per_line": 3,
            "repeated_line_share": 1 / 3,
            "finished_line_share": 1 / 3,
        }
    )
    assert not features[:, 2].any()


def test_pairwise_term_learns_interaction_missed_by_main_effects():
    samples = np.random.default_rng(0).uniform(-1, 1, (5, 6_000))
    samples[4] = 7
    labels = (samples[1] * samples[3] > 0).astype(int)

    def fit_and_evaluate(pairs):
        model = AdditiveModel.fit(
            samples[:, :4_000], labels[:4_000], BoostingConfig(pairs=pairs)
        )
        return (
            model,
            ((model.probabilities(samples[:, 4_000:]) > 0.5) == labels[4_000:]).mean(),
        )

    pairwise_model, accuracy = fit_and_evaluate(pairs=1)
    assert pairwise_model.terms[-1].features == (1, 3)
    assert accuracy > 0.95 and fit_and_evaluate(pairs=0)[1] < 0.6


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    scores = collect_by_id(quality_scores(spark, medium_dir))
    labels = read_rows(medium_dir, "labels")
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scores.items()
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in scores.values()
    )
    held_out = [row for row in labels if scores[row["doc_id"]]["held_out"]]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    scores[r["doc_id"]]["predicted"] == label
                    for r in held_out
                    if r["quality"] == label
                ]
            )
            >= 0.9
        )

    for row in held_out:
        row["quality"] = 1 - row["quality"]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    docs_without_source = [
        document(row["doc_id"], row["text"], None) for row in read_rows(medium_dir)
    ]
    assert (
        collect_by_id(
            quality_scores(spark, write_documents(tmp_path, docs_without_source[::-1]))
        )
        == scores
    )


@pytest.mark.parametrize(
    "labels",
    [[], [(3, 1)], [(3, 1), (3, 0), (3, 0), (None, 1), (4, None), (5, 7), (0, 0)]],
)
def test_scores_edge_case_documents_with_sparse_or_invalid_labels(spark, labels):
    features_df = extract_document_features(
        make_documents_df(
            spark, make_documents(EDGE_CASE_TEXTS) + [document(None, "one")] * 2
        )
    )
    model = train_classifier(
        features_df, spark.createDataFrame(labels, "doc_id long, quality int")
    )
    scores = [score for _, score in values(score_documents(features_df, model))]
    assert len(scores) == len(EDGE_CASE_TEXTS) + 2 and all(
        0 < score < 1 for score in scores
    )
    assert labels or set(scores) == {0.5}
    assert (
        score_documents(
            extract_document_features(make_documents_df(spark, [])), model
        ).count()
        == 0
    )
