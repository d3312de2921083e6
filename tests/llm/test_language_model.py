"""Tests for the maximum-entropy language model. The inline texts are synthetic."""

import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from routeloom.llm import language_model, maxent
from routeloom.llm.language_model import (
    TrainingConfig,
    score_documents,
    train_language_model,
)
from routeloom.llm.maxent import MaxEnt
from routeloom.llm.queries import language_model_scores
from tests.comparison import records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    document,
    make_documents_df,
    ascii_lowercase,
    make_documents,
    read_rows,
    words,
    write_documents,
)

END = " "


def tokens(row):
    return [*words(ascii_lowercase(row["text"])), END]


def test_counts_match_brute_force_and_model_beats_unigram_baseline_on_held_out_texts(
    spark, medium_dir, tmp_path
):
    rows = read_rows(medium_dir) + make_documents(EDGE_CASE_TEXTS * 2, first=5_000)
    scores = collect_by_id(
        language_model_scores(spark, write_documents(tmp_path, rows))
    )

    held_out = {
        row["doc_id"]
        for row in rows
        if zlib.crc32(str(row["doc_id"]).encode()) % 7 == 2
    }
    counts = Counter(
        token for row in rows if row["doc_id"] not in held_out for token in tokens(row)
    )
    total = counts.total()
    for row in rows:
        actual = scores[row["doc_id"]]
        frequencies = np.array([counts[token] for token in tokens(row)])
        assert (actual["held_out"], actual["train_tokens"]) == (
            row["doc_id"] in held_out,
            total,
        )
        assert (actual["n_tokens"], actual["n_known"]) == (
            len(frequencies),
            np.count_nonzero(frequencies),
        )
        assert actual["base_score"] == pytest.approx(
            np.log10((frequencies + 1) / (total + len(counts) + 1)).sum()
        )
        assert -math.inf < actual["score"] < 0
    gain = sum(
        scores[doc_id]["score"] - scores[doc_id]["base_score"] for doc_id in held_out
    )
    assert gain / sum(scores[doc_id]["n_tokens"] for doc_id in held_out) > 0.1


def test_probabilities_sum_to_one_and_context_does_not_leak_across_texts():
    rng = np.random.default_rng(0)
    model = MaxEnt.untrained(rng.uniform(1, 9, (4, 4)), hash_bits=8)
    model.weights[:] = rng.normal(size=model.weights.shape)
    symbols = np.array([[3, 9, 14, last] for last in range(16)])
    log_probs = model.log_probabilities(
        symbols.ravel(), np.tile(np.arange(4), 16)
    ).reshape(16, 4)
    assert np.exp(log_probs[:, 3]).sum() == pytest.approx(1, abs=1e-5)
    assert np.allclose(log_probs[:, :3], log_probs[0, :3], atol=1e-5)


def test_symbol_probability_is_split_among_words_by_frequency(spark, small_dir):
    docs_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    unigram_model = train_language_model(
        docs_df.filter("doc_id < 100"),
        TrainingConfig(rate=0, phases=1, common_words=700),
    )
    for row in records(score_documents(docs_df, unigram_model)):
        unseen_mass = 511 / (
            unigram_model.train_tokens + unigram_model.distinct_tokens + 1
        )
        assert row["score"] == pytest.approx(
            row["base_score"] - row["n_tokens"] * math.log10(1 + unseen_mass)
        )


def test_rare_word_join_produces_exact_counts(spark, small_dir):
    docs_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    models = [
        train_language_model(
            docs_df.filter("doc_id < 150"), TrainingConfig(width=4, common_words=n)
        )
        for n in (50, 10**6)
    ]
    assert len(models[0].lexicon.value["words"]) <= 50
    small_lexicon_scores, full_lexicon_scores = (
        collect_by_id(score_documents(docs_df, model)) for model in models
    )
    assert all(
        small_lexicon_scores[doc_id] == pytest.approx(full_lexicon_scores[doc_id])
        for doc_id in full_lexicon_scores
    )


def test_distributed_training_learns_dependency_two_tokens_back(spark, monkeypatch):
    def make_text(seed, templates):
        rng = Random(seed)
        return " ".join(
            rng.choice(templates).format(rng.randrange(40)) for _ in range(50)
        )

    correct_templates = ["if {} then", "either {} or"]
    swapped_templates = ["if {} or", "either {} then"]
    monkeypatch.setattr(language_model, "_TASKS_PER_SUM", 2)
    docs_df = make_documents_df(
        spark,
        make_documents([make_text(seed, correct_templates) for seed in range(600)]),
    ).repartition(4)
    model = train_language_model(
        docs_df, TrainingConfig(width=16, hash_bits=12, tokens_per_task=12_000)
    )
    scores = collect_by_id(
        score_documents(
            make_documents_df(
                spark,
                make_documents(
                    [make_text(-1, correct_templates), make_text(-1, swapped_templates)]
                ),
            ),
            model,
        )
    )
    assert scores[0]["score"] > scores[1]["score"] + 50


def test_distinguishes_similarly_spelled_uncommon_words_as_targets_and_context(spark):
    frequent_words = " ".join(f"w{n}" for n in range(600))
    phrases = ["red stone", "blue stove", "plate falls", "plane flies"]
    texts = [f"{frequent_words} {n}" for n in range(120)] + [
        f"{phrase} {n}" for phrase in phrases for n in range(100)
    ]
    model = train_language_model(make_documents_df(spark, make_documents(texts)))
    eval_docs = make_documents(["red stone", "red stove", "plate falls", "plane falls"])
    scores = collect_by_id(score_documents(make_documents_df(spark, eval_docs), model))
    assert scores[0]["score"] > scores[1]["score"] + 0.1
    assert scores[2]["score"] > scores[3]["score"] + 0.1


def test_recurring_words_have_unique_symbols_and_probabilities_sum_to_one(spark):
    vocabulary = [f"st{n}e" for n in range(700)] + [f"{n}" for n in range(300)]
    texts = [" ".join(vocabulary)] * 2 + ["seen once"]
    model = train_language_model(
        make_documents_df(spark, make_documents(texts)),
        TrainingConfig(width=4, common_words=10),
    )
    lexicon = model.lexicon.value
    word_symbols = language_model._lookup_tokens(pa.array([*vocabulary, ""]), lexicon)[
        0
    ]
    symbols = np.concatenate([word_symbols, lexicon["spelling_symbols"]])
    assert len(set(symbols)) == len(symbols)
    model.network.weights[:] = np.random.default_rng(0).normal(
        size=model.network.weights.shape
    )
    assert np.exp(
        model.network.log_probabilities(symbols, np.zeros(len(symbols)))
    ).sum() == pytest.approx(1, abs=1e-5)


def test_hash_bits_scale_with_corpus_size():
    assert [
        language_model._hash_bits(num_tokens) for num_tokens in (0, 4**11, 4**13, 4**16)
    ] == [17, 17, 19, 22]


def test_scores_are_defined_for_empty_training_set_null_ids_and_duplicates(spark):
    model = train_language_model(make_documents_df(spark, []))
    rows = records(
        score_documents(make_documents_df(spark, [document(None, "a b")] * 2), model)
    )
    assert [(row["n_tokens"], row["n_known"], row["base_score"]) for row in rows] == [
        (3, 0, 0.0)
    ] * 2
    assert rows[0]["perplexity"] == pytest.approx(512, rel=1e-4)
    assert score_documents(make_documents_df(spark, []), model).count() == 0


def test_gradient_updates_with_duplicate_indices_match_scatter_add():
    rng = np.random.default_rng(0)
    weights, gradient, steps = (
        rng.normal(size=shape).astype(np.float32)
        for shape in ((256, 4), (90, 4), (4, 90))
    )
    indices = rng.integers(0, 256, steps.shape)
    expected = weights.copy()
    np.add.at(expected, indices, gradient * steps[:, :, None])
    maxent._apply_gradient_updates(
        weights,
        indices,
        list(weights[indices]),
        steps,
        gradient,
        np.empty(256, np.int16),
    )
    assert np.array_equal(weights, expected)


def test_untrained_weights_are_not_broadcast(spark, monkeypatch):
    broadcast_values = []
    broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: broadcast_values.append(value) or broadcast(value),
    )
    train_language_model(
        make_documents_df(spark, make_documents(["a b a b"] * 4)),
        TrainingConfig(width=4, hash_bits=10, phases=1),
    )
    assert [
        len(value.weights) for value in broadcast_values if isinstance(value, MaxEnt)
    ] == [1]


def test_weight_deltas_are_compressed_losslessly():
    deltas = np.random.default_rng(0).normal(0, 0.05, (512, 32)).astype(np.float16)
    block = {
        name: value
        for name, (value,) in language_model._pack_deltas(
            0, deltas, np.ones(512)
        ).items()
    }
    assert len(block["change"]) < 0.9 * deltas.nbytes
    assert np.array_equal(language_model._unpack_deltas(block, 32)[0], deltas)
