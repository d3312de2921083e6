"""Tests for the character-level PII tagger and regex patterns. All personal data is synthetic."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from routeloom.llm import crf
from routeloom.llm.personal_data import (
    PATTERNS,
    find_personal_data,
    pattern_labels,
    train_tagger,
)
from routeloom.llm.queries import personal_data_report
from routeloom.llm.spans import find_spans
from routeloom.llm.tagger import Tagger
from tests.comparison import records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    document,
    make_documents_df,
    make_documents,
    generate_text,
    read_rows,
    write_documents,
)
from tests.llm.patterns import (
    PERSONAL_DATA_PATTERNS,
    assert_report_matches_reference,
    find_reference_spans,
)

FRAGMENTS = [
    "a",
    "@",
    "b.c",
    ".",
    "1",
    ".25",
    "0255",
    "256",
    "1.2.3",
    "4242 4242 ",
    "4242",
    "+1 (",
    "-",
    " ",
    "é",
    "٣",
]


def as_tuples(spans):
    return list(spans.itertuples(index=False, name=None))


@pytest.fixture(scope="module")
def tagger(spark, medium_dir):
    return train_tagger(
        pattern_labels(
            spark.read.parquet(f"{medium_dir}/documents.parquet").filter("doc_id < 600")
        )
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_pattern_spans_match_reference_patterns(texts):
    expected = [
        (row, *span)
        for row, text in enumerate(texts)
        for span in find_reference_spans(PERSONAL_DATA_PATTERNS, text)
    ]
    assert as_tuples(find_spans(PATTERNS, pa.array(texts))) == expected


def test_crf_loss_and_viterbi_path_match_brute_force():
    rng = np.random.default_rng(1)
    lengths = np.array([2, 5, 1, 4])
    transitions = rng.normal(size=(3, 3))
    emissions = rng.normal(size=(lengths.sum(), 3))
    expected_tags = []
    for seq_emissions in np.split(emissions, np.cumsum(lengths)[:-1]):
        scores = {
            path: seq_emissions[np.arange(len(seq_emissions)), path].sum()
            + transitions[[0, *path], [*path, 0]].sum()
            for path in product(range(3), repeat=len(seq_emissions))
        }
        best_path = max(scores, key=scores.get)
        loss = crf.loss_and_gradients(
            seq_emissions[:, :, None], transitions, np.array(best_path)[:, None]
        )[0]
        assert loss == pytest.approx(
            np.logaddexp.reduce(list(scores.values())) - scores[best_path]
        )
        expected_tags += best_path
    assert crf.viterbi_decode(emissions, lengths, transitions).tolist() == expected_tags


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    initial_weights = Tagger.untrained(["a", "b"], 3, 2, rng).weights
    model = Tagger(
        ("a", "b"),
        {
            name: rng.normal(0, 0.5, array.shape)
            for name, array in initial_weights.items()
        },
    )
    batch = rng.integers(4, size=(7, 3)), rng.integers(5, size=(7, 3))
    loss, gradients = model.loss_and_gradients(*batch)
    for name, weights in model.weights.items():
        delta = rng.normal(0, 1e-7, weights.shape)
        perturbed_loss = Tagger(
            model.kinds, model.weights | {name: weights + delta}
        ).loss_and_gradients(*batch)[0]
        assert perturbed_loss - loss == pytest.approx(
            (gradients[name] * delta).sum(), rel=1e-3
        ), name


def test_margin_pruning_does_not_change_spans(monkeypatch):
    rng = np.random.default_rng(3)
    model = Tagger.untrained(["a", "b"], 6, 4, rng)
    model.weights["embedding"] *= 8
    model.weights["outputs"] *= 12
    model.weights["transitions"] += rng.uniform(-1, 1, (5, 5))
    texts = pa.array([generate_text(seed, 20 * seed) for seed in range(8)])
    spans_with_pruning = as_tuples(model.tag(texts))
    monkeypatch.setattr(
        crf, "outside_margins", lambda transitions: np.full(len(transitions), np.inf)
    )
    assert spans_with_pruning == as_tuples(model.tag(texts)) != []


def test_tagger_detects_held_out_spans_and_ignores_prose(tagger, medium_dir):
    texts = [row["text"] for row in read_rows(medium_dir) if row["doc_id"] >= 600]
    expected = set(as_tuples(find_spans(PATTERNS, pa.array(texts))))
    predicted = set(as_tuples(tagger.tag(pa.array(texts)).query("end - start >= 7")))
    assert len(predicted & expected) >= 0.9 * len(expected) > 10
    assert all(
        any(map(str.isdigit, texts[row][start:end])) for row, _, start, end in predicted
    )


def test_spans_are_not_split_at_window_boundaries(tagger):
    phone = "+1 (202) 555-0143"
    texts = [
        f"{'é ' * 300:.{prefix_length}} {phone} {generate_text(prefix_length)}"
        for prefix_length in range(280, 340)
    ]
    expected = [
        (row, "phone", text.index(phone), text.index(phone) + len(phone))
        for row, text in enumerate(texts)
    ]
    assert as_tuples(tagger.tag(pa.array(texts))) == expected


def test_tagger_detects_spans_missed_by_patterns(spark, tagger):
    expected_kinds = {
        "(202) 555-0143": "phone",
        "ann.12[at]mail.example.com": "email",
        "4242 4242 4242 4243": "card",
    }
    values = [*expected_kinds, "1999", "2024-03-25", "version 3.1", "1,200"]
    rows = make_documents(
        [
            f"{generate_text(n, 8)} {value} {generate_text(-n, 8)}"
            for n, value in enumerate(values)
        ]
        + EDGE_CASE_TEXTS
    )
    actual = records(
        find_personal_data(
            make_documents_df(spark, rows + [document(None, None)] * 2), tagger
        )
    )
    assert len(actual) == len(rows) + 2
    spans = [
        (rows[row["doc_id"]]["text"], span) for row in actual for span in row["spans"]
    ]
    assert {
        text[span["start"] : span["end"]]: span["kind"] for text, span in spans
    } == expected_kinds


def test_tagger_learns_new_entity_type_from_custom_labels(spark):
    rows = [
        (
            f"{generate_text(n, 6):30.30} ID#{n:05} {generate_text(-n, 9)}",
            [("badge", 31, 39), (None, 0, 2)],
        )
        for n in range(40)
    ]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    model = train_tagger(
        spark.createDataFrame([*rows, (None, None)], schema), steps=100
    )
    assert as_tuples(model.tag(pa.array(["a note on ID#70707 in short"]))) == [
        (0, "badge", 10, 18)
    ]


def test_training_includes_rare_entity_types(spark):
    rare_texts = ["call +1 202 555 0143", "host 192.0.2.7", "pay 4242 4242 4242 4242"]
    texts = [f"write to ann{n}@example.com" for n in range(60_000)] + rare_texts
    labelled_df = pattern_labels(make_documents_df(spark, make_documents(texts)))
    assert list(train_tagger(labelled_df, max_examples=40, steps=1).kinds) == [
        "card",
        "email",
        "ip",
        "phone",
    ]
    assert labelled_df.filter("size(spans) > 0").count() == len(texts)


def test_report_matches_reference_spans(spark, small_dir):
    assert_report_matches_reference(
        collect_by_id(personal_data_report(spark, small_dir)),
        read_rows(small_dir),
        PERSONAL_DATA_PATTERNS,
    )


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS], ids=["no rows", "no spans"])
def test_report_has_no_spans_without_training_examples(spark, tmp_path, texts):
    report = records(
        personal_data_report(spark, write_documents(tmp_path, make_documents(texts)))
    )
    assert [row["spans"] for row in report] == [""] * len(texts)
