"""Tests comparing encoding and decoding with the sentencepiece library. Inline texts are synthetic."""

import hashlib
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from routeloom.llm.agenda import MergeTable
from routeloom.llm.pieces import (
    DEFAULT_MODEL,
    Vocabulary,
    decode_documents,
    encode_documents,
)
from routeloom.llm.queries import token_digests
from tests.comparison import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    document,
    make_documents_df,
    make_documents,
    generate_text,
    read_rows,
    write_documents,
)

FRAGMENTS = [
    " ",
    "   ",
    "▁",
    "\n",
    "\r",
    "\t",
    "the",
    "in",
    "a",
    "é",
    "12",
    ");",
    "<s>",
    "<0x41>",
    "語",
    "\U0001f9ea",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=40).map(
    "".join
)


@pytest.fixture(scope="module")
def model():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def vocabulary(model):
    return Vocabulary(model)


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model)


@settings(deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_encode_matches_sentencepiece(vocabulary, library, texts):
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        library.encode(text) for text in texts
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.integers(0, 300) | st.sampled_from([0, 1, 2, 28705, 31999]), max_size=8
        ),
        min_size=1,
    )
)
def test_decode_matches_sentencepiece(vocabulary, library, ids):
    assert vocabulary.decode(pa.array(ids, pa.list_(pa.int32()))).to_pylist() == [
        library.decode(sequence) for sequence in ids
    ]


def test_tied_pairs_merge_left_to_right_at_any_length(vocabulary, library):
    texts = [
        unit * count
        for unit in (" ", "a", "=-", "語\U0001f9ea")
        for count in range(130)
    ]
    texts.append(generate_text(1, 3_000).replace(" ", ""))
    assert vocabulary.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_vectorized_and_heap_merges_apply_highest_score_first():
    merges = MergeTable(
        {"a": 0, "b": 1, "ab": 2, "ba": 3, "aba": 4}, np.array([0, 0, -2.0, -1.0, -3.0])
    )
    symbols = np.array([0, 1, 0, 1, 0, 1, 1])
    word_lengths = np.array([4, 2, 1])
    for long_word_threshold in (0, 99):
        assert merges.apply(symbols, word_lengths, long_word_threshold).tolist() == [
            4,
            -1,
            -1,
            1,
            2,
            -1,
            1,
        ]


def test_token_digests_match_sentencepiece(spark, medium_dir, tmp_path, library):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    texts = (
        [row["text"] for row in read_rows(medium_dir)] + EDGE_CASE_TEXTS + ["▁marked▁"]
    )
    expected = [
        (
            doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(library.decode(ids)),
        )
        for doc_id, ids in enumerate(library.encode([text or "" for text in texts]))
    ]
    assert (
        values(token_digests(spark, write_documents(tmp_path, make_documents(texts))))
        == expected
    )


def test_round_trip_handles_nulls_and_duplicates(spark, vocabulary):
    rows = make_documents(EDGE_CASE_TEXTS) + [document(None, "no id")] * 2
    decoded_df = decode_documents(
        encode_documents(make_documents_df(spark, rows), vocabulary), vocabulary
    )
    assert values(decoded_df, "doc_id", "decoded") == values(
        make_documents_df(spark, rows).fillna(""), "doc_id", "text"
    )
    assert encode_documents(make_documents_df(spark, []), vocabulary).count() == 0
    null_ids_df = spark.createDataFrame([(None,), ([None, 264],)], "ids array<int>")
    assert values(decode_documents(null_ids_df, vocabulary), "decoded") == [
        ("",),
        ("a",),
    ]


def test_encode_check_raises_on_sentencepiece_mismatch(vocabulary, monkeypatch):
    monkeypatch.setattr(MergeTable, "apply", lambda self, symbols, sizes: symbols)
    with pytest.raises(RuntimeError, match="differently"):
        vocabulary.encode(pa.array(["", "unmerged"]))


@pytest.mark.parametrize("place", [1, 63, 99])
def test_encode_check_detects_mismatch_at_any_batch_position(
    vocabulary, monkeypatch, place
):
    texts = [generate_text(n, 5) for n in range(100)]
    # Deliberately corrupt one decoded text to simulate a mismatch.
    decoded = pa.array([*texts[:place], "corrupted", *texts[place + 1 :]])
    monkeypatch.setattr(
        Vocabulary,
        "decode",
        lambda self, ids: decoded.take([encoded.index(sequence) for sequence in ids]),
    )
    encoded = list(vocabulary.encode(pa.array(texts), check=False))
    with pytest.raises(RuntimeError, match="differently"):
        vocabulary.encode(pa.array(texts))


def test_rejects_non_bpe_model(model):
    unigram_model = sentencepiece_model_pb2.ModelProto.FromString(model)
    unigram_model.trainer_spec.model_type = unigram_model.trainer_spec.UNIGRAM
    with pytest.raises(ValueError, match="BPE"):
        Vocabulary(unigram_model.SerializeToString())


def test_decode_does_not_join_bytes_across_control_tokens(vocabulary, library):
    ids = [[197, 1, 131], [215, 2, 184], [229, 133, 2, 175], [197, 131, 1], [1]]
    assert vocabulary.decode(pa.array(ids, pa.list_(pa.int32()))).to_pylist() == [
        library.decode(sequence) for sequence in ids
    ]
