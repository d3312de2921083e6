"""Encoding and decoding with a SentencePiece BPE vocabulary.

No piece spans a word and its trailing spaces, so each Arrow batch is split into words and BPE merges are
applied only to the distinct words. The batch is then validated against the sentencepiece library, which
re-encodes and decodes every text in full. Any mismatch fails the job.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from routeloom.llm.agenda import MergeTable
from routeloom.llm.batches import (
    to_list_array,
    strings_from_bytes,
    map_texts,
    sizes_to_offsets,
    is_utf8_start_byte,
    utf8_bytes,
)

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "▁"
_SPACE = ord(" ")
_NUM_CODE_POINTS = 0x110000


class Vocabulary:
    """A BPE model with byte fallback and no normalisation other than a dummy prefix space.

    Other models are rejected because their token ids could not be reproduced.
    """

    def __init__(self, model_bytes: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)
        _validate_model(model)
        piece_types = model.SentencePiece
        pieces = [
            (piece.piece.replace(SPACE_MARKER, " "), piece.type)
            for piece in model.pieces
        ]
        piece_to_id = {
            text: n
            for n, (text, kind) in enumerate(pieces)
            if kind == piece_types.NORMAL
        }
        byte_values = {
            n: int(text[1:-1], 16)
            for n, (text, kind) in enumerate(pieces)
            if kind == piece_types.BYTE
        }
        special_surfaces = {
            piece_types.CONTROL: "",
            piece_types.UNKNOWN: model.trainer_spec.unk_surface,
        }
        surfaces = [
            (
                bytes([byte_values[n]])
                if n in byte_values
                else special_surfaces.get(kind, text).encode()
            )
            for n, (text, kind) in enumerate(pieces)
        ]

        self._serialised = model_bytes
        self._merges = MergeTable(
            piece_to_id, np.array([piece.score for piece in model.pieces])
        )
        self._characters = {
            ord(text): n for text, n in piece_to_id.items() if len(text) == 1
        }
        self._byte_ids = np.array(sorted(byte_values, key=byte_values.get), np.int32)
        self._surfaces = pa.array(surfaces, pa.binary())
        self._opens_word = np.array(
            [text in piece_to_id and text[0] == " " for text, _ in pieces]
        )

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a model file, defaulting to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory.

        Only the driver reads the file; executors receive the vocabulary with their tasks.
        """
        return cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
        )

    @cached_property
    def character_counts(self) -> np.ndarray:
        """The number of characters that start in each token, indexed by token id."""
        data, offsets = utf8_bytes(self._surfaces)
        return np.diff(sizes_to_offsets(is_utf8_start_byte(data))[offsets])

    def encode(self, texts: pa.StringArray, check: bool = True) -> pa.ListArray:
        """Encode each text as token ids, without BOS or EOS tokens."""
        words, word_offsets = _split_words(texts)
        dictionary_array = words.dictionary_encode()
        distinct_word_tokens = self._encode_words(dictionary_array.dictionary)
        word_tokens = distinct_word_tokens.take(dictionary_array.indices)
        ids = to_list_array(
            word_tokens.values, word_tokens.offsets.to_numpy()[word_offsets]
        )
        if check:
            self._check_texts(texts, ids)
        return ids

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids. Control tokens produce no text, and invalid bytes become U+FFFD."""
        flat_ids = ids.flatten().to_numpy()
        list_offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        data, piece_offsets = utf8_bytes(self._surfaces.take(flat_ids))
        text_offsets = piece_offsets[list_offsets]
        # A UTF-8 sequence cannot span a control token, so invalidate any continuation byte directly after one.
        after_controls = piece_offsets[:-1][
            (np.diff(piece_offsets) == 0) & (piece_offsets[:-1] < len(data))
        ]
        if len(after_controls):
            data = data.copy()
            data[after_controls[data[after_controls] & 0xC0 == 0x80]] = 0xFF

        starts = text_offsets[:-1][np.diff(text_offsets) > 0]
        first_pieces = flat_ids[np.searchsorted(piece_offsets, starts, "right") - 1]
        dummy_prefix_offsets = starts[self._opens_word[first_pieces]]
        text_offsets -= np.searchsorted(dummy_prefix_offsets, text_offsets)
        raw = strings_from_bytes(
            np.delete(data, dummy_prefix_offsets), text_offsets
        ).view(pa.binary())
        try:
            return raw.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in raw.to_pylist()
            )
            return pa.array(
                [re.sub("[\udc80-\udcff]", "�", text) for text in escaped], pa.string()
            )

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Apply BPE merges to each word, then encode out-of-vocabulary characters with byte fallback."""
        code_points = np.frombuffer(
            utf8_bytes(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        word_lengths = pc.utf8_length(words).to_numpy()
        merged = self._merges.apply(self._symbols[code_points], word_lengths)

        is_oov = merged >= len(self._surfaces)
        oov_code_points = code_points[is_oov]
        id_counts = (merged >= 0).astype(np.int8)
        id_counts[is_oov] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], oov_code_points, "right"
        )
        ids = np.repeat(merged.astype(np.int32), id_counts)
        oov_bytes = np.frombuffer(
            oov_code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[ids >= len(self._surfaces)] = self._byte_ids[oov_bytes]
        return to_list_array(
            ids, sizes_to_offsets(id_counts)[sizes_to_offsets(word_lengths)]
        )

    def _check_texts(self, texts: pa.StringArray, ids: pa.ListArray) -> None:
        id_lists = map(np.ndarray.tolist, ids.to_numpy(zero_copy_only=False))
        for text, actual_ids, decoded in zip(
            texts.to_pylist(), id_lists, self.decode(ids).to_pylist()
        ):
            if actual_ids != self._library.encode(
                text
            ) or decoded != self._library.decode(actual_ids):
                raise RuntimeError(
                    "the sentencepiece library treats a text of this batch differently"
                )

    @cached_property
    def _symbols(self) -> np.ndarray:
        symbols = np.arange(_NUM_CODE_POINTS, dtype=np.int32) + len(self._surfaces)
        symbols[list(self._characters)] = list(self._characters.values())
        return symbols

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialised)


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    passthrough_cols: Sequence[str] = ("doc_id",),
    round_trip: bool = False,
    check: bool = True,
) -> DataFrame:
    """Return ``passthrough_cols`` and token ``ids`` for each row, plus the ``decoded`` text if ``round_trip``.

    Rows are processed independently without a shuffle, so duplicates and null ids are preserved. Null or
    empty texts produce no tokens, and long texts are never truncated.
    """

    def encode_batch(texts: pa.StringArray) -> list[pa.Array]:
        ids = vocabulary.encode(texts, check)
        return [ids, vocabulary.decode(ids)] if round_trip else [ids]

    return map_texts(
        docs,
        encode_batch,
        "ids array<int>, decoded string" if round_trip else "ids array<int>",
        passthrough_cols,
    )


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids`` into the ``decoded`` column. Nulls produce no text; unknown ids raise an error."""

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(vocabulary.decode, batches)

    return encoded_df.withColumn(
        "decoded", F.arrow_udf(decode_batches, "string")(F.array_compact("ids"))
    )


def _split_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Return all words with their leading spaces, and the offsets that delimit each text's words."""
    prefixes = pc.if_else(pc.equal(texts, ""), "", " ")
    prefixed_texts = pc.binary_join_element_wise(
        prefixes, pc.replace_substring(texts, SPACE_MARKER, " "), ""
    )
    data, text_offsets = utf8_bytes(prefixed_texts)
    is_space = data == _SPACE
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return strings_from_bytes(data, boundaries), np.searchsorted(
        boundaries, text_offsets
    )


def _validate_model(model: sentencepiece_model_pb2.ModelProto) -> None:
    trainer = model.trainer_spec
    normaliser = model.normalizer_spec
    piece_types = model.SentencePiece
    normal_pieces = {
        piece.piece for piece in model.pieces if piece.type == piece_types.NORMAL
    }
    requirements = {
        "the BPE type": trainer.model_type == trainer.BPE,
        "byte fallback": trainer.byte_fallback,
        "no character map": not normaliser.precompiled_charsmap
        + model.denormalizer_spec.precompiled_charsmap,
        "all spaces kept": normaliser.escape_whitespaces
        and not normaliser.remove_extra_whitespaces,
        "a leading space": normaliser.add_dummy_prefix
        and not trainer.treat_whitespace_as_suffix,
        "no custom pieces": not {piece_types.USER_DEFINED, piece_types.UNUSED}
        & {piece.type for piece in model.pieces},
        "no piece across words": not any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in normal_pieces
        ),
        "a piece for each character of a piece": set("".join(normal_pieces))
        <= normal_pieces,
    }
    if missing := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"the model must have {', '.join(missing)}")
