"""Document-level text statistics, vectorised over a batch."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from routeloom.llm.batches import utf8_bytes

_BYTE_CLASSES = {
    "lower_share": string.ascii_lowercase.encode(),
    "upper_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "stop_share": b".,;:",
    "exclamation_share": b"!?",
    "symbol_share": b"#$%&*+<=>@\\^_`{|}~",
    "non_ascii_share": bytes(range(128, 256)),
}
FEATURES = (
    *_BYTE_CLASSES,
    "words",
    "word_length",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_trigram_share",
    "words_per_line",
    "repeated_line_share",
    "finished_line_share",
)
_MAX_SHORT_WORD_LENGTH = 3
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_features(texts: pa.StringArray) -> np.ndarray:
    """Return a ``(len(FEATURES), len(texts))`` feature matrix. Ratios with a zero denominator are zero."""
    features = _byte_features(texts) | _word_features(texts)
    features |= _line_features(texts, features["words"])
    return np.stack([features[name] for name in FEATURES]).astype(np.float32)


def _byte_features(texts: pa.StringArray) -> dict[str, np.ndarray]:
    data, offsets = utf8_bytes(texts)
    counts = np.stack(
        [
            np.bincount(data[start:end], minlength=256)
            for start, end in zip(offsets, offsets[1:])
        ]
    )
    lengths = np.diff(offsets)
    return {
        name: _safe_ratio(counts[:, list(members)].sum(axis=1), lengths)
        for name, members in _BYTE_CLASSES.items()
    }


def _word_features(texts: pa.StringArray) -> dict[str, np.ndarray]:
    words, row_ids = _flatten_non_empty(pc.ascii_split_whitespace(texts))
    word_ids = words.dictionary_encode().indices.to_numpy()
    word_lengths = pc.binary_length(words).to_numpy()

    def sum_by_text(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, len(texts))

    keys = row_ids << 32 | word_ids
    distinct_keys, frequencies = np.unique(keys, return_counts=True)
    max_frequencies = np.zeros(len(texts), np.int64)
    np.maximum.at(max_frequencies, distinct_keys >> 32, frequencies)

    trigrams = word_ids[:-2].astype(np.uint64)
    for next_word_ids in (word_ids[1:-1], word_ids[2:]):
        trigrams = (
            trigrams * _ODD_MULTIPLIER + next_word_ids.astype(np.uint64)
        ) * _ODD_MULTIPLIER
    trigrams = np.sort(
        (row_ids[2:] << 40 | (trigrams >> 24).astype(np.int64))[
            row_ids[:-2] == row_ids[2:]
        ]
    )

    word_counts = sum_by_text(row_ids)
    return {
        "words": word_counts,
        "word_length": _safe_ratio(sum_by_text(row_ids, word_lengths), word_counts),
        "short_word_share": _safe_ratio(
            sum_by_text(row_ids, word_lengths <= _MAX_SHORT_WORD_LENGTH), word_counts
        ),
        "distinct_word_share": _safe_ratio(
            sum_by_text(distinct_keys >> 32), word_counts
        ),
        "top_word_share": _safe_ratio(max_frequencies, word_counts),
        "stutter_share": _safe_ratio(
            sum_by_text(_adjacent_duplicates(keys) >> 32), word_counts
        ),
        "repeated_trigram_share": _safe_ratio(
            sum_by_text(_adjacent_duplicates(trigrams) >> 40), word_counts
        ),
    }


def _line_features(
    texts: pa.StringArray, word_counts: np.ndarray
) -> dict[str, np.ndarray]:
    lines, row_ids = _flatten_non_empty(pc.split_pattern(texts, "\n"))
    data, offsets = utf8_bytes(lines)
    line_counts = np.bincount(row_ids, minlength=len(texts))
    duplicate_rows = (
        _adjacent_duplicates(
            np.sort(row_ids << 32 | lines.dictionary_encode().indices.to_numpy())
        )
        >> 32
    )
    has_end_punctuation = np.isin(data[offsets[1:] - 1], list(b'.!?"'))
    return {
        "words_per_line": _safe_ratio(word_counts, line_counts),
        "repeated_line_share": _safe_ratio(
            np.bincount(duplicate_rows, minlength=len(texts)), line_counts
        ),
        "finished_line_share": _safe_ratio(
            np.bincount(row_ids, has_end_punctuation, len(texts)), line_counts
        ),
    }


def _flatten_non_empty(lists: pa.ListArray) -> tuple[pa.StringArray, np.ndarray]:
    values = lists.flatten()
    is_non_empty = pc.not_equal(values, "")
    return (
        values.filter(is_non_empty),
        lists.value_parent_indices().filter(is_non_empty).to_numpy(),
    )


def _adjacent_duplicates(keys: np.ndarray) -> np.ndarray:
    return keys[1:][keys[1:] == keys[:-1]]


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
