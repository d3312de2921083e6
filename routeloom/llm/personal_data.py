"""PII detection using validated regex patterns and a character-level tagger that generalises them.

The tagger is trained on labelled spans. Without manual annotations, pattern matches serve as weak labels.
Training augments them with realistic variations, so the tagger also detects what the patterns miss, such
as a phone number without its country code, an obfuscated address or a mistyped card number.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom.llm.batches import map_texts, select_sanitized_text, iter_text_slices
from routeloom.llm.partitioning import bounded_sample
from routeloom.llm.spans import (
    Pattern,
    find_spans,
    sort_spans,
    is_contained_in,
    to_span_lists,
)
from routeloom.llm.tagger import Tagger
from routeloom.llm.tagger_examples import (
    EXAMPLE_SCHEMA,
    extract_examples,
    generate_training_batches,
)
from routeloom.workspace import stage

MAX_EXAMPLES = 8_000
MIN_SPAN_LENGTH = 7

_LOCAL_PART = r"[A-Za-z0-9._%+-]"
_DOMAIN = r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_CARD = r"[0-9](?:[\x20-]?[0-9])+"
_CARD_CLUE = r"[0-9](?:[\x20-]?[0-9]){11}"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_WITHIN_TOKEN = re.compile("(?<=[A-Za-z0-9])[A-Za-z0-9]")


def _extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


def _has_card_length(match: re.Match) -> bool:
    return 12 <= len(_extract_digits(match)) <= 19


def _has_card_shape(match: re.Match) -> bool:
    match_with_context = match.string[max(match.start() - 1, 0) : match.end() + 1]
    return _has_card_length(match) and not any(map(str.isalpha, match_with_context))


def _passes_luhn(match: re.Match) -> bool:
    weighted = (
        int(digit) << index % 2
        for index, digit in enumerate(reversed(_extract_digits(match)))
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


def _is_ip_address(match: re.Match) -> bool:
    octets = (octet.lstrip("0") for octet in match[0].split("."))
    return bool(match[1]) and all((len(octet), octet) <= (3, "255") for octet in octets)


# The optional suffix groups consume a failed candidate once instead of rescanning it from every character.
PATTERNS = (
    Pattern("email", rf"{_LOCAL_PART}+({_DOMAIN})?", _DOMAIN, lambda match: match[1]),
    Pattern("ip", r"[0-9]+((?:\.[0-9]+){3})?", r"[0-9](?:\.[0-9]+){3}", _is_ip_address),
    Pattern(
        "card",
        _CARD,
        _CARD_CLUE,
        lambda match: _has_card_length(match) and _passes_luhn(match),
    ),
    Pattern(
        "phone", _PHONE, _PHONE, lambda match: 9 <= len(_extract_digits(match)) <= 15
    ),
)
# The tagger cannot validate a check digit, so its training labels only require the card number format.
_LABEL_PATTERNS = (
    *PATTERNS[:2],
    Pattern("card", _CARD, _CARD_CLUE, _has_card_shape),
    PATTERNS[3],
)
_LABEL_FIELDS = pa.schema({"kind": "string", "start": "int32", "end": "int32"})
_FIELDS = _LABEL_FIELDS.append(pa.field("by_pattern", "bool"))


def find_personal_data(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """Return the PII ``spans`` of each row, sorted by start offset.

    All pattern matches are included and flagged ``by_pattern``. If a tagger is given, it scans the full
    text and adds spans of at least ``MIN_SPAN_LENGTH`` characters, excluding those that are contained in
    a pattern match or that start or end mid-token.

    Rows are processed independently, so duplicates and null ids are preserved. Null or empty texts have
    no spans, and long texts are never truncated.
    """

    def detect_spans(texts: pa.StringArray) -> list[pa.Array]:
        spans = find_spans(PATTERNS, texts).assign(by_pattern=True)
        if tagger:
            tagged = tagger.tag(texts).assign(by_pattern=False)
            tagged = tagged[
                ~is_contained_in(tagged, spans)
                & (tagged["end"] - tagged["start"] >= MIN_SPAN_LENGTH)
            ]
            spans = sort_spans(
                pd.concat([spans, tagged[~_splits_token(texts, tagged)]])
            )
        return [to_span_lists(spans, len(texts), _FIELDS)]

    return map_texts(
        docs,
        detect_spans,
        "spans array<struct<kind: string, start: int, end: int, by_pattern: boolean>>",
    )


def pattern_labels(docs: DataFrame) -> DataFrame:
    """Return each row's ``text`` and pattern-matched ``spans`` for use as training labels."""

    def label_batch(texts: pa.StringArray) -> list[pa.Array]:
        return [
            texts,
            to_span_lists(
                find_spans(_LABEL_PATTERNS, texts), len(texts), _LABEL_FIELDS
            ),
        ]

    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    return map_texts(docs, label_batch, schema, carry=())


def train_tagger(
    labelled_df: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    steps: int = 400,
    hidden_size: int = 10,
    seed: int = 0,
) -> Tagger | None:
    """Train a tagger on rows of ``text`` and ``spans``, where each span has a ``kind``, ``start`` and ``end``.

    Executors extract short positive examples around the spans and negative examples from the text between
    them. Only a hash sample of at most ``max_examples`` distinct examples, half positive and half negative,
    is collected to the driver. The positive quota is split evenly across kinds, with unused quota from rare
    kinds reallocated to the others. Every kind gets at least one example. If spans overlap, only the first
    is used, and incomplete spans are ignored. Return ``None`` if there are no spans.
    """

    def extract_example_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for labels, texts in iter_text_slices(batches):
            pairs = zip(texts.to_pylist(), labels["spans"].to_pylist())
            rows = [
                row
                for text, spans in pairs
                for row in extract_examples(text, spans, zlib.crc32(text.encode()))
            ]
            yield pa.RecordBatch.from_pylist(rows, EXAMPLE_SCHEMA)

    columns = EXAMPLE_SCHEMA.names
    schema = ", ".join(f"{name} string" for name in columns)
    examples_df = stage(
        select_sanitized_text(labelled_df, "spans")
        .mapInArrow(extract_example_batches, schema)
        .distinct()
    )

    def sample_examples(kind: str | None, limit: int) -> Sequence[dict]:
        return (
            bounded_sample(
                examples_df.where(F.col("kind").eqNullSafe(kind)), limit, *columns
            )
            .toArrow()
            .to_pylist()
        )

    kind_counts = examples_df.dropna(subset="kind").groupBy("kind").count().toArrow()
    kinds = kind_counts.sort_by([("count", "ascending"), ("kind", "ascending")])[
        "kind"
    ].to_pylist()
    positives = []
    for index, kind in enumerate(kinds):
        positives += sample_examples(
            kind, max(1, (max_examples // 2 - len(positives)) // (len(kinds) - index))
        )
    if not positives:
        return None
    rng = np.random.default_rng(seed)
    tagger = Tagger.untrained(
        sorted({example["kind"] for example in positives}), hidden_size, 5, rng
    )
    tagger.fit(
        generate_training_batches(
            positives, sample_examples(None, max_examples // 2), tagger.kinds, seed
        ),
        steps,
        rate=0.08,
    )
    return tagger


def _splits_token(texts: pa.StringArray, spans: pd.DataFrame) -> np.ndarray:
    """Return a mask of the spans that start or end between two ASCII alphanumeric characters."""
    text_by_row = {row: texts[row].as_py() for row in spans["row"].unique()}

    def is_mid_token(offset_col: str) -> np.ndarray:
        positions = zip(spans["row"], spans[offset_col])
        return np.array(
            [
                bool(_WITHIN_TOKEN.match(text_by_row[row], offset))
                for row, offset in positions
            ],
            bool,
        )

    return is_mid_token("start") | is_mid_token("end")
