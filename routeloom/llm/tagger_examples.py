"""Training example extraction and data augmentation for the character-level tagger.

An example is a ``value`` of some ``kind`` with the text ``before`` and ``after`` it. Negative examples
contain no span and have no kind.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from random import Random

import numpy as np
import pyarrow as pa

from routeloom.llm.tagger import bytes_to_symbols

EXAMPLE_SCHEMA = pa.schema(
    {"before": "string", "value": "string", "after": "string", "kind": "string"}
)
_CONTEXT = 32
_SEQUENCE_LENGTH = 64
_BATCH_SIZE = 96
_LETTERS = np.arange(ord("a"), ord("z") + 1)

# Regex (pattern, replacement) pairs that produce alternative formats for each kind of value.
_AUGMENTATION_RULES = {
    "email": [
        ("@", "[at]"),
        ("@", " [at] "),
        ("@", "(at)"),
        (r"\.?[0-9]+", ""),
        (r"@[^.]+\.(?=.*\.)", "@"),
    ],
    "phone": [
        (r"^\+[0-9]+ ", ""),
        (r"\(([0-9]+)\) ", r"\1-"),
        (r"[()]", ""),
        ("-", " "),
        (r"^\+", "+4"),
    ],
    "card": [(r"([0-9]{4})(?=[0-9])", r"\1 "), (r"([0-9]{4})(?=[0-9])", r"\1-")],
    "ip": [(r"\.[0-9]+$", ".1"), (r"\.[0-9]+\.", ".1."), (r"^[0-9]+", "10")],
}
# Number and symbol formats that are not PII. The tagger maps all digits to the same symbol.
_HARD_NEGATIVES = (
    "0",
    "00",
    "000",
    "0000",
    "00000",
    "000000",
    "0.0",
    "0.0.0",
    "00.00",
    "0,000",
    "000,000,000",
    "00%",
    "$00.00",
    "+0",
    "-00",
    "(0)",
    "(0000)",
    "[00]",
    "0000-0000",
    "0000-00-00",
    "00/00/0000",
    "00.00.0000",
    "00:00",
    "00:00:00",
    "0 00 0",
    "@name",
    "@",
    "example.org",
    "www.example.com",
    "file_00.txt",
    "e.g.",
    "(at home)",
    "0fa00c0",
    "a000000e00000d0b00cf000000000000ab0",
    "00bd000e-0c00-00fa-b000-0000000c00de",
)
_DELIMITER_PAIRS = [
    ("", "."),
    ("", ","),
    ("(", ")"),
    ("<", ">"),
    ('"', '"'),
    (": ", ";"),
]


def extract_examples(
    text: str, spans: Sequence[dict] | None, seed: int
) -> Iterator[dict]:
    """Yield a positive example per span, a negative at a seeded offset, and a negative near a digit, if any."""
    complete_spans = [
        span
        for span in spans or []
        if span and None not in (span["kind"], span["start"], span["end"])
    ]
    gaps, values, position = [], [], 0
    for start, end, kind in sorted(
        (span["start"], span["end"], span["kind"]) for span in complete_spans
    ):
        if position <= start < end <= len(text):
            gaps.append(text[position:start])
            values.append((text[start:end], kind))
            position = end
    gaps.append(text[position:])

    for before, (value, kind), after in zip(gaps, values, gaps[1:]):
        yield {
            "before": before[-_CONTEXT:],
            "value": value,
            "after": after[:_CONTEXT],
            "kind": kind,
        }
    gap_text = " ".join(gaps)
    random_offset = seed % (len(gap_text) + 1)
    digit_match = re.search("[0-9]", gap_text)
    for pos in (
        [random_offset, digit_match.start() + seed % _CONTEXT]
        if digit_match
        else [random_offset]
    ):
        yield {
            "before": gap_text[max(0, pos - _CONTEXT) : pos],
            "value": "",
            "after": gap_text[pos : pos + _CONTEXT],
        }


def generate_training_batches(
    positives: Sequence[dict],
    negatives: Sequence[dict],
    kinds: Sequence[str],
    seed: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of symbols and tags indefinitely, sampling kinds uniformly.

    Half of the sequences contain a value, often augmented. The rest replace the value with a hard
    negative or contain no value. Letters are permuted in every second sequence so that the tagger
    learns the format of a value instead of overfitting to the examples' small vocabulary.
    """
    random = Random(seed)
    examples_by_kind = defaultdict(list)
    for example in positives:
        examples_by_kind[example["kind"]].append(example)

    def sample_sequence() -> tuple[np.ndarray, np.ndarray]:
        kind_index = random.randrange(len(kinds))
        example = random.choice(examples_by_kind[kinds[kind_index]])
        random_value = random.random()
        if random_value < 0.5:
            return _build_tagged_sequence(
                example, _augment_value(example, random), 2 * kind_index + 1, random
            )
        if random_value < 0.7 or not negatives:
            return _build_tagged_sequence(
                example, random.choice(_HARD_NEGATIVES), 0, random
            )
        return _build_tagged_sequence(random.choice(negatives), "", 0, random)

    symbols, tags = (
        np.stack(part, axis=1)
        for part in zip(*(sample_sequence() for _ in range(100 * _BATCH_SIZE)))
    )
    rng = np.random.default_rng(seed)
    while True:
        batch_indices = rng.integers(symbols.shape[1], size=_BATCH_SIZE)
        batch = symbols.take(batch_indices, axis=1)
        symbol_map = np.arange(256, dtype=np.uint8)
        symbol_map[_LETTERS] = rng.permutation(_LETTERS)
        batch[:, ::2] = symbol_map[batch[:, ::2]]
        yield batch, tags.take(batch_indices, axis=1)


def _augment_value(example: dict, random: Random) -> str:
    value = example["value"]
    for pattern, replacement in _AUGMENTATION_RULES.get(example["kind"], []):
        if random.random() < 0.3:
            value = re.sub(pattern, replacement, value) or value
    return value


def _build_tagged_sequence(
    example: dict, value: str, begin_tag: int, random: Random
) -> tuple[np.ndarray, np.ndarray]:
    """Encode and tag a value at a random offset in its context. Overlong values are truncated in the middle."""
    if len(value) > _SEQUENCE_LENGTH:
        value = value[: _CONTEXT - 4] + value[4 - _CONTEXT :]
    opening, closing = (
        random.choice(_DELIMITER_PAIRS) if value and random.random() < 0.3 else ("", "")
    )
    start = random.randint(0, _SEQUENCE_LENGTH - len(value)) if value else _CONTEXT
    before = (example["before"] + opening).rjust(start)
    text = before[len(before) - start :] + value + closing + example["after"]
    tags = np.zeros(_SEQUENCE_LENGTH, np.uint8)
    if begin_tag:
        tags[start], tags[start + 1 : start + len(value)] = begin_tag, begin_tag + 1
    return (
        bytes_to_symbols(
            np.frombuffer(
                text.ljust(_SEQUENCE_LENGTH)[:_SEQUENCE_LENGTH].encode(), np.uint8
            )
        ),
        tags,
    )
