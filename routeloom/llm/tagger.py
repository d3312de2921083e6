"""A character-level BiLSTM-CRF tagger: the LSTM computes emission scores and the CRF scores tag transitions.

Tags follow the BIO scheme: for kind ``k``, tag ``2 k + 1`` begins a span and ``2 k + 2`` continues it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from routeloom.llm import crf, lstm
from routeloom.llm.batches import (
    sizes_to_offsets,
    positions_within_runs,
    is_utf8_start_byte,
    utf8_bytes,
)
from routeloom.llm.spans import to_span_table

WINDOW = 384
MARGIN = 32
_WINDOWS_PER_BATCH = 768
_DIRECTIONS = (slice(None), slice(None, None, -1))
_BLANK = ord(" ")
_MAX_TRANSITION = 1.0
# Each character is represented by its first UTF-8 byte, which indicates the script for non-ASCII text.
# Digits are normalised to "0" and whitespace to a space.
_SYMBOLS = np.frombuffer(
    bytes.maketrans(b"123456789\t\n\x0b\x0c\r", b"000000000     "), np.uint8
)


def bytes_to_symbols(data: np.ndarray) -> np.ndarray:
    """Convert UTF-8 bytes to tagger input symbols, one per code point."""
    return _SYMBOLS[data[is_utf8_start_byte(data)]]


@dataclass(frozen=True)
class Tagger:
    """A BiLSTM-CRF model, defined by the span ``kinds`` it predicts and its named ``weights`` arrays."""

    kinds: tuple[str, ...]
    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(
        cls,
        kinds: Sequence[str],
        hidden_size: int,
        embedding_dim: int,
        rng: np.random.Generator,
    ) -> Tagger:
        """Initialise random weights, with positive biases for the forget gate and the outside tag."""
        num_tags = 2 * len(kinds) + 1
        weights = {
            "embedding": rng.normal(0, 0.3, (embedding_dim, len(_SYMBOLS))),
            "cells": rng.normal(
                0,
                0.5 / np.sqrt(hidden_size + embedding_dim),
                (2, 4 * hidden_size, hidden_size + embedding_dim + 1),
            ),
            "outputs": rng.normal(0, 0.3, (2, num_tags, hidden_size)),
            "bias": 3.0 * (np.arange(num_tags) == crf.OUTSIDE)[:, None],
            "transitions": np.zeros((num_tags, num_tags)),
        }
        weights["cells"][:, hidden_size : 2 * hidden_size, -1] += 0.75
        return cls(
            tuple(kinds),
            {name: array.astype(np.float32) for name, array in weights.items()},
        )

    def fit(
        self, batches: Iterator[tuple[np.ndarray, np.ndarray]], steps: int, rate: float
    ) -> None:
        """Train with Adam on batches of symbols and tags, both shaped ``(step, sequence)``.

        Transition scores are clipped so that confident emissions let most characters skip Viterbi decoding.
        """
        first_moments, second_moments = (
            {name: np.zeros_like(w) for name, w in self.weights.items()}
            for _ in range(2)
        )
        for step, (symbols, tags) in zip(range(1, steps + 1), batches):
            gradients = self.loss_and_gradients(symbols, tags)[1]
            grad_norm = np.sqrt(
                sum((gradient**2).sum() for gradient in gradients.values())
            )
            learning_rate = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for name, gradient in gradients.items():
                gradient = gradient / max(grad_norm, tags.shape[1])
                first_moments[name] += 0.1 * (gradient - first_moments[name])
                second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
                denominator = np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-6
                self.weights[name] -= (
                    learning_rate * first_moments[name] / (1 - 0.9**step) / denominator
                )
            self.weights["transitions"] = self.weights["transitions"].clip(
                -_MAX_TRANSITION, _MAX_TRANSITION
            )

    def loss_and_gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, dict[str, np.ndarray]]:
        """Return the CRF loss for a batch and its gradient with respect to each weight array."""
        weights = self.weights
        emissions, caches = self.emissions(symbols, remember=True)
        loss, grad_emissions, grad_transitions = crf.loss_and_gradients(
            emissions, weights["transitions"], tags
        )

        grad_outputs, grad_cells, grad_inputs = [], [], 0
        for direction, cache, cell, output in zip(
            _DIRECTIONS, caches, weights["cells"], weights["outputs"]
        ):
            grad_outputs.append(
                (grad_emissions[direction] @ cache.states.swapaxes(1, 2)).sum(axis=0)
            )
            grad_cell, grad_cell_inputs = lstm.backward(
                cell, cache, output.T @ grad_emissions[direction]
            )
            grad_cells.append(grad_cell)
            grad_inputs = grad_inputs + grad_cell_inputs[direction]
        grad_features = grad_inputs.swapaxes(0, 1)
        return loss, {
            "embedding": np.stack(
                [
                    np.bincount(symbols.ravel(), grad.ravel(), len(_SYMBOLS))
                    for grad in grad_features
                ]
            ),
            "cells": np.stack(grad_cells),
            "outputs": np.stack(grad_outputs),
            "bias": grad_emissions.sum(axis=(0, 2))[:, None],
            "transitions": grad_transitions,
        }

    def emissions(
        self, symbols: np.ndarray, remember: bool = False
    ) -> tuple[np.ndarray, list[lstm.ForwardCache]]:
        """Return emission scores shaped ``(step, tag, sequence)`` and the LSTM cache for each direction."""
        inputs = (
            self.weights["embedding"].take(symbols, axis=1, mode="clip").swapaxes(0, 1)
        )
        caches = [
            lstm.forward(w, inputs[direction], remember)
            for direction, w in zip(_DIRECTIONS, self.weights["cells"])
        ]
        scores, reverse_scores = (
            output @ cache.states
            for output, cache in zip(self.weights["outputs"], caches)
        )
        scores += reverse_scores[::-1]
        scores += self.weights["bias"]
        return scores, caches

    def tag(
        self, texts: pa.StringArray, window_size: int = WINDOW, margin: int = MARGIN
    ) -> pd.DataFrame:
        """Predict spans over the full length of each text.

        The LSTM runs on overlapping windows, and each character is scored by the window that gives it
        ``margin`` characters of context on both sides. A single Viterbi path is then decoded per text, so
        windows cannot produce conflicting tags and a span may cross any number of windows.
        """
        stride = window_size - 2 * margin
        padded, text_starts, lengths = _concat_with_padding(texts, stride, margin)
        window_counts = -(-lengths // stride)
        core_starts = np.repeat(
            text_starts, window_counts
        ) + stride * positions_within_runs(window_counts)

        positions = [np.empty(0, np.int64)]
        scores = [np.empty((0, len(self.weights["bias"])), np.float32)]
        for batch_start in range(0, len(core_starts), _WINDOWS_PER_BATCH):
            starts = core_starts[batch_start : batch_start + _WINDOWS_PER_BATCH]
            symbols = np.ascontiguousarray(
                sliding_window_view(padded, window_size)[starts - margin].T
            )
            core_scores = self.emissions(symbols)[0][margin : window_size - margin]
            sequence, step = np.nonzero(self._is_undecided(core_scores).T)
            positions.append(starts[sequence] + step)
            scores.append(core_scores[step, :, sequence])

        positions = np.concatenate(positions)
        scores = np.concatenate(scores)
        rows = np.searchsorted(text_starts, positions, "right") - 1
        offsets = positions - text_starts[rows]
        in_text = offsets < lengths[rows]
        return self._decode(rows[in_text], offsets[in_text], scores[in_text])

    def _is_undecided(self, emissions: np.ndarray) -> np.ndarray:
        margins = crf.outside_margins(self.weights["transitions"])
        return (emissions[:, 1:] + margins[1:, None]).max(axis=1) >= emissions[
            :, crf.OUTSIDE
        ]

    def _decode(
        self, rows: np.ndarray, offsets: np.ndarray, scores: np.ndarray
    ) -> pd.DataFrame:
        """Return the spans on the Viterbi path, given scores for all characters that could belong to a span."""
        is_segment_start = np.diff(rows << 32 | offsets, prepend=-2) != 1
        segment_lengths = np.diff(np.flatnonzero(is_segment_start), append=len(rows))
        tags = crf.viterbi_decode(
            scores, segment_lengths, self.weights["transitions"]
        ).astype(np.int64)

        kind_ids = (tags - 1) // 2
        starts = np.flatnonzero(
            is_segment_start | (tags % 2 == 1) | (np.diff(kind_ids, prepend=-1) != 0)
        )
        span_lengths = np.diff(starts, append=len(tags))
        starts, span_lengths = (
            starts[kind_ids[starts] >= 0],
            span_lengths[kind_ids[starts] >= 0],
        )
        kind_names = np.array(self.kinds, object)[kind_ids[starts]]
        return to_span_table(
            zip(
                rows[starts],
                kind_names,
                offsets[starts],
                offsets[starts] + span_lengths,
            )
        )


def _concat_with_padding(
    texts: pa.StringArray, stride: int, margin: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Concatenate the symbols of all texts, padding with spaces so that no window covers two texts."""
    data, offsets = utf8_bytes(texts)
    sequences = [
        bytes_to_symbols(data[start:end]) for start, end in zip(offsets, offsets[1:])
    ]
    lengths = np.array([len(sequence) for sequence in sequences], np.int64)
    starts = sizes_to_offsets(lengths + stride + margin) + margin
    padded = np.full(starts[-1], _BLANK, np.uint8)
    for start, sequence in zip(starts, sequences):
        padded[start : start + len(sequence)] = sequence
    return padded, starts[:-1], lengths
