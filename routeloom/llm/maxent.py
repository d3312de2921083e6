"""Numerical routines for a hashed maximum-entropy model with a class-factored softmax.

A symbol is predicted in two steps: its class, then its index within that class (Goodman, "Classes for
fast maximum entropy training", 2001). A symbol may be split into child symbols, which adds another step.
Each step is a softmax over ``width`` outcomes, whose logits are a fixed prior plus one weight row per
context feature. Features are hashed to rows (Mikolov et al., "Strategies for training large
scale neural network language models", 2011), so each token accesses only a few rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

# Lookback distances for each feature: a bigram, a trigram and two skip-bigrams.
FEATURES = ((1,), (1, 2), (2,), (3,))
_TOKENS_PER_BATCH = 2_048
_ALIGNMENT_BYTES = 128
_ODD_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class MaxEnt:
    """``weights`` has a power-of-two row count; ``priors`` has a row for the class softmax, then one per lower softmax.

    ``parents`` maps each softmax to the flat index of its parent outcome in ``priors``.
    """

    weights: np.ndarray
    priors: np.ndarray
    parents: np.ndarray

    @classmethod
    def untrained(
        cls, masses: np.ndarray, hash_bits: int, split_symbols: Sequence[int] = ()
    ) -> MaxEnt:
        """Build a context-independent model. ``masses`` has one row per class, then one per split symbol."""
        width = masses.shape[1]
        totals = masses.sum(axis=1)
        probs = np.vstack(
            [
                totals[:width] / totals[:width].sum(),
                masses / np.maximum(totals, 1e-30)[:, None],
            ]
        )
        priors = np.log(np.maximum(probs, 1e-30)).astype(np.float32)
        parents = np.concatenate(
            [[0], np.arange(width), np.asarray(split_symbols) + width]
        ).astype(np.uint32)
        return cls(np.zeros((1 << hash_bits, width), np.float32), priors, parents)

    def log_probabilities(
        self,
        symbols: np.ndarray,
        positions: np.ndarray,
        word_ids: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the natural log probability of each symbol, given its position in its text.

        Contexts are built from ``word_ids`` if provided, otherwise from the symbols themselves.
        """
        result = np.zeros(len(symbols))
        word_ids = symbols if word_ids is None else word_ids
        for tokens, _, _, targets, exp_logits in self._steps(
            symbols, positions, word_ids, shuffled=False
        ):
            result[tokens] += np.log(exp_logits.take(targets) / _row_sums(exp_logits))
        return result

    def learn(
        self,
        symbols: np.ndarray,
        positions: np.ndarray,
        word_ids: np.ndarray,
        uses: np.ndarray,
        learning_rate: float,
    ) -> None:
        """Apply gradient updates in place and accumulate per-row update counts in ``uses``.

        A row's learning rate decays with its update count, so the row approximates a running average.
        """
        scratch = np.empty(len(self.weights), np.int16)
        for _, rows, row_copies, targets, exp_logits in self._steps(
            symbols, positions, word_ids, shuffled=True
        ):
            gradient = exp_logits / -_row_sums(exp_logits)[:, None]
            gradient.ravel()[targets] += 1
            np.add.at(uses, rows.ravel(), np.float32(1))
            step_sizes = learning_rate / (
                1 + uses.take(rows) * (learning_rate / self.weights.shape[1])
            )
            _apply_gradient_updates(
                self.weights, rows, row_copies, step_sizes, gradient, scratch
            )

    def _steps(
        self,
        symbols: np.ndarray,
        positions: np.ndarray,
        word_ids: np.ndarray,
        shuffled: bool,
    ) -> Iterator[
        tuple[np.ndarray, np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]
    ]:
        """Yield token indices, weight row indices, row copies, targets and exp(logits) per batch and softmax level.

        A shuffled batch takes every n-th token, so it mixes tokens from many texts.
        """
        width = self.weights.shape[1]
        shift = 33 - len(self.weights).bit_length()
        contexts = _hash_contexts(word_ids, positions)
        indices = np.arange(len(symbols))
        buffers = np.empty(
            (len(FEATURES), _TOKENS_PER_BATCH, width), self.weights.dtype
        )
        n_batches = -(-len(symbols) // _TOKENS_PER_BATCH)
        for n in range(n_batches):
            tokens = (
                indices[n::n_batches]
                if shuffled
                else indices[n * _TOKENS_PER_BATCH : (n + 1) * _TOKENS_PER_BATCH]
            )
            hashes = np.ascontiguousarray(contexts.take(tokens, axis=0).T)
            nodes = symbols[tokens].astype(np.uint32) + width
            while len(tokens):
                softmax_ids, targets = np.divmod(nodes, width)
                rows = (_mix_hash(hashes + softmax_ids) >> shift).astype(np.intp)
                logits = self.priors.take(softmax_ids, axis=0)
                row_copies = list(buffers[:, : len(tokens)])
                for feature_rows, buffer in zip(rows, row_copies):
                    logits += self.weights.take(
                        feature_rows, axis=0, out=buffer, mode="clip"
                    )
                yield tokens, rows, row_copies, np.arange(
                    len(tokens)
                ) * width + targets, np.exp(logits, out=logits)
                non_root = np.flatnonzero(softmax_ids)
                tokens = tokens[non_root]
                hashes = hashes.take(non_root, axis=1)
                nodes = self.parents[softmax_ids[non_root]]


def aligned_copy(weights: np.ndarray) -> np.ndarray:
    """Return a cache-line-aligned copy, so that each row lookup touches as few cache lines as possible."""
    raw = np.empty(weights.nbytes + _ALIGNMENT_BYTES, np.uint8)
    copy = np.ndarray(
        weights.shape, weights.dtype, raw, -raw.ctypes.data % _ALIGNMENT_BYTES
    )
    copy[:] = weights
    return copy


def _apply_gradient_updates(
    weights: np.ndarray,
    rows: np.ndarray,
    row_copies: list[np.ndarray],
    step_sizes: np.ndarray,
    gradient: np.ndarray,
    scratch: np.ndarray,
) -> None:
    """Add each token's ``gradient``, scaled by ``step_sizes``, to its weight row for each feature.

    Scatter-adds are slow, so a row's first update is applied to its copy in ``row_copies`` and written
    back as a whole row. Only subsequent updates to the same row use a scatter-add.
    """
    flat_rows = rows.ravel()
    indices = np.arange(rows.size, dtype=scratch.dtype)
    # put() keeps the last value for a duplicate index, so write in reverse to keep the first occurrence.
    scratch.put(flat_rows[::-1], indices[::-1])
    first_indices = scratch.take(flat_rows)
    duplicates = np.flatnonzero(first_indices != indices)
    features, tokens = np.divmod(duplicates, len(gradient))
    first_tokens = first_indices.take(duplicates) % len(gradient)
    row_dtype = np.dtype((np.void, weights.strides[0]))
    for feature, updated in reversed(list(enumerate(row_copies))):
        updated += np.einsum("ij,i->ij", gradient, step_sizes[feature])
        feature_mask = features == feature
        updated.view(row_dtype).put(
            tokens[feature_mask],
            updated.view(row_dtype).take(first_tokens[feature_mask]),
        )
        weights.view(row_dtype).put(rows[feature], updated.view(row_dtype))

    # View each pair of weights as one complex number to halve the number of scatter-adds.
    pairs = weights.view(np.complex64)
    pair_indices = flat_rows.take(duplicates)[:, None] * pairs.shape[1] + np.arange(
        pairs.shape[1]
    )
    deltas = gradient.take(tokens, axis=0) * step_sizes.take(duplicates)[:, None]
    np.add.at(pairs.ravel(), pair_indices.ravel(), deltas.view(np.complex64).ravel())


def _hash_contexts(word_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a context hash per token and feature. Positions before the start of a text use a padding id."""
    distances = {distance for feature in FEATURES for distance in feature}
    lagged_ids = {
        n: (np.roll(word_ids, n).astype(np.uint32) + 1) * (positions >= n)
        for n in distances
    }
    contexts = np.empty((len(word_ids), len(FEATURES)), np.uint32)
    for idx, feature in enumerate(FEATURES):
        state = np.uint32(idx + 1 << 24)
        for distance in feature:
            state = _mix_hash(state + lagged_ids[distance])
        contexts[:, idx] = state
    return contexts


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _ODD_MULTIPLIER
    return (values ^ values >> 15) * _ODD_MULTIPLIER


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    return matrix @ np.ones(matrix.shape[1], matrix.dtype)
