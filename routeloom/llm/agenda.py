"""Byte-pair encoding (BPE) merges, applied in vocabulary score order.

A word's merge candidates are the adjacent symbol pairs that form a vocabulary piece. The highest-scoring
pair is merged (leftmost on ties) and the resulting pairs become candidates, until none remain. Short
words are merged together in vectorized batches. Each iteration is linear in the word length, so very
long words use a priority queue instead; both paths produce the same result.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from functools import cached_property

import numpy as np
import pandas as pd

from routeloom.llm.batches import chunk_by_size, sizes_to_offsets

LONG_WORD_THRESHOLD = 96
_SYMBOLS_PER_BATCH = 1 << 17
_NO_MERGE = 2**31 - 1


class MergeTable:
    """Lookup table from a symbol pair to its merged piece and rank. The highest score has rank zero."""

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray):
        pair_to_piece_id = {
            ids[piece[:split]] << 32 | ids[piece[split:]]: piece_id
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        piece_ids = np.fromiter(pair_to_piece_id.values(), np.int64)
        self._pairs = pd.Index(np.fromiter(pair_to_piece_id, np.int64))
        # Unknown pairs get index -1, which selects the sentinel values appended here.
        self._pieces = np.append(piece_ids, -1)
        self._ranks = np.append(
            np.unique(-scores, return_inverse=True)[1][piece_ids], _NO_MERGE
        )

    def apply(
        self,
        symbols: np.ndarray,
        sizes: np.ndarray,
        long_word_threshold: int = LONG_WORD_THRESHOLD,
    ) -> np.ndarray:
        """Apply merges within consecutive words of the given sizes. Words must be non-empty.

        Returns an array as long as ``symbols``, with each piece ID at its start position and -1 elsewhere.
        """
        merged = np.full(len(symbols), -1)
        offsets = sizes_to_offsets(sizes)
        for word_idx in np.flatnonzero(sizes > long_word_threshold):
            span = slice(offsets[word_idx], offsets[word_idx + 1])
            merged[span] = self._merge_one(symbols[span].tolist())
        for chunk in chunk_by_size(sizes, _SYMBOLS_PER_BATCH):
            is_short = sizes[chunk] <= long_word_threshold
            positions = offsets[chunk.start] + np.flatnonzero(
                np.repeat(is_short, sizes[chunk])
            )
            self._merge_together(
                symbols[positions].astype(np.int64),
                positions,
                sizes[chunk][is_short],
                merged,
            )
        return merged

    def _merge_together(
        self,
        symbols: np.ndarray,
        positions: np.ndarray,
        sizes: np.ndarray,
        out: np.ndarray,
    ):
        def lookup_pairs(left: np.ndarray) -> np.ndarray:
            return self._pairs.get_indexer(symbols[left] << 32 | symbols[left + 1])

        # candidates[i] is the merge table index of the pair (symbols[i], symbols[i + 1]).
        candidates = np.append(lookup_pairs(np.arange(len(symbols) - 1)), -1)
        candidates[np.cumsum(sizes) - 1] = -1
        while len(sizes):
            offsets = sizes_to_offsets(sizes)
            best = np.minimum.reduceat(
                self._ranks[candidates] << 32 | np.arange(len(candidates)), offsets[:-1]
            )
            has_merge = best >> 32 != _NO_MERGE
            is_active = np.repeat(has_merge, sizes)
            finished_idx = np.flatnonzero(~is_active)
            out[positions[finished_idx]] = symbols[finished_idx]

            left = best[has_merge] & 0xFFFFFFFF
            symbols[left] = self._pieces[candidates[left]]
            candidates[left] = -1
            is_active[left + 1] = False
            active_idx = np.flatnonzero(is_active)
            symbols, positions, candidates = (
                symbols[active_idx],
                positions[active_idx],
                candidates[active_idx],
            )

            pos_in_word = left - offsets[:-1][has_merge]
            sizes = sizes[has_merge] - 1
            left = sizes_to_offsets(sizes)[:-1] + pos_in_word
            stale_idx = np.concatenate(
                [left[pos_in_word > 0] - 1, left[pos_in_word < sizes - 1]]
            )
            candidates[stale_idx] = lookup_pairs(stale_idx)

    def _merge_one(self, symbols: list[int]) -> list[int]:
        end = len(symbols)
        prev_idx = list(range(-1, end))
        next_idx = list(range(1, end + 1))
        heap: list[tuple[int, int, int, int]] = []

        def get_pair_key(left: int) -> int:
            return (
                symbols[left] << 32 | symbols[next_idx[left]]
                if left >= 0 and next_idx[left] < end
                else -1
            )

        def push_candidate(left: int) -> None:
            if entry := self._by_pair.get(pair_key := get_pair_key(left)):
                heapq.heappush(heap, (entry[0], left, entry[1], pair_key))

        for left in range(end):
            push_candidate(left)
        while heap:
            _, left, piece_id, pair_key = heapq.heappop(heap)
            if pair_key == get_pair_key(left):
                right = next_idx[left]
                symbols[left], symbols[right] = piece_id, -1
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_candidate(prev_idx[left])
                push_candidate(left)
        return symbols

    @cached_property
    def _by_pair(self) -> dict[int, tuple[int, int]]:
        return dict(
            zip(self._pairs.tolist(), zip(self._ranks.tolist(), self._pieces.tolist()))
        )
