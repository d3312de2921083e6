"""A minimal perfect hash for 256-bit digests, using under four bits per key.

Implements the bit array cascade (BBHash) of Limasset, Rizk, Chikhi and Peterlongo, "Fast and scalable minimal
perfect hashing for massive key sets" (2017). At each level, a key with no collision sets its cell's bit;
colliding keys move on to the next level. A key's slot is its rank: the number of set bits before its own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from routeloom.llm.batches import sizes_to_offsets

_CELLS_PER_KEY = 2
_MAX_LEVELS = 64
# Multipliers from the SplitMix64 finalizer.
_MIXERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


@dataclass(frozen=True)
class PerfectHash:
    """``bits`` holds all levels concatenated as 64-bit words; ``level_words`` is the number of words per level."""

    bits: np.ndarray
    level_words: list[int]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build a one-to-one mapping from ``n`` distinct keys, each a row of four uint64 values, to ``range(n)``."""
        levels: list[np.ndarray] = []
        while len(keys):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("the keys of a perfect hash must be distinct")
            n_cells = -(-_CELLS_PER_KEY * len(keys) // 64) * 64
            cells = _hash_to_cells(keys, len(levels), n_cells)
            has_single_key = np.bincount(cells, minlength=n_cells) == 1
            levels.append(np.packbits(has_single_key, bitorder="little").view("<u8"))
            keys = keys[~has_single_key[cells]]
        return cls(
            np.concatenate([np.empty(0, "<u8"), *levels]),
            [len(level) for level in levels],
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. An unknown key gets -1 or another key's slot, so callers must verify the match."""
        word_ranks = sizes_to_offsets(np.bitwise_count(self.bits))
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (offset, n_words) in enumerate(
            zip(sizes_to_offsets(self.level_words), self.level_words)
        ):
            word, bit = np.divmod(
                _hash_to_cells(keys[pending], level, 64 * n_words), 64
            )
            prefix_bits = self.bits[offset + word] << (63 - bit).astype(np.uint64)
            found = prefix_bits >> 63 == 1
            slots[pending[found]] = (
                word_ranks[offset + word] + np.bitwise_count(prefix_bits) - 1
            )[found]
            pending = pending[~found]
        return slots


def _hash_to_cells(keys: np.ndarray, level: int, n_cells: int) -> np.ndarray:
    state = np.full(len(keys), level, np.uint64)
    for word in keys.T:
        state ^= word
        for multiplier in _MIXERS:
            state = (state ^ state >> 29) * np.uint64(multiplier)
    return ((state >> 32) % np.uint64(n_cells)).astype(np.int64)
