"""Hamming-radius search over 64-bit fingerprints stored as bit planes (a bit-sliced layout).

Word ``k`` of plane ``p`` holds bit ``p`` of fingerprints ``64 k`` to ``64 k + 63``, which form a *block*.
A *probe* compares one query fingerprint with one block. Its 64 distance counters are also bit-sliced,
one word per counter bit, so a few bitwise operations update all of them in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from routeloom.llm.batches import chunk_by_size, positions_within_runs

LANES = 64
_ALL_LANES = np.uint64(2**LANES - 1)
_PROBES_PER_BATCH = 1 << 15
_PRUNE_INTERVAL_PLANES = 8


def find_pairs_within_radius(
    fingerprints: np.ndarray, bucket_ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in batches, all index pairs ``i < j < bucket_ends[i]`` with Hamming distance at most ``radius``."""
    planes = to_bit_planes(fingerprints)
    query_indices = np.flatnonzero(bucket_ends > np.arange(len(fingerprints)) + 1)
    first_block = (query_indices + 1) // LANES
    block_count = (bucket_ends[query_indices] - 1) // LANES - first_block + 1
    for chunk in chunk_by_size(block_count, _PROBES_PER_BATCH):
        query_idx = np.repeat(query_indices[chunk], block_count[chunk])
        block_idx = np.repeat(
            first_block[chunk], block_count[chunk]
        ) + positions_within_runs(block_count[chunk])
        lane_mask = _low_lanes_mask(
            bucket_ends[query_idx] - block_idx * LANES
        ) & ~_low_lanes_mask(query_idx + 1 - block_idx * LANES)
        probe_idx, lane_mask = _filter_within_radius(
            planes, fingerprints[query_idx], block_idx, lane_mask, radius
        )
        match_idx, lane_idx = np.nonzero(_unpack_bits(lane_mask))
        yield query_idx[probe_idx[match_idx]], block_idx[
            probe_idx[match_idx]
        ] * LANES + lane_idx


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose unsigned fingerprints into 64 planes with one word per block."""
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES)))
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(
        "<u8"
    )


def _filter_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    block_idx: np.ndarray,
    lane_mask: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of probes with at least one match within ``radius``.

    Counters start at their maximum value minus ``radius``, so an overflow means the distance exceeds the
    radius. A probe is pruned once all its lanes have overflowed.
    """
    counter_bits = max(1, radius.bit_length())
    initial_count = 2**counter_bits - 1 - radius
    counter = [
        np.full(len(queries), _ALL_LANES * (initial_count >> bit & 1))
        for bit in range(counter_bits)
    ]
    probe_idx = np.arange(len(queries))
    for plane in range(0, len(planes), 2):
        a, b = (
            planes[p][block_idx] ^ (queries >> p & 1) * _ALL_LANES
            for p in (plane, plane + 1)
        )
        # A carry-save adder processes two planes at once and propagates a single carry.
        partial_sum = counter[0] ^ a
        counter[0], carry = partial_sum ^ b, counter[0] & a | partial_sum & b
        for bit in range(1, counter_bits):
            counter[bit], carry = counter[bit] ^ carry, counter[bit] & carry
        lane_mask = lane_mask & ~carry
        if (plane + 2) % _PRUNE_INTERVAL_PLANES == 0:
            active_idx = np.flatnonzero(lane_mask)
            probe_idx, queries, block_idx, lane_mask, *counter = (
                x[active_idx]
                for x in (probe_idx, queries, block_idx, lane_mask, *counter)
            )
    return probe_idx, lane_mask


def _low_lanes_mask(num_lanes: np.ndarray) -> np.ndarray:
    partial_mask = (
        np.uint64(1) << np.clip(num_lanes, 0, LANES - 1).astype(np.uint64)
    ) - np.uint64(1)
    return np.where(num_lanes >= LANES, _ALL_LANES, partial_mask)


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        words.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )
