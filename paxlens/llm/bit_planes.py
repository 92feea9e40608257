"""Bit-sliced Hamming distance search that compares 64 fingerprints per machine word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BITS = 64
# Interval, in planes, for pruning blocks whose fingerprints are all outside the radius.
PLANES_PER_CHECK = 8
COMPARISONS_PER_BATCH = 16_384

_ALL_ONES = ~np.uint64(0)


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose so that ``planes[b, k]`` holds bit ``b`` of the ``k``-th 64-fingerprint block."""
    bit_matrix = unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % BITS))).T
    return np.packbits(
        np.ascontiguousarray(bit_matrix), axis=1, bitorder="little"
    ).view("<u8")


def find_pairs_within_radius(
    fingerprints: np.ndarray, group_ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs ``i < j < group_ends[i]`` within Hamming distance ``radius``."""
    fingerprints = fingerprints.astype(np.uint64)
    planes = to_bit_planes(fingerprints)
    starts = np.arange(1, len(fingerprints) + 1)
    n_blocks = np.where(
        starts < group_ends, (group_ends - 1) // BITS - starts // BITS + 1, 0
    )
    all_probes = np.repeat(starts - 1, n_blocks)
    block_offsets = np.repeat(starts // BITS - (n_blocks.cumsum() - n_blocks), n_blocks)
    all_blocks = block_offsets + np.arange(len(all_probes))
    for offset in range(0, len(all_probes), COMPARISONS_PER_BATCH):
        probes, blocks = (
            a[offset : offset + COMPARISONS_PER_BATCH] for a in (all_probes, all_blocks)
        )
        base = blocks * BITS
        lane_masks = _lane_mask_from(probes + 1 - base) & ~_lane_mask_from(
            group_ends[probes] - base
        )
        matches, lane_masks = _match_within_radius(
            planes, fingerprints[probes], blocks, lane_masks, radius
        )
        match_idx, lane_idx = np.nonzero(unpack_bits(lane_masks))
        yield probes[matches][match_idx], base[matches][match_idx] + lane_idx


def _lane_mask_from(start: np.ndarray) -> np.ndarray:
    return np.where(
        start < BITS,
        _ALL_ONES << start.clip(0, BITS - 1).astype(np.uint64),
        np.uint64(0),
    )


def _match_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with its block's active lanes; return matching indices and lane masks.

    Distances are stored in vertical counters, one word per counter bit. The counters are
    initialized to overflow exactly when a distance exceeds the radius.
    """
    n_bits = max(1, radius.bit_length())
    bias = 2**n_bits - 1 - radius
    counter = [
        np.full(len(probes), _ALL_ONES * (bias >> d & 1), np.uint64)
        for d in range(n_bits)
    ]
    candidates = np.arange(len(probes))
    for bit in range(0, BITS, 2):
        a, b = (
            planes[i][blocks] ^ (probes >> i & 1) * _ALL_ONES for i in (bit, bit + 1)
        )
        # A carry-save adder consumes two planes at once; only the carry propagates to higher bits.
        partial_sum = a ^ b
        carry = a & b | partial_sum & counter[0]
        counter[0] ^= partial_sum
        for counter_bit in counter[1:]:
            counter_bit ^= carry
            carry &= ~counter_bit
        lane_masks = lane_masks & ~carry
        if (bit + 2) % PLANES_PER_CHECK == 0:
            active = np.flatnonzero(lane_masks)
            candidates, probes, blocks, lane_masks, *counter = (
                array[active]
                for array in (candidates, probes, blocks, lane_masks, *counter)
            )
            if not len(active):
                break
    return candidates, lane_masks
