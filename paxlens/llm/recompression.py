"""Recompression (Jeż, 2015): iteratively replace runs and pairs of symbols with new symbols.

A symbol's name is a hash of the symbols it replaces. The name and the step determine whether it
can be the left or the right half of a pair, so all tasks hash and pair consistently without a
shared dictionary. Each symbol also has a *reach*: the range of words read to form it. Identical
windows have the same interior symbols (those whose reach is inside the window) in any context.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

PAIR_STEPS_PER_ROUND = 8
# Sentinel for the rare window with no long interior symbol, such as a window inside a run.
NO_SYMBOL = 0
WINDOWS_PER_BATCH = 1 << 16

_OUT_OF_BOUNDS = 1 << 29


class Symbols(NamedTuple):
    """Parallel arrays of each symbol's hash, length in words and reach (a half-open word range)."""

    names: np.ndarray
    lengths: np.ndarray
    reach_from: np.ndarray
    reach_to: np.ndarray


def compute_window_symbols(words: np.ndarray, window_size: int) -> np.ndarray:
    """Return the hash of one high-level interior symbol for each window of hashed ``words``.

    The selection depends only on the window's words, and adjacent windows usually share it.
    """
    starts = range(0, len(words) - window_size + 1, WINDOWS_PER_BATCH)
    batches = [
        _select_symbols(words[i : i + WINDOWS_PER_BATCH + window_size - 1], window_size)
        for i in starts
    ]
    return np.concatenate([words[:0], *batches])


def _select_symbols(words: np.ndarray, window_size: int) -> np.ndarray:
    """Prefer symbols long enough to be rare, breaking ties by the number of windows covered."""
    target_length = max(2, window_size // 6)
    candidates = Symbols(
        *map(
            np.concatenate,
            zip(*_iter_interior_symbols(words, window_size, target_length // 2)),
        )
    )
    n_windows = window_size + 1 - (candidates.reach_to - candidates.reach_from)
    scores = (
        np.minimum(candidates.lengths, target_length).astype(np.int64) * window_size
        + n_windows
    )
    # Symbols are ordered by step, then position, so identical windows break ties the same way.
    ranks = scores << 32 | np.arange(1, len(scores) + 1)
    best_ranks = _range_maxima(
        len(words) + window_size + 1, candidates.reach_to, n_windows, ranks
    )
    hashes = np.append(np.uint64(NO_SYMBOL), candidates.names)
    return hashes[best_ranks[window_size : len(words) + 1] & 0xFFFFFFFF]


def _range_maxima(
    size: int, starts: np.ndarray, widths: np.ndarray, values: np.ndarray
):
    """Return the maximum value among the ranges covering each position, or 0 if there are none."""
    levels = np.frexp(widths)[1] - 1
    table = np.zeros((levels.max(initial=0) + 1, size), np.int64)
    for block_starts in (starts, starts + widths - (1 << levels)):
        np.maximum.at(table.ravel(), levels * size + block_starts, values)
    for level in range(len(table) - 1, 0, -1):
        parent = table[level]
        child = table[level - 1]
        half_width = 1 << level - 1
        np.maximum(child, parent, out=child)
        np.maximum(child[half_width:], parent[:-half_width], out=child[half_width:])
    return table[0]


def _iter_interior_symbols(
    words: np.ndarray, window_size: int, min_length: int
) -> Iterator[Symbols]:
    """Yield each step's new symbols of at least ``min_length`` words whose reach fits a window."""
    positions = np.arange(len(words), dtype=np.int32)
    symbols = Symbols(words, np.ones_like(positions), positions, positions + 1)
    for step in itertools.count():
        is_pair_step = step % (PAIR_STEPS_PER_ROUND + 1)
        symbols, is_new = (
            _compress_pairs(symbols, step) if is_pair_step else _compress_runs(symbols)
        )
        fits_window = symbols.reach_to - symbols.reach_from <= window_size
        eligible = np.flatnonzero(
            fits_window & is_new & (symbols.lengths >= min_length)
        )
        yield Symbols(*(array[eligible] for array in symbols))
        if not fits_window.any():
            return


def _compress_runs(symbols: Symbols) -> tuple[Symbols, np.ndarray]:
    """Merge runs of equal symbols. A run's reach includes both neighbours, which delimit it."""
    first, last = _find_group_bounds(symbols.names[1:] == symbols.names[:-1])
    repeat_counts = (last - first).astype(np.uint64)
    return _merge_symbols(symbols, first, last, repeat_counts, first - 1, last + 1)


def _compress_pairs(symbols: Symbols, step: int) -> tuple[Symbols, np.ndarray]:
    """Merge adjacent left-right pairs. An unpaired symbol's reach includes the neighbour checked."""
    is_left = (symbols.names >> step % 64 & 1).astype(bool)
    first, last = _find_group_bounds(is_left[:-1] & ~is_left[1:])
    right_hashes = symbols.names[last]
    return _merge_symbols(
        symbols,
        first,
        last,
        right_hashes,
        first - ~is_left[first],
        last + is_left[last],
    )


def _find_group_bounds(merges_with_next: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    boundaries = np.flatnonzero(~merges_with_next)
    return np.append(0, boundaries + 1), np.append(boundaries, len(merges_with_next))


def _merge_symbols(
    symbols: Symbols,
    first: np.ndarray,
    last: np.ndarray,
    suffix_keys: np.ndarray,
    context_first: np.ndarray,
    context_last: np.ndarray,
) -> tuple[Symbols, np.ndarray]:
    is_new = last > first
    hashes = symbols.names[first]
    # The multipliers come from the SplitMix64 generator.
    mixed = hashes * 0x9E3779B97F4A7C15 + suffix_keys
    mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9
    return (
        Symbols(
            np.where(is_new, mixed ^ mixed >> 31, hashes),
            np.diff(symbols.lengths.cumsum(dtype=np.int32)[last], prepend=np.int32(0)),
            np.append(symbols.reach_from, np.int32(-_OUT_OF_BOUNDS))[context_first],
            np.append(symbols.reach_to, np.int32(_OUT_OF_BOUNDS))[context_last],
        ),
        is_new,
    )
