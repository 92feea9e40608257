"""Vectorized leaf lookup for a batch of rows across many trees.

A tree only depends on which two thresholds a value lies between, so each value is mapped to a
*slot* (bin). A leaf is then defined by the slots its path allows for each input. This is stored as
a bitmask with one bit per leaf and slot, and a row's leaves are the bitwise AND of the masks of its
slots (based on Lucchese et al., "QuickScorer", 2015).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WORD_BITS = 64
# Rows are matched in chunks of this many words so that each chunk fits in the CPU cache.
CHUNK_WORDS = 1 << 15


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length Arrow lists to matrix rows, with nulls as NaN."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert matrix rows to Arrow lists."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def sigmoid(margins: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1.0 / (1.0 + np.exp(-margins))


class SlotLayout:
    """Contiguous slot indices across all inputs: each input's bins, then its null slot."""

    def __init__(self, thresholds: Sequence[Sequence[float]]):
        self.edges = [np.unique(np.append(cuts, np.inf)) for cuts in thresholds]
        sizes = np.array([len(edges) + 1 for edges in self.edges])
        self.null_slot = np.cumsum(sizes) - 1
        self.first_slot = self.null_slot - sizes + 1
        self.input_of = np.repeat(np.arange(len(sizes)), sizes)
        self.upper_edge = np.concatenate(
            [np.append(edges, np.nan) for edges in self.edges]
        )
        self.size = len(self.input_of)

    def slots_of(self, input_index: int, values: np.ndarray) -> np.ndarray:
        """Map one input's values to slots. NaN sorts last, so it maps to the null slot."""
        return self.first_slot[input_index] + np.searchsorted(
            self.edges[input_index], values
        )

    def slots(self, vectors: pa.Array) -> np.ndarray:
        """Map a batch of input vectors to a slot matrix of shape (inputs, rows)."""
        return np.stack(
            [self.slots_of(*column) for column in enumerate(to_matrix(vectors).T)]
        )

    def distinct(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate a batch's rows, returning their slots and the inverse indices.

        If the slot combinations would overflow an integer key, duplicates are rare and all rows
        are kept.
        """
        sizes = [len(edges) + 1 for edges in self.edges]
        if math.prod(sizes) > np.iinfo(np.intp).max:
            return slots, np.arange(slots.shape[1])
        keys = np.ravel_multi_index(slots - self.first_slot[:, None], sizes)
        _, unique_indices, inverse = np.unique(
            keys, return_index=True, return_inverse=True
        )
        return slots.take(unique_indices, axis=1), inverse

    def sides(
        self, inputs: np.ndarray, thresholds: np.ndarray, null_left: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the slots allowed by each split's left and right branches."""
        is_other_input = self.input_of != inputs[:, None]
        left = self.upper_edge <= thresholds[:, None]
        left[np.arange(len(inputs)), self.null_slot[inputs]] = null_left
        return is_other_input | left, is_other_input | ~left


class PackedTree(NamedTuple):
    """A tree's leaves packed into words of up to 64 bits: masks by slot and leaf values by bit."""

    masks: np.ndarray
    values: np.ndarray

    @staticmethod
    def of(leaf_masks: np.ndarray, values: np.ndarray) -> PackedTree:
        """Build a packed tree from a (leaves, slots) matrix of allowed slots."""
        n_leaves, n_slots = leaf_masks.shape
        n_words = -(-n_leaves // WORD_BITS)
        # Use narrower words for small trees to speed up matching.
        word_dtype = np.min_scalar_type(
            (1 << min(n_leaves, WORD_BITS)) - 1
        ).newbyteorder("<")
        bits = np.zeros((n_slots, n_words * 8 * word_dtype.itemsize), bool)
        bits[:, :n_leaves] = leaf_masks.T
        # Each word has an extra trailing 0, used when none of its leaves match.
        value_table = np.zeros((n_words, WORD_BITS + 1))
        value_table[np.divmod(np.arange(n_leaves), WORD_BITS)] = values
        return PackedTree(
            np.packbits(bits, axis=1, bitorder="little").view(word_dtype), value_table
        )


class LeafIndex:
    """An index for summing each row's leaf values per group of trees, all sharing one layout."""

    def __init__(self, groups: Sequence[Sequence[PackedTree]]):
        trees = [tree for group in groups for tree in group]
        self.masks = np.hstack([tree.masks for tree in trees])
        self.values = np.vstack([tree.values for tree in trees])
        words_per_group = [sum(len(tree.values) for tree in group) for group in groups]
        self.membership = np.repeat(np.eye(len(groups)), words_per_group, axis=0)

    def chunks(self, n_rows: int) -> Iterator[slice]:
        chunk_size = max(1, CHUNK_WORDS // len(self.values))
        return (
            slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size)
        )

    def match(self, slots: np.ndarray) -> np.ndarray:
        """Return a bitmask per row of the leaves that allow all of the given slots."""
        matches = ~np.zeros((slots.shape[1], len(self.values)), self.masks.dtype)
        for input_slots in slots:
            matches &= self.masks.take(input_slots, axis=0)
        return matches

    def leaf_values(self, matches: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the value of each entry's single matched leaf, or 0. Column i is word ``words[i]``."""
        bit_index = np.bitwise_count(matches - 1)
        return self.values.take(words * (WORD_BITS + 1) + bit_index)

    def sums(self, slots: np.ndarray) -> np.ndarray:
        """Sum the matched leaf values for each row and group."""
        words = np.arange(len(self.values))
        matches = (self.match(slots[:, rows]) for rows in self.chunks(slots.shape[1]))
        return np.concatenate(
            [self.leaf_values(chunk, words) @ self.membership for chunk in matches]
        )
