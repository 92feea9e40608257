"""The inverted multi-index (Babenko and Lempitsky, 2012) over unit vectors.

Each half of a vector has its own codebook of ``k`` centroids, and together they form a grid of
``k * k`` *cells*. The distance to a cell is the sum of the distances to its two centroids. Similar
centroids have nearby indices, so the cells that a query probes fall into few blocks of the grid.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

K_MEANS_STEPS = 12
N_CALIBRATION_QUERIES = 2_000
# Each query and its match are held out, so this leaves at least half a small sample for training.
SAMPLE_ROWS_PER_QUERY = 4
ROWS_PER_BLOCK = 256
# Well above the floating-point error between two computations of the same distance.
ROUNDING_TOLERANCE = 1e-12


def normalize_vectors(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """L2-normalize finite, non-zero vectors as doubles, then truncate or pad them to ``width``."""
    dims = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(dims), max(dims.max(initial=1), width or 1)))
    matrix[np.arange(matrix.shape[1]) < dims[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))[:, :width]


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks, the number of cells probed per query, and the recall measured for it."""

    codebooks: tuple[np.ndarray, np.ndarray]
    n_probes: int = 1
    recall: float = 0.0

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        k: int,
        threshold: float,
        target_recall: float,
        seed: int = 0,
    ) -> MultiIndex:
        """Train the codebooks, then increase the probe count until ``target_recall`` is reached.

        The target must be met on two kinds of pair: a query and its least similar match in the
        sample, found by brute force, and a query and a synthetic neighbour at exactly
        ``threshold``. The latter is the worst case and needs no duplicates in the sample.

        Both vectors of every pair are held out from training. Centroids lie unusually close to
        their training vectors, which therefore need fewer probes than unseen vectors.
        """
        rng = np.random.default_rng(seed)
        n_queries = min(N_CALIBRATION_QUERIES, len(sample) // SAMPLE_ROWS_PER_QUERY)
        query_idx = rng.choice(len(sample), n_queries, replace=False)
        queries = sample[query_idx]
        match_idx = _find_least_similar_matches(queries, sample, threshold)
        training = np.delete(sample, np.union1d(query_idx, match_idx), axis=0)
        halves = np.array_split(training, 2, axis=1)
        codebooks = (_k_means(half, min(k, len(training)), rng) for half in halves)
        index = cls(tuple(map(_order_by_principal_axis, codebooks)))
        if not n_queries:
            return replace(index, n_probes=index.n_cells, recall=1.0)

        # With few queries, generate several neighbours for each to stabilize the recall estimate.
        n_synthetic = N_CALIBRATION_QUERIES // n_queries
        synthetic = (
            _neighbours_at(queries, threshold, rng) for _ in range(n_synthetic)
        )
        target_cells = np.array(
            [
                next(index.traverse(neighbours))
                for neighbours in (sample[match_idx], *synthetic)
            ]
        )
        is_hit = np.zeros(target_cells.shape, bool)
        has_match = match_idx != query_idx
        for n_probes, cells in enumerate(index.traverse(queries), 1):
            is_hit |= target_cells == cells
            recall = min(
                is_hit[1:].mean(), is_hit[0, has_match].mean() if has_match.any() else 1
            )
            if recall >= target_recall:
                break
        return replace(index, n_probes=n_probes, recall=float(recall))

    @property
    def width(self) -> int:
        return sum(centres.shape[1] for centres in self.codebooks)

    @property
    def n_centres(self) -> int:
        return len(self.codebooks[0])

    @property
    def n_cells(self) -> int:
        return self.n_centres**2

    def traverse(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each vector's next nearest cell, using a vectorized multi-sequence algorithm.

        With both codebooks sorted by distance, each grid row is visited from left to right, so
        the nearest unvisited cell is the closest of the rows' next cells.
        """
        halves = np.array_split(vectors, 2, axis=1)
        distances = np.array(
            [_relative_squared_distances(*pair) for pair in zip(halves, self.codebooks)]
        )
        row_order, column_order = order = distances.argsort(axis=2, kind="stable")
        row_dists, column_dists = np.take_along_axis(distances, order, axis=2)
        vector_idx = np.arange(len(vectors))
        k = row_dists.shape[1]
        column_dists = np.column_stack([column_dists, np.full(len(vector_idx), np.inf)])
        next_column = np.zeros(row_dists.shape, int)
        frontier = row_dists + column_dists[:, :1]
        for n_visited in range(self.n_cells):
            row = frontier[:, : n_visited + 1].argmin(axis=1)
            column = next_column[vector_idx, row]
            yield row_order[vector_idx, row] * k + column_order[vector_idx, column]
            next_column[vector_idx, row] = column + 1
            frontier[vector_idx, row] = (
                row_dists[vector_idx, row] + column_dists[vector_idx, column + 1]
            )

    def probes(self, vectors: np.ndarray) -> np.ndarray:
        """Return one row of probed cells per vector, starting with the vector's own cell."""
        return np.column_stack(
            list(itertools.islice(self.traverse(vectors), self.n_probes))
        )

    def reach(self, vectors: np.ndarray, last_cells: np.ndarray) -> np.ndarray:
        """Return each vector's search radius: the relative squared distance to its last cell."""
        halves = np.array_split(vectors, 2, axis=1)
        codes = np.divmod(last_cells, self.n_centres)
        centres = (codebook[idx] for codebook, idx in zip(self.codebooks, codes))
        return (
            sum((c * (c - 2 * half)).sum(axis=1) for c, half in zip(centres, halves))
            + ROUNDING_TOLERANCE
        )

    def visitors(
        self, vectors: np.ndarray, radii: np.ndarray, cells: np.ndarray
    ) -> Iterator[np.ndarray]:
        """For each cell, yield the indices of the vectors whose search radius covers it.

        ``cells`` must be sorted in ascending order.
        """
        first_half, second_half = np.array_split(vectors, 2, axis=1)
        rows, columns = np.divmod(cells, self.n_centres)
        unique_columns, columns = np.unique(columns, return_inverse=True)
        column_dists = _relative_squared_distances(
            second_half, self.codebooks[1][unique_columns]
        )
        min_column_dists = column_dists.min(axis=1, initial=np.inf)
        for row in np.unique(rows):
            remaining_radii = (
                radii
                - _relative_squared_distances(first_half, self.codebooks[0][[row]])[
                    :, 0
                ]
            )
            candidates = np.flatnonzero(min_column_dists <= remaining_radii)
            is_probed = (
                column_dists[candidates][:, columns[rows == row]].T
                <= remaining_radii[candidates]
            )
            yield from (candidates[mask] for mask in is_probed)

    def blocks(self, cells: np.ndarray, per_side: int) -> np.ndarray:
        """Return each cell's block id when the grid is split into ``per_side`` blocks per axis."""
        rows, columns = (
            coord * per_side // self.n_centres
            for coord in divmod(cells, self.n_centres)
        )
        return rows * per_side + columns


def _relative_squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, omitting each point's constant squared norm."""
    return (centres**2).sum(axis=1) - 2 * points @ centres.T


def _split_into_blocks(matrix: np.ndarray) -> list[np.ndarray]:
    return np.split(matrix, range(ROWS_PER_BLOCK, len(matrix), ROWS_PER_BLOCK))


def _k_means(points: np.ndarray, k: int, random: np.random.Generator) -> np.ndarray:
    centres = random.choice(points, k, replace=False)
    for _ in range(K_MEANS_STEPS):
        labels = np.concatenate(
            [
                _relative_squared_distances(block, centres).argmin(1)
                for block in _split_into_blocks(points)
            ]
        )
        sums = np.zeros_like(centres)
        counts = np.bincount(labels, minlength=k)[:, None]
        np.add.at(sums, labels, points)
        centres = np.divide(sums, counts, out=centres, where=counts > 0)
    return centres


def _order_by_principal_axis(centres: np.ndarray) -> np.ndarray:
    """Order centroids by recursive bisection along their principal axis."""
    if len(centres) < 3:
        return centres
    axis = np.linalg.svd(centres - centres.mean(axis=0), full_matrices=False).Vh[0]
    halves = np.array_split(centres[np.argsort(centres @ axis, kind="stable")], 2)
    return np.concatenate([_order_by_principal_axis(half) for half in halves])


def _find_least_similar_matches(
    queries: np.ndarray, sample: np.ndarray, threshold: float
) -> np.ndarray:
    cosine_blocks = (block @ sample.T for block in _split_into_blocks(queries))
    return np.concatenate(
        [
            np.where(cosines >= threshold, cosines, np.inf).argmin(1)
            for cosines in cosine_blocks
        ]
    )


def _neighbours_at(
    vectors: np.ndarray, cosine: float, random: np.random.Generator
) -> np.ndarray:
    noise = random.standard_normal(vectors.shape)
    noise -= (noise * vectors).sum(axis=1, keepdims=True) * vectors
    noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-12)
    return cosine * vectors + np.sqrt(1 - cosine**2) * noise
