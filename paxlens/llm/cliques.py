"""Detect large near-duplicate vector clusters to count their edges without pairwise comparison.

Two vectors within half the threshold angle of a centroid are within the full angle of each other.
The vectors around such a centroid therefore form a *clique*: every pair is connected.
Sampling is only used to choose centroids; membership is checked for every vector.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

NO_CLIQUE = -1
# Number of sample vectors tried as clique seeds, which also caps the number of centroids.
N_LEADERS = 512
# Keeps every pair in a clique above the threshold by far more than any rounding error.
COSINE_TOLERANCE = 1e-9


class Cliques(NamedTuple):
    """Unit-length clique centroids and the minimum cosine similarity required for membership."""

    centres: np.ndarray
    min_cosine: float

    @classmethod
    def fit(cls, sample: np.ndarray, threshold: float, min_members: int) -> Cliques:
        """Fit a centroid to each cluster of ``min_members`` or more randomly sampled unit vectors."""
        min_cosine = math.sqrt((1 + threshold) / 2) + COSINE_TOLERANCE
        centroids = []
        is_unassigned = np.ones(len(sample), bool)
        for is_neighbour in sample[:N_LEADERS] @ sample.T >= threshold:
            cluster = sample[is_neighbour & is_unassigned]
            if len(cluster) < min_members:
                continue
            centroid = cluster.sum(axis=0) / np.linalg.norm(cluster.sum(axis=0))
            is_member = is_unassigned & (sample @ centroid >= min_cosine)
            if is_member.sum() >= min_members:
                centroids.append(centroid)
                is_unassigned &= ~is_member
        return cls(np.reshape(centroids, (-1, sample.shape[1])), min_cosine)

    def numbers(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the index of each unit vector's first matching clique, or ``NO_CLIQUE``."""
        is_match = unit_vectors @ self.centres.T >= self.min_cosine
        first_match = (~np.logical_or.accumulate(is_match, axis=1)).sum(axis=1)
        return np.where(is_match.any(axis=1), first_match, NO_CLIQUE)

    def thinned(self, sample: np.ndarray) -> np.ndarray:
        """Replace each clique in the sample with its centroid so that none dominates an index."""
        return np.vstack([self.centres, sample[self.numbers(sample) == NO_CLIQUE]])
