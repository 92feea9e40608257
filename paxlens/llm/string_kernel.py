"""A support vector machine with the subsequence string kernel (Lodhi et al., 2002).

Two words are similar if they share subsequences, which need not be contiguous: each skipped
character multiplies an occurrence's weight by ``DECAY``. This keeps an offensive word close to
variants with inserted, doubled or masked characters. The kernel is normalized, and occurrences
that skip more than ``MAX_SKIPPED`` characters are pruned (Seewald and Kleedorfer, 2007).

The SVM is trained on Nyström features: kernel values against a few landmark words. Its
decision function is a weighted sum of those values, so it reduces to one weight per subsequence,
and the cost of scoring a word is independent of the number of landmarks.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

SUBSEQUENCE_LENGTHS = (3, 4)
MAX_SKIPPED = 3
DECAY = 0.7
WORDS_PER_BATCH = 512

# Subsequences are identified by hash; the low bits are reserved for an occurrence's skip count.
_SKIP_BITS = np.uint64(2 ** MAX_SKIPPED.bit_length() - 1)
_MULTIPLIERS = np.random.PCG64(0).random_raw(max(SUBSEQUENCE_LENGTHS)) & ~_SKIP_BITS


def add_boundary_markers(word: str) -> str:
    """Wrap a word in start and end markers, which count as characters."""
    return f"^{word}$"


def _build_subsequence_matrix(n_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix mapping characters to subsequence hashes, and each occurrence's skip count."""
    occurrences = [
        (first, *rest)
        for length, first in itertools.product(SUBSEQUENCE_LENGTHS, range(n_chars))
        for rest in itertools.combinations(
            range(first + 1, min(n_chars, first + length + MAX_SKIPPED)), length - 1
        )
    ]
    hash_matrix = np.zeros((n_chars, len(occurrences)), np.uint64)
    for i, indices in enumerate(occurrences):
        hash_matrix[indices, i] = _MULTIPLIERS[: len(indices)]
    return hash_matrix, np.array(
        [indices[-1] - indices[0] + 1 - len(indices) for indices in occurrences],
        np.uint64,
    )


def _features(words: Sequence[str]) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of L2-normalized sparse vectors as (word indices, rows, hashes, values)."""
    lengths = np.fromiter(map(len, words), int, len(words))
    for length in np.unique(lengths[lengths > 0]).tolist():
        hash_matrix, skips = _build_subsequence_matrix(length + 2)
        same_length = np.flatnonzero(lengths == length)
        for word_indices in np.split(
            same_length, range(WORDS_PER_BATCH, len(same_length), WORDS_PER_BATCH)
        ):
            marked_words = np.array(
                [add_boundary_markers(words[i]) for i in word_indices.tolist()]
            )
            entries = np.sort(
                marked_words.view(np.uint32).reshape(-1, length + 2) @ hash_matrix
                | skips
            )
            hashes = entries & ~_SKIP_BITS
            is_first = np.ones(hashes.shape, bool)
            is_first[:, 1:] = hashes[:, 1:] != hashes[:, :-1]
            weights = (DECAY ** np.arange(MAX_SKIPPED + 1))[
                (entries & _SKIP_BITS).view(np.int64)
            ]
            values = np.bincount(is_first.cumsum() - 1, weights.ravel())
            rows = np.repeat(np.arange(len(word_indices)), is_first.sum(axis=1))
            norms = np.sqrt(np.bincount(rows, values**2))
            yield word_indices, rows, hashes[is_first], values / norms[rows]


def _iter_feature_frames(words: Sequence[str]) -> Iterator[pd.DataFrame]:
    for word_indices, rows, hashes, values in _features(words):
        yield pd.DataFrame(
            {"word": word_indices[rows], "hash": hashes, "value": values}
        )


def compute_kernel_matrix(words: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
    """Return the similarity, from 0 to 1, between every word and every landmark."""
    matrix = np.zeros(len(words) * len(landmarks))
    landmark_features = pd.concat(_iter_feature_frames(landmarks))
    for word_features in _iter_feature_frames(words):
        shared = word_features.merge(landmark_features, on="hash")
        flat_indices = (shared.word_x * len(landmarks) + shared.word_y).to_numpy()
        np.add.at(matrix, flat_indices, (shared.value_x * shared.value_y).to_numpy())
    return matrix.reshape(len(words), len(landmarks))


@dataclass(frozen=True)
class KernelMachine:
    """An SVM decision function over words: one weight per landmark subsequence, plus a bias."""

    weights: pd.Series
    bias: float

    @classmethod
    def constant(cls, margin: float) -> KernelMachine:
        return cls(pd.Series([], pd.Index([], dtype=np.uint64), float), margin)

    @classmethod
    def fit(
        cls,
        words: Sequence[str],
        labels: np.ndarray,
        costs: np.ndarray,
        landmarks: Sequence[str],
    ) -> KernelMachine:
        """Fit the SVM to words labelled 1 or -1, with per-sample margin violation ``costs``."""
        eigvals, eigvecs = np.linalg.eigh(compute_kernel_matrix(landmarks, landmarks))
        whitening = eigvecs[:, eigvals > 1e-8] / np.sqrt(eigvals[eigvals > 1e-8])
        *coef, bias = _fit_linear_svm(
            compute_kernel_matrix(words, landmarks) @ whitening, labels, costs
        )
        landmark_features = pd.concat(
            _iter_feature_frames(landmarks), ignore_index=True
        )
        weighted = landmark_features.value * (whitening @ coef)[landmark_features.word]
        return cls(weighted.groupby(landmark_features.hash).sum(), float(bias))

    def margins(self, words: Sequence[str]) -> np.ndarray:
        """Return each word's margin. Values above 0 predict the positive class."""
        margins = np.full(len(words), self.bias)
        weights = np.append(self.weights, 0.0)
        for word_indices, rows, hashes, values in _features(words):
            feature_weights = weights[self.weights.index.get_indexer(hashes)]
            margins[word_indices] += np.bincount(rows, values * feature_weights)
        return margins


def _fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Fit coefficients and bias under squared hinge loss using Newton's method (Chapelle, 2007)."""
    signed_features = (
        np.column_stack([features, np.ones(len(features))]) * labels[:, None]
    )

    def loss(coef: np.ndarray) -> float:
        return coef @ coef + costs @ np.maximum(1 - signed_features @ coef, 0) ** 2

    coef = np.zeros(signed_features.shape[1])
    while True:
        is_support = signed_features @ coef < 1
        weighted = signed_features[is_support].T * costs[is_support]
        newton_coef = np.linalg.solve(
            weighted @ signed_features[is_support] + np.eye(len(coef)),
            weighted.sum(axis=1),
        )
        next_coef = min(
            (coef + (newton_coef - coef) / 2**n for n in range(6)), key=loss
        )
        if loss(next_coef) > (1 - 1e-6) * loss(coef):
            return next_coef
        coef = next_coef
