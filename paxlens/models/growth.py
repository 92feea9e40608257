"""Split finding and leaf value computation from aggregated gradient histograms.

This module never reads individual rows: a histogram has one entry per node and slot (bin),
regardless of the data size.

Each tree is grown best-first on the gradients remaining after all earlier trees, always splitting
the leaf with the highest gain. This takes one pass per level rather than one per split. Each pass
builds histograms for the nodes of one level that can still fit in the leaf budget, and best-first
growth is then replayed on the gains known so far. A node that drops out of the budget never
re-enters it, so the replay is final once the children of every selected split have been evaluated.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from paxlens.models.ensemble import LEAF, NODE_DTYPE, Tree
from paxlens.models.leaves import SlotLayout
from paxlens.operators.preprocessing import MAX_LEVELS

GRADIENT, HESSIAN, ROWS = range(3)
# Minimum Hessian sum per leaf, which prevents excessively large Newton steps.
MIN_HESSIAN = 1e-3
# Smaller gains are rounding noise.
MIN_GAIN = 1e-10
# Leaf values are quantized to multiples of this so that margins sum exactly in any order.
LEAF_QUANTIZATION_STEP = 2.0**-44

# A candidate node. Rows go to ``child`` if their slot for ``input`` is at most ``last_left`` or
# equals ``also_left``, otherwise to ``child + 1``. An unsplit node's ``child`` is its own index.
CANDIDATE_DTYPE = np.dtype(
    [
        *((name, np.intp) for name in ("input", "last_left", "also_left", "child")),
        ("gain", float),
        ("value", float),
        ("sums", float, 3),
    ]
)


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters: tree count, depth, learning rate, max leaves and min rows per leaf.

    Each input is discretized into at least ``n_bins`` bins, or one bin per distinct value if it
    has fewer. If the categorical columns have more than ``max_levels`` levels, training fails
    rather than dropping any.
    """

    n_estimators: int = 100
    max_depth: int = 4
    learning_rate: float = 0.1
    num_leaves: int = 20
    min_child_samples: int = 20
    n_bins: int = 255
    max_levels: int = MAX_LEVELS

    def __post_init__(self) -> None:
        counts = (
            self.n_estimators,
            self.max_depth,
            self.min_child_samples,
            self.max_levels,
        )
        if (
            min(counts) < 1
            or min(self.num_leaves, self.n_bins) < 2
            or self.learning_rate <= 0
        ):
            raise ValueError(f"parameters out of range: {self}")


class Splits(NamedTuple):
    """The best split for each node, with the summed statistics of its left and right children."""

    gain: np.ndarray
    slot: np.ndarray
    null_left: np.ndarray
    sides: np.ndarray


def _loss_reduction(sums: np.ndarray) -> np.ndarray:
    return sums[GRADIENT] ** 2 / np.maximum(sums[HESSIAN], MIN_HESSIAN)


def find_best_splits(
    histogram: np.ndarray, layout: SlotLayout, min_rows: int
) -> Splits:
    """Find each node's best split across all slots and both null directions.

    ``histogram`` has shape (statistics, nodes, slots).
    """
    cumulative = histogram.cumsum(axis=2)
    total = cumulative[:, :, layout.null_slot[0], None]
    # Each input's slots count every row of the node once, so subtract one total per earlier input.
    prefix_sums = cumulative - total * layout.input_of
    null_sums = histogram.take(layout.null_slot[layout.input_of], axis=2)
    left = np.concatenate([prefix_sums, prefix_sums + null_sums], axis=2)
    right = total - left
    child_min = np.minimum(left[HESSIAN:], right[HESSIAN:])
    is_valid = (child_min[0] >= MIN_HESSIAN) & (child_min[1] >= min_rows)
    scores = np.where(is_valid, _loss_reduction(left) + _loss_reduction(right), -np.inf)

    nodes = np.arange(len(scores))
    best = scores.argmax(axis=1)
    child_sums = np.stack([left[:, nodes, best].T, right[:, nodes, best].T], axis=1)
    with_nulls, slot = np.divmod(best, layout.size)
    # If the node saw no nulls during training, route future nulls to the larger child.
    majority_left = child_sums[:, 0, ROWS] >= child_sums[:, 1, ROWS]
    null_left = np.where(
        null_sums[ROWS, nodes, slot] > 0, with_nulls == 1, majority_left
    )
    return Splits(
        scores[nodes, best] - _loss_reduction(total[:, :, 0]),
        slot,
        null_left,
        child_sums,
    )


def _create_leaf_nodes(start_index: int, sums: np.ndarray) -> np.ndarray:
    nodes = np.zeros(len(sums), CANDIDATE_DTYPE)
    nodes["child"], nodes["sums"] = start_index + np.arange(len(sums)), sums
    nodes["last_left"] = np.iinfo(np.intp).max
    return nodes


class GrowingTree:
    """A tree in training. Growth ends when ``wanted``, the nodes awaiting a histogram, is empty."""

    def __init__(self, layout: SlotLayout, params: BoostingParams):
        self.layout, self.params = layout, params
        self.nodes = _create_leaf_nodes(0, np.zeros((1, 3)))
        self.wanted = np.zeros(1, np.intp)
        self.depth = 0
        self._order: list[int] = []
        self._parent_histograms: np.ndarray | None = None

    @property
    def level(self) -> np.ndarray:
        """The ``wanted`` nodes, followed by their siblings."""
        siblings = self.wanted + np.where(self.wanted % 2, 1, -1)
        return np.concatenate([self.wanted, siblings]) if self.depth else self.wanted

    def deepen(self, histogram: np.ndarray) -> None:
        """Grow the tree by one level using the histogram of the ``wanted`` nodes."""
        level, params = self.level, self.params
        if self.depth:
            # Histogram subtraction: only the smaller child is aggregated, and its sibling is derived.
            histogram = np.concatenate(
                [histogram, self._parent_histograms - histogram], axis=1
            )
        else:
            self.nodes["sums"] = histogram[:, 0, : self.layout.null_slot[0] + 1].sum(
                axis=1
            )
        splits = find_best_splits(histogram, self.layout, params.min_child_samples)
        self.nodes["gain"][level] = splits.gain
        self.depth += 1
        self._order = self._best_first()

        selected = np.flatnonzero(np.isin(level, self._order))
        self._split(level[selected], Splits(*(field[selected] for field in splits)))
        child_sizes = splits.sides[selected, :, ROWS]
        can_split = child_sizes.max(axis=1) >= 2 * params.min_child_samples
        can_grow = can_split & (self.depth < params.max_depth)
        self.wanted = (
            self.nodes["child"][level[selected]] + child_sizes.argmin(axis=1)
        )[can_grow]
        self._parent_histograms = histogram[:, selected[can_grow]]

    def _best_first(self) -> list[int]:
        """Return the nodes to split in best-first order, based on the gains known so far."""
        gains = self.nodes["gain"].tolist()
        children = self.nodes["child"].tolist()
        order, heap = [], [(-gains[0], 0)]
        while (
            heap and len(order) < self.params.num_leaves - 1 and -heap[0][0] > MIN_GAIN
        ):
            order.append(node := heapq.heappop(heap)[1])
            for child in (
                (children[node], children[node] + 1) if children[node] != node else ()
            ):
                heapq.heappush(heap, (-gains[child], child))
        return order

    def _split(self, parents: np.ndarray, splits: Splits) -> None:
        nodes = self.nodes
        inputs = self.layout.input_of[splits.slot]
        nodes["input"][parents], nodes["last_left"][parents] = inputs, splits.slot
        nodes["also_left"][parents] = np.where(
            splits.null_left, self.layout.null_slot[inputs], -1
        )
        nodes["child"][parents] = len(nodes) + 2 * np.arange(len(parents))
        self.nodes = np.concatenate(
            [nodes, _create_leaf_nodes(len(nodes), splits.sides.reshape(-1, 3))]
        )

    def complete(self, tree_no: int, offset: float) -> Tree:
        """Finalize the tree, setting each leaf to its Newton step scaled by the learning rate.

        The k-th split creates nodes 2k - 1 and 2k.
        """
        nodes = self.nodes
        splits = self.nodes[self._order]
        steps = -nodes["sums"][:, GRADIENT] / np.maximum(
            nodes["sums"][:, HESSIAN], MIN_HESSIAN
        )
        nodes["value"] = (
            np.rint(self.params.learning_rate * steps / LEAF_QUANTIZATION_STEP)
            * LEAF_QUANTIZATION_STEP
        )
        # A pruned split becomes a leaf, so rows already routed below it get that leaf's value.
        expanded_nodes = np.flatnonzero(nodes["child"] != np.arange(len(nodes)))
        for pruned in np.setdiff1d(expanded_nodes, self._order, assume_unique=True):
            nodes["value"][nodes["child"][pruned] + np.arange(2)] = nodes["value"][
                pruned
            ]

        retained_nodes = np.append(0, splits["child"][:, None] + np.arange(2))
        tree = np.zeros(len(nodes), NODE_DTYPE)
        tree["input"], tree["leaf_value"] = LEAF, nodes["value"] + offset
        tree["n_rows"] = nodes["sums"][:, ROWS]
        right_nodes = 2 * np.arange(1, len(splits) + 1)
        for field, values in {
            "input": splits["input"],
            "threshold": self.layout.upper_edge[splits["last_left"]],
            "null_left": splits["also_left"] >= 0,
            "left_node": right_nodes - 1,
            "right_node": right_nodes,
            "leaf_value": 0.0,
            "gain": splits["gain"],
        }.items():
            tree[field][self._order] = values
        return Tree(tree_no, tree[retained_nodes])


def _gradient_quantization_step(n_rows: int, n_inputs: int) -> float:
    """Return the quantization step that keeps gradient sums exact under any partitioning."""
    return 2.0 ** -max(20, 53 - (n_rows * n_inputs).bit_length())


class SupersetFit(NamedTuple):
    """Trees trained with the same rows and parameters on a superset of the inputs.

    ``positions`` maps each superset input to its index in the subset, or -1 if it is excluded.
    """

    trees: list[Tree]
    positions: np.ndarray


class GrowingModel:
    """A model in training: its completed ``trees`` and the current ``tree`` (None when done)."""

    def __init__(
        self, layout: SlotLayout, params: BoostingParams, n_rows: int, n_positive: int
    ):
        self.layout, self.params = layout, params
        log_odds = math.log(max(n_positive, 0.5) / max(n_rows - n_positive, 0.5))
        self.prior = round(log_odds / LEAF_QUANTIZATION_STEP) * LEAF_QUANTIZATION_STEP
        self.n_rows = n_rows
        self.grain = _gradient_quantization_step(n_rows, len(layout.edges))
        self.trees: list[Tree] = []
        self.tree: GrowingTree | None = GrowingTree(layout, params)

    @property
    def levels_left(self) -> int:
        """The maximum number of levels left to grow across the current and remaining trees."""
        n_trees = self.params.n_estimators - len(self.trees)
        return n_trees * self.params.max_depth - self.tree.depth if self.tree else 0

    def take_over(self, superset_fit: SupersetFit) -> None:
        """Warm-start from the leading trees that never split on an excluded input.

        Training would reproduce them exactly, provided the gradient quantization step is the same.
        """
        if (
            _gradient_quantization_step(self.n_rows, len(superset_fit.positions))
            != self.grain
        ):
            return
        for tree_no, source_nodes in superset_fit.trees:
            nodes = source_nodes.copy()
            is_split = source_nodes["input"] != LEAF
            nodes["input"][is_split] = inputs = superset_fit.positions[
                source_nodes["input"][is_split]
            ]
            if (inputs < 0).any():
                return
            self.trees.append(Tree(tree_no, nodes))
        self.tree = None

    def finished_nodes(self) -> list[np.ndarray]:
        """Return the completed trees as node arrays whose values tasks add to the prior margin."""
        node_arrays, layout = [], self.layout
        for tree_no, tree in self.trees:
            nodes = _create_leaf_nodes(0, np.zeros((len(tree), 3)))
            nodes["value"] = tree["leaf_value"] - (self.prior if tree_no == 1 else 0.0)
            for node, split in zip(nodes, tree):
                if (input_index := split["input"]) != LEAF:
                    node["input"], node["child"] = input_index, split["left_node"]
                    node["last_left"] = layout.slots_of(input_index, split["threshold"])
                    node["also_left"] = (
                        layout.null_slot[input_index] if split["null_left"] else -1
                    )
            node_arrays.append(nodes)
        return node_arrays

    def advance(self, histogram: np.ndarray) -> GrowingTree:
        """Grow the current tree by one level and return it. If it is complete, start the next."""
        tree = self.tree
        tree.deepen(histogram)
        if not len(tree.wanted):
            self.trees.append(
                tree.complete(len(self.trees) + 1, 0.0 if self.trees else self.prior)
            )
            is_last = len(self.trees) == self.params.n_estimators
            self.tree = None if is_last else GrowingTree(self.layout, self.params)
        return tree
