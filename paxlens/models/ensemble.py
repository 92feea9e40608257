"""A boosted-tree ensemble that computes its margin as a Spark column."""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf, col

from paxlens.models.leaves import LeafIndex, PackedTree, SlotLayout, to_vectors
from paxlens.session import BroadcastValue
from paxlens.versions import ModelInput

# Models are broadcast to every scoring task, so their size is limited.
MAX_TREES = 10_000
MAX_NODES = 1_000_000

LEAF = -1
NODE_DTYPE = np.dtype(
    [
        ("input", np.int32),
        ("threshold", np.float64),
        ("null_left", np.bool_),
        ("left_node", np.int32),
        ("right_node", np.int32),
        ("leaf_value", np.float64),
        # Training row count and split gain, only available for newly trained trees.
        ("n_rows", np.int64),
        ("gain", np.float64),
    ]
)
_CHILD_FIELDS = ("left_node", "right_node")
_SPLIT_FIELDS = ("threshold", "null_left", *_CHILD_FIELDS)


class Tree(NamedTuple):
    """A tree as ``NODE_DTYPE`` records. Node 0 is the root; values <= the threshold go left."""

    tree_no: int
    nodes: np.ndarray


class MarginTerms(NamedTuple):
    """Additive margin terms. A term applies if its box (slot mask) contains all of a row's slots."""

    boxes: np.ndarray
    values: np.ndarray


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """Trees, in boosting order, whose leaf values sum to the log-odds of the positive class."""

    inputs: Sequence[ModelInput]
    trees: Sequence[Tree]

    def __post_init__(self) -> None:
        if (
            len(self.trees) > MAX_TREES
            or sum(len(t.nodes) for t in self.trees) > MAX_NODES
        ):
            raise ValueError(
                f"a model may have {MAX_TREES} trees and {MAX_NODES} nodes at most"
            )

    @classmethod
    def from_records(
        cls, inputs: Sequence[ModelInput], records: Sequence[Mapping]
    ) -> TreeEnsemble:
        """Deserialize trees from records in the ``model_trees`` schema, given in any order."""
        positions = {
            model_input.name: position for position, model_input in enumerate(inputs)
        }

        def deserialize_node(node: Mapping) -> tuple:
            if node.get("feature") is None:
                return LEAF, 0.0, False, 0, 0, node["leaf_value"], 0, 0.0
            if node["feature"] not in positions:
                raise ValueError(
                    f"a tree splits on {node['feature']!r}, which is not an input"
                )
            split = (node[field] for field in _SPLIT_FIELDS)
            return positions[node["feature"]], *split, 0.0, 0, 0.0

        trees = (
            Tree(
                r["tree_no"],
                np.array(list(map(deserialize_node, r["nodes"])), NODE_DTYPE),
            )
            for r in records
        )
        return cls(inputs, sorted(trees, key=lambda tree: tree.tree_no))

    def to_records(self) -> list[dict]:
        """Serialize the trees as records in the ``model_trees`` schema."""

        def serialize_node(position: int, *fields) -> dict:
            if position == LEAF:
                return {"leaf_value": fields[len(_SPLIT_FIELDS)]}
            return {"feature": self.names[position], **dict(zip(_SPLIT_FIELDS, fields))}

        return [
            {
                "tree_no": tree.tree_no,
                "nodes": [serialize_node(*node) for node in tree.nodes.tolist()],
            }
            for tree in self.trees
        ]

    @cached_property
    def names(self) -> list[str]:
        """The names of the inputs, in order."""
        return [model_input.name for model_input in self.inputs]

    @property
    def columns(self) -> list[str]:
        """The distinct feature columns that the inputs are derived from."""
        return list(dict.fromkeys(model_input.column for model_input in self.inputs))

    @property
    def tree_numbers(self) -> list[int]:
        return sorted({tree.tree_no for tree in self.trees})

    @cached_property
    def _roots(self) -> np.ndarray:
        return np.cumsum([0, *(len(tree.nodes) for tree in self.trees[:-1])])

    @cached_property
    def _nodes(self) -> np.ndarray:
        """The nodes of all trees in one array, with child indices offset accordingly."""
        nodes = np.concatenate([tree.nodes for tree in self.trees])
        for side in _CHILD_FIELDS:
            nodes[side] += np.repeat(
                self._roots, [len(tree.nodes) for tree in self.trees]
            )
        return nodes

    @cached_property
    def layout(self) -> SlotLayout:
        inputs = self._nodes["input"]
        thresholds = self._nodes["threshold"]
        return SlotLayout([thresholds[inputs == i] for i in range(len(self.inputs))])

    @property
    def n_cells(self) -> int:
        """An upper bound on the number of bin combinations that the trees can distinguish."""
        return math.prod(len(edges) + 1 for edges in self.layout.edges)

    def _walk(self) -> tuple[np.ndarray, np.ndarray]:
        """Traverse all trees breadth-first and return each node's box and whether it is reachable."""
        nodes, level = self._nodes, self._roots
        boxes = np.ones((len(nodes), self.layout.size), bool)
        visited = np.zeros(len(nodes), bool)
        while len(level):
            if visited[level].any():
                raise ValueError("a tree reaches the same node twice")
            visited[level] = True
            parents = level[nodes["input"][level] != LEAF]
            splits = nodes[parents]
            child_masks = self.layout.sides(
                splits["input"], splits["threshold"], splits["null_left"]
            )
            for side, mask in zip(_CHILD_FIELDS, child_masks):
                boxes[splits[side]] = boxes[parents] & mask
            level = np.concatenate([splits[side] for side in _CHILD_FIELDS])
        return boxes, visited

    @cached_property
    def leaves(self) -> list[MarginTerms]:
        """The leaves of each tree. A row falls into exactly one leaf per tree."""
        boxes, reachable = self._walk()
        leaves = np.flatnonzero(reachable & (self._nodes["input"] == LEAF))
        leaves_by_tree = np.split(leaves, np.searchsorted(leaves, self._roots[1:]))
        return [
            MarginTerms(boxes[leaf_ids], self._nodes["leaf_value"][leaf_ids])
            for leaf_ids in leaves_by_tree
        ]

    def right_turns(self) -> MarginTerms:
        """Return terms equal to the model up to a constant, with fewer conditions than its leaves.

        The baseline is the value of each tree's leftmost leaf. Every right branch that a row takes
        adds a fixed delta: the difference between the leftmost leaves of the two subtrees.
        """
        boxes, reachable = self._walk()
        splits = self._nodes[reachable & (self._nodes["input"] != LEAF)]

        def get_leftmost_values(side: str) -> np.ndarray:
            nodes = self._nodes[splits[side]]
            while (is_split := nodes["input"] != LEAF).any():
                nodes[is_split] = self._nodes[nodes["left_node"][is_split]]
            return nodes["leaf_value"]

        return MarginTerms(
            boxes[splits["right_node"]],
            get_leftmost_values("right_node") - get_leftmost_values("left_node"),
        )

    @cached_property
    def index(self) -> LeafIndex:
        return LeafIndex([[PackedTree.of(*leaves) for leaves in self.leaves]])

    def vector(self, source: Callable[[str], Column] = col) -> Column:
        """Assemble the inputs into an array column; ``source`` resolves a feature column by name."""
        elements = (
            source(column) if level is None else source(column).eqNullSafe(level)
            for column, level in self.inputs
        )
        return array(*(element.cast("double") for element in elements))

    def margin(self, vector: Column | None = None) -> Column:
        """Return the margin of an input vector, built from the row's feature columns by default."""
        model = BroadcastValue((self.layout, self.index))

        @arrow_udf("double")
        def tree_margin(vectors: pa.Array) -> pa.Array:
            layout, index = model.value
            return pa.array(index.sums(layout.slots(vectors))[:, 0])

        return tree_margin(self.vector() if vector is None else vector)

    def swapped_margins(
        self, columns: Sequence[str], replacement: Callable[[str], Column]
    ) -> Column:
        """Return a margin for each of ``columns``, with only that column read from ``replacement``.

        Each row is passed to the UDF once for all columns. It is rescored only when the replacement
        value falls into a different bin than the original.
        """
        model = BroadcastValue((self.layout, self.index))
        inputs_by_column = [
            [i for i, x in enumerate(self.inputs) if x.column == c] for c in columns
        ]

        @arrow_udf("array<double>")
        def swapped_tree_margins(
            vectors: pa.Array, replacement_vectors: pa.Array
        ) -> pa.Array:
            layout, index = model.value
            base_slots = layout.slots(vectors)
            new_slots = layout.slots(replacement_vectors)

            def score(slots: np.ndarray) -> np.ndarray:
                distinct, inverse_indices = layout.distinct(slots)
                return index.sums(distinct)[inverse_indices, 0]

            margins = np.tile(score(base_slots), (len(inputs_by_column), 1))
            for column_margins, inputs in zip(margins, inputs_by_column):
                if len(
                    changed := np.flatnonzero(
                        (base_slots[inputs] != new_slots[inputs]).any(axis=0)
                    )
                ):
                    slots = base_slots.take(changed, axis=1)
                    slots[inputs] = new_slots[inputs].take(changed, axis=1)
                    column_margins[changed] = score(slots)
            return to_vectors(margins.T)

        return swapped_tree_margins(self.vector(), self.vector(replacement))

    def staged_margins(self) -> Column:
        """Return an array of each row's cumulative margins after each of ``tree_numbers``."""
        stages = itertools.groupby(
            zip(self.trees, self.leaves), lambda pair: pair[0].tree_no
        )
        groups = [
            [PackedTree.of(*leaves) for _, leaves in stage] for _, stage in stages
        ]
        model = BroadcastValue((self.layout, LeafIndex(groups)))

        @arrow_udf("array<double>")
        def staged_tree_margins(vectors: pa.Array) -> pa.Array:
            layout, index = model.value
            return to_vectors(index.sums(layout.slots(vectors)).cumsum(axis=1))

        return staged_tree_margins(self.vector())
