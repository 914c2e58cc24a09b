"""Plain data structures for a boosted-tree model, small enough to serialize with a task.

This module is pickled by value for the executors, so it must not import the rest of the package.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np

# A columnar batch of rows: maps each feature name to its values.
Columns = Mapping[str, np.ndarray]


class PathCondition(NamedTuple):
    """A path's combined splits on one feature: the cover fraction (``share``) and matching-row mask (``met``)."""

    share: float
    met: np.ndarray


class Node(NamedTuple):
    """A leaf with log-odds ``value``, or a split on ``feature``. ``cover`` is the node's training row count."""

    value: float = 0.0
    cover: int = 0
    feature: str = ""
    threshold: float = 0.0
    left_codes: tuple[int, ...] | None = None
    left: Node | None = None
    right: Node | None = None

    @property
    def is_leaf(self) -> bool:
        return self.left is None

    @property
    def depth(self) -> int:
        """The number of splits on the longest path from this node to a leaf."""
        return 0 if self.is_leaf else 1 + max(self.left.depth, self.right.depth)

    def goes_left(self, columns: Columns) -> np.ndarray:
        """Return a mask of rows with a value in ``left_codes`` (categorical) or at most the threshold (numeric)."""
        values = columns[self.feature]
        return (
            values <= self.threshold
            if self.left_codes is None
            else np.isin(values, self.left_codes)
        )

    def walk(self) -> Iterator[Node]:
        """Yield this node and its descendants in pre-order."""
        yield self
        if not self.is_leaf:
            yield from self.left.walk()
            yield from self.right.walk()

    def leaves(self) -> list[Node]:
        """Return the leaves of this subtree, from left to right."""
        return [node for node in self.walk() if node.is_leaf]

    def leaf_reached(self, columns: Columns, rows: int) -> np.ndarray:
        """Return the index in ``leaves`` of the leaf that each row reaches."""
        num_leaves = len(self.leaves())
        leaf_indices = iter(np.arange(num_leaves, dtype=np.min_scalar_type(num_leaves)))

        def traverse(node: Node) -> np.ndarray:
            if node.is_leaf:
                return next(leaf_indices)
            left = traverse(node.left)
            right = traverse(node.right)
            # Arithmetic on bytes is more than twice as fast as np.where, which branches on every row.
            return right - node.goes_left(columns) * (right - left)

        return np.broadcast_to(traverse(self), rows)

    def predict(self, columns: Columns, rows: int) -> np.ndarray:
        """Return the value of the leaf that each row reaches."""
        return np.take(
            [leaf.value for leaf in self.leaves()], self.leaf_reached(columns, rows)
        )

    def paths(
        self, columns: Columns
    ) -> Iterator[tuple[Node, Mapping[str, PathCondition]]]:
        """Yield each leaf from left to right, with the condition for every feature on its decision path."""
        return self.paths_by(lambda split: split.goes_left(columns))

    def paths_by(
        self,
        goes_left: Callable[[Node], np.ndarray],
        path_conditions: Mapping[str, PathCondition] | None = None,
    ) -> Iterator[tuple[Node, Mapping[str, PathCondition]]]:
        """Yield leaves and conditions like ``paths``, using ``goes_left`` to route rows at each split."""
        path_conditions = path_conditions or {}
        if self.is_leaf:
            yield self, path_conditions
            return
        cover_fraction, path_mask = path_conditions.get(self.feature, (1.0, True))
        left_mask = goes_left(self)
        for child, child_mask in ((self.left, left_mask), (self.right, ~left_mask)):
            condition = PathCondition(
                cover_fraction * child.cover / self.cover, path_mask & child_mask
            )
            yield from child.paths_by(
                goes_left, {**path_conditions, self.feature: condition}
            )


class Ensemble(NamedTuple):
    """A tree ensemble whose outputs sum to the log-odds of churn. Only saved models have a ``model_id``."""

    feature_names: tuple[str, ...]
    trees: tuple[Node, ...]
    model_id: int | None = None

    @property
    def base_value(self) -> float:
        """The expected log-odds when no feature values are known."""
        return sum(
            leaf.value * leaf.cover / tree.cover
            for tree in self.trees
            for leaf in tree.leaves()
        )
