"""Vectorized NumPy kernels that process one Arrow batch. Loops run over tree nodes, never over rows.

This module is pickled by value for executors, so it may import only constants and ``trees`` from the package.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from keepwell.functions.probability import LIKELIHOOD_FLOOR
from keepwell.models.trees import Columns, Ensemble, Node

# Round SHAP values to this many decimals so that floating-point error does not affect ties or exact zeros.
SHAP_DECIMALS = 13
# SHAP values are precomputed for trees up to this depth. Each extra level would quadruple a tree's tables (now 25 kB).
MAX_TABLE_DEPTH = 5

# Gauss-Legendre quadrature points and weights, indexed by the number of points minus one.
QuadratureRules = Sequence[tuple[np.ndarray, np.ndarray]]


class ShapTable(NamedTuple):
    """Per-feature SHAP contributions of a few leaves. Bit n of an entry's index is set if ``splits[n]`` goes left."""

    splits: tuple[Node, ...]
    names: tuple[str, ...]
    impacts: np.ndarray


class Explainer(NamedTuple):
    """Precomputed state for ``shapley_values``: lookup ``tables`` for shallow trees, plus the ``deep`` trees."""

    names: tuple[str, ...]
    tables: list[ShapTable]
    deep: list[Node]
    rules: QuadratureRules


def to_columns(features: pa.Array, feature_names: Sequence[str]) -> Columns:
    """Convert a batch of feature arrays to one contiguous vector per feature."""
    matrix = features.flatten().to_numpy().reshape(len(features), len(feature_names))
    return dict(zip(feature_names, np.ascontiguousarray(matrix.T)))


def to_arrays(vectors: np.ndarray) -> pa.Array:
    """Convert a ``(width, rows)`` matrix to an Arrow array with one list per row."""
    width, rows = vectors.shape
    return pa.ListArray.from_arrays(
        np.arange(rows + 1, dtype=np.int32) * width, vectors.T.ravel()
    )


def predict_log_odds(trees: Sequence[Node], columns: Columns, rows: int) -> np.ndarray:
    """Predict each row's log-odds by summing its leaf values across all trees."""
    return sum((tree.predict(columns, rows) for tree in trees), np.zeros(rows))


def staged_log_odds(
    trees: Sequence[Node], columns: Columns, start: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the cumulative log-odds after each tree."""
    for tree in trees:
        start = start + tree.predict(columns, len(start))
        yield start


def compute_log_losses(log_odds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute each row's log loss from its log-odds, using the same steps as ``row_log_loss`` so results match."""
    with np.errstate(over="ignore"):
        probabilities = 1 / (1 + np.exp(-log_odds))
    return -np.log(
        np.maximum(
            np.where(labels == 1, probabilities, 1 - probabilities), LIKELIHOOD_FLOOR
        )
    )


def prepare_explainer(model: Ensemble) -> Explainer:
    """Precompute the SHAP lookup tables and quadrature rules, which depend only on the model."""
    rules = [
        np.polynomial.legendre.leggauss(i + 1)
        for i in range(len(model.feature_names) // 2 + 1)
    ]
    shallow_trees = (tree for tree in model.trees if 0 < tree.depth <= MAX_TABLE_DEPTH)
    tables = [
        _build_shap_table(branch, rules)
        for tree in shallow_trees
        for branch in _decompose_tree(tree)
    ]
    return Explainer(
        model.feature_names,
        tables,
        [tree for tree in model.trees if tree.depth > MAX_TABLE_DEPTH],
        rules,
    )


def _decompose_tree(tree: Node) -> Iterator[Node]:
    """Yield trees that sum to ``tree``. Each keeps one subtree of at most four leaves and predicts 0 elsewhere."""
    if tree.depth <= 2:
        yield tree
        return
    yield from (
        tree._replace(left=branch, right=Node(cover=tree.right.cover))
        for branch in _decompose_tree(tree.left)
    )
    yield from (
        tree._replace(left=Node(cover=tree.left.cover), right=branch)
        for branch in _decompose_tree(tree.right)
    )


def _build_shap_table(branch: Node, rules: QuadratureRules) -> ShapTable:
    """Precompute the SHAP values of ``branch`` for every combination of split outcomes."""
    splits = [node for node in branch.walk() if not node.is_leaf]
    indices = np.arange(2 ** len(splits))
    goes_left = {id(split): indices >> bit & 1 == 1 for bit, split in enumerate(splits)}
    shap_values = {split.feature: np.zeros(len(indices)) for split in splits}
    for leaf, conditions in branch.paths_by(lambda split: goes_left[id(split)]):
        if leaf.value:
            cover_ratios, satisfied = map(np.array, zip(*conditions.values()))
            for name, values in zip(
                conditions, _leaf_shap_values(leaf, cover_ratios, satisfied, rules)
            ):
                shap_values[name] += values
    criteria = (
        Node(
            feature=split.feature,
            threshold=split.threshold,
            left_codes=split.left_codes,
        )
        for split in splits
    )
    return ShapTable(
        tuple(criteria), tuple(shap_values), np.array(list(shap_values.values()))
    )


def _leaf_shap_values(
    leaf: Node, cover_ratios: np.ndarray, satisfied: np.ndarray, rules: QuadratureRules
) -> np.ndarray:
    """Compute one leaf's SHAP values for the features on its path, for each pattern of ``satisfied`` conditions.

    A leaf contributes its value times one factor per feature on its path: ``satisfied`` (0 or 1) if the feature is
    known, and its cover ``ratio`` otherwise. By Owen (1972), a feature's Shapley value in such a product is
    ``satisfied - ratio`` times the integral over t in [0, 1] of the product of ``ratio + t * (satisfied - ratio)``
    for the other features. The integrand is a polynomial, so Gauss-Legendre quadrature is exact.
    """
    points, weights = rules[(len(cover_ratios) - 1) // 2]
    deltas = satisfied - cover_ratios[:, None]
    factors = cover_ratios[:, None, None] + deltas[:, :, None] * (points + 1) / 2
    return leaf.value * deltas * ((factors.prod(axis=0) / factors) @ weights / 2)


def shapley_values(explainer: Explainer, columns: Columns, rows: int) -> np.ndarray:
    """Compute exact path-dependent SHAP values (Lundberg et al., 2020), one vector per feature.

    Shallow trees use lookup tables. Each leaf of a deep tree is evaluated once per distinct pattern of satisfied
    conditions in the batch.
    """
    shap_values = np.zeros((len(explainer.names), rows))
    shap_by_feature = dict(zip(explainer.names, shap_values))
    # Cache split outcomes, since tables from the same tree share its upper splits.
    goes_left = lru_cache(2**MAX_TABLE_DEPTH)(
        lambda split: split.goes_left(columns).view(np.uint8)
    )
    for table in explainer.tables:
        indices = np.zeros(rows, np.min_scalar_type(2 ** len(table.splits) - 1))
        for split in reversed(table.splits):
            indices += indices + goes_left(split)
        indices = indices.astype(np.intp)
        for name, values in zip(table.names, table.impacts):
            shap_by_feature[name] += values.take(indices)
    for tree in explainer.deep:
        for leaf, conditions in tree.paths(columns):
            cover_ratios, satisfied = map(np.array, zip(*conditions.values()))
            pattern_indices, patterns = _distinct_patterns(satisfied)
            for name, values in zip(
                conditions,
                _leaf_shap_values(leaf, cover_ratios, patterns, explainer.rules),
            ):
                shap_by_feature[name] += values.take(pattern_indices)
    return shap_values.round(SHAP_DECIMALS) + 0.0


def _distinct_patterns(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize a ``(conditions, rows)`` boolean matrix into per-row pattern indices and its distinct columns."""
    bits = np.arange(len(flags), dtype=np.min_scalar_type(2 ** len(flags) - 1))[:, None]
    pattern_indices, bitmasks = pd.factorize(np.bitwise_or.reduce(flags << bits))
    return pattern_indices, (bitmasks >> bits) & 1


def counterfactual_log_odds(
    model: Ensemble, columns: Columns, rows: int, grid: Mapping[str, np.ndarray]
) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """For each feature, yield its name, each row's grid index, and the log-odds with each grid value substituted.

    ``grid`` holds the upper bound of every interval between splits, in ascending order. A row that satisfies a leaf's
    other conditions reaches it over a contiguous range of grid values, whose endpoints go into a difference array.
    """
    deltas = {name: np.zeros((len(values), rows)) for name, values in grid.items()}
    for tree in model.trees:
        for (leaf, conditions), (_, grid_conditions) in zip(
            tree.paths(columns), tree.paths(grid)
        ):
            violations = {
                name: (~satisfied).view(np.uint8)
                for name, (_, satisfied) in conditions.items()
            }
            violation_counts = sum(violations.values())
            for name, (_, in_range) in grid_conditions.items():
                (matching_rows,) = (violation_counts == violations[name]).nonzero()
                (boundaries,) = (in_range[1:] != in_range[:-1]).nonzero()
                for i in boundaries + 1:
                    deltas[name][i][matching_rows] += (
                        leaf.value if in_range[i] else -leaf.value
                    )
    actual_log_odds = predict_log_odds(model.trees, columns, rows)
    for name, values in grid.items():
        actual_indices = np.searchsorted(values, columns[name])
        contributions = deltas.pop(name).cumsum(axis=0)
        yield name, actual_indices, actual_log_odds + (
            contributions - contributions[actual_indices, np.arange(rows)]
        )
