"""Brute-force reference implementations of the library's computations, for small inputs."""

import json
import math
import re
from collections.abc import Iterable, Mapping
from itertools import combinations

from keepwell.models.trees import Ensemble, Node

AGE_LEVELS = ["0-18", "19-35", "36-50", "51+", "unknown"]


def _select_child(node: Node, row: Mapping) -> Node:
    if node.feature == "age_group":
        return (
            node.left
            if AGE_LEVELS.index(row["age_group"] or "unknown") in node.left_codes
            else node.right
        )
    return node.left if (row.get(node.feature) or 0) <= node.threshold else node.right


def _expected_leaf_value(node: Node, row: Mapping, subset: Iterable[str]) -> float:
    if node.left is None:
        return node.value
    if node.feature in subset:
        return _expected_leaf_value(_select_child(node, row), row, subset)
    return sum(
        child.cover / node.cover * _expected_leaf_value(child, row, subset)
        for child in (node.left, node.right)
    )


def log_odds(model: Ensemble, row: Mapping) -> float:
    return sum(
        _expected_leaf_value(tree, row, model.feature_names) for tree in model.trees
    )


def sigmoid(score: float) -> float:
    return 1 / (1 + math.exp(-score))


def probability(model: Ensemble, row: Mapping) -> float:
    return sigmoid(log_odds(model, row))


def shapley_values(model: Ensemble, row: Mapping) -> dict[str, float]:
    """Compute exact Shapley values by enumerating all subsets of the features that each tree uses."""
    impacts = dict.fromkeys(model.feature_names, 0.0)
    for tree in model.trees:
        features = {node.feature for node in tree.walk() if node.left is not None}
        subsets = (
            frozenset(subset)
            for size in range(len(features) + 1)
            for subset in combinations(features, size)
        )
        expected_values = {
            subset: _expected_leaf_value(tree, row, subset) for subset in subsets
        }
        for subset in expected_values:
            for name in features - subset:
                weight = 1 / (len(features) * math.comb(len(features) - 1, len(subset)))
                impacts[name] += weight * (
                    expected_values[subset | {name}] - expected_values[subset]
                )
    return impacts


def log_loss(pairs: Iterable[tuple[int, float]]) -> float:
    losses = [
        -math.log(max(prob if label else 1 - prob, 1e-15)) for label, prob in pairs
    ]
    return sum(losses) / len(losses)


def auc(pairs: Iterable[tuple[int, float]]) -> float | None:
    pairs = list(pairs)
    positives, negatives = (
        [prob for label, prob in pairs if label == target] for target in (1, 0)
    )
    concordance = [
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    ]
    return sum(concordance) / len(concordance) if concordance else None


def _as_float(value) -> float | None:
    if isinstance(value, str):
        return (
            float(value)
            if re.fullmatch(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?", value)
            else None
        )
    return float(value) if isinstance(value, (bool, float)) else None


def _reject_json_constant(constant: str) -> None:
    raise ValueError(constant)


def validate_request(
    endpoint: str, body: str | None
) -> tuple[str | None, dict | None, int | None]:
    """Validate a request body and return ``(reject_reason, features, top_n)``."""
    try:
        parsed = json.loads(body, parse_int=float, parse_constant=_reject_json_constant)
    except (TypeError, ValueError):
        parsed = None
    if not isinstance(parsed, dict):
        return "bad_json", None, None
    if not isinstance(parsed.get("features"), dict):
        return "no_features", None, None
    features = {name: _as_float(value) for name, value in parsed["features"].items()}
    if None in features.values():
        return "bad_value", None, None
    if endpoint != "explain":
        return None, features, None
    top_n = _as_float(parsed.get("top_n", 10.0))
    if top_n is None or not -(2**31) <= top_n < 2**31 or top_n % 1:
        return "bad_top_n", None, None
    return None, features, int(top_n)


def request_row(features: Mapping[str, float]) -> dict:
    """Build the feature row for a request, deriving ``age_group`` from ``bd``."""
    age = features.get("bd", 0)
    age_group = None if age <= 0 else AGE_LEVELS[(age > 18) + (age > 35) + (age > 50)]
    return {**features, "age_group": age_group}
