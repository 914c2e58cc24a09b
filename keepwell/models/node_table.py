"""Tabular model storage: a metadata row with the ordered feature names, and one row per tree node.

This is the only module that collects saved models to the driver, and it enforces a limit on their size.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from keepwell.errors import ModelTooLargeError, NoModelError
from keepwell.models.trees import Ensemble, Node
from keepwell.operators.model_records import MODEL_RECENCY_ORDER
from keepwell.runtime import create_local_df
from keepwell.schemas import AGE_GROUP, AGE_LEVELS, TREE_NODES
from keepwell.settings import MAX_MODEL_NODES

NO_CHILD = -1


def get_latest_model_entries(meta: DataFrame, limit: int | None = None) -> list[Row]:
    """Return ``model_id`` and ``feature_names`` for all models, or the latest ``limit``, newest first.

    Raises ``NoModelError`` if there are none.
    """
    ordered_df = meta.orderBy(*map(F.desc, MODEL_RECENCY_ORDER)).select(
        "model_id", "feature_names"
    )
    entries = ordered_df.collect() if limit is None else ordered_df.take(limit)
    if not entries:
        raise NoModelError("No model is saved; train one first")
    return entries


class ModelRegistry:
    """Loads saved models from a metadata table and a node table."""

    def __init__(
        self, meta: DataFrame, nodes: DataFrame, max_nodes: int = MAX_MODEL_NODES
    ):
        self.meta = meta
        self.nodes = nodes
        self.max_nodes = max_nodes

    def current(self) -> Ensemble:
        """Load the most recently trained model."""
        return self.newest(1)[0]

    def newest(self, limit: int) -> list[Ensemble]:
        """Load up to ``limit`` models, newest first."""
        return self._load(get_latest_model_entries(self.meta, limit))

    def groups(
        self, model_ids: Sequence[int] | None = None
    ) -> Iterator[list[Ensemble]]:
        """Yield all models, or those in ``model_ids``, in batches as large as ``max_nodes`` allows."""
        meta = (
            self.meta
            if model_ids is None
            else self.meta.filter(F.col("model_id").isin(list(model_ids)))
        )
        node_counts = dict(self.nodes.groupBy("model_id").count().collect())
        batch, remaining_capacity = [], self.max_nodes
        for entry in get_latest_model_entries(meta):
            node_count = node_counts.get(entry.model_id, 0)
            if batch and node_count > remaining_capacity:
                yield self._load(batch)
                batch, remaining_capacity = [], self.max_nodes
            batch.append(entry)
            remaining_capacity -= node_count
        yield self._load(batch)

    def _load(self, entries: Sequence[Row]) -> list[Ensemble]:
        model_ids = [entry.model_id for entry in entries]
        rows = self.nodes.filter(F.col("model_id").isin(model_ids)).take(
            self.max_nodes + 1
        )
        if len(rows) > self.max_nodes:
            raise ModelTooLargeError(
                f"Models {model_ids} have more than {self.max_nodes} nodes; see max_model_nodes"
            )
        trees = {model_id: defaultdict(dict) for model_id in model_ids}
        for row in map(Row.asDict, rows):
            trees[row["model_id"]][row["tree_no"]][row["node_no"]] = row
        models = []
        for model_id, feature_names in entries:
            if not trees[model_id]:
                raise NoModelError(f"Model {model_id} has metadata but no trees")
            roots = tuple(
                _build_node(nodes, 0) for _, nodes in sorted(trees[model_id].items())
            )
            models.append(Ensemble(tuple(feature_names), roots, model_id))
        return models


def _build_node(nodes: Mapping[int, Mapping[str, Any]], node_no: int) -> Node:
    row = nodes[node_no]
    if row["left_no"] == NO_CHILD:
        return Node(value=row["leaf_value"], cover=row["cover"])
    codes = tuple(
        code for code, level in enumerate(AGE_LEVELS) if level in row["left_levels"]
    )
    return Node(
        cover=row["cover"],
        feature=row["feature"],
        threshold=row["threshold"],
        left_codes=codes if row["feature"] == AGE_GROUP else None,
        left=_build_node(nodes, row["left_no"]),
        right=_build_node(nodes, row["right_no"]),
    )


def _rows(tree_no: int, root: Node) -> Iterator[dict[str, Any]]:
    """Yield one row per node of a tree, numbered in breadth-first order."""
    queue = [root]
    for node_no, node in enumerate(queue):
        yield {
            "tree_no": tree_no,
            "node_no": node_no,
            "feature": node.feature,
            "threshold": node.threshold,
            "left_levels": [AGE_LEVELS[code] for code in node.left_codes or ()],
            "left_no": NO_CHILD if node.is_leaf else len(queue),
            "right_no": NO_CHILD if node.is_leaf else len(queue) + 1,
            "leaf_value": node.value,
            "cover": node.cover,
        }
        if not node.is_leaf:
            queue += [node.left, node.right]


def to_node_table(spark: SparkSession, model: Ensemble) -> DataFrame:
    """Flatten a model's trees into a DataFrame with one row per node."""
    rows = (
        row for tree_no, tree in enumerate(model.trees) for row in _rows(tree_no, tree)
    )
    return create_local_df(spark, rows, TREE_NODES)
