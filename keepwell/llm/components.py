"""Connected components via alternating large-star/small-star (Kiveris et al., 2014), using joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepwell.runtime import materialize


def connected_components(
    pairs: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the minimum node in its connected component."""
    edges = pairs.select(
        F.greatest(src_column, dst_column).alias("node"),
        F.least(src_column, dst_column).alias("root"),
    )
    edges = materialize(edges.filter("node <> root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that points to a smaller node has degree one."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "end"))
    return (
        endpoints.groupBy("end")
        .agg(((F.min("side") == 0) & (F.count("*") > 1)).alias("busy"))
        .filter("busy")
        .isEmpty()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    # Materialize to force a new shuffle for the join, so Spark can split partitions skewed by high-degree nodes.
    return materialize(edges.groupBy("node").agg(F.min("root").alias("least")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    joined_df = edges.join(
        _min_neighbours(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined_df.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour and reconnect its other smaller neighbours to that minimum."""
    joined_df = edges.join(_min_neighbours(edges), "node")
    return joined_df.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()
