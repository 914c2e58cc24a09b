"""Helpers for joining a corpus with a narrow table that is usually, but not always, small."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepwell.runtime import materialize

# About 100 MB as a hash table with a few numeric columns per row.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a narrow ``df`` and add a broadcast hint if it has at most ``MAX_BROADCAST_ROWS`` rows."""
    df = materialize(df)
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df
