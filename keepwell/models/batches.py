"""Run kernels over the Arrow batches of each DataFrame partition, without a shuffle.

Trees could be expressed as nested ``CASE`` expressions, but even thirty trees generate a method too large for the
JVM to compile, at which point NumPy is several times faster. Each kernel captures its model in a closure, and Spark
broadcasts large closures automatically.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from keepwell.models import kernels, trees
from keepwell.models.kernels import to_arrays, to_columns
from keepwell.models.trees import Columns
from keepwell.schemas import DOUBLE, LABEL

# Pickle these modules by value so that executors need NumPy, pandas and Arrow, but not this package.
cloudpickle.register_pickle_by_value(trees)
cloudpickle.register_pickle_by_value(kernels)

# Takes a batch and its row count.
RowKernel = Callable[[Columns, int], np.ndarray]
# Takes a batch and its labels, and yields small tables of partial aggregates.
SummaryKernel = Callable[[Columns, np.ndarray], Iterable[Mapping[str, Sequence]]]


def map_rows_to_scalar(
    features: Column, feature_names: Sequence[str], kernel: RowKernel
) -> Column:
    """Apply a kernel that returns a vector, producing one double per row."""

    def apply(batch: pa.Array) -> pa.Array:
        return pa.array(kernel(to_columns(batch, feature_names), len(batch)))

    return F.arrow_udf(apply, DOUBLE)(features)


def map_rows_to_array(
    features: Column, feature_names: Sequence[str], kernel: RowKernel
) -> Column:
    """Apply a kernel that returns a ``(width, rows)`` matrix, producing one array of doubles per row."""

    def apply(batch: pa.Array) -> pa.Array:
        return to_arrays(kernel(to_columns(batch, feature_names), len(batch)))

    return F.arrow_udf(apply, ArrayType(DOUBLE))(features)


def summarize_batches(
    df: DataFrame,
    features: Column,
    feature_names: Sequence[str],
    kernel: SummaryKernel,
    schema: StructType,
    max_rows: int = 10_000,
) -> DataFrame:
    """Apply a kernel to batches of up to ``max_rows`` labelled rows, returning partial aggregates for Spark to sum."""
    arrow_schema = to_arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, max_rows):
                values, labels = batch.slice(start, max_rows).columns
                for partial in kernel(
                    to_columns(values, feature_names), labels.to_numpy()
                ):
                    yield pa.RecordBatch.from_pydict(dict(partial), arrow_schema)

    return df.select(features.alias("inputs"), LABEL).mapInArrow(apply, schema)
