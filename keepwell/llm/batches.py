"""Apply kernels to a DataFrame's text column in size-limited slices, without a shuffle."""

import sys
from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keepwell.llm.arrays import flatten_bytes

# Pickle kernels by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

MEGABYTE = 1 << 20

# Takes an array of non-null texts and returns the output columns keyed by name.
TextKernel = Callable[[pa.Array], Mapping[str, Any]]


def quoted_col(*path: str) -> Column:
    """Reference a column by its literal name, even if it has dots or backticks. A table alias may be passed first."""
    return F.col(".".join("`{}`".format(name.replace("`", "``")) for name in path))


def unique_column_name(frame: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column in ``frame``."""
    existing_names = {column.lower() for column in frame.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def sanitize_text(text: Column) -> Column:
    """Convert text to valid UTF-8 and replace null with an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def iter_slices(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``slice_bytes``. An oversized text gets its own slice."""
    offsets, start = flatten_bytes(texts)[1], 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + slice_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def map_texts(
    text: Column,
    make_kernel: Callable[[], TextKernel],
    output_schema: StructType,
    slice_bytes: int = MEGABYTE,
) -> Column:
    """Map each text to a struct with ``output_schema``. Each non-empty task creates one kernel and reuses it."""
    arrow_schema = to_arrow_schema(output_schema)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for texts in batches:
            kernel = kernel or make_kernel()
            for row_slice in iter_slices(texts, slice_bytes):
                yield pa.RecordBatch.from_pydict(
                    dict(kernel(texts[row_slice])), arrow_schema
                ).to_struct_array()
            # Python workers are reused and would otherwise retain freed memory from one operator to the next.
            pa.default_memory_pool().release_unused()

    return F.arrow_udf(apply, output_schema)(sanitize_text(text))


def with_fields(frame: DataFrame, struct: Column) -> DataFrame:
    """Expand an expensive struct expression into columns, overwriting existing columns with the same names.

    Exploding a single-element array prevents a downstream filter from making Spark evaluate the struct twice.
    """
    temp_column = unique_column_name(frame, "_result")
    struct_df = frame.select("*", F.explode(F.array(struct)).alias(temp_column))
    return (
        struct_df.drop(*struct_df.schema[temp_column].dataType.names)
        .select("*", f"{temp_column}.*")
        .drop(temp_column)
    )
