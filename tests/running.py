"""Helpers to run small queries concurrently. Running them sequentially would leave most cores idle."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def selected_param_values(request: pytest.FixtureRequest, param_name: str) -> list:
    """Return the distinct values of a parameter across the requesting module's selected tests."""
    callspecs = (
        getattr(item, "callspec", None)
        for item in request.session.items
        if item.module is request.module
    )
    return list(
        dict.fromkeys(
            spec.params[param_name]
            for spec in callspecs
            if spec and param_name in spec.params
        )
    )


@contextmanager
def side_by_side(
    spark: SparkSession, folder: str, queries: Iterable[Query]
) -> Iterator[dict[Query, Future]]:
    """Run the queries concurrently on the tables in ``folder`` and yield a mapping of query to result future."""

    def run(query: Query) -> pa.Table:
        return query(spark, folder).toArrow()

    pool = ThreadPoolExecutor(6)
    try:
        yield {query: pool.submit(run, query) for query in queries}
    finally:
        pool.shutdown(cancel_futures=True)
