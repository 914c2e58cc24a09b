from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keepwell.llm import resharding
from keepwell.llm.flow import min_cost_flow
from keepwell.llm.resharding import ShardSet, even_capacities
from tests.builders import sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents


def write_files(folder, *texts_per_file):
    """Write one Parquet file per list of texts, with IDs increasing across files."""
    folder.mkdir()
    for file_index, texts in enumerate(texts_per_file):
        ids = pa.array(
            range(1000 * file_index, 1000 * file_index + len(texts)), pa.int64()
        )
        pq.write_table(
            pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())}),
            folder / f"{file_index}.parquet",
        )
    return str(folder)


def count_lists(max_value):
    return st.lists(st.integers(0, max_value), min_size=1, max_size=3)


@settings(deadline=None, max_examples=200)
@given(st.data(), count_lists(2), count_lists(3))
def test_min_cost_flow_matches_brute_force_optimum(data, supplies, capacities):
    capacities[0] += max(0, sum(supplies) - sum(capacities))
    costs = np.array(
        [[data.draw(st.integers(0, 9)) for _ in capacities] for _ in supplies]
    )
    units = np.repeat(range(len(supplies)), supplies)
    assignments = product(range(len(capacities)), repeat=len(units))
    feasible = (
        sinks
        for sinks in assignments
        if all(n <= capacities[sink] for sink, n in Counter(sinks).items())
    )
    flow = min_cost_flow(supplies, capacities, costs)
    assert (
        flow.min() >= 0
        and flow.sum(axis=1).tolist() == supplies
        and (flow.sum(axis=0) <= capacities).all()
    )
    assert (flow * costs).sum() == min(
        sum(costs[arc] for arc in zip(units, sinks)) for sinks in feasible
    )


def test_adding_shard_moves_only_excess_rows_and_reuses_other_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(resharding, "RUN_ROWS", 7)
    old = ShardSet.adopt(
        spark, write_files(tmp_path / "old", *[["nine byte"] * 20] * 6), 2
    )
    assert old.plan([500, 350, 350]).tolist() == [[500, 0, 100], [0, 350, 250]]
    new = old.reshard([500, 350, 350], str(tmp_path / "new shards [1]"))
    assert new.sizes() == [500, 350, 350]
    assert [entry for entry in old.files if entry in new.files] == old.files[:3]

    before = dict(sorted_rows(old.read(), "doc_id", "shard"))
    after = sorted_rows(
        ShardSet.load(spark, str(tmp_path / "new shards [1]")).read(),
        "shard",
        "slot",
        "doc_id",
    )
    assert sorted(doc_id for _, _, doc_id in after) == sorted(before)
    assert sum(before[doc_id] != shard for shard, _, doc_id in after) == 35
    slots = [
        (shard, slot)
        for shard, num_rows in enumerate([50, 35, 35])
        for slot in range(num_rows)
    ]
    assert [row[:2] for row in after] == slots
    assert new.reshard([1200], str(tmp_path / "one")).sizes() == [1200]


def test_no_files_are_rewritten_when_shards_are_within_capacity(spark, tmp_path):
    old = ShardSet.adopt(spark, write_files(tmp_path / "old", ["a"], [], ["bc"]), 2)
    assert old.reshard([9, 9, 9], str(tmp_path / "new")).files == old.files
    with pytest.raises(ValueError, match="hold 4 of 5"):
        old.plan([2, 2])


def test_preserves_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    docs = documents(
        spark,
        EDGE_CASE_TEXTS,
        ["shard", "slot", "source", "block", "_metadata", "size"],
    )
    docs = docs.union(docs).union(
        docs.limit(1).selectExpr(*["NULL"] * len(docs.columns))
    )
    docs.coalesce(1).write.parquet(str(tmp_path / "old"))
    old = ShardSet.adopt(spark, str(tmp_path / "old"), 1)
    new = old.reshard(even_capacities(sum(old.sizes()), 5), str(tmp_path / "new"))
    assert sorted_rows(
        spark.read.parquet(*(entry.file for entry in new.files))
    ) == sorted_rows(docs)
    assert len(set(sorted_rows(new.read(), "shard", "slot"))) == docs.count()
    assert sum(new.sizes()) == 1 + 2 * sum(
        len((text or "").encode()) + 1 for text in EDGE_CASE_TEXTS
    )


def test_empty_table_produces_empty_shards(spark, tmp_path):
    new = ShardSet.adopt(spark, write_files(tmp_path / "old", []), 2).reshard(
        [0, 0, 0], str(tmp_path / "new")
    )
    assert (new.sizes(), new.read().columns, new.read().count()) == (
        [0] * 3,
        ["doc_id", "text", "shard", "slot"],
        0,
    )


def test_rejects_partitioned_table(spark, tmp_path):
    documents(spark, ["a"], ["source"]).write.partitionBy("source").parquet(
        str(tmp_path / "old")
    )
    with pytest.raises(ValueError, match="folder names"):
        ShardSet.adopt(spark, str(tmp_path / "old"), 1)
