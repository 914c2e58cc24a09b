import gzip
import json
from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keepwell.errors import MissingInputError, ModelTooLargeError, NoModelError
from keepwell.models.node_table import ModelRegistry
from keepwell.operators.model_records import model_info
from keepwell.schemas import LABELS, SCORES
from keepwell.settings import BoostingParams, RawLayout, Settings, UsageSample
from keepwell.sources.csv_files import csv_writer, read_csv
from keepwell.sources.model_store import ModelStore
from keepwell.sources.raw import RawTables
from tests.builders import (
    TWO_TREE_MODEL,
    add_file,
    april_timestamp,
    constant_model,
    make_df,
    random_model,
    sorted_rows,
)

EDGE_CASE_KEYS = [
    *(" padded ", "com,ma", 'quo"te', "back\\slash\\", "two\nlines", "cr\r\nlf"),
    *("#hash", "größe", "msno", "null"),
]


def test_csv_columns_are_resolved_by_per_file_header(spark, tmp_path):
    (tmp_path / "a, [1].csv").write_text(
        '\N{BYTE ORDER MARK}msno,is_churn\r\n" a ",1\r\nb,\r\n', encoding="utf-8"
    )
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress(b'"is_churn",note,msno\n0,"x, ""y""",c\nyes,z,""\n')
    )
    (tmp_path / "c.csv").write_text("")
    assert sorted_rows(read_csv(spark, str(tmp_path), LABELS)) == [
        (None, None),
        (" a ", 1),
        ("b", None),
        ("c", 0),
    ]


def test_csv_parses_integers_formatted_as_decimals(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "msno,is_churn\n1.0,1.0\nb,-20.0\nc,1.5\nd,.0\ne,100\n"
    )
    expected = [("1.0", 1), ("b", -20), ("c", None), ("d", None), ("e", 100)]
    assert sorted_rows(read_csv(spark, str(tmp_path), LABELS)) == expected


def test_csv_row_order_is_preserved_across_file_partitions(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 700)
    configure("spark.sql.files.openCostInBytes", 0)
    for name, numbers in (
        ("1.csv", range(10)),
        ("2 [ü%].csv", range(10, 900)),
        ("3.csv", range(900, 930)),
    ):
        (tmp_path / name).write_text(
            "msno,is_churn\n" + "".join(f"a,{n}\n" for n in numbers)
        )
    ordered_df = read_csv(
        spark, str(tmp_path), LABELS, order_column="position"
    ).orderBy("position")
    assert [row.is_churn for row in ordered_df.collect()] == list(range(930))


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    labels_df = make_df(
        spark, LABELS, [(key, 1) for key in EDGE_CASE_KEYS] + [(None, 0)]
    )
    csv_writer(labels_df).save(str(tmp_path / "labels"))
    assert sorted_rows(
        read_csv(spark, str(tmp_path / "labels"), LABELS, multiline=True)
    ) == sorted_rows(labels_df)


def test_score_export_is_lossless_and_overwrites_previous_output(spark, workspace):
    scores_df = make_df(
        spark,
        SCORES,
        [(key, 1 / 3**n, 0) for n, key in enumerate([*EDGE_CASE_KEYS, ""])],
    )
    for _ in range(2):
        workspace.write_scores_csv(scores_df, model_id=7)
    assert sorted_rows(workspace.read_scores_csv()) == [
        (*row, 7) for row in sorted_rows(scores_df)
    ]


def test_errors_identify_missing_inputs(spark, tmp_path):
    (tmp_path / "train_labels.csv").write_text("msno,Is_Churn\na,1\n")
    add_file(tmp_path, "train_labels", pa.table({"msno": ["a"]}))
    for file_format in ("csv", "parquet"):
        raw_tables = RawTables(spark, RawLayout(str(tmp_path), file_format))
        with pytest.raises(MissingInputError, match="is_churn"):
            raw_tables.read("train_labels")
        with pytest.raises(MissingInputError, match="members is missing"):
            raw_tables.read("members")
        with pytest.raises(NoModelError):
            raw_tables.models()


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_raw_layout_supports_column_mapping_and_extra_columns(
    spark, tmp_path, file_format
):
    (tmp_path / "train_labels.csv").write_text("cohort,left,msno,ignored\n7,1,a,x\n")
    source_df = make_df(
        spark, "cohort int, left int, msno string, ignored string", [(7, 1, "a", "x")]
    )
    add_file(tmp_path, "train_labels", source_df.toArrow())
    layout = RawLayout(
        str(tmp_path),
        file_format,
        stored_names={"is_churn": "left"},
        extra_columns={"train_labels": "cohort int"},
    )
    labels_df = RawTables(spark, layout).read("train_labels")
    assert (labels_df.columns, sorted_rows(labels_df)) == (
        ["msno", "is_churn", "cohort"],
        [("a", 1, 7)],
    )


def test_empty_workspace_raises_descriptive_errors(workspace):
    with pytest.raises(MissingInputError, match="build the features first"):
        workspace.read_features()
    with pytest.raises(NoModelError):
        workspace.models.saved().current()
    with pytest.raises(NoModelError):
        model_info(workspace.models.meta.read())


def test_published_model_round_trips(workspace):
    model = random_model(5, ("age_group", "bd"))
    model_id = workspace.models.publish(
        model, {"val_logloss": 0.123456, "val_auc": None}, "run"
    )
    assert workspace.models.saved().current() == model._replace(model_id=model_id)
    assert sorted_rows(
        workspace.models.meta.read(),
        "val_logloss",
        "val_auc",
        "num_features",
        "num_trees",
        "run_id",
    ) == [(0.1235, None, 3, 5, "run")]


def test_last_published_model_is_current_regardless_of_training_time(workspace):
    workspace.models.publish(constant_model(1.0), {}, trained_at=april_timestamp(9))
    second_model_id = workspace.models.publish(
        constant_model(2.0), {}, trained_at=april_timestamp(1)
    )
    assert workspace.models.saved().current().model_id == second_model_id


def test_failed_publish_keeps_previous_model_current(workspace, monkeypatch):
    first_model_id = workspace.models.publish(constant_model(1.0), {})
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(workspace.models.meta, "commit", lambda df: 1 / 0)
        workspace.models.publish(constant_model(2.0), {})
    assert workspace.models.saved().current().model_id == first_model_id
    workspace.models.publish(TWO_TREE_MODEL, {})
    assert workspace.models.saved().current().trees == TWO_TREE_MODEL.trees


def test_models_are_loaded_in_groups_bounded_by_max_nodes(small):
    registry = small.models()
    (all_models,) = registry.groups()
    node_counts = [
        sum(len(list(tree.walk())) for tree in model.trees) for model in all_models
    ]
    groups = list(
        ModelRegistry(
            registry.meta, registry.nodes, max_nodes=max(node_counts)
        ).groups()
    )
    assert len(groups) > 1
    assert [model for group in groups for model in group] == all_models
    with pytest.raises(ModelTooLargeError):
        list(
            ModelRegistry(
                registry.meta, registry.nodes, max_nodes=max(node_counts) - 1
            ).groups()
        )


def test_oversized_model_never_becomes_current(spark, tmp_path, small):
    store = ModelStore(spark, str(tmp_path), max_nodes=9)
    with pytest.raises(ModelTooLargeError):
        store.start_from(small.models())
    first_model_id = store.publish(constant_model(1.0), {})
    with pytest.raises(ModelTooLargeError):
        store.publish(TWO_TREE_MODEL, {})
    assert store.saved().current().model_id == first_model_id


def test_run_logging_is_idempotent_after_failed_commit(workspace, monkeypatch):
    runs = workspace.runs
    run_args = (
        "run",
        "cv",
        {"rate": 0.05, "none": None},
        [(1, {"auc": 0.5, "loss": None})],
        april_timestamp(1),
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(runs.metrics, "commit", lambda df: 1 / 0)
        runs.log_run_metrics(*run_args)
    for _ in range(2):
        runs.log_run_metrics(*run_args)
    assert sorted_rows(runs.read()) == [
        ("metric", "run", "cv", "auc", 1, 0.5, None, april_timestamp(1)),
        ("param", "run", None, "rate", None, None, "0.05", None),
    ]


def test_metadata_without_trees_raises_no_model_error(small):
    registry = small.models()
    with pytest.raises(NoModelError, match="no trees"):
        ModelRegistry(registry.meta, registry.nodes.filter(F.lit(False))).current()


def test_settings_load_from_json_file(tmp_path):
    config = {
        "raw": {
            "folder": "exports/",
            "format": "csv",
            "files": {"members": "people-*.csv"},
        },
        "workspace": "out",
        "dates": {"cutoff": "2018-01-31"},
        "boosting": {"max_depth": 3},
        "usage_sample": {"fraction": 0.5},
    }
    (tmp_path / "settings.json").write_text(json.dumps(config))
    settings = Settings.from_file(tmp_path / "settings.json")
    assert settings.raw.path("members") == "exports/people-*.csv"
    assert settings.raw.path("payments") == "exports/payments.csv"
    assert (settings.dates.cutoff, settings.dates.recent_start) == (
        date(2018, 1, 31),
        date(2017, 3, 1),
    )
    assert (settings.boosting, settings.usage_sample) == (
        BoostingParams(max_depth=3),
        UsageSample(0.5),
    )


def test_invalid_settings_are_rejected(tmp_path):
    with pytest.raises(MissingInputError):
        Settings.from_file(tmp_path / "absent.json")
    with pytest.raises(TypeError, match="workspce"):
        Settings.from_json('{"raw": {"folder": "a"}, "workspce": "b"}')
    with pytest.raises(ValueError, match="overshoots"):
        BoostingParams(learning_rate=1.5)
    with pytest.raises(ValueError, match="table names"):
        RawLayout("a", multiline=True)
