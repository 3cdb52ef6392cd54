"""Test scratch space, published outputs and stored tables."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from marginbook.storage import scratch
from marginbook.storage.outputs import OutputFolder
from marginbook.storage.table import StoredTable
from tests.support import assert_rows_equal, make_df

SCHEMA = "shelf string, item int"


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    return StoredTable(spark, str(tmp_path), SCHEMA, col("shelf"))


@pytest.fixture
def failing_rows(spark):
    """Return a DataFrame that simulates a partial write: one task succeeds and one fails."""
    item_expr = "IF(id = 9, raise_error('disk lost'), int(id)) AS item"
    return spark.range(0, 10, numPartitions=2).selectExpr("'a' AS shelf", item_expr)


def _fake_session(master: str, conf: dict):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_space_on_a_cluster_must_be_shared():
    conf = {"spark.checkpoint.dir": "hdfs:///checkpoints/"}
    assert scratch.shared_folder(_fake_session("yarn", conf)) == "hdfs:///checkpoints"
    assert scratch.shared_folder(_fake_session("local[2]", {})).startswith("file://")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(_fake_session("yarn", {}))


def test_scratch_scope_removes_only_its_own_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    unscoped_df = scratch.materialize(spark.range(3), "kept")
    with scratch.scratch_scope():
        scratch.materialize(spark.range(3), "passing")
        assert len(list(tmp_path.glob("*/*"))) == 2
    assert [path.name.split("-")[0] for path in tmp_path.glob("*/*")] == ["kept"]
    assert unscoped_df.count() == 3


def test_output_is_replaced_only_after_successful_write(spark, tmp_path, failing_rows):
    folder = OutputFolder(spark, str(tmp_path))
    folder.parquet("stock", make_df(spark, [("a", 1)], SCHEMA))
    with pytest.raises(PySparkException, match="disk lost"):
        folder.parquet("stock", failing_rows)
    assert_rows_equal(spark.read.parquet(folder.path("stock")), [("a", 1)])

    assert_rows_equal(
        folder.parquet("stock", make_df(spark, [("b", 2)], SCHEMA)), [("b", 2)]
    )
    [superseded_path] = (tmp_path / "_superseded/stock").iterdir()
    assert_rows_equal(spark.read.parquet(str(superseded_path)), [("a", 1)])


def test_replace_overwrites_only_specified_partitions(spark, table):
    table.append(make_df(spark, [("a", 1), ("b", 2), ("c", 3)], SCHEMA))
    original_files = table.read(["c"]).inputFiles()
    table.replace(make_df(spark, [("a", 4), ("c", 5)], SCHEMA), ["a", "b"])
    assert_rows_equal(table.read(), [("a", 4), ("c", 3)])
    assert table.partitions() == ["a", "c"]
    assert table.read(["c"]).inputFiles() == original_files


def test_failed_merge_leaves_table_unchanged(spark, table, failing_rows):
    table.append(make_df(spark, [("a", 1)], SCHEMA))
    with pytest.raises(PySparkException, match="disk lost"):
        table.merge(
            make_df(spark, [("a", 2)], SCHEMA),
            lambda target_df, updates_df: failing_rows,
        )
    assert_rows_equal(table.read(), [("a", 1)])


def test_batch_replay_is_idempotent_after_compaction(spark, table):
    keys = ["shelf", "item"]
    table.insert_new(make_df(spark, [("a", None)], SCHEMA), keys, batch=0)
    batch_df = make_df(spark, [("a", None), ("a", 2)], SCHEMA)
    assert_rows_equal(table.insert_new(batch_df, keys, batch=1), [("a", 2)])
    table.compact(max_folders=1)
    assert_rows_equal(table.insert_new(batch_df, keys, batch=1), [("a", 2)])
    assert_rows_equal(table.read(), [("a", None), ("a", 2)])
    with pytest.raises(RuntimeError, match="checkpoint was lost"):
        table.insert_new(batch_df, keys, batch=0)

    [superseded_path] = table.superseded_paths()
    assert not any(
        Path(superseded_path).name in file for file in table.read().inputFiles()
    )
