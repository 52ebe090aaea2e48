"""Tests for published versions, stored tables and the shared checkpoint directory."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from stockwright.storage.files import is_file
from stockwright.storage.stored_table import StoredTable
from stockwright.storage.workspace import get_checkpoint_dir, staged, stage_and_clean_up
from tests.tables import make_df, values

SCHEMA = "key string, amount bigint"


def test_upserts_replace_by_key_and_are_idempotent_per_batch(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA, ["key"], lit(0), compact_after=2)
    assert values(table.read()) == []
    table.write(
        make_df(spark, "key amount", [("a", 1), ("b", 1), (None, 1)]), "week 1/2025"
    )
    snapshot_df = table.read()
    for amount, batch_id in [(2, "two"), (3, "three"), (4, "four"), (9, "week 1/2025")]:
        table.write(
            make_df(spark, "key amount", [("a", amount), (None, amount)]), batch_id
        )
    assert values(table.read()) == [(None, 4), ("a", 4), ("b", 1)]
    assert values(table.read(matching=make_df(spark, "key", ["b", "b", "c"]))) == [
        ("b", 1)
    ]
    assert values(snapshot_df, "amount") == [1, 1, 1]
    assert table.batches() == ["week 1/2025", "two", "three", "four"]
    assert len(table.obsolete()) == 3


def test_failed_write_is_not_committed(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    df = spark.range(4).selectExpr("'a' AS key", "id AS amount")
    with pytest.raises(PySparkException):
        table.write(df.filter(assert_true(col("amount") < 3).isNull()), "one")
    assert table.batches() == []
    table.write(df, "one")
    assert values(table.read(), "amount") == [0, 1, 2, 3]


def get_scanned_partitions(df) -> set[str]:
    return {file.split("/")[-2] for file in df.inputFiles()}


def test_single_key_batch_reads_and_compacts_only_its_bucket(spark, tmp_path):
    (tmp_path / "buckets=5").touch()
    table = StoredTable(spark, str(tmp_path), SCHEMA, ["key"], compact_after=2)
    table.write(spark.range(100).selectExpr("string(id) AS key", "0L AS amount"), "all")
    for amount in (1, 2):
        table.write(make_df(spark, "key amount", [("7", amount)]), f"update {amount}")
    matched_df = table.read(matching=make_df(spark, "key", ["7"]))
    assert values(matched_df) == [("7", 2)]
    assert get_scanned_partitions(matched_df) == {
        path.name for path in tmp_path.glob("*compacted*/part=*")
    }
    assert (
        len(get_scanned_partitions(matched_df)),
        len(get_scanned_partitions(table.read())),
    ) == (1, 5)
    assert values(table.read(), "amount") == [0] * 99 + [2]


def test_compaction_does_not_rewrite_older_rows(spark, tmp_path):
    table = StoredTable(
        spark, str(tmp_path), SCHEMA, partition_by=lit(0), compact_after=1
    )
    for amount in range(6):
        table.write(make_df(spark, "key amount", [("a", amount)]), str(amount))
    assert values(table.read(), "amount") == list(range(6))
    assert sorted(
        spark.read.parquet(file).count() for file in table.read().inputFiles()
    ) == [2, 4]


def test_cleanup_removes_only_intermediate_staged_tables(spark):
    tables = [staged(spark.range(3), "earlier")]

    def build_result():
        tables.append(stage_and_clean_up(lambda: tables[0], "on-the-way"))
        return tables[1]

    tables.append(stage_and_clean_up(build_result, "result"))
    assert [is_file(spark, table.inputFiles()[0]) for table in tables] == [
        True,
        False,
        True,
    ]
    assert values(tables[2], "id") == [0, 1, 2]


def make_fake_session(master: str, config: dict):
    context = SimpleNamespace(master=master, getCheckpointDir=str, setCheckpointDir=str)
    return SimpleNamespace(conf=config, sparkContext=context)


def test_checkpoint_dir_uses_configured_path():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert get_checkpoint_dir(session) == "hdfs:///shared"


def test_local_checkpoint_dir_on_cluster_logs_warning(caplog):
    assert (
        get_checkpoint_dir(
            make_fake_session("yarn", {"spark.checkpoint.dir": "file:/mnt"})
        )
        == "file:/mnt"
    )
    assert "every executor mounts" in caplog.text


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_missing_checkpoint_dir_on_cluster_raises(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_session(master, {}))
