"""Tests for stored tables and sinks, focusing on interrupted and replayed writes."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from ledgermend.storage.files import StoragePath
from ledgermend.storage.sinks import run_concurrently, write_table
from ledgermend.storage.tables import KeyedTable, VersionedTable
from ledgermend.storage.workspace import (
    new_folder_path,
    scratch_folder,
    get_checkpoint_folder,
)
from tests.support import frame, collect_rows, settings, stopping_at, collect_values

KEY_VALUE_SCHEMA = {"key": "bigint", "value": "string"}


def test_failed_write_leaves_previous_snapshot_readable(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, KEY_VALUE_SCHEMA)
    assert not table.exists()
    assert collect_rows(table.read()) == []
    table.replace(frame(spark, KEY_VALUE_SCHEMA, [(1, "old")]))
    value = when(col("id") < 90, "new").otherwise(raise_error("stopped"))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(100).select(col("id").alias("key"), value.alias("value"))
        )
    assert collect_rows(table.read()) == [(1, "old")]
    table.replace(table.read().withColumn("value", lit("new")))
    assert collect_rows(table.read()) == [(1, "new")]


def test_append_is_idempotent_per_version(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, KEY_VALUE_SCHEMA)
    for version in (0, 2, 2):
        table.append(frame(spark, KEY_VALUE_SCHEMA, [(version, "x")]), version)
    assert collect_rows(table.read()) == [(0, "x"), (2, "x")]
    assert collect_rows(table.read(before=2)) == [(0, "x")]


def test_upsert_replaces_all_rows_for_key_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"], compact_after=2)
    expected = {}
    for batch in ({1: "ab", 2: "c"}, {1: "d"}, {3: "ef"}, {2: "gh"}, {3: "i"}):
        table.upsert(
            frame(
                spark,
                KEY_VALUE_SCHEMA,
                [(key, x) for key, xs in batch.items() for x in xs],
            )
        )
        expected |= batch
        assert collect_rows(table.read()) == [
            (key, x) for key, xs in expected.items() for x in xs
        ]
    assert len(list(tmp_path.glob("*-full-*"))) == 2
    keys_df = frame(spark, KEY_VALUE_SCHEMA, [(1, None), (3, None), (4, None)])
    assert collect_rows(table.lookup(keys_df)) == [(1, "d"), (3, "i")]


def test_write_table_does_not_overwrite_existing_path(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("mine")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "keep.txt").exists()


def test_scratch_folder_uses_checkpoint_dir_and_is_cleaned_up(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert new_folder_path(spark, "x").startswith(checkpoint_dir)
    with scratch_folder(spark, "x") as folder:
        spark.range(1).write.parquet(folder)
        assert StoragePath(spark, folder).exists()
    assert not StoragePath(spark, folder).exists()


def test_missing_checkpoint_dir_raises_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=mock_context, conf={}))


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(2).count) == [3, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_commits_do_not_depend_on_hadoop_success_marker(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, KEY_VALUE_SCHEMA)
    with settings(spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}):
        table.append(frame(spark, KEY_VALUE_SCHEMA, [(1, "x")]))
    assert not list(tmp_path.rglob("_SUCCESS"))
    assert collect_rows(table.read()) == [(1, "x")]


def test_reading_table_without_commit_records_raises(spark, tmp_path):
    (tmp_path / "000000000000-delta-0123456789ab").mkdir()
    with pytest.raises(ValueError, match="version 0.1"):
        VersionedTable(spark, tmp_path, KEY_VALUE_SCHEMA).read()


def test_merging_appends_bounds_file_count_and_survives_interruption(
    spark, tmp_path, monkeypatch
):
    table = VersionedTable(
        spark, tmp_path, KEY_VALUE_SCHEMA, partition="key % 2", merge_after=3
    )
    keys_df = frame(spark, KEY_VALUE_SCHEMA, [(0, None)])
    for version in range(14):
        batch = frame(
            spark, KEY_VALUE_SCHEMA, [(2 * version, "even"), (2 * version + 1, "odd")]
        )
        if version == 5:
            with stopping_at(monkeypatch, VersionedTable, "_record", call_no=2):
                table.append(batch, version)
        table.append(batch, version)
        assert len(table.near(keys_df).inputFiles()) <= 4
    assert collect_values(table.near(keys_df), "key") == list(range(0, 28, 2))
    assert collect_values(table.read(), "key") == list(range(28))
    assert collect_values(table.read(before=9), "key") == list(range(18))


def test_latest_upsert_wins_within_merged_folder(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"], partition="key % 2")
    for version in range(8):
        table.upsert(frame(spark, KEY_VALUE_SCHEMA, [(version % 3, str(version))]))
    assert len(table.read().inputFiles()) == 2
    assert collect_rows(table.read()) == [(0, "6"), (1, "7"), (2, "5")]
    assert collect_rows(table.lookup(frame(spark, KEY_VALUE_SCHEMA, [(2, None)]))) == [
        (2, "5")
    ]
