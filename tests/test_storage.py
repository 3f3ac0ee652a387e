"""Tests for scratch storage, named documents and merged tables, including task and job failures."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when
from assaykit.storage.merged_table import MergedTable, UpsertRule
from assaykit.storage.scratch import materialize, get_checkpoint_dir, store
from tests.support.rows import create_df, collect_sorted_rows

LATEST_VERSION_RULE = UpsertRule(["key"], ["version"], bucket_by="key")


def make_fake_cluster_session(conf):
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def load(spark, *rows):
    return create_df(spark, "key int, version int, value string", rows)


def read_text_files(directory):
    return {path.name: path.read_text() for path in Path(directory).rglob("*.txt")}


def test_cluster_uses_configured_checkpoint_dir():
    session = make_fake_cluster_session(
        {"spark.checkpoint.dir": "hdfs://cluster/shared/"}
    )
    assert get_checkpoint_dir(session) == "hdfs://cluster/shared"


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_cluster_session({}))


def test_materialize_uses_reliable_checkpoint(spark):
    df = materialize(spark.range(5))
    assert "ReliableCheckpointRDD" in df.rdd.toDebugString().decode()


def test_store_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "kept.txt").write_text("kept")
    with pytest.raises(PySparkException, match="PATH_ALREADY_EXISTS"):
        store(spark.range(1), str(tmp_path))
    assert read_text_files(tmp_path) == {"kept.txt": "kept"}


def test_upsert_rewrites_only_affected_buckets_and_skips_repeated_load_id(
    spark, tmp_path
):
    table = MergedTable(spark, str(tmp_path), buckets=6)
    table.upsert(
        "first",
        load(spark, *[(key, 5, "old") for key in [None, *range(20)]]),
        LATEST_VERSION_RULE,
    )
    before_df = table.read()
    table.upsert(
        "a/b: 2", load(spark, (3, 6, None), (3, 4, "late")), LATEST_VERSION_RULE
    )
    table.upsert("a/b: 2", load(spark, (4, 9, "same load id")), LATEST_VERSION_RULE)

    assert collect_sorted_rows(table.read().exceptAll(before_df)) == [(3, 6, None)]
    assert table.read().count() == before_df.count() == 21
    assert len(set(table.read().inputFiles()) - set(before_df.inputFiles())) == 1
    assert len(table.superseded_folders()) == 1


def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path))
    table.upsert("first", load(spark, (1, 1, "old")), LATEST_VERSION_RULE)
    updates_df = load(spark, (1, 2, "new"), (2, 1, "added"))
    with pytest.raises(Exception, match="disk full"):
        failing_col = when(col("key") == 2, raise_error("disk full")).otherwise(
            col("value")
        )
        table.upsert(
            "second", updates_df.withColumn("value", failing_col), LATEST_VERSION_RULE
        )
    assert collect_sorted_rows(table.read()) == [(1, 1, "old")]

    table.upsert("second", updates_df, LATEST_VERSION_RULE)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(updates_df)


def test_conflicting_merge_does_not_overwrite_concurrent_commit(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path))
    slow_df = load(spark, (1, 1, "slow"))

    def merge_with_concurrent_upsert(existing_df):
        table.upsert("not-slow", load(spark, (2, 1, "fast")), LATEST_VERSION_RULE)
        return existing_df.union(slow_df)

    with pytest.raises(RuntimeError, match="Another load"):
        table.merge(
            "slow", slow_df, "key", slow_df.schema, merge_with_concurrent_upsert
        )
    table.upsert("slow", slow_df, LATEST_VERSION_RULE)
    assert collect_sorted_rows(table.read(), "value") == [("fast",), ("slow",)]


def test_rejects_load_with_mismatched_schema_or_buckets(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.upsert("empty", load(spark), LATEST_VERSION_RULE)
    assert collect_sorted_rows(table.read()) == []
    with pytest.raises(ValueError, match="bucketed by key"):
        table.upsert(
            "other", load(spark), UpsertRule(["key"], ["version"], "key div 2")
        )
    with pytest.raises(ValueError, match="has the columns"):
        table.upsert(
            "other", load(spark).withColumn("key", lit(2**40)), LATEST_VERSION_RULE
        )
    undeclared_bucket_df = load(spark, (1, 1, "never announced"))
    with pytest.raises(ValueError, match="did not touch"):
        table.merge(
            "other",
            load(spark),
            "key",
            undeclared_bucket_df.schema,
            lambda _: undeclared_bucket_df,
        )
    assert not table.has_load("other")
