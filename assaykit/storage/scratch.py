"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import AbstractContextManager
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from assaykit.session import temporary_defaults, is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, setting it on the SparkContext if needed.

    It may be left unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir() or ""
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or current_dir
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="assaykit-")
    if urlsplit(checkpoint_dir).path.rstrip("/") not in current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def unique_name(prefix: str) -> str:
    """Generate a directory or schema name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex}"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/assaykit/{unique_name(prefix)}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, truncating its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back. ``path`` must not exist."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_as_table(df: DataFrame, prefix: str) -> DataFrame:
    """Like ``materialize``, but write Parquet to get size statistics and column pruning."""
    return store(df, scratch_path(df.sparkSession, prefix))


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager in which Spark deletes each action's shuffle files when it ends.

    Use this for steps that write out their results, so no later task needs the shuffle files.
    """
    return temporary_defaults(spark, {_SHUFFLE_CLEANUP_SETTING: True})
