"""Shared helpers for streaming jobs: deduplication and query startup with an output directory."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from assaykit.session import temporary_defaults
from assaykit.storage.files import absolute_path
from assaykit.storage.merged_table import MergedTable, UpsertRule

# State is unbounded without a watermark, so keep it on disk and use changelog checkpointing.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a mounted file system, Spark's default checkpoint file manager spawns four processes per rename.
MOUNTED_FOLDER_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep only the first row for each key, no matter how late its duplicates arrive.

    Each Arrow batch is deduplicated statelessly first, so a hot key cannot overload a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def get_state_table(spark: SparkSession, output_dir: str) -> MergedTable:
    """Return the table maintained by the job that writes to ``output_dir``."""
    return MergedTable(spark, f"{output_dir}/table")


def start(
    stream: DataFrame,
    output_dir: str,
    write_batch: Callable[[DataFrame, str], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of new or updated rows to ``write_batch``.

    The batch ID passed with it is stable across replays. With a ``trigger_interval`` such as
    ``"5 minutes"``, the query keeps running. Otherwise it stops after processing the data that
    was available at startup.
    """

    def materialize_and_write(batch_df: DataFrame, batch_id: int) -> None:
        # State is committed only for fully computed batches, so materialize even if the write is skipped.
        batch_df.persist().count()
        try:
            write_batch(batch_df, str(batch_id))
        finally:
            batch_df.unpersist()

    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .foreachBatch(materialize_and_write)
    )
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    spark = stream.sparkSession
    is_mounted = absolute_path(spark, output_dir).startswith("file:")
    with temporary_defaults(
        spark, STATE_SETTINGS | (MOUNTED_FOLDER_SETTINGS if is_mounted else {})
    ):
        return writer.trigger(**trigger).start()


def start_upserts(
    stream: DataFrame,
    output_dir: str,
    rule: UpsertRule,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts into the job's table, using ``rule`` to pick one row per key."""

    def upsert(batch_df: DataFrame, batch_id: str) -> None:
        get_state_table(batch_df.sparkSession, output_dir).upsert(
            batch_id, batch_df, rule, all_new=True
        )

    return start(stream, output_dir, upsert, trigger_interval)
