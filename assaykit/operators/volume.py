"""Scale sort parallelism with the uncompressed data size.

Spark sizes tasks by compressed bytes and caps their number at the session's shuffle partitions. A
sort holds its rows uncompressed, which can be many times larger for repetitive text. Large sorts
therefore estimate their size first, so that more input means more tasks rather than larger ones.
"""

from __future__ import annotations

import math
from contextlib import AbstractContextManager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length

from assaykit.session import temporary_defaults

# Target number of uncompressed bytes per sort task.
SORT_BYTES_SETTING = "spark.assaykit.sortBytesPerTask"
DEFAULT_SORT_BYTES = 128 << 20

MIN_SCAN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"

# Sort memory overhead per row and per field, excluding string and binary data.
_ROW_OVERHEAD_BYTES = 32
_FIELD_OVERHEAD_BYTES = 12


def estimate_sort_bytes(*dfs: DataFrame) -> int:
    """Estimate the memory to sort flat tables, in one scan of their string and binary columns."""
    row_sizes = [df.select(_estimate_row_bytes(df).alias("bytes")) for df in dfs]
    (total_bytes,) = (
        reduce(DataFrame.unionByName, row_sizes).agg(F.sum("bytes")).first()
    )
    return total_bytes or 0


def estimate_sort_tasks(spark: SparkSession, size_bytes: int) -> int | None:
    """Return the task count, rounded up to a multiple of the cores; ``None`` if one task suffices."""
    required_tasks = size_bytes / int(
        spark.conf.get(SORT_BYTES_SETTING, str(DEFAULT_SORT_BYTES))
    )
    cores = spark.sparkContext.defaultParallelism
    return math.ceil(required_tasks / cores) * cores if required_tasks > 1 else None


def scan_splits_for_size(
    spark: SparkSession, size_bytes: int
) -> AbstractContextManager:
    """Return a context manager that splits each scan into enough tasks to sort ``size_bytes``.

    Above 200 shuffle partitions, map tasks also sort their output. The setting is session-wide, so
    concurrent actions must share a single ``with`` block.
    """
    num_splits = (
        estimate_sort_tasks(spark, size_bytes) or spark.sparkContext.defaultParallelism
    )
    return temporary_defaults(spark, {MIN_SCAN_PARTITIONS_SETTING: num_splits})


def _estimate_row_bytes(df: DataFrame) -> Column:
    byte_lengths = [
        octet_length(name) for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    overhead = lit(_ROW_OVERHEAD_BYTES + _FIELD_OVERHEAD_BYTES * len(df.columns)).cast(
        "bigint"
    )
    return sum((coalesce(length, lit(0)) for length in byte_lengths), overhead)
