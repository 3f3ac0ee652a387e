"""Detect hot keys: keys with too many rows for a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, xxhash64

from assaykit.session import get_shuffle_partitions

# A key with at most this many rows is never hot, regardless of its share of the table.
SMALL_GROUP_SETTING = "spark.assaykit.smallGroupRows"
DEFAULT_SMALL_GROUP_ROWS = 20_000
_TASKS_PER_SMALL_GROUP = 4


@dataclass(frozen=True)
class HotKeys:
    """Keys that each have more rows than an average shuffle partition.

    There are therefore fewer hot keys than shuffle partitions. ``matches`` is a predicate that
    selects their rows in any table, and ``tasks`` is the number of tasks to spread those rows over.
    """

    matches: Column
    tasks: int

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
        """Detect hot keys in one scan of the key columns. Return ``None`` if there are none."""
        spark = df.sparkSession
        hashed_key = key_hash(df, keys)
        num_partitions = get_shuffle_partitions(spark)
        key_counts = df.select(hashed_key.alias("key")).rollup("key").count()
        large_groups = key_counts.filter(f"count > {_get_small_group_rows(spark)}")
        top_counts = dict(large_groups.orderBy(desc("count")).take(num_partitions))
        total_rows = top_counts.pop(None, 0)
        hot_counts = {
            key: count
            for key, count in top_counts.items()
            if count * num_partitions > total_rows
        }
        return (
            cls(
                hashed_key.isin(*hot_counts),
                num_tasks_for_rows(spark, sum(hot_counts.values())),
            )
            if hot_counts
            else None
        )


def num_tasks_for_rows(spark: SparkSession, num_rows: int) -> int:
    """Return the task count for ``num_rows`` rows, capped at the shuffle partition count."""
    target_tasks = math.ceil(
        _TASKS_PER_SMALL_GROUP * num_rows / _get_small_group_rows(spark)
    )
    return min(max(target_tasks, 2), get_shuffle_partitions(spark))


def key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the keys, cast to their types in ``df`` so the hash is consistent across tables."""
    return xxhash64(*[col(key).try_cast(df.schema[key].dataType) for key in keys])


def _get_small_group_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(SMALL_GROUP_SETTING, str(DEFAULT_SMALL_GROUP_ROWS)))
