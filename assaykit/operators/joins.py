"""Joins for fact tables with skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from assaykit.operators.hot_keys import HotKeys, key_hash

# Maximum row count for broadcasting a narrow table.
BROADCAST_ROWS_SETTING = "spark.assaykit.broadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000

_SALT = "_route"


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow, materialized table and add a broadcast hint if it is within the row limit."""
    max_rows = df.sparkSession.conf.get(
        BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)
    )
    return broadcast(df) if df.count() <= int(max_rows) else df


def skew_join(
    facts: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split skewed partitions.

    Spark broadcasts ``other`` if it is small at runtime, and otherwise splits a skewed partition
    across tasks. Splitting requires the join to own both of its shuffles, which is not the case
    next to an aggregate or window on the same key. Adding the sign of the key's hash as an extra
    join key gives the join a partitioning that no adjacent operator can share.
    """
    keys = [on] if isinstance(on, str) else on
    hash_sign = key_hash(facts, keys) > 0
    return _join_on_salt(facts, hash_sign, other, hash_sign, keys, how)


def salted_join(
    facts: DataFrame,
    other: DataFrame,
    on: str,
    how: str = "inner",
    source: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left join with the hot keys salted.

    AQE detects skew by size in bytes, so it misses large groups of similar rows that compress well.
    This join uses row counts instead. If ``facts`` is expensive to compute, pass its upstream
    ``source`` to detect the hot keys there.
    """
    hot_keys = HotKeys.find(facts if source is None else source, [on])
    if hot_keys is None:
        return skew_join(facts, other, on, how)
    # The salt is deterministic: a row's content and partition id are stable across task retries.
    salt = pmod(F.hash(*facts.columns, spark_partition_id()), lit(hot_keys.tasks))
    salt_values = sequence(
        lit(0), when(hot_keys.matches, hot_keys.tasks - 1).otherwise(0)
    )
    fact_salt = when(hot_keys.matches, salt).otherwise(0)
    return _join_on_salt(facts, fact_salt, other, explode(salt_values), [on], how)


def _join_on_salt(
    facts: DataFrame,
    fact_salt: Column,
    other: DataFrame,
    other_salt: Column,
    keys: Sequence[str],
    how: str,
) -> DataFrame:
    left = facts.withColumn(_SALT, fact_salt)
    right = other.withColumn(_SALT, other_salt)
    return left.join(right, [*keys, _SALT], how).drop(_SALT)
