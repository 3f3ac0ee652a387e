"""Create and configure Spark sessions for this library's jobs."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# JSON allows duplicate keys, with the last value taking precedence. Without this setting, Spark
# treats such documents as malformed. It is read at execution time and cannot be set per expression.
DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

HASH_JOIN_SETTING = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"

RECOMMENDED_SETTINGS = {
    DUPLICATE_KEYS_SETTING: "true",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # One assessment or connection can skew a join; split its partition even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Fact tables mostly join to one narrow row per assessment; a hash join avoids sorting them.
    HASH_JOIN_SETTING: "64m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single snapshot compiles more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With per-session class loaders, every new stream recompiles all its classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "assaykit",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. ``settings`` override ``RECOMMENDED_SETTINGS``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None) is None:
        spark.conf.set(
            SHUFFLE_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism
        )
    return spark


def get_json_session(spark: SparkSession) -> SparkSession:
    """Return ``spark`` unchanged if it allows duplicate JSON keys, otherwise a copy that does."""
    if spark.conf.get(DUPLICATE_KEYS_SETTING) == "true":
        return spark
    json_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - json_session.conf.getAll.items():
        json_session.conf.set(name, value)
    json_session.conf.set(DUPLICATE_KEYS_SETTING, "true")
    return json_session


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override SQL settings for the duration of a ``with`` block."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def temporary_defaults(
    spark: SparkSession, settings: Mapping[str, object]
) -> AbstractContextManager:
    """Like ``temporary_settings``, but skip settings that are already set on the session."""
    defaults = {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }
    return temporary_settings(spark, defaults)


def prefer_shuffled_hash_join(spark: SparkSession) -> AbstractContextManager:
    """Within a ``with`` block, prefer shuffled hash joins to sort-merge if one side is small."""
    return temporary_defaults(
        spark, {HASH_JOIN_SETTING: RECOMMENDED_SETTINGS[HASH_JOIN_SETTING]}
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], at_once: int = 4
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    The actions inherit the caller's job group and tags. All actions finish before the first
    exception is re-raised.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
