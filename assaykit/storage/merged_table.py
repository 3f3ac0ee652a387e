"""A copy-on-write Parquet table with atomic, idempotent merges.

Overwriting Parquet in place loses rows if a job fails mid-commit, and Spark has no ``MERGE`` for
plain Parquet. Instead, the table is hash-bucketed: each load writes new copies of the buckets it
affects, then writes one small commit file that records the current location of every bucket.

    <path>/data/<write>/_bucket=<n>/*.parquet
    <path>/commits/<version>-<load id>.json

Files are never deleted; ``superseded_folders`` lists what a retention job may remove. Concurrent
writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit
from pyspark.sql.types import StructType

from assaykit.operators.ordered import max_row_per_key
from assaykit.session import get_shuffle_partitions
from assaykit.storage import files
from assaykit.storage.scratch import unique_name

_BUCKET, _STORED = "_bucket", "_stored"
_VERSION_DIGITS = 8

# Each task writes a file per bucket it has rows for. Above this many buckets, rebalance first.
_FILES_PER_TASK = 8


@dataclass(frozen=True)
class UpsertRule:
    """Among rows with the same ``keys``, keep the one that ranks highest by ``precedence``.

    ``bucket_by`` may reference only key columns; see ``MergedTable.merge``.
    """

    keys: Sequence[str]
    precedence: Sequence[str]
    bucket_by: str


@dataclass(frozen=True)
class _Commit:
    """A table snapshot: its bucketing, schema and the directory of each non-empty bucket."""

    version: int
    bucket_by: str
    buckets: int
    schema: dict
    folders: dict[str, str]

    def bucket(self) -> Column:
        return _bucket_id(self.bucket_by, self.buckets)

    def buckets_of(self, affected: DataFrame | Sequence[int]) -> set[str]:
        if isinstance(affected, DataFrame):
            affected = [
                bucket_id
                for (bucket_id,) in affected.select(self.bucket()).distinct().collect()
            ]
        return {f"{_BUCKET}={bucket_id}" for bucket_id in affected}


@dataclass(frozen=True)
class MergedTable:
    """A bucketed Parquet table stored under ``path``.

    ``buckets`` applies only when the table is created, and defaults to the number of shuffle
    partitions. More buckets reduce write amplification for small loads.
    """

    spark: SparkSession
    path: str
    buckets: int | None = None

    def exists(self) -> bool:
        """Return whether any load has been committed."""
        return self._commit_name() is not None

    def has_load(self, load_id: str) -> bool:
        """Return whether the load with this id has been committed."""
        return self._commit_name(_commit_file_name(load_id)) is not None

    def bucket(self, bucket_by: str) -> Column:
        """Return a column expression for each row's bucket id."""
        return _bucket_id(bucket_by, self._bucket_count())

    def read(self, affected: DataFrame | None = None) -> DataFrame:
        """Read the latest snapshot, optionally pruned to the buckets of the ``affected`` rows.

        Later loads do not change the returned DataFrame.
        """
        commit = self._latest_commit()
        if commit is None:
            raise FileNotFoundError(f"No load has been merged into {self.path} yet.")
        return self._scan(
            commit, commit.folders if affected is None else commit.buckets_of(affected)
        )

    def merge(
        self,
        load_id: str,
        affected: DataFrame | Sequence[int],
        bucket_by: str,
        schema: StructType,
        merge_fn: Callable[[DataFrame], DataFrame],
        detect_changes: Callable[[DataFrame], DataFrame] | None = None,
        keep_omitted: bool = False,
    ) -> None:
        """Merge a load into the table. Do nothing if ``load_id`` is already committed.

        ``bucket_by`` is a SQL expression over columns shared by the table and the load's
        ``affected`` rows. Rows with equal values share a bucket, so choose an expression with low
        cardinality per load, such as a date or an id range. ``merge_fn`` receives the existing
        rows of the affected buckets and returns their replacement rows. If the bucket ids are
        already known, pass them as ``affected`` instead.

        If given, ``detect_changes`` receives the existing rows first and returns the affected rows
        that actually change the table. Only their buckets are then merged and rewritten. With
        ``keep_omitted``, a bucket for which ``merge_fn`` returns no rows is left unchanged rather
        than emptied.
        """
        if self.has_load(load_id):
            return
        num_buckets = self._bucket_count()
        base_commit = self._latest_commit() or _Commit(
            0, bucket_by, num_buckets, schema.jsonValue(), {}
        )
        if bucket_by != base_commit.bucket_by:
            raise ValueError(f"{self.path} is bucketed by {base_commit.bucket_by}.")
        if (
            table_schema := StructType.fromJson(base_commit.schema).simpleString()
        ) != schema.simpleString():
            raise ValueError(f"{self.path} has the columns {table_schema}.")

        buckets_to_rewrite = base_commit.buckets_of(affected)
        if detect_changes and not buckets_to_rewrite.isdisjoint(base_commit.folders):
            buckets_to_rewrite = base_commit.buckets_of(
                detect_changes(self._scan(base_commit, buckets_to_rewrite))
            )
        buckets_to_clear = set() if keep_omitted else buckets_to_rewrite
        bucket_dirs = {
            name: bucket_dir
            for name, bucket_dir in base_commit.folders.items()
            if name not in buckets_to_clear
        }
        if buckets_to_rewrite or not detect_changes:
            merged_df = merge_fn(self._scan(base_commit, buckets_to_rewrite))
            bucket_col = (
                _BUCKET if _BUCKET in merged_df.columns else base_commit.bucket()
            )
            merged_df = merged_df.select(*schema.names, bucket_col)
            if detect_changes:
                bucket_ids = [
                    int(name.partition("=")[2]) for name in buckets_to_rewrite
                ]
                merged_df = merged_df.filter(col(_BUCKET).isin(bucket_ids))
            bucket_dirs |= self._write(merged_df, buckets_to_rewrite)
        self._commit(
            load_id,
            replace(base_commit, version=base_commit.version + 1, folders=bucket_dirs),
        )

    def upsert(
        self,
        load_id: str,
        rows: DataFrame,
        rule: UpsertRule,
        all_new: bool = False,
        buckets: Sequence[int] | None = None,
    ) -> None:
        """Upsert ``rows``, keeping the highest-precedence row per key as defined by ``rule``.

        The result does not depend on how rows are batched, ordered or replayed across loads. A
        bucket is rewritten only if it has an insert or update. Set ``all_new`` to skip that change
        detection, and pass the ids of all affected ``buckets`` to avoid an extra pass over ``rows``.
        """

        def merge_rows(existing_df: DataFrame) -> DataFrame:
            if all_new or not existing_df.inputFiles():
                return max_row_per_key(
                    existing_df.unionByName(rows), rule.keys, rule.precedence
                )
            return _merge_changed_buckets(
                existing_df, rows, rule, self.bucket(rule.bucket_by)
            )

        affected = rows if buckets is None else buckets
        self.merge(
            load_id,
            affected,
            rule.bucket_by,
            rows.schema,
            merge_rows,
            keep_omitted=True,
        )

    def superseded_folders(self) -> list[str]:
        """List bucket directories not in the latest commit: old versions and failed writes."""
        commit = self._latest_commit()
        active_dirs = set(commit.folders.values()) if commit else set()
        return [
            f"{self.path}/data/{write_id}/{name}"
            for write_id in files.list_names(self.spark, f"{self.path}/data")
            for name in self._buckets_in(f"data/{write_id}")
            if f"data/{write_id}/{name}" not in active_dirs
        ]

    def _write(self, rows: DataFrame, buckets: set[str]) -> dict[str, str]:
        """Write new copies of ``buckets`` and return the directory of each non-empty one."""
        if len(buckets) > _FILES_PER_TASK:
            # Rebalancing avoids small files while still splitting a large bucket across tasks.
            rows = rows.hint("rebalance", _BUCKET)
        write_dir = f"data/{unique_name('write')}"
        rows.write.partitionBy(_BUCKET).parquet(f"{self.path}/{write_dir}")
        written_buckets = self._buckets_in(write_dir)
        if not buckets.issuperset(written_buckets):
            raise ValueError(
                f"A load of {self.path} made rows for buckets that it did not touch."
            )
        return {name: f"{write_dir}/{name}" for name in written_buckets}

    def _bucket_count(self) -> int:
        commit = self._latest_commit()
        return (
            commit.buckets
            if commit
            else self.buckets or get_shuffle_partitions(self.spark)
        )

    def _buckets_in(self, write_dir: str) -> list[str]:
        names = files.list_names(self.spark, f"{self.path}/{write_dir}")
        return [name for name in names if name.startswith(_BUCKET)]

    def _commit(self, load_id: str, commit: _Commit) -> None:
        prefix = f"{self.path}/commits/{commit.version:0{_VERSION_DIGITS}d}-"
        if files.last_matching_name(self.spark, f"{prefix}*.json"):
            raise RuntimeError(
                f"Another load has reached {self.path} first. Run {load_id} again."
            )
        files.write_text_atomically(
            self.spark, prefix + _commit_file_name(load_id), json.dumps(asdict(commit))
        )

    def _commit_name(self, suffix: str = "*.json") -> str | None:
        return files.last_matching_name(
            self.spark, f"{self.path}/commits/{'?' * _VERSION_DIGITS}-{suffix}"
        )

    def _latest_commit(self) -> _Commit | None:
        name = self._commit_name()
        if name is None:
            return None
        return _Commit(
            **json.loads(files.read_text(self.spark, f"{self.path}/commits/{name}"))
        )

    def _scan(self, commit: _Commit, buckets: Iterable[str]) -> DataFrame:
        bucket_dirs = [
            commit.folders[name] for name in buckets if name in commit.folders
        ]
        reader = self.spark.read.schema(StructType.fromJson(commit.schema))
        return reader.parquet(
            *[f"{self.path}/{bucket_dir}" for bucket_dir in bucket_dirs]
        )


def _bucket_id(bucket_by: str, buckets: int) -> Column:
    return expr(f"pmod(xxhash64({bucket_by}), {buckets})").alias(_BUCKET)


def _merge_changed_buckets(
    existing_df: DataFrame, incoming_df: DataFrame, rule: UpsertRule, bucket_col: Column
) -> DataFrame:
    """Return the highest-precedence row per key, only for buckets with an insert or update.

    Finding those buckets and selecting their rows reuse one shuffle, so each input is scanned once.
    """
    # Existing keys are already unique, so only deduplicate the incoming rows before the shuffle.
    deduped_df = max_row_per_key(incoming_df, rule.keys, rule.precedence).withColumn(
        _STORED, lit(False)
    )
    combined_df = (
        existing_df.withColumn(_STORED, lit(True))
        .unionByName(deduped_df)
        .repartition(*rule.keys)
    )
    # The _STORED flag breaks ties, so an existing row is kept over an incoming duplicate.
    # Ordering by bucket first avoids another sort on write.
    merged_df = max_row_per_key(
        combined_df.select("*", bucket_col), [_BUCKET, *rule.keys], rule.precedence
    )
    changed_buckets_df = merged_df.filter(~col(_STORED)).select(_BUCKET).distinct()
    # Safe to broadcast: at most one row per bucket, and the bucket count is fixed at table creation.
    return merged_df.join(broadcast(changed_buckets_df), _BUCKET)


def _commit_file_name(load_id: str) -> str:
    return f"{quote(load_id, safe='')}.json"
