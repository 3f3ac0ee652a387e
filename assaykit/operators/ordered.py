"""Skew-tolerant row numbers, running totals and previous-value lookups within groups.

A window function sends each group to a single task, which becomes a straggler when one assessment
or connection holds a large share of a table. ``OrderedGroups`` detects hot keys first. Regular
groups use a plain window. Skewed groups are range-partitioned into consecutive slices, each handled
by its own task, and one summary row per slice carries the result across partition boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from assaykit.functions.text import or_default
from assaykit.operators.hot_keys import HotKeys, num_tasks_for_rows
from assaykit.storage.scratch import materialize

SortOrder = Sequence[Column | str]

_GROUP = "_group"
_SLICE = "_slice"
_SEQUENCE = "_sequence"
_CARRY = "_carry"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``. Add columns, then call ``rows``.

    ``whole`` holds the regular groups and ``sliced`` holds the range-partitioned skewed groups.
    """

    keys: Sequence[str]
    order: SortOrder
    whole: DataFrame
    sliced: DataFrame | None = None
    hot: HotKeys | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: SortOrder,
        min_tasks: int | None = None,
    ) -> OrderedGroups:
        """Group ``df`` and range-partition the groups larger than an average shuffle partition.

        ``df`` is read more than once; use ``of_derived`` if it is expensive to compute. Without
        keys, the table is a single group and is always range-partitioned. If ``min_tasks`` is set,
        the sort uses at least that many tasks, regardless of the session's shuffle partitions.
        """
        if not keys:
            single_group = df.withColumn(_GROUP, lit(0))
            num_slices = num_tasks_for_rows(df.sparkSession, df.count())
            return cls(
                keys,
                order,
                df.limit(0),
                _range_partition(single_group, order, max(num_slices, min_tasks or 0)),
            )
        hot_keys = HotKeys.find(df, keys)
        regular_rows = df if hot_keys is None else df.filter(~hot_keys.matches)
        whole = (
            regular_rows.repartition(min_tasks, *keys) if min_tasks else regular_rows
        )
        if hot_keys is None:
            return cls(keys, order, whole)
        skewed_rows = df.filter(hot_keys.matches).withColumn(_GROUP, struct(*keys))
        sliced = _range_partition(
            skewed_rows, [*keys, *order], max(hot_keys.tasks, min_tasks or 0)
        )
        return cls(keys, order, whole, sliced, hot_keys)

    @classmethod
    def of_derived(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: SortOrder,
        source_keys: DataFrame,
    ) -> OrderedGroups:
        """Like ``of``, but compute ``df``, typically a join or aggregate result, only once.

        ``source_keys`` must be a plain scan whose highest row frequency is an upper bound on the
        group sizes in ``df``. If it has no hot keys, ``df`` is neither counted nor materialized.
        """
        if HotKeys.find(source_keys, source_keys.columns) is None:
            return cls(keys, order, df)
        return cls.of(materialize(df), keys, order)

    def with_position(self, name: str = "position") -> OrderedGroups:
        """Add a 1-based row number within each group. Ties get consecutive numbers."""
        whole = self.whole.withColumn(
            name, row_number().over(self._in_group()).cast("bigint")
        )
        if self.sliced is None:
            return replace(self, whole=whole)
        preceding_count = or_default(
            F.sum(count("*")).over(_preceding_slices_window()), 0
        )
        offset = preceding_count + 1 - F.min(_SEQUENCE)
        sliced = self._carried(name, offset, col(_SEQUENCE) + col(_CARRY))
        return replace(self, whole=whole, sliced=sliced)

    def with_running_total(self, name: str, value: Column) -> OrderedGroups:
        """Add each group's cumulative sum of ``value``, including the current row. Null adds 0."""
        total = F.sum(or_default(value, 0))
        whole = self.whole.withColumn(
            name, total.over(_cumulative_window(self._in_group(), 0))
        )
        if self.sliced is None:
            return replace(self, whole=whole)
        offset = or_default(F.sum(total).over(_preceding_slices_window()), 0)
        sliced = self._carried(
            name,
            offset,
            total.over(_cumulative_window(_slice_window(), 0)) + col(_CARRY),
        )
        return replace(self, whole=whole, sliced=sliced)

    def with_previous(self, name: str, value: Column) -> OrderedGroups:
        """Add the last non-null ``value`` among all preceding rows of the group.

        Reverse the sort order to get the next non-null value instead.
        """
        last_non_null = last(value, ignorenulls=True)
        whole = self.whole.withColumn(
            name, last_non_null.over(_cumulative_window(self._in_group(), -1))
        )
        if self.sliced is None:
            return replace(self, whole=whole)
        last_in_slice = max_by(value, when(value.isNotNull(), col(_SEQUENCE)))
        carry = last(last_in_slice, ignorenulls=True).over(_preceding_slices_window())
        previous = coalesce(
            last_non_null.over(_cumulative_window(_slice_window(), -1)), col(_CARRY)
        )
        return replace(self, whole=whole, sliced=self._carried(name, carry, previous))

    def join(self, lookup: DataFrame) -> OrderedGroups:
        """Inner-join a table with one row per group, without reshuffling the grouped rows."""
        whole = self.whole.join(lookup, list(self.keys))
        if self.sliced is None:
            return replace(self, whole=whole)
        # Safe to broadcast: one row per hot key, and fewer hot keys than shuffle partitions.
        hot_lookup = broadcast(lookup.filter(self.hot.matches))
        return replace(
            self, whole=whole, sliced=self.sliced.join(hot_lookup, list(self.keys))
        )

    def rows(self) -> DataFrame:
        """Return all rows with the columns added so far."""
        if self.sliced is None:
            return self.whole
        return self.whole.unionByName(self.sliced.drop(_GROUP, _SLICE, _SEQUENCE))

    def _in_group(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def _carried(self, name: str, carry: Column, result: Column) -> DataFrame:
        """Join each slice to its carry-over from preceding slices, then compute ``result``."""
        slice_carries = self.sliced.groupBy(_GROUP, _SLICE).agg(carry.alias(_CARRY))
        # Safe to broadcast: one row per skewed group plus one per slice boundary, so at most the
        # number of shuffle partitions plus the number of slices.
        joined = self.sliced.join(broadcast(slice_carries), [_GROUP, _SLICE])
        return joined.withColumn(name, result).drop(_CARRY)


def with_position(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Add ``position``, a 1-based row number per group, or table-wide if ``keys`` is empty."""
    return OrderedGroups.of(df, keys, order).with_position().rows()


def top_k(df: DataFrame, keys: Sequence[str], order: SortOrder, k: int) -> DataFrame:
    """Return the first ``k`` rows of each group, with their ``position``.

    For a small ``k``, Spark's window group limit keeps only ``k`` rows per group in each input
    partition before the shuffle, so skew does not matter. A larger ``k`` requires a full ranking.
    """
    if k < int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        window = Window.partitionBy(*keys).orderBy(*order)
        ranked = df.withColumn("position", row_number().over(window))
    else:
        ranked = with_position(df, keys, order)
    position = col("position")
    return ranked.filter(position <= k).withColumn("position", position.cast("bigint"))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, limits: DataFrame
) -> DataFrame:
    """Like ``top_k``, but with a per-group limit from the ``top_n`` column of ``limits``.

    Groups missing from ``limits`` are dropped. Skewed groups are first truncated to the largest
    limit among them.
    """
    groups = OrderedGroups(keys, order, df).with_position()
    if hot_keys := HotKeys.find(df, keys):
        (max_limit,) = limits.filter(hot_keys.matches).agg(F.max("top_n")).first()
        top_skewed_rows = top_k(
            df.filter(hot_keys.matches), keys, order, max_limit or 0
        )
        regular_groups = OrderedGroups(
            keys, order, df.filter(~hot_keys.matches)
        ).with_position()
        groups = replace(regular_groups, sliced=top_skewed_rows, hot=hot_keys)
    return groups.join(limits).rows().filter("position <= top_n").drop("top_n")


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the greatest row by ``precedence``, then by the other columns.

    Nulls sort lowest and NaN highest. Using an aggregate allows partial aggregation before the
    shuffle, and the result is independent of row order and duplicates.
    """
    tiebreakers = [name for name in df.columns if name not in (*keys, *precedence)]
    max_rows = df.groupBy(*keys).agg(
        F.max(struct(*precedence, *tiebreakers)).alias("_best")
    )
    return max_rows.select(*keys, "_best.*").select(*df.columns)


def _range_partition(df: DataFrame, order: SortOrder, num_slices: int) -> DataFrame:
    """Range-partition and sort the rows, adding each row's slice id and sequence number.

    The input partition id breaks ties, which spreads even large runs of equal rows and keeps the
    partitioning stable across task retries. Range bounds are sampled, so the result is materialized.
    """
    partitioned = (
        df.withColumn("_source", spark_partition_id())
        .repartitionByRange(num_slices, *order, "_source")
        .sortWithinPartitions(*order)
        .drop("_source")
    )
    slice_columns = {
        _SLICE: spark_partition_id(),
        _SEQUENCE: monotonically_increasing_id(),
    }
    return materialize(partitioned.withColumns(slice_columns))


def _slice_window() -> WindowSpec:
    return Window.partitionBy(_GROUP, _SLICE).orderBy(_SEQUENCE)


def _preceding_slices_window() -> WindowSpec:
    return _cumulative_window(Window.partitionBy(_GROUP).orderBy(_SLICE), -1)


def _cumulative_window(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)
