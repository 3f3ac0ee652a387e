"""Mix data sources using weights that vary over the course of training.

A *schedule* has one row per ``source``. Its ``weights`` are the rates at which training consumes
that source's words, given at evenly spaced points from start to end and linearly interpolated. The
integral of that curve is the source's share of the budget. Each source's documents are ordered
epoch by epoch, and each is scheduled at the time when cumulative demand reaches its midpoint.

Sizes are word counts. Only ids and sizes are shuffled until the final sort of the documents.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    asc_nulls_last,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from assaykit.functions.text import or_default
from assaykit.llm.words import word_count
from assaykit.operators.joins import broadcast_if_small, skew_join
from assaykit.operators.ordered import with_position
from assaykit.session import get_shuffle_partitions
from assaykit.storage.scratch import eager_shuffle_cleanup, materialize_as_table

MAX_EPOCHS = 3

_SLICES_PER_TASK = 8


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Compute and materialize each row's ``doc_id``, ``source`` and ``size``.

    Text is counted in full regardless of length; null text has size 0. Extra columns are ignored.
    """
    return materialize_as_table(
        docs.select("doc_id", "source", word_count(col("text")).alias("size")), "sizes"
    )


def assign_cyclic_weights(sizes: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each source a ``weight`` round-robin, in code point order with nulls last."""
    ranked = with_position(
        sizes.select("source").distinct(), [], [asc_nulls_last("source")]
    )
    index = ((col("position") - 1) % len(weight_cycle)).cast("int")
    return ranked.select(
        "source", lit([float(w) for w in weight_cycle])[index].alias("weight")
    )


def build_sharpening_schedule(weights: DataFrame) -> DataFrame:
    """Build a schedule that starts with a more uniform mix and ends with a more skewed one.

    Each source's rate averages exactly its ``weight`` over training, and the total rate is constant.
    """
    min_weight, mean_weight = weights.agg(F.min("weight"), avg("weight")).first()
    weight = col("weight")
    delta = (
        (mean_weight - weight) * (min_weight / mean_weight) if mean_weight else lit(0.0)
    )
    return weights.select(
        "source", array(weight + delta, weight - delta).alias("weights")
    )


@dataclass(frozen=True)
class Curriculum:
    """A training plan: document ``sizes``, ``sources`` with their targets, and ``draws``.

    A draw is one occurrence of a document in training. It has a ``doc_id``, ``source``, zero-based
    ``epoch``, and a ``position`` between 0 and 1.
    """

    sizes: DataFrame
    sources: DataFrame
    draws: DataFrame

    @classmethod
    def plan(
        cls,
        sizes: DataFrame,
        schedule: DataFrame,
        budget: float | None = None,
        max_epochs: int = MAX_EPOCHS,
        seed: int = 0,
    ) -> Curriculum:
        """Allocate a word budget (by default the corpus size) and schedule the documents.

        Each target is capped at ``max_epochs`` times the source's size, and the excess is
        redistributed to the other sources in proportion to their shares. Documents are never split,
        so a source misses its target by at most half a document. Each epoch has its own order,
        determined only by the ids and the seed.

        A null source is treated like any other. Sources missing from the schedule and documents
        with no words are never drawn. Rows with the same ``doc_id`` and ``source`` (compared
        null-safely) count as one document with their sizes summed. Null and negative weights are
        treated as 0. Empty input produces no draws.
        """
        with eager_shuffle_cleanup(sizes.sparkSession):
            sources = _add_source_targets(
                _compute_cumulative_demand(sizes, schedule), budget, max_epochs
            )
            offsets = _compute_epoch_offsets(sizes, sources, seed)
            midpoint = (
                col("epoch") * col("source_size") + col("before") + col("size") / 2
            )
            selected = _join_sources(offsets, sources).filter(midpoint < col("target"))
            position = _time_at_demand_fraction(midpoint / col("target")).alias(
                "position"
            )
            draws = materialize_as_table(
                selected.select("doc_id", "source", "epoch", position), "draws"
            )
        return cls(sizes, sources, draws)

    def usage(self) -> DataFrame:
        """Return the number of words ``taken`` and the draw ``positions`` for each input row.

        Rows are range-sorted by first position, with rows that are never drawn last.
        """
        doc_positions = self.draws.groupBy(_document_join_key().alias("document")).agg(
            sort_array(collect_list("position")).alias("positions")
        )
        df = self.sizes.withColumn("document", _document_join_key())
        df = skew_join(df, doc_positions, "document", "left")
        positions = coalesce("positions", array().cast("array<double>"))
        usage = _join_sources(df, self.sources).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (col("size") * size(positions)).alias("taken"),
            "source",
            positions.alias("positions"),
        )
        return usage.orderBy(get("positions", 0).asc_nulls_last(), "doc_id")

    def arrange(self, docs: DataFrame) -> DataFrame:
        """Return each document once per draw, range-sorted into training order.

        The input columns are preserved, and ties on position are broken by ``doc_id``. When the
        result is written, the file names sort in the same order.
        """
        keyed_docs = docs.select(
            _document_join_key().alias("document"), struct("*").alias("row")
        )
        draws = self.draws.select(_document_join_key().alias("document"), "position")
        joined = keyed_docs.join(broadcast_if_small(draws), "document")
        sort_cols = ("position", "document")
        return (
            joined.repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
            .select("row.*")
        )


def _document_join_key() -> Column:
    """Return a null-safe join key on ``doc_id`` and ``source``."""
    return struct("doc_id", "source")


def _join_sources(df: DataFrame, sources: DataFrame) -> DataFrame:
    keyed = df.withColumn("source_key", struct("source"))
    return skew_join(keyed, broadcast_if_small(sources), "source_key")


def _compute_cumulative_demand(sizes: DataFrame, schedule: DataFrame) -> DataFrame:
    """Compute each source's size, ``rates``, and cumulative ``demand`` at each schedule point."""
    clamped_weights = transform(
        "weights", lambda w: greatest(w.cast("double"), lit(0.0))
    )
    source_key = struct("source").alias("source_key")
    curves = schedule.groupBy(source_key).agg(F.max(clamped_weights).alias("given"))
    totals = sizes.groupBy(source_key).agg(
        F.sum("size").alias("source_size"), count("*").alias("source_rows")
    )
    constant_rates = array_repeat(or_default(get("given", 0), 0.0), 2)
    rates = col("rates")
    num_steps = size("rates") - 1

    def integrate_step(demand: Column, step: Column) -> Column:
        return array_append(
            demand, demand[step] + (rates[step] + rates[step + 1]) / 2 / num_steps
        )

    initial_demand = array(lit(0.0)).cast("array<double>")
    sources = (
        totals.join(curves, "source_key", "left")
        .withColumn(
            "rates", when(size("given") > 1, col("given")).otherwise(constant_rates)
        )
        .withColumn(
            "demand",
            aggregate(sequence(lit(0), num_steps - 1), initial_demand, integrate_step),
        )
        .withColumn("share", element_at("demand", -1))
    )
    return materialize_as_table(sources.drop("given"), "sources")


def _add_source_targets(
    sources: DataFrame, budget: float | None, max_epochs: int
) -> DataFrame:
    """Add each source's ``target`` by water-filling.

    The words per unit of share are raised until the uncapped sources absorb the remaining budget.
    """
    if budget is None:
        (budget,) = sources.agg(or_default(F.sum("source_size"), 0)).first()
    share = col("share")
    cap = col("source_size") * float(max_epochs)
    prev_level, level = -1.0, 0.0
    while prev_level < level < math.inf:
        prev_level = level
        is_capped = share * level >= cap
        capped_words, uncapped_share = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, share))
        ).first()
        level = (
            (budget - (capped_words or 0)) / uncapped_share
            if uncapped_share
            else math.inf
        )
    target = when(share > 0, least(share * level, cap)).otherwise(0.0)
    return sources.withColumn("target", target)


def _compute_epoch_offsets(
    sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Compute each document's word offset (``before``) in every epoch that its source starts.

    This is a two-level prefix sum. Each epoch is partitioned into slices by the same hash that
    orders it, with more slices for larger sources. The running total within each slice is then
    added to the total of the preceding slices.
    """
    num_partitions = get_shuffle_partitions(sizes.sparkSession)
    rows_per_slice = max(sizes.count() / (num_partitions * _SLICES_PER_TASK), 1)
    doc_sizes = (
        sizes.filter("size > 0")
        .groupBy("doc_id", "source")
        .agg(F.sum("size").alias("size"))
    )
    num_epochs = ceil(col("target") / col("source_size")).cast("int")
    sort_key = shiftrightunsigned(xxhash64(lit(seed), "epoch", "doc_id"), 11) / 2.0**53
    slice_id = floor(col("turn") * ceil(col("source_rows") / rows_per_slice))
    epoch_docs = materialize_as_table(
        _join_sources(doc_sizes, sources.filter("target > 0"))
        .withColumn("epoch", explode(sequence(lit(0), num_epochs - 1)))
        .withColumn("turn", sort_key)
        .withColumn("slice", slice_id)
        .select("doc_id", "source", "source_key", "size", "epoch", "turn", "slice"),
        "turns",
    )

    def preceding_window(partition_cols: Sequence[str], *order_cols: str) -> WindowSpec:
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    keys = ["source_key", "epoch", "slice"]
    slice_offset = or_default(
        F.sum(F.sum("size")).over(preceding_window(keys[:2], "slice")), 0
    )
    slice_offsets = epoch_docs.groupBy(*keys).agg(slice_offset.alias("inherited"))
    local_offset = or_default(
        F.sum("size").over(preceding_window(keys, "turn", "doc_id")), 0
    )
    epoch_offset = (col("inherited") + local_offset).alias("before")
    return epoch_docs.join(slice_offsets, keys).select(
        "doc_id", "source", "size", "epoch", epoch_offset
    )


def _time_at_demand_fraction(fraction: Column) -> Column:
    """Return the time at which a source's cumulative demand reaches ``fraction`` of its share."""
    rates = col("rates")
    demand = col("demand")
    num_steps = size("rates") - 1
    target_demand = fraction * col("share")
    step = least(size(F.filter(demand, lambda x: x <= target_demand)), num_steps) - 1
    remaining = (target_demand - demand[step]) * num_steps
    rate = rates[step]
    slope = rates[step + 1] - rates[step]
    # Solve rate * x + slope * x^2 / 2 = remaining, in a form that also holds when the slope is 0.
    final_rate = sqrt(greatest(rate * rate + 2 * slope * remaining, lit(0.0)))
    return (
        step + or_default(try_divide(2 * remaining, rate + final_rate), 0.0)
    ) / num_steps
