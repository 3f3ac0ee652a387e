"""An exact Jaccard similarity self-join that avoids comparing every pair with a shared token."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from assaykit.functions.text import or_default
from assaykit.operators.graph import connected_components
from assaykit.operators.joins import skew_join
from assaykit.operators.ordered import with_position
from assaykit.session import get_shuffle_partitions
from assaykit.storage.scratch import materialize, materialize_as_table

# Frequent tokens are salted in the self-join, with about this many sets per salt value.
_SETS_PER_LOT = 1000


def group_similar_items(
    item_tokens: DataFrame, min_jaccard: Fraction, min_shared: int = 1
) -> DataFrame:
    """Cluster items transitively by the Jaccard similarity of their token sets.

    ``item_tokens`` holds distinct (``item``, ``token``) rows. Two items are linked if they share
    at least ``min_shared`` tokens and their Jaccard similarity is at least ``min_jaccard``. The
    result has one row per linked ``item``, with its number of ``links`` and a ``group_id``, the
    minimum item in its cluster.

    Identical token sets are deduplicated before pairing, so links between their items are counted
    without being enumerated.
    """
    item_tokens = materialize(item_tokens)
    items = materialize(
        _compute_fingerprints(item_tokens).filter(col("size") >= min_shared)
    )
    distinct_sets = items.groupBy("fingerprint", "size", "bitmap").agg(
        F.min("item").alias("node"), count("*").alias("twins")
    )
    distinct_sets = materialize_as_table(distinct_sets, "distinct_sets")
    node_tokens = item_tokens.withColumnRenamed("item", "node")
    tokens = skew_join(
        node_tokens, distinct_sets.select("node", "size", "bitmap"), "node"
    )
    pairs = materialize(_find_similar_pairs(tokens, min_jaccard, min_shared))

    symmetric_pairs = pairs.union(pairs.select("right", "left")).toDF("node", "partner")
    neighbour_counts = (
        skew_join(
            symmetric_pairs,
            distinct_sets.select(col("node").alias("partner"), "twins"),
            "partner",
        )
        .groupBy("node")
        .agg(F.sum("twins").alias("partners"))
    )
    linked_sets = (
        distinct_sets.join(neighbour_counts, "node", "left")
        .join(connected_components(pairs), "node", "left")
        .select(
            "fingerprint",
            "size",
            (or_default(col("partners"), 0) + col("twins") - 1).alias("links"),
            coalesce("component", "node").alias("group_id"),
        )
        .filter(col("links") > 0)
    )
    linked_items = skew_join(items, linked_sets, ["fingerprint", "size"])
    return linked_items.select("item", "links", "group_id")


def _find_similar_pairs(
    tokens: DataFrame, min_jaccard: Fraction, min_shared: int
) -> DataFrame:
    """Return the pairs (``left``, ``right``) of similar sets, given one row per set and token."""
    frequencies = tokens.groupBy("token").agg(count("*").alias("frequency"))
    # Re-encode tokens as mostly consecutive ids so that even sparse values pack into few bitmasks.
    token_ids = materialize(
        frequencies.withColumn("number", monotonically_increasing_id())
    )
    tokens = skew_join(tokens, token_ids, "token").drop("token")
    tokens = materialize(tokens.withColumnRenamed("number", "token"))
    overlaps = _count_shared_tokens(
        _generate_candidate_pairs(tokens, min_jaccard, min_shared), tokens
    )
    is_similar = _meets_jaccard_threshold(
        col("shared"), col("left_size"), col("right_size"), min_jaccard
    )
    return overlaps.filter(is_similar & (col("shared") >= min_shared)).select(
        "left", "right"
    )


def _compute_fingerprints(item_tokens: DataFrame) -> DataFrame:
    """Compute each item's token count, order-independent 192-bit token hash and ``bitmap``.

    Each token flips one bit of the bitmap, so the Hamming distance between two bitmaps is a lower
    bound on the size of the sets' symmetric difference (Sandes et al., "Bitmap Filter", 2020).
    """
    hashes = [bit_xor(xxhash64(lit(seed), "token")) for seed in range(3)]
    return item_tokens.groupBy("item").agg(
        count("*").alias("size"),
        array(*hashes).alias("fingerprint"),
        expr("bit_xor(shiftleft(1L, hash(token) & 63))").alias("bitmap"),
    )


def _generate_candidate_pairs(
    tokens: DataFrame, min_jaccard: Fraction, min_shared: int
) -> DataFrame:
    """Generate candidate pairs with the prefix and positional filters of Xiao et al. (WWW 2008).

    Each set's tokens are sorted by ascending frequency. The overlap of two sets is bounded by the
    tokens from their first shared one onward, so that token must be in both prefixes. Frequent
    tokens sort last and generate no pairs. When even the rarest tokens are frequent, the bitmap
    filter prunes most pairs within the join.
    """
    size = col("size")
    remaining = col("remaining")
    ranked = (
        with_position(tokens, ["node"], ["frequency", "token"])
        .withColumn("remaining", size - col("position") + 1)
        .filter((remaining >= min_shared) & (col("frequency") > 1))
        .select("token", "frequency", "node", "size", "remaining", "bitmap")
    )
    # Best case for the larger set of a pair (probe side): the other set is exactly its remaining
    # tokens. Best case for the smaller set (index side): the other set has the same size.
    probe_prefixes = materialize(
        ranked.filter(_meets_jaccard_threshold(remaining, size, remaining, min_jaccard))
    )
    index_prefixes = probe_prefixes.filter(
        _meets_jaccard_threshold(remaining, size, size, min_jaccard)
    )
    num_salts = ceil(col("frequency") / _SETS_PER_LOT)
    prefix_matches = _prepare_join_side(
        index_prefixes, "left", pmod(xxhash64("node"), num_salts)
    ).join(
        _prepare_join_side(
            probe_prefixes, "right", explode(sequence(lit(0), num_salts - 1))
        ),
        ["token", "lot"],
    )
    hamming_distance = "bit_count(left_bitmap ^ right_bitmap)"
    bitmap_bound = expr(f"(left_size + right_size - {hamming_distance}) div 2")
    max_overlap = least("left_remaining", "right_remaining", bitmap_bound)
    return (
        prefix_matches.filter(
            struct("left_size", "left") < struct("right_size", "right")
        )
        .filter(
            _meets_jaccard_threshold(
                max_overlap, col("left_size"), col("right_size"), min_jaccard
            )
        )
        .select("left", "left_size", "right", "right_size")
        .distinct()
    )


def _prepare_join_side(prefixes: DataFrame, side: str, salt: Column) -> DataFrame:
    """Build one side of the self-join, with a fixed partition count as size poorly predicts cost."""
    set_columns = [
        col(name).alias(f"{side}_{name}") for name in ("size", "remaining", "bitmap")
    ]
    salted = prefixes.select(
        "token", salt.alias("lot"), col("node").alias(side), *set_columns
    )
    return salted.repartition(
        get_shuffle_partitions(salted.sparkSession), "token", "lot"
    )


def _count_shared_tokens(candidates: DataFrame, tokens: DataFrame) -> DataFrame:
    """Count each pair's shared tokens, packing 64 consecutive token ids into each bitmask."""
    bitmasks = tokens.groupBy("node", shiftright("token", 6).alias("block")).agg(
        bit_or(expr("shiftleft(1L, int(token & 63))")).alias("bits")
    )
    common_bits = col("left_bits").bitwiseAND(col("right_bits"))
    left_bitmasks = skew_join(
        bitmasks.toDF("left", "block", "left_bits"), candidates, "left"
    )
    return (
        skew_join(
            left_bitmasks,
            bitmasks.toDF("right", "block", "right_bits"),
            ["right", "block"],
        )
        .groupBy(*candidates.columns)
        .agg(F.sum(bit_count(common_bits)).alias("shared"))
    )


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, min_jaccard: Fraction
) -> Column:
    """Check that the Jaccard similarity is at least ``min_jaccard``, using integer arithmetic."""
    union_size = size + other_size - overlap
    return overlap * min_jaccard.denominator >= union_size * min_jaccard.numerator
