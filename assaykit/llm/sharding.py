"""Size-bounded sharding using extendible hashing.

Based on Fagin et al., "Extendible Hashing: A Fast Access Method for Dynamic Files" (1979). A bucket
holds the documents whose id hashes share a prefix of ``depth`` bits. Only buckets over the byte
limit are split, on the next bit. As the corpus grows, only documents in overflowing shards are
reassigned.

A bucket id is its hash prefix with a leading 1 bit: bucket 1 is the root, and bucket n splits into
2n and 2n + 1.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from assaykit.operators.joins import broadcast_if_small
from assaykit.storage.scratch import eager_shuffle_cleanup, materialize_as_table

MAX_SHARD_BYTES = 64 << 20
SHARD_COLUMNS = ("shard", "shard_depth", "shard_bytes", "oversized")

_HASH_BITS = 62
# Split levels resolved per pass over the sizes, beyond the depth a uniform distribution needs.
_BITS_PER_PASS = 4


@dataclass(frozen=True)
class ShardDirectory:
    """Maps each ``slot``, a hash prefix of ``global_depth`` bits, to the shard for its documents.

    A shallower shard spans multiple slots. The directory is capped at four slots per shard: the
    few deeper shards, caused by very large documents, share a slot and are distinguished by their
    remaining prefix bits.

    The directory is partitioned into pages by the first ``page_depth`` bits, the minimum shard
    depth. A shard therefore never spans pages and, since hashes are uniformly distributed, each
    page contains only a few shards.
    """

    global_depth: int
    page_depth: int
    slots: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES) -> ShardDirectory:
        """Split buckets until each holds at most ``max_bytes`` bytes of UTF-8 text.

        Null text counts as zero bytes. Rows with the same ``doc_id`` go to the same shard; rows
        with a null ``doc_id`` are hashed by their text. If rows with the same hash exceed the
        limit, such as a single very long text, they get a dedicated shard flagged ``oversized``.
        Only hashes and sizes are shuffled.
        """
        if max_bytes < 1:
            raise ValueError("A shard must hold at least one byte.")
        text_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
        sizes = docs.select(_full_hash(docs).alias("hash"), text_bytes.alias("bytes"))
        shards = _split_oversized_buckets(
            materialize_as_table(sizes, "sizes"), max_bytes
        )
        depth_aggs = (F.min("shard_depth"), F.max("shard_depth"))
        num_shards, min_depth, max_depth = shards.agg(count("*"), *depth_aggs).first()
        global_depth = min(max_depth or 0, num_shards.bit_length() + 1)

        first_slot = _hash_prefix(
            _pad_to_full_hash(col("shard"), col("shard_depth")), lit(global_depth)
        )
        unused_bits = greatest(global_depth - col("shard_depth"), lit(0))
        slot = explode(
            sequence(
                first_slot, first_slot + F.pow(2.0, unused_bits).cast("bigint") - 1
            )
        )
        slots = materialize_as_table(shards.withColumn("slot", slot), "directory")
        return cls(global_depth, min(min_depth or 0, global_depth), slots)

    def assign(self, docs: DataFrame) -> DataFrame:
        """Add ``SHARD_COLUMNS`` to the documents that the directory was built from.

        Existing columns with these names are replaced, and all others pass through. Empty input
        produces no shards.

        The documents are shuffled once, by directory page, which also co-locates each shard in a
        single partition. The join needs no broadcast, so the directory can be arbitrarily large.
        """
        docs = docs.drop(*SHARD_COLUMNS)
        doc_hash = col("hash")
        hashed_docs = docs.select(
            _full_hash(docs).alias("hash"), struct("*").alias("row")
        )
        paged_docs = hashed_docs.withColumn(
            "page", _hash_prefix(doc_hash, lit(self.page_depth))
        )
        slot_page = shiftright("slot", self.global_depth - self.page_depth)
        in_slot = _hash_prefix(doc_hash, lit(self.global_depth)) - col("slot") == 0
        in_shard = _hash_prefix(doc_hash, col("shard_depth")) == col("shard")
        # in_slot uses subtraction: a plain equality would make slot a join key and add a shuffle.
        join_condition = (col("page") == slot_page) & in_slot & in_shard
        assigned = paged_docs.repartition("page").join(
            self.slots.hint("shuffle_hash"), join_condition, "left"
        )
        return assigned.select("row.*", *SHARD_COLUMNS)


def write_shards(
    docs: DataFrame, path: str, max_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Write each shard as one Parquet file in ``<path>/shard=<id>`` and read the dataset back.

    ``path`` must not exist. See ``ShardDirectory`` for how documents are assigned to shards.
    """
    spark = docs.sparkSession
    with eager_shuffle_cleanup(spark):
        assigned = ShardDirectory.build(docs, max_bytes).assign(docs)
        assigned.sortWithinPartitions("shard", "doc_id").write.partitionBy(
            "shard"
        ).parquet(path)
    return spark.read.schema(assigned.schema).parquet(path)


def _split_oversized_buckets(sizes: DataFrame, max_bytes: int) -> DataFrame:
    """Split oversized buckets iteratively and return the non-empty leaf buckets."""
    (total_bytes,) = sizes.agg(F.sum("bytes")).first()
    min_depth = 0
    max_depth = ((total_bytes or 0) // max_bytes).bit_length()
    leaf_dfs = []
    while True:
        max_depth = min(max_depth + _BITS_PER_PASS, _HASH_BITS)
        buckets = materialize_as_table(
            _compute_buckets(sizes, min_depth, max_depth, max_bytes), "buckets"
        )
        leaf_dfs.append(buckets.filter(~col("splits")).select(*SHARD_COLUMNS))
        overflowing = buckets.filter(
            col("splits") & (col("shard_depth") == max_depth)
        ).select("shard")
        if overflowing.isEmpty():
            return reduce(DataFrame.unionByName, leaf_dfs)
        in_bucket = _hash_prefix(col("hash"), lit(max_depth)) == col("shard")
        sizes = materialize_as_table(
            sizes.join(broadcast_if_small(overflowing), in_bucket, "left_semi"), "sizes"
        )
        min_depth = max_depth + 1


def _compute_buckets(
    sizes: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return the buckets that splitting creates from ``min_depth`` to ``max_depth``, inclusive."""
    deepest_buckets = sizes.groupBy(_hash_prefix(col("hash"), lit(max_depth))).agg(
        F.sum("bytes").alias("bytes"),
        F.min("hash").alias("low"),
        F.max("hash").alias("high"),
    )
    bucket_aggs = (F.sum("bytes"), F.min("low"), F.max("high"))
    buckets = (
        deepest_buckets.withColumn(
            "depth", explode(sequence(lit(min_depth), lit(max_depth)))
        )
        .groupBy(_hash_prefix(col("low"), col("depth")), "depth")
        .agg(*bucket_aggs)
        .toDF("shard", "shard_depth", "bytes", "low", "high")
    )

    def should_split(num_bytes: Column, min_hash: Column, max_hash: Column) -> Column:
        return (num_bytes > max_bytes) & (min_hash < max_hash)

    sibling_window = Window.partitionBy(shiftright("shard", 1))
    bucket_exists = should_split(*[agg.over(sibling_window) for agg in bucket_aggs]) | (
        col("shard") == 1
    )
    return buckets.select(
        "shard",
        "shard_depth",
        col("bytes").alias("shard_bytes"),
        (col("bytes") > max_bytes).alias("oversized"),
        should_split(col("bytes"), col("low"), col("high")).alias("splits"),
        bucket_exists.alias("is_made"),
    ).filter("is_made")


def _full_hash(docs: DataFrame) -> Column:
    """Return each document's bucket id at the maximum depth."""
    fallback_key = when(docs["doc_id"].isNull(), docs["text"])
    hash_bits = shiftrightunsigned(
        xxhash64(docs["doc_id"], fallback_key), 64 - _HASH_BITS
    )
    return hash_bits.bitwiseOR(lit(1 << _HASH_BITS))


def _hash_prefix(full_hash: Column, depth: Column) -> Column:
    return call_function("shiftright", full_hash, _HASH_BITS - depth)


def _pad_to_full_hash(bucket: Column, depth: Column) -> Column:
    return call_function("shiftleft", bucket, _HASH_BITS - depth)
