"""Cluster near-duplicate documents using MinHash LSH banding and exact Jaccard verification.

1. Documents with identical shingle sets are deduplicated, keeping the smallest id.
2. Documents that share an LSH bucket are candidates. Each is assigned once, to a tile of its
   anchor, the best-connected document in any of its buckets. A tile compares full shingle sets and
   returns only the edges that span its components. An oversized anchor group gets multiple tiles.
3. A bucket is resolved if its members were in one tile or are now in one component. If any
   unresolved bucket exceeds one block, documents with too many unique shingles to match are pruned.
4. In each remaining unresolved bucket, members outside the main component are compared with all
   members, one pair of blocks at a time.

Every pair that shares a bucket is therefore verified, pruned or already connected. Candidate pairs
are never materialized, and no task holds more than two blocks. Runtime is linear in the number of
close copies and of documents that only share a long passage. Only step 4 can be superlinear.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    first,
    floor,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from assaykit.llm.batches import frugal_settings, split_text_batches
from assaykit.llm.jaccard import merge_similar
from assaykit.llm.minhash import CirculantMinHash, compute_shingle_sets
from assaykit.llm.words import WORD_PATTERN
from assaykit.operators.graph import connected_components
from assaykit.operators.joins import broadcast_if_small, skew_join
from assaykit.storage.scratch import materialize_as_table

# Overhead added to each document's shingle count, which also caps the documents per block.
_DOCUMENT_WEIGHT = 100


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Each block holds documents totalling about ``block_shingles`` shingles.
    """

    percent: int = 80
    minhash: CirculantMinHash = CirculantMinHash()
    block_shingles: int = 500_000

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for every row.

        The component id is the smallest id in the document's connected component, and the document
        with that id is kept. Null texts and texts without words never match. Rows with the same id
        are treated as one document with the edges of all their texts. A row with a null id never
        matches, has a null component and is kept. Texts are never truncated, extra columns are
        ignored, and empty input produces empty output.
        """
        docs = docs.select(col("doc_id").cast("bigint"), "text")
        is_linkable = (col("n_shingles") > 0) & col("doc_id").isNotNull()
        with frugal_settings(docs.sparkSession):
            sketched = docs.select(
                "doc_id", self.minhash.sketch(col("text")).alias("sketch")
            )
            sketches = materialize_as_table(
                sketched.select("doc_id", "sketch.*"), "sketches"
            )
            linkable = sketches.filter(is_linkable)
            distinct_sets = linkable.groupBy("fingerprint").agg(
                F.min("doc_id").alias("doc_id"),
                first("n_shingles").alias("n_shingles"),
                first("buckets").alias("buckets"),
            )
            canonical_docs = materialize_as_table(distinct_sets, "originals")
            components = self._components(docs, _get_bucket_members(canonical_docs))
            components = _merge_components(
                components, _build_version_edges(linkable, canonical_docs)
            )

        component_lookup = _add_component_id(canonical_docs, components).select(
            "fingerprint", "component"
        )
        # Derive the join key of unlinkable rows from their id, so they do not form a hot key.
        fallback_key = xxhash64("doc_id").cast("string").cast("binary")
        join_key = when(is_linkable, col("fingerprint")).otherwise(fallback_key)
        keyed_sketches = sketches.withColumn("fingerprint", join_key)
        component = coalesce("component", "doc_id")
        return skew_join(
            keyed_sketches, component_lookup, "fingerprint", "left"
        ).select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            component.eqNullSafe(col("doc_id")).alias("kept"),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return the documents that ``classes`` marks as kept, with all their columns.

        If several rows share an id, the one whose text sorts last is kept.
        """
        grouped = self.classes(docs).filter(col("doc_id").isNotNull()).groupBy("doc_id")
        id_stats = grouped.agg(
            bool_or("kept").alias("kept"), count("*").alias("copies")
        )
        with frugal_settings(docs.sparkSession):
            duplicates = materialize_as_table(
                id_stats.filter("NOT kept OR copies > 1"), "surplus"
            )
        unique_docs = _filter_by_doc_id(docs, duplicates, "left_anti")
        repeated_ids = duplicates.filter("kept")
        if repeated_ids.isEmpty():
            return unique_docs
        max_text_row = max_by(struct("*"), struct("text")).alias("row")
        deduplicated = (
            _filter_by_doc_id(docs, repeated_ids, "left_semi")
            .groupBy("doc_id")
            .agg(max_text_row)
        )
        return unique_docs.union(deduplicated.select("row.*"))

    def _components(self, docs: DataFrame, members: DataFrame) -> DataFrame:
        """Return the ``component`` of every ``node`` that has a verified edge."""
        assignments = materialize_as_table(self._seats(members), "seats")
        candidates = _filter_by_doc_id(docs, assignments, "left_semi").filter(
            col("text").rlike(WORD_PATTERN)
        )
        texts = materialize_as_table(candidates.distinct(), "candidates")
        # Replicate the anchor to each of its tiles so that components can merge across them.
        tile_members = assignments.select(
            explode(array("doc_id", "anchor")).alias("doc_id"), "tile"
        )
        initial_tiles = tile_members.distinct().withColumn("component", col("doc_id"))
        components = connected_components(self._links(initial_tiles, texts))

        labelled = _add_component_id(assignments, components).select(
            "doc_id", "tile", "component"
        )
        members = self._unsettled(members.join(labelled, "doc_id"))
        if not members.filter("crowded").isEmpty():
            members = self._unsettled(self._not_ruled_out(members, texts))
        if members.isEmpty():
            return components
        return _merge_components(
            components, self._links(self._meetings(members), texts)
        )

    def _seats(self, members: DataFrame) -> DataFrame:
        """Assign each candidate an ``anchor`` and a ``tile``."""
        pivots = members.groupBy("bucket").agg(F.max(_priority_key()).alias("pivot"))
        doc_anchors = (
            skew_join(members, pivots, "bucket")
            .groupBy("doc_id")
            .agg(
                F.max("pivot")["doc_id"].alias("anchor"),
                F.max("n_shingles").alias("size"),
            )
        )
        doc_anchors = materialize_as_table(doc_anchors, "followers")
        block_counts = doc_anchors.groupBy("anchor").agg(
            self._blocks(col("size")).alias("blocks")
        )
        block = pmod(xxhash64("doc_id"), col("blocks"))
        tile = struct("anchor", block.alias("block"))
        return skew_join(doc_anchors, block_counts, "anchor").select(
            "doc_id", "anchor", tile.alias("tile")
        )

    def _unsettled(self, members: DataFrame) -> DataFrame:
        """Return the members of unresolved buckets, which span multiple tiles and components.

        Adds the bucket's main component as ``main_class``, and a ``crowded`` flag that is true if
        the bucket exceeds one block.
        """
        members = materialize_as_table(members.drop("main_class", "crowded"), "members")
        buckets = members.groupBy("bucket").agg(
            (_has_multiple_values("tile") & _has_multiple_values("component")).alias(
                "unsettled"
            ),
            max_by("component", _priority_key()).alias("main_class"),
            (self._blocks(col("n_shingles")) > 1).alias("crowded"),
        )
        unresolved = buckets.filter("unsettled").drop("unsettled")
        return materialize_as_table(
            skew_join(members, unresolved, "bucket"), "unsettled"
        )

    def _not_ruled_out(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Keep the members that could reach the threshold if all their non-unique shingles matched.

        The required overlap grows with both set sizes, so the bucket's smallest set is the best case.
        """
        member_ids = materialize_as_table(
            members.select("doc_id").distinct(), "involved"
        )
        unique_counts = self._own_shingles(
            _filter_by_doc_id(texts, member_ids, "left_semi")
        )
        min_sizes = members.groupBy("bucket").agg(F.min("n_shingles").alias("smallest"))
        size, percent = col("n_shingles"), self.percent
        min_other_size = greatest("smallest", floor(size * percent / 100))
        can_match = (100 + percent) * (size - col("own")) >= percent * (
            size + min_other_size
        )
        joined = skew_join(members, min_sizes, "bucket").join(unique_counts, "doc_id")
        return joined.filter(can_match).select(*members.columns)

    def _own_shingles(self, texts: DataFrame) -> DataFrame:
        """Count each document's shingles that occur in no other text, as column ``own``."""
        # Append the text's hash as a sentinel, so a text with no unique shingles still gets a count.
        version = xxhash64("doc_id", "text")
        key_cols = ("doc_id", "version")
        shingles = array_append(self.minhash.shingles(col("text")), version)
        return (
            texts.select("doc_id", version.alias("version"), shingles.alias("shingles"))
            .select(*key_cols, explode_outer("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(
                count("*").alias("holders"),
                *[F.min(name).alias(name) for name in key_cols],
            )
            .filter("holders = 1")
            .groupBy(*key_cols)
            .count()
            .groupBy("doc_id")
            .agg((F.min("count") - 1).alias("own"))
        )

    def _meetings(self, members: DataFrame) -> DataFrame:
        """Assign the members of unresolved buckets to tiles, one per pair of blocks to compare."""
        is_outer = col("component") != col("main_class")
        block_counts = members.groupBy("bucket").agg(
            self._blocks(when(is_outer, col("n_shingles"))).alias("outer"),
            self._blocks(when(~is_outer, col("n_shingles"))).alias("inner"),
        )
        # Outer blocks (outside the main component) are numbered first and pair with every other
        # block. Inner blocks pair only with outer blocks.
        n_outer = col("outer")
        n_inner = col("inner")
        row_hash = xxhash64("doc_id", "bucket")
        block = when(is_outer, pmod(row_hash, n_outer)).otherwise(
            n_outer + pmod(row_hash, n_inner)
        )
        paired_blocks = sequence(
            lit(0), when(is_outer, n_outer + n_inner).otherwise(n_outer) - 1
        )
        replicated = skew_join(members, block_counts, "bucket").withColumn(
            "met", explode(paired_blocks)
        )
        block_pair = (
            least(block, "met").alias("first"),
            greatest(block, "met").alias("second"),
        )
        tile = struct("bucket", *block_pair).alias("tile")
        return replicated.filter(block != col("met")).select(
            "doc_id", "component", tile
        )

    def _blocks(self, shingle_count: Column) -> Column:
        return ceil(F.sum(shingle_count + _DOCUMENT_WEIGHT) / self.block_shingles)

    def _links(self, tiles: DataFrame, texts: DataFrame) -> DataFrame:
        """Verify Jaccard similarity within each tile and return edges between matching components."""

        def verify_tile(tile: pa.Table) -> pa.Table:
            batches = split_text_batches(tile.to_batches())
            shingle_words = self.minhash.shingle_words
            shingle_sets = [
                s
                for batch in batches
                for s in compute_shingle_sets(batch["text"], shingle_words)
            ]
            old_labels = tile["component"].to_numpy()
            new_labels = merge_similar(shingle_sets, old_labels, self.percent)
            return pa.table({"left": old_labels, "right": new_labels}).filter(
                old_labels != new_labels
            )

        grouped = skew_join(tiles, texts, "doc_id").drop("doc_id").groupBy("tile")
        return materialize_as_table(
            grouped.applyInArrow(verify_tile, "left bigint, right bigint"), "links"
        )


def _get_bucket_members(canonical_docs: DataFrame) -> DataFrame:
    """Return the members of multi-document buckets. ``pull`` is the total size of a member's buckets."""
    postings = canonical_docs.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    shared_buckets = materialize_as_table(
        postings.groupBy("bucket").count().filter("count > 1"), "buckets"
    )
    members = skew_join(postings, broadcast_if_small(shared_buckets), "bucket")
    total_size = F.sum("count").over(Window.partitionBy("doc_id"))
    return materialize_as_table(
        members.select("bucket", "doc_id", "n_shingles", total_size.alias("pull")),
        "members",
    )


def _build_version_edges(sketches: DataFrame, canonical_docs: DataFrame) -> DataFrame:
    """Link each id that has multiple distinct texts to the canonical document of each text."""
    has_versions = _has_multiple_values(xxhash64("fingerprint")).alias("differs")
    versioned_ids = sketches.groupBy("doc_id").agg(has_versions).filter("differs")
    versions = sketches.join(versioned_ids, "doc_id", "left_semi").select(
        "fingerprint", "doc_id"
    )
    joined = skew_join(
        versions.toDF("fingerprint", "left"), canonical_docs, "fingerprint"
    )
    return materialize_as_table(
        joined.select("left", col("doc_id").alias("right")), "links"
    )


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    return (
        components if edges.isEmpty() else connected_components(edges.union(components))
    )


def _has_multiple_values(column: Column | str) -> Column:
    return F.min(column) != F.max(column)


def _priority_key() -> Column:
    return struct("pull", "doc_id")


def _add_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", coalesce("component", "doc_id"))


def _filter_by_doc_id(docs: DataFrame, id_table: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join to a materialized table. Small id sets are broadcast to avoid shuffling texts."""
    ids = broadcast_if_small(id_table.select("doc_id"))
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], how)
