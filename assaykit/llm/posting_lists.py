"""Approximate nearest neighbour search by inner product, using balanced posting lists.

Based on Chen et al., "SPANN: Highly-efficient Billion-scale Approximate Nearest Neighbor Search"
(2021). Each vector is assigned to its nearest centroid and, if it lies near a cluster boundary,
replicated to a few more. A query searches the centroid graph and probes only the lists whose
centroids are within a given ratio of the nearest distance. The ratio is calibrated against
brute-force search.

Vectors are augmented with one extra dimension that equalizes their norms, which reduces maximum
inner product search to nearest neighbour search (Bachrach et al., 2014).

The lists are concatenated and split into equal-sized shards, so even a large list of identical
vectors is distributed. A query probes each shard that holds any of its lists once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    ceil,
    col,
    count_if,
    exists,
    explode,
    floor,
    greatest,
    hypot,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    xxhash64,
)

from assaykit.llm.batches import (
    list_array,
    sizes_to_offsets,
    concat_ranges,
    find_run_starts,
    struct_array,
)
from assaykit.llm.centroids import CentroidGraph, fit_balanced_centroids, normalize_rows
from assaykit.llm.leaders import MATCH_SCHEMA, TopKAccumulator
from assaykit.llm.sampling import bounded_sample
from assaykit.llm.vectors import (
    to_matrix,
    top_k_matches,
    group_by_tile,
    materialize_finite_vectors,
)
from assaykit.operators.joins import broadcast_if_small
from assaykit.session import get_shuffle_partitions
from assaykit.storage.scratch import eager_shuffle_cleanup, materialize_as_table

VECTORS_PER_LIST = 128
SAMPLE_VECTORS = 131_072
POSTINGS_PER_SHARD = 32_768
QUERIES_PER_BLOCK = 4096
CALIBRATION_QUERIES = 256
TARGET_RECALL = 0.96

_SAMPLE_PER_LIST = 8
_MIN_BEAM_WIDTH = 24
# A vector is replicated to lists whose centroids are within this ratio of its nearest distance.
_MAX_COPIES, _BOUNDARY_RATIO = 8, 1.15
_VECTOR_BATCH_SIZE = 1024
_QUERIES_PER_TASK = 512


@dataclass(frozen=True)
class PruningParams:
    """Search limits: the ``beam`` width for the graph search and the maximum distance ``ratio``.

    ``recall`` is the fraction of true neighbours in the probed lists, measured during calibration.
    """

    beam: int
    ratio: float
    recall: float = math.nan


@dataclass(frozen=True)
class PostingListRouter:
    """Routes vectors with up to ``width`` dimensions and norm up to ``longest`` to posting lists."""

    graph: CentroidGraph
    width: int
    longest: float

    def file(self, vectors: pa.Array) -> pa.ListArray:
        """Assign each vector to its posting lists, nearest first.

        An additional list is skipped if its centroid is closer to an already selected centroid than
        to the vector, because a query that probes one tends to probe the other.
        """
        points = _augment_vectors(to_matrix(vectors, self.width), self.longest)
        list_ids, distances = (
            arr[:, :_MAX_COPIES] for arr in self.graph.search(points, _MIN_BEAM_WIDTH)
        )
        selected = distances <= _BOUNDARY_RATIO * distances[:, :1]
        centroids = self.graph.centroids[list_ids]
        centroid_distances = 2 - 2 * centroids @ centroids.transpose(0, 2, 1)
        for i in range(1, list_ids.shape[1]):
            redundant = selected[:, :i] & (
                centroid_distances[:, i, :i] <= distances[:, i, None]
            )
            selected[:, i] &= ~redundant.any(axis=1)
        return list_array(
            list_ids[selected].astype(np.int32), sizes_to_offsets(selected.sum(axis=1))
        )

    def rank(self, queries: pa.Array, beam_width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's nearest lists and their distances as ratios to the smallest."""
        points = np.pad(
            normalize_rows(to_matrix(queries, self.width)), ((0, 0), (0, 1))
        )
        list_ids, distances = self.graph.search(points, beam_width)
        return list_ids, distances / distances[:, :1]


@dataclass(frozen=True)
class PostingIndex:
    """An index of materialized ``vectors``, their assigned ``lists`` and per-list counts.

    ``sizes`` counts all vectors in each list; ``residents`` counts primary assignments only,
    excluding replicas.
    """

    router: PostingListRouter
    vectors: DataFrame
    sizes: np.ndarray
    residents: np.ndarray

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        list_vectors: int = VECTORS_PER_LIST,
        sample: int = SAMPLE_VECTORS,
    ) -> PostingIndex:
        """Fit centroids on at most ``sample`` vectors, then assign every vector to posting lists.

        One list is created per ``list_vectors`` vectors, capped at ``sample // 8`` lists; beyond
        that the lists grow. Rows are dropped if ``vec_id`` is null or ``embedding`` is null, all
        zeros or has a null or non-finite element. Shorter vectors are zero-padded. For duplicate
        ids, the vector that sorts last is kept. Extra columns are ignored, and an empty index
        returns no matches.
        """
        with eager_shuffle_cleanup(vectors.sparkSession):
            vectors = _filter_valid_vectors(vectors)
            router = _fit_router(vectors, list_vectors, sample)
            list_ids = _map_vectors(router.file, "array<int>")
            indexed = materialize_as_table(
                vectors.withColumn("lists", list_ids), "postings"
            )
        counts = np.zeros((2, len(router.graph.centroids)), np.int64)
        by_list = indexed.select(posexplode("lists")).groupBy("col")
        for list_id, *sizes in by_list.agg(
            F.count("*"), count_if(col("pos") == 0)
        ).collect():
            counts[:, list_id] = sizes
        return cls(router, indexed, *counts)

    def calibrate(
        self,
        queries: DataFrame,
        k: int,
        target_recall: float = TARGET_RECALL,
        sample: int = CALIBRATION_QUERIES,
        exclude_self: bool = True,
    ) -> PruningParams:
        """Find the tightest pruning that reaches ``target_recall`` on at most ``sample`` queries.

        Ground-truth neighbours are computed by brute force in a single scan of the index.
        """
        query_sample = (
            bounded_sample(_filter_valid_vectors(queries), sample, "vec_id")
            .toArrow()
            .sort_by("vec_id")
        )
        neighbours = self._true_neighbours(query_sample, k, exclude_self)
        if not neighbours.num_rows:
            return PruningParams(len(self.sizes), math.inf)
        query_rows = np.searchsorted(
            query_sample["vec_id"].to_numpy(), neighbours["query_id"].to_numpy()
        )
        neighbour_rows = pc.list_parent_indices(neighbours["lists"]).to_numpy()
        neighbour_lists = pc.list_flatten(neighbours["lists"]).to_numpy()

        beam_width = _MIN_BEAM_WIDTH
        while True:
            list_ids, ratios = self.router.rank(query_sample["embedding"], beam_width)
            ratios_by_list = np.full(
                (query_sample.num_rows, len(self.sizes)), np.inf, np.float32
            )
            np.put_along_axis(ratios_by_list, list_ids, ratios, axis=1)
            min_ratios = np.full(neighbours.num_rows, np.inf)
            np.minimum.at(
                min_ratios,
                neighbour_rows,
                ratios_by_list[query_rows[neighbour_rows], neighbour_lists],
            )
            # Allow the beam search up to half of the miss budget; the ratio cutoff uses the rest.
            if np.isinf(min_ratios).mean() <= (1 - target_recall) / 2:
                ratio = np.sort(min_ratios)[
                    math.ceil(target_recall * len(min_ratios)) - 1
                ]
                return PruningParams(
                    beam_width, float(ratio), float((min_ratios <= ratio).mean())
                )
            beam_width *= 2

    def search(
        self,
        queries: DataFrame,
        k: int,
        pruning: PruningParams,
        exclude_self: bool = True,
        shard_postings: int = POSTINGS_PER_SHARD,
        block_queries: int = QUERIES_PER_BLOCK,
    ) -> DataFrame:
        """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id``, ``score``.

        The score is the exact inner product, and ties are broken by the smaller id. A query probes
        lists until they hold enough vectors, so it gets fewer than ``k`` matches only if the index
        has no more. Queries are validated, padded and deduplicated like the vectors in ``build``.
        """
        if k < 1:
            raise ValueError("k must be at least 1.")
        spark = queries.sparkSession
        dim = self.router.width
        offsets = sizes_to_offsets(self.sizes)
        planner = _ShardProbePlanner(
            self.router, offsets, self.residents, shard_postings, pruning, k + 1
        )
        probe_plan = _map_vectors(
            planner.stops, "array<struct<shard bigint, lists array<int>>>"
        )
        # Repartition by row count: graph search costs far more than the queries' byte size suggests.
        queries = _filter_valid_vectors(queries)
        n_tasks = min(
            queries.count() // _QUERIES_PER_TASK + 1, get_shuffle_partitions(spark)
        )
        probes = materialize_as_table(
            queries.repartition(n_tasks, "vec_id").select("*", inline(probe_plan)),
            "visits",
        )
        n_blocks = ceil(F.count("*") / block_queries).alias("blocks")
        block_counts = broadcast_if_small(
            materialize_as_table(probes.groupBy("shard").agg(n_blocks), "blocks")
        )

        # Safe to broadcast: one row per list, and the list count is capped at 1/8 of the sample size.
        layout = {
            "list": np.arange(len(self.sizes)),
            "start": offsets[:-1],
            "size": self.sizes,
        }
        layout = broadcast(spark.createDataFrame(pa.table(layout)))
        position = col("start") + pmod(xxhash64("vec_id"), greatest("size", lit(1)))
        postings = (
            self.vectors.select("vec_id", "embedding", explode("lists").alias("list"))
            .join(layout, "list")
            .withColumn("shard", floor(position / shard_postings))
            .join(block_counts, "shard")
            .withColumn("block", explode(sequence(lit(0), col("blocks") - 1)))
            .select("shard", "block", "list", "vec_id", "embedding")
        )
        block = pmod(xxhash64("vec_id"), col("blocks"))
        tiled_queries = probes.join(block_counts, "shard").withColumn("block", block)

        def scan_tile(tile_queries: pa.Table, tile_postings: pa.Table) -> pa.Table:
            query_vectors = to_matrix(tile_queries["embedding"], dim)
            top_k = TopKAccumulator(
                tile_queries["vec_id"].to_numpy(), query_vectors, k, exclude_self
            )
            _scan_posting_lists(
                top_k, tile_queries["lists"], tile_postings.sort_by("list"), dim
            )
            return top_k.matches()

        matches = (
            group_by_tile(tiled_queries)
            .cogroup(group_by_tile(postings))
            .applyInArrow(scan_tile, MATCH_SCHEMA)
        )
        return top_k_matches(matches.repartition("query_id").distinct(), k)

    def _true_neighbours(
        self, query_sample: pa.Table, k: int, exclude_self: bool
    ) -> pa.Table:
        """Return ``query_id`` and ``lists`` for each exact neighbour of a small query sample."""
        dim = self.router.width
        query_ids = query_sample["vec_id"].to_numpy()
        query_vectors = to_matrix(query_sample["embedding"], dim)

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_k = TopKAccumulator(query_ids, query_vectors, k, exclude_self)
            for batch in batches:
                vectors = to_matrix(batch["embedding"], dim)
                top_k.offer(
                    np.arange(len(query_ids)), batch["vec_id"].to_numpy(), vectors
                )
            yield from top_k.matches().to_batches()

        matches = self.vectors.select("vec_id", "embedding").mapInArrow(
            scan_partition, MATCH_SCHEMA
        )
        # Safe to broadcast: at most k rows per sampled query.
        neighbours = self.vectors.join(broadcast(top_k_matches(matches, k)), "vec_id")
        return neighbours.select("query_id", "lists").toArrow()


@dataclass(frozen=True)
class _ShardProbePlanner:
    """Plans which shards each query probes and which lists it scans in each shard."""

    router: PostingListRouter
    starts: np.ndarray
    residents: np.ndarray
    shard_postings: int
    pruning: PruningParams
    least_vectors: int

    def stops(self, queries: pa.Array) -> pa.ListArray:
        query_rows, list_ids = self._lists(queries)
        first_shards = self.starts[list_ids] // self.shard_postings
        shard_spans = (
            (self.starts[list_ids + 1] - 1) // self.shard_postings - first_shards + 1
        )
        shard_count = self.starts[-1] // self.shard_postings + 1
        probe_keys = np.repeat(query_rows, shard_spans) * shard_count + concat_ranges(
            first_shards, shard_spans
        )
        order = np.argsort(probe_keys, kind="stable")
        run_starts = find_run_starts(probe_keys[order])
        probe_rows, shards = np.divmod(probe_keys[order][run_starts], shard_count)
        probe_lists = np.repeat(list_ids, shard_spans)[order].astype(np.int32)
        probes = struct_array(
            shard=shards,
            lists=list_array(probe_lists, np.append(run_starts, len(probe_lists))),
        )
        return list_array(
            probes, sizes_to_offsets(np.bincount(probe_rows, minlength=len(queries)))
        )

    def _lists(self, queries: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return (query rows, list ids) to probe. A query whose beam has too few vectors probes all lists."""
        list_ids, ratios = self.router.rank(queries, self.pruning.beam)
        cumulative_counts = np.cumsum(self.residents[list_ids], axis=1)
        below_minimum = (
            cumulative_counts - self.residents[list_ids] < self.least_vectors
        )
        probe_mask = np.zeros((len(list_ids), len(self.residents)), bool)
        np.put_along_axis(
            probe_mask, list_ids, (ratios <= self.pruning.ratio) | below_minimum, axis=1
        )
        probe_mask[cumulative_counts[:, -1] < self.least_vectors] = True
        return np.nonzero(probe_mask)


def _scan_posting_lists(
    top_k: TopKAccumulator, query_lists: pa.ChunkedArray, postings: pa.Table, dim: int
) -> None:
    """Score each list in a shard against the queries that probe it. ``postings`` must be sorted by list."""
    list_ids = pc.list_flatten(query_lists).to_numpy()
    rows = pc.list_parent_indices(query_lists).to_numpy()
    order = np.argsort(list_ids, kind="stable")
    posting_list_ids = postings["list"].to_numpy()
    run_starts = find_run_starts(list_ids[order])
    for list_id, query_rows in zip(
        list_ids[order][run_starts], np.split(rows[order], run_starts[1:])
    ):
        members = postings[
            slice(*np.searchsorted(posting_list_ids, [list_id, list_id + 1]).tolist())
        ]
        top_k.offer(
            query_rows,
            members["vec_id"].to_numpy(),
            to_matrix(members["embedding"], dim),
        )


def _fit_router(
    vectors: DataFrame, list_vectors: int, sample: int
) -> PostingListRouter:
    norm = aggregate("embedding", lit(0.0), lambda acc, x: hypot(acc, x))
    stats = vectors.agg(F.count("*"), F.max(size("embedding")), F.max(norm))
    count, dim, max_norm = stats.first()
    if not count:
        return PostingListRouter(CentroidGraph.of(np.zeros((1, 2), np.float32)), 1, 1.0)
    sampled = bounded_sample(vectors, sample, "vec_id").select("embedding").toArrow()
    augmented = [
        _augment_vectors(to_matrix(batch[0], dim), max_norm)
        for batch in sampled.to_batches()
    ]
    # Deduplicate first: identical vectors cannot be split across clusters, so need no extra centroids.
    points = np.unique(np.concatenate(augmented), axis=0)
    n_lists = min(math.ceil(count / list_vectors), max(sample // _SAMPLE_PER_LIST, 1))
    return PostingListRouter(
        CentroidGraph.of(fit_balanced_centroids(points, n_lists)), dim, max_norm
    )


def _augment_vectors(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = vectors / max_norm
    extra_dim = np.sqrt(np.maximum(1 - (scaled * scaled).sum(axis=1), 0))
    return np.column_stack([scaled, extra_dim]).astype(np.float32)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    return materialize_finite_vectors(df, exists("embedding", lambda x: x != 0))


def _map_vectors(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            for start in range(0, len(vectors), _VECTOR_BATCH_SIZE):
                yield func(vectors[start : start + _VECTOR_BATCH_SIZE])

    return arrow_udf(map_batches, return_type)("embedding")
