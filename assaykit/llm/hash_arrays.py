"""Counters keyed by 64-bit hash: aggregated in Spark, stored sorted, memory-mapped by workers.

The leading bits of a hash select a shard, which a single task aggregates and writes. Within the
shard, the next bits index a directory of small sorted buckets, so only a fingerprint of the
remaining bits is stored. Most keys share a few distinct counter rows, so the rows are
dictionary-encoded. An entry takes five or six bytes, and a lookup touches three pages regardless
of table size.

With 32-bit fingerprints, about one in 300 million lookups is a false positive, at any table size.
With 64-bit fingerprints, only identical hashes match.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from assaykit.llm.batches import list_array, sizes_to_offsets, find_run_starts
from assaykit.llm.words import extend_hash
from assaykit.storage.task_files import put_file

BLOCK_SCHEMA = "shard int, hashes binary, counters binary"

_BUCKET_ENTRIES = 16
# Counters are shuffled as float32, which represents counts up to this size exactly.
_BLOCK_ROWS = 1 << 21
# Operating systems limit the number of memory mappings per process.
_MAX_MAPPED_SHARDS = 8192


@dataclass(frozen=True)
class ShardedHashTable:
    """A hash table at ``uri`` with ``2 ** shard_bits`` files and ``width`` counters per key."""

    uri: str
    shard_bits: int
    width: int
    fingerprint_bits: int = 32
    shipped: bool = False
    _mapped: dict[int, _Shard] = field(
        default_factory=dict, init=False, compare=False, repr=False
    )

    def blocks(
        self, hashes: np.ndarray, counters: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Pre-aggregate counters by hash and serialize them for ``write``, one row per shard.

        ``counters`` has one row per counter and one column per hash.
        """
        compress = zstandard.ZstdCompressor().compress
        for start in range(0, len(hashes), _BLOCK_ROWS):
            chunk = slice(start, start + _BLOCK_ROWS)
            keys, sums = _sum_by_key(hashes[chunk], counters[:, chunk])
            shard_ids = self._shard_of(keys)
            bounds = np.append(find_run_starts(shard_ids), len(keys))
            # Compress here because Spark's shuffle compression misses most repeated counter rows.
            rows = np.ascontiguousarray(sums.T, np.float32)
            columns = [
                shard_ids[bounds[:-1]],
                [keys[low:high].tobytes() for low, high in pairwise(bounds)],
                [compress(rows[low:high].tobytes()) for low, high in pairwise(bounds)],
            ]
            yield pa.record_batch(columns, names=["shard", "hashes", "counters"])

    def write(
        self, blocks_df: DataFrame, summary: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Aggregate all blocks and write the shard files, rounding the sums to integers.

        Applies ``summary`` to each shard's counters and returns the element-wise sum of the results.
        """

        def write_shard(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            keys, sums = self._sum_blocks(batches)
            content = _Shard.of(
                keys, np.rint(sums, out=sums), self.fingerprint_bits
            ).serialized()
            file_system, root = FileSystem.from_uri(self.uri)
            put_file(file_system, f"{root}/{key[0].as_py()}.arrow", [content])
            yield pa.record_batch({"summary": [summary(sums).astype(np.int64)]})

        # Add a placeholder row per shard so that empty shards also get a file.
        num_shards = 1 << self.shard_bits
        all_shards_df = blocks_df.sparkSession.range(num_shards).selectExpr(
            "int(id) AS shard"
        )
        totals_df = (
            blocks_df.unionByName(all_shards_df, allowMissingColumns=True)
            .repartitionById(num_shards, "shard")
            .groupBy("shard")
            .applyInArrow(write_shard, "summary array<bigint>")
            .select(posexplode("summary"))
            .groupBy("pos")
            .sum("col")
        )
        return np.array([total for _, total in sorted(totals_df.collect())])

    def mappable(self, spark: SparkSession) -> ShardedHashTable:
        """Return a table that workers can memory-map, shipping its files unless they are mounted."""
        return (
            self if self.uri.startswith("file:") else self.shipped_to_executors(spark)
        )

    def shipped_to_executors(self, spark: SparkSession) -> ShardedHashTable:
        """Distribute the written table to all current and future executors."""
        spark.sparkContext.addFile(self.uri.replace("s3:", "s3a:", 1), recursive=True)
        return replace(self, shipped=True)

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the counters for each hash, one row per counter, with zeros for missing hashes."""
        keys, inverse = np.unique(hashes, return_inverse=True)
        shard_ids = self._shard_of(keys)
        bounds = np.append(find_run_starts(shard_ids), len(keys))
        counters = np.empty((self.width, len(keys)))
        for start, stop in pairwise(bounds):
            local_keys = keys[start:stop] << np.uint64(self.shard_bits)
            counters[:, start:stop] = self._shard(shard_ids[start]).look_up(
                local_keys, self.width
            )
        return counters.take(inverse, axis=1)

    def _sum_blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sum one shard's counters by key, incrementally so that hot keys don't fill the buffer."""
        decompress = zstandard.ZstdDecompressor().decompress
        pending_rows = 0
        chunks = [(np.empty(0, np.uint64), np.empty((self.width, 0), np.float32))]
        for blocks in (batch.drop_null() for batch in batches):
            hashes = np.frombuffer(b"".join(blocks["hashes"].to_pylist()), np.uint64)
            counter_bytes = b"".join(map(decompress, blocks["counters"].to_pylist()))
            counters = (
                np.frombuffer(counter_bytes, np.float32).reshape(-1, self.width).T
            )
            chunks.append((hashes << np.uint64(self.shard_bits), counters))
            pending_rows += len(hashes)
            if pending_rows > _BLOCK_ROWS:
                chunks = [_sum_by_key(*map(np.hstack, zip(*chunks)))]
                pending_rows = 0
        return _sum_by_key(*map(np.hstack, zip(*chunks)))

    def _shard_of(self, hashes: np.ndarray) -> np.ndarray:
        return _leading_bits(hashes, self.shard_bits).astype(np.int32)

    def _shard(self, shard_id: int) -> _Shard:
        if shard_id not in self._mapped:
            if len(self._mapped) >= _MAX_MAPPED_SHARDS:
                self._mapped.popitem()
            if self.shipped:
                folder = SparkFiles.get(posixpath.basename(self.uri))
            else:
                _, folder = FileSystem.from_uri(self.uri)
            self._mapped[shard_id] = _Shard.mapped(f"{folder}/{shard_id}.arrow")
        return self._mapped[shard_id]


@dataclass(frozen=True)
class _Shard:
    """One shard file's arrays. ``codes`` index the rows of ``palette``, whose last row is zeros."""

    directory: np.ndarray
    fingerprints: np.ndarray
    codes: np.ndarray
    palette: np.ndarray

    @classmethod
    def of(
        cls, keys: np.ndarray, counters: np.ndarray, fingerprint_bits: int
    ) -> _Shard:
        bucket_bits = (len(keys) // _BUCKET_ENTRIES).bit_length()
        buckets, fingerprints = _bucket_and_fingerprint(
            keys, bucket_bits, fingerprint_bits
        )
        directory = sizes_to_offsets(np.bincount(buckets, minlength=1 << bucket_bits))

        row_hashes = np.zeros(len(keys), np.uint64)
        for counter in counters:
            row_hashes = extend_hash(row_hashes, counter.astype(np.uint64))
        codes, unique_hashes = pd.factorize(row_hashes)
        representatives = np.empty(len(unique_hashes), np.int64)
        representatives[codes] = np.arange(len(codes))
        palette = np.append(counters[:, representatives].T, np.zeros(len(counters)))
        downcast_codes = codes.astype(np.min_scalar_type(len(unique_hashes)))
        return cls(directory.astype(np.uint32), fingerprints, downcast_codes, palette)

    def serialized(self) -> pa.Buffer:
        arrays = {
            name: list_array(arr, np.array([0, len(arr)]))
            for name, arr in vars(self).items()
        }
        batch = pa.record_batch(arrays)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, batch.schema) as writer:
            writer.write_batch(batch)
        return sink.getvalue()

    @classmethod
    def mapped(cls, path: str) -> _Shard:
        with pa.memory_map(path) as file:
            batch = pa.ipc.open_file(file).get_batch(0)
        return cls(*[column.values.to_numpy() for column in batch.columns])

    def look_up(self, keys: np.ndarray, width: int) -> np.ndarray:
        """Return each key's counters, using a vectorized binary search within its bucket."""
        bucket_bits = (len(self.directory) - 1).bit_length() - 1
        buckets, targets = _bucket_and_fingerprint(
            keys, bucket_bits, 8 * self.fingerprints.itemsize
        )
        pos = self.directory.take(buckets).astype(np.int64)
        sizes = self.directory.take(buckets + 1) - pos
        codes = np.full(len(keys), -1)
        if sizes.any():
            for _ in range(int(sizes.max() - 1).bit_length()):
                half = sizes >> 1
                pos += half * (
                    self.fingerprints.take(pos + half, mode="clip") <= targets
                )
                sizes -= half
            is_present = (sizes > 0) & (
                self.fingerprints.take(pos, mode="clip") == targets
            )
            codes[is_present] = self.codes.take(pos[is_present])
        return self.palette.reshape(-1, width).take(codes, axis=0).T


def _leading_bits(keys: np.ndarray, bits: int) -> np.ndarray:
    return keys >> np.uint64(64 - bits) if bits else np.zeros_like(keys)


def _bucket_and_fingerprint(
    keys: np.ndarray, bucket_bits: int, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's bucket index and its fingerprint of width ``bits``."""
    fingerprints = _leading_bits(keys << np.uint64(bucket_bits), bits).astype(
        f"uint{bits}"
    )
    return _leading_bits(keys, bucket_bits).astype(np.int64), fingerprints


def _sum_by_key(
    hashes: np.ndarray, counters: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keys, inverse = np.unique(hashes, return_inverse=True)
    sums = np.empty((len(counters), len(keys)))
    for total, counter in zip(sums, counters):
        total[:] = np.bincount(inverse, counter, len(keys))
    return keys, sums
