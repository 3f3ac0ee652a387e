"""Arrow helpers for passing rows to NumPy in size-bounded chunks and returning results to Spark."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from assaykit.session import temporary_defaults
from assaykit.storage.scratch import eager_shuffle_cleanup

# Approximate bytes of text a Python worker processes at a time, which bounds its working memory.
MAX_CHUNK_BYTES = 2 << 20

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def frugal_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager shuffle file cleanup and limit Arrow batches to one chunk.

    At Spark's default batch size, the buffers use a large amount of executor off-heap memory.
    """
    with eager_shuffle_cleanup(spark), temporary_defaults(
        spark, {BATCH_BYTES_SETTING: MAX_CHUNK_BYTES}
    ):
        yield


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into a single array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    return np.flatnonzero(
        np.concatenate(
            [[len(sorted_values) > 0], sorted_values[1:] != sorted_values[:-1]]
        )
    )


def iter_chunk_slices(
    sizes: np.ndarray, chunk_size: int = MAX_CHUNK_BYTES
) -> Iterator[slice]:
    """Slice rows into chunks that exceed ``chunk_size`` by at most the size of their last row."""
    starts = find_run_starts(sizes_to_offsets(sizes)[:-1] // chunk_size)
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches to bound the total size of ``text``, keeping each value intact."""
    for batch in batches:
        for chunk_slice in iter_chunk_slices(_byte_sizes(batch["text"])):
            yield batch[chunk_slice]


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply a vectorised function to size-bounded chunks of whole texts, treating null as empty."""

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk_slice in iter_chunk_slices(_byte_sizes(texts)):
                yield func(texts[chunk_slice].fill_null(""))

    return arrow_udf(apply_in_chunks, result_type)(text)


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named arrays of equal length."""
    return pa.record_batch(fields).to_struct_array()


def _byte_sizes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()
