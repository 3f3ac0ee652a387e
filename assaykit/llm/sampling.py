"""Deterministic, size-bounded sampling for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit, pmod, xxhash64


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample close to, and at most, ``max_rows`` rows by key hash. Return ``df`` if it fits.

    The hash filter runs within each partition, so only sampled rows are shuffled. ``df`` is
    scanned twice.
    """
    row_count = df.count()
    if row_count <= max_rows:
        return df
    hash_bucket = pmod(xxhash64(lit("sample"), *keys), lit(row_count))
    return df.filter(hash_bucket < max_rows).orderBy(hash_bucket, *keys).limit(max_rows)


def sample_labels(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` (``doc_id``, ``label``) pairs that match a row in ``docs``.

    Labels other than 0 and 1 are ignored, as are conflicting labels for the same document.
    """
    valid_labels = (
        labels.select("doc_id", col("label").cast("double"))
        .filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter(col("label").isin(0, 1))
    )
    return bounded_sample(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi"),
        max_rows,
        "doc_id",
    )
