"""From raw documents to token ids in training order.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage's output is written to Parquet and read back by the next, so losing an executor
recomputes at most the current stage. Every stage except the last preserves its input columns,
regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    input_file_block_start,
    input_file_name,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    substring_index,
)

from assaykit.llm.batches import BATCH_BYTES_SETTING, MAX_CHUNK_BYTES, frugal_settings
from assaykit.llm.near_duplicates import NearDuplicateDetector
from assaykit.llm.pseudonyms import pseudonymize
from assaykit.llm.queries import (
    load_default_codec,
    get_pseudonym_key,
    build_source_curriculum,
    train_toxicity_classifier,
)
from assaykit.session import build_session
from assaykit.sources.tables import read_table
from assaykit.storage.scratch import scratch_path, store


def configure_session(spark: SparkSession) -> None:
    """Limit the size of batches sent to Python workers, unless already set. Results are unaffected.

    ``run`` applies the limit only while it runs. A stage called directly leaves the setting in
    place, because its DataFrame is evaluated lazily after the call returns.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, MAX_CHUNK_BYTES)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on ``docs`` and the labels in ``sf_dir``.

    Null and empty texts get the lowest score. Duplicate rows are kept or dropped together.
    """
    configure_session(spark)
    return train_toxicity_classifier(docs, sf_dir).keep_clean(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each cluster of documents with 80% five-word shingle similarity.

    Rows with no words or a null ID are all kept. Duplicate rows with an ID are reduced to one.
    """
    return NearDuplicateDetector(percent=80).deduplicate(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with format-preserving pseudonyms. All rows are kept and nulls stay null."""
    return pseudonymize(docs, get_pseudonym_key(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight and return rows in training order.

    Null is treated as a separate source. Documents with no words are dropped. Duplicate rows are
    sampled together.
    """
    return build_source_curriculum(docs).arrange(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text, treating null as empty, and flag whether its token IDs decode back to it.

    Spark does not guarantee file read order, so ``origin`` records each row's file and position
    within it. Sorting by ``origin`` restores the order in which the rows were written.
    """
    configure_session(spark)
    codec, text = load_default_codec(), col("text")
    origin = struct(
        substring_index(input_file_name(), "/", -1).alias("file"),
        input_file_block_start().alias("block"),
        monotonically_increasing_id().alias("row"),
    )
    docs_with_origin = docs.select("doc_id", "source", "text", origin.alias("origin"))
    return docs_with_origin.withColumn("trip", codec.round_trip(text)).select(
        "doc_id",
        "source",
        "origin",
        col("trip.ids").alias("token_ids"),
        size("trip.ids").cast("bigint").alias("n_tokens"),
        (col("trip.decoded") == coalesce(text, lit(""))).alias("round_trips"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("mixing", mix_sources),
    ("tokenizing", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage writes a new subdirectory of ``output_dir``, which defaults to a shared scratch path.
    """
    output_dir = output_dir or scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    with frugal_settings(spark):
        for stage_number, (name, stage) in enumerate(STAGES, start=1):
            docs = store(
                stage(spark, docs, sf_dir),
                f"{output_dir.rstrip('/')}/{stage_number}_{name}",
            )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="folder for each stage's result")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir, args.output_dir)
