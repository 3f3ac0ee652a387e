"""Queries that run the corpus operators with production settings on a data directory's tables.

The tables are ``documents`` (``doc_id``, ``text``, ``source``), ``labels`` (``doc_id``,
``quality``, ``toxic``) and ``embeddings`` (``vec_id``, ``embedding``). Queries that train a model
hold out one fold of the documents, so their results also show performance on unseen text.
"""

from __future__ import annotations

import logging
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, sha2, size

from assaykit.llm.bpe import BytePairCodec
from assaykit.llm.compression_quality import CompressionClassifier
from assaykit.llm.curriculum import (
    Curriculum,
    assign_cyclic_weights,
    compute_document_sizes,
    build_sharpening_schedule,
)
from assaykit.llm.kneser_ney import KneserNeyModel
from assaykit.llm.maxscore import top_k_search
from assaykit.llm.near_duplicates import NearDuplicateDetector
from assaykit.llm.posting_lists import PostingIndex
from assaykit.llm.pseudonyms import pseudonymize_text
from assaykit.llm.sharding import write_shards
from assaykit.llm.toxicity import ToxicityClassifier
from assaykit.sources.tables import read_table
from assaykit.storage.scratch import scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
NUM_NEIGHBOURS = 20
QUERY_SAMPLE_INTERVAL = 20
VOCABULARY_FILE = "byte_bpe_50k.json"

# Spark redacts config keys containing "secret" in its logs.
PSEUDONYM_SECRET_SETTING = "spark.assaykit.pseudonyms.secret"
_INSECURE_DEMO_KEY = "public trial key"

_log = logging.getLogger(__name__)


def extendible_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards of at most 64 MiB and return them with shard assignments."""
    return write_shards(
        read_table(spark, data_dir, "documents"), scratch_path(spark, "shards")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a weakly supervised classifier."""
    docs = read_table(spark, data_dir, "documents")
    score = train_toxicity_classifier(docs, data_dir).score(col("text"))
    return _build_predictions(docs, _is_toxicity_holdout(), score)


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words of each document the source mix uses, and when in training."""
    return build_source_curriculum(read_table(spark, data_dir, "documents")).usage()


def kneser_ney_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=7)
    model = KneserNeyModel.train(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates, linking documents that share 85% of their five-word shingles."""
    return NearDuplicateDetector(percent=85).classes(
        read_table(spark, data_dir, "documents")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of its token ids and decoded text."""
    codec = load_default_codec()
    docs = read_table(spark, data_dir, "documents")
    token_ids = col("trip.ids")
    return docs.select("doc_id", codec.round_trip(col("text")).alias("trip")).select(
        "doc_id",
        size(token_ids).cast("bigint").alias("n_tokens"),
        sha2(array_join(token_ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def maxscore_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 20 matches for every 20th vector, using quantised components."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_k_search(_select_query_vectors(vectors), vectors, NUM_NEIGHBOURS)


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours for every 20th vector, using a posting-list index."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = PostingIndex.build(vectors)
    queries = _select_query_vectors(vectors)
    pruning = index.calibrate(queries, NUM_NEIGHBOURS)
    _log.info("Searching %d posting lists with %s", len(index.sizes), pruning)
    return index.search(queries, NUM_NEIGHBOURS, pruning)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and the kinds of values that were replaced."""
    pseudonymized = pseudonymize_text(col("text"), get_pseudonym_key(spark)).alias(
        "rewritten"
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", pseudonymized)
    return docs.select("doc_id", "rewritten.*").withColumn("n_replaced", size("kinds"))


def compression_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality by how it compresses against high- and low-quality examples."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    classifier = CompressionClassifier.train(
        docs, _read_labels(spark, data_dir, "quality", held_out)
    )
    return _build_predictions(docs, held_out, classifier.score(col("text")))


def train_toxicity_classifier(docs: DataFrame, data_dir: str) -> ToxicityClassifier:
    """Train on ``docs`` and the labels in ``data_dir``, excluding the 20% holdout's labels."""
    labels = _read_labels(docs.sparkSession, data_dir, "toxic", _is_toxicity_holdout())
    return ToxicityClassifier.train(docs, labels)


def build_source_curriculum(docs: DataFrame) -> Curriculum:
    """Plan a corpus-sized mix with cyclic source weights of 5, 2 and 1 that sharpen over time."""
    sizes = compute_document_sizes(docs)
    return Curriculum.plan(
        sizes, build_sharpening_schedule(assign_cyclic_weights(sizes, SOURCE_WEIGHTS))
    )


def load_default_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the BPE codec from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return BytePairCodec.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's secret key. If unset, warn and fall back to an insecure demo key."""
    key = spark.conf.get(PSEUDONYM_SECRET_SETTING, None)
    if not key:
        _log.warning(
            "%s is unset, so anyone can reverse the pseudonyms.",
            PSEUDONYM_SECRET_SETTING,
        )
    return key or _INSECURE_DEMO_KEY


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _is_toxicity_holdout() -> Column:
    return _in_fold(0, of=5)


def _read_labels(
    spark: SparkSession, data_dir: str, name: str, held_out: Column
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    return labels.select("doc_id", col(name).alias("label"))


def _build_predictions(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _select_query_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
