"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.rows import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "_route",
        "a.b",
        "block",
        "bucket",
        "component",
        "count",
        "document",
        "hash",
        "ids",
    ),
    *(
        "kept",
        "label",
        "lists",
        "position",
        "query_id",
        "row",
        "score",
        "size",
        "slot",
        "votes",
    ),
)

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split on ASCII whitespace, as the operators do."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def generate_text(seed: int, num_words: int, vocab_size: int = 3000) -> str:
    """Generate synthetic text with a skewed word frequency distribution."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "nu", "pe", "ra", "si", "té"]
    word_ids = [int(vocab_size ** rng.random()) for _ in range(num_words)]
    return " ".join(
        "".join(syllables[int(digit)] for digit in f"{word_id:o}")
        for word_id in word_ids
    )


EDGE_CASE_ROWS = [
    (900, None, "a"),
    (901, "", None),
    (902, " \t\r\n\x0b\x0c", "a"),
    (903, "One", "b"),
    (904, " ONE\n", None),
    (905, "ÉTÉ été x \x00 \x1c y z 😀 İ", "é"),
    (906, "twice the very same row here", "b"),
    (906, "twice the very same row here", "b"),
    (None, "a row without an id", "b"),
    (None, None, None),
    (-(2**63), generate_text(1, 60_000), "a"),
    (2**63 - 1, "x" * 100_000, "b"),
]


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns that have conflicting names."""
    return add_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, rows))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Repartition ``df`` and add a constant column for each of ``CONFLICTING_COLUMN_NAMES``."""
    return df.repartition(3).select(
        "*", *[lit("own").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def holdout_confusion_counts(
    scores: DataFrame, labels: DataFrame, label_col: str
) -> dict[tuple[int, int], int]:
    """Return the confusion matrix for held-out documents, keyed by (label, prediction)."""
    counts_df = (
        scores.filter("held_out")
        .join(labels, "doc_id")
        .groupBy(label_col, "predicted")
        .count()
    )
    counts = {
        (label, predicted): count for label, predicted, count in counts_df.collect()
    }
    return {
        (label, predicted): counts.get((label, predicted), 0)
        for label in (0, 1)
        for predicted in (0, 1)
    }
