"""A toxicity classifier trained by weak supervision.

1. If manual labels are available, a lexicon is learned from them and used to extend the seed
   voters (labelling functions).
2. All voters are applied to every document. A label model estimates their accuracies and
   correlations from the vote pattern counts, and assigns each pattern a posterior label.
3. A logistic regression on term features is fitted to those labels. It generalises to abusive
   terms that no voter covers, and is the only model needed for scoring.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count_if, make_valid_utf8

from assaykit.llm.batches import (
    frugal_settings,
    list_array,
    map_texts,
    sizes_to_offsets,
    struct_array,
)
from assaykit.llm.label_model import LabelModel
from assaykit.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from assaykit.llm.sampling import bounded_sample, sample_labels
from assaykit.llm.terms import TokenizedTerms, select_predictive_terms, to_term_array
from assaykit.llm.voters import (
    SEED_VOTERS,
    Voter,
    get_abusive_terms,
    build_lexicon_voters,
    vote_bitmask,
)
from assaykit.storage.scratch import materialize_as_table

SAMPLE_DOCUMENTS = 15_000
VOCABULARY_SIZE = 4096

_L1_PENALTY = 0.05
# To enter the learned lexicon, a term needs at least this precision on the labelled texts.
_LEXICON_PRECISION = 0.7
# Added to each text's word count so that a single term has less weight in a very short text.
_LENGTH_SMOOTHING = 20


@dataclass(frozen=True)
class TermFeatures:
    """Square-root term frequencies, plus a final feature pooling all ``in_lexicon`` terms."""

    terms: pa.Array
    in_lexicon: np.ndarray

    @classmethod
    def of(cls, terms: Sequence[str], lexicon: Sequence[str] = ()) -> TermFeatures:
        """Create features for the union of ``terms`` and ``lexicon``."""
        all_terms = to_term_array([*terms, *lexicon])
        return cls(
            all_terms, pc.is_in(all_terms, to_term_array(lexicon)).to_numpy(False)
        )

    def matrix(self, texts: pa.Array) -> SparseMatrix:
        """Return the feature matrix for a batch of texts, in row-major order."""
        terms = TokenizedTerms.of(texts)
        counts = terms.counts(self.terms)
        lexicon_counts = counts.times(self.in_lexicon)
        lexicon_rows = np.flatnonzero(lexicon_counts)
        row_ends = np.searchsorted(counts.rows, lexicon_rows, side="right")
        rows = np.insert(counts.rows, row_ends, lexicon_rows)
        columns = np.insert(counts.columns, row_ends, len(self.terms))
        feature_counts = np.insert(
            counts.values, row_ends, lexicon_counts[lexicon_rows]
        )
        values = np.sqrt(
            feature_counts / (terms.words.lengths[rows] + _LENGTH_SMOOTHING)
        )
        return SparseMatrix(rows, columns, values, (len(texts), len(self.terms) + 1))

    def collect(self, sample: DataFrame) -> tuple[SparseMatrix, np.ndarray]:
        """Collect a bounded sample's features and labels to the driver in deterministic order."""

        def to_sparse_rows(texts: pa.Array) -> pa.StructArray:
            matrix = self.matrix(texts)
            offsets = sizes_to_offsets(np.bincount(matrix.rows, minlength=len(texts)))
            return struct_array(
                columns=list_array(matrix.columns.astype(np.int32), offsets),
                values=list_array(matrix.values.astype(np.float32), offsets),
            )

        schema = "struct<columns array<int>, values array<float>>"
        sparse_row = map_texts(make_valid_utf8("text"), to_sparse_rows, schema).alias(
            "cells"
        )
        featurized = sample.select("doc_id", "label", sparse_row).select(
            "doc_id", "label", "cells.*"
        )
        table = featurized.toArrow().sort_by("doc_id")
        rows = pc.list_parent_indices(table["columns"]).to_numpy()
        columns, values = (
            pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
        )
        shape = (table.num_rows, len(self.terms) + 1)
        return SparseMatrix(rows, columns, values, shape), table["label"].to_numpy()


@dataclass(frozen=True)
class ToxicityClassifier:
    """A linear model over ``features``, with the voters and label model used to train it."""

    voters: tuple[Voter, ...]
    label_model: LabelModel
    features: TermFeatures
    weights: np.ndarray
    intercept: float

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        seed_voters: Sequence[Voter] = SEED_VOTERS,
        sample_size: int = SAMPLE_DOCUMENTS,
        vocabulary_size: int = VOCABULARY_SIZE,
    ) -> ToxicityClassifier:
        """Train on ``docs`` and ``labels``, which has ``doc_id`` and ``label`` (1 if toxic).

        The label model is fitted on all documents. The lexicon is learned from at most
        ``sample_size`` labelled documents, and the classifier from those plus up to ``sample_size``
        more. Null, conflicting and unmatched labels are ignored; with no labels, only the seed
        voters provide supervision. Duplicate rows are counted each time, and extra columns are
        ignored. If ``docs`` is empty, every text scores 0.5.
        """
        docs = docs.select("doc_id", "text")
        with frugal_settings(docs.sparkSession):
            sample = _build_training_sample(docs, labels, sample_size)
            lexicon = _learn_lexicon(
                sample.filter(col("label").isNotNull()), vocabulary_size
            )
            voters = (*seed_voters, *build_lexicon_voters(lexicon, seed_voters))
            sample = materialize_as_table(
                sample.withColumn("votes", vote_bitmask(col("text"), voters)), "voted"
            )
            label_model, posteriors = _fit_label_model(docs, sample, voters)

            # Safe to broadcast: one row per vote pattern, so at most 2 ** MAX_VOTERS rows.
            train_df = sample.join(broadcast(posteriors), "votes")
            train_df = train_df.withColumn("label", coalesce("label", "posterior"))
            vocabulary = select_predictive_terms(train_df, vocabulary_size)
            features = TermFeatures.of(vocabulary, get_abusive_terms(voters))
            weights, intercept = fit_logistic(
                *features.collect(train_df), lasso=_L1_PENALTY
            )
        return cls(voters, label_model, features, weights, intercept)

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic, scoring it in full without truncation.

        Identical texts get identical scores. Null and empty texts get the lowest score.
        """

        def predict_proba(texts: pa.Array) -> pa.Array:
            log_odds = self.features.matrix(texts).times(self.weights) + self.intercept
            return pa.array(sigmoid(log_odds))

        return map_texts(make_valid_utf8(text), predict_proba, "double")

    def keep_clean(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to documents that score below ``threshold``, preserving all columns."""
        return docs.filter(self.score(col("text")) < threshold)


def _build_training_sample(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` labelled documents and up to as many with a null ``label``."""
    unlabelled_ids = bounded_sample(docs.select("doc_id"), sample_size, "doc_id")
    sampled_ids = sample_labels(docs, labels, sample_size).unionByName(
        unlabelled_ids, allowMissingColumns=True
    )
    sampled_ids = sampled_ids.groupBy("doc_id").agg(F.max("label").alias("label"))
    # The broadcast has at most 2 * sample_size rows, as does the result, even with duplicate ids.
    sampled_docs = materialize_as_table(
        docs.join(broadcast(sampled_ids), "doc_id"), "sample"
    )
    return bounded_sample(sampled_docs, 2 * sample_size, "doc_id")


def _learn_lexicon(labelled_docs: DataFrame, max_candidates: int) -> list[str]:
    """Greedily select high-precision terms until each toxic text is covered twice, where possible.

    Terms that only occur in texts already covered by better terms are redundant and are skipped.
    """
    features = TermFeatures.of(select_predictive_terms(labelled_docs, max_candidates))
    matrix, labels = features.collect(labelled_docs)
    binary_matrix = replace(matrix, values=np.ones(len(matrix.rows)))
    toxic_doc_freq, doc_freq = map(
        binary_matrix.transposed_times, (labels, np.ones(len(labels)))
    )
    precision = toxic_doc_freq / (doc_freq + 1)
    is_eligible = (precision[matrix.columns] >= _LEXICON_PRECISION) & (
        labels[matrix.rows] == 1
    )
    rows = matrix.rows[is_eligible]
    columns = matrix.columns[is_eligible]
    values = matrix.values[is_eligible]

    lexicon, coverage = [], np.zeros(len(labels))
    while len(rows):
        gains = np.bincount(columns, values) * (np.bincount(columns) > 1)
        if not gains.any():
            break
        best_column = gains.argmax()
        lexicon.append(features.terms[best_column].as_py())
        coverage[rows[columns == best_column]] += 1
        remaining = (columns != best_column) & (coverage[rows] < 2)
        rows = rows[remaining]
        columns = columns[remaining]
        values = values[remaining]
    return lexicon


def _fit_label_model(
    docs: DataFrame, sample: DataFrame, voters: Sequence[Voter]
) -> tuple[LabelModel, DataFrame]:
    """Fit the label model on all documents and return it with a ``posterior`` per vote pattern."""
    pattern_counts = docs.groupBy(
        vote_bitmask(col("text"), voters).alias("votes")
    ).count()
    label_counts = sample.groupBy("votes").agg(
        *[count_if(col("label") == label) for label in (0, 1)]
    )
    table = (
        pattern_counts.join(label_counts, "votes", "left")
        .fillna(0)
        .toArrow()
        .sort_by("votes")
    )
    patterns, n_total, n_clean, n_toxic = (
        column.to_numpy() for column in table.columns
    )
    vote_matrix = (patterns[:, None] >> np.arange(len(voters)) & 1).astype(bool)
    model = LabelModel.fit(
        np.tile(vote_matrix, (3, 1)),
        counts=np.concatenate([n_total - n_clean - n_toxic, n_clean, n_toxic]),
        known=np.repeat([np.nan, 0, 1], len(patterns)),
        polarity=np.array([voter.toxic for voter in voters]),
    )
    posteriors = pa.table(
        {"votes": patterns, "posterior": model.posterior(vote_matrix)}
    )
    return model, docs.sparkSession.createDataFrame(posteriors)
