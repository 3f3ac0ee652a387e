"""Term extraction (lower-cased words without punctuation, plus stems) and feature selection."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, make_valid_utf8, sqrt

from assaykit.llm.batches import find_run_starts, split_text_batches
from assaykit.llm.logistic import SparseMatrix
from assaykit.llm.words import TokenizedWords

# A stem is a fixed-length prefix of a longer word, followed by "*".
STEM_LENGTHS = (5, 7)

_OTHER_PUNCTUATION = "¡¿«»‹›“”„‘’‚…–—·"
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


@dataclass(frozen=True)
class TokenizedTerms:
    """Terms of a batch of texts. Each ``forms`` row maps word codes to ``vocabulary`` indices."""

    words: TokenizedWords
    vocabulary: pa.Array
    forms: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTerms:
        """Tokenize valid UTF-8 texts on whitespace and ASCII punctuation. Nulls yield no terms."""
        raw_texts = texts.fill_null("").cast(pa.binary()).to_pylist()
        cleaned = pa.array(
            [raw.translate(_PUNCTUATION_TO_SPACE) for raw in raw_texts], pa.binary()
        )
        words = TokenizedWords.of(cleaned.view(pa.string()))
        normalized = pc.utf8_lower(pc.utf8_trim(words.vocabulary, _OTHER_PUNCTUATION))
        encoded = pa.concat_arrays(
            [normalized, *[_stem_words(normalized, n) for n in STEM_LENGTHS]]
        )
        encoded = encoded.dictionary_encode()
        forms = (
            encoded.indices.fill_null(-1).to_numpy().reshape(1 + len(STEM_LENGTHS), -1)
        )
        return cls(words, encoded.dictionary, forms)

    def counts(self, terms: pa.Array) -> SparseMatrix:
        """Return the document-term count matrix for ``terms``, which must be distinct."""
        vocab_to_column = np.append(
            pc.index_in(self.vocabulary, terms).fill_null(-1).to_numpy(), -1
        )
        text_indices, flat_indices = self.words.owners, []
        for form in self.forms:
            word_columns = vocab_to_column[form][self.words.codes]
            matched = np.flatnonzero(word_columns >= 0)
            flat_indices.append(
                text_indices[matched] * len(terms) + word_columns[matched]
            )
        flat_indices = np.sort(np.concatenate(flat_indices))
        run_starts = find_run_starts(flat_indices)
        rows, columns = np.divmod(flat_indices[run_starts], max(len(terms), 1))
        shape = (len(self.words.lengths), len(terms))
        return SparseMatrix(
            rows, columns, np.diff(run_starts, append=len(flat_indices)), shape
        )


def select_predictive_terms(
    examples: DataFrame, max_terms: int, min_odds_ratio: float = 3.0
) -> list[str]:
    """Return the terms in ``text`` that best predict a positive ``label``, which lies in [0, 1].

    A term must multiply the label's odds by at least ``min_odds_ratio``, and the labels of the
    texts containing it must sum to more than 1.5 (about two positive texts). Terms are ranked by
    z-score. Counts are pre-aggregated within each task before the shuffle.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            terms = TokenizedTerms.of(batch["text"])
            counts = terms.counts(terms.vocabulary)
            vocab_size = len(terms.vocabulary)
            label_sums = np.bincount(
                counts.columns, batch["label"].to_numpy()[counts.rows], vocab_size
            )
            doc_freqs = np.bincount(counts.columns, minlength=vocab_size)
            columns = [terms.vocabulary, doc_freqs, label_sums.astype(np.float64)]
            yield pa.record_batch(columns, names=["term", "texts", "labelled"])

    (base_rate,) = examples.agg(avg("label")).first()
    if not base_rate or base_rate == 1:
        return []
    doc_freq = col("texts")
    label_sum = col("labelled")
    term_stats = (
        examples.select(make_valid_utf8("text").alias("text"), "label")
        .mapInArrow(count_terms, "term string, texts bigint, labelled double")
        .groupBy("term")
        .agg(
            F.sum(doc_freq).alias("texts"),
            F.round(F.sum(label_sum), 6).alias("labelled"),
        )
    )
    is_predictive = (label_sum > 1.5) & (
        label_sum * (1 - base_rate)
        >= min_odds_ratio * base_rate * (doc_freq - label_sum)
    )
    ranked = term_stats.filter(is_predictive).orderBy(
        ((label_sum - base_rate * doc_freq) / sqrt(doc_freq)).desc(), "term"
    )
    return [row.term for row in ranked.take(max_terms)]


def to_term_array(terms: Sequence[str]) -> pa.Array:
    """Deduplicate and sort terms into an Arrow array for ``TokenizedTerms.counts``."""
    return pa.array(sorted(set(terms)), pa.string())


def _stem_words(words: pa.Array, stem_length: int) -> pa.Array:
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, stem_length), "*", ""
    )
    return pc.if_else(pc.greater(pc.utf8_length(words), stem_length), stems, None)
