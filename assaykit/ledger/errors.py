"""Find frequent error messages and cluster errors by cause."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    inline,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from assaykit.functions.query_text import normalize_error_message
from assaykit.functions.text import or_default
from assaykit.ledger.attempts import (
    ATTEMPT_ORDER_COLUMNS,
    deduplicate_attempts,
    is_failure,
)
from assaykit.operators.graph import connected_components
from assaykit.operators.joins import skew_join
from assaykit.storage.scratch import materialize

EMPTY_MESSAGE_LABEL = "(no message)"

# Maximum number of words assumed for an unquoted name.
MAX_NAME_WORDS = 3
# A word is rare if its context appears in at least this many times as many templates as the word.
RARITY_FACTOR = 5


def find_frequent_errors(history: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the error message first lines that account for at least ``min_share`` of failures.

    A fixed-size frequent-items sketch avoids grouping the long tail of rare lines. Its error is
    below ``0.25 * min_share``, so a cutoff at ``0.75 * min_share`` keeps every frequent line and
    excludes all lines below ``0.5 * min_share``.
    """
    first_line = substring_index("error_message", "\n", 1).alias("line")
    error_lines = deduplicate_attempts(
        history.filter(is_failure() & col("error_message").isNotNull()), first_line
    )
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(40 / min_share)
    sketch = error_lines.agg(
        call_function("approx_top_k", "line", lit(top_k), lit(max_items_tracked)).alias(
            "top"
        ),
        count("*").alias("failures"),
    )
    return (
        sketch.select("failures", inline("top"))
        .filter(col("count") >= col("failures") * (0.75 * min_share))
        .select(col("item").alias("error_line"), col("count").alias("estimated_count"))
    )


def cluster_errors_by_cause(history: DataFrame) -> DataFrame:
    """Cluster failures by cause and count the connections affected by each cause.

    Messages are normalised to templates (the ``wording`` column). Templates that differ only in a
    few words that are rare or capitalised like names form one cluster, labelled with its shortest
    template.
    """
    attempts = deduplicate_attempts(
        history.filter(is_failure()), "connection_name", "logged_at", "error_message"
    )
    template = or_default(
        nullif(normalize_error_message(col("error_message")), lit("")),
        EMPTY_MESSAGE_LABEL,
    )
    template_stats = materialize(
        attempts.groupBy(template.alias("wording"), "connection_name")
        .agg(
            count("*").alias("failures"),
            F.min("logged_at").alias("first_seen_at"),
            F.max(struct(*ATTEMPT_ORDER_COLUMNS, "error_message")).alias("latest"),
        )
        .withColumn("node", xxhash64(lower("wording")))
    )
    components = connected_components(
        _build_near_duplicate_edges(template_stats.select("node", "wording").distinct())
    )
    latest_failure = F.max("latest")
    return (
        skew_join(template_stats, components, "node", "left")
        .groupBy(coalesce("component", "node").alias("cause_id"))
        .agg(
            lower(F.min(struct(F.length("wording"), "wording"))["wording"]).alias(
                "cause"
            ),
            F.sum("failures").alias("failures"),
            count_distinct("connection_name").alias("connections"),
            F.min("first_seen_at").alias("first_seen_at"),
            latest_failure["logged_at"].alias("last_seen_at"),
            latest_failure["error_message"].alias("latest_message"),
        )
    )


def _build_near_duplicate_edges(templates: DataFrame) -> DataFrame:
    """Build edges between templates that have the same words after dropping a candidate name.

    The XOR of the remaining words' hashes is the blocking key (the ``core`` column). Each template
    is linked only to the minimum node ID with the same key, so the edge count is linear in the
    number of variants rather than quadratic.
    """
    words = col("words")

    def xor_hashes(span: Column, initial: Column) -> Column:
        return aggregate(
            span["word"], initial, lambda acc, word_hash: acc.bitwiseXOR(word_hash)
        )

    def build_key_without_span(span: Column) -> Column:
        max_frequency = or_default(array_max(span["uses"]), 0)
        return struct(
            xor_hashes(span, col("whole")).alias("core"), max_frequency.alias("uses")
        )

    def build_keys_for_span_length(length: int) -> Column:
        return transform(
            words,
            lambda _, index: build_key_without_span(F.slice(words, index + 1, length)),
        )

    all_keys = array_distinct(
        concat(*map(build_keys_for_span_length, range(MAX_NAME_WORDS + 1)))
    )
    blocking_keys = materialize(
        _add_word_frequencies(templates)
        .withColumn("whole", xor_hashes(words, lit(0).cast("bigint")))
        .select(col("node").alias("left"), inline(all_keys))
        .filter("core != 0")
    )
    variant_counts = (
        blocking_keys.groupBy("core")
        .agg(count("*").alias("variants"))
        .filter("variants > 1")
    )
    name_variants = skew_join(blocking_keys, variant_counts, "core").filter(
        col("uses") * RARITY_FACTOR <= col("variants")
    )
    min_nodes = name_variants.groupBy("core").agg(F.min("left").alias("right"))
    return skew_join(name_variants, min_nodes, "core").select("left", "right")


def _add_word_frequencies(templates: DataFrame) -> DataFrame:
    """Return each template's ``words`` as an ordered array of hashes and document frequencies.

    A word's document frequency is the number of templates that contain it. It is set to 0 for
    likely names: capitalised words after the first position in a mostly lowercase template.
    """
    tokens = array_distinct(split("wording", " "))
    capitalized_count = regexp_count("wording", lit(r" \p{Lu}"))
    is_name = (
        col("mostly_lower") & (col("pos") > 0) & col("col").rlike(r"^\p{Lu}\p{Ll}")
    )
    words = (
        templates.withColumn("mostly_lower", 2 * capitalized_count < size(tokens))
        .withColumn("spelt", xxhash64("wording"))
        .select("node", "spelt", "mostly_lower", posexplode(tokens))
        .withColumns({"word": xxhash64(lower("col")), "is_name": is_name})
    )
    words_with_counts = skew_join(words, words.groupBy("word").count(), "word")
    frequency = when(col("is_name"), 0).otherwise(col("count"))
    ordered_words = sort_array(
        collect_list(struct("pos", "word", frequency.alias("uses")))
    )
    return words_with_counts.groupBy("node", "spelt").agg(ordered_words.alias("words"))
