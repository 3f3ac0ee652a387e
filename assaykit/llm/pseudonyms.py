"""Replace personal data in texts by pseudonyms of the same format.

A pseudonym depends only on the key and the value. So a card number or a date that appears in many
documents, however it is punctuated, stays one value, different values stay different, and no table
of replacements is needed. Everything is a built-in expression: no Python runs on the executors
and nothing is shuffled.

Keys derived from the secret appear as literals in the query plan. Guard plans and event logs as
you guard the secret.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from assaykit.llm.feistel import FeistelCipher, let
from assaykit.llm.personal_data import KINDS, PiiType, replace_matches

# A value is no part of a word, a hex string or a longer dotted number. A time may follow a date.
_LEFT_BOUNDARY = r"(?<![\p{L}\d_])(?!(?<=\d\.)\d)"
_RIGHT_BOUNDARY = r"(?:(?![\p{L}\d_]|\.\d)|(?=T\d\d:))"
# Every value has one of these, and most texts have none.
_PII_PREFILTER_PATTERN = r"[\d@]"


def pseudonymize_text(
    text: Column, key: str, kinds: Sequence[PiiType] = KINDS, inverse: bool = False
) -> Column:
    """A struct of the whole ``text`` with its pseudonyms, and the ``kinds`` of the replaced values.

    What fails its kind's validation stays as it is, like all other text. A null text stays null,
    with no kinds. With ``inverse``, pseudonyms turn back into their values.
    """
    pattern = f"{_LEFT_BOUNDARY}(?:{'|'.join(kind.pattern for kind in kinds)}){_RIGHT_BOUNDARY}"

    def finding(value: Column) -> Column:
        def as_kind(kind: PiiType) -> Column:
            pseudonym = kind.rewrite(value, FeistelCipher(key, kind.name, inverse))
            found = struct(lit(kind.name).alias("kind"), pseudonym.alias("pseudonym"))
            return when(value.rlike(f"^(?:{kind.pattern})$"), found)

        return struct(value.alias("value"), coalesce(*map(as_kind, kinds)).alias("as"))

    def rewritten(findings: Column) -> Column:
        values = transform(
            findings, lambda it: coalesce(it["as"]["pseudonym"], it["value"])
        )
        valid = F.filter(findings["as"], lambda it: it["pseudonym"].isNotNull())
        return struct(
            replace_matches(text, pattern, values).alias("text"),
            valid["kind"].alias("kinds"),
        )

    findings = transform(regexp_extract_all(text, lit(pattern), 0), finding)
    untouched = struct(text.alias("text"), array().cast("array<string>").alias("kinds"))
    return when(text.rlike(_PII_PREFILTER_PATTERN), let(findings, rewritten)).otherwise(
        untouched
    )


def pseudonymize(
    docs: DataFrame, key: str, kinds: Sequence[PiiType] = KINDS
) -> DataFrame:
    """Every row with pseudonyms in its ``text``, and ``n_chars``, if it has that, counted anew.

    Other columns pass unchanged. Repeated rows stay, and stay equal. Null and empty texts stay as
    they are, a long one is rewritten to its end, and no rows give no rows.
    """
    docs = docs.withColumn("text", pseudonymize_text(col("text"), key, kinds)["text"])
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
