"""Column expressions for normalizing and parsing SQL text and error messages."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_join,
    array_remove,
    coalesce,
    concat,
    left,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    trim,
    when,
)

# Possessive quantifiers keep stack usage constant for inputs of any length.
# A literal containing escaped (doubled) quotes matches as a sequence of simple literals.
_STRING_LITERAL = r"(?:'[^']*+')++"
_NUMERIC_LITERAL = r"(?<![a-z_0-9])[0-9]++(?![a-z_])"
_PLACEHOLDER_LIST = r"\?(?:, \?)++"

_NAME_PART = r'(?:[\p{L}_][\p{L}\d_$#]*+|"[^"]*+"|`[^`]*+`|\[[^\]]*+\])'
# Comments and literals match outside the capture group, so their contents are not tokenized.
# A function name and its opening parenthesis form a single token.
_TOKEN = (
    r"(?s)--[^\n]*+|/\*.*?\*/|'[^']*+'|\bis\s++(?:not\s++)?distinct\s++from\b|\b(?:lateral|only)\b"
    rf"|((?:select|from|join)\b|{_NAME_PART}(?:\.{_NAME_PART})*+\(?|[(),;])"
)
_FROM_CLAUSE_TERMINATORS = (
    "select",
    "where",
    "group",
    "having",
    "order",
    "window",
    "limit",
    "values",
    ";",
)
_CTE_NAME = (
    r"(?:\bwith(?: recursive)?|,) ([^ (]++)(?: ?\([^()]*+\))? as ?(?:materialized )?\("
)

# Common error message patterns for each failure category. The first match takes precedence.
FAILURE_PATTERNS = {
    "outage": "no answer|time[d ]*out|gave up|gateway|unavailable|too many|socket|log-?in"
    "|password|(?:link|connection) (?:closed|reset|refused|lost)",
    "denied": "may not|denied|not (?:allowed|authori[sz]ed|permitted)|privilege|permission",
    "missing": "(?:table|view|relation|object).{0,200}?(?:not found|(?:does not|doesn't) exist)"
    "|(?:no such|unknown|invalid) (?:table|view|relation|object)",
    "faulty_query": "syntax|pars(?:e|ing)|statement|column|ambiguous|by zero",
}

_ERROR_CLASS = r"\A([A-Za-z0-9]++): "
_EXCEPTION_CLASS_NAME = r"(?<![\w.$])[\w.$]++(?<=Exception|Error):"
_STACK_TRACE_LINE = r"(?m)^[ \t]++(?:at |File \"|\.\.\. \d++ more).*+$"
_TICKET = r"(?i)\bticket\W*+(?=\S*?\d)\S++"
_QUOTED_NAME = r"(?<!\w)'[^'\n]*+'|\"[^\"\n]*+\"|`[^`\n]*+`"
_IDENTIFIER = r"(?U)(?<!\S)(?=\S*?(?:[\d_]|\w[./@]\w))\S++"
_NON_LETTERS = r"\P{L}++"
_NOISE_PATTERNS = (
    _STACK_TRACE_LINE,
    _EXCEPTION_CLASS_NAME,
    _TICKET,
    _QUOTED_NAME,
    _IDENTIFIER,
    _NON_LETTERS,
)


def query_shape(sql: Column) -> Column:
    """Lowercase a query, collapse whitespace, and replace literals and literal lists with ``?``."""
    normalized = regexp_replace(sql, _STRING_LITERAL, "?")
    normalized = translate(normalized, string.ascii_uppercase, string.ascii_lowercase)
    normalized = regexp_replace(normalized, _NUMERIC_LITERAL, "?")
    normalized = trim(regexp_replace(normalized, r"\s++", " "))
    return regexp_replace(normalized, _PLACEHOLDER_LIST, "?")


def extract_source_tables(sql: Column) -> Column:
    """Return the distinct tables in a query's ``from`` clauses, unquoted, lowercased and sorted.

    A single pass over the tokens maintains a stack with one parser mode per open parenthesis:
    ``e`` (expression), ``s`` (select), ``t`` (table expected) or ``f`` (rest of a from clause).
    """

    def consume_token(state: Column, token: Column) -> Column:
        mode = left(state["modes"], lit(1))
        outer_modes = substr(state["modes"], lit(2))
        opens_paren = token.endswith("(")
        is_terminator = token.isin(*_FROM_CLAUSE_TERMINATORS)
        expects_table = concat(mode, token).isin("sfrom", "fjoin", "f,")
        next_modes = (
            when(opens_paren & (mode == "t"), when(token == "(", "tf").otherwise("ef"))
            .when(opens_paren, concat(lit("e"), mode))
            .when(token == ")", "")
            .when(is_terminator, "s")
            .when(expects_table, "t")
            .otherwise(translate(mode, "t", "f"))
        )
        is_table = (mode == "t") & (next_modes == "f") & (token != ",")
        names = when(is_table, array_append(state["names"], token)).otherwise(
            state["names"]
        )
        return struct(
            concat(next_modes, outer_modes).alias("modes"), names.alias("names")
        )

    def parse_tables(tokens: Column) -> Column:
        initial_state = struct(lit("e"), array()).cast(
            "struct<modes: string, names: array<string>>"
        )
        table_names = aggregate(tokens, initial_state, consume_token)["names"]
        cte_names = regexp_extract_all(array_join(tokens, " "), lit(_CTE_NAME))
        return sort_array(
            array_except(
                *[transform(names, unquote) for names in (table_names, cte_names)]
            )
        )

    def unquote(name: Column) -> Column:
        return translate(name, '"`[]', "")

    lowercase_sql = translate(sql, string.ascii_uppercase, string.ascii_lowercase)
    tokens = array_remove(regexp_extract_all(lowercase_sql, lit(_TOKEN)), "")
    return transform(array(tokens), parse_tables)[0]


def classify_failure(message: Column) -> Column:
    """Classify an error's first line using ``FAILURE_PATTERNS``; null if no pattern matches."""
    first_line = substring_index(message, "\n", 1)
    matches = [
        when(first_line.rlike(f"(?i){pattern}"), category)
        for category, pattern in FAILURE_PATTERNS.items()
    ]
    return coalesce(*matches)


def extract_error_class(message: Column) -> Column:
    """Extract ``Class`` from a message like ``Class: text``; null if there is no such prefix."""
    return nullif(regexp_extract(message, _ERROR_CLASS, 1), lit(""))


def strip_error_class(message: Column) -> Column:
    """Remove the leading error class from a message."""
    return regexp_replace(message, _ERROR_CLASS, "")


def normalize_error_message(message: Column) -> Column:
    """Normalize an error message to plain words.

    Removes exception classes, stack frames, ticket IDs, quoted names, hosts and numbers.
    """
    normalized = strip_error_class(message)
    for pattern in _NOISE_PATTERNS:
        normalized = regexp_replace(normalized, pattern, " ")
    return trim(normalized)
