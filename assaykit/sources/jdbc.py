"""Extract the result of a SQL query from a database over parallel JDBC connections."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial
from itertools import pairwise

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from assaykit.session import run_concurrently
from assaykit.sources.catalog import quoted
from assaykit.sources.connector import option_text
from assaykit.sources.preview import unique_names
from assaykit.storage.scratch import materialize

DEFAULT_PROPERTIES = {
    # Database timestamps have no time zone; reading them as instants would shift them.
    "preferTimestampNTZ": True,
    "fetchsize": 10_000,
}

# Errors Spark raises for a query that may be valid on its own but has duplicate column names.
_INVALID_TABLE_ERRORS = ("COLUMN_ALREADY_EXISTS", "JDBC_EXTERNAL_ENGINE_SYNTAX_ERROR")

# Row limit syntax for the different SQL dialects.
_ROW_LIMIT_TEMPLATES = (
    "SELECT * FROM {table} FETCH FIRST {rows} ROWS ONLY",
    "SELECT * FROM {table} LIMIT {rows}",
    "SELECT TOP {rows} * FROM {table}",
)


@dataclass(frozen=True)
class JdbcPartitioning:
    """Split a read into ``slices`` range partitions on a numeric, date or timestamp column.

    ``bounds`` is the expected minimum and maximum, and is queried from the database if omitted.
    It only determines partition boundaries: out-of-range rows and nulls are still read.

    To handle skew in ``column``, set ``spread_by`` to another column, such as the result's key.
    Partitions are then counted first, and oversized ones are split further on that column. Nulls
    get their own partition in this mode. Counting, like reading, takes one query per partition,
    so an index on ``column`` keeps it fast.
    """

    column: str
    slices: int
    bounds: tuple[object, object] | None = None
    spread_by: str | None = None


def jdbc_query_scan(
    spark: SparkSession,
    url: str,
    query: str,
    properties: Mapping[str, object] | None = None,
    slicing: JdbcPartitioning | None = None,
) -> DataFrame:
    """Run ``query`` on the database and return its rows with the database-reported types.

    All-uppercase column names are lowercased. Spark opens one connection per task and closes it
    when the task ends, whether it succeeds or fails.
    """
    database = _Database.at(spark, url, properties or {})
    table = database.as_table(query)
    return _normalize_column_case(
        database.read(
            table, slicing and _build_partition_predicates(database, table, slicing)
        )
    )


def jdbc_first_rows(
    spark: SparkSession,
    url: str,
    query: str,
    n: int,
    properties: Mapping[str, object] | None = None,
) -> DataFrame:
    """Return up to ``n`` rows of a query, with values as the database formats them as strings.

    ``n`` must be positive. The limit is pushed down using the first syntax the database accepts.
    A query that cannot be used as a subquery is sent unchanged and fetched ``n`` rows at a time.
    Column pruning and filter pushdown do not work for it, so its rows are materialized before use.
    """
    fetch_size = min(n, DEFAULT_PROPERTIES["fetchsize"])
    database = _Database.at(spark, url, {"fetchsize": fetch_size, **(properties or {})})
    with database.connect() as connection:
        column_names = _get_result_column_names(connection, query)
        table = _build_subquery(query, column_names)
        limit_queries = (
            f"({template.format(table=table, rows=n)}) first_rows"
            for template in _ROW_LIMIT_TEMPLATES
        )
        source = next(
            (
                candidate
                for candidate in [*limit_queries, table]
                if _is_readable(connection, candidate)
            ),
            None,
        )

    string_schema = ", ".join(
        f"{quoted(name)} string" for name in unique_names(column_names)
    )
    options = {**database.properties, "customSchema": string_schema}
    if source:
        return _normalize_column_case(
            spark.read.jdbc(url, source, properties=options)
        ).limit(n)
    # The trailing "--" comments out the SQL that Spark appends to the query.
    df = spark.read.jdbc(
        url, "unused", properties={**options, "prepareQuery": f"{query}\n--"}
    )
    return _normalize_column_case(materialize(df.limit(n)))


@dataclass(frozen=True)
class _Database:
    spark: SparkSession
    url: str
    properties: dict[str, str]

    @classmethod
    def at(
        cls, spark: SparkSession, url: str, properties: Mapping[str, object]
    ) -> _Database:
        settings = {**DEFAULT_PROPERTIES, **properties}
        return cls(
            spark, url, {name: option_text(value) for name, value in settings.items()}
        )

    def read(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        """Read a table with one partition per predicate.

        ``timestamp_ntz`` columns are fetched as strings and cast back, because Spark would
        otherwise shift them by the JVM time zone.
        """
        read_jdbc = partial(
            self.spark.read.jdbc, self.url, table, predicates=predicates
        )
        df = read_jdbc(properties=self.properties)
        ntz_columns = [
            name for name, data_type in df.dtypes if data_type == "timestamp_ntz"
        ]
        if not ntz_columns:
            return df
        column_types = dict(df.dtypes) | dict.fromkeys(ntz_columns, "string")
        schema = ", ".join(
            f"{quoted(name)} {data_type}" for name, data_type in column_types.items()
        )
        df = read_jdbc(properties={**self.properties, "customSchema": schema})
        return df.withColumns(
            {name: col(quoted(name)).cast("timestamp_ntz") for name in ntz_columns}
        )

    def ask(self, query: str) -> Row:
        """Run an aggregate query and return its single row."""
        return self.read(f"({query}) answer").collect()[0]

    def as_table(self, query: str) -> str:
        """Wrap the query as a subquery, raising the database's error if it is invalid."""
        try:
            df = self.spark.read.jdbc(
                self.url, _build_subquery(query, []), properties=self.properties
            )
            return _build_subquery(query, df.columns)
        except Exception as error:
            if not any(
                error_class in str(error) for error_class in _INVALID_TABLE_ERRORS
            ):
                raise
        with self.connect() as connection:
            return _build_subquery(query, _get_result_column_names(connection, query))

    @contextmanager
    def connect(self) -> Iterator[JavaObject]:
        """Open a JDBC connection on the Spark driver, used to prepare but never run statements."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self.properties)
        if "driver" in self.properties:
            class_loader = java.lang.Thread.currentThread().getContextClassLoader()
            jdbc_driver = class_loader.loadClass(
                self.properties["driver"]
            ).newInstance()
        else:
            jdbc_driver = java.sql.DriverManager.getDriver(self.url)
        connection = jdbc_driver.connect(self.url, properties)
        try:
            yield connection
        finally:
            connection.close()


def _get_result_column_names(connection: JavaObject, query: str) -> list[str]:
    """Return a query's column names without running it. Raise if it has no result set."""
    metadata = connection.prepareStatement(query).getMetaData()
    column_count = metadata.getColumnCount() if metadata else 0
    if not column_count:
        raise ValueError("the statement is not a query")
    return [metadata.getColumnLabel(index) for index in range(1, column_count + 1)]


def _is_readable(connection: JavaObject, table: str) -> bool:
    with suppress(Py4JJavaError):
        return bool(_get_result_column_names(connection, f"SELECT * FROM {table}"))
    return False


def _build_subquery(query: str, column_names: list[str]) -> str:
    """Wrap a query as a subquery, aliasing its columns if needed to make their names unique.

    Unlike a top-level result, a subquery cannot have duplicate column names. The newline
    terminates any trailing SQL comment.
    """
    table = f"({query}\n) remote_rows"
    aliases = unique_names(column_names)
    return table if aliases == column_names else f"{table} ({', '.join(aliases)})"


def _normalize_column_case(df: DataFrame) -> DataFrame:
    return df.toDF(*[name.lower() if name.isupper() else name for name in df.columns])


def _build_partition_predicates(
    database: _Database, table: str, slicing: JdbcPartitioning
) -> list[str]:
    """Build partition predicates such that every row of the table matches exactly one."""
    spark = database.spark
    column = slicing.column
    spread_column = slicing.spread_by

    def get_bounds() -> tuple[object, object]:
        bounds_query = f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}"
        return slicing.bounds or database.ask(bounds_query)

    def get_stats(predicate: str) -> tuple[str, int, object, object]:
        stats_query = f"SELECT COUNT(*) AS n, MIN({spread_column}) AS lo, MAX({spread_column}) AS hi FROM {table}"
        row_count, lower, upper = database.ask(f"{stats_query} WHERE {predicate}")
        return predicate, int(row_count), lower, upper

    if spread_column is None:
        return _build_range_predicates(column, *get_bounds(), slicing.slices)

    # Some indexes exclude nulls, so counting them may need a full table scan. Start it first.
    null_stats, bounds = run_concurrently(
        spark, [partial(get_stats, f"{column} IS NULL"), get_bounds]
    )
    stats_tasks = [
        partial(get_stats, predicate)
        for predicate in _build_range_predicates(
            column, *bounds, slicing.slices, nulls=False
        )
    ]
    partition_stats = [
        null_stats,
        *run_concurrently(
            spark, stats_tasks, at_once=spark.sparkContext.defaultParallelism
        ),
    ]
    target_rows = (
        sum(row_count for _, row_count, _, _ in partition_stats) / slicing.slices or 1
    )
    return [
        f"{predicate} AND {sub_predicate}"
        for predicate, row_count, lower, upper in partition_stats
        for sub_predicate in _build_range_predicates(
            spread_column, lower, upper, round(row_count / target_rows)
        )
    ]


def _build_range_predicates(
    column: str, lower: object, upper: object, num_ranges: int, nulls: bool = True
) -> list[str]:
    """Build predicates for up to ``num_ranges`` equal-width ranges.

    The first and last ranges are unbounded. If ``nulls`` is true, the first also matches nulls.
    """
    if num_ranges < 2 or lower is None or not _is_valid_range(lower, upper):
        return ["1 = 1" if nulls else f"{column} IS NOT NULL"]
    boundaries = sorted(
        {lower + (upper - lower) * step // num_ranges for step in range(1, num_ranges)}
    )
    literals = [_to_sql_literal(boundary) for boundary in boundaries]
    first_predicate = f"{column} < {literals[0]}"
    return [
        f"({first_predicate} OR {column} IS NULL)" if nulls else first_predicate,
        *[
            f"{column} >= {start} AND {column} < {end}"
            for start, end in pairwise(literals)
        ],
        f"{column} >= {literals[-1]}",
    ]


def _is_valid_range(lower: object, upper: object) -> bool:
    return lower < upper and (isinstance(lower, date) or math.isfinite(upper - lower))


def _to_sql_literal(value: object) -> str:
    """Format a boundary as a SQL literal. Dates and timestamps use portable JDBC escape syntax."""
    if isinstance(value, datetime):
        return f"{{ts '{value}'}}"
    return f"{{d '{value}'}}" if isinstance(value, date) else str(value)
