"""Helpers for building test DataFrames and comparing results with expected rows or DuckDB."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from assaykit.sources.tables import SCHEMAS, create_small_df

BUSINESS_SCHEMAS = {
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "customer": """c_custkey bigint, c_name string, c_nationkey int, c_acctbal double,
        c_mktsegment string""",
    "orders": """o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string""",
}
ALL_SCHEMAS = SCHEMAS | BUSINESS_SCHEMAS


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    columns = StructType.fromDDL(schema).names
    return create_small_df(
        spark, [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def evaluate_expression(
    spark: SparkSession, expression: Column, data_type: str, values: Iterable
) -> list:
    """Evaluate an expression over column ``x`` for each value, preserving input order."""
    df = create_df(spark, f"place int, x {data_type}", enumerate(values))
    return [result for _, result in sorted(df.select("place", expression).collect())]


def table(spark: SparkSession, name: str, rows: Sequence[Mapping]) -> DataFrame:
    """Create a DataFrame with the named input table's schema. Omitted fields are null."""
    return create_small_df(spark, rows, ALL_SCHEMAS[name])


def add_parquet_file(data_dir: Path, name: str, rows: Sequence[Mapping]) -> None:
    """Atomically add one Parquet file to an input table in ``data_dir``."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(ALL_SCHEMAS[name]))
    part_index = len(list(table_dir.iterdir()))
    pq.write_table(pa.Table.from_pylist(rows, schema), table_dir / ".arriving")
    (table_dir / ".arriving").rename(table_dir / f"part-{part_index}.parquet")


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    selected_df = df.select(*columns) if columns else df
    return sort_rows(map(tuple, selected_df.collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first and NaN last."""
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, tolerating float error caused by summation order."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Return the result of ``run_sql`` as a list of tuples."""
    return _arrow_to_tuples(run_sql(sql, data_dir))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, column types and rows match the DuckDB result."""
    expected = run_sql(sql, data_dir)
    assert (
        df.schema.simpleString()
        == from_arrow_schema(expected.schema, True).simpleString()
    )
    assert_same_rows(_arrow_to_tuples(df.toArrow()), _arrow_to_tuples(expected))


def submit_sql_comparisons(
    spark: SparkSession, sql_by_query: Mapping[Callable, str], data_dir: str
) -> dict[Callable, Future]:
    """Run ``assert_matches_sql`` for the queries concurrently, as each leaves most cores idle."""

    def compare(query: Callable) -> None:
        assert_matches_sql(query(spark, data_dir), sql_by_query[query], data_dir)

    with ThreadPoolExecutor(4) as pool:
        return {query: pool.submit(compare, query) for query in sql_by_query}


def _arrow_to_tuples(arrow_table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in arrow_table.columns]))


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    return (2,) if value != value else (1, value)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-9)
    return got == wanted
