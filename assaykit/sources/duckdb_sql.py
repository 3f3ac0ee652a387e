"""DuckDB SQL equivalents of the table previews, over views named after the input tables."""

from __future__ import annotations


def _build_preview_sql(table: str, *columns: str) -> str:
    pairs = ", ".join(
        f"'{name}=' || coalesce({name}::VARCHAR, 'null')" for name in columns
    )
    return f"""
    SELECT '{table}' AS source_table, row_number() OVER (ORDER BY {columns[0]}) AS position,
           concat_ws(' | ', {pairs}) AS row_text, count(*) OVER () AS total_rows
    FROM {table} QUALIFY position <= 20"""


PREVIEW_TEXT = f"""
{_build_preview_sql("supplier", "s_suppkey", "s_name", "s_nationkey")}
UNION ALL {_build_preview_sql("customer", "c_custkey", "c_name", "c_nationkey", "c_mktsegment")}
UNION ALL {_build_preview_sql("orders", "o_orderkey", "o_custkey", "o_orderstatus", "o_orderpriority")}"""
