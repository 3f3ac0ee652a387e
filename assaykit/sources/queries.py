"""Previews of the business tables in a data directory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from assaykit.sources.tables import read_table

BUSINESS_COLUMNS = {
    "supplier": ("s_suppkey", "s_name", "s_nationkey"),
    "customer": ("c_custkey", "c_name", "c_nationkey", "c_mktsegment"),
    "orders": ("o_orderkey", "o_custkey", "o_orderstatus", "o_orderpriority"),
}
