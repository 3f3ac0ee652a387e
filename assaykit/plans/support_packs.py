"""Write a support pack for each connection, listing its failing queries and their errors.

    <output_dir>/support_packs/<xx>/pack_<connection>_<digest>.jsonl

Each pack contains one JSON object per failing query, with the most recent failure first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    format_string,
    greatest,
    lit,
    regexp_replace,
    sha2,
    struct,
    substring,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from assaykit.functions.text import digest, or_default
from assaykit.ledger.attempts import (
    CONNECTOR_MODE,
    JDBC_MODE,
    elapsed_seconds,
    is_success,
)
from assaykit.operators.joins import skew_join
from assaykit.operators.ordered import with_position
from assaykit.responses.pages import is_error
from assaykit.storage.documents import write_documents
from assaykit.storage.scratch import materialize_as_table

REST_PATH = "rest"
ACCESS_PATHS = (JDBC_MODE, CONNECTOR_MODE, REST_PATH)

PACK_SCHEMA = """connection_name string, access_path string, probe_id bigint, query_text string,
    failed_at timestamp_ntz, query_index int, status_code int, elapsed_seconds double,
    error_detail string, failures bigint, suspect string"""

_QUERY_KEY = ["connection_name", "access_path", "query"]
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def write_support_packs(
    history: DataFrame, responses: DataFrame, output_dir: str
) -> str:
    """Write a pack for each connection with open failures, overwriting any existing packs."""
    failures = materialize_as_table(
        find_open_failures(history, responses), "open_failures"
    )
    order_by = [desc("failed_at"), "access_path", "probe_id"]
    json_line = to_json(struct(*StructType.fromDDL(PACK_SCHEMA).names), _JSON_OPTIONS)
    lines = with_position(failures, ["connection_name"], order_by).select(
        _pack_name().alias("document"), "position", json_line.alias("line")
    )
    return write_documents(lines, ["position"], output_dir, "support_packs")


def read_support_packs(spark: SparkSession, directory: str) -> DataFrame:
    """Read all support packs under a directory into one DataFrame."""
    reader = spark.read.schema(PACK_SCHEMA).options(**_JSON_OPTIONS)
    return reader.json(
        directory, mode="FAILFAST", pathGlobFilter="*.jsonl", recursiveFileLookup=True
    )


def find_open_failures(history: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the queries whose latest probe on an access path failed, with that probe's details.

    ``failures`` counts the probes since the query last succeeded on that path. ``suspect`` is the
    likely cause: ``query`` if another query has since succeeded on the same path, otherwise
    ``path`` if any query has since succeeded on another path, otherwise ``connection``.
    """
    probes = _build_probes(history, responses)
    probe_order = col("moment")
    last_success = col("last_pass")
    successes = (
        probes.filter("passed")
        .groupBy(*_QUERY_KEY)
        .agg(F.max(probe_order).alias("last_pass"))
    )
    successes = materialize_as_table(successes, "last_passes")

    detail_columns = (
        "query_text",
        "query_index",
        "status_code",
        "elapsed_seconds",
        "error_detail",
    )
    open_failures = (
        skew_join(probes.filter("NOT passed").distinct(), successes, _QUERY_KEY, "left")
        .filter(or_default(probe_order > last_success, True))
        .groupBy(*_QUERY_KEY)
        .agg(
            F.max(struct(probe_order, *detail_columns)).alias("latest"),
            count("*").alias("failures"),
        )
        .select("*", "latest.*", "latest.moment.probe_id")
        .withColumn("failed_at", probe_order["at"])
    )

    access_path = col("access_path")
    last_success_by_path = [
        F.max(when(access_path == path, last_success["at"])).alias(path)
        for path in ACCESS_PATHS
    ]
    same_path_success_at = coalesce(
        *[when(access_path == path, col(path)) for path in ACCESS_PATHS]
    )
    suspect = (
        when(same_path_success_at > col("failed_at"), "query")
        .when(greatest(*ACCESS_PATHS) > col("failed_at"), "path")
        .otherwise("connection")
    )
    connection_successes = successes.groupBy("connection_name").agg(
        *last_success_by_path
    )
    joined = skew_join(open_failures, connection_successes, "connection_name", "left")
    return joined.withColumn("suspect", suspect).select(
        *StructType.fromDDL(PACK_SCHEMA).names
    )


def _build_probes(history: DataFrame, responses: DataFrame) -> DataFrame:
    """Union attempts and REST requests in one schema. ``query`` is a null-safe query text hash."""

    def build_sort_key(time_column: str, id_column: str) -> Column:
        return struct(
            col(time_column).alias("at"), col(id_column).alias("probe_id")
        ).alias("moment")

    attempts = history.filter(col("run_mode").isin(JDBC_MODE, CONNECTOR_MODE)).select(
        "connection_name",
        col("run_mode").alias("access_path"),
        build_sort_key("logged_at", "attempt_id"),
        is_success().alias("passed"),
        "query_text",
        "query_index",
        elapsed_seconds().alias("elapsed_seconds"),
        col("error_message").alias("error_detail"),
    )
    requests = responses.select(
        "connection_name",
        lit(REST_PATH).alias("access_path"),
        build_sort_key("received_at", "request_id"),
        (~is_error(col("status_code"))).alias("passed"),
        col("q").alias("query_text"),
        "status_code",
        col("body").alias("error_detail"),
    )
    probes = attempts.unionByName(requests, allowMissingColumns=True)
    return probes.withColumn("query", or_default(digest(col("query_text")), b""))


def _pack_name() -> Column:
    """Build a filesystem-safe file name. The hash prevents collisions between similar names."""
    name_hash = sha2("connection_name", 256)
    slug = substring(regexp_replace("connection_name", "[^A-Za-z0-9]+", "-"), 1, 60)
    return format_string("%.2s/pack_%s_%.32s.jsonl", name_hash, slug, name_hash)
