"""Schemas and readers for the input tables.

A data directory stores each table as ``<name>.parquet``, either a file or a directory of files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assaykit.storage.files import list_names, total_bytes

# Maximum files per table in each micro-batch, which limits batch size when there is a backlog.
FILES_PER_BATCH_SETTING = "spark.assaykit.filesPerBatch"
DEFAULT_FILES_PER_BATCH = 10_000

# The typical size of a Parquet row group, which a scan cannot split.
ROW_GROUP_BYTES = 128 << 20


def _control_schema(text_column: str) -> str:
    return f"""assessment_id bigint, control_id string, principle string, {text_column} string,
        score_percentage double, threshold_percentage double, threshold_met string,
        implemented string, scored_at timestamp_ntz"""


SCHEMAS = {
    "assessments": """assessment_id bigint, workspace_id bigint, requested_at timestamp_ntz,
        customer_name string, assessment_label string, source_catalog string,
        source_schema string, workspace_host string, notebook_user string,
        top_n_recommendations string, write_snapshot_tables string""",
    "run_log": """assessment_id bigint, run_id bigint, triggered_at timestamp_ntz,
        finished_at timestamp_ntz, status string, tables_succeeded int, tables_failed int""",
    "pillar_summary": """assessment_id bigint, pillar string, total_controls int,
        implemented_controls int, completion_percent double""",
    "pillar_totals": """assessment_id bigint, pillar_code string, total_controls int,
        implemented_controls int, completion_percent double""",
    "controls_g": _control_schema("description"),
    "controls_c": _control_schema("best_practice"),
    "controls_p": _control_schema("best_practice"),
    "controls_r": _control_schema("best_practice"),
    "recommendations": """assessment_id bigint, control_id string, pillar_name string,
        principle string, best_practice string, score_percentage double,
        control_threshold_pct double, recommendation_if_not_met string""",
    "query_batches": """batch_id bigint, run_mode string, queries_json string,
        sample_rows string, query_timeout_seconds string, connector_options_json string""",
    "query_history": """attempt_id bigint, batch_run_id bigint, connection_name string,
        run_mode string, query_index int, query_text string, status string,
        error_message string, elapsed_ms bigint, elapsed_seconds double, row_count bigint,
        started_at_utc string, finished_at_utc string, logged_at timestamp_ntz""",
    "rest_responses": """request_id bigint, extract_id bigint, connection_name string,
        record_type string, q string, page_offset bigint, status_code int, body string,
        received_at timestamp_ntz""",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in a data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def list_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """List the table names in a data directory."""
    entries = list_names(spark, str(data_dir))
    return [
        name.removesuffix(".parquet") for name in entries if name.endswith(".parquet")
    ]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, using its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_with_min_parallelism(
    spark: SparkSession,
    data_dir: str,
    name: str,
    partition_key: str,
    split_bytes: int = ROW_GROUP_BYTES,
) -> DataFrame:
    """Read a table, repartitioning by ``partition_key`` if it is too small for one split per core.

    Use this when rows cost much more to process than to shuffle. Larger tables are not
    repartitioned.
    """
    df = read_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    if total_bytes(spark, table_path(data_dir, name)) >= num_cores * split_bytes:
        return df
    return df.repartition(num_cores, partition_key)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's directory as a file stream, using its declared schema."""
    files_per_batch = spark.conf.get(
        FILES_PER_BATCH_SETTING, str(DEFAULT_FILES_PER_BATCH)
    )
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(table_path(data_dir, name))


def create_small_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows on the driver. Missing fields are null.

    The rows are converted through Arrow, so reading them does not start Python workers.
    """
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(spark_schema)), spark_schema
    )
