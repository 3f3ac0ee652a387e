"""Publishing jobs that read a data directory and write to a scratch schema or directory.

Each function returns its output, read back from storage.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from assaykit.assessment.inputs import read_actions, read_pillars
from assaykit.functions.text import strip_to_null
from assaykit.plans.support_packs import read_support_packs, write_support_packs
from assaykit.sources.tables import read_table
from assaykit.storage.scratch import scratch_path


def connection_support_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each connection's currently failing queries to a support pack and read them back."""
    input_tables = (
        read_table(spark, data_dir, name)
        for name in ("query_history", "rest_responses")
    )
    return read_support_packs(
        spark, write_support_packs(*input_tables, scratch_path(spark, "support"))
    )
