"""Incremental table merges. Loads are idempotent, so they can be safely rerun or restarted."""

from __future__ import annotations

from datetime import datetime
from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, struct, to_json, when, xxhash64

from assaykit.assessment.conform import enrich_controls
from assaykit.assessment.quality import CONTROL_KEY
from assaykit.assessment.snapshot import only_assessments
from assaykit.assessment.stamp import snapshot_id, snapshot_stamp
from assaykit.operators.joins import salted_join
from assaykit.responses.pages import (
    RECORD_TYPE,
    extract_page_items,
    parse_record_fields,
)
from assaykit.storage.merged_table import MergedTable, UpsertRule
from assaykit.storage.scratch import materialize, materialize_as_table

# Loads mostly touch recent assessments, whose ids fall in a narrow range.
BUCKET_BY_ASSESSMENT_RANGE = "assessment_id div 100"
# Estate-wide assessments include a resource in each control id; bucket by it to spread their rows.
BUCKET_BY_RANGE_AND_RESOURCE = (
    f"{BUCKET_BY_ASSESSMENT_RANGE}, split_part(control_id, '/', 2)"
)

LATEST_SCORE_RULE = UpsertRule(
    keys=CONTROL_KEY,
    precedence=(
        "scored_at",
        "score_percentage",
        "threshold_percentage",
        "threshold_met",
        "implemented",
    ),
    bucket_by=BUCKET_BY_RANGE_AND_RESOURCE,
)
LATEST_FETCH_RULE = UpsertRule(
    keys=("connection_name", "record_type", "record_id"),
    precedence=("received_at", "request_id", "position"),
    bucket_by="connection_name, record_type, record_id div 1000000",
)


def merge_current_controls(
    table: MergedTable, load_id: str, controls: DataFrame
) -> None:
    """Upsert the most recently scored row of each control. Rows without an id are quarantined."""
    if table.has_load(load_id):
        return
    has_id = col("control_id").isNotNull()
    # Collect the valid rows' buckets in the same scan that writes the rejected rows.
    observation = Observation()
    bucket = when(has_id, table.bucket(LATEST_SCORE_RULE.bucket_by))
    observed = controls.observe(observation, collect_set(bucket).alias("buckets"))
    _write_rejected_rows(table, load_id, observed.filter(~has_id))
    valid_rows = controls.filter(has_id).drop("pillar", "principle", "best_practice")
    table.upsert(
        load_id,
        valid_rows,
        LATEST_SCORE_RULE,
        buckets=_get_observed_metric(observation, "buckets"),
    )


def merge_rest_records(table: MergedTable, load_id: str, responses: DataFrame) -> None:
    """Upsert the latest fetched version of each record. Items without an id are quarantined."""
    if table.has_load(load_id):
        return
    has_id = col("record_id").isNotNull()
    items = materialize(
        extract_page_items(responses, "connection_name", "record_type", "received_at")
        .withColumns(parse_record_fields(col("item").try_cast(RECORD_TYPE)))
        .withColumn("item", when(~has_id, to_json("item")))
    )
    _write_rejected_rows(
        table, load_id, items.filter(~has_id).select("request_id", "position", "item")
    )
    value_columns = ("company_name", "amount", "request_id", "received_at", "position")
    table.upsert(
        load_id,
        items.filter(has_id).select(*LATEST_FETCH_RULE.keys, *value_columns),
        LATEST_FETCH_RULE,
    )


def refresh_controls_snapshot(
    table: MergedTable, controls: DataFrame, arrivals: DataFrame, taken_at: datetime
) -> None:
    """Rebuild the snapshot of each assessment in ``arrivals`` from its full set of ``controls``.

    Other assessments keep their rows and snapshot metadata, as do those whose checksum is
    unchanged. If the table does not exist yet, all assessments are loaded. Each snapshot id is
    applied only once.
    """
    enriched = enrich_controls(controls)
    load_id = snapshot_id(taken_at)
    snapshot = snapshot_stamp(enriched, taken_at)
    if not table.exists():
        table.merge(
            load_id,
            controls,
            BUCKET_BY_ASSESSMENT_RANGE,
            snapshot.schema,
            lambda _: snapshot,
        )
        return

    # Materialize the ids so their size is known; if small, the joins avoid shuffling the controls.
    incoming_ids = materialize_as_table(
        arrivals.select("assessment_id").distinct(), "arrived_assessments"
    )
    checksum = F.sum(xxhash64(to_json(struct(*enriched.columns))).cast("decimal(38)"))
    new_checksums, old_checksums = (
        only_assessments(df, incoming_ids)
        .groupBy("assessment_id")
        .agg(checksum.alias("checksum"))
        for df in (enriched, table.read(incoming_ids))
    )
    changed_ids = materialize_as_table(
        new_checksums.subtract(old_checksums).select("assessment_id"),
        "changed_assessments",
    )

    def replace_changed_assessments(existing: DataFrame) -> DataFrame:
        unchanged = salted_join(existing, changed_ids, "assessment_id", "left_anti")
        return unchanged.unionByName(only_assessments(snapshot, changed_ids))

    table.merge(
        load_id,
        changed_ids,
        BUCKET_BY_ASSESSMENT_RANGE,
        snapshot.schema,
        replace_changed_assessments,
    )


def read_rejected_rows(table: MergedTable) -> DataFrame:
    """Read the rows that could not be merged into ``table``, with their ``load_id``."""
    return table.spark.read.parquet(f"{table.path}/set_aside")


def _write_rejected_rows(table: MergedTable, load_id: str, df: DataFrame) -> None:
    """Write rejected rows to the load's own partition, which a retry of that load overwrites."""
    df.write.mode("overwrite").parquet(
        f"{table.path}/set_aside/load_id={quote(load_id, '')}"
    )


def _get_observed_metric(observation: Observation, name: str) -> list[int] | None:
    """Return the metric, or ``None`` if Spark skipped the scan, as it does for non-nullable ids."""
    try:
        return observation.get.get(name)
    except Py4JJavaError:
        return None
