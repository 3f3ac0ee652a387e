"""DuckDB SQL equivalents of the publishing jobs' outputs, over views named after the input tables."""

from assaykit.assessment.duckdb_sql import (
    CONTROLS,
    PLAN,
    RANKED_PILLARS,
    SNAPSHOT_COLUMNS,
)
from assaykit.functions.duckdb_sql import ascending, strip_whitespace

SNAPSHOT_INVENTORY = f"""WITH {CONTROLS}, {PLAN},
counted AS (
    SELECT assessment_id, (coalesce(lower(write_snapshot_tables), 'true') = 'true')::BIGINT AS kept,
           (SELECT count(*) FROM pillar_summary WHERE assessment_id = a.assessment_id) AS pillars,
           (SELECT count(*) FROM controls WHERE assessment_id = a.assessment_id) AS scored,
           (SELECT count(*) FROM plan WHERE assessment_id = a.assessment_id) AS actions,
           (SELECT count(*) FROM plan WHERE assessment_id = a.assessment_id AND urgency = 1)
               AS critical_actions
    FROM assessments a)
SELECT assessment_id, '20240201T000000Z' AS snapshot_id, kept * pillars AS pillar_rows,
       kept * scored AS control_rows, kept * actions AS recommendation_rows,
       kept * actions AS plan_rows, kept AS metadata_rows, 1::BIGINT AS reports,
       actions AS csv_rows, critical_actions
FROM counted"""

PILLAR_SCORES = f"""WITH {RANKED_PILLARS}
SELECT assessment_id, position, pillar, total_controls, implemented_controls, completion_percent,
       {SNAPSHOT_COLUMNS}
FROM pillars"""

WORK_QUEUE = f"""WITH {PLAN}
SELECT row_number() OVER (
           ORDER BY suggested_timeframe, severity, gap_to_threshold DESC,
                    {ascending("assessment_id", "pillar", "control_id")}) AS position,
       suggested_timeframe, severity, gap_to_threshold, assessment_id, pillar, control_id
FROM plan"""

CSV_RECORDS = f"""WITH {PLAN}
SELECT assessment_id, position AS record_number, severity,
       nullif({strip_whitespace("pillar")}, '') AS pillar,
       nullif({strip_whitespace("control_id")}, '') AS control_id,
       nullif({strip_whitespace("principle")}, '') AS principle,
       nullif({strip_whitespace("best_practice")}, '') AS best_practice,
       score_percentage, threshold_percentage, gap_to_threshold,
       nullif({strip_whitespace("recommendation")}, '') AS recommendation
FROM plan"""

OPEN_FAILURES = """WITH probes AS (
    SELECT connection_name, run_mode AS access_path, attempt_id AS probe_id, query_text,
           logged_at AS failed_at, query_index, NULL::INTEGER AS status_code,
           coalesce(elapsed_seconds, elapsed_ms / 1000) AS elapsed_seconds,
           error_message AS error_detail, status = 'SUCCESS' AS passed
    FROM query_history WHERE run_mode IN ('jdbc', 'spark')
    UNION
    SELECT connection_name, 'rest', request_id, q, received_at, NULL, status_code, NULL, body,
           coalesce(status_code = 200, false)
    FROM rest_responses),
aged AS (
    SELECT *, row_number() OVER (PARTITION BY connection_name, access_path, query_text
                                 ORDER BY failed_at DESC, probe_id DESC) AS age,
           if(passed, failed_at, NULL) AS passed_at
    FROM probes)
SELECT * EXCLUDE (passed, age, passed_at),
       coalesce(min(age) FILTER (passed) OVER query - 1, count(*) OVER query) AS failures,
       CASE WHEN max(passed_at) OVER (PARTITION BY connection_name, access_path) > failed_at
                THEN 'query'
            WHEN max(passed_at) OVER (PARTITION BY connection_name) > failed_at THEN 'path'
            ELSE 'connection' END AS suspect
FROM aged WINDOW query AS (PARTITION BY connection_name, access_path, query_text)
QUALIFY age = 1 AND NOT passed"""
