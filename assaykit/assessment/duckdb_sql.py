"""DuckDB reference SQL for the assessment queries, over views named after the input tables."""

from assaykit.functions.duckdb_sql import (
    ascending,
    completion,
    descending,
    is_percent,
    seconds_between,
    strip_whitespace,
)

SNAPSHOT_COLUMNS = (
    "'20240201T000000Z' AS snapshot_id, '2024-02-01 00:00:00' AS snapshot_ts_utc"
)

_PILLAR_NAME = """CASE pillar_code WHEN 'g' THEN 'Data & AI Governance'
    WHEN 'c' THEN 'Cost Optimization' WHEN 'p' THEN 'Performance Efficiency'
    WHEN 'r' THEN 'Reliability' END"""

_TRIAGE = """
    coalesce(greatest(threshold_percentage - score_percentage, 0), 0) AS gap_to_threshold,
    coalesce(threshold_percentage, 0) - coalesce(score_percentage, 0) AS shortfall,
    CASE WHEN coalesce(score_percentage, 0) < 25 THEN 1 WHEN isnan(shortfall) THEN 4
         WHEN shortfall >= 50 THEN 1 WHEN shortfall >= 25 THEN 2 WHEN shortfall > 0 THEN 3
         ELSE 4 END AS urgency,
    ['Critical', 'High', 'Medium', 'Low'][urgency] AS severity,
    ['0-30 days', '0-30 days', '30-60 days', '60-90 days'][urgency] AS suggested_timeframe,
    CASE WHEN lower(pillar) LIKE '%governance%' THEN 'Data governance / platform owner'
         WHEN lower(pillar) LIKE '%cost%' THEN 'FinOps / platform owner'
         WHEN lower(pillar) LIKE '%performance%' THEN 'Data engineering / platform owner'
         WHEN lower(pillar) LIKE '%reliability%' THEN 'Platform operations / workload owner'
         ELSE 'Platform owner' END AS suggested_owner"""

CONTROLS = f"""controls AS (
    SELECT *, {_TRIAGE},
           coalesce(word IN ('met', 'pass', 'passed', 'yes', 'true'), false) AS met,
           coalesce(word IN ('not met', 'fail', 'failed', 'no', 'false'), false) AS fails
    FROM (SELECT *, {_PILLAR_NAME} AS pillar, lower({strip_whitespace("threshold_met")}) AS word
          FROM (SELECT 'c' AS pillar_code, * FROM controls_c
                UNION ALL SELECT 'g', * FROM controls_g
                UNION ALL SELECT 'p', * FROM controls_p
                UNION ALL SELECT 'r', * FROM controls_r)))"""

PLAN = f"""plan AS (
    SELECT *, row_number() OVER (
        PARTITION BY assessment_id
        ORDER BY urgency, gap_to_threshold DESC,
                 {ascending("pillar", "control_id", "principle", "best_practice")},
                 {ascending("score_percentage", "threshold_percentage", "recommendation")}
        ) AS position
    FROM (SELECT *, pillar_name AS pillar, control_threshold_pct AS threshold_percentage,
                 recommendation_if_not_met AS recommendation, {_TRIAGE}
          FROM recommendations))"""

RANKED_PILLARS = f"""pillars AS (
    SELECT *, row_number() OVER (
        PARTITION BY assessment_id
        ORDER BY {ascending("completion_percent", "pillar")},
                 {ascending("total_controls", "implemented_controls")}) AS position
    FROM pillar_summary)"""

RANKED_RUNS = f"""runs AS (
    SELECT *, row_number() OVER (
        PARTITION BY assessment_id
        ORDER BY {descending("run_id", "finished_at", "status", "triggered_at")},
                 {descending("tables_succeeded", "tables_failed")}) AS position
    FROM run_log)"""

CONTROL_COUNTS = f"""tallies AS (
    SELECT *, {completion("implemented", "total")} AS completion
    FROM (SELECT assessment_id, coalesce(sum(total_controls), 0)::BIGINT AS total,
                 coalesce(sum(implemented_controls), 0)::BIGINT AS implemented
          FROM assessments LEFT JOIN pillar_summary USING (assessment_id) GROUP BY ALL))"""

CUSTOMER = f"""coalesce(nullif({strip_whitespace("customer_name")}, ''), 'Customer')"""
LABEL = f"""coalesce(nullif({strip_whitespace("assessment_label")}, ''), 'Assessment Snapshot')"""

WORKSPACE_ASSESSMENTS = f"""visits AS (
    SELECT assessment_id, workspace_id, requested_at, {CUSTOMER} AS customer,
           row_number() OVER timeline AS visit, lag(assessment_id) OVER timeline AS previous_id,
           lead(requested_at) OVER timeline AS next_at
    FROM assessments WHERE workspace_id IS NOT NULL
    WINDOW timeline AS (PARTITION BY workspace_id ORDER BY requested_at, assessment_id))"""

_CONTROL_STATES = """states AS (
    SELECT assessment_id, control_id,
           CASE WHEN bool_or(fails) THEN 'Not Met' WHEN bool_or(met) THEN 'Met'
                ELSE 'Unknown' END AS state
    FROM controls WHERE control_id IS NOT NULL GROUP BY ALL)"""

_MAX_COMPLETIONS = """best AS (
    SELECT assessment_id, pillar, max(completion_percent) AS completion_percent
    FROM pillar_summary WHERE pillar IS NOT NULL AND isfinite(completion_percent) GROUP BY ALL)"""

TRIAGED_CONTROLS = f"""WITH {CONTROLS}
SELECT assessment_id, pillar, control_id, principle, best_practice, score_percentage,
       threshold_percentage,
       CASE WHEN met THEN 'Met' WHEN fails THEN 'Not Met'
            ELSE coalesce(nullif(threshold_met, ''), 'Unknown') END AS threshold_met,
       implemented, gap_to_threshold, severity, suggested_timeframe, suggested_owner, {SNAPSHOT_COLUMNS}
FROM controls"""

TRIAGED_RECOMMENDATIONS = f"""WITH {PLAN}
SELECT assessment_id, control_id, pillar, principle, best_practice, score_percentage,
       threshold_percentage, recommendation, gap_to_threshold, severity, suggested_timeframe,
       suggested_owner, {SNAPSHOT_COLUMNS}
FROM plan"""

ACTION_PLAN = f"""WITH {PLAN}
SELECT assessment_id, position, suggested_timeframe, severity, suggested_owner, pillar, control_id,
       principle, best_practice, score_percentage, threshold_percentage, gap_to_threshold,
       recommendation, {SNAPSHOT_COLUMNS}
FROM plan"""

METADATA = f"""WITH {RANKED_RUNS},
latest AS (
    SELECT assessment_id, coalesce(run_id::VARCHAR, 'None') AS id,
           coalesce(status, 'None') AS status,
           coalesce(replace(strftime(finished_at, '%Y-%m-%d %H:%M:%S.%f'), '.000000', ''), 'None')
               AS finished
    FROM runs WHERE position = 1)
SELECT assessment_id, {SNAPSHOT_COLUMNS}, {CUSTOMER} AS customer_name, {LABEL} AS assessment_label,
       coalesce({strip_whitespace("source_catalog")}, 'main') AS source_catalog,
       coalesce({strip_whitespace("source_schema")}, 'score_cache') AS source_schema,
       coalesce(workspace_host, '') AS workspace_host,
       coalesce(workspace_id::VARCHAR, '') AS workspace_id,
       coalesce(notebook_user, '') AS notebook_user, coalesce(id, '') AS latest_run_id,
       coalesce(status, '') AS latest_run_status, coalesce(finished, '') AS latest_run_finished_at
FROM assessments LEFT JOIN latest USING (assessment_id)"""

PILLAR_SCORES_FROM_TOTALS = f"""
SELECT assessment_id, {_PILLAR_NAME} AS pillar, total_controls, implemented_controls,
       completion_percent, {SNAPSHOT_COLUMNS}
FROM pillar_totals WHERE pillar IS NOT NULL"""

DERIVED_RECOMMENDATIONS = f"""WITH {CONTROLS}
SELECT assessment_id, control_id, pillar, principle, best_practice, score_percentage,
       threshold_percentage, 'Review this control and plan its remediation.' AS recommendation,
       gap_to_threshold, severity, suggested_timeframe, suggested_owner
FROM controls WHERE fails"""

EXECUTIVE_SCORECARD = f"""WITH {CONTROLS}, {PLAN}, {RANKED_PILLARS}, {CONTROL_COUNTS}
SELECT t.assessment_id, total AS total_controls, t.implemented AS implemented_controls,
       completion AS overall_completion,
       (SELECT count(*) FROM controls WHERE assessment_id = t.assessment_id AND fails)
           AS not_met_count,
       (SELECT count(*) FROM plan WHERE assessment_id = t.assessment_id AND urgency = 1)
           AS critical_count,
       (SELECT count(*) FROM plan WHERE assessment_id = t.assessment_id AND urgency = 2)
           AS high_count,
       if(position IS NULL, 'n/a', coalesce(pillar, 'None')) AS lowest_pillar,
       coalesce(completion_percent, 0) AS lowest_completion
FROM tallies t LEFT JOIN pillars p ON p.assessment_id = t.assessment_id AND position = 1"""

TOP_RECOMMENDATIONS = f"""WITH {PLAN},
lengths AS (
    SELECT assessment_id, {strip_whitespace("top_n_recommendations")} AS typed,
           if(typed SIMILAR TO '[+-]?[0-9]+', greatest(try_cast(typed AS DOUBLE), 1), 15) AS n
    FROM assessments)
SELECT assessment_id, position, severity, pillar, control_id, principle, best_practice,
       score_percentage, threshold_percentage, gap_to_threshold, recommendation
FROM plan JOIN lengths USING (assessment_id) WHERE position <= n"""

CONTROLS_BY_GAP = f"""WITH {CONTROLS}
SELECT assessment_id, row_number() OVER (
           PARTITION BY assessment_id
           ORDER BY gap_to_threshold DESC, pillar,
                    {ascending("control_id", "score_percentage", "threshold_percentage")}
           ) AS position,
       pillar, control_id, score_percentage, threshold_percentage, gap_to_threshold
FROM controls"""

ACTION_COUNTS = f"""WITH {PLAN}
SELECT assessment_id, pillar, severity, count(*) AS action_count FROM plan GROUP BY ALL"""

LATEST_RUN = (
    f"WITH {RANKED_RUNS} SELECT * EXCLUDE (position) FROM runs WHERE position = 1"
)

RECENT_RUNS = f"""WITH {RANKED_RUNS}
SELECT assessment_id, position, * EXCLUDE (assessment_id, position) FROM runs WHERE position <= 5"""

READINESS = f"""WITH finished AS (
    SELECT assessment_id, run_id, finished_at, status,
           count(DISTINCT run_id) OVER (PARTITION BY assessment_id) AS runs
    FROM run_log JOIN assessments USING (assessment_id)
    WHERE run_id IS NOT NULL AND finished_at <= requested_at
    QUALIFY row_number() OVER (
        PARTITION BY assessment_id ORDER BY {descending("finished_at", "run_id", "status")}) = 1)
SELECT assessment_id, coalesce(runs, 0) AS finished_runs, run_id AS last_run_id,
       {seconds_between("finished_at", "requested_at")} AS age_seconds,
       CASE WHEN runs IS NULL THEN 'never_loaded'
            WHEN lower({strip_whitespace("status")}) = 'success' THEN 'ready'
            ELSE 'incomplete' END AS verdict
FROM assessments LEFT JOIN finished USING (assessment_id)"""

FAILURE_STREAKS = f"""WITH final_rows AS (
    SELECT assessment_id, run_id, lower({strip_whitespace("status")}) AS word
    FROM run_log WHERE run_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY assessment_id, run_id ORDER BY {descending("finished_at", "status")}) = 1),
ended AS (
    SELECT assessment_id, word <> 'success' AS bad,
           count(*) FILTER (word = 'success') OVER (PARTITION BY assessment_id ORDER BY run_id)
               AS era
    FROM final_rows WHERE word IN ('success', 'partial', 'failed')),
eras AS (
    SELECT assessment_id, era, count(*) AS runs, count(*) FILTER (bad) AS streak
    FROM ended GROUP BY ALL)
SELECT assessment_id, sum(runs)::BIGINT AS ended_runs, sum(streak)::BIGINT AS bad_runs,
       max(streak) AS longest_streak, arg_max(streak, era) AS current_streak
FROM eras GROUP BY ALL"""

QUARANTINED_CONTROLS = f"""WITH {CONTROLS},
judged AS (
    SELECT *, {is_percent("score_percentage")} AS score_ok,
           {is_percent("threshold_percentage")} AS threshold_ok,
           (met AND score_percentage < threshold_percentage)
               OR (fails AND score_percentage >= threshold_percentage) AS contradicted,
           count(control_id) OVER (PARTITION BY assessment_id, pillar_code, control_id) AS copies
    FROM controls)
SELECT assessment_id, pillar_code, control_id, score_percentage, threshold_percentage,
       threshold_met,
       concat_ws(',', if(coalesce(control_id, '') = '', 'no_id', NULL),
                 if(score_ok, NULL, 'bad_score'), if(threshold_ok, NULL, 'bad_threshold'),
                 if(met OR fails, NULL, 'unknown_status'),
                 if(score_ok AND threshold_ok AND contradicted, 'status_conflict', NULL),
                 if(copies > 1, 'repeated_key', NULL)) AS reasons
FROM judged WHERE reasons <> ''"""

_INPUTS = [
    "run_log",
    "pillar_summary",
    *(f"controls_{code}" for code in "gcpr"),
    "recommendations",
]
_INPUT_IDS = " ".join(f"UNION SELECT assessment_id FROM {name}" for name in _INPUTS)
_INPUT_COUNTS = ", ".join(
    f"(SELECT count(*) FROM {name} WHERE assessment_id = ids.assessment_id) AS {name}_rows"
    for name in _INPUTS
)
_EMPTY_INPUTS = ", ".join(f"if({name}_rows = 0, '{name}', NULL)" for name in _INPUTS)

INPUT_COVERAGE = f"""WITH ids AS (SELECT assessment_id FROM assessments {_INPUT_IDS})
SELECT *, concat_ws(', ', {_EMPTY_INPUTS}) AS missing_from
FROM (SELECT assessment_id, assessment_id IN (SELECT assessment_id FROM assessments) AS listed,
             {_INPUT_COUNTS}
      FROM ids)"""

PILLAR_RECONCILIATION = f"""WITH {CONTROLS},
claimed AS (
    SELECT assessment_id, pillar, coalesce(sum(total_controls), 0)::BIGINT AS summary_total,
           coalesce(sum(implemented_controls), 0)::BIGINT AS summary_met
    FROM pillar_summary GROUP BY ALL),
counted AS (
    SELECT assessment_id, pillar, count(DISTINCT control_id) AS counted_total,
           count(DISTINCT control_id) FILTER (met) AS counted_met
    FROM controls GROUP BY ALL)
SELECT coalesce(s.assessment_id, c.assessment_id) AS assessment_id,
       coalesce(s.pillar, c.pillar) AS pillar,
       summary_total, summary_met, counted_total, counted_met,
       CASE WHEN s.assessment_id IS NULL THEN 'no_summary'
            WHEN c.assessment_id IS NULL THEN 'no_controls'
            WHEN summary_total = counted_total AND summary_met = counted_met THEN 'agrees'
            ELSE 'differs' END AS verdict
FROM claimed s FULL JOIN counted c ON s.assessment_id = c.assessment_id AND s.pillar = c.pillar"""

RECOMMENDATION_RECONCILIATION = f"""WITH {CONTROLS},
scored AS (
    SELECT assessment_id, control_id, bool_or(fails) AS fails, count(*) AS n
    FROM controls GROUP BY ALL),
advised AS (SELECT assessment_id, control_id, count(*) AS n FROM recommendations GROUP BY ALL)
SELECT assessment_id, control_id,
       CASE WHEN fails AND advised.n IS NULL THEN 'no_recommendation'
            WHEN NOT fails AND advised.n > 0 THEN 'not_failing'
            WHEN scored.n IS NULL THEN 'unknown_control' END AS issue,
       coalesce(scored.n, 0) AS control_rows, coalesce(advised.n, 0) AS recommendation_rows
FROM scored FULL JOIN advised USING (assessment_id, control_id)
WHERE issue IS NOT NULL AND control_id IS NOT NULL"""

PILLAR_MOVEMENT = f"""WITH {WORKSPACE_ASSESSMENTS}, {_MAX_COMPLETIONS},
earlier AS (
    SELECT v.assessment_id, pillar, completion_percent AS previous_percent
    FROM visits v JOIN best ON best.assessment_id = v.previous_id)
SELECT assessment_id, pillar, workspace_id, previous_id AS previous_assessment_id, previous_percent,
       completion_percent AS current_percent, completion_percent - previous_percent AS movement
FROM best FULL JOIN earlier USING (assessment_id, pillar) JOIN visits USING (assessment_id)
WHERE previous_id IS NOT NULL"""

STATUS_CHANGES = f"""WITH {CONTROLS}, {_CONTROL_STATES}, {WORKSPACE_ASSESSMENTS},
earlier AS (
    SELECT v.assessment_id, control_id, state AS previous_state
    FROM visits v JOIN states ON states.assessment_id = v.previous_id)
SELECT assessment_id, control_id, previous_id AS previous_assessment_id, previous_state,
       state AS current_state,
       CASE WHEN previous_state IS NULL THEN 'added' WHEN state IS NULL THEN 'dropped'
            WHEN previous_state = 'Not Met' AND state = 'Met' THEN 'fixed'
            WHEN previous_state = 'Met' AND state = 'Not Met' THEN 'regressed'
            ELSE 'unclear' END AS change_kind
FROM states FULL JOIN earlier USING (assessment_id, control_id) JOIN visits USING (assessment_id)
WHERE previous_id IS NOT NULL AND state IS DISTINCT FROM previous_state"""

REMEDIATION_EPISODES = f"""WITH {CONTROLS}, {_CONTROL_STATES}, {WORKSPACE_ASSESSMENTS},
seen AS (
    SELECT *, count(*) FILTER (state = 'Met') OVER (
        PARTITION BY workspace_id, control_id ORDER BY visit
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS era
    FROM states JOIN visits USING (assessment_id) WHERE state <> 'Unknown'),
eras AS (
    SELECT workspace_id, control_id, arg_min(assessment_id, visit) AS opened_assessment_id,
           min(requested_at) AS opened_at,
           count(*) FILTER (state = 'Not Met') AS failing_assessments,
           max(requested_at) FILTER (state = 'Met') AS closed_at
    FROM seen GROUP BY workspace_id, control_id, era)
SELECT *, greatest(0,
    {seconds_between("opened_at", "coalesce(closed_at, TIMESTAMP '2024-02-01')")} // 86400
    ) AS days_open
FROM eras WHERE failing_assessments > 0"""

OVERDUE_ACTIONS = f"""WITH {WORKSPACE_ASSESSMENTS}, {PLAN},
listings AS (
    SELECT workspace_id, control_id, visit, requested_at, next_at, min(urgency) AS urgency,
           visit - row_number() OVER (PARTITION BY workspace_id, control_id ORDER BY visit) AS spell
    FROM visits JOIN plan USING (assessment_id) WHERE control_id IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5),
still_open AS (
    SELECT workspace_id, control_id,
           ['Critical', 'High', 'Medium', 'Low'][arg_max(urgency, visit)] AS severity,
           count(*) AS times_listed, min(requested_at) AS open_since,
           min(requested_at + to_days([30, 30, 60, 90][urgency])) AS due_at
    FROM listings GROUP BY workspace_id, control_id, spell HAVING bool_or(next_at IS NULL))
SELECT *, {seconds_between("due_at", "TIMESTAMP '2024-02-01'")} // 86400 AS days_overdue
FROM still_open WHERE due_at < TIMESTAMP '2024-02-01'"""

COMPLETION_FORECAST = f"""WITH {CONTROLS},
waits AS (
    SELECT assessment_id,
           coalesce(min([30, 30, 60, 90][urgency]) FILTER (fails), min(0) FILTER (met)) AS days
    FROM controls WHERE control_id IS NOT NULL GROUP BY assessment_id, control_id)
SELECT assessment_id, count(*) AS controls,
       {completion("(count(*) FILTER (days = 0))", "count(*)")} AS completion_now,
       {completion("(count(*) FILTER (days <= 30))", "count(*)")} AS completion_in_30_days,
       {completion("(count(*) FILTER (days <= 60))", "count(*)")} AS completion_in_60_days,
       {completion("count(days)", "count(*)")} AS completion_in_90_days
FROM waits GROUP BY assessment_id"""

FAILING_CONTROLS = f"""WITH {CONTROLS},
totals AS (
    SELECT pillar_code, split_part(control_id, '/', 1) AS base_control,
           count(DISTINCT assessment_id) AS assessments_scored,
           count(DISTINCT assessment_id) FILTER (fails) AS assessments_failing,
           assessments_failing / assessments_scored AS failing_share,
           avg(gap_to_threshold)
               FILTER (fails AND isfinite(score_percentage) AND isfinite(threshold_percentage))
               AS mean_gap
    FROM controls WHERE control_id IS NOT NULL GROUP BY 1, 2)
SELECT *, row_number() OVER (
    PARTITION BY pillar_code ORDER BY assessments_failing DESC, base_control) AS position
FROM totals"""

COMPLETION_ROLLUP = f"""WITH {WORKSPACE_ASSESSMENTS},
sums AS (
    SELECT ['customer_pillar', 'customer', 'pillar', 'all'][grouping(customer, pillar) + 1]
               AS rollup_level,
           customer, pillar, count(DISTINCT workspace_id) AS workspaces,
           coalesce(sum(total_controls), 0)::BIGINT AS total_controls,
           coalesce(sum(implemented_controls), 0)::BIGINT AS implemented_controls
    FROM visits JOIN pillar_summary USING (assessment_id) WHERE next_at IS NULL
    GROUP BY CUBE (customer, pillar) HAVING count(*) > 0)
SELECT *, {completion("implemented_controls", "total_controls")} AS completion FROM sums"""

OWNER_WORKLOAD = f"""WITH {WORKSPACE_ASSESSMENTS}, {PLAN}
SELECT customer, suggested_owner, count(*) FILTER (urgency <= 2) AS due_30_days,
       count(*) FILTER (urgency = 3) AS due_60_days, count(*) FILTER (urgency = 4) AS due_90_days,
       count(DISTINCT workspace_id) AS workspaces
FROM visits JOIN plan USING (assessment_id) WHERE next_at IS NULL GROUP BY ALL"""

PEER_RANK = f"""WITH {_MAX_COMPLETIONS}
SELECT *, count(*) OVER (PARTITION BY pillar) - 1 AS peers,
       rank() OVER (PARTITION BY pillar ORDER BY completion_percent DESC) AS peer_rank,
       (rank() OVER (PARTITION BY pillar ORDER BY completion_percent) - 1) / nullif(peers, 0)
           AS share_below
FROM best"""

COFAILURE_GROUPS = f"""WITH RECURSIVE {CONTROLS},
failures AS (
    SELECT *, count(*) OVER (PARTITION BY control_id) AS size
    FROM (SELECT DISTINCT assessment_id, control_id FROM controls WHERE fails)
    QUALIFY size >= 5),
edges AS MATERIALIZED (
    SELECT a.control_id, b.control_id AS other
    FROM failures a JOIN failures b USING (assessment_id) WHERE a.control_id <> b.control_id
    GROUP BY a.control_id, b.control_id, a.size, b.size
    HAVING count(*) >= 5 AND count(*) * 5 >= (a.size + b.size - count(*)) * 3),
reach(control_id, other) AS (
    SELECT * FROM edges
    UNION SELECT r.control_id, e.other FROM reach r JOIN edges e ON e.control_id = r.other)
SELECT control_id, (SELECT count(*) FROM edges e WHERE e.control_id = r.control_id) AS links,
       min(other) AS group_id, count(*) AS group_size
FROM reach r GROUP BY control_id"""
