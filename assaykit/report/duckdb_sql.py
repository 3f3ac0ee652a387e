"""DuckDB SQL equivalents of the report sections, over views named after the input tables."""

from __future__ import annotations

from assaykit.assessment.duckdb_sql import (
    CUSTOMER,
    LABEL,
    PLAN,
    RANKED_PILLARS,
    RANKED_RUNS,
    CONTROL_COUNTS,
)
from assaykit.functions.duckdb_sql import escape_html, format_fixed


def _score_band(percent: str) -> str:
    return f"CASE WHEN {percent} >= 80 THEN 'good' WHEN {percent} >= 50 THEN 'warn' ELSE 'bad' END"


def _html_table(ranked_table: str, cells: dict[str, str], max_rows: int) -> str:
    headers = "".join(f"<th>{header}</th>" for header in cells)
    row_sql = " || ".join(f"'<td>' || {cell} || '</td>'" for cell in cells.values())
    return f"""
    SELECT assessment_id, count(position) AS row_count,
           if(row_count = 0, '<p class="muted">No rows.</p>',
              '<table><thead><tr>{headers}</tr></thead><tbody>'
              || string_agg('<tr>' || {row_sql} || '</tr>', '' ORDER BY position)
                     FILTER (position <= {max_rows})
              || '</tbody></table>'
              || if(row_count <= {max_rows}, '',
                    '<p class="muted">Showing {max_rows} of ' || row_count || ' rows.</p>')) AS html
    FROM assessments LEFT JOIN {ranked_table} USING (assessment_id) GROUP BY assessment_id"""


_PILLAR_CELLS = {
    "Pillar": escape_html("pillar"),
    "Total Controls": escape_html("total_controls"),
    "Controls Met": escape_html("implemented_controls"),
    "Completion %": format_fixed("completion_percent", 1),
}
_PLAN_CELLS = {
    "Timeframe": "suggested_timeframe",
    "Severity": "severity",
    "Control ID": escape_html("control_id"),
    "Pillar": escape_html("pillar"),
    "Best Practice": escape_html("best_practice"),
    "Score": format_fixed("score_percentage", 1),
    "Threshold": format_fixed("threshold_percentage", 1),
    "Gap": format_fixed("gap_to_threshold", 1),
    "Owner": "suggested_owner",
}

COVER = f"""WITH {CONTROL_COUNTS}, {RANKED_RUNS}
SELECT assessment_id, {escape_html(LABEL)} || ' - ' || {escape_html(CUSTOMER)} AS title,
       {format_fixed("completion", 0)} || '%' AS headline, {_score_band("completion")} AS band,
       implemented || ' of ' || total || ' controls met' AS caption,
       if(position IS NULL, 'unknown', {escape_html("coalesce(status, 'None')")}) AS run_status
FROM assessments JOIN tallies USING (assessment_id)
     LEFT JOIN (FROM runs WHERE position = 1) USING (assessment_id)"""

PILLAR_CARDS = f"""WITH {RANKED_PILLARS}
SELECT assessment_id, position, {escape_html("pillar")} AS label,
       {format_fixed("completion_percent", 0)} || '%' AS percent_text,
       {format_fixed("bar", 0)}::INTEGER AS bar_width, {_score_band("bar")} AS band,
       coalesce(implemented_controls, 0) || ' of ' || coalesce(total_controls, 0)
           || ' controls met' AS caption
FROM (SELECT *, greatest(least(coalesce(completion_percent, 0), 100), 0) AS bar FROM pillars)"""

ACTION_LISTS = f"""WITH {PLAN},
lists AS (
    SELECT assessment_id, unnest(['0-30 days', '30-60 days', '60-90 days']) AS suggested_timeframe
    FROM assessments),
entries AS (
    SELECT *,
           row_number() OVER (PARTITION BY assessment_id, suggested_timeframe ORDER BY position)
               AS place,
           {escape_html("control_id")} || ' - ' || {escape_html("best_practice")} AS wording
    FROM plan QUALIFY place <= 8)
SELECT assessment_id, suggested_timeframe, coalesce(place, 0) AS position, severity,
       ['bad', 'bad', 'warn', 'good'][urgency] AS tone,
       coalesce(wording, 'No actions in this window.') AS headline, gap_to_threshold
FROM lists LEFT JOIN entries USING (assessment_id, suggested_timeframe)"""

PILLAR_TABLE = f"WITH {RANKED_PILLARS} {_html_table('pillars', _PILLAR_CELLS, 20)}"

PLAN_TABLE = f"WITH {PLAN} {_html_table('plan', _PLAN_CELLS, 60)}"
