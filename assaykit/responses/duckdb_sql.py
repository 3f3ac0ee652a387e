"""DuckDB SQL equivalents of the response queries, over the ``rest_responses`` view."""

from __future__ import annotations

from assaykit.functions.duckdb_sql import strip_whitespace


def _json_string(key: str) -> str:
    return f"if(json_type(item, '$.{key}') = 'VARCHAR', item ->> '$.{key}', NULL)"


def _json_number(key: str, pattern: str) -> str:
    text = strip_whitespace(f"item ->> '$.{key}'")
    is_number = f"json_type(item, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"if({is_number} OR {text} SIMILAR TO '{pattern}', try_cast({text} AS DOUBLE), NULL)"


_AMOUNT = _json_number("amount", "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")

PAGES = """requests AS (
    SELECT DISTINCT *, if(json_valid(body), body, NULL)::JSON AS document FROM rest_responses),
answered AS (
    SELECT *, coalesce(json_array_length(document, '$.items'), 0)::INTEGER AS item_count,
           coalesce(if(json_type(document, '$.totalResults') IN ('BIGINT', 'UBIGINT'),
                       try_cast(document ->> '$.totalResults' AS BIGINT), NULL), item_count)
               AS total_results,
           coalesce((document -> '$.hasMore')::VARCHAR = 'true', false) AS has_more
    FROM requests WHERE status_code = 200 AND json_type(document) = 'OBJECT')"""

ITEMS = f"""{PAGES},
items AS (
    SELECT *,
           if((item ->> '$.id') SIMILAR TO '[0-9]{{1,18}}', item ->> '$.id', NULL)::BIGINT
               AS record_id,
           {_json_string("companyName")} AS company_name, {_AMOUNT} AS amount,
           {_json_string("currency")} AS currency, {_json_number("quantity", "[+-]?[0-9]+")} AS quantity
    FROM (SELECT request_id, connection_name, record_type, received_at,
                 unnest(generate_series(1, item_count)) AS position,
                 unnest(json_extract(document, '$.items[*]')) AS item
          FROM answered WHERE item_count > 0))"""

PAGE_SUMMARY = f"""WITH {PAGES}
SELECT request_id, connection_name, extract_id, page_offset, item_count, total_results, has_more
FROM answered"""

ITEM_PREVIEW = f"""WITH {ITEMS}
SELECT request_id, position, record_id, company_name, amount, currency
FROM items WHERE position <= 20"""

RESPONSE_ERRORS = f"""WITH {PAGES}
SELECT request_id, connection_name, status_code,
       CASE WHEN coalesce(body, '') = '' THEN 'none' WHEN json_valid(body) THEN 'json'
            ELSE 'text' END AS body_kind,
       if(json_type(document, '$.title') = 'VARCHAR', document ->> '$.title', NULL) AS title, body
FROM requests WHERE status_code IS DISTINCT FROM 200"""

ITEM_SCHEMA = f"""WITH {ITEMS},
fields AS (
    SELECT items.*, member.key AS field,
           CASE WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN member.type = 'VARCHAR' THEN 'string' ELSE lower(member.type) END AS kind
    FROM items, json_each(item) AS member WHERE json_type(item) = 'OBJECT')
SELECT connection_name, record_type, field, string_agg(DISTINCT kind, ',' ORDER BY kind) AS kinds,
       count(*) AS item_count, min(received_at) AS first_seen_at, max(received_at) AS last_seen_at
FROM fields GROUP BY ALL"""

AMOUNT_TOTALS = f"""WITH {ITEMS}
SELECT connection_name, record_type, currency, count(*) AS item_count,
       coalesce(fsum(amount) FILTER (abs(amount) < 1e12), 0) AS amount_sum,
       coalesce(sum(trunc(quantity)) FILTER (abs(quantity) < 1e12), 0)::BIGINT AS quantity_sum,
       count(*) - count(*) FILTER (abs(amount) < 1e12) AS amounts_defaulted
FROM items GROUP BY ALL"""

TRUNCATION_REPORT = f"""WITH {PAGES}
SELECT connection_name, record_type, count(*) AS first_pages,
       count(*) FILTER (item_count = 0) AS empty_pages,
       count(*) FILTER (has_more) AS truncated_pages, sum(item_count)::BIGINT AS rows_returned,
       sum(greatest(total_results - item_count, 0))::BIGINT AS rows_unread
FROM answered WHERE page_offset = 0 GROUP BY ALL"""

EXTRACT_STATES = f"""WITH RECURSIVE {PAGES},
latest AS MATERIALIZED (
    SELECT extract_id, page_offset, item_count, has_more FROM answered
    QUALIFY row_number() OVER (
        PARTITION BY extract_id, page_offset ORDER BY received_at DESC, request_id DESC) = 1),
walk(extract_id, state, pages_read, items_read) AS (
    SELECT DISTINCT extract_id, 'missing_page', 0::BIGINT, 0::BIGINT FROM rest_responses
    UNION ALL
    SELECT extract_id,
           CASE WHEN NOT has_more THEN 'complete' WHEN item_count = 0 THEN 'stalled' ELSE state END,
           pages_read + 1, items_read + item_count
    FROM walk JOIN latest USING (extract_id)
    WHERE page_offset = items_read AND state = 'missing_page')
SELECT *, if(state = 'complete', NULL, items_read) AS resume_offset FROM walk
QUALIFY pages_read = max(pages_read) OVER (PARTITION BY extract_id)"""

EXACT_DISTINCT_RECORDS = f"""WITH {ITEMS}
SELECT connection_name, period, count(*) AS item_count,
       count(DISTINCT (record_type, record_id)) AS distinct_records
FROM (SELECT *, unnest([strftime(received_at, '%Y-%m'), 'all']) AS period FROM items)
WHERE record_id IS NOT NULL GROUP BY ALL"""
