"""DuckDB reference SQL for the ledger queries, run against views named after the input tables."""

from assaykit.functions.duckdb_sql import seconds_between

ATTEMPTS = "attempts AS (SELECT DISTINCT * FROM query_history)"

CONFORMED_LEDGER = rf"""WITH {ATTEMPTS},
typed AS (
    SELECT *, if(status = 'SUCCESS' AND row_count >= 0, row_count, NULL) AS kept,
           nullif(regexp_extract(error_message, '^([A-Za-z0-9]+): ', 1), '') AS error_class
    FROM attempts)
SELECT attempt_id, batch_run_id, query_index, connection_name, run_mode, status,
       coalesce(elapsed_seconds, elapsed_ms / 1000) AS elapsed_seconds, kept AS row_count,
       kept IS NOT NULL AND run_mode = 'spark' AS count_is_full, error_class,
       substr(error_message, coalesce(length(error_class) + 3, 1)) AS error_text,
       if(started_at_utc SIMILAR TO '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{{6}})?',
          try_cast(started_at_utc AS TIMESTAMP), NULL) AS started_at
FROM typed"""

BATCH_RUNS = f"""WITH {ATTEMPTS},
timed AS (
    SELECT *, coalesce(elapsed_seconds, elapsed_ms / 1000) AS seconds, status = 'FAILED' AS failed
    FROM attempts)
SELECT batch_run_id, connection_name, run_mode, count(*) AS queries,
       count(*) FILTER (failed) AS failures,
       sum(seconds) FILTER (isfinite(seconds) AND seconds >= 0) AS total_seconds,
       max(logged_at) AS finished_at, min(query_index) FILTER (failed) AS first_failed_index,
       first(query_text ORDER BY query_index, attempt_id) FILTER (failed) AS first_failed_query,
       first(error_message ORDER BY query_index, attempt_id) FILTER (failed) AS first_error
FROM timed GROUP BY ALL"""

_NORMALIZED_QUERIES = r"""shaped AS (
    SELECT *, regexp_replace(query_text, $$'([^']|'')*'$$, '?', 'g') AS unquoted,
           translate(unquoted, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS low,
           [if(piece SIMILAR TO '[0-9]+', '?', piece)
            FOR piece IN regexp_extract_all(low, '\w+|\W+')] AS pieces,
           regexp_replace(coalesce(array_to_string(pieces, ''), ''), '[\t-\r ]+', ' ', 'g')
               AS spaced,
           regexp_replace(trim(spaced, ' '), '\?(, \?)+', '?', 'g') AS query_shape
    FROM attempts WHERE query_text IS NOT NULL)"""

PROBLEM_QUERIES = f"""WITH {ATTEMPTS}, {_NORMALIZED_QUERIES},
shapes AS (
    SELECT connection_name, query_shape, count(*) AS attempts,
           count(*) FILTER (status = 'FAILED') AS failures, failures / count(*) AS failure_rate,
           last(error_message ORDER BY logged_at, attempt_id) FILTER (status = 'FAILED')
               AS last_error
    FROM shaped GROUP BY 1, 2)
SELECT *, row_number() OVER (
    PARTITION BY connection_name ORDER BY failures DESC, query_shape) AS position
FROM shapes WHERE failures > 0"""

MODE_DISAGREEMENTS = f"""WITH {ATTEMPTS},
latest AS (
    FROM attempts QUALIFY row_number() OVER (
        PARTITION BY connection_name, query_text, run_mode
        ORDER BY logged_at DESC, attempt_id DESC) = 1)
SELECT connection_name, query_text, if(j.status = 'FAILED', 'jdbc', 'spark') AS failing_mode,
       j.attempt_id AS jdbc_attempt_id, s.attempt_id AS spark_attempt_id,
       if(j.status = 'FAILED', j.error_message, s.error_message) AS error_message
FROM latest j JOIN latest s USING (connection_name, query_text)
WHERE j.run_mode = 'jdbc' AND s.run_mode = 'spark'
  AND list_sort([j.status, s.status]) = ['FAILED', 'SUCCESS']"""

FAILURE_RECOVERY = f"""WITH {ATTEMPTS},
numbered AS (
    SELECT *, count(*) OVER query AS tries,
           row_number() OVER (query ORDER BY logged_at, attempt_id) AS turn
    FROM attempts WHERE query_text IS NOT NULL AND status IN ('FAILED', 'SUCCESS')
    WINDOW query AS (PARTITION BY connection_name, query_text))
SELECT f.attempt_id, f.connection_name, s.attempt_id AS recovered_attempt_id,
       {seconds_between("f.logged_at", "s.logged_at")} AS wait_seconds,
       coalesce(s.turn - 1, f.tries) - f.turn AS later_failures
FROM (FROM numbered WHERE status = 'FAILED') f
     ASOF LEFT JOIN (FROM numbered WHERE status = 'SUCCESS') s
     ON f.connection_name = s.connection_name AND f.query_text = s.query_text AND f.turn < s.turn"""

REST_CROSSCHECK = f"""WITH {ATTEMPTS}
SELECT attempt_id, a.connection_name, count(DISTINCT request_id) AS rest_requests,
       count(DISTINCT request_id) FILTER (status_code IS DISTINCT FROM 200) AS rest_errors,
       CASE WHEN rest_requests = 0 THEN 'untested'
            WHEN rest_errors > rest_requests / 2 THEN 'remote_down' ELSE 'remote_up' END AS verdict
FROM attempts a LEFT JOIN rest_responses r ON r.connection_name = a.connection_name
     AND received_at BETWEEN logged_at - INTERVAL 30 MINUTE AND logged_at + INTERVAL 30 MINUTE
WHERE status = 'FAILED' GROUP BY 1, 2"""

ROW_COUNT_DROPS = f"""WITH {ATTEMPTS}
SELECT attempt_id, connection_name, row_count, lag(attempt_id) OVER query AS previous_attempt_id,
       lag(row_count) OVER query AS previous_row_count
FROM attempts
WHERE run_mode = 'spark' AND status = 'SUCCESS' AND query_text IS NOT NULL AND row_count >= 0
WINDOW query AS (PARTITION BY connection_name, query_text ORDER BY logged_at, attempt_id)
QUALIFY row_count::HUGEINT * 2 < previous_row_count"""
