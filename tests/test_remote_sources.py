"""Tests for catalog, connector, JDBC and REST sources. None of them opens a network port."""

import io
import json
import re
import threading
import time
import urllib.error
import urllib.request
from email.message import Message
from urllib.parse import unquote

import pytest
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.datasource import DataSource, DataSourceReader
from assaykit.plans.rest_query import run_rest_queries
from assaykit.session import temporary_settings
from assaykit.sources import jdbc
from assaykit.sources.jdbc import JdbcPartitioning, jdbc_first_rows, jdbc_query_scan
from assaykit.sources.oauth import TokenCredentials, make_signing_transport
from assaykit.sources.rest import Request, http_transport
from tests.support.awkward_data import INVOICES
from tests.support.rows import create_df, table, collect_sorted_rows

ENDPOINT = "https://erp.example/query"

# Dummy credentials for testing only.
CREDENTIALS = TokenCredentials("app", "hush-1", "user", "hush-2", realm="books")


def make_batch_row(batch_id, queries, **settings):
    return {"batch_id": batch_id, "queries_json": json.dumps(queries), **settings}


@pytest.fixture(scope="module")
def echo_connector(spark):
    """Register a data source that returns its options as rows. The query ``hang`` simulates a hang."""

    class Echo(DataSource, DataSourceReader):
        def schema(self):
            if not self.options["sql"]:
                raise ValueError("empty query")
            return "name string, value string"

        def reader(self, schema):
            return self

        def read(self, partition):
            time.sleep(600 if self.options["sql"] == "hang" else 0)
            yield from self.options.items()

    spark.dataSource.register(Echo)
    return "Echo"


@pytest.mark.parametrize(
    "slicing",
    [
        None,
        JdbcPartitioning("payer", 5),
        JdbcPartitioning("payer", 4, (0, 100)),
        JdbcPartitioning("due", 3),
    ],
    ids=["whole", "by number", "beyond bounds", "by time"],
)
def test_jdbc_scan_returns_each_row_once_and_unchanged(
    spark, large_scale, database, slicing
):
    df = jdbc_query_scan(
        spark, database, "SELECT * FROM invoice -- all", slicing=slicing
    )
    assert df.schema.toDDL() == "id BIGINT,payer INT,memo STRING,due TIMESTAMP_NTZ"
    assert df.rdd.getNumPartitions() == (slicing.slices if slicing else 1)
    assert collect_sorted_rows(df) == INVOICES


def test_jdbc_timestamps_are_independent_of_jvm_time_zone(spark, database):
    time_zone_class = spark._jvm.java.util.TimeZone
    original_time_zone = time_zone_class.getDefault()
    time_zone_class.setDefault(time_zone_class.getTimeZone("Asia/Kolkata"))
    try:
        df = jdbc_query_scan(
            spark, database, "SELECT * FROM invoice", slicing=JdbcPartitioning("due", 3)
        )
        assert collect_sorted_rows(df) == INVOICES
    finally:
        time_zone_class.setDefault(original_time_zone)


def test_jdbc_scan_splits_skewed_partition(spark, database):
    query = "SELECT id, CASE WHEN id < 21 THEN 0 ELSE id END AS payer FROM invoice"
    df = jdbc_query_scan(
        spark, database, query, slicing=JdbcPartitioning("payer", 4, spread_by="id")
    )
    assert collect_sorted_rows(df, "id") == [row[:1] for row in INVOICES]
    assert (
        max(size for _, size in df.groupBy(spark_partition_id()).count().collect()) <= 8
    )


def test_jdbc_partitions_are_counted_by_separate_concurrent_queries(
    spark, database, monkeypatch
):
    original_read = jdbc._Database.read
    counts = []
    threads = set()

    def spy_read(self, table, conditions=None):
        df = original_read(self, table, conditions)
        if "COUNT(*)" in table:
            counts.append(sum(row.N for row in df.collect()))
            threads.add(threading.current_thread())
        return df

    monkeypatch.setattr(jdbc._Database, "read", spy_read)
    query = "SELECT id, NULLIF(id, 10) AS payer FROM invoice"
    df = jdbc_query_scan(
        spark, database, query, slicing=JdbcPartitioning("payer", 3, spread_by="id")
    )

    assert sorted(counts) == [1, 8, 8, 10]
    assert len(threads) > min(3, spark.sparkContext.defaultParallelism)
    assert collect_sorted_rows(df, "id") == [row[:1] for row in INVOICES]


@pytest.mark.parametrize("bounds", [None, (23, 25)], ids=["asked", "beyond bounds"])
@pytest.mark.parametrize(
    "payer",
    ["CASE WHEN id > 20 THEN id END", "NULLIF(id, id)", "CASE WHEN id > 2 THEN 7 END"],
    ids=["mostly null", "all null", "one value"],
)
def test_jdbc_scan_distributes_null_and_constant_keys_without_duplicates(
    spark, database, payer, bounds
):
    query = f"SELECT id, {payer} AS payer, NULLIF(id, 5) AS serial FROM invoice"
    df = jdbc_query_scan(
        spark, database, query, slicing=JdbcPartitioning("payer", 4, bounds, "serial")
    )
    assert collect_sorted_rows(df, "id") == [row[:1] for row in INVOICES]
    assert (
        max(size for _, size in df.groupBy(spark_partition_id()).count().collect()) <= 8
    )


def test_partitioned_jdbc_scan_handles_empty_result(spark, database):
    query = "SELECT * FROM invoice WHERE id < 0"
    df = jdbc_query_scan(
        spark, database, query, slicing=JdbcPartitioning("payer", 4, spread_by="id")
    )
    assert df.collect() == []


def test_jdbc_scan_handles_all_null_partition_column(spark, database):
    query = "SELECT * FROM invoice WHERE payer IS NULL"
    df = jdbc_query_scan(spark, database, query, slicing=JdbcPartitioning("payer", 4))
    assert collect_sorted_rows(df) == [row for row in INVOICES if row[1] is None]


def test_jdbc_first_rows_pushes_down_limit_and_supports_top_level_sql(
    spark, database, capsys
):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        jdbc_first_rows(spark, database, "SELECT id FROM invoice", 3).explain()
    assert "FETCH FIRST 3 ROWS ONLY" in capsys.readouterr().out

    top_level_query = (
        "SELECT id + 100 AS z, id AS a FROM invoice ORDER BY id FOR READ ONLY WITH UR"
    )
    assert collect_sorted_rows(
        jdbc_first_rows(spark, database, top_level_query, 2), "a"
    ) == [("0",), ("1",)]


def test_rest_queries_report_outcome_per_request(spark, tmp_path):
    responses = {
        "many": (
            200,
            json.dumps({"items": [{"id": n} for n in range(5)], "hasMore": True}),
        ),
        "none": (200, "{}"),
        "cut": (200, '{"items": ['),
        "bad": (400, '{"title": "Bad query"}'),
    }

    def fake_transport(request):
        assert (request.url, request.timeout) == (ENDPOINT, 7)
        assert request.headers["prefer"] == "transient"
        assert request.headers["authorization"].startswith("OAuth ")
        return responses[json.loads(request.body)["q"]]

    query_texts = [" many\n", "none", "cut", "bad", "lost", "\u2003", None]
    queries_df = create_df(spark, "request_id bigint, q string", enumerate(query_texts))
    transport = make_signing_transport(CREDENTIALS, fake_transport)
    results = run_rest_queries(
        ENDPOINT, queries_df, str(tmp_path), 7, transport, sample_rows=2
    )
    outcomes = collect_sorted_rows(results.outcomes)

    assert outcomes[:2] == [
        (0, "ok", 200, 5, 5, True, 2),
        (1, "empty", 200, 0, 0, False, 0),
    ]
    failure_statuses = ["unreadable", "error", "no_response", "rejected", "rejected"]
    assert [row[1] for row in outcomes[2:]] == failure_statuses
    assert collect_sorted_rows(results.items) == [
        (0, 1, '{"id":0}'),
        (0, 2, '{"id":1}'),
    ]
    assert collect_sorted_rows(
        results.errors, "request_id", "status_code", "title", "failure"
    ) == [
        (3, 400, "Bad query", None),
        (4, None, None, "KeyError: 'lost'"),
    ]


def test_typed_rest_results_return_all_objects_and_quarantine_non_objects(
    spark, tmp_path
):
    body = json.dumps({"items": [{"id": number} for number in range(30)] + [None, [1]]})
    queries_df = create_df(spark, "request_id bigint, q string", [(1, "q")])
    results = run_rest_queries(
        ENDPOINT, queries_df, str(tmp_path), transport=lambda _: (200, body), typed=True
    )
    assert collect_sorted_rows(results.values, "position", "integer_value") == [
        (n + 1, n) for n in range(30)
    ]
    assert collect_sorted_rows(results.set_aside) == [(1, 31, "null"), (1, 32, "[1]")]


def test_http_transport_returns_http_error_as_response(monkeypatch):
    def fake_urlopen(http_request, timeout):
        assert (http_request.method, http_request.data, timeout) == ("POST", b"{}", 9)
        assert http_request.get_header("Prefer") == "transient"
        raise urllib.error.HTTPError(
            ENDPOINT, 429, "", Message(), io.BytesIO(b"slow down")
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    request = Request(ENDPOINT, {"prefer": "transient"}, "{}", 9, {})
    assert http_transport(request) == (429, "slow down")


def test_oauth_signature_matches_rfc_5849_example():
    # These are not real credentials: they come from the example in section 1.2 of RFC 5849.
    credential_values = (
        "dpf43f3p2l4k3l03",
        "kd94hf93k423kf44",
        "nnch734d00sl2jdk",
        "pfkkdhi9sl3r4s00",
    )
    oauth_params = {
        "oauth_consumer_key": credential_values[0],
        "oauth_token": credential_values[2],
        "oauth_signature_method": "HMAC-SHA1",
        "oauth_timestamp": "137131202",
        "oauth_nonce": "chapoH",
    }
    url = "http://Photos.example.net:80/photos?file=vacation.jpg&size=original"
    signature = TokenCredentials(*credential_values, digest="sha1").signature(
        "GET", url, oauth_params
    )
    assert signature == "MdpQcU8iPSUjWoN/UDMsK2sui9I="


def test_each_request_gets_new_signature_without_leaking_secrets():
    transport = make_signing_transport(
        CREDENTIALS, lambda request: request.headers["authorization"]
    )
    first_header, second_header = (
        transport(Request(ENDPOINT, {}, "{}", 9, {})) for _ in range(2)
    )
    oauth_params = {
        name: unquote(value)
        for name, value in re.findall(r'(\w+)="(.*?)"', first_header)
    }

    assert first_header != second_header and "hush" not in first_header + repr(
        CREDENTIALS
    )
    assert oauth_params.pop("realm") == "books"
    assert oauth_params.pop("oauth_signature") == CREDENTIALS.signature(
        "POST", ENDPOINT, oauth_params
    )
