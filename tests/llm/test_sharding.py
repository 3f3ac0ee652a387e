"""Test shard assignment against a reference implementation that splits buckets recursively."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, lit, octet_length, when, xxhash64

from assaykit.llm.queries import extendible_shards
from assaykit.llm.sharding import SHARD_COLUMNS, ShardDirectory, write_shards
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
)
from tests.support.rows import create_df, sort_rows, collect_sorted_rows

ROWS = [(doc_id, generate_text(doc_id, 5 + doc_id % 90), "a") for doc_id in range(600)]


def split_shards_reference(entries, max_bytes, prefix=""):
    size = sum(size for _, _, size in entries)
    if size <= max_bytes or len({hash_bits for _, hash_bits, _ in entries}) == 1:
        return [
            (doc_id, int(f"1{prefix}", 2), len(prefix), size, size > max_bytes)
            for doc_id, _, _ in entries
        ]
    buckets = {
        prefix + bit: [entry for entry in entries if entry[1][len(prefix)] == bit]
        for bit in "01"
    }
    return [
        row
        for child_prefix, bucket in buckets.items()
        for row in split_shards_reference(bucket, max_bytes, child_prefix)
    ]


def assign_shards(docs, max_bytes):
    return ShardDirectory.build(docs, max_bytes).assign(docs)


@pytest.mark.parametrize("limit", [700, 9000, 10**9])
def test_only_oversized_buckets_split(spark, no_broadcasts, limit):
    docs = make_documents(spark, ROWS + EDGE_CASE_ROWS)
    hash_col = when(isnull("doc_id"), xxhash64("text")).otherwise(xxhash64("doc_id"))
    entries = [
        (doc_id, f"{hash_value % 2**64:064b}", len((text or "").encode()))
        for doc_id, hash_value, text in docs.select(
            "doc_id", hash_col, "text"
        ).collect()
    ]
    result = assign_shards(docs.withColumn("shard", lit("stale")), limit)

    assert result.columns == [*docs.columns, *SHARD_COLUMNS]
    assert collect_sorted_rows(result, "doc_id", *SHARD_COLUMNS) == sort_rows(
        split_shards_reference(entries, limit)
    )


def test_adding_documents_moves_existing_ones_only_to_child_shards(spark):
    before, after = (
        dict(
            collect_sorted_rows(
                assign_shards(make_documents(spark, rows), 9000), "doc_id", "shard"
            )
        )
        for rows in (ROWS[:500], ROWS)
    )
    assert all(
        f"{after[doc_id]:b}".startswith(f"{shard:b}")
        for doc_id, shard in before.items()
    )
    assert (
        0
        < sum(after[doc_id] != shard for doc_id, shard in before.items())
        < len(before)
    )


def test_many_null_ids_do_not_exceed_shard_size_limit(spark):
    null_id_rows = [(None, generate_text(1000 + i, 50), "a") for i in range(300)]
    shards = assign_shards(make_documents(spark, ROWS + null_id_rows), 9000).groupBy(
        "shard"
    )
    sizes = shards.agg(F.sum(octet_length("text")), count("*")).collect()
    assert max(size for _, size, _ in sizes) <= 9000
    assert sum(row_count for _, _, row_count in sizes) == len(ROWS + null_id_rows)


def test_texts_are_shuffled_once_regardless_of_directory_size(
    spark, no_broadcasts, capsys
):
    docs = create_df(spark, DOCUMENT_SCHEMA, ROWS)
    assign_shards(docs, 9000).explain("formatted")
    plan = capsys.readouterr().out
    assert len(re.findall(r"\) Exchange\nInput .*\b(?:row|text)#", plan)) == 1
    assert "Broadcast" not in plan


def test_writes_one_file_per_shard_and_preserves_rows(spark, large_scale, tmp_path):
    docs = make_documents(spark, ROWS + EDGE_CASE_ROWS)
    written = write_shards(docs, str(tmp_path / "shards"), 50_000)

    assert collect_sorted_rows(written.drop(*SHARD_COLUMNS)) == collect_sorted_rows(
        docs
    )
    partition_dirs = [path.parent.name for path in tmp_path.rglob("*.parquet")]
    assert sorted(partition_dirs) == sorted(
        {f"shard={shard}" for (shard,) in collect_sorted_rows(written, "shard")}
    )


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert write_shards(make_documents(spark, []), str(tmp_path / "shards")).isEmpty()


def test_sample_corpus_shards_are_within_size_limit(spark, sample_dir):
    shards = extendible_shards(spark, sample_dir).groupBy("shard_bytes", "oversized")
    sizes = shards.agg(F.sum(octet_length("text"))).collect()
    assert sizes and all(
        reported_bytes == actual_bytes and not is_oversized
        for reported_bytes, is_oversized, actual_bytes in sizes
    )
