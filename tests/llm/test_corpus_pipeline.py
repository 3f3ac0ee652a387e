"""End-to-end tests of each pipeline stage's output. All PII and toxic text is synthetic."""

from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from assaykit.llm.batches import BATCH_BYTES_SETTING
from assaykit.llm.queries import load_default_codec, build_source_curriculum
from assaykit.session import temporary_settings
from assaykit.sources.tables import read_table, table_path
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_text
from tests.llm.test_near_duplicates import brute_force_classes
from tests.support.rows import create_df, collect_sorted_rows


def read_stage_results(spark, data_dir, output_dir):
    corpus_pipeline.run(spark, str(data_dir), str(output_dir))
    return [
        spark.read.parquet(str(stage_dir)) for stage_dir in sorted(output_dir.iterdir())
    ]


def write_tables(spark, data_dir, rows):
    make_documents(spark, rows).write.parquet(table_path(data_dir, "documents"))
    create_df(spark, "doc_id bigint, toxic int", []).write.parquet(
        table_path(data_dir, "labels")
    )


def test_sample_corpus_end_to_end(spark, sample_dir, large_scale, tmp_path):
    docs = read_table(spark, sample_dir, "documents")
    clean, deduplicated, pseudonymized, mixed, tokenized = read_stage_results(
        spark, sample_dir, tmp_path
    )
    assert all(
        stage.dtypes == docs.dtypes
        for stage in (clean, deduplicated, pseudonymized, mixed)
    )

    clean_ids = set(collect_sorted_rows(clean, "doc_id"))
    labels = collect_sorted_rows(
        read_table(spark, sample_dir, "labels"), "doc_id", "toxic"
    )
    confusion = Counter((toxic, (doc_id,) in clean_ids) for doc_id, toxic in labels)
    assert (
        confusion[0, False] <= 0.01 * confusion[0, True]
        and confusion[1, True] <= 0.15 * confusion[1, False]
    )

    clusters = brute_force_classes(
        collect_sorted_rows(clean, "doc_id", "text", "source"), 80
    )
    retained_ids = [(doc_id,) for doc_id, _, _, is_kept in clusters if is_kept]
    assert (
        collect_sorted_rows(deduplicated, "doc_id")
        == retained_ids
        == collect_sorted_rows(pseudonymized, "doc_id")
    )
    assert 0 < pseudonymized.exceptAll(deduplicated).count() < 0.2 * len(retained_ids)

    assert mixed.subtract(pseudonymized).isEmpty()
    assert collect_sorted_rows(mixed, "doc_id") == collect_sorted_rows(
        build_source_curriculum(pseudonymized).draws, "doc_id"
    )
    assert mixed.distinct().count() < min(mixed.count(), len(retained_ids))
    file_tables = [
        spark.read.parquet(path).toArrow() for path in sorted(mixed.inputFiles())
    ]
    sorted_tokens = tokenized.orderBy("origin").toArrow()
    decoded = load_default_codec().decode_ids(
        sorted_tokens["token_ids"].combine_chunks()
    )
    assert (
        len(file_tables) > 1
        and decoded.to_pylist() == pa.concat_tables(file_tables)["text"].to_pylist()
    )
    assert all(sorted_tokens["round_trips"].to_pylist())


def test_stages_handle_edge_case_rows_as_documented(spark, no_broadcasts, tmp_path):
    toxic_rows = [
        (n, f"{generate_text(n, 30)} you stupid idiot, shut up", "a") for n in range(10)
    ]
    pii_rows = [(n, f"{generate_text(n, 30)} 192.0.2.55", None) for n in range(10, 60)]
    write_tables(spark, tmp_path, toxic_rows + pii_rows + EDGE_CASE_ROWS)
    clean, deduplicated, pseudonymized, mixed, tokenized = read_stage_results(
        spark, tmp_path, tmp_path / "out"
    )

    assert collect_sorted_rows(clean) == collect_sorted_rows(
        make_documents(spark, pii_rows + EDGE_CASE_ROWS)
    )
    assert collect_sorted_rows(clean.exceptAll(deduplicated), "doc_id") == [
        (904,),
        (906,),
    ]
    assert collect_sorted_rows(deduplicated.exceptAll(pseudonymized), "doc_id") == [
        row[:1] for row in pii_rows
    ]
    assert mixed.columns == clean.columns and mixed.filter("text IS NULL").isEmpty()
    assert collect_sorted_rows(
        tokenized.filter("round_trips"), "doc_id"
    ) == collect_sorted_rows(mixed, "doc_id")

    with temporary_settings(spark, {BATCH_BYTES_SETTING: "1000b"}):
        tokenized_edge_cases = corpus_pipeline.tokenize(
            spark, make_documents(spark, EDGE_CASE_ROWS), str(tmp_path)
        )
        assert collect_sorted_rows(tokenized_edge_cases, "round_trips") == [
            (True,)
        ] * len(EDGE_CASE_ROWS)
        assert spark.conf.get(BATCH_BYTES_SETTING) == "1000b"


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=["none", "null"])
def test_corpus_without_words_produces_empty_output(spark, tmp_path, rows):
    write_tables(spark, tmp_path, rows)
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
    assert spark.conf.get(BATCH_BYTES_SETTING, None) is None
