"""Test the ``assaykit.llm`` command-line interface."""

from assaykit.llm.__main__ import QUERIES, main
from assaykit.sources.tables import read_table
from tests.support.rows import collect_sorted_rows


def test_runs_query_by_name(spark, sample_dir, tmp_path):
    main(["pseudonymized_documents", sample_dir, str(tmp_path / "result")])
    output_df = spark.read.parquet(str(tmp_path / "result"))
    assert collect_sorted_rows(output_df, "doc_id") == collect_sorted_rows(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert len(QUERIES) == 10
