"""Tests for the snapshot job's output tables and files, read without Spark where possible."""

import csv
import re
from html import escape
from html.parser import HTMLParser
from pathlib import Path

import pytest
from pyspark.errors import NumberFormatException
from pyspark.sql.functions import lit

from assaykit.assessment import conform
from assaykit.sources.tables import read_table
from tests.support.rows import (
    create_df,
)

SECTIONS = [
    *("cover", "scorecard", "top-recommendations", "action-lists"),
    *("pillars", "action-plan", "appendix"),
]


class TagNestingValidator(HTMLParser):
    """HTML parser that asserts all tags are closed and correctly nested."""

    def __init__(self, page):
        super().__init__()
        self.open = []
        self.feed(page)
        assert not self.open

    def handle_starttag(self, tag, attrs):
        if tag != "meta":
            self.open.append(tag)

    def handle_endtag(self, tag):
        assert self.open.pop() == tag


def read_html_pages(directory):
    return {
        path.name: path.read_bytes().decode()
        for path in Path(directory).rglob("*.html")
    }


def read_assessment_files(directory):
    return {
        path.name: path.read_bytes() for path in Path(directory).rglob("assessment_*")
    }


def extract_section(page, section_id):
    return re.search(rf'<section id="{section_id}">(.*?)</section>', page, re.DOTALL)[1]


def read_csv_records(path):
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.DictReader(file, strict=True))


def test_summary_without_count_columns_requires_pillar_totals(spark):
    summary_df = create_df(
        spark, "assessment_id bigint, pillar string, completion_percent double", []
    )
    with pytest.raises(ValueError, match="lacks total_controls, implemented_controls"):
        conform.resolve_pillar_scores(summary_df, totals=None)


def test_non_numeric_score_raises_instead_of_becoming_critical_finding(
    spark, awkward_dir
):
    controls_df = read_table(spark, awkward_dir, "controls_c")
    with pytest.raises(NumberFormatException):
        conform.conform_controls(
            controls_df.withColumn("score_percentage", lit("n/a")), "c"
        ).first()
