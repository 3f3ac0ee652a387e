"""Queries that build the report sections from the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assaykit.assessment.inputs import read_actions, read_assessments, read_pillars
from assaykit.sources.tables import read_table
