"""Approximate counterparts of the distinct-editor and edit-count reports.

Their results are estimates, so they carry no SQL statement; the test suite checks them
against the exact reports within the stated error bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revscope.operators import approx, editors
from revscope.plans import tables


def approx_editors_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_editors_per_category(tables.revisions(spark, tables_dir))


def approx_top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_categories(tables.revisions(spark, tables_dir))


def approx_daily_distinct_editors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_daily_distinct_editors(tables.revisions(spark, tables_dir))


def approx_edit_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of edits per registered editor."""
    per_editor = editors.edits_per_editor(tables.revisions(spark, tables_dir))
    return approx.approx_quantiles(per_editor, "n_edits")
