"""Write a report in one of the job's text layouts and read it back.

Both round trips must give back exactly the rows written: tuple text keeps keys with commas
(the reader splits at the last comma), and ``;`` text keeps names holding ``;``, ``,`` or
quotes (the writer quotes them) and NULL dates (an empty field).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revscope.operators import articles, timeline
from revscope.plans import tables
from revscope.plans.reports import REPORT_CTES
from revscope.sources.report_files import read_csv, read_tuple_text, write_csv, write_tuple_text

TOP_EDITOR_DAILY_SCHEMA = "edit_date date, editor string, n_edits bigint"

TUPLE_TEXT_ROUNDTRIP_SQL = REPORT_CTES + "SELECT title, n_edits FROM top_titles"
CSV_ROUNDTRIP_SQL = REPORT_CTES + """
SELECT edit_date, editor, count(*) AS n_edits
FROM registered SEMI JOIN top_registered USING (editor)
GROUP BY edit_date, editor
"""


def tuple_text_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top articles written as ``(title,count)`` lines to a fresh folder, then read back."""
    top = articles.top_articles(tables.revisions(spark, tables_dir))
    out = tables.fresh_folder(spark, "tuple_text_roundtrip")
    write_tuple_text(top, out, partitions=1)
    return read_tuple_text(spark, out, key="title", value="n_edits")


def csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top editors' daily counts written as ``;`` text to a fresh folder, then read back."""
    daily = timeline.top_editor_daily_edits(tables.revisions(spark, tables_dir))
    out = tables.fresh_folder(spark, "csv_roundtrip")
    write_csv(daily, out)
    # The format reads an empty name back as NULL; names are never NULL.
    return read_csv(spark, out, TOP_EDITOR_DAILY_SCHEMA).fillna("", ["editor"])
