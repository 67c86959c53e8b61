"""Reading external count lists and saved reports, pairing them, and checking our counts.

Each function takes a Spark session and a tables folder. The ``*_SQL`` constants state the
same results in SQL over the raw tables (DuckDB dialect) for the test suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revscope.operators import articles, editors, validation
from revscope.plans import tables
from revscope.plans.reports import REPORT_CTES
from revscope.sources.counts import (
    read_external_article_counts as _external_articles,
    read_external_editor_counts as _external_editors,
    read_saved_reports as _saved_reports,
)

# Saved report names and the key each one ranks.
ARTICLES_REPORT = "articles_by_edits"
EDITORS_REPORT = "editors_by_edits"

_FIELDS = "string_split(regexp_replace(line, ';+$', ''), ';')"

READ_EXTERNAL_ARTICLE_COUNTS_SQL = f"""
SELECT f[2] AS title, f[5] AS external_value
FROM (SELECT {_FIELDS} AS f FROM ext_article_counts) WHERE len(f) >= 5
"""

READ_EXTERNAL_EDITOR_COUNTS_SQL = f"""
SELECT f[2] AS editor, f[3] AS external_value
FROM (SELECT {_FIELDS} AS f FROM ext_editor_counts) WHERE len(f) > 2
"""

READ_SAVED_REPORTS_SQL = r"""
SELECT run_id, report, run_at,
       regexp_extract(line, '^\((.*),([0-9]+)\)$', 1) AS key,
       CAST(regexp_extract(line, '^\((.*),([0-9]+)\)$', 2) AS BIGINT) AS n
FROM report_lines WHERE regexp_matches(line, '^\((.*),([0-9]+)\)$')
"""

VALIDATE_ARTICLES_SQL = f"""
WITH ext AS ({READ_EXTERNAL_ARTICLE_COUNTS_SQL}), saved AS ({READ_SAVED_REPORTS_SQL})
SELECT s.run_id, e.title, e.external_value, s.n AS n_edits
FROM ext e JOIN saved s ON s.report = 'articles_by_edits' AND s.key = e.title
"""

VALIDATE_EDITORS_SQL = f"""
WITH ext AS ({READ_EXTERNAL_EDITOR_COUNTS_SQL}), saved AS ({READ_SAVED_REPORTS_SQL})
SELECT s.run_id, e.editor, s.n AS n_edits, e.external_value
FROM saved s JOIN ext e ON s.report = 'editors_by_edits' AND s.key = e.editor
"""

REPORT_RUN_CHANGES_SQL = f"""
WITH saved AS ({READ_SAVED_REPORTS_SQL}), keys AS (
    SELECT report, run_id, key, max(n) AS n FROM saved GROUP BY ALL
), placed AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY report, run_id ORDER BY n DESC, key) AS INTEGER) AS place FROM keys
), runs AS (
    SELECT report, run_id, lag(run_id) OVER (PARTITION BY report ORDER BY max(run_at), run_id) AS previous
    FROM saved GROUP BY report, run_id
), compared AS (
    SELECT r.run_id, report, key, place, NULL AS previous_place
    FROM runs r JOIN placed p USING (report, run_id) WHERE previous IS NOT NULL
    UNION ALL
    SELECT r.run_id, r.report, key, NULL, place FROM runs r JOIN placed p ON p.report = r.report AND p.run_id = r.previous
), places AS (
    SELECT run_id, report, key, max(place) AS place, CAST(max(previous_place) AS INTEGER) AS previous_place
    FROM compared GROUP BY ALL
)
SELECT *, CASE WHEN previous_place IS NULL THEN 'entered' WHEN place IS NULL THEN 'left'
               WHEN place < previous_place THEN 'up' WHEN place > previous_place THEN 'down' ELSE 'same' END AS status
FROM places
"""

_VERDICT = """
       CASE WHEN o.n_edits IS NULL THEN 'missing_ours'
            WHEN e.external_value IS NULL THEN 'missing_external'
            WHEN NOT regexp_full_match(e.external_value, '[0-9]+') THEN 'unparsable'
            WHEN TRY_CAST(e.external_value AS HUGEINT) = o.n_edits THEN 'match'
            ELSE 'differs' END AS status"""

COMPARE_ARTICLE_COUNTS_SQL = REPORT_CTES + f"""
, ext AS ({READ_EXTERNAL_ARTICLE_COUNTS_SQL})
SELECT coalesce(e.title, o.title) AS title, e.external_value, o.n_edits, {_VERDICT}
FROM ext e FULL OUTER JOIN per_title o ON e.title = o.title
"""

COMPARE_EDITOR_COUNTS_SQL = REPORT_CTES + f"""
, ext AS ({READ_EXTERNAL_EDITOR_COUNTS_SQL})
SELECT coalesce(e.editor, o.editor) AS editor, e.external_value, o.n_edits, {_VERDICT}
FROM ext e FULL OUTER JOIN per_registered o ON e.editor = o.editor
"""


def read_external_article_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _external_articles(tables.load(spark, tables_dir, tables.EXTERNAL_ARTICLES))


def read_external_editor_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _external_editors(tables.load(spark, tables_dir, tables.EXTERNAL_EDITORS))


def read_saved_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _saved_reports(tables.load(spark, tables_dir, tables.REPORT_LINES))


def report_run_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which keys entered, left, rose or fell in every saved report since the run before."""
    return validation.report_run_changes(read_saved_reports(spark, tables_dir))


def validate_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """External article counts beside the saved article report's counts, by exact title."""
    external = read_external_article_counts(spark, tables_dir)
    saved = validation.saved_report(read_saved_reports(spark, tables_dir), ARTICLES_REPORT, "title")
    paired = validation.pair_counts(external, saved, "title")
    return paired.select("run_id", "title", "external_value", "n_edits")


def validate_editors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved editor report counts beside the external editor counts, by exact name."""
    saved = validation.saved_report(read_saved_reports(spark, tables_dir), EDITORS_REPORT, "editor")
    external = read_external_editor_counts(spark, tables_dir)
    paired = validation.pair_counts(saved, external, "editor")
    return paired.select("run_id", "editor", "n_edits", "external_value")


def compare_article_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    ours = articles.edits_per_article(tables.revisions(spark, tables_dir))
    return validation.compare_counts(ours, read_external_article_counts(spark, tables_dir), "title")


def compare_editor_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    ours = editors.edits_per_editor(tables.revisions(spark, tables_dir))
    return validation.compare_counts(ours, read_external_editor_counts(spark, tables_dir), "editor")
