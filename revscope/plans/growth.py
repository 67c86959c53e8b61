"""Queries over the growth of the encyclopedia and over what its articles lack.

Each function takes a Spark session and a tables folder. The ``*_SQL`` constants state the
same results in SQL over the raw tables (DuckDB dialect) for the test suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.functions.columns import first_lines, without_leading_newlines
from revscope.operators import growth
from revscope.plans import tables
from revscope.plans.histories import ALL_REVISIONS_CTE, DELIVERY, categorized_revisions
from revscope.plans.revisions import REVISIONS_CTE, full_columns_sql

_LAST = "QUALIFY row_number() OVER (PARTITION BY title, rev_id ORDER BY landed_at DESC, source_file DESC, record DESC) = 1"

_FULL_CTE = REVISIONS_CTE + f"""
, _full AS (SELECT *, {full_columns_sql()} FROM revisions WHERE rev_id IS NOT NULL)
"""

CATEGORY_MEMBERSHIP_CHANGES_SQL = ALL_REVISIONS_CTE + f"""
, kept AS (
    SELECT title, rev_id, date_trunc('month', edit_date) AS month, categories FROM revisions
    WHERE rev_id IS NOT NULL AND edit_date IS NOT NULL AND coalesce(_lines[2], '') NOT IN ('', chr(13))
    {_LAST}
), months AS (SELECT DISTINCT month FROM kept
), states AS (
    SELECT m.month, title, arg_max(categories, rev_id) AS categories
    FROM months m JOIN kept k ON k.month <= m.month GROUP BY m.month, title
), carried AS (SELECT DISTINCT month, title, unnest(categories) AS category FROM states
), numbered AS (SELECT month, row_number() OVER (ORDER BY month) AS nth FROM months
), held AS (SELECT nth, title, category FROM carried JOIN numbered USING (month)
), changes AS (
    SELECT coalesce(a.nth, b.nth + 1) AS nth, coalesce(a.category, b.category) AS category,
           count(*) FILTER (b.nth IS NULL) AS n_joined, count(*) FILTER (a.nth IS NULL) AS n_left
    FROM held a FULL JOIN held b ON a.nth = b.nth + 1 AND a.title = b.title AND a.category = b.category
    GROUP BY ALL HAVING n_joined + n_left > 0
), sizes AS (SELECT nth, category, count(*) AS n FROM held GROUP BY ALL)
SELECT CAST(month AS DATE) AS month, category, n_joined, n_left, coalesce(n, 0) AS n_articles
FROM changes JOIN numbered USING (nth) LEFT JOIN sizes USING (nth, category)
"""

MONTHLY_GROWTH_REPORT_SQL = _FULL_CTE + f"""
, kept AS (
    SELECT title, rev_id, date_trunc('month', edit_date) AS month, TRY_CAST(_words AS BIGINT) AS words FROM _full
    WHERE edit_date IS NOT NULL {_LAST}
), months AS (
    SELECT unnest(generate_series(min(month)::TIMESTAMP, max(month)::TIMESTAMP, INTERVAL 1 MONTH)) AS month FROM kept
), states AS (
    SELECT m.month, title, arg_max(words, rev_id) FILTER (words IS NOT NULL) AS words,
           count(*) FILTER (k.month = m.month) AS n_edits, min(k.month) = m.month AS new
    FROM months m JOIN kept k ON k.month <= m.month GROUP BY m.month, title
)
SELECT CAST(month AS DATE) AS month, CAST(sum(n_edits) AS BIGINT) AS n_edits, count(*) FILTER (new) AS n_new,
       count(*) AS n_articles, CAST(coalesce(sum(words), 0) AS BIGINT) AS n_words
FROM states GROUP BY month
"""

EXTERNAL_SITE_SPREAD_SQL = _FULL_CTE + f"""
, kept AS (
    SELECT title, rev_id, editor, external_links FROM _full WHERE external_links IS NOT NULL {_LAST}
), cited AS (
    SELECT title, rev_id, editor,
           lower(regexp_extract(regexp_replace(unnest(external_links), '^[A-Za-z]+://', ''), '^[^/?#:]*')) AS site
    FROM kept
), spread AS (
    SELECT site, title, arg_min(editor, rev_id) AS editor, max(rev_id) AS rev_id FROM cited WHERE site <> '' GROUP BY ALL
), newest AS (SELECT title, max(rev_id) AS last FROM kept GROUP BY title)
SELECT site, count(*) AS n_articles, count(*) FILTER (rev_id = last) AS n_articles_now, count(DISTINCT editor) AS n_editors
FROM spread JOIN newest USING (title) GROUP BY site
"""

ARTICLES_NEEDING_UPKEEP_SQL = _FULL_CTE + """
, latest AS (
    SELECT title, coalesce(main_links, []) AS main_links, len(categories) = 0 AS is_uncategorized,
           coalesce(len(external_links), 0) = 0 AS is_unsourced
    FROM _full WHERE len(_lines) > 1
    QUALIFY row_number() OVER (PARTITION BY title ORDER BY rev_id DESC, landed_at DESC, source_file DESC, record DESC) = 1
), links AS (
    SELECT title, link FROM (SELECT title, unnest(main_links) AS link FROM latest)
    WHERE link <> title AND link IN (SELECT title FROM latest)
), judged AS (
    SELECT title, title NOT IN (SELECT link FROM links) AS is_orphan, title NOT IN (SELECT title FROM links) AS is_dead_end,
           is_uncategorized, is_unsourced
    FROM latest
)
SELECT * FROM judged WHERE is_orphan OR is_dead_end OR is_uncategorized OR is_unsourced
"""


def _full_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.revisions(spark, tables_dir, full=True, carry=DELIVERY).where("rev_id IS NOT NULL")


def category_membership_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles that joined and left each category, month by month, over the dump and the watched articles."""
    return growth.category_membership_changes(categorized_revisions(spark, tables_dir).where("edit_date IS NOT NULL"))


def monthly_growth_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits, new articles, and the number and words of all articles at every month's end."""
    return growth.monthly_growth(_full_revisions(spark, tables_dir).where("edit_date IS NOT NULL"))


def external_site_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far every external web site has spread over articles, which shows link spam."""
    return growth.external_site_spread(_full_revisions(spark, tables_dir).where("external_links IS NOT NULL"))


def articles_needing_upkeep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Existing articles without links, categories or sources; bare headers are no articles."""
    second_line = first_lines(without_leading_newlines("record"))[1]
    return growth.articles_needing_upkeep(_full_revisions(spark, tables_dir).where(second_line.isNotNull()))
