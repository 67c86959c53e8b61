"""Further edit-history analytics: per-day and per-month mixes, per-group rankings, tenure.

Each function takes a Spark session and a tables folder. The ``*_SQL`` constants state the
same results in SQL over the raw tables (DuckDB dialect) for the test suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revscope.operators import articles, editors, timeline
from revscope.plans import tables
from revscope.plans.reports import BAND_COUNTS_FRAGMENT
from revscope.plans.revisions import REVISIONS_CTE

DAILY_ANONYMOUS_SHARE_SQL = REVISIONS_CTE + """
SELECT edit_date, count(*) AS n_edits, count(*) FILTER (WHERE is_anonymous) AS n_anonymous,
       CAST(count(*) FILTER (WHERE is_anonymous) AS DOUBLE) / count(*) AS anonymous_share
FROM revisions GROUP BY edit_date
"""

MONTHLY_EDITS_BY_KIND_SQL = REVISIONS_CTE + """
SELECT CAST(date_trunc('month', edit_date) AS DATE) AS month,
       count(*) FILTER (WHERE is_anonymous) AS n_anonymous,
       count(*) FILTER (WHERE NOT is_anonymous) AS n_registered,
       count(DISTINCT editor) FILTER (WHERE is_anonymous) AS n_anonymous_editors,
       count(DISTINCT editor) FILTER (WHERE NOT is_anonymous) AS n_registered_editors
FROM revisions GROUP BY 1
"""

DISTINCT_EDITORS_PER_ARTICLE_SQL = REVISIONS_CTE + """
SELECT title, count(*) AS n_edits, count(DISTINCT editor) AS n_editors,
       count(*) FILTER (WHERE is_anonymous) AS n_anonymous_edits
FROM revisions GROUP BY title
"""

TOP_ARTICLES_PER_CATEGORY_SQL = REVISIONS_CTE + """
, carried AS (
    SELECT title, unnest(list_distinct(categories)) AS category FROM revisions
), counts AS (
    SELECT category, title, count(*) AS n_edits FROM carried GROUP BY category, title
), ranked AS (
    SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY n_edits DESC, title) AS INTEGER) AS rank,
           title, n_edits
    FROM counts
)
SELECT * FROM ranked WHERE rank <= 20
"""

TOP_EDITORS_PER_ARTICLE_SQL = REVISIONS_CTE + """
, counts AS (
    SELECT title, editor, count(*) AS n_edits FROM revisions GROUP BY title, editor
), ranked AS (
    SELECT title, CAST(row_number() OVER (PARTITION BY title ORDER BY n_edits DESC, editor) AS INTEGER) AS rank,
           editor, n_edits
    FROM counts
)
SELECT * FROM ranked WHERE rank <= 20
"""

EDITOR_TENURE_SQL = REVISIONS_CTE + """
SELECT editor, starts_with(editor, 'ip:') AS is_anonymous, count(*) AS n_edits,
       min(edit_date) AS first_date, max(edit_date) AS last_date,
       count(DISTINCT edit_date) AS active_days
FROM revisions GROUP BY editor
"""

ARTICLE_CATEGORY_HISTORY_SQL = REVISIONS_CTE + """
SELECT title, category, min(edit_date) AS first_date, max(edit_date) AS last_date, count(*) AS n_revisions
FROM (SELECT title, edit_date, unnest(list_distinct(categories)) AS category FROM revisions)
GROUP BY title, category
"""

TOPIC_CATEGORY_DAILY_EDITS_SQL = REVISIONS_CTE + """
SELECT edit_date, category, count(*) AS n_edits
FROM (SELECT edit_date, unnest(list_distinct(categories)) AS category FROM revisions)
WHERE contains(category, 'politic')
GROUP BY edit_date, category
"""

YEARLY_ACTIVITY_SUMMARY_SQL = REVISIONS_CTE + f"""
, per_editor AS (
    SELECT CAST(year(edit_date) AS INTEGER) AS year, editor, count(*) AS n_edits
    FROM revisions WHERE NOT is_anonymous AND edit_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT year, {BAND_COUNTS_FRAGMENT}
FROM per_editor GROUP BY year
"""


def daily_anonymous_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.daily_anonymous_share(tables.revisions(spark, tables_dir))


def monthly_edits_by_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.monthly_edits_by_kind(tables.revisions(spark, tables_dir))


def distinct_editors_per_article(spark: SparkSession, tables_dir: str) -> DataFrame:
    return articles.distinct_editors_per_article(tables.revisions(spark, tables_dir))


def top_articles_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return articles.top_articles_per_category(tables.revisions(spark, tables_dir))


def top_editors_per_article(spark: SparkSession, tables_dir: str) -> DataFrame:
    return articles.top_editors_per_article(tables.revisions(spark, tables_dir))


def editor_tenure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return editors.editor_tenure(tables.revisions(spark, tables_dir))


def article_category_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return articles.article_category_history(tables.revisions(spark, tables_dir))


def topic_category_daily_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.topic_category_daily_edits(tables.revisions(spark, tables_dir))


def yearly_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return editors.yearly_activity_summary(tables.revisions(spark, tables_dir))
