"""The edit-history reports and the intermediate tables they are built from.

Each function takes a Spark session and a tables folder and returns a lazy ``DataFrame``.
The ``*_SQL`` constants state the same results in SQL over the raw tables (DuckDB dialect)
for the test suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revscope.operators import articles, categories, editors, ranking, timeline
from revscope.plans import tables
from revscope.plans.revisions import REVISIONS_CTE
from revscope.sources.report_files import read_csv, write_wide_csv

# Categories of the wide distinct-editor report, in column order.
WIDE_CATEGORIES = ("Biographies_of_the_living", "Geopolitics", "Stub_articles", "Disputed_boundaries")

REPORT_CTES = REVISIONS_CTE + """
, pairs AS (
    SELECT DISTINCT editor, category
    FROM (SELECT editor, unnest(categories) AS category FROM revisions)
), per_editor AS (
    SELECT editor, count(*) AS n_categories FROM pairs GROUP BY editor
), per_category AS (
    SELECT category, count(*) AS n_editors FROM pairs GROUP BY category
), registered AS (
    SELECT * FROM revisions WHERE NOT is_anonymous
), per_registered AS (
    SELECT editor, count(*) AS n_edits FROM registered GROUP BY editor
), per_title AS (
    SELECT title, count(*) AS n_edits FROM revisions GROUP BY title
), top_titles AS (
    SELECT title, n_edits FROM per_title ORDER BY n_edits DESC, title LIMIT 20
), top_registered AS (
    SELECT editor, n_edits FROM per_registered ORDER BY n_edits DESC, editor LIMIT 20
)
"""

EDITOR_CATEGORY_PAIRS_SQL = REPORT_CTES + "SELECT editor, category FROM pairs"
CATEGORIES_PER_EDITOR_SQL = REPORT_CTES + "SELECT editor, n_categories FROM per_editor"
EDITORS_PER_CATEGORY_SQL = REPORT_CTES + "SELECT category, n_editors FROM per_category"
TOP_CATEGORIES_SQL = REPORT_CTES + """
SELECT category, n_editors FROM per_category ORDER BY n_editors DESC, category LIMIT 20
"""
EDITOR_BREADTH_SHARE_SQL = REPORT_CTES + """
SELECT CAST(count(*) FILTER (WHERE n_categories <= 3) AS DOUBLE) / nullif(count(*), 0) AS narrow_share,
       1 - CAST(count(*) FILTER (WHERE n_categories <= 3) AS DOUBLE) / nullif(count(*), 0) AS broad_share
FROM per_editor
"""
EDITOR_CATEGORY_LISTS_SQL = REPORT_CTES + """
SELECT editor, array_to_string(list_sort(list(category)), ' ') AS categories FROM pairs GROUP BY editor
"""
EDITS_PER_ARTICLE_SQL = REPORT_CTES + "SELECT title, n_edits FROM per_title"
TOP_ARTICLES_SQL = REPORT_CTES + "SELECT title, n_edits FROM top_titles"
ARTICLE_CATEGORIES_SQL = REPORT_CTES + """
SELECT title,
       coalesce(list_sort(list(DISTINCT category) FILTER (WHERE category IS NOT NULL)), []) AS categories
FROM (SELECT title, unnest(CASE WHEN len(categories) = 0 THEN [NULL] ELSE categories END) AS category
      FROM revisions)
GROUP BY title
"""
TOP_ARTICLE_CATEGORIES_SQL = REPORT_CTES + """
SELECT category, count(*) AS n_articles
FROM (SELECT DISTINCT r.title, unnest(r.categories) AS category
      FROM revisions r SEMI JOIN top_titles t ON r.title = t.title)
GROUP BY category
"""
TOP_ARTICLE_CATEGORIES_LEGACY_SQL = REPORT_CTES + """
, lists AS (
    SELECT t.title, unnest(r.categories) AS category
    FROM top_titles t JOIN revisions r ON r.title = t.title WHERE t.n_edits = 1
    UNION ALL
    SELECT DISTINCT t.title, unnest(r.categories) AS category
    FROM top_titles t JOIN revisions r ON r.title = t.title WHERE t.n_edits > 1
    UNION ALL
    SELECT title, '' AS category FROM top_titles
)
SELECT category, count(*) AS n_articles FROM lists GROUP BY category
"""
EDITS_PER_EDITOR_SQL = REPORT_CTES + "SELECT editor, n_edits FROM per_registered"
TOP_EDITORS_SQL = REPORT_CTES + "SELECT editor, n_edits FROM top_registered"
MEAN_EDITS_PER_EDITOR_SQL = REPORT_CTES + """
SELECT count(*) AS n_editors, CAST(coalesce(sum(n_edits), 0) AS BIGINT) AS n_edits,
       CAST(sum(n_edits) AS DOUBLE) / nullif(count(*), 0) AS mean_edits
FROM per_registered
"""
BAND_COUNTS_FRAGMENT = """
       count(*) FILTER (WHERE n_edits BETWEEN 1 AND 5) AS edits_1_5,
       count(*) FILTER (WHERE n_edits BETWEEN 6 AND 10) AS edits_6_10,
       count(*) FILTER (WHERE n_edits BETWEEN 11 AND 15) AS edits_11_15,
       count(*) FILTER (WHERE n_edits BETWEEN 16 AND 20) AS edits_16_20,
       count(*) FILTER (WHERE n_edits BETWEEN 21 AND 25) AS edits_21_25,
       count(*) FILTER (WHERE n_edits BETWEEN 26 AND 30) AS edits_26_30,
       count(*) FILTER (WHERE n_edits > 30) AS edits_31_plus,
       CAST(sum(n_edits) AS DOUBLE) / nullif(count(*), 0) AS mean_edits"""
EDITOR_ACTIVITY_SUMMARY_SQL = REPORT_CTES + f"""
SELECT CAST(2015 AS INTEGER) AS year, {BAND_COUNTS_FRAGMENT}
FROM per_registered
"""
EDITOR_ACTIVITY_BUCKETS_SQL = REPORT_CTES + """
SELECT editor, n_edits,
       CASE WHEN n_edits <= 5 THEN '1-5' WHEN n_edits <= 10 THEN '6-10' WHEN n_edits <= 15 THEN '11-15'
            WHEN n_edits <= 20 THEN '16-20' WHEN n_edits <= 25 THEN '21-25' WHEN n_edits <= 30 THEN '26-30'
            ELSE '31+' END AS bucket
FROM per_registered
"""
ANONYMOUS_SHARE_SQL = REPORT_CTES + """
SELECT CAST(2015 AS INTEGER) AS year,
       CAST(count(*) FILTER (WHERE is_anonymous) AS DOUBLE) / nullif(count(*), 0) AS anonymous_share,
       1 - CAST(count(*) FILTER (WHERE is_anonymous) AS DOUBLE) / nullif(count(*), 0) AS registered_share
FROM revisions
"""
DAILY_EDITS_SQL = REPORT_CTES + "SELECT edit_date, count(*) AS n_edits FROM registered GROUP BY edit_date"
TOPIC_DAILY_EDITS_SQL = REPORT_CTES + """
SELECT edit_date, count(*) AS n_edits FROM revisions
WHERE len(list_filter(categories, lambda c: contains(c, 'politic'))) > 0
GROUP BY edit_date
"""
TOP_EDITOR_DAILY_EDITS_SQL = REPORT_CTES + """
SELECT edit_date, editor, count(*) AS n_edits
FROM registered SEMI JOIN top_registered USING (editor)
GROUP BY edit_date, editor
"""
COUNTS_WIDE_SQL = REPORT_CTES + """
SELECT CAST(2015 AS INTEGER) AS year,
       coalesce(max(n_editors) FILTER (WHERE category = 'Biographies_of_the_living'), 0) AS Biographies_of_the_living,
       coalesce(max(n_editors) FILTER (WHERE category = 'Geopolitics'), 0) AS Geopolitics,
       coalesce(max(n_editors) FILTER (WHERE category = 'Stub_articles'), 0) AS Stub_articles,
       coalesce(max(n_editors) FILTER (WHERE category = 'Disputed_boundaries'), 0) AS Disputed_boundaries
FROM per_category
"""


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return categories.editor_category_pairs(tables.revisions(spark, tables_dir))


def editor_category_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pairs(spark, tables_dir)


def categories_per_editor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return categories.categories_per_editor(_pairs(spark, tables_dir))


def editors_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return categories.editors_per_category(_pairs(spark, tables_dir))


def top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 categories that drew the most distinct editors."""
    return categories.top_categories(_pairs(spark, tables_dir))


def editor_breadth_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return categories.editor_breadth_share(_pairs(spark, tables_dir))


def editor_category_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return categories.editor_category_lists(_pairs(spark, tables_dir))


def edits_per_article(spark: SparkSession, tables_dir: str) -> DataFrame:
    return articles.edits_per_article(tables.revisions(spark, tables_dir))


def top_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return articles.top_articles(tables.revisions(spark, tables_dir))


def article_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return articles.article_categories(tables.revisions(spark, tables_dir))


def top_article_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return articles.top_article_categories(tables.revisions(spark, tables_dir))


def top_article_categories_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return articles.top_article_categories_legacy(tables.revisions(spark, tables_dir))


def edits_per_editor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return editors.edits_per_editor(tables.revisions(spark, tables_dir))


def top_editors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return editors.top_editors(tables.revisions(spark, tables_dir))


def mean_edits_per_editor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return editors.mean_edits_per_editor(edits_per_editor(spark, tables_dir))


def editor_activity_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return editors.editor_activity_buckets(edits_per_editor(spark, tables_dir))


def editor_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return editors.editor_activity_summary(edits_per_editor(spark, tables_dir))


def anonymous_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return editors.anonymous_share(tables.revisions(spark, tables_dir))


def daily_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.daily_edits(tables.revisions(spark, tables_dir))


def topic_daily_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.topic_daily_edits(tables.revisions(spark, tables_dir))


def top_editor_daily_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.top_editor_daily_edits(tables.revisions(spark, tables_dir))


def counts_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct editors of the listed categories as one wide row, written as ``YEAR;key`` text.

    The row is written to a fresh folder under the checkpoint directory and read back.
    """
    per_category = categories.editors_per_category(_pairs(spark, tables_dir))
    wide = ranking.counts_wide(per_category, "category", "n_editors", WIDE_CATEGORIES)
    out = tables.fresh_folder(spark, "counts_wide")
    write_wide_csv(wide, out)
    schema = "year int, " + ", ".join(f"{c} bigint" for c in WIDE_CATEGORIES)
    return read_csv(spark, out, schema, header=True)
