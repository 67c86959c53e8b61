"""Queries over article and editor histories: reverts, sessions, contributions, cohorts.

Each function takes a Spark session and a tables folder. The ``*_SQL`` constants state the
same results in SQL over the raw tables (DuckDB dialect) for the test suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.functions.columns import first_lines, without_leading_newlines
from revscope.operators import histories
from revscope.plans import tables
from revscope.plans.revisions import REVISIONS_CTE, full_columns_sql
from revscope.sources.dump import parse_revisions

DELIVERY = ("landed_at", "source_file", "record")

_LATEST_CTE = REVISIONS_CTE + f"""
, _full AS (
    SELECT *, {full_columns_sql()} FROM revisions
), _counted AS (
    SELECT *, TRY_CAST(_words AS BIGINT) AS word_count FROM _full
), latest AS (
    SELECT title, article_id, rev_id, ts, editor, categories, main_links, templates, word_count
    FROM _counted WHERE rev_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY title ORDER BY rev_id DESC, landed_at DESC, source_file DESC, record DESC) = 1
)
"""

CURRENT_ARTICLES_SQL = _LATEST_CTE + "SELECT * FROM latest"

MISSING_ARTICLES_SQL = _LATEST_CTE + """
SELECT link AS title, count(DISTINCT title) AS n_articles
FROM (SELECT title, unnest(main_links) AS link FROM latest)
WHERE link NOT IN (SELECT title FROM revisions)
GROUP BY link
"""

EDITOR_WORD_CONTRIBUTIONS_SQL = _LATEST_CTE + """
, kept AS (
    SELECT title, rev_id, editor, word_count FROM _counted WHERE rev_id IS NOT NULL AND word_count IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY title, rev_id ORDER BY landed_at DESC, source_file DESC, record DESC) = 1
), changes AS (
    SELECT editor, word_count - coalesce(lag(word_count) OVER (PARTITION BY title ORDER BY rev_id), 0) AS change FROM kept
)
SELECT editor, count(*) AS n_revisions, CAST(sum(greatest(change, 0)) AS BIGINT) AS words_added,
       CAST(sum(greatest(-change, 0)) AS BIGINT) AS words_removed
FROM changes GROUP BY editor
"""

# Revisions of both dumps.
ALL_REVISIONS_CTE = REVISIONS_CTE.replace(
    "FROM revision_dump", "FROM (SELECT * FROM revision_dump UNION ALL BY NAME SELECT * FROM watch_dump)"
)

_REVERTS_CTE = ALL_REVISIONS_CTE + """
, kept AS (
    SELECT title, rev_id, ts, editor, list_sort(list_distinct(categories)) AS state FROM revisions
    WHERE rev_id IS NOT NULL AND ts IS NOT NULL AND coalesce(_lines[2], '') NOT IN ('', chr(13))
    QUALIFY row_number() OVER (PARTITION BY title, rev_id ORDER BY landed_at DESC, source_file DESC, record DESC) = 1
), placed AS (
    SELECT *, row_number() OVER history AS place, lag(state) OVER history AS before FROM kept
    WINDOW history AS (PARTITION BY title ORDER BY ts, rev_id)
), paired AS (
    SELECT *, lag(rev_id) OVER alike AS restored_rev_id, lag(ts) OVER alike AS restored_ts, lag(place) OVER alike AS restored_place
    FROM placed WINDOW alike AS (PARTITION BY title, state ORDER BY ts, rev_id)
), reverts AS (
    SELECT * FROM paired WHERE before <> state AND ts <= restored_ts + INTERVAL 24 HOUR
)
"""

ARTICLE_REVERT_CANDIDATES_SQL = _REVERTS_CTE + """
SELECT title, rev_id, ts, editor, restored_rev_id, place - restored_place - 1 AS n_undone FROM reverts
"""

EDIT_WAR_PAIRS_SQL = _REVERTS_CTE + """
, undone AS (
    SELECT r.title, r.editor, u.editor AS undone_editor, count(DISTINCT r.rev_id) AS n_times
    FROM reverts r JOIN placed u
      ON u.title = r.title AND u.place > r.restored_place AND u.place < r.place AND u.editor <> r.editor
    GROUP BY ALL
)
SELECT u.*, coalesce(v.n_times, 0) AS n_returned
FROM undone u LEFT JOIN undone v ON v.title = u.title AND v.editor = u.undone_editor AND v.undone_editor = u.editor
"""

EDIT_SESSIONS_SQL = REVISIONS_CTE + """
, marked AS (
    SELECT editor, ts, title,
           CASE WHEN ts <= lag(ts) OVER (PARTITION BY editor ORDER BY ts) + INTERVAL 60 MINUTE THEN 0 ELSE 1 END AS starts
    FROM revisions WHERE ts IS NOT NULL
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY editor ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT editor, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_edits, count(DISTINCT title) AS n_titles
FROM numbered GROUP BY editor, session
"""

EDITOR_CATEGORY_AFFINITY_SQL = REVISIONS_CTE + """
, registered AS (
    SELECT editor, list_distinct(categories) AS categories FROM revisions WHERE NOT is_anonymous
), counts AS (
    SELECT editor, category, count(*) AS n_edits
    FROM (SELECT editor, unnest(categories) AS category FROM registered) GROUP BY ALL
), totals AS (SELECT editor, count(*) AS n FROM registered GROUP BY editor)
SELECT editor, CAST(row_number() OVER (PARTITION BY editor ORDER BY n_edits DESC, category) AS INTEGER) AS rank,
       category, n_edits, n_edits / n AS share
FROM counts JOIN totals USING (editor)
QUALIFY rank <= 20
"""

EDITOR_RETENTION_COHORTS_SQL = REVISIONS_CTE + """
, active AS (
    SELECT DISTINCT editor, CAST(date_trunc('month', edit_date) AS DATE) AS month
    FROM revisions WHERE NOT is_anonymous AND edit_date IS NOT NULL
), firsts AS (SELECT editor, min(month) AS cohort_month FROM active GROUP BY editor
), sizes AS (SELECT cohort_month, count(*) AS n_editors FROM firsts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
       any_value(n_editors) AS n_editors, count(*) AS n_active, count(*) / any_value(n_editors) AS retention
FROM active JOIN firsts USING (editor) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month
"""


def write_current_articles(spark: SparkSession, dump: DataFrame, path: str) -> DataFrame:
    """Write every title's latest revision to ``path``, replacing an earlier table; return the table."""
    histories.current_articles(parse_revisions(dump, full=True, carry=DELIVERY)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def current_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The state of every article now, written to a fresh folder."""
    return write_current_articles(spark, tables.dump(spark, tables_dir), tables.fresh_folder(spark, "current_articles"))


def missing_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles that articles link to now but that have no article."""
    return histories.missing_articles(current_articles(spark, tables_dir), tables.revisions(spark, tables_dir))


def editor_word_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that each editor's revisions added to and removed from articles."""
    return histories.editor_word_contributions(tables.revisions(spark, tables_dir, full=True, carry=DELIVERY))


def categorized_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revisions of the dump and of the watched articles that have an id and a category line."""
    dumps = tables.dump(spark, tables_dir).unionByName(tables.dump(spark, tables_dir, tables.WATCHED))
    category_line = first_lines(without_leading_newlines("record"))[1]
    return parse_revisions(dumps, carry=DELIVERY).where(F.col("rev_id").isNotNull() & (category_line != ""))


def article_revert_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns to earlier categories within a day, over the dump and the watched articles."""
    return histories.article_revert_candidates(categorized_revisions(spark, tables_dir).where("ts IS NOT NULL"))


def edit_war_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of editors who undo each other's edits, over the dump and the watched articles."""
    return histories.edit_war_pairs(categorized_revisions(spark, tables_dir).where("ts IS NOT NULL"))


def edit_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every editor's working sessions, which end after an hour without an edit."""
    return histories.edit_sessions(tables.revisions(spark, tables_dir))


def editor_category_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 categories each registered editor works in most."""
    return histories.editor_category_affinity(tables.revisions(spark, tables_dir))


def editor_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many editors of each first month still edit in each later month."""
    return histories.editor_retention_cohorts(tables.revisions(spark, tables_dir))
