"""Queries over the raw dump: the parsed revisions table, quarantine and dump health.

Each query function takes a Spark session and a tables folder. The ``*_SQL`` constants
state the same results in plain SQL over the raw tables (DuckDB dialect); the test suite
runs them as an independent check of the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revscope.operators import articles, quality
from revscope.plans import tables
from revscope.sources.dump import FULL_REVISION_COLUMNS, REVISION_COLUMNS, malformed_records

# Parsed revisions in SQL: the CTE ``revisions`` holds one row per well-formed record.
REVISIONS_CTE = r"""
WITH _norm AS (
    SELECT source_file, landed_at, record,
           ltrim(replace(record, chr(13) || chr(10), chr(10)), chr(10)) AS _rec
    FROM revision_dump
), _split AS (
    SELECT *,
           string_split(rtrim(split_part(_rec, chr(10), 1), ' '), ' ') AS _tok,
           string_split(_rec, chr(10)) AS _lines
    FROM _norm
), revisions AS (
    SELECT TRY_CAST(_tok[2] AS BIGINT) AS article_id,
           TRY_CAST(_tok[3] AS BIGINT) AS rev_id,
           _tok[4] AS title,
           CASE WHEN regexp_full_match(_tok[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                THEN try_strptime(_tok[5], '%Y-%m-%dT%H:%M:%SZ') END AS ts,
           CASE WHEN regexp_full_match(split_part(_tok[5], 'T', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(split_part(_tok[5], 'T', 1), '%Y-%m-%d') AS DATE) END AS edit_date,
           _tok[6] AS editor,
           starts_with(_tok[6], 'ip:') AS is_anonymous,
           _tok[7] AS editor_id,
           list_filter(string_split(coalesce(_lines[2], ''), ' ')[2:], lambda x: x <> '') AS categories,
           _lines, source_file, landed_at, record
    FROM _split
    WHERE len(_tok) >= 6
)
"""

PARSE_REVISIONS_SQL = REVISIONS_CTE + """
SELECT article_id, rev_id, title, ts, edit_date, editor, is_anonymous, editor_id, categories
FROM revisions
"""


def _tagged_sql(index: int, tag: str) -> str:
    line = f"regexp_replace(_lines[{index + 1}], '\\r$', '')"
    return f"CASE WHEN split_part({line}, ' ', 1) = '{tag}' THEN {line} END"


def full_columns_sql() -> str:
    """SQL select items for the tagged lines 2-12 of the ``revisions`` CTE."""
    cols = []
    link_tags = [
        ("images", "IMAGE"), ("main_links", "MAIN"), ("talk_links", "TALK"), ("user_links", "USER"),
        ("user_talk_links", "USER_TALK"), ("other_links", "OTHER"), ("external_links", "EXTERNAL"),
        ("templates", "TEMPLATE"),
    ]
    for i, (name, tag) in enumerate(link_tags, start=2):
        line = _tagged_sql(i, tag)
        cols.append(f"CASE WHEN ({line}) IS NOT NULL THEN list_filter(string_split({line}, ' ')[2:], lambda x: x <> '') END AS {name}")
    for i, name, tag in ((10, "comment", "COMMENT"), (11, "_minor", "MINOR"), (12, "_words", "TEXTDATA")):
        line = _tagged_sql(i, tag)
        cols.append(f"CASE WHEN length({line}) > {len(tag)} THEN substr({line}, {len(tag) + 2}) END AS {name}")
    return ",\n       ".join(cols)


PARSE_REVISIONS_FULL_SQL = REVISIONS_CTE + f"""
, _full AS (
SELECT *, {full_columns_sql()}
FROM revisions
)
SELECT article_id, rev_id, title, ts, edit_date, editor, is_anonymous, editor_id, categories,
       images, main_links, talk_links, user_links, user_talk_links, other_links, external_links,
       templates, comment,
       CASE _minor WHEN '1' THEN true WHEN '0' THEN false END AS is_minor,
       TRY_CAST(_words AS BIGINT) AS word_count
FROM _full
"""

QUARANTINE_MALFORMED_RECORDS_SQL = r"""
WITH _tok AS (
    SELECT source_file, landed_at, record,
           string_split(rtrim(split_part(ltrim(replace(record, chr(13) || chr(10), chr(10)), chr(10)),
                                         chr(10), 1), ' '), ' ') AS tok
    FROM revision_dump
)
SELECT source_file, landed_at, record, CAST(len(tok) AS INTEGER) AS n_header_tokens
FROM _tok WHERE len(tok) < 6
"""

DUMP_FILE_QUALITY_SUMMARY_SQL = r"""
WITH _norm AS (
    SELECT source_file, landed_at, record,
           ltrim(replace(record, chr(13) || chr(10), chr(10)), chr(10)) AS _rec
    FROM revision_dump
), _facts AS (
    SELECT source_file, landed_at, record,
           string_split(rtrim(split_part(_rec, chr(10), 1), ' '), ' ') AS tok,
           strpos(_rec, chr(10)) = 0 AS header_only
    FROM _norm
), _rows AS (
    SELECT *, len(tok) >= 6 AS ok,
           CASE WHEN regexp_full_match(split_part(tok[5], 'T', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(split_part(tok[5], 'T', 1), '%Y-%m-%d') AS DATE) END AS edit_date,
           CAST(try_strptime(regexp_extract(source_file, 'revdump_([0-9]{6})_', 1) || '01', '%Y%m%d') AS DATE)
               AS file_month
    FROM _facts
)
SELECT source_file, max(landed_at) AS landed_at,
       count(*) AS n_records,
       count(*) FILTER (WHERE NOT ok) AS n_malformed,
       count(*) FILTER (WHERE ok AND header_only) AS n_header_only,
       count(*) FILTER (WHERE ok AND edit_date IS NULL) AS n_bad_date,
       count(*) - count(DISTINCT record) AS n_repeated,
       count(*) FILTER (WHERE ok AND date_trunc('month', edit_date) < file_month) AS n_late
FROM _rows GROUP BY source_file
"""

DUPLICATE_DELIVERIES_SQL = REVISIONS_CTE + """
SELECT rev_id, count(*) AS n_rows, count(DISTINCT source_file) AS n_files,
       count(DISTINCT record) AS n_texts
FROM revisions WHERE rev_id IS NOT NULL
GROUP BY rev_id HAVING count(*) >= 2
"""

TITLE_RENAMES_SQL = REVISIONS_CTE + """
SELECT article_id, list_sort(list(DISTINCT title)) AS titles, count(DISTINCT title) AS n_titles
FROM revisions WHERE article_id IS NOT NULL
GROUP BY article_id HAVING count(DISTINCT title) >= 2
"""


def parse_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per well-formed dump record."""
    return tables.revisions(spark, tables_dir).select(*REVISION_COLUMNS)


def parse_revisions_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All thirteen lines of each well-formed record, tagged lines checked."""
    return tables.revisions(spark, tables_dir, full=True).select(*FULL_REVISION_COLUMNS)


def quarantine_malformed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump rows the well-formedness guard rejects, unchanged."""
    return malformed_records(tables.dump(spark, tables_dir))


def dump_file_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dump_file_quality_summary(tables.dump(spark, tables_dir))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_deliveries(tables.dump(spark, tables_dir))


def title_renames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return articles.title_renames(tables.revisions(spark, tables_dir))
