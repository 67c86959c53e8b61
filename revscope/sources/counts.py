"""Count lists from outside the dump, and saved ``(key,count)`` report lines.

External lists are ``;``-separated text with no quoting. Values are kept as exact text: a
count such as ``n/a`` or ``1,204`` stays a string so that checks can report it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A saved report line: "(" key "," ASCII digits ")", the key running up to the last comma.
SAVED_LINE_RE = r"(?s)\A\((.*),([0-9]+)\)\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as one ``line`` per row."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def _fields(line: Column) -> Column:
    """``;`` fields of a line with trailing empty fields removed."""
    return F.split(F.regexp_replace(line, r";+\z", ""), ";")


def external_counts(
    lines: DataFrame, key: str, key_field: int, value_field: int, min_fields: int
) -> DataFrame:
    """Pick a key and a value field from ``;`` lines having at least ``min_fields`` fields."""
    parts = _fields(F.col("line"))
    return (
        lines.select(parts.alias("_f"))
        .where(F.size("_f") >= min_fields)
        .select(
            F.get("_f", key_field).alias(key),
            F.get("_f", value_field).alias("external_value"),
        )
    )


def read_external_article_counts(lines: DataFrame) -> DataFrame:
    """``ns;title;lang;snapshot;edits`` lines as ``title, external_value``; short lines dropped."""
    return external_counts(lines, "title", 1, 4, 5)


def read_external_editor_counts(lines: DataFrame) -> DataFrame:
    """``rank;editor;edits`` lines as ``editor, external_value``; lines of 2 fields or fewer dropped."""
    return external_counts(lines, "editor", 1, 2, 3)


def read_saved_reports(lines: DataFrame, keep: tuple[str, ...] = ("run_id", "report", "run_at")) -> DataFrame:
    """Saved ``(key,count)`` lines as typed ``key, n`` rows; lines that do not match are dropped.

    The key runs to the last comma, so keys containing commas survive.
    """
    line = F.col("line")
    return lines.where(line.rlike(SAVED_LINE_RE)).select(
        *keep,
        F.regexp_extract(line, SAVED_LINE_RE, 1).alias("key"),
        F.regexp_extract(line, SAVED_LINE_RE, 2).try_cast("bigint").alias("n"),
    )
