"""Report sinks: ``(a,b)`` tuple text, ``;``-separated text, and the wide ``YEAR;key`` layout.

Every writer overwrites its target folder. Spark writes a folder of part files; readers take
the folder back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.sources.counts import read_lines, read_saved_reports

CSV_SEP = ";"

# Shared by writer and reader so that every value reads back as written: quotes are doubled,
# surrounding spaces are kept, NULL is an empty field and the empty string a quoted one.
_CSV_OPTIONS = {
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def tuple_text(*cols: Column) -> Column:
    """``(a,b,...)`` with values rendered by Spark's cast to string."""
    return F.concat(F.lit("("), F.concat_ws(",", *[_text(c) for c in cols]), F.lit(")"))


def tuple_of(*parts: Column) -> Column:
    """``(p1,p2,...)`` around parts that are already text, such as inner tuples."""
    return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))


def write_tuple_text(df: DataFrame, path: str, line: Column | None = None, partitions: int | None = None) -> None:
    """Write one tuple line per row, overwriting ``path``.

    ``line`` defaults to all columns as one flat tuple. ``partitions`` coalesces small
    reports (a top-k or one-row report) into few files without a shuffle.
    """
    line = tuple_text(*[F.col(c) for c in df.columns]) if line is None else line
    out = df.select(line.alias("value"))
    if partitions:
        out = out.coalesce(partitions)
    out.write.mode("overwrite").text(path)


def read_tuple_text(spark: SparkSession, path: str, key: str = "key", value: str = "n") -> DataFrame:
    """Read ``(key,count)`` lines back; the key runs to the last comma."""
    rows = read_saved_reports(read_lines(spark, path), keep=())
    return rows.select(F.col("key").alias(key), F.col("n").alias(value))


def write_csv(df: DataFrame, path: str, partitions: int | None = None, header: bool = False) -> None:
    """``;``-separated text, overwriting; values holding ``;`` or quotes are quoted so they read back."""
    out = df.coalesce(partitions) if partitions else df
    (
        out.write.mode("overwrite")
        .option("sep", CSV_SEP)
        .option("header", header)
        .options(**_CSV_OPTIONS)
        .option("emptyValue", '""')
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: str, header: bool = False) -> DataFrame:
    """Read a folder written by ``write_csv`` with the same separator and quoting."""
    return (
        spark.read.schema(schema)
        .option("sep", CSV_SEP)
        .option("header", header)
        .options(**_CSV_OPTIONS)
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_wide_csv(wide: DataFrame, path: str) -> None:
    """One ``;`` row under a ``YEAR;key1;key2...`` header line, as a single file."""
    renamed = wide.withColumnRenamed("year", "YEAR")
    write_csv(renamed, path, partitions=1, header=True)
