"""Dump quality operators: per-file health, repeated deliveries and quarantine counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.functions.columns import (
    first_lines,
    header_tokens,
    parse_edit_date,
    well_formed,
    without_leading_newlines,
)
from revscope.sources.dump import parse_revisions

# Dump files are named revdump_YYYYMM_<hex>.txt; the month is the one the file covers.
FILE_MONTH_RE = r"revdump_([0-9]{6})_"


def _digest(record: str):
    """A 16-byte fingerprint of a record's exact text, line ends included."""
    return F.unhex(F.md5(F.col(record)))


def _record_facts(dump: DataFrame) -> DataFrame:
    """Per record: well-formed flag, header-only flag and edit date, from one split."""
    line0, line1 = first_lines(without_leading_newlines("record"))
    tok = header_tokens(line0)
    return dump.select(
        "source_file",
        "landed_at",
        "record",
        well_formed(tok).alias("ok"),
        line1.isNull().alias("header_only"),
        parse_edit_date(F.get(tok, 4)).alias("edit_date"),
    )


def dump_file_quality_summary(dump: DataFrame) -> DataFrame:
    """Per source file: records, malformed, header-only, unreadable dates, repeats, late rows.

    Repeats are counted from (file, MD5 digest of the record) groups: the shuffle carries a
    16-byte digest instead of the record text. A file's month comes from its name.
    """
    facts = _record_facts(dump).withColumn("record", _digest("record"))
    file_month = F.try_to_date(F.regexp_extract("source_file", FILE_MONTH_RE, 1), "yyyyMM")
    ok = F.col("ok")
    per_text = facts.groupBy("source_file", "record").agg(
        F.first("landed_at").alias("landed_at"),
        F.count("*").alias("n"),
        F.first("ok").alias("ok"),
        F.first("header_only").alias("header_only"),
        F.first("edit_date").alias("edit_date"),
    )
    late = ok & (F.trunc("edit_date", "month") < file_month)
    n = F.col("n")
    return per_text.groupBy("source_file").agg(
        F.max("landed_at").alias("landed_at"),
        F.sum(n).alias("n_records"),
        F.coalesce(F.sum(F.when(~ok, n)), F.lit(0)).cast("bigint").alias("n_malformed"),
        F.coalesce(F.sum(F.when(ok & F.col("header_only"), n)), F.lit(0)).cast("bigint").alias("n_header_only"),
        F.coalesce(F.sum(F.when(ok & F.col("edit_date").isNull(), n)), F.lit(0)).cast("bigint").alias("n_bad_date"),
        (F.sum(n) - F.count("*")).alias("n_repeated"),
        F.coalesce(F.sum(F.when(late, n)), F.lit(0)).cast("bigint").alias("n_late"),
    )


def duplicate_deliveries(dump: DataFrame) -> DataFrame:
    """Revision ids on two or more well-formed rows, with copies, files and distinct texts.

    Record texts are compared by their 128-bit MD5 digest, so no shuffle carries record
    text: rows first collapse to (revision, file, digest) counts on each task, and only
    those small rows move. Two different texts of one revision sharing a digest is a
    2^-128 event.
    """
    revs = parse_revisions(dump, carry=("source_file", "record")).where(F.col("rev_id").isNotNull())
    copies = revs.groupBy("rev_id", "source_file", _digest("record").alias("digest")).agg(F.count("*").alias("n"))
    return (
        copies.groupBy("rev_id")
        .agg(
            F.sum("n").alias("n_rows"),
            F.count_distinct("source_file").alias("n_files"),
            F.count_distinct("digest").alias("n_texts"),
        )
        .where(F.col("n_rows") >= 2)
    )
