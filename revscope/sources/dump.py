"""Revision dump sources: the multi-line record scan and the one-pass record parser.

A dump is a set of files of blank-line separated records. It reaches the library either as
text files (``read_dump_text``) or as a table with one row per record and the columns
``record``, ``source_file`` and ``landed_at`` (``read_dump_table``). Both give the same
``DataFrame`` shape, which ``parse_revisions`` turns into one typed row per well-formed record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.functions.columns import (
    first_lines,
    header_tokens,
    is_anonymous,
    parse_edit_date,
    parse_timestamp,
    record_lines,
    tag_tokens,
    well_formed,
    without_carriage_return,
    without_leading_newlines,
)

DUMP_SCHEMA = "record string, source_file string, landed_at timestamp_ntz"

# Tags of record lines 2 to 12, in the order a record lists them.
LINK_TAGS = (
    ("images", "IMAGE"),
    ("main_links", "MAIN"),
    ("talk_links", "TALK"),
    ("user_links", "USER"),
    ("user_talk_links", "USER_TALK"),
    ("other_links", "OTHER"),
    ("external_links", "EXTERNAL"),
    ("templates", "TEMPLATE"),
)
COMMENT_TAG = "COMMENT"
MINOR_TAG = "MINOR"
WORD_COUNT_TAG = "TEXTDATA"

REVISION_COLUMNS = (
    "article_id",
    "rev_id",
    "title",
    "ts",
    "edit_date",
    "editor",
    "is_anonymous",
    "editor_id",
    "categories",
)
# What became of a dump record.
LOADED, QUARANTINED = "loaded", "quarantined"

FULL_REVISION_COLUMNS = REVISION_COLUMNS + tuple(name for name, _ in LINK_TAGS) + (
    "comment",
    "is_minor",
    "word_count",
)


# Where dump text is cut into pieces that tasks can share, whatever the line ends of a file.
# The space after the tag stays with the piece, so a piece that lost its tag can be told from
# the start of a file.
RECORD_TAG = "REVISION"
PIECE_START = f"\n{RECORD_TAG}"
_EMPTY_LINES = r"\r?\n(?:\r?\n)+"


def read_dump_table(spark: SparkSession, path: str) -> DataFrame:
    """A dump already split into records: one row per record with its file and landing time."""
    return spark.read.parquet(path).select("record", "source_file", "landed_at")


def whole_records(spark: SparkSession, pieces: DataFrame) -> DataFrame:
    """Records with their file from scanned text (``value``) that was cut at ``PIECE_START``.

    A piece gets back the tag that the cut took, then every run of non-empty lines in it is a
    record, so records whose tag is damaged stay records of their own.
    """
    piece = F.col("value")
    lost_tag = piece.startswith(" ") | piece.rlike(r"\A\r?\n[^\r\n]")
    text = F.btrim(F.when(lost_tag, F.concat(F.lit(RECORD_TAG), piece)).otherwise(piece), F.lit("\r\n"))
    # Nearly every piece is one record: only the others pay for the regular expression.
    several = text.contains("\n\n") | text.contains("\n\r\n")
    records = F.when(several, F.split(text, _EMPTY_LINES)).otherwise(F.array(text))
    return (
        pieces.select(
            F.explode_outer(records).alias("record"),
            F.col("_metadata.file_name").alias("source_file"),
            file_landing_time(spark).alias("landed_at"),
        )
        .where(F.col("record") != "")
    )


def read_dump_text(spark: SparkSession, path: str) -> DataFrame:
    """Scan dump text files, one row per record.

    A record is a run of non-empty lines; any number of empty lines separates records, and
    files with LF and CRLF line ends can stand side by side. The file name becomes
    ``source_file`` and its modification time ``landed_at``. Plain and bzip2-compressed files
    are cut at header lines, so that several tasks share a file without breaking records; a
    line inside a record must not start with the header's tag.
    """
    return whole_records(spark, spark.read.option("lineSep", PIECE_START).text(path))


def file_landing_time(spark: SparkSession) -> Column:
    """A scanned file's modification time as a UTC wall-clock ``timestamp_ntz``."""
    session_zone = spark.conf.get("spark.sql.session.timeZone")
    local = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    return F.convert_timezone(F.lit(session_zone), F.lit("UTC"), local)


def _staged(dump: DataFrame, carry: Sequence[str], full: bool = False) -> DataFrame:
    """Each record's header tokens and category line (and with ``full`` all its lines).

    The tokens pass through a generator of one row. The optimizer moves no filter below it, so
    the header is split once and not again inside the filter that tests the tokens.
    """
    rec = without_leading_newlines("record")
    line0, line1 = first_lines(rec)
    cols = [*carry, line1.alias("_l1"), F.explode_outer(F.array(header_tokens(line0))).alias("_tok")]
    if full:
        cols.append(record_lines(rec, 14).alias("_lines"))
    return dump.select(*cols)


def _header_fields(tok: Column) -> list[Column]:
    editor = F.get(tok, 5)
    return [
        F.get(tok, 1).try_cast("bigint").alias("article_id"),
        F.get(tok, 2).try_cast("bigint").alias("rev_id"),
        F.get(tok, 3).alias("title"),
        parse_timestamp(F.get(tok, 4)).alias("ts"),
        parse_edit_date(F.get(tok, 4)).alias("edit_date"),
        editor.alias("editor"),
        is_anonymous(editor).alias("is_anonymous"),
        F.get(tok, 6).alias("editor_id"),
    ]


def _tagged_fields(lines: Column) -> list[Column]:
    """Lines 2-12, each read only when its first token is the expected tag."""
    out = []
    tags = [tag for _, tag in LINK_TAGS] + [COMMENT_TAG, MINOR_TAG, WORD_COUNT_TAG]
    for offset, tag in enumerate(tags, start=2):
        line = without_carriage_return(F.get(lines, offset))
        present = F.substring_index(line, " ", 1) == tag
        after_tag = F.when(F.length(line) > len(tag), F.substring(line, len(tag) + 2, 1 << 30))
        if offset - 2 < len(LINK_TAGS):
            out.append(F.when(present, tag_tokens(line)).alias(LINK_TAGS[offset - 2][0]))
        elif tag == COMMENT_TAG:
            out.append(F.when(present, after_tag).alias("comment"))
        elif tag == MINOR_TAG:
            flag = F.when(after_tag == "1", F.lit(True)).when(after_tag == "0", F.lit(False))
            out.append(F.when(present, flag).alias("is_minor"))
        else:
            out.append(F.when(present, after_tag.try_cast("bigint")).alias("word_count"))
    return out


def parse_revisions(
    dump: DataFrame, *, full: bool = False, carry: Sequence[str] = ()
) -> DataFrame:
    """One typed row per well-formed record; ``carry`` names dump columns to keep.

    A record is well formed when its header has at least six tokens. Repeated deliveries
    give repeated rows. ``full=True`` also reads lines 2-12 (links, templates, comment,
    minor flag and word count). Text is kept byte for byte.
    """
    staged = _staged(dump, carry, full).where(well_formed("_tok"))
    fields = _header_fields(F.col("_tok")) + [tag_tokens("_l1").alias("categories")]
    if full:
        fields += _tagged_fields(F.col("_lines"))
    return staged.select(*fields, *carry)


def malformed_records(dump: DataFrame, carry: Sequence[str] = ("source_file", "landed_at")) -> DataFrame:
    """Records the well-formedness guard rejects, unchanged, with their header token count."""
    staged = _staged(dump, tuple(carry) + ("record",))
    return staged.where(~well_formed("_tok")).select(
        *carry, "record", F.size("_tok").cast("int").alias("n_header_tokens")
    )


def judged_records(dump: DataFrame, carry: Sequence[str] = ("source_file", "landed_at")) -> DataFrame:
    """Every record once, with its ``outcome``: parsed when well formed, else unchanged.

    Loaded rows hold the columns of ``parse_revisions``; quarantined ones those of
    ``malformed_records``. The others are NULL.
    """
    parsed = _staged(dump, (*carry, "record")).select(
        *_header_fields(F.col("_tok")),
        tag_tokens("_l1").alias("categories"),
        *carry,
        "record",
        F.size("_tok").cast("int").alias("n_header_tokens"),
        well_formed("_tok").alias("_ok"),
    )
    return parsed.select(
        F.when(F.col("_ok"), LOADED).otherwise(QUARANTINED).alias("outcome"),
        *(F.when(F.col("_ok"), F.col(c)).alias(c) for c in REVISION_COLUMNS),
        *carry,
        *(F.when(~F.col("_ok"), F.col(c)).alias(c) for c in ("record", "n_header_tokens")),
    )
