"""Exact copies: group documents by a 128-bit content hash and keep one of each group.

Texts count as equal when they differ in white space only. The hash groups are confirmed on
the bytes themselves: in each group of several rows the smallest and the largest text must
be the same text. Groups where they are not are divided further by SHA-256.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.llm.staging import SPACE, if_small, staged, text_of, unused_name
from revscope.plans import tables


def _content(text: str):
    return F.regexp_replace(text_of(text), f"{SPACE}++", "")


def find_copies(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, keep_id, group_size, kept, text_sha256, text_length`` for every row.

    Of equal texts, the longest original text stays, then the smallest id (null first). A
    null text is empty; empty texts are copies of each other. Rows that repeat the kept id,
    text and length are all marked kept: ``drop_copies`` leaves one of them. Other columns
    do not matter. Counting and choosing combine before each shuffle, so a text that makes
    up a third of all rows is no burden to any task.
    """
    content = _content(text)
    rows = staged(
        documents.select(
            F.col(id).alias("id"),
            F.length(text_of(text)).cast("long").alias("text_length"),
            F.unhex(F.md5(content)).alias("hash"),
            F.sha2(content, 256).alias("text_sha256"),
        ),
        "exact-copies",
    )
    repeated = staged(rows.groupBy("hash").count().where("count > 1").select("hash"), "repeated-texts")
    collided = staged(
        documents.select(F.unhex(F.md5(content)).alias("hash"), content.alias("content"))
        .join(if_small(repeated, 1_000_000), "hash", "left_semi")
        .groupBy("hash")
        .agg(F.min("content").alias("least"), F.max("content").alias("most"))
        .where("least <> most")
        .select("hash", F.lit(True).alias("collided")),
        "hash-collisions",
    )
    rows = rows.join(if_small(collided), "hash", "left").withColumn(
        "part", F.when(F.col("collided"), F.col("text_sha256")).otherwise("")
    )
    groups = rows.groupBy("hash", "part").agg(
        F.count("*").alias("group_size"),
        F.min(F.struct((-F.col("text_length")).alias("shorter"), "id")).alias("keep"),
    )
    return rows.join(groups, ["hash", "part"]).select(
        F.col("id").alias(id),
        F.col("keep.id").alias("keep_id"),
        "group_size",
        (F.col("id").eqNullSafe(F.col("keep.id")) & (F.col("text_length") == -F.col("keep.shorter"))).alias("kept"),
        "text_sha256",
        "text_length",
    )


def drop_copies(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without exact copies, all columns unchanged; one row of each group stays."""
    copy = unused_name(documents, "copy")
    found = find_copies(documents, id, text).where("kept")
    kept = found.select(F.struct(F.col(id).alias("id"), "text_sha256", "text_length").alias(copy)).distinct()
    own = F.struct(
        F.col(id).alias("id"),
        F.sha2(_content(text), 256).alias("text_sha256"),
        F.length(text_of(text)).cast("long").alias("text_length"),
    )
    return documents.withColumn(copy, own).join(kept, copy, "left_semi").dropDuplicates([copy]).select(documents.columns)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays for it, and its group's size."""
    return find_copies(tables.load(spark, tables_dir, "documents")).drop("text_length")


DOCUMENT_COPIES_SQL = r"""
WITH rows AS (
    SELECT doc_id, length(coalesce(text, '')) AS n,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER same AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = first_value(doc_id) OVER same AS kept,
       sha256(content) AS text_sha256
FROM rows
WINDOW same AS (PARTITION BY content ORDER BY n DESC, doc_id)
"""
