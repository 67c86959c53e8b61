"""Shared pieces of the operators: staged tables, joins with a small side, id comparison."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revscope.plans import tables

# A side of at most this many narrow rows (about 100 bytes each) is broadcast; a larger one
# is shuffled.
BROADCAST_ROWS = 100_000

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]"


# With this setting Spark removes what a query shuffled when the query ends, not when its plan is forgotten.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back, which cuts its lineage.

    Nothing reads its shuffled rows again, so they leave the disk as soon as it is written.
    """
    path = tables.fresh_folder(df.sparkSession, name)
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def sent(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """``value`` as a broadcast that executors drop when the block ends, not when its name is forgotten."""
    shared = spark.sparkContext.broadcast(value)
    try:
        yield shared
    finally:
        shared.destroy()


def if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a staged table for broadcast when it is counted and found small, else leave it."""
    return F.broadcast(df) if df.count() <= rows else df


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with marks added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_field(df: DataFrame, name: str, kind: str) -> StructType:
    """The schema of ``df`` with one more column."""
    return StructType([*df.schema.fields, *StructType.fromDDL(f"`{name}` {kind}").fields])


def text_of(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def word_count(column: str) -> Column:
    """Number of maximal runs of non-space characters; 0 for null."""
    marks = F.regexp_replace(text_of(column), f"{SPACE}*+{WORD}++", "x")
    return F.length(F.btrim(marks, F.lit(" \t\n\x0b\x0c\r"))).cast("long")
