"""Where tables live, and scratch folders for jobs that write.

A tables folder holds one Parquet table per name (``<dir>/<name>.parquet``). Scratch
folders go under the session's checkpoint directory (``spark.checkpoint.dir``), which on a
cluster names shared storage that outlives any executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from revscope.sources.dump import parse_revisions, read_dump_table

DUMP = "revision_dump"
WATCHED = "watch_dump"
EXTERNAL_ARTICLES = "ext_article_counts"
EXTERNAL_EDITORS = "ext_editor_counts"
REPORT_LINES = "report_lines"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def dump(spark: SparkSession, tables_dir: str, name: str = DUMP) -> DataFrame:
    return read_dump_table(spark, table_path(tables_dir, name))


def revisions(spark: SparkSession, tables_dir: str, *, full: bool = False, carry=()) -> DataFrame:
    """Parsed revisions of the tables folder's dump."""
    return parse_revisions(dump(spark, tables_dir), full=full, carry=carry)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory; jobs that stage data require one.

    On a cluster it must be set (``spark.checkpoint.dir``, on storage every executor
    reaches). A local-mode session without one gets a fresh temporary folder, since there
    the driver's disk is the only disk.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder on storage shared by the cluster"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="revscope-checkpoints-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint directory."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the checkpoint directory and read it back, which cuts its lineage."""
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match a glob pattern."""
    p, fs = _fs(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(p) or []]


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` (a glob is allowed) matches at least one file or folder."""
    return bool(matching_paths(spark, path))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run."""
    p, fs = _fs(spark, path)
    fs.delete(p, True)


def rename_folder(spark: SparkSession, src: str, dst: str) -> bool:
    """Atomic rename on file systems that support it (HDFS, local)."""
    p_src, fs = _fs(spark, src)
    p_dst, _ = _fs(spark, dst)
    parent = p_dst.getParent()
    if parent is not None:
        fs.mkdirs(parent)
    return bool(fs.rename(p_src, p_dst))
