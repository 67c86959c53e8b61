"""Checking counts against other sources.

``pair_counts`` only places values side by side (inner pairing, no verdict), as the saved
reports and external lists are compared by eye. ``compare_counts`` keeps every key from both
sides and gives a verdict per row. ``report_run_changes`` compares saved reports with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revscope.plans import tables

MATCH = "match"
DIFFERS = "differs"
UNPARSABLE = "unparsable"
MISSING_OURS = "missing_ours"
MISSING_EXTERNAL = "missing_external"


def saved_report(saved: DataFrame, report: str, key: str) -> DataFrame:
    """One report's rows out of ``read_saved_reports`` output, keyed by ``key``."""
    return saved.where(F.col("report") == report).select(
        "run_id", F.col("key").alias(key), F.col("n").alias("n_edits")
    )


def pair_counts(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner pairing on exact ``key`` text; duplicate keys multiply, unmatched keys vanish.

    Both sides grow with the data (saved reports add rows with every run), so no side is
    forced to broadcast; adaptive execution switches to a broadcast when one side is small.
    """
    return left.join(right, key, "inner")


def compare_counts(ours: DataFrame, external: DataFrame, key: str) -> DataFrame:
    """Full pairing of our ``n_edits`` with ``external_value`` on ``key``, with a ``status``.

    ``missing_ours`` when we have no count, ``missing_external`` when the external side has
    none, ``unparsable`` when the external text is not ASCII digits, then ``match`` or
    ``differs``.
    """
    value = F.col("external_value")
    digits = value.rlike(r"\A[0-9]+\z")
    external_n = F.when(digits, value.try_cast("decimal(38,0)"))
    status = (
        F.when(F.col("n_edits").isNull(), F.lit(MISSING_OURS))
        .when(F.col("_ext").isNull(), F.lit(MISSING_EXTERNAL))
        .when(~digits, F.lit(UNPARSABLE))
        .when(external_n == F.col("n_edits").cast("decimal(38,0)"), F.lit(MATCH))
        .otherwise(F.lit(DIFFERS))
    )
    ext = external.select(key, "external_value", F.lit(True).alias("_ext"))
    joined = ext.join(ours.select(key, "n_edits"), key, "full_outer")
    return joined.select(key, "external_value", "n_edits", status.alias("status"))


def report_run_changes(saved: DataFrame) -> DataFrame:
    """``run_id, report, key, place, previous_place, status`` against the same report of the run before.

    A key repeated in a report counts once, with its largest count; keys are placed by count,
    then by name. Saved reports are short top lists, so each is placed as a whole. Every
    placed key tells its own run where it is and the next run where it was.
    """
    kept = tables.staged(
        saved.groupBy("report", "run_id", "key").agg(F.max("n").alias("n"), F.max("run_at").alias("run_at")), "saved-keys"
    )
    places = Window.partitionBy("report", "run_id").orderBy(F.desc("n"), "key")
    runs = Window.partitionBy("report").orderBy("run_at", "run_id")
    order = (
        kept.groupBy("report", "run_id")
        .agg(F.max("run_at").alias("run_at"))
        .select("report", "run_id", F.lag("run_id").over(runs).alias("previous"), F.lead("run_id").over(runs).alias("next"))
    )
    nowhere = F.lit(None).cast("int")
    told = F.array(
        F.struct(
            F.when(F.col("previous").isNotNull(), F.col("run_id")).alias("run_id"),
            F.col("nth").alias("place"),
            nowhere.alias("previous_place"),
        ),
        F.struct(F.col("next").alias("run_id"), nowhere.alias("place"), F.col("nth").alias("previous_place")),
    )
    place, before = F.col("place"), F.col("previous_place")
    status = (
        F.when(before.isNull(), "entered")
        .when(place.isNull(), "left")
        .when(place < before, "up")
        .when(place > before, "down")
        .otherwise("same")
    )
    return (
        kept.select("report", "run_id", "key", F.row_number().over(places).alias("nth"))
        .join(order, ["report", "run_id"])
        .select("report", "key", F.inline(told))
        .where("run_id IS NOT NULL")
        .groupBy("run_id", "report", "key")
        .agg(F.max("place").alias("place"), F.max("previous_place").alias("previous_place"))
        .withColumn("status", status)
    )
