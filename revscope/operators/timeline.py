"""Daily and monthly edit series.

Dates are the calendar dates written in the records (never shifted by a session time
zone). A NULL date forms its own group; days without edits are absent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.functions.columns import carries_needle
from revscope.operators.editors import registered
from revscope.operators.ranking import TOP_K, top_k
from revscope.operators.tokens import each_token

# Case-sensitive substring that marks a politics-related category.
TOPIC_NEEDLE = "politic"


def edits_per_day(revisions: DataFrame) -> DataFrame:
    return revisions.groupBy("edit_date").agg(F.count("*").alias("n_edits"))


def daily_edits(revisions: DataFrame) -> DataFrame:
    """``edit_date, n_edits`` over registered revisions."""
    return edits_per_day(registered(revisions))


def topic_daily_edits(revisions: DataFrame, needle: str = TOPIC_NEEDLE) -> DataFrame:
    """Edits per day on revisions with a category containing ``needle``; a revision counts once."""
    return edits_per_day(revisions.where(carries_needle("categories", needle)))


def top_editor_daily_edits(revisions: DataFrame, k: int = TOP_K) -> DataFrame:
    """Daily edit counts of each of the ``k`` most active registered editors.

    Registered edits are counted once per (editor, day); the top ``k`` editors come from
    summing those counts and join back as a broadcast (at most ``k`` rows, one per
    editor). Both branches read the same shuffled day counts, which Spark computes once
    and reuses, so the revisions are scanned a single time.
    """
    per_day = registered(revisions).groupBy("editor", "edit_date").agg(F.count("*").alias("n_edits"))
    totals = per_day.groupBy("editor").agg(F.sum("n_edits").alias("total"))
    top = top_k(totals, "total", "editor", k).select("editor")
    return per_day.join(F.broadcast(top), "editor", "inner").select("edit_date", "editor", "n_edits")


def daily_anonymous_share(revisions: DataFrame) -> DataFrame:
    """Per day: all edits, anonymous edits and their share."""
    return (
        revisions.groupBy("edit_date")
        .agg(F.count("*").alias("n_edits"), F.count_if("is_anonymous").alias("n_anonymous"))
        .withColumn("anonymous_share", F.col("n_anonymous") / F.col("n_edits"))
    )


def monthly_edits_by_kind(revisions: DataFrame) -> DataFrame:
    """Per month: anonymous and registered edits, and distinct editors of each kind.

    Distinct editors are counted from (month, editor) groups rather than with distinct
    aggregates over raw rows.
    """
    per_editor = revisions.groupBy(
        F.trunc("edit_date", "month").alias("month"), "editor", "is_anonymous"
    ).agg(F.count("*").alias("n"))
    anon = F.col("is_anonymous")
    return per_editor.groupBy("month").agg(
        F.coalesce(F.sum(F.when(anon, F.col("n"))), F.lit(0)).cast("bigint").alias("n_anonymous"),
        F.coalesce(F.sum(F.when(~anon, F.col("n"))), F.lit(0)).cast("bigint").alias("n_registered"),
        F.count_if(anon).alias("n_anonymous_editors"),
        F.count_if(~anon).alias("n_registered_editors"),
    )


def topic_category_daily_edits(revisions: DataFrame, needle: str = TOPIC_NEEDLE) -> DataFrame:
    """Per day and category containing ``needle``: revisions carrying that category."""
    topical = revisions.where(carries_needle("categories", needle))
    carried = each_token(topical, ["edit_date"], F.array_distinct("categories"), "category")
    matching = carried.where(F.col("category").contains(needle))
    return matching.groupBy("edit_date", "category").agg(F.count("*").alias("n_edits"))
