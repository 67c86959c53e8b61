"""Editor activity operators.

Populations differ and matter: shares of edits use all revisions, while per-editor edit
counts, bands and means use registered editors only (names not starting with ``ip:``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.functions.columns import ACTIVITY_BOUNDS, activity_band, band_labels, is_anonymous
from revscope.operators.ranking import TOP_K, top_k

# The constant label the reports carry; it never filters rows.
REPORT_YEAR = 2015


def registered(revisions: DataFrame) -> DataFrame:
    """Revisions by registered editors."""
    return revisions.where(~F.col("is_anonymous"))


def edits_per_editor(revisions: DataFrame) -> DataFrame:
    """``editor, n_edits`` for registered editors; repeated deliveries count again."""
    return registered(revisions).groupBy("editor").agg(F.count("*").alias("n_edits"))


def top_editors(revisions: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` registered editors with the most edits."""
    return top_k(edits_per_editor(revisions), "n_edits", "editor", k)


def mean_edits_per_editor(per_editor: DataFrame) -> DataFrame:
    """One row: registered editors, their edits, and the mean (NULL with no editors)."""
    return per_editor.agg(
        F.count("*").alias("n_editors"),
        F.coalesce(F.sum("n_edits"), F.lit(0)).cast("bigint").alias("n_edits"),
    ).select(
        "n_editors",
        "n_edits",
        F.try_divide(F.col("n_edits").cast("double"), F.col("n_editors").cast("double")).alias("mean_edits"),
    )


def anonymous_share(revisions: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """One row: the year label, the share of edits made anonymously, and its complement."""
    share = F.try_divide(F.count_if("is_anonymous").cast("double"), F.count("*").cast("double"))
    return revisions.agg(share.alias("anonymous_share")).select(
        F.lit(year).cast("int").alias("year"),
        "anonymous_share",
        (F.lit(1.0) - F.col("anonymous_share")).alias("registered_share"),
    )


def editor_activity_buckets(per_editor: DataFrame, bounds: Sequence[int] = ACTIVITY_BOUNDS) -> DataFrame:
    """Each registered editor with its edit count and band label."""
    return per_editor.select("editor", "n_edits", activity_band("n_edits", bounds).alias("bucket"))


def band_columns(bounds: Sequence[int] = ACTIVITY_BOUNDS) -> list[str]:
    """Column names of the band counts: ``edits_1_5`` ... ``edits_31_plus``."""
    return ["edits_" + label.replace("-", "_").replace("+", "_plus") for label in band_labels(bounds)]


def _band_counts(n_edits: str, bounds: Sequence[int]) -> list:
    names = band_columns(bounds)
    lows = [1] + [b + 1 for b in bounds]
    highs = list(bounds) + [None]
    out = []
    for name, low, high in zip(names, lows, highs):
        cond = F.col(n_edits) >= low if high is None else F.col(n_edits).between(low, high)
        out.append(F.count_if(cond).alias(name))
    return out


def editor_activity_summary(
    per_editor: DataFrame, year: int = REPORT_YEAR, bounds: Sequence[int] = ACTIVITY_BOUNDS
) -> DataFrame:
    """One row: year label, editors per edit-count band, and mean edits per editor.

    A single aggregate computes the histogram and the mean together.
    """
    mean = F.try_divide(F.sum("n_edits").cast("double"), F.count("*").cast("double"))
    return per_editor.agg(*_band_counts("n_edits", bounds), mean.alias("mean_edits")).select(
        F.lit(year).cast("int").alias("year"), *band_columns(bounds), "mean_edits"
    )


def yearly_activity_summary(revisions: DataFrame, bounds: Sequence[int] = ACTIVITY_BOUNDS) -> DataFrame:
    """The band histogram and mean edits per registered editor, per calendar year of edits."""
    per_editor_year = (
        registered(revisions)
        .where(F.col("edit_date").isNotNull())
        .groupBy(F.year("edit_date").alias("year"), "editor")
        .agg(F.count("*").alias("n_edits"))
    )
    mean = F.try_divide(F.sum("n_edits").cast("double"), F.count("*").cast("double"))
    return per_editor_year.groupBy("year").agg(*_band_counts("n_edits", bounds), mean.alias("mean_edits")).select(
        F.col("year").cast("int"), *band_columns(bounds), "mean_edits"
    )


def editor_tenure(revisions: DataFrame) -> DataFrame:
    """Per editor: edits, first and last edit date, and distinct active days.

    Active days come from (editor, date) groups, so no distinct aggregate runs over raw rows.
    """
    per_day = revisions.groupBy("editor", "edit_date").agg(F.count("*").alias("n"))
    return per_day.groupBy("editor").agg(
        F.sum("n").alias("n_edits"),
        F.min("edit_date").alias("first_date"),
        F.max("edit_date").alias("last_date"),
        F.count("edit_date").alias("active_days"),
    ).select(
        "editor",
        is_anonymous("editor").alias("is_anonymous"),
        "n_edits",
        "first_date",
        "last_date",
        "active_days",
    )
