"""Approximate distinct counts and quantiles for dumps too large for exact distinct pairs.

Distinct editors are estimated with HyperLogLog sketches (``hll_sketch_agg``): each task
builds one small sketch per group before the shuffle. Sketches keep a relative standard error
of about 0.8% at ``lg_k = 14``. Small groups, where an error of one editor would show, are
counted again exactly from the same pairs, which are parsed and written once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.operators.ranking import TOP_K, top_k
from revscope.operators.tokens import each_token
from revscope.plans import tables

# log2 of the sketch's register count; 14 gives about 0.8% relative standard error.
SKETCH_LG_K = 14

# percentile_approx accuracy: the rank error is at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


# Groups with an estimate up to this are counted exactly; true counts of up to 100 stay well
# below it.
EXACT_UPTO = 150


def _distinct_editors(rows: DataFrame, group: str, lg_k: int) -> DataFrame:
    """``group, n_editors_est``: sketch estimates, exact for small groups."""
    rows = tables.staged(rows, "distinct-editors")
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("editor", lg_k)).cast("double")
    sketched = rows.groupBy(F.struct(group).alias("_group")).agg(estimate.alias("_est"))
    small = sketched.where(F.col("_est") <= EXACT_UPTO).select("_group")
    exact = (
        rows.select(F.struct(group).alias("_group"), "editor")
        .join(small, "_group", "left_semi")
        .groupBy("_group")
        .agg(F.count_distinct("editor").cast("double").alias("_exact"))
    )
    return sketched.join(exact, "_group", "left").select(
        F.col("_group")[group].alias(group), F.coalesce("_exact", "_est").alias("n_editors_est")
    )


def approx_editors_per_category(revisions: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """``category, n_editors_est``: estimated distinct editors per category."""
    carried = each_token(revisions, ["editor"], "categories", "category")
    return _distinct_editors(carried, "category", lg_k)


def approx_top_categories(revisions: DataFrame, k: int = TOP_K, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """The ``k`` categories with the highest estimated distinct editors."""
    return top_k(approx_editors_per_category(revisions, lg_k), "n_editors_est", "category", k)


def approx_daily_distinct_editors(revisions: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """``edit_date, n_editors_est``: estimated distinct editors per day."""
    return _distinct_editors(revisions.select("edit_date", "editor"), "edit_date", lg_k)


def approx_quantiles(
    values: DataFrame,
    column: str,
    qs: Sequence[float] = (0.5, 0.9, 0.99),
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """One row per quantile ``q`` with a value of ``column`` whose rank error is at most 1/accuracy."""
    quantiles = F.percentile_approx(column, list(qs), accuracy)
    picked = values.agg(quantiles.alias("_v"))
    return picked.select(F.posexplode("_v").alias("_i", column)).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1).alias("q"),
        F.col(column).cast("bigint").alias(column),
    )
