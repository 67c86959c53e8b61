"""Ranking operators: global top-k, top-k within groups, and the wide pivot of counts.

Ties are always broken by the key in ascending binary order, so every result is fully
determined whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Size of every top-k report.
TOP_K = 20

# Sub-groups a group is split into before its top-k is taken; a group holding a third of
# all rows then spreads over this many tasks instead of one.
RANK_SALT_BUCKETS = 64


def top_k(df: DataFrame, by: str, key: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` rows with the largest ``by``, ties broken by ``key`` ascending.

    Plans as ``TakeOrderedAndProject``: each task keeps its own best ``k`` and only those
    reach the final merge, so no task sorts the whole input.
    """
    return df.orderBy(F.col(by).desc(), F.col(key).asc()).limit(k)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    by: str,
    key: str,
    k: int = TOP_K,
    rank_col: str = "rank",
    salt_buckets: int = RANK_SALT_BUCKETS,
) -> DataFrame:
    """Ranks 1..k of ``key`` within each ``group`` by ``by`` descending, ties by ``key``.

    Two passes keep a hot group from landing on one task: the first ranks within
    (group, hash(key) mod ``salt_buckets``) and keeps each sub-group's best ``k``; the
    best ``k`` of a group are among those, so the second pass ranks at most
    ``k * salt_buckets`` rows per group. Both passes let Spark apply a partial group limit
    before the shuffle.
    """
    order = [F.col(by).desc(), F.col(key).asc()]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(key), F.lit(salt_buckets)))
    first = Window.partitionBy(*group, "_salt").orderBy(*order)
    kept = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k)
    final = Window.partitionBy(*group).orderBy(*order)
    ranked = kept.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)
    return ranked.drop("_salt", "_r")


def counts_wide(
    counts: DataFrame,
    key: str,
    value: str,
    keys: Sequence[str],
    year: int = 2015,
) -> DataFrame:
    """One row: ``year`` then one column per listed key holding its count (0 when absent).

    The key list is explicit, so the pivot needs no pass to discover values and its width
    is fixed by the caller.
    """
    wanted = counts.where(F.col(key).isin(list(keys)))
    sums = [
        F.coalesce(F.sum(F.when(F.col(key) == k, F.col(value))), F.lit(0)).cast("bigint").alias(k)
        for k in keys
    ]
    return wanted.agg(*sums).select(F.lit(year).cast("int").alias("year"), *keys)
