"""Article operators. Articles are keyed by exact title text, never by ``article_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.operators.ranking import TOP_K, top_k, top_k_per_group
from revscope.operators.tokens import each_token


def edits_per_article(revisions: DataFrame) -> DataFrame:
    """``title, n_edits``: revisions per title, repeated deliveries counted again."""
    return revisions.groupBy("title").agg(F.count("*").alias("n_edits"))


def top_articles(revisions: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` most edited titles."""
    return top_k(edits_per_article(revisions), "n_edits", "title", k)


def title_category_pairs(revisions: DataFrame) -> DataFrame:
    """Distinct (title, category) pairs over all revisions."""
    return each_token(revisions, ["title"], "categories", "category").distinct()


def article_categories(revisions: DataFrame, legacy: bool = False) -> DataFrame:
    """Every category a title has carried, as a sorted distinct array (empty when none).

    Pairs are made distinct before grouping, so a busy article never gathers more than its
    own distinct categories in one row. A revision without categories gives its title a NULL
    category, which no list holds. ``legacy=True`` gives the legacy layout of these lists: a
    title with a single revision keeps that revision's repeated categories, and every list
    gains one empty-string category.
    """
    if legacy:
        return _legacy_lists(revisions, revisions.groupBy("title").agg(F.count("*").alias("_n")))
    pairs = revisions.select("title", F.explode_outer("categories").alias("category")).distinct()
    return pairs.groupBy("title").agg(F.sort_array(F.collect_list("category")).alias("categories"))


def _legacy_lists(revisions: DataFrame, titles: DataFrame) -> DataFrame:
    counted = revisions.join(titles, "title")
    single = each_token(counted.where(F.col("_n") == 1), ["title"], "categories", "category")
    several = title_category_pairs(counted.where(F.col("_n") > 1))
    phantom = titles.select("title", F.lit("").alias("category"))
    return (
        single.unionByName(several)
        .unionByName(phantom)
        .groupBy("title")
        .agg(F.sort_array(F.collect_list("category")).alias("categories"))
    )


def _category_variants(revisions: DataFrame) -> DataFrame:
    """Revisions counted per (title, category list): a title's history has few distinct lists.

    Titles are never NULL in parsed revisions; saying so keeps the join's inferred filter
    from making the two branches that read these counts differ.
    """
    return revisions.where(F.col("title").isNotNull()).groupBy("title", "categories").agg(F.count("*").alias("n"))


def _top_titles(variants: DataFrame, k: int) -> DataFrame:
    totals = variants.groupBy("title").agg(F.sum("n").alias("n_edits"))
    return top_k(totals, "n_edits", "title", k)


def top_article_categories(revisions: DataFrame, k: int = TOP_K) -> DataFrame:
    """For the ``k`` most edited titles, how many of them carry each category.

    Revisions are first counted per (title, category list), which partial aggregation
    shrinks to the few distinct lists of each title. The top titles are summed from those
    counts and join back as a broadcast (at most ``k`` rows); both branches read the same
    shuffled counts, which Spark computes once and reuses, so the dump is read once.
    """
    variants = _category_variants(revisions)
    top = _top_titles(variants, k).select("title")
    # Reading the count keeps both branches on the same aggregate, so its shuffle is shared.
    theirs = variants.join(F.broadcast(top), "title", "inner").where(F.col("n") > 0)
    return title_category_pairs(theirs).groupBy("category").agg(F.count("*").alias("n_articles"))


def top_article_categories_legacy(revisions: DataFrame, k: int = TOP_K) -> DataFrame:
    """As ``top_article_categories``, in the legacy layout of the report.

    A title with a single revision keeps that revision's repeated categories, and every
    title's list gains one empty-string category.
    """
    variants = _category_variants(revisions)
    top = _top_titles(variants, k)
    theirs = variants.join(F.broadcast(top), "title", "inner")
    single = each_token(theirs.where(F.col("n_edits") == 1), ["title"], "categories", "category")
    several = title_category_pairs(theirs.where(F.col("n_edits") > 1))
    phantom = top.select("title", F.lit("").alias("category"))
    return (
        single.unionByName(several)
        .unionByName(phantom)
        .groupBy("category")
        .agg(F.count("*").alias("n_articles"))
    )


def distinct_editors_per_article(revisions: DataFrame) -> DataFrame:
    """``title, n_edits, n_editors, n_anonymous_edits`` per title.

    Editors per title are counted from (title, editor) pair counts, so the distinct count
    needs no second distinct aggregate over raw rows.
    """
    pairs = revisions.groupBy("title", "editor").agg(
        F.count("*").alias("n"),
        F.count_if("is_anonymous").alias("n_anon"),
    )
    return pairs.groupBy("title").agg(
        F.sum("n").alias("n_edits"),
        F.count("*").alias("n_editors"),
        F.sum("n_anon").alias("n_anonymous_edits"),
    )


def article_category_history(revisions: DataFrame) -> DataFrame:
    """Per (title, category): first and last non-null edit date and revisions carrying it."""
    carried = each_token(revisions, ["title", "edit_date"], F.array_distinct("categories"), "category")
    return carried.groupBy("title", "category").agg(
        F.min("edit_date").alias("first_date"),
        F.max("edit_date").alias("last_date"),
        F.count("*").alias("n_revisions"),
    )


def top_articles_per_category(revisions: DataFrame, k: int = TOP_K) -> DataFrame:
    """For each category, its ``k`` most edited titles among revisions carrying it."""
    carried = each_token(revisions, ["title"], F.array_distinct("categories"), "category")
    counts = carried.groupBy("category", "title").agg(F.count("*").alias("n_edits"))
    ranked = top_k_per_group(counts, ["category"], "n_edits", "title", k)
    return ranked.select("category", F.col("rank").cast("int"), "title", "n_edits")


def top_editors_per_article(revisions: DataFrame, k: int = TOP_K) -> DataFrame:
    """For each title, its ``k`` most active editors, anonymous included."""
    counts = revisions.groupBy("title", "editor").agg(F.count("*").alias("n_edits"))
    ranked = top_k_per_group(counts, ["title"], "n_edits", "editor", k)
    return ranked.select("title", F.col("rank").cast("int"), "editor", "n_edits")


def title_renames(revisions: DataFrame) -> DataFrame:
    """Article ids seen under two or more exact titles, with the sorted titles."""
    pairs = revisions.where(F.col("article_id").isNotNull()).select("article_id", "title").distinct()
    return (
        pairs.groupBy("article_id")
        .agg(F.sort_array(F.collect_list("title")).alias("titles"), F.count("*").alias("n_titles"))
        .where(F.col("n_titles") >= 2)
    )
