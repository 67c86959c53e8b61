"""Operators over the state of articles: how it grows month by month, and what it lacks today.

A title has one row per month at most once its revisions are summed up, so the windows here
order a few dozen rows per title, however often it was edited.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revscope.operators.histories import last_delivered
from revscope.operators.tokens import each_token
from revscope.plans import tables

# Titles that more articles link to than this are matched by broadcast. There are fewer of them
# than links divided by this number.
POPULAR_LINKS = 100_000

# A leading scheme, then the site up to a path, query, fragment or port.
SITE_RE = r"\A(?:[A-Za-z]+://)?([^/?#:]*)"


def _by_month(revisions: DataFrame, *totals: Column) -> DataFrame:
    return revisions.groupBy("title", F.trunc("edit_date", "month").alias("month")).agg(*totals)


def category_membership_changes(revisions: DataFrame) -> DataFrame:
    """``month, category, n_joined, n_left, n_articles`` for months in which a category's articles changed.

    A title carries the categories of its revision with the largest id so far. ``revisions``
    have an id and a date.
    """
    kept = last_delivered(revisions, ["title", "rev_id"], ["edit_date", "categories"])
    newest = _by_month(kept, F.max("rev_id").alias("rev_id"), F.max_by("categories", "rev_id").alias("categories"))
    months = Window.partitionBy("title").orderBy("month")
    states = newest.select("title", "month", F.max_by("categories", "rev_id").over(months).alias("now"))
    before = F.coalesce(F.lag("now").over(months), F.array().cast("array<string>"))
    changes = F.array(
        F.struct(F.lit(1).alias("joined"), F.array_except("now", "before").alias("categories")),
        F.struct(F.lit(0).alias("joined"), F.array_except("before", "now").alias("categories")),
    )
    counts = (
        states.withColumn("before", before)
        .select("month", F.inline(changes))
        .select("month", "joined", F.explode("categories").alias("category"))
        .groupBy("month", "category")
        .agg(F.sum("joined").alias("n_joined"), F.sum(1 - F.col("joined")).alias("n_left"))
    )
    history = Window.partitionBy("category").orderBy("month")
    held = F.sum(F.col("n_joined") - F.col("n_left")).over(history)
    return counts.select("month", "category", "n_joined", "n_left", held.alias("n_articles"))


def monthly_growth(revisions: DataFrame) -> DataFrame:
    """``month, n_edits, n_new, n_articles, n_words`` from the first month with a revision to the last.

    A title has the words of its revision with the largest id so far that states them.
    ``revisions`` have an id and a date.
    """
    kept = last_delivered(revisions, ["title", "rev_id"], ["edit_date", "word_count"])
    stated = F.when(F.col("word_count").isNotNull(), F.col("rev_id"))
    titles = _by_month(
        kept, F.count("*").alias("n_edits"), F.max(stated).alias("stated"), F.max_by("word_count", stated).alias("words")
    )
    by_month = Window.partitionBy("title").orderBy("month")
    words = F.coalesce(F.max_by("words", "stated").over(by_month), F.lit(0))
    grown = titles.select("title", "month", "n_edits", words.alias("words")).select(
        "month",
        "n_edits",
        (F.row_number().over(by_month) == 1).cast("long").alias("new"),
        (F.col("words") - F.coalesce(F.lag("words").over(by_month), F.lit(0))).alias("more"),
    )
    months = tables.staged(
        grown.groupBy("month").agg(
            F.sum("n_edits").alias("n_edits"), F.sum("new").alias("n_new"), F.sum("more").alias("more")
        ),
        "months",
    )
    # From here on there is one row per calendar month.
    calendar = months.agg(F.explode(F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    so_far = Window.orderBy("month")
    return calendar.join(months, "month", "left").select(
        "month",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_edits", "n_new")),
        F.sum("n_new").over(so_far).alias("n_articles"),
        F.sum("more").over(so_far).alias("n_words"),
    )


def site(link: Column) -> Column:
    """The web site of a link in lower case, with or without a scheme before it."""
    return F.lower(F.regexp_extract(link, SITE_RE, 1))


def external_site_spread(revisions: DataFrame) -> DataFrame:
    """``site, n_articles, n_articles_now, n_editors``: where external sites are cited, and who brought them in.

    For each title, the editor of the first revision that links to a site brought it in.
    ``revisions`` have an id and a list of external links.
    """
    linked = revisions.withColumn("sites", F.array_distinct(F.transform("external_links", site)))
    kept = last_delivered(linked, ["title", "rev_id"], ["editor", "sites"])
    cited = (
        each_token(kept, ["title", "rev_id", "editor"], "sites", "site")
        .where("site <> ''")
        .groupBy("title", "site")
        .agg(F.min_by("editor", "rev_id").alias("editor"), F.max("rev_id").alias("rev_id"))
    )
    current = kept.groupBy("title").agg(F.max("rev_id").alias("rev_id")).withColumn("now", F.lit(1))
    return (
        cited.join(current, ["title", "rev_id"], "left")
        .groupBy("site")
        .agg(
            F.count("*").alias("n_articles"),
            F.count("now").alias("n_articles_now"),
            F.count_distinct("editor").alias("n_editors"),
        )
    )


def articles_needing_upkeep(revisions: DataFrame) -> DataFrame:
    """Current articles that nothing links to, that link to nothing, or that lack categories or sources.

    Only links between different existing articles count. ``revisions`` have an id and text
    beyond their header.
    """
    facts = revisions.withColumns(
        {
            "is_uncategorized": F.coalesce(F.size("categories"), F.lit(0)) <= 0,
            "is_unsourced": F.coalesce(F.size("external_links"), F.lit(0)) <= 0,
        }
    )
    current = tables.staged(
        last_delivered(facts, ["title"], ["main_links", "is_uncategorized", "is_unsourced"], ["rev_id"]), "current-links"
    )
    links = each_token(current, ["title"], F.array_distinct("main_links"), "link").where("link <> title")
    existing = current.select(F.col("title").alias("link"))
    targets = tables.staged(
        links.groupBy("link").agg(F.count("*").alias("n")).join(existing, "link", "left_semi"), "linked-titles"
    )
    popular = F.broadcast(targets.where(F.col("n") > POPULAR_LINKS).select("link"))
    others = targets.where(F.col("n") <= POPULAR_LINKS).select("link")
    leading = (
        links.join(popular, "link", "left_semi")
        .unionByName(links.join(popular, "link", "left_anti").join(others, "link", "left_semi"))
        .select("title", F.lit(False).alias("is_dead_end"))
        .distinct()
    )
    linked = targets.select(F.col("link").alias("title"), F.lit(False).alias("is_orphan"))
    return (
        current.join(linked, "title", "left")
        .join(leading, "title", "left")
        .select(
            "title",
            F.coalesce("is_orphan", F.lit(True)).alias("is_orphan"),
            F.coalesce("is_dead_end", F.lit(True)).alias("is_dead_end"),
            "is_uncategorized",
            "is_unsourced",
        )
        .where("is_orphan OR is_dead_end OR is_uncategorized OR is_unsourced")
    )
