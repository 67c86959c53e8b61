"""Operators over ordered histories: what came before a revision, and what followed from it.

A history (a title's revisions, an editor's edits) may hold a large part of all rows, so none
is put in order as a whole: it is cut into chunks along its order, and only one row per chunk
is looked at across chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revscope.operators.ranking import TOP_K, top_k_per_group
from revscope.operators.tokens import each_token
from revscope.plans import tables

# Revision ids that differ above this bit lie in different chunks of a title's history.
REV_ID_BITS = 20

# Undecided revisions up to this many are looked up by broadcast.
BROADCAST_ROWS = 1_000_000

# Pause after which an editor's next edit starts a new session.
SESSION_PAUSE = "60 minutes"

# How far back a revision may reach to count as a return to an earlier state.
REVERT_REACH = "24 hours"


def newest_deliveries(
    revisions: DataFrame, keys: Sequence[str], columns: Sequence[str], first: Sequence[str] = ()
) -> DataFrame:
    """The different values of ``columns`` that the last delivery of each ``keys`` holds.

    The largest row by ``first``, ``landed_at`` and ``source_file`` counts. Each task keeps its
    own last rows per key before the shuffle, and no record text is part of it.
    """
    order = [*first, "landed_at", "source_file"]
    newest = Window.partitionBy(*keys).orderBy(*(F.col(c).desc() for c in order))
    rows = revisions.select(*dict.fromkeys([*keys, *columns, *order]))
    return rows.withColumn("_nth", F.rank().over(newest)).where("_nth = 1").drop("_nth").distinct()


def last_delivered(
    revisions: DataFrame, keys: Sequence[str], columns: Sequence[str], first: Sequence[str] = ()
) -> DataFrame:
    """``keys`` and ``columns`` of one row per ``keys``: the largest by ``first``, then the last delivered.

    Deliveries are ordered by ``landed_at``, ``source_file`` and ``record``. One file rarely
    delivers a revision twice with different contents. Only where it does, the dump is read
    again for the texts of these revisions.
    """
    alike = F.count("*").over(Window.partitionBy(*keys))
    newest = tables.staged(
        newest_deliveries(revisions, keys, columns, first).withColumn("_alike", alike), "last-deliveries"
    )
    out = list(dict.fromkeys([*keys, *columns]))
    decided, undecided = newest.where("_alike = 1").select(out), newest.where("_alike > 1")
    n_undecided = undecided.count()
    if not n_undecided:
        return decided
    same = list(dict.fromkeys([*keys, *first, "landed_at", "source_file"]))
    wanted = undecided.select(same).distinct()
    texts = revisions.join(F.broadcast(wanted) if n_undecided <= BROADCAST_ROWS else wanted, same, "left_semi")
    largest = Window.partitionBy(*keys).orderBy(F.col("record").desc())
    chosen = texts.select(*dict.fromkeys([*out, "record"]), F.row_number().over(largest).alias("_nth")).where("_nth = 1")
    return decided.unionByName(chosen.select(out))


def with_previous(
    df: DataFrame, group: Sequence[str], chunk: Column, order: Sequence[str], previous: Sequence[str]
) -> DataFrame:
    """``df`` with ``previous``, the named columns of the row before, and ``position`` from 1.

    Rows of a ``group`` follow ``order``; ``chunk`` must not fall along it. ``previous`` is
    NULL for a group's first row. Group columns hold no NULLs.
    """
    chunked = df.withColumn("_chunk", chunk)
    inside = Window.partitionBy(*group, "_chunk").orderBy(*order)
    across = Window.partitionBy(*group).orderBy("_chunk")
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        chunked.groupBy(*group, "_chunk")
        .agg(F.max_by(F.struct(*previous), F.struct(*order)).alias("_last"), F.count("*").alias("_n"))
        .select(
            *group,
            "_chunk",
            F.lag("_last").over(across).alias("_last"),
            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n"),
        )
    )
    return (
        chunked.withColumns(
            {"_lag": F.lag(F.struct(*previous)).over(inside), "_row": F.row_number().over(inside)}
        )
        .join(carried, [*group, "_chunk"])
        .select(
            *df.columns, F.coalesce("_lag", "_last").alias("previous"), (F.col("_row") + F.col("_n")).alias("position")
        )
    )


def current_articles(revisions: DataFrame) -> DataFrame:
    """Each title's revision with the largest id, in its last delivery."""
    known = revisions.where(F.col("rev_id").isNotNull())
    columns = ["article_id", "rev_id", "ts", "editor", "categories", "main_links", "templates", "word_count"]
    return last_delivered(known, ["title"], columns, ["rev_id"])


def missing_articles(current: DataFrame, titles: DataFrame) -> DataFrame:
    """``title, n_articles``: titles that current articles link to but that are not in ``titles``."""
    links = each_token(current, [], F.array_distinct("main_links"), "title")
    return links.groupBy("title").agg(F.count("*").alias("n_articles")).join(
        titles.select("title").distinct(), "title", "left_anti"
    )


def editor_word_contributions(revisions: DataFrame) -> DataFrame:
    """``editor, n_revisions, words_added, words_removed`` from changes between a title's revisions."""
    counted = last_delivered(
        revisions.where(F.col("rev_id").isNotNull() & F.col("word_count").isNotNull()),
        ["title", "rev_id"],
        ["editor", "word_count"],
    )
    chunk = F.shiftright("rev_id", REV_ID_BITS)
    changes = with_previous(counted, ["title"], chunk, ["rev_id"], ["word_count"]).select(
        "editor", (F.col("word_count") - F.coalesce("previous.word_count", F.lit(0))).alias("change")
    )
    return changes.groupBy("editor").agg(
        F.count("*").alias("n_revisions"),
        F.sum(F.greatest("change", F.lit(0))).alias("words_added"),
        F.sum(F.greatest(-F.col("change"), F.lit(0))).alias("words_removed"),
    )


def _category_states(revisions: DataFrame) -> DataFrame:
    """Every revision's sorted categories (``state``), whether they ``changed``, and its ``place`` in the title's history."""
    states = revisions.withColumn("state", F.array_sort(F.array_distinct("categories")))
    states = last_delivered(states, ["title", "rev_id"], ["ts", "editor", "state"])
    day, order = F.to_date("ts"), ["ts", "rev_id"]
    return (
        with_previous(states, ["title"], day, order, ["state"])
        .withColumn("changed", F.col("previous.state") != F.col("state"))
        .drop("previous")
        .withColumnRenamed("position", "place")
    )


def _returns(states: DataFrame, reach: str) -> DataFrame:
    """States that return after a change within ``reach``, with the revision they restore as ``previous``."""
    same = with_previous(states, ["title", "state"], F.to_date("ts"), ["ts", "rev_id"], ["rev_id", "ts", "place"])
    return same.where(F.col("changed") & (F.col("ts") <= F.col("previous.ts") + F.expr(f"INTERVAL {reach}")))


def article_revert_candidates(revisions: DataFrame, reach: str = REVERT_REACH) -> DataFrame:
    """Revisions that bring back the categories of an older revision at most ``reach`` earlier.

    ``revisions`` have a time, an id and a category line. The order, repeats and spacing of
    categories don't matter. ``n_undone`` counts the revisions in between.
    """
    return _returns(_category_states(revisions), reach).select(
        "title",
        "rev_id",
        "ts",
        "editor",
        F.col("previous.rev_id").alias("restored_rev_id"),
        (F.col("place") - F.col("previous.place") - 1).cast("bigint").alias("n_undone"),
    )


def edit_war_pairs(revisions: DataFrame, reach: str = REVERT_REACH) -> DataFrame:
    """Who undoes whose edits on a title, how often, and how often the other one returns it.

    Reverts are those of ``article_revert_candidates``. One that undoes several revisions of an
    editor counts once for this editor: it meets only the first of them, the one whose editor
    has no other revision since the restored state. Reverts look for them day by day, so a
    title that is fought over for years is no single group.
    """
    states = tables.staged(_category_states(revisions), "category-states")
    day = F.to_date("ts")
    reverts = _returns(states, reach).select(
        "title",
        "editor",
        F.col("previous.place").alias("restored"),
        F.col("place").alias("reverted_at"),
        F.explode(F.sequence(F.to_date("previous.ts"), day)).alias("day"),
    )
    edits = with_previous(states.select("title", "editor", "ts", "place"), ["title", "editor"], day, ["place"], ["place"])
    edits = edits.select(
        "title",
        day.alias("day"),
        F.col("editor").alias("undone_editor"),
        "place",
        F.coalesce("previous.place", F.lit(0)).alias("own_previous"),
    )
    undone = reverts.join(edits, ["title", "day"]).where(
        "place > restored AND place < reverted_at AND own_previous <= restored AND editor <> undone_editor"
    )
    # Both directions of a pair meet in one row, which then gives a row for each that occurs.
    a, b = F.least("editor", "undone_editor"), F.greatest("editor", "undone_editor")
    pairs = undone.groupBy("title", a.alias("a"), b.alias("b")).agg(
        F.count_if(F.col("editor") == a).alias("by_a"), F.count_if(F.col("editor") == b).alias("by_b")
    )

    def direction(editor: str, other: str) -> Column:
        return F.struct(
            F.col(editor).alias("editor"),
            F.col(other).alias("undone_editor"),
            F.col(f"by_{editor}").alias("n_times"),
            F.col(f"by_{other}").alias("n_returned"),
        )

    both = F.inline(F.array(direction("a", "b"), direction("b", "a")))
    return pairs.select("title", both).where("n_times > 0")


def edit_sessions(revisions: DataFrame, pause: str = SESSION_PAUSE) -> DataFrame:
    """Runs of an editor's edits without a break longer than ``pause``.

    Times are compared first, once each; a session's start then reaches its edits.
    """
    times = revisions.where(F.col("ts").isNotNull()).groupBy("editor", "ts", "title").agg(F.count("*").alias("n"))
    day = F.to_date("ts")
    starts = (
        with_previous(times.select("editor", "ts").distinct(), ["editor"], day, ["ts"], ["ts"])
        .withColumn("_day", day)
        .withColumn(
            "_start",
            F.when(
                F.col("previous").isNull() | (F.col("ts") > F.col("previous.ts") + F.expr(f"INTERVAL {pause}")), F.col("ts")
            ),
        )
        .select("editor", "ts", "_day", "_start")
    )
    today = Window.partitionBy("editor", "_day").orderBy("ts")
    earlier = Window.partitionBy("editor").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        starts.groupBy("editor", "_day")
        .agg(F.max("_start").alias("_last"))
        .select("editor", "_day", F.max("_last").over(earlier).alias("_carried"))
    )
    sessions = (
        starts.withColumn("_start", F.max("_start").over(today))
        .join(carried, ["editor", "_day"])
        .select("editor", "ts", F.coalesce("_start", "_carried").alias("session_start"))
    )
    return (
        times.join(sessions, ["editor", "ts"])
        .groupBy("editor", "session_start", "title")
        .agg(F.max("ts").alias("ts"), F.sum("n").alias("n"))
        .groupBy("editor", "session_start")
        .agg(F.max("ts").alias("session_end"), F.sum("n").alias("n_edits"), F.count("*").alias("n_titles"))
    )


def editor_category_affinity(revisions: DataFrame, k: int = TOP_K) -> DataFrame:
    """Each registered editor's ``k`` most edited categories and their share of the editor's edits.

    One aggregate counts both: an editor's edits altogether are those of the NULL category.
    """
    everything = F.array(F.lit(None).cast("string"))
    counts = (
        revisions.where(~F.col("is_anonymous"))
        .select("editor", F.explode(F.concat(F.array_distinct("categories"), everything)).alias("category"))
        .groupBy("editor", "category")
        .agg(F.count("*").alias("n_edits"))
    )
    totals = counts.where("category IS NULL").select("editor", F.col("n_edits").alias("_all"))
    top = top_k_per_group(counts.where("category IS NOT NULL"), ["editor"], "n_edits", "category", k)
    return top.join(totals, "editor").select(
        "editor", "rank", "category", "n_edits", (F.col("n_edits").cast("double") / F.col("_all")).alias("share")
    )


def editor_retention_cohorts(revisions: DataFrame) -> DataFrame:
    """Registered editors by the month of their first edit, and how many edit in later months.

    An editor has one row per active month, so the windows below see a few dozen rows each.
    """
    active = (
        revisions.where(~F.col("is_anonymous") & F.col("edit_date").isNotNull())
        .select("editor", F.trunc("edit_date", "month").alias("month"))
        .distinct()
    )
    first = F.min("month").over(Window.partitionBy("editor"))
    months = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = (
        active.withColumn("cohort_month", first)
        .groupBy("cohort_month", months.alias("months_since"))
        .agg(F.count("*").alias("n_active"))
    )
    size = F.first("n_active").over(Window.partitionBy("cohort_month").orderBy("months_since"))
    return counts.withColumn("n_editors", size).select(
        "cohort_month",
        "months_since",
        "n_editors",
        "n_active",
        (F.col("n_active").cast("double") / F.col("n_editors")).alias("retention"),
    )
