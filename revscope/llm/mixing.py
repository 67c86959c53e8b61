"""Mixing sources to target weights with Pareto order sampling.

Each source gets a target number of words. A document's expected number of copies is
target / size of its source, more for long documents and less for short ones, so that the
source's target is met. Its whole part is certain: so many copies enter. The rest is an
inclusion probability ``p`` for a fixed-size sample: each document draws a random number ``u``
and is ranked by its odds over the odds of its ``p``, ``(u / (1 - u)) / (p / (1 - p))``;
documents enter in this order until the source's remaining words are used up. The draw depends
on id and text only, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revscope.llm.staging import if_small, staged, text_of, word_count
from revscope.plans import tables

# Ranks are first summed in this many intervals per source, so only the documents of the one
# interval where the sample ends are put in order.
INTERVALS = 1 << 14

# Documents of this many words are half way between the shortest and the longest in how much
# they are favoured; FAVOUR (0 to 1) is how far expected copies may move from their average.
HALF_WORDS, FAVOUR = 500, 0.8

# Documents added after the sample to fill what the last one left open.
FILLERS = 3


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``.

    Sources in code point order (null last) weigh ``weights``, repeating, and share
    ``share`` times all words by weight. No target exceeds ``most`` times its source's size;
    the excess goes to the others by weight. This is one common level: sources are filled in
    order of size per weight, and the level is what the sources not yet full can share.
    There is one row per source, so the ordering is small.
    """
    everything = Window.partitionBy()
    named = Window.partitionBy().orderBy(F.col("source").asc_nulls_last())
    filling = Window.partitionBy().orderBy("per_weight", "position")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(
        F.array(*(F.lit(float(w)) for w in weights)), (F.col("position") % len(weights) + 1).cast("int")
    )
    levels = (
        sizes.withColumn("position", F.row_number().over(named) - 1)
        .withColumn("weight", weight)
        .withColumn("cap", F.lit(float(most)) * F.col("source_size"))
        .withColumn("per_weight", F.col("cap") / F.col("weight"))
        .withColumn("total", F.lit(float(share)) * F.sum("source_size").over(everything))
        .withColumn("open_words", F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn(
            "open_weight", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
        )
        .withColumn("level", F.col("open_words") / F.col("open_weight"))
        .withColumn(
            "common",
            F.first(F.when(F.col("level") <= F.col("per_weight"), F.col("level")), ignorenulls=True).over(
                filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        )
    )
    share_of = F.coalesce(F.col("common") * F.col("weight"), F.col("cap"))
    return levels.select("source", "source_size", F.least("cap", share_of).alias("target"))


def _rank(p: Column, *identity: Column) -> Column:
    """The Pareto rank as a probability, ``odds / (1 + odds)``, so it lies between 0 and 1."""
    u = (F.pmod(F.xxhash64(*identity), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    odds = (u / (1 - u)) / (p / (1 - p))
    return F.when(p > 0, odds / (1 + odds)).otherwise(1.0)


def _length(size: Column) -> Column:
    """From 0 for an empty document towards 1 for a very long one."""
    return size / (size + float(HALF_WORDS))


def _expected(size: Column, of: Column, most: float) -> Column:
    """Expected copies of a document, from its source's ``rate``, ``spread`` and ``middle``.

    Weighted by size they average ``rate``, and they stay between 0 and ``most``.
    """
    moved = of["rate"] + of["spread"] * (_length(size) - of["middle"])
    return F.when(of["spread"] > 0, F.least(F.greatest(moved, F.lit(0.0)), F.lit(float(most)))).otherwise(of["rate"])


def mix_sources(
    documents: DataFrame,
    weights: list[float],
    share: float = 1.5,
    most: float = 2.0,
    id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """All rows and columns of ``documents`` with ``size, source_size, target, copies, taken``.

    ``size`` counts the words of a text, ``copies`` says how often the mix holds the document
    and ``taken`` is their product. A null text has no words; documents without words are
    never sampled. A null source is a source. Rows equal in id and text draw the same number
    and enter together. Columns of these names in ``documents`` are replaced.

    Documents are taken whole, so a source meets its target as closely as the sizes of the last
    few documents allow.
    """
    drawn = [F.col(id), text_of(text)]
    key = F.struct(F.col(source).alias("source"))
    docs = staged(
        documents.select(
            F.col(source).alias("source"), word_count(text).alias("size"), F.xxhash64(*drawn).alias("draw")
        ),
        "document-sizes",
    )
    lengths = F.sum(F.col("size") * _length(F.col("size"))) / F.nullif(F.sum("size"), F.lit(0))
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"), lengths.alias("middle"))
    rate = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    targets = staged(
        source_targets(sizes.select("source", "source_size"), weights, share, most)
        .withColumn("key", F.struct("source"))
        .join(sizes.select(F.struct("source").alias("key"), F.coalesce("middle", F.lit(0.0)).alias("middle")), "key")
        .withColumn("rate", rate)
        .withColumn("spread", FAVOUR * F.least(F.col("rate"), most - F.col("rate")))
        .withColumn("of", F.struct("rate", "spread", "middle"))
        .select("key", "source_size", "target", "of"),
        "source-targets",
    )
    expected = _expected(F.col("size"), F.col("of"), most)
    rated = (
        docs.where("size > 0")
        .withColumn("key", F.struct("source"))
        .join(if_small(targets), "key")
        .select("key", "size", "draw", "target", F.floor(expected).alias("certain"), (expected - F.floor(expected)).alias("p"))
    )
    certain = rated.groupBy("key").agg(F.sum(F.col("certain") * F.col("size")).alias("words"))
    wanted = F.floor(F.col("target") + 1e-6) - F.coalesce("words", F.lit(0))
    targets = staged(targets.join(certain, "key", "left").withColumn("wanted", wanted).drop("words"), "source-targets")
    ranked = staged(
        rated.where("p > 0")
        .join(if_small(targets.select("key", "wanted")), "key")
        .withColumn("rank", _rank(F.col("p"), F.col("draw")))
        .withColumn("interval", F.floor(F.col("rank") * INTERVALS))
        .select("key", "wanted", "interval", "rank", "draw", "size"),
        "document-ranks",
    )
    by_interval = Window.partitionBy("key").orderBy("interval")
    ends = (
        ranked.groupBy("key", "interval", "wanted")
        .agg(F.sum("size").alias("words"))
        .withColumn("upto", F.sum("words").over(by_interval))
        .where("upto > wanted")
        .groupBy("key")
        .agg(F.min_by(F.struct("interval", (F.col("upto") - F.col("words")).alias("before")), "interval").alias("end"))
    )
    in_order = Window.partitionBy("key").orderBy("rank", "draw")  # equal draws are peers: all or none
    last = (
        ranked.join(if_small(staged(ends, "sample-ends")), "key")
        .where("interval = end.interval")
        .withColumn("upto", F.col("end.before") + F.sum("size").over(in_order))
        .groupBy("key", "end")
        .agg(
            F.max(F.when(F.col("upto") <= F.col("wanted"), F.struct("rank", "draw"))).alias("last"),
            F.max(F.when(F.col("upto") <= F.col("wanted"), F.col("upto"))).alias("upto"),
        )
        .select(
            "key",
            F.coalesce("last", F.struct((F.col("end.interval") / INTERVALS).alias("rank"), F.lit(-(1 << 63)).alias("draw"))).alias("last"),
            F.coalesce("upto", "end.before").alias("filled"),
        )
    )
    cuts = staged(
        targets.join(last, "key", "left").withColumn("fillers", F.array().cast("array<bigint>")), "sample-cuts"
    )
    for k in range(FILLERS):  # only the last may go beyond the target, by less than it closes
        cuts = staged(_fill(ranked, cuts, 2 if k == FILLERS - 1 else 1), "sample-cuts")
    cut = F.struct(*(c for c in cuts.columns if c != "key")).alias("cut")
    own = F.struct("rank", "draw")
    inside = F.col("cut.last").isNull() | (own <= F.col("cut.last")) | F.array_contains("cut.fillers", F.col("draw"))
    added = ["size", "source_size", "target", "copies", "taken"]
    expected = _expected(F.col("size"), F.col("cut.of"), most)
    return (
        documents.select(
            F.struct(*(c for c in documents.columns if c not in added)).alias("row"),
            key.alias("key"),
            word_count(text).alias("size"),
            F.xxhash64(*drawn).alias("draw"),
        )
        .join(if_small(cuts.select("key", cut)), "key")
        .withColumns({"certain": F.floor(expected), "p": expected - F.floor(expected)})
        .withColumn("rank", _rank(F.col("p"), F.col("draw")))
        .withColumn("sampled", (F.col("size") > 0) & (F.col("p") > 0) & F.coalesce(inside, F.lit(False)))
        .withColumn("copies", F.col("certain") + F.col("sampled").cast("long"))
        .select("row.*", "size", "cut.source_size", "cut.target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def _fill(ranked: DataFrame, cuts: DataFrame, most: int) -> DataFrame:
    """Add to each source the left-out document that brings it closest to its target.

    It has fewer than ``most`` times the missing words, or exactly these.
    """
    small = cuts.where("last IS NOT NULL").select("key", "last", "filled", "fillers")
    fits = (
        ranked.join(if_small(small), "key")
        .where(
            (F.struct("rank", "draw") > F.col("last"))
            & ~F.array_contains("fillers", F.col("draw"))
            & (F.col("size") <= most * (F.col("wanted") - F.col("filled")))
        )
        .groupBy("key", "draw", "rank")
        .agg(F.sum("size").alias("words"), F.first("wanted").alias("wanted"), F.first("filled").alias("at"))
        .where(F.col("words") <= most * (F.col("wanted") - F.col("at")))
        .groupBy("key")
        .agg(F.min_by(F.struct("draw", "words"), F.struct(F.abs(F.col("wanted") - F.col("at") - F.col("words")), "rank", "draw")).alias("filler"))
    )
    return cuts.join(fits, "key", "left").select(
        *(c for c in cuts.columns if c not in ("filled", "fillers")),
        (F.col("filled") + F.coalesce("filler.words", F.lit(0))).alias("filled"),
        F.when(F.col("filler").isNull(), F.col("fillers"))
        .otherwise(F.array_append("fillers", F.col("filler.draw")))
        .alias("fillers"),
    )


def repeat_documents(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """The mix itself: each document as many times as ``copies`` says."""
    return mixed.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(columns)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix at weights 5, 2, 1 and 150% of all words takes of every document."""
    mixed = mix_sources(tables.load(spark, tables_dir, "documents"), [5, 2, 1], share=1.5, most=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
