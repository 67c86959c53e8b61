"""The main-namespace link graph between article titles: importance ranks and components.

Both algorithms iterate over DataFrames of numeric ids. Every iteration's result is written
as Parquet under the session's checkpoint directory and read back: this cuts the lineage
(which would otherwise double each step, as every step reads the previous result twice), and
a lost executor costs one iteration rather than the whole run. Each run removes the
iteration folders it wrote once it no longer needs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.plans import tables

DAMPING = 0.85

# Iteration stops once no rank moves by more than this between two iterations; the
# distance to the fixed point is then below TOLERANCE * DAMPING / (1 - DAMPING).
TOLERANCE = 1e-11
MAX_ITERATIONS = 500

# Iteration steps chained in one plan between two written results.
STEPS_PER_PASS = 8

# Rounds after which a component search gives up; their number grows with the logarithm of
# the largest component, so no graph that can be stored comes near.
MAX_ROUNDS = 100

# A node with more edges than this is joined by broadcast, so its edges stay spread over all
# tasks. There are at most edges / HUB_EDGES * 2 such nodes.
HUB_EDGES = 1_000_000


class NotConverged(RuntimeError):
    """An iteration limit was reached before the result was final."""


class _Steps:
    """Writes each iteration's result to its own folder and drops the folder before last."""

    def __init__(self, spark, name: str):
        self.spark = spark
        self.root = tables.fresh_folder(spark, name)
        self.written: list[str] = []

    def keep(self, df: DataFrame, name: str = "fixed") -> DataFrame:
        """Write an input that every iteration reads; kept for the whole run."""
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write one iteration's result; the result two steps back is no longer read."""
        path = f"{self.root}/step={len(self.written)}"
        df.write.parquet(path)
        self.written.append(path)
        if len(self.written) > 2:
            tables.remove_own_folder(self.spark, self.written[-3])
        return self.spark.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame, max_rounds: int = MAX_ROUNDS, hub_edges: int = HUB_EDGES) -> DataFrame:
    """``node, component`` for every node of the undirected edges ``a, b``.

    A component is named by its smallest node. Uses the alternating large-star / small-star
    rounds of Kiveris et al. (2014): each round is a few joins and per-node minimums, the
    number of rounds grows with the log of the component size, and no node's neighbourhood
    is ever gathered into one row. Nodes may be of any type that has an order; edges with a
    NULL end are ignored, and a node linked only to itself is a component of its own.

    Raises ``NotConverged`` when ``max_rounds`` rounds are not enough.
    """
    steps = _Steps(edges.sparkSession, "components")
    edges = edges.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL")
    nodes = steps.keep(edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct(), "nodes")
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()

    def both_ways(e: DataFrame) -> DataFrame:
        return e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))

    def with_least(e: DataFrame, least: DataFrame, n_links: int) -> DataFrame:
        """``e`` with the value ``m`` of its node ``u``; the edges of hubs are not moved."""
        if n_links <= hub_edges:  # too few for any hub
            return e.join(least.drop("n"), "u")
        hubs = F.broadcast(least.where(F.col("n") > hub_edges).drop("n"))
        rest = least.where(F.col("n") <= hub_edges).drop("n")
        return e.join(hubs, "u").unionByName(e.join(rest, "u"))

    def digest(e: DataFrame):
        return tuple(e.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.xxhash64("v", "u") % 1_000_003)).first())

    links = steps.materialize(links)
    before = digest(links)
    for _ in range(max_rounds):
        # Large star: every neighbour larger than u is attached to the smallest of u's closed neighbourhood.
        sym = both_ways(links)
        low = sym.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"), F.count("*").alias("n"))
        large = (
            with_least(sym.where("v > u"), low, before[0])
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .where("u <> v")
            .distinct()
        )
        large = steps.materialize(large)
        # Small star: u and its smaller neighbours are attached to the smallest of them.
        low = large.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n"))
        small = (
            with_least(large, low, before[0])
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(low.select("u", F.col("m").alias("v")))
            .where("u <> v")
            .distinct()
        )
        links = steps.materialize(small)
        now = digest(links)
        if now == before:
            break
        before = now
    else:
        if before[0]:
            raise NotConverged(f"components are not final after {max_rounds} rounds")
    return nodes.join(links.select(F.col("u").alias("node"), "v"), "node", "left").select(
        "node", F.coalesce("v", "node").alias("component")
    )


def _links(revisions_full: DataFrame) -> DataFrame:
    """Distinct ``src, dst``, with one row without ``dst`` for titles without links."""
    linked = F.explode_outer("main_links").alias("dst")
    return revisions_full.select(F.col("title").alias("src"), linked).distinct()


def _numbered(steps: _Steps, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Titles with ids (``id, title``), and the links between them by id (``a, b``).

    Both come from one reading of the links. Ids are written before use, so a recomputed
    task cannot renumber them.
    """
    links = steps.keep(links, "links")
    nodes = links.select(F.col("src").alias("title")).distinct()
    nodes = steps.keep(nodes.select(F.monotonically_increasing_id().alias("id"), "title"), "titles")
    a, b = (nodes.select(F.col("id").alias(end), F.col("title").alias(name)) for end, name in (("a", "src"), ("b", "dst")))
    edges = links.where("dst IS NOT NULL AND src <> dst").join(b, "dst").join(a, "src").select("a", "b")
    return nodes, steps.keep(edges, "edges")


def link_rank(
    revisions_full: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
    steps_per_pass: int = STEPS_PER_PASS,
) -> DataFrame:
    """``title, rank``: PageRank over the links of each title's latest revision; ranks sum to 1.

    The latest revision is the one with the largest ``rev_id``; links count once, and only
    between titles of the table. Titles without out-links spread their rank evenly over all
    titles. With that rule the ranks are proportional to ``y = 1 + damping * P^T y``, where
    ``P`` holds the out-link weights (zero rows for titles without links), so the iteration
    needs no global sum per step: several steps are chained in one plan (each a join of the
    edges with ``y`` and a sum per destination), the result is written, and one small
    aggregate checks the change. Ranks are ``y`` divided by its total at the end.

    Raises ``NotConverged`` when ``max_iterations`` steps are not enough.
    """
    steps = _Steps(revisions_full.sparkSession, "link_rank")
    numbered = revisions_full.withColumn("rev_id", F.coalesce("rev_id", F.lit(-1)))  # without a number: the earliest
    latest = numbered.groupBy("title").agg(F.max("rev_id").alias("rev_id"))
    nodes, edges = _numbered(steps, _links(numbered.join(latest, ["title", "rev_id"], "left_semi")))
    out_degree = edges.groupBy("a").agg(F.count("*").alias("deg"))
    weighted = steps.keep(
        edges.join(out_degree, "a").select("a", "b", (F.lit(damping) / F.col("deg")).alias("w")), "weights"
    )
    ids = nodes.select("id")
    y = ids.withColumn("y", F.lit(1.0))

    def step(current: DataFrame) -> DataFrame:
        incoming = (
            weighted.join(current.select(F.col("id").alias("a"), "y"), "a")
            .groupBy(F.col("b").alias("id"))
            .agg(F.sum(F.col("y") * F.col("w")).alias("incoming"))
        )
        return ids.join(incoming, "id", "left").select(
            "id", (F.lit(1.0) + F.coalesce("incoming", F.lit(0.0))).alias("y")
        )

    done, converged, total = 0, False, 1.0
    while done < max_iterations and not converged:
        for _ in range(steps_per_pass - 1):
            y = step(y)
        previous = y
        y = step(previous).join(previous.withColumnRenamed("y", "_prev"), "id")
        y = steps.materialize(y.select("id", "y", F.abs(F.col("y") - F.col("_prev")).alias("change")))
        done += steps_per_pass
        stats = y.agg(F.max("change").alias("change"), F.sum("y").alias("total")).first()
        y = y.drop("change")
        total = stats["total"] or 1.0
        converged = stats["total"] is None or stats["change"] / total <= tolerance
    if not converged:
        raise NotConverged(f"ranks still move by more than {tolerance} after {done} steps")
    return nodes.join(y, "id").select("title", (F.col("y") / F.lit(total)).alias("rank"))


def link_components(revisions_full: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``title, component, n_titles``: connected components of the undirected link graph.

    Two titles are linked when any revision of either one links to the other. The component
    is named by its smallest title in binary order; a title without links is its own.
    """
    steps = _Steps(revisions_full.sparkSession, "link_components")
    nodes, edges = _numbered(steps, _links(revisions_full))
    found = connected_components(edges, max_rounds).withColumnRenamed("node", "id")
    labelled = steps.keep(
        nodes.join(found, "id", "left").select("title", F.coalesce("component", "id").alias("group")), "labelled"
    )
    names = labelled.groupBy("group").agg(F.min("title").alias("component"), F.count("*").alias("n_titles"))
    return labelled.join(names, "group").select("title", "component", "n_titles")
