"""The prefix trie of conversations: which of them begin alike, and what sharing would save.

A node is a distinct sequence of first turns. Every conversation becomes rows of ``TURNS``
positional turn ids, and one SQL ``ROLLUP`` over these columns aggregates all prefixes at
once. A longer conversation continues in further rows, each keyed by the node where the row
before it ended, so its length does not matter.

The key of a node is the exclusive or of its turns' ids, which depend on their positions:
a row finds its own node, its parent and the next row's key without looking at other rows.

Sums over a subtree count each node once. Every node belongs to its smallest member; what a
conversation owns is the lower end of its own path. So a second rollup, over what members own,
gives the sums, less what the node's owner owns above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revscope.llm.staging import if_small, staged

# Turns in one row of the rollup.
TURNS = 8

# Conversation ids that differ above this bit are joined into text separately.
ID_BITS = 12

# Nodes with more children than this are matched with them by broadcast.
HUB_CHILDREN = 100_000

KEY = ["a", "b"]
NO_MEMBERS = hashlib.sha256(b"").hexdigest()


def identify_turns(
    turns: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """``conv_id, place, turn_id, n_bytes``: each turn's place from 0, a digest of role and text, and its size.

    Turns are ordered by number (null first), then role, the beginning of the text and the
    digest; repeated rows are repeated turns. A null role or text is empty. Rows without a
    conversation id belong to no conversation and are left out.
    """
    said, spoken = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (text, role))
    digest = F.unhex(F.sha2(F.concat(F.length(spoken).cast("string"), F.lit(" "), spoken, said), 256))
    rows = turns.where(F.col(id).isNotNull()).select(
        F.col(id).cast("long").alias("conv_id"),
        F.col(turn).alias("turn"),
        spoken.alias("role"),
        F.left(said, F.lit(32)).alias("start"),
        F.substring(digest, 1, 16).alias("turn_id"),
        F.octet_length(said).cast("long").alias("n_bytes"),
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "start", "turn_id")
    return rows.select("conv_id", (F.row_number().over(order) - 1).alias("place"), "turn_id", "n_bytes")


def _paths(turns: DataFrame) -> DataFrame:
    """Every turn with its position-bound id and the key of the node before it; one row for no turns."""
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy(F.col("turn_id").isNull(), "place")
    numbered = turns.select(
        "conv_id",
        "turn_id",
        "n_bytes",
        (F.row_number().over(order) - 1).alias("place"),
        F.count("turn_id").over(whole).alias("length"),
    ).where(F.col("turn_id").isNotNull() | ((F.col("length") == 0) & (F.col("place") == 0)))
    ids = numbered.withColumns(
        {k: F.when(F.col("turn_id").isNotNull(), F.xxhash64(F.lit(k), "place", "turn_id")) for k in KEY}
    )
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    return ids.select(
        "conv_id",
        "place",
        "length",
        F.when(F.col("turn_id").isNotNull(), F.struct(*KEY, "n_bytes")).alias("turn"),
        F.struct(*(F.coalesce(F.bit_xor(k).over(before), F.lit(0)).alias(k) for k in KEY)).alias("node"),
    )


def _blocks(paths: DataFrame) -> DataFrame:
    """``TURNS`` turns to a row, as columns ``t1`` and up, with the node that they start from."""
    at = F.col("place") % TURNS
    return paths.groupBy("conv_id", F.floor(F.col("place") / TURNS).alias("block")).agg(
        F.max("length").alias("length"),
        F.max(F.when(at == 0, F.col("node"))).alias("root"),
        *(F.max(F.when(at == i, F.col("turn"))).alias(f"t{i + 1}") for i in range(TURNS)),
    )


def _prefixes(blocks: DataFrame, *totals: str) -> DataFrame:
    """``totals`` over the members of every node, with its key, depth, last turn and smallest member."""
    turns = [f"t{i + 1}" for i in range(TURNS)]
    groups = blocks.sparkSession.sql(
        f"""
        SELECT block, root, {", ".join(turns)}, {TURNS} - bit_count(grouping_id()) AS level,
               min(conv_id) AS conv_id, {", ".join(totals)}
        FROM {{blocks}}
        GROUP BY block, root, ROLLUP ({", ".join(turns)})
        """,
        blocks=blocks,
    )
    # A conversation that ends inside the row gives groups below its last turn: they are no nodes.
    held = sum((F.col(t).isNotNull().cast("int") for t in turns), F.lit(0))
    nodes = groups.where((held == F.col("level")) & ((F.col("level") > 0) | (F.col("block") == 0)))

    def key(k: str) -> Column:
        out = F.col(f"root.{k}")
        for t in turns:
            out = out.bitwiseXOR(F.coalesce(F.col(f"{t}.{k}"), F.lit(0)))
        return out.alias(k)

    names = [total.rsplit(" ", 1)[1] for total in totals]
    return nodes.select(
        *(key(k) for k in KEY),
        (F.col("block") * TURNS + F.col("level")).cast("long").alias("depth"),
        F.coalesce(*reversed(turns)).alias("turn"),
        "conv_id",
        *names,
    )


def _digest_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 for each run of rows with one key, over their texts joined by commas."""
    key, digest, done = None, None, []

    def out() -> pa.RecordBatch:
        a, b, hashes = zip(*done) if done else ((), (), ())
        done.clear()
        return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(hashes, pa.string())], [*KEY, "ends_sha256"])

    for batch in batches:
        for a, b, ids in zip(*(batch[name].to_pylist() for name in (*KEY, "ids"))):
            if (a, b) == key:
                digest.update(b",")
            else:
                if key:
                    done.append((*key, digest.hexdigest()))
                key, digest = (a, b), hashlib.sha256()
            digest.update(ids.encode())
        yield out()
    if key:
        done.append((*key, digest.hexdigest()))
        yield out()


def _ends(paths: DataFrame) -> DataFrame:
    """For every node where conversations end, the digest of their ids.

    The ids are joined in runs of at most ``2 ** ID_BITS``, which then stream through one
    digest, so that a node where a third of all conversations end needs no more memory.
    """
    last = paths.where((F.col("place") == F.col("length") - 1) | (F.col("length") == 0))
    node = [F.col(f"node.{k}").bitwiseXOR(F.coalesce(F.col(f"turn.{k}"), F.lit(0))).alias(k) for k in KEY]
    runs = (
        last.select(*node, "conv_id")
        .groupBy(*KEY, F.shiftright("conv_id", ID_BITS).alias("run"))
        .agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    )
    ordered = runs.repartition(*KEY).sortWithinPartitions(*KEY, "run")
    return ordered.mapInArrow(_digest_runs, "a long, b long, ends_sha256 string")


def build_trie(turns: DataFrame) -> DataFrame:
    """One row per node of the trie of conversations, the root included.

    ``turns`` are ``conv_id, place, turn_id, n_bytes`` as ``identify_turns`` gives them, in the
    order of ``place``; other columns don't matter. A row without ``turn_id`` states that a
    conversation exists, with or without turns. No conversations give no nodes.

    ``conv_id`` is the node's smallest member, ``parent_conv_id`` its parent's (null for the
    root). ``n_convs`` counts members, ``n_children`` children, ``n_leaves`` childless nodes in
    the subtree. ``saved_tokens`` sums, over the subtree, the bytes of a node's last text times
    its members but one. ``ends_sha256`` is the SHA-256 of the ascending ids of the members
    that end at the node, joined by commas.
    """
    paths = staged(_paths(turns), "conversation-paths")
    blocks = staged(_blocks(paths), "conversation-blocks")
    members = _prefixes(blocks, "count(*) AS n_convs", "max(length) AS longest")
    nodes = members.select(
        *KEY,
        *(F.col(k).bitwiseXOR(F.col(f"turn.{k}")).alias(f"parent_{k}") for k in KEY),
        "conv_id",
        "depth",
        "n_convs",
        ((F.col("n_convs") - 1) * F.coalesce("turn.n_bytes", F.lit(0))).alias("saved"),
        (F.col("longest") == F.col("depth")).cast("long").alias("leaf"),
    )
    own = Window.partitionBy("conv_id")
    down = own.orderBy(F.col("depth").desc())
    nodes = staged(
        nodes.withColumns(
            {
                "saved_below": F.sum("saved").over(down),
                "leaves_below": F.sum("leaf").over(down),
                "top": F.col("depth") == F.min("depth").over(own),
                "continues": (F.col("depth") < F.max("depth").over(own)).cast("long"),
            }
        ),
        "trie-nodes",
    )
    owned = nodes.where("top").select("conv_id", F.col("saved_below").alias("saved"), F.col("leaves_below").alias("leaves"))
    sums = _prefixes(blocks.join(owned, "conv_id"), "sum(saved) AS saved_all", "sum(leaves) AS leaves_all")

    # A node's parent has the same smallest member, but for the topmost node that each one owns.
    tops = nodes.where("top AND depth > 0").select("conv_id", "depth", *(F.col(f"parent_{k}").alias(k) for k in KEY))
    children = staged(tops.groupBy(*KEY).agg(F.count("*").alias("branches")), "trie-branches")
    parents = nodes.select(*KEY, F.col("conv_id").alias("parent")).join(children, KEY)
    hubs = if_small(staged(parents.where(F.col("branches") > HUB_CHILDREN).select(*KEY, F.col("parent").alias("hub")), "trie-hubs"))
    rest = parents.where(F.col("branches") <= HUB_CHILDREN).select(*KEY, "parent")
    by_hub = tops.join(hubs, KEY, "left")
    above = (
        by_hub.where("hub IS NOT NULL")
        .select("conv_id", "depth", F.col("hub").alias("parent"))
        .unionByName(by_hub.where("hub IS NULL").join(rest, KEY).select("conv_id", "depth", "parent"))
    )
    return (
        nodes.join(sums.select("conv_id", "depth", "saved_all", "leaves_all"), ["conv_id", "depth"])
        .join(owned.select("conv_id", F.col("saved").alias("saved_own"), F.col("leaves").alias("leaves_own")), "conv_id")
        .join(above, ["conv_id", "depth"], "left")
        .join(children, KEY, "left")
        .join(_ends(paths), KEY, "left")
        .select(
            "conv_id",
            "depth",
            F.when(F.col("top"), F.col("parent")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
            "n_convs",
            (F.coalesce("branches", F.lit(0)) + F.col("continues")).alias("n_children"),
            (F.col("leaves_all") - F.col("leaves_own") + F.col("leaves_below")).alias("n_leaves"),
            (F.col("saved_all") - F.col("saved_own") + F.col("saved_below")).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(NO_MEMBERS)).alias("ends_sha256"),
        )
    )
