"""Near copies: an exact Jaccard join over word shingles with several global token orders.

Two texts as similar as asked differ in a bounded part of their shingles. So under any order
of all shingles, their first few (the prefix) have one in common. Candidates must share
prefix shingles under several different orders before their similarity is computed.

1. A quarter of all shingles, chosen by hash, comes first in the first order, and among
   these the ones that occur in one text only. Texts whose whole prefix is such shingles have
   no partner. In most collections this settles nearly all texts from counts alone.
2. The others are ordered by rarity. A prefix shingle of a few texts makes pairs of them, which
   are compared exactly. In a large collection most texts share such a shingle with an unrelated
   one, so these must not be chained together.
3. Texts that share more frequent prefix shingles form neighbourhoods. Within a neighbourhood, pairs pass the prefix filters of further orders, and what is left
   is compared exactly. Pairs that are already connected need no comparison, since the
   result is which texts hang together. Large neighbourhoods are compared in blocks of
   bounded size: first all against one block, then only the texts that this leaves apart.

Texts with equal shingle sets stand for each other throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revscope.llm import words
from revscope.llm.staging import if_small, staged
from revscope.operators.graph import connected_components
from revscope.plans import tables

COUNTED_FIRST = 4  # one in so many shingles is counted over all texts
PAIRED_TEXTS = 8  # a prefix shingle of at most so many texts makes pairs
BLOCK_SHINGLES = 1_000_000  # shingles of one side of a comparison task (8 bytes each)
ORDERS = 3


def shingle_sets(text: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles (as hashes) of every text.

    A text of fewer words than ``size`` is one shingle, a text without words has none.
    """
    w = words.words(text, lower=True)
    code = words.hash_words(w)
    n = np.diff(w.first)
    at = words.windows(w, size)[0]
    full = words.hash_spans(code, at, at + size)
    short = words.hash_spans(code, w.first[:-1], w.first[1:])
    ends = np.cumsum(np.maximum(n - size + 1, 0))
    for i, k in enumerate(n.tolist()):
        if k >= size:
            yield np.unique(full[ends[i] - (k - size + 1) : ends[i]])
        else:
            yield short[i : i + 1] if k else full[:0]


def _read(documents: DataFrame, size: int, columns: dict, fields: str) -> DataFrame:
    """One row per text with values computed from its shingles, behind its id."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.pieces(batches):
            sets = list(shingle_sets(batch["text"], size))
            values = [pa.array([f(s) for s in sets], kind) for f, kind in columns.values()]
            yield pa.RecordBatch.from_arrays([batch["id"], *values], ["id", *columns])

    return documents.select("id", "text").mapInArrow(read, f"id {documents.schema['id'].dataType.simpleString()}, {fields}")


def _set_name(s: np.ndarray) -> bytes:
    """A 128-bit name of a set: two sums over different mixes of its members."""
    return np.array([s.sum(dtype=np.uint64), words.mix(s + np.uint64(1)).sum(dtype=np.uint64)]).tobytes() if len(s) else None


_NAME = (_set_name, pa.binary())
_SIZE = (len, pa.int64())
_COUNTED = (lambda s: s[s % np.uint64(COUNTED_FIRST) == 0].view(np.int64), pa.list_(pa.int64()))
_ALL = (lambda s: s.view(np.int64), pa.list_(pa.int64()))


class _Sets:
    """The shingle sets of one comparison, as flat arrays, with their prefixes under each order."""

    def __init__(self, rows: pa.Table, percent: int):
        self.id = rows["node"].to_pylist()
        lists = rows["shingles"].combine_chunks()
        lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
        self.n = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        self.shingles = lists.flatten().to_numpy(zero_copy_only=False)
        self.first = np.concatenate([[0], np.cumsum(self.n)])
        self.percent = percent

    def prefixes(self, rank: np.ndarray) -> np.ndarray:
        """Which shingles are in their set's prefix when ordered by ``rank``."""
        owner = np.repeat(np.arange(len(self.n)), self.n)
        order = np.lexsort((rank, owner))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order)) - self.first[owner]
        return place <= (self.n - -(-self.percent * self.n // 100))[owner]


def _links(rows: pa.Table, percent: int) -> list[tuple]:
    """Pairs of sets that are similar enough, as many as connect all that hang together.

    Sets of side 0 and 1 are compared with each other (and side 0 with itself where
    ``inner`` says so); sets of equal ``part`` are connected already.
    """
    sets = _Sets(rows, percent)
    side = rows["side"].to_numpy()
    part = np.unique(np.array(rows["part"].to_pylist(), dtype=str), return_inverse=True)[1]
    inner = bool(rows["inner"][0].as_py())
    kinds, token, count = np.unique(sets.shingles, return_inverse=True, return_counts=True)
    by_hash = [words.mix(kinds.view(np.uint64) + np.uint64(k)) for k in range(ORDERS - 1)]
    orders = [np.lexsort((kinds, count)), *(np.argsort(h) for h in by_hash)]
    prefixes = []
    for order in orders:
        rank = np.empty(len(kinds), np.int64)
        rank[order] = np.arange(len(kinds))
        inside = np.flatnonzero(sets.prefixes(rank[token]))
        owner = np.searchsorted(sets.first, inside, side="right") - 1
        prefixes.append((token[inside], np.searchsorted(owner, np.arange(len(sets.n)))))
    found, mark = [], np.zeros(len(kinds), bool)
    everyone = np.arange(len(sets.n))
    for x in np.flatnonzero(side == 0):
        later = (everyone > x) & (side == 0) if inner else np.zeros(len(everyone), bool)
        others = ((side == 1) | later) & (part != part[x])
        for tokens, first in prefixes:
            if not others.any():
                break
            own = tokens[first[x] : first[x + 1] if x + 1 < len(first) else None]
            mark[own] = True
            others &= np.add.reduceat(mark[tokens], first) > 0
            mark[own] = False
        others = np.flatnonzero(others)
        if len(others):
            own = token[sets.first[x] : sets.first[x + 1]]
            mark[own] = True
            for y in others.tolist():
                if part[y] != part[x]:
                    common = int(np.count_nonzero(mark[token[sets.first[y] : sets.first[y + 1]]]))
                    if 100 * common >= percent * (len(own) + int(sets.n[y]) - common):
                        found.append((sets.id[x], sets.id[y]))
                        part[part == part[y]] = part[x]
            mark[own] = False
    return found


def _compare(tasks: DataFrame, percent: int) -> DataFrame:
    """``a, b``: links found in every group of rows ``task, side, inner, part, node, shingles``."""
    kind = tasks.schema["node"].dataType.simpleString()

    def compare(rows: pa.Table) -> pa.Table:
        found = _links(rows, percent)
        kinds = rows.schema.field("node").type
        return pa.table({end: pa.array([pair[k] for pair in found], kinds) for k, end in enumerate("ab")})

    return tasks.groupBy("task").applyInArrow(compare, f"a {kind}, b {kind}")


def _similar_pairs(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``a, b``: the similar ones among all pairs of nodes that have a ``shingle`` in common."""
    groups = members.groupBy("shingle").agg(F.sort_array(F.collect_set("node")).alias("nodes")).select("nodes").distinct()
    first = groups.select("nodes", F.posexplode("nodes").alias("place", "a"))
    pairs = first.select("a", F.explode(F.expr("slice(nodes, place + 2, size(nodes))")).alias("b")).distinct()
    of_a, of_b = (sets.select(F.col("node").alias(end), F.col("shingles").alias(f"of_{end}")) for end in "ab")
    common = F.size(F.array_intersect("of_a", "of_b"))
    similar = 100 * common >= percent * (F.size("of_a") + F.size("of_b") - common)
    return pairs.join(of_a, "a").join(of_b, "b").where(similar).select("a", "b")


def _blocks(column: str):
    """The block of a node among as many as ``column`` says."""
    return F.pmod(F.xxhash64("node"), F.col(column))


def _similar(sets: DataFrame, prefix: DataFrame, percent: int) -> DataFrame:
    """``a, b``: enough links between ``sets`` to connect all that hang together."""
    first = prefix.groupBy("shingle").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1")
    shared = prefix.join(first, "shingle")
    pairs = _similar_pairs(shared.where(F.col("n") <= PAIRED_TEXTS), sets, percent)
    near = shared.where(F.col("n") > PAIRED_TEXTS).select(F.col("node").alias("a"), "b").distinct()
    area = connected_components(near).withColumnRenamed("component", "area")
    placed = sets.select("node", F.size("shingles").alias("n")).join(area, "node")
    size = placed.groupBy("area").agg(
        F.count("*").alias("members"), F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks")
    )
    placed = staged(placed.join(size.where("members > 1"), "area").withColumn("block", _blocks("blocks")), "neighbours")

    # Everything against the first block of its neighbourhood.
    against = F.when(F.col("block") == 0, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))
    tasks = placed.withColumn("with", F.explode(against)).select(
        "node",
        F.struct("area", "with").alias("task"),
        F.when(F.col("block") == 0, 0).otherwise(1).alias("side"),
        (F.col("with") == 0).alias("inner"),
        F.col("node").cast("string").alias("part"),
    )
    found = staged(pairs.unionByName(_compare(tasks.join(sets, "node"), percent)), "similar-texts")

    # Neighbourhoods of several blocks: what is not connected to the largest part, against all.
    large = placed.where("blocks > 1")
    if large.isEmpty():
        return found
    part = large.join(connected_components(found), "node", "left").withColumn("part", F.coalesce("component", "node"))
    part = staged(part.select("node", "n", "area", "blocks", "block", "part"), "connected-neighbours")
    main = part.groupBy("area", "part").count().groupBy("area").agg(F.max_by("part", F.struct("count", "part")).alias("main"))
    apart = part.join(main, "area").where("part <> main")
    rows = apart.groupBy("area").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("rows"))
    apart = apart.join(rows, "area").withColumn("row", _blocks("rows"))
    one = apart.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("side", F.lit(0))
    other = (
        part.join(rows, "area")
        .withColumn("row", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)))
        .withColumn("with", F.col("block"))
        .withColumn("side", F.lit(1))
    )
    columns = ["node", F.struct("area", "row", "with").alias("task"), "side", F.lit(False).alias("inner"), F.col("part").cast("string").alias("part")]
    tasks = one.select(columns).unionByName(other.select(columns))
    return found.unionByName(_compare(tasks.join(sets, "node"), percent))


def find_near_copies(
    documents: DataFrame, shingle: int = 5, percent: int = 80, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``id, n_shingles, component_id`` for every row.

    Two texts are linked when the share of their distinct ``shingle``-word runs that they
    have in common is at least ``percent`` (of 100). ``component_id`` is the smallest id
    reachable by links, the row's own included. Words are runs of non-space characters, A-Z
    in lower case. A null or empty text has no shingles and no links. Rows that share an id
    count as one document: what any of them is linked to, all are. A row without id keeps a
    null component.
    """
    docs = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    names = staged(_read(docs, shingle, {"name": _NAME, "n": _SIZE}, "name binary, n bigint"), "shingle-sets")
    seen = _read(docs, shingle, {"name": _NAME, "shingles": _COUNTED}, "name binary, shingles array<bigint>")
    alone = (
        seen.select(F.xxhash64("name").alias("set"), F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("set").alias("set"), F.max("set").alias("last"))
        .where("set = last")
        .groupBy("set")
        .agg(F.count("*").alias("alone"))
    )
    groups = staged(
        names.where("name IS NOT NULL AND id IS NOT NULL").groupBy("name").agg(F.min("id").alias("node"), F.first("n").alias("n")),
        "equal-sets",
    )
    partnered = groups.join(alone, F.xxhash64("name") == F.col("set"), "left").where(
        100 * (F.col("n") - F.coalesce("alone", F.lit(0))) >= percent * F.col("n")
    )
    chosen = if_small(staged(partnered.select(F.col("node").alias("id")).distinct(), "possible-copies"), 1_000_000)
    columns = {"name": _NAME, "shingles": _ALL}
    sets = _read(docs.join(chosen, "id", "left_semi"), shingle, columns, "name binary, shingles array<bigint>")
    # Different texts of one id are nodes of their own; only their links meet in the id.
    text = F.struct("id", F.xxhash64("name").alias("set")).alias("node")
    sets = staged(
        sets.where("name IS NOT NULL").groupBy(text).agg(F.first("shingles").alias("shingles")), "possible-copies"
    )
    members = sets.select("node", F.explode("shingles").alias("shingle"))
    counts = members.groupBy("shingle").count().where("count > 1")
    own = Window.partitionBy("node")
    # Shingles of one text only come first in the order; what they leave of the prefix is shared.
    room = F.col("n") - F.ceil(percent * F.col("n") / 100) + 1 - (F.col("n") - F.count("*").over(own))
    prefix = (
        members.join(counts, "shingle")
        .join(sets.select("node", F.size("shingles").alias("n")), "node")
        .withColumn("place", F.row_number().over(own.orderBy("count", "shingle")))
        .withColumn("room", room)
        .where("place <= room")
        .select("node", "shingle")
    )
    links = _similar(sets, staged(prefix, "prefix-shingles"), percent)
    equal = names.join(groups.select("name", "node"), "name").where("id IS NOT NULL AND id <> node")
    links = links.select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))
    links = staged(links.unionByName(equal.select(F.col("id").alias("a"), F.col("node").alias("b"))), "near-copies")
    component = connected_components(links).withColumnRenamed("node", "id")
    return names.join(component, "id", "left").select(
        F.col("id").alias(id), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )


def drop_near_copies(
    documents: DataFrame, shingle: int = 5, percent: int = 80, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One document of each linked group, the one with the smallest id; all columns unchanged.

    Rows without id stay.
    """
    found = find_near_copies(documents, shingle, percent, id, text).where(F.col(id) != F.col("component_id"))
    copies = staged(found.select(id).distinct(), "dropped-copies")
    return documents.join(if_small(copies, 1_000_000), id, "left_anti")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents linked by 85% common four-word shingles, by group."""
    return find_near_copies(tables.load(spark, tables_dir, "documents"), shingle=4, percent=85)
