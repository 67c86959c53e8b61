"""Substring dedup: remove passages that stood somewhere before, wherever they occur.

1. Every window of ``WINDOW`` words is represented by its anchor, the smallest hash among its
   runs of ``ANCHOR`` words. Neighbouring windows share anchors, and equal windows have equal
   ones, so counting anchors over the corpus finds where repeated windows can be.
2. Every text is cut into snippets, the windows around one repeated anchor. Equal snippets, of
   copies and common lines, go on as one, with their number and the place of the first.
3. The windows of different snippets are counted. Those seen twice or more are repeated; each
   belongs to the snippet and place where it occurs first.
4. Where a repeated window stands in a single snippet, its places are those of that snippet. Those
   in several go to the shard of their anchor, which compiles them into an Aho-Corasick automaton
   and streams all its snippets through it. All occurrences but the first are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.llm import words
from revscope.llm.staging import SPACE, if_small, staged
from revscope.plans import tables

WINDOW, ANCHOR = 20, 10

# Windows of one automaton on average, and snippets that one task streams through it.
SHARD_WINDOWS, STREAMED_SNIPPETS = 25_000, 80_000

# Equal snippets that a task remembers, so as to write their text once.
REMEMBERED = 1 << 19

# An anchor with more sought windows than this (a common line in many contexts) does not
# keep its windows together: each goes to a shard of its own.
ANCHOR_WINDOWS = 10_000


def _anchors(w: words.Words, code: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, text, anchor and anchor position of every window."""
    start, text = words.windows(w, WINDOW)
    if not len(start):
        return start, text, np.empty(0, np.uint64), start
    where = np.arange(len(code) - ANCHOR + 1)
    least = words.hash_spans(code, where, where + ANCHOR)
    span, runs = 1, WINDOW - ANCHOR + 1
    while span < runs:  # the least of `span` runs from each word on
        step = min(span, runs - span)
        later = least[step:] < least[:-step]
        least = np.where(later, least[step:], least[:-step])
        where = np.where(later, where[step:], where[:-step])
        span += step
    return start, text, least[start], where[start]


def _anchor_rows(docs: DataFrame) -> DataFrame:
    """``key, anchor``: one row for every place of an anchor."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.pieces(batches):
            w = words.words(batch["text"])
            _, text, anchor, where = _anchors(w, words.hash_words(w))
            first = np.flatnonzero(np.diff(where, prepend=-1))
            keys = batch["key"].take(pa.array(text[first]))
            yield pa.RecordBatch.from_arrays([keys, pa.array(anchor[first].view(np.int64))], ["key", "anchor"])

    return docs.select("key", "text").mapInArrow(read, f"key {docs.schema['key'].dataType.simpleString()}, anchor bigint")


def _with_suspects(docs: DataFrame, suspects: DataFrame) -> DataFrame:
    """One row per text: its digest if nothing in it can be repeated, else the text and its repeated anchors."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.pieces(batches):
            w = words.words(batch["text"])
            raw, suspect = batch["text"].cast(pa.binary()).to_pylist(), batch["anchors"].is_valid().to_pylist()
            digests = [None if s else hashlib.sha256(b" ".join((t or b"").split())).hexdigest() for t, s in zip(raw, suspect)]
            text = pa.array([t if s else None for t, s in zip(raw, suspect)], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(np.diff(w.first)), pa.array(digests, pa.string()), text, batch["anchors"]],
                ["id", "n_words", "kept_sha256", "text", "anchors"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    fields = f"id {kind}, n_words bigint, kept_sha256 string, text string, anchors array<bigint>"
    joined = docs.join(suspects, "key", "left").select("id", "text", "anchors")
    return joined.mapInArrow(read, fields).withColumn("row", F.monotonically_increasing_id())


def _listed(lists: pa.Array, text: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Which windows have an anchor that is in their own text's list."""
    owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
    listed = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    known = np.unique(words.mix(listed + owner.astype(np.uint64)))
    own = words.mix(anchor + text.astype(np.uint64))
    return known[np.minimum(np.searchsorted(known, own), len(known) - 1)] == own if len(known) else np.zeros(len(own), bool)


def _snippets(texts: DataFrame) -> DataFrame:
    """``words, id, row, start, anchor, text``: the text of all windows around one repeated anchor.

    ``words`` is a hash of its words; where the same task has written these before, anchor and
    text are null. ``start`` counts words from the start of the text.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in words.pieces(batches):
            w = words.words(batch["text"])
            code = words.hash_words(w)
            start, text, anchor, where = _anchors(w, code)
            chosen = np.flatnonzero(_listed(batch["anchors"], text, anchor))
            new = np.diff(where[chosen], prepend=-1) > 0
            a = chosen[new]
            z = chosen[np.append(np.flatnonzero(new)[1:], len(chosen)) - 1] if len(a) else a
            raw = w.text.tobytes()
            spans = zip(w.start[start[a]].tolist(), w.end[start[z] + WINDOW - 1].tolist())
            spoken = words.hash_spans(code, start[a], start[z] + WINDOW).view(np.int64)
            if len(seen) > REMEMBERED:
                seen.clear()
            bodies = []
            for name, (i, j) in zip(spoken.tolist(), spans):
                bodies.append(None if name in seen else raw[i:j])
                seen.add(name)
            bodies = pa.array(bodies, pa.binary()).cast(pa.string())
            anchors = pa.array(anchor[a].view(np.int64), mask=bodies.is_null().to_numpy(zero_copy_only=False))
            place = [batch[c].take(pa.array(text[a])) for c in ("id", "row")]
            starts = pa.array((start[a] - w.first[text[a]]).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(spoken), *place, starts, anchors, bodies], ["words", "id", "row", "start", "anchor", "text"]
            )

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "row", "text", "anchors").mapInArrow(
        read, f"words bigint, id {kind}, row bigint, start int, anchor bigint, text string"
    )


def _different(snippets: DataFrame) -> DataFrame:
    """``words, anchor, text, first, n``: equal snippets as one, with the place of the first and their number."""
    return snippets.groupBy("words").agg(
        *(F.first(name, ignorenulls=True).alias(name) for name in ("anchor", "text")),
        F.min(F.struct("id", "row", "start")).alias("first"),
        F.count("*").alias("n"),
    )


def _repeated_windows(different: DataFrame) -> DataFrame:
    """``words, anchor, row, start, owned, sought`` of snippets in which repeated windows occur first.

    ``row`` and ``start`` are the place of the first such snippet. ``owned`` lists where these
    windows start in it, ``sought`` those of them that other snippets have too.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.pieces(batches):
            w = words.words(batch["text"])
            code = words.hash_words(w)
            begin, snippet = words.windows(w, WINDOW)
            window = words.hash_spans(code, begin, begin + WINDOW).view(np.int64)
            at = (begin - w.first[snippet]).astype(np.int32)
            names = ["id", "row", "n"]
            start = pa.array(batch["start"].to_numpy()[snippet] + at)
            columns = [batch[c].take(pa.array(snippet)) for c in names]
            yield pa.RecordBatch.from_arrays([pa.array(window), start, pa.array(at), *columns], ["window", "start", "at", *names])

    kind = different.schema["first"].dataType["id"].dataType.simpleString()
    windows = different.select("text", "first.*", "n").mapInArrow(
        read, f"window bigint, start int, at int, id {kind}, row bigint, n bigint"
    )
    owned = (
        windows.groupBy("window")
        .agg(F.min(F.struct("id", "row", "start", "at")).alias("first"), F.sum("n").alias("n"), F.count("*").alias("places"))
        .where("n > 1")
        .select("first.row", (F.col("first.start") - F.col("first.at")).alias("start"), "first.at", "places")
        .groupBy("row", "start")
        .agg(F.collect_list("at").alias("owned"), F.collect_list(F.when(F.col("places") > 1, F.col("at"))).alias("sought"))
    )
    return different.select("words", "anchor", "first.row", "first.start").join(owned, ["row", "start"])


def _dealt(snippets: DataFrame, shards: int) -> DataFrame:
    """``shard, words, start, text, sought``: equal windows meet in one shard, whose automaton stays small."""
    wide = snippets.groupBy("anchor").agg(F.sum(F.size("sought")).alias("n")).where(F.col("n") > ANCHOR_WINDOWS)
    wide = if_small(staged(wide.select("anchor", F.lit(True).alias("wide")), "wide-anchors"))
    own_words = F.split("text", f"{SPACE}+")

    def single(i):
        start = F.col("start") + i
        return F.struct(
            start.alias("start"),
            F.array_join(F.slice(own_words, i + 1, WINDOW), " ").alias("text"),
            F.filter("sought", lambda s: s == start).alias("sought"),
        )

    singles = F.transform(F.sequence(F.lit(0), F.size(own_words) - WINDOW), single)
    parts = F.when(F.col("wide"), singles).otherwise(F.array(F.struct("start", "text", "sought")))
    key = F.when(F.col("wide"), F.xxhash64("part.text")).otherwise(F.xxhash64("anchor"))
    return (
        snippets.join(wide, "anchor", "left")
        .select("anchor", "wide", "words", F.explode(parts).alias("part"))
        .select(F.pmod(key, F.lit(shards)).alias("shard"), "words", "part.*")
    )


def _letters(code: np.ndarray, known: np.ndarray) -> str:
    """One character per word: its place among the ``known`` words, or 0."""
    at = np.minimum(np.searchsorted(known, code), len(known) - 1)
    return np.where(known[at] == code, at + 1, 0).astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")


def _locate(tasks: DataFrame) -> DataFrame:
    """``words, starts`` of sought windows, from the snippets ``task, words, start, text, sought``."""

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        snippets = pa.Table.from_batches(batches).combine_chunks()
        phrases = snippets.filter(pc.greater(pc.list_value_length(snippets["sought"]), 0)).combine_chunks()
        if not phrases.num_rows:
            return
        w = words.words(phrases["text"].chunk(0))
        code = words.hash_words(w)
        known = np.unique(code)
        letters = _letters(code, known)
        lists = phrases["sought"].chunk(0)
        of = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
        own = lists.flatten().to_numpy(zero_copy_only=False)
        automaton = ahocorasick.Automaton()
        for at in (w.first[of] + own - phrases["start"].to_numpy()[of]).tolist():
            automaton.add_word(letters[at : at + WINDOW], WINDOW)
        automaton.make_automaton()
        for batch in words.pieces(iter(snippets.to_batches())):
            w = words.words(batch["text"])
            # A character that no phrase has ends each snippet.
            spaced = np.insert(words.hash_words(w), w.first[1:], np.uint64(0))
            hits = np.fromiter((end for end, _ in automaton.iter(_letters(spaced, known))), np.int64)
            begin = w.first + np.arange(len(w.first))
            text = np.searchsorted(begin, hits, side="right") - 1
            start = hits - WINDOW + 1 - begin[text] + batch["start"].to_numpy()[text]
            cuts = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
            starts = pa.ListArray.from_arrays(pa.array(cuts), pa.array(start.astype(np.int32)))
            found = pa.RecordBatch.from_arrays([batch["words"], starts], ["words", "starts"])
            yield found.filter(pa.array(np.diff(cuts) > 0))

    return tasks.groupBy("task").applyInArrow(locate, "words bigint, starts array<int>")


def _remove(found: DataFrame) -> DataFrame:
    """The texts of ``row, text, starts`` without the words that repeated windows cover."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.pieces(batches):
            w = words.words(batch["text"])
            removed, kept = [], []
            for i, (text, starts) in enumerate(zip(batch["text"].cast(pa.binary()).to_pylist(), batch["starts"])):
                change = np.zeros(w.first[i + 1] - w.first[i] + 1, np.int64)
                starts = np.unique(np.array(starts.values if starts.is_valid else [], np.int64))
                change[starts] += 1
                change[starts + WINDOW] -= 1
                covered = np.cumsum(change[:-1]) > 0
                removed.append(int(covered.sum()))
                kept.append(b" ".join(compress(text.split(), (~covered).tolist())).decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["row", "n_removed", "kept"]
            )

    return found.select("row", "text", "starts").mapInArrow(remove, "row bigint, n_removed bigint, kept string")


def find_repeats(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, n_words, n_removed, kept_sha256, kept`` for every row.

    A window of 20 words is repeated when the same words start earlier: in a row with a
    smaller id, or further up in the same text. All words that repeated windows cover are
    removed; ``kept`` holds the others joined by single spaces, or null where nothing can be
    repeated and the text stays as it is. Null and empty texts have no words. Rows that share
    an id are ordered arbitrarily among themselves; a null id comes first.
    """
    docs = documents.select(F.struct(F.col(id).alias("id")).alias("key"), F.col(id).alias("id"), F.col(text).alias("text"))
    anchors = _anchor_rows(docs)
    repeated = anchors.groupBy("anchor").count().where("count > 1").select("anchor")
    suspects = anchors.join(repeated, "anchor").groupBy("key").agg(F.collect_set("anchor").alias("anchors"))
    texts = staged(_with_suspects(docs, suspects), "suspect-texts")
    suspect = texts.where("text IS NOT NULL")
    snippets = staged(_snippets(suspect), "snippets")
    different = staged(_different(snippets), "different-snippets")
    owned = staged(_repeated_windows(different), "repeated-windows")
    sought = owned.where(F.size("sought") > 0).select("words", "anchor", "sought")
    shards = -(-(sought.agg(F.sum(F.size("sought"))).first()[0] or 0) // SHARD_WINDOWS) or 1
    none = F.array().cast("array<int>")
    # Equal windows have equal anchors, so only snippets with these can hold them.
    streamed = (
        different.select("words", "anchor", "text", F.lit(0).alias("start"))
        .join(sought.select("anchor").distinct(), "anchor", "left_semi")
        .join(sought.drop("anchor"), "words", "left")
        .withColumn("sought", F.coalesce("sought", none))
    )
    dealt = _dealt(staged(streamed, "streamed-snippets"), shards)
    # A shard with many snippets is compiled by several tasks, each streaming some of them.
    parts = staged(
        dealt.groupBy("shard").agg(F.ceil(F.count("*") / STREAMED_SNIPPETS).alias("parts")), "snippet-shards"
    )
    every = F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)
    one = F.array(F.pmod(F.xxhash64("words"), F.col("parts")))
    tasks = dealt.join(if_small(parts), "shard").withColumn(
        "part", F.explode(F.when(F.size("sought") > 0, every).otherwise(one))
    )
    found = _locate(tasks.select(F.struct("shard", "part").alias("task"), "words", "start", "text", "sought"))
    located = found.groupBy("words").agg(F.flatten(F.collect_list("starts")).alias("located"))
    places = F.array_union(F.coalesce("owned", none), F.coalesce("located", none))
    repeats = owned.select("words", F.struct("row", "start").alias("first"), "owned").join(located, "words", "full")
    repeats = repeats.select("words", "first", places.alias("places"), F.array_except(places, "owned").alias("again"))
    is_first = F.struct("row", "start").eqNullSafe(F.col("first"))
    again = F.transform(F.when(is_first, F.col("again")).otherwise(F.col("places")), lambda at: at + F.col("start"))
    starts = (
        snippets.select("words", "row", "start")
        .join(repeats, "words")
        .select("row", again.alias("again"))
        .where(F.size("again") > 0)
        .groupBy("row")
        .agg(F.flatten(F.collect_list("again")).alias("starts"))
    )
    cleaned = _remove(suspect.select("row", "text").join(staged(starts, "repeats"), "row", "left"))
    return texts.drop("text", "anchors").join(cleaned, "row", "left").select(
        F.col("id").alias(id),
        "n_words",
        F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("kept_sha256", F.sha2("kept", 256)).alias("kept_sha256"),
        "kept",
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stood somewhere before, and a digest of what is left."""
    return find_repeats(tables.load(spark, tables_dir, "documents")).drop("kept")
