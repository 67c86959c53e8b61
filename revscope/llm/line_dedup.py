"""Repeated lines: boilerplate that many documents share stays in one of them.

Each document sends the hashes of its long lines, once each. Lines found in enough documents
enter an index: shards of a minimal perfect hash, each giving every line a slot of its own in
compact arrays of fingerprints, document counts and the document that keeps the line. The
hashes of all documents then look themselves up in these arrays, shard by shard; no line text
is compared or moved. What a document must drop comes back as hashes of its own lines.

A line found in a third of all documents only makes its shard busy: a busy shard is copied to
several tasks, each of which takes a part of the look-ups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.llm.staging import staged
from revscope.llm.words import NOT_SPACE, hash_spans, mix, pieces, text_bytes
from revscope.plans import tables

MIN_CHARS = 40
MIN_DOCUMENTS = 5

# Lines in one shard of the index, and look-ups in one task.
SHARD_LINES = 1 << 16
TASK_LOOKUPS = 1 << 18

_CODES = np.random.default_rng(12).integers(1, 2**63, (2, 256), dtype=np.uint64)
_CODES[:, 0x41:0x5B] = _CODES[:, 0x61:0x7B]  # A-Z count as a-z


class Lines(NamedTuple):
    """The lines of consecutive texts: two hashes and the length of each, and each text's line range."""

    a: np.ndarray
    b: np.ndarray
    n_chars: np.ndarray
    first: np.ndarray


def hash_lines(column: pa.Array) -> Lines:
    """Lines end at line feeds; white space around a line and the case of A-Z don't count."""
    text, offsets = text_bytes(column)
    ends = np.flatnonzero(text == 0x0A)
    first = np.concatenate([[0], np.searchsorted(ends, offsets[1:]) + np.arange(1, len(offsets))])
    last = np.zeros(first[-1], bool)
    last[first[1:] - 1] = True
    end, start = np.empty(len(last), np.int64), np.empty(len(last), np.int64)
    end[last], end[~last] = offsets[1:], ends
    start[first[:-1]] = offsets[:-1]
    start[np.flatnonzero(~last) + 1] = ends + 1
    solid = np.flatnonzero(NOT_SPACE[text])
    low, high = np.searchsorted(solid, start), np.searchsorted(solid, end)
    bounds = np.append(solid, 0)
    start = bounds[low]
    end = np.where(high > low, bounds[high - 1] + 1, start)
    chars = np.concatenate([[0], np.cumsum((text & 0xC0) != 0x80)])
    a, b = (hash_spans(codes[text], start, end).view(np.int64) for codes in _CODES)
    return Lines(a, b, chars[end] - chars[start], first)


class LineIndex(NamedTuple):
    """A minimal perfect hash of (a, b) pairs: bit arrays, tried in turn, and the slots before each byte.

    A pair's slot is the number of set bits before its own. A pair that shares its bit with
    another moves on to the next, smaller bit array.
    """

    bits: list[np.ndarray]
    before: list[np.ndarray]

    @staticmethod
    def _place(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
        return mix(a.view(np.uint64) ^ mix(b.view(np.uint64) + np.uint64(level))) % np.uint64(size)

    @classmethod
    def build(cls, a: np.ndarray, b: np.ndarray) -> LineIndex:
        bits, n = [], len(a)
        while len(a):
            size = -(-2 * len(a) // 8) * 8
            at = cls._place(a, b, len(bits), size)
            alone = np.bincount(at.astype(np.int64), minlength=size) == 1
            bits.append(np.packbits(alone))
            left = ~alone[at]
            a, b = a[left], b[left]
        return cls.of(bits)

    @classmethod
    def of(cls, bits: list[np.ndarray]) -> LineIndex:
        before, total = [], 0
        for level in bits:
            counts = np.cumsum(np.bitwise_count(level), dtype=np.int64)
            before.append(np.concatenate([[0], counts[:-1]]) + total)
            total += int(counts[-1])
        return cls(bits, before)

    def slots(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Each pair's slot; -1, or any slot, for pairs that are not in the index."""
        out, todo = np.full(len(a), -1, np.int64), np.arange(len(a))
        for i, (bits, before) in enumerate(zip(self.bits, self.before)):
            at = self._place(a[todo], b[todo], i, 8 * len(bits)).astype(np.int64)
            byte, bit = bits[at >> 3], at & 7
            hit = (byte >> (7 - bit)) & 1 == 1
            at, byte, bit = at[hit], byte[hit].astype(np.int64), bit[hit]
            out[todo[hit]] = before[at >> 3] + np.bitwise_count(byte >> (8 - bit))
            todo = todo[~hit]
        return out


def _long_lines(min_chars: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            lines = hash_lines(batch["text"])
            document = np.repeat(np.arange(batch.num_rows), np.diff(lines.first))
            at = np.flatnonzero(lines.n_chars >= min_chars)
            at = at[np.lexsort((lines.b[at], lines.a[at], document[at]))]
            keys = np.stack([document[at], lines.a[at], lines.b[at]])
            at = at[np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)])[: len(at)]]
            ids = batch["id"].take(pa.array(document[at]))
            yield pa.record_batch([ids, pa.array(lines.a[at]), pa.array(lines.b[at])], ["id", "a", "b"])

    return run


def _build_shard(entries: pa.Table) -> pa.Table:
    a, b, keeper, count = (entries[c].to_numpy() for c in ("a", "b", "keeper", "n_documents"))
    index = LineIndex.build(a, b)
    order = np.argsort(index.slots(a, b))
    values = [b[order], keeper[order], np.minimum(count[order], 2**32 - 1).astype(np.uint32)]
    columns = [entries["shard"][:1], [[level.tobytes() for level in index.bits]], *([v.tobytes()] for v in values)]
    return pa.table(dict(zip(("shard", "bits", "fingerprints", "keepers", "counts"), columns)))


def _look_up(keys: tuple, shard: pa.Table, lines: pa.Table) -> pa.Table:
    """The lines that the shard holds and that another document keeps."""
    found = np.zeros(0, np.int64)
    counts = np.zeros(0, np.uint32)
    if shard.num_rows and lines.num_rows:
        row = shard.to_pylist()[0]
        index = LineIndex.of([np.frombuffer(level, np.uint8) for level in row["bits"]])
        fingerprints, keepers = (np.frombuffer(row[c], np.int64) for c in ("fingerprints", "keepers"))
        a, b, mark = (lines[c].to_numpy() for c in ("a", "b", "mark"))
        slot = index.slots(a, b)
        found = np.flatnonzero((slot >= 0) & (fingerprints[slot] == b) & (keepers[slot] != mark))
        counts = np.frombuffer(row["counts"], np.uint32)[slot[found]]
    out = lines.select(["id", "a", "b"]).take(pa.array(found))
    return out.append_column("n_documents", pa.array(counts.astype(np.int64)))


def _drop_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        texts, dropped = batch["text"].to_pylist(), batch["dropped"].to_pylist()
        n_dropped = np.zeros(len(texts), np.int64)
        n_lines = [text.count("\n") + 1 for text in texts]
        touched = [i for i, keys in enumerate(dropped) if keys]
        lines = hash_lines(batch["text"].take(pa.array(touched, pa.int64())))
        for k, i in enumerate(touched):
            own = slice(lines.first[k], lines.first[k + 1])
            keys = {(key["a"], key["b"]) for key in dropped[i]}
            kept = [pair not in keys for pair in zip(lines.a[own].tolist(), lines.b[own].tolist())]
            n_dropped[i] = len(kept) - sum(kept)
            texts[i] = "\n".join(line for line, stays in zip(texts[i].split("\n"), kept) if stays)
        yield pa.record_batch(
            [batch["id"], pa.array(n_lines, pa.int64()), pa.array(n_dropped), pa.array(texts, pa.string())],
            ["id", "n_lines", "n_dropped", "text"],
        )


def drop_repeated_lines(
    documents: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """``id, n_lines, n_dropped, text``: every document without lines that others keep for it.

    Lines of at least ``min_chars`` characters in at least ``min_documents`` documents stay
    only in the document with the largest id, there as often as they stand. White space
    around a line and the case of A-Z don't count. A null text is one empty line. Rows that
    share an id are documents of their own, but keep or lose the same lines; a null id is the
    smallest. Other columns don't matter. No documents give no rows.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id).alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    lines = staged(rows.mapInArrow(_long_lines(min_chars), f"id {id_type}, a long, b long"), "line-hashes")
    entries = staged(
        lines.groupBy("a", "b")
        .agg(F.count("*").alias("n_documents"), F.xxhash64(F.max("id")).alias("keeper"))
        .where(F.col("n_documents") >= min_documents),
        "repeated-lines",
    )
    n_shards = -(-entries.count() // SHARD_LINES) or 1
    shard = F.pmod("a", F.lit(n_shards)).alias("shard")
    shards = staged(
        entries.select("*", shard)
        .groupBy("shard")
        .applyInArrow(_build_shard, "shard long, bits array<binary>, fingerprints binary, keepers binary, counts binary"),
        "line-index",
    )
    # One number for each shard, so this table is smaller than the index by orders of magnitude.
    n_parts = (F.floor(F.count("*") / TASK_LOOKUPS) + 1).alias("n_parts")
    parts = F.broadcast(staged(lines.select(shard).groupBy("shard").agg(n_parts), "line-index-parts"))
    look_ups = (
        lines.select("*", shard, F.xxhash64("id").alias("mark"))
        .join(parts, "shard")
        .select("id", "a", "b", "mark", "shard", F.pmod("mark", "n_parts").alias("part"))
    )
    copies = shards.join(parts, "shard").select(
        *shards.columns, F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_parts") - 1)).alias("part")
    )
    found = (
        copies.groupBy("shard", "part")
        .cogroup(look_ups.groupBy("shard", "part"))
        .applyInArrow(_look_up, f"id {id_type}, a long, b long, n_documents long")
    )
    dropped = found.groupBy(F.col("id").alias("of")).agg(F.collect_set(F.struct("a", "b")).alias("dropped"))
    joined = rows.join(dropped, F.col("id").eqNullSafe(F.col("of")), "left").select("id", "text", "dropped")
    return joined.mapInArrow(_drop_lines, f"id {id_type}, n_lines long, n_dropped long, text string").withColumnRenamed("id", id)


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's line counts and the digest of what is left of it."""
    kept = drop_repeated_lines(tables.load(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


DOCUMENT_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS nth
    FROM documents
), keys AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), repeated AS (
    SELECT key, max(doc_id) AS keeper FROM keys WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5
), judged AS (
    SELECT keys.*, repeated.keeper IS NOT NULL AND keeper <> doc_id AS dropped
    FROM keys LEFT JOIN repeated USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY nth) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""
