"""Benchmark decontamination with suffix arrays over the training texts.

Each task builds a suffix array over its shard of documents and binary-searches every suffix
of every benchmark item in it. A match of at least ``WINDOW`` words (or of a whole shorter
item) marks the document's words it covers; matches are followed as far as the texts agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.llm import words
from revscope.llm.staging import staged, unused_name, with_field
from revscope.plans import tables

WINDOW = 10

# Text of one suffix array, and of the benchmark items that one pass searches for.
SHARD_BYTES = 4 << 20
BENCHMARK_BYTES = 32 << 20


class Tests(NamedTuple):
    """Every suffix of the benchmark items that is long enough to count."""

    names: list[str]
    words: np.ndarray  # hashes of all items' words
    start: np.ndarray
    length: np.ndarray  # words up to the item's end
    need: np.ndarray  # words that must match
    item: np.ndarray


def test_suffixes(rows: list[tuple[str, str]]) -> Tests:
    w = words.words(pa.array([text for _, text in rows], pa.large_string()), words.ALPHANUMERIC, lower=True)
    n = np.diff(w.first)
    need = np.minimum(n, WINDOW)
    item = np.repeat(np.arange(len(n)), np.where(n > 0, n - need + 1, 0))
    skipped = np.concatenate([[0], np.cumsum(np.bincount(item, minlength=len(n)))])
    offset = np.arange(len(item)) - skipped[item]
    return Tests([name for name, _ in rows], words.hash_words(w), w.first[item] + offset, n[item] - offset, need[item], item)


def _suffix_array(code: np.ndarray, end: np.ndarray, tests: Tests) -> np.ndarray:
    """Word positions in the order of the texts that start there, compared over ``WINDOW`` words.

    Positions whose first words (two at most) start no test suffix cannot match and are left out.
    """
    chosen = []
    for size in (1, 2):
        wanted = tests.start[tests.need == 1] if size == 1 else tests.start[tests.need > 1]
        if len(wanted) and len(code) >= size:
            at = np.arange(len(code) - size + 1)
            text = words.hash_spans(code, at, at + size)
            wanted = np.unique(words.hash_spans(tests.words, wanted, wanted + size))
            table = np.zeros(1 << 16, bool)
            table[wanted & np.uint64(0xFFFF)] = True
            at = np.flatnonzero(table[text & np.uint64(0xFFFF)])
            at = at[wanted[np.minimum(np.searchsorted(wanted, text[at]), len(wanted) - 1)] == text[at]]
            chosen.append(at[at + size <= end[at]])
    at = np.unique(np.concatenate(chosen)) if chosen else np.empty(0, np.int64)
    return at[np.lexsort([_word(code, end, at, j) for j in reversed(range(WINDOW))])] if len(at) else at


def _word(code: np.ndarray, end: np.ndarray, at: np.ndarray, j: int) -> np.ndarray:
    """The word ``j`` after each position, 0 beyond the end of its text."""
    inside = at + j < end[at]
    return np.where(inside, code[np.minimum(at + j, len(code) - 1)], 0)


def search(code: np.ndarray, end: np.ndarray, tests: Tests) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(test suffix, word position, words that agree)`` of every match in a shard.

    The binary search narrows each test suffix's range of the suffix array word by word.
    """
    array = _suffix_array(code, end, tests)
    if not len(array) or not len(tests.start):
        return (np.empty(0, np.int64),) * 3
    group = np.zeros(len(array), np.int64)  # suffixes equal in all words so far
    low, high = np.zeros(len(tests.start), np.int64), np.full(len(tests.start), len(array))
    for j in range(WINDOW):
        open_ = np.flatnonzero((tests.need > j) & (low < high))
        if not len(open_):
            break
        column = _word(code, end, array, j)
        kinds = np.unique(column)
        key = group * (len(kinds) + 1) + np.searchsorted(kinds, column)
        wanted = tests.words[tests.start[open_] + j]
        kind = np.minimum(np.searchsorted(kinds, wanted), len(kinds) - 1)
        goal = group[low[open_]] * (len(kinds) + 1) + np.where(kinds[kind] == wanted, kind, len(kinds))
        low[open_], high[open_] = np.searchsorted(key, goal, "left"), np.searchsorted(key, goal, "right")
        group = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
    low = np.where(low < high, low, high)
    test = np.repeat(np.arange(len(low)), high - low)
    skipped = np.cumsum(high - low) - (high - low)
    at = array[low[test] + np.arange(len(test)) - skipped[test]]
    inside = at + tests.need[test] <= end[at]
    test, at = test[inside], at[inside]
    agree = tests.need[test].copy()
    longer = np.arange(len(test))
    while len(longer):
        next_ = agree[longer]
        longer = longer[(next_ < tests.length[test[longer]]) & (at[longer] + next_ < end[at[longer]])]
        longer = longer[code[at[longer] + agree[longer]] == tests.words[tests.start[test[longer]] + agree[longer]]]
        agree[longer] += 1
    return test, at, agree


_FOUND = (
    "n_words: bigint, n_hit: bigint, hits: binary, items: array<string>, longest: bigint, longest_at: bigint"
)


def _scan(text: pa.Array, tests: Tests, before: pa.Array | None) -> pa.Array:
    """What the tests hit in each text, added to what earlier passes found."""
    w = words.words(text, words.ALPHANUMERIC, lower=True)
    code, n = words.hash_words(w), np.diff(w.first)
    doc = np.repeat(np.arange(len(n)), n)
    test, at, agree = search(code, w.first[1:][doc], tests)
    change = np.zeros(len(code) + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + agree, -1)
    hit = np.cumsum(change[:-1]) > 0
    found = {int(d): set() for d in np.unique(doc[at])}
    for d, i in np.unique(np.column_stack([doc[at], tests.item[test]]), axis=0).tolist():
        found[d].add(tests.names[i])
    best = {}
    for k in np.lexsort((-at, agree)).tolist():
        best[int(doc[at[k]])] = (int(agree[k]), int(at[k] - w.first[doc[at[k]]]))
    rows = []
    for i in range(len(n)):
        old = before[i].as_py() if before is not None else None
        if i not in found and not old:
            rows.append({"n_words": int(n[i]), "n_hit": 0, "hits": None, "items": [], "longest": 0, "longest_at": None})
            continue
        bits, items, (longest, longest_at) = hit[w.of(i)], found.get(i, set()), best.get(i, (0, None))
        if old and old["hits"] is not None:
            bits = bits | np.unpackbits(np.frombuffer(old["hits"], np.uint8), count=int(n[i])).astype(bool)
            items = items | set(old["items"])
            longest, longest_at = max((longest, longest_at), (old["longest"], old["longest_at"]), key=lambda x: x[0])
        hits = np.packbits(bits).tobytes() if items else None
        rows.append(
            {"n_words": int(n[i]), "n_hit": int(bits.sum()), "hits": hits, "items": sorted(items)}
            | {"longest": longest, "longest_at": longest_at}
        )
    kinds = [("n_words", pa.int64()), ("n_hit", pa.int64()), ("hits", pa.binary()), ("items", pa.list_(pa.string())), ("longest", pa.int64()), ("longest_at", pa.int64())]
    return pa.array(rows, pa.struct(kinds))


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    leak: str = "leak",
) -> DataFrame:
    """``documents`` with a struct column ``leak`` that says what they share with the benchmark.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower case. ``leak``
    holds ``n_words`` and ``n_hit``; ``hits``, one bit per word, set where a benchmark passage covers it
    (null without any); ``items``, the ids of the items found, as sorted text; and the length
    and place in words of the longest match. Null and empty texts have no words and match
    nothing; an item without words is never found; rows that repeat an item's id are passages
    of that item, and a null id reads as an empty name.

    The benchmark is searched for in blocks of bounded size, one pass each, so neither the
    driver nor a task holds more than one block.
    """
    spark = documents.sparkSession
    items = benchmark.select(
        F.coalesce(F.col(item).cast("string"), F.lit("")).alias("name"), F.col(item_text).alias("text")
    ).where("text IS NOT NULL")
    n_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-n_bytes // BENCHMARK_BYTES) or 1
    found = documents.drop(leak)
    columns = found.columns
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == block).distinct()
        tests = spark.sparkContext.broadcast(test_suffixes([tuple(r) for r in part.orderBy("name", "text").collect()]))
        schema = with_field(documents.drop(leak), leak, f"struct<{_FOUND}>")

        def scan(batches: Iterator[pa.RecordBatch], tests=tests) -> Iterator[pa.RecordBatch]:
            for batch in words.pieces(batches, text, SHARD_BYTES):
                before = batch[leak] if leak in batch.schema.names else None
                found = _scan(batch[text], tests.value, before)
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), found], [*columns, leak])

        found = found.mapInArrow(scan, schema)
        if block < blocks - 1:
            found = staged(found, "benchmark-leaks")
    return found


def drop_leaks(documents: DataFrame, benchmark: DataFrame, **columns) -> DataFrame:
    """The documents that hold no benchmark passage, all columns unchanged."""
    leak = unused_name(documents, "leak")
    found = find_leaks(documents, benchmark, leak=leak, **columns)
    return found.where(F.size(F.col(leak)["items"]) == 0).select(documents.columns)


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document are benchmark passages, and of which items."""
    documents = tables.load(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_leaks(documents, tables.load(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "leak.n_words",
        "leak.n_hit",
        F.size("leak.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "leak.items"), 256).alias("items_sha256"),
        (F.size("leak.items") > 0).alias("contaminated"),
        F.col("leak.longest").alias("longest_match"),
        F.col("leak.longest_at").alias("longest_match_at"),
    )
