"""Language-model scoring with a hashed maximum-entropy model.

The probability of a word is factored through classes: first one of ``CLASSES`` classes,
then one of ``CLASSES`` members of it, then the word among those that share the member.
Class and member are softmax outputs over hashed features of the words before: each of the
last two, the ending of the last, and both together. Frequent words are members
of their own; the rest share members by their last letters. The last step uses counts with one
added, so every word, seen or not, has a probability.

Features start from the words' own frequencies and are trained by gradient steps: every task
steps through its documents, and the changes of all tasks are averaged after each round.

Gradient steps need many examples. What follows a word that has only a few is counted
instead: a word that followed it ``n`` of ``c`` times has the probability
``(n + PRIOR * p) / (c + PRIOR)``, where ``p`` is that of the classes. Nearly all words are rare,
so these counts grow with the corpus; they stay a partitioned table, which only the words
after rare words look up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.llm import words
from revscope.llm.staging import sent, staged
from revscope.plans import tables

CLASSES = 32
OWN = CLASSES * CLASSES // 2  # members that hold one frequent word each; as many are shared

# Counts of this many most frequent words travel with every task (16 bytes each); counts of
# all other words are joined.
HEAD_WORDS = 300_000
# A word is looked for from the first one that shares this many leading bits of the hash.
HEAD_BITS = 20

# What follows a word is counted unless it is one of these and was seen more often than this.
FEW = 8
PRIOR = 4.0

# Hashed slots of each feature: those of the class, then those of the member. With 32 weights
# of 4 bytes to a slot this is the size of the model.
WIDTHS = (1 << 10, 1 << 13, 1 << 12, 1 << 13, 1 << 14, 1 << 13)
OF_CLASS = 4
SLOTS = sum(WIDTHS)

# Tasks are dealt into this many rounds; each round's changes are averaged before the next.
ROUNDS = 3
STEP_WORDS, RATE = 8192, 0.25

# Slots whose changes travel in one row, and distinct words a task counts before it hands them on.
SLOTS_PER_ROW = 512
COUNTED_WORDS = 1 << 18

_END = words.mix(np.array([1], np.uint64))[0]


class Model(NamedTuple):
    head: np.ndarray  # hashes of the most frequent words, sorted; the largest hash ends them
    head_start: np.ndarray  # where words with the same leading bits start
    head_count: np.ndarray  # -1 for the end
    head_leaf: np.ndarray  # -1 where the word shares a member
    log_size: np.ndarray  # log of words and kinds in each leaf, for the last step
    start: np.ndarray  # (1 + CLASSES, CLASSES) logs of class and member frequencies
    weight: np.ndarray  # (SLOTS, CLASSES)


def _tokens(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, shared leaf and text of every word, with an end after each text."""
    w = words.words(text, lower=True)
    last = np.maximum(w.end - 3, w.start)
    shared = OWN + (words.hash_spans(w.text.astype(np.uint64) + np.uint64(1), last, w.end) % np.uint64(OWN)).astype(np.int64)
    ends = w.first[1:]
    doc = np.repeat(np.arange(len(ends)), np.diff(w.first) + 1)
    return np.insert(words.hash_words(w), ends, _END), np.insert(shared, ends, OWN), doc


def _counted(texts: DataFrame, keys: Callable[[pa.Array], list[np.ndarray]], names: list[str]) -> DataFrame:
    """``names, n``: how often each value of the first key occurs; the others go with it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def merged(parts):
            *rows, n = np.concatenate(parts, axis=1)
            order = np.argsort(rows[0], kind="stable")
            new = np.flatnonzero(np.diff(rows[0][order], prepend=~rows[0][order][:1]))
            return np.stack([*(r[order][new] for r in rows), np.add.reduceat(n[order], new)])

        waiting, size = [], 0
        for batch in words.pieces(batches):
            rows = keys(batch["text"])
            waiting.append(np.stack([*rows, np.ones(len(rows[0]), np.int64)]))
            size += len(rows[0])
            if size > COUNTED_WORDS:
                held, size = merged(waiting), 0
                waiting = [held]
                if held.shape[1] > COUNTED_WORDS:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in held], [*names, "n"])
                    waiting = []
        if waiting and sum(part.shape[1] for part in waiting):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in merged(waiting)], [*names, "n"])

    rows = texts.select("text").mapInArrow(count, ", ".join(f"{name} bigint" for name in [*names, "n"]))
    return rows.groupBy(names[0]).agg(*(F.min(name).alias(name) for name in names[1:]), F.sum("n").alias("n"))


def count_words(texts: DataFrame) -> DataFrame:
    """``word, leaf, n``: how often each word (by hash) occurs in the column ``text``."""

    def keys(text: pa.Array) -> list[np.ndarray]:
        word, leaf, _ = _tokens(text)
        return [word.view(np.int64), leaf]

    return _counted(texts, keys, ["word", "leaf"])


def _pairs(word: np.ndarray) -> np.ndarray:
    """Hash of each word with the one before it; the end of a text starts the next."""
    before = np.concatenate([np.array([_END], np.uint64), word[:-1]])
    return words.mix(before * np.uint64(0x9E3779B97F4A7C15) + word).view(np.int64)


def _after_few(count: np.ndarray, word: np.ndarray, model: Model) -> np.ndarray:
    """Which words follow one whose successors are counted."""
    start = _head(model, np.array([_END]), np.array([OWN]))[0]
    return np.concatenate([start, count[:-1]]) <= FEW


def _successors(texts: DataFrame, vocabulary: DataFrame, shared: Broadcast[Model]) -> DataFrame:
    """``pair, gain``: what a pair seen in training adds to the probability of its second word.

    The gain is the log of its count against that of the second word, which scoring has not
    put in yet where words share a member.
    """

    def keys(text: pa.Array) -> list[np.ndarray]:
        word, of_rest, _ = _tokens(text)
        count, leaf = _head(shared.value, word, of_rest)
        at = _after_few(count, word, shared.value)
        joined = np.where(count < 0, word.view(np.int64), 0)
        return [_pairs(word)[at], joined[at], np.where(leaf < OWN, 0, count)[at]]

    pairs = _counted(texts, keys, ["pair", "word", "count"])
    rare = pairs.where("count < 0").drop("count").join(vocabulary.select("word", F.col("n").alias("count")), "word")
    known = pairs.where("count >= 0").unionByName(rare)
    return known.select("pair", (F.log(F.col("n") / PRIOR) - F.log(F.col("count") + 1.0)).cast("float").alias("gain"))


def untrained(vocabulary: DataFrame) -> Model:
    """The model that knows word frequencies only."""
    head = vocabulary.orderBy(F.desc("n"), "word").limit(HEAD_WORDS).toArrow()
    word, n = (head[c].to_numpy() for c in ("word", "n"))
    leaf = np.full(len(word), -1)
    leaf[:OWN] = np.arange(min(OWN, len(word)))
    own = [int(x) for x in word[:OWN]]
    rest = vocabulary.where(~F.col("word").isin(own)) if own else vocabulary
    size, kinds = np.zeros(CLASSES**2), np.zeros(CLASSES**2)
    for row in rest.groupBy("leaf").agg(F.sum("n"), F.count("*")).collect():
        size[row[0]], kinds[row[0]] = row[1], row[2]
    size[: len(own)] = n[:OWN]
    total = size + kinds + 1
    member = total.reshape(CLASSES, CLASSES)
    start = np.vstack([np.log(member.sum(axis=1) / total.sum()), np.log(member / member.sum(axis=1, keepdims=True))])
    order = np.argsort(word.view(np.uint64))
    known = np.append(word.view(np.uint64)[order], np.uint64(2**64 - 1))
    first = np.searchsorted(known, np.arange(1 << HEAD_BITS, dtype=np.uint64) << np.uint64(64 - HEAD_BITS))
    log_size = np.log(total)
    log_size[:OWN] = 0
    return Model(
        head=known,
        head_start=first.astype(np.int32),
        head_count=np.append(n[order], -1),
        head_leaf=np.append(leaf[order], -1),
        log_size=log_size,
        start=start.astype(np.float32),
        weight=np.zeros((SLOTS, CLASSES), np.float32),
    )


def _head(model: Model, word: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count (-1 where it is not known here) and leaf of each word."""
    at = np.take(model.head_start, (word >> np.uint64(64 - HEAD_BITS)).view(np.int64))
    found = np.take(model.head, at)
    behind = np.flatnonzero(found < word)
    while len(behind):
        at[behind] += 1
        found[behind] = model.head[at[behind]]
        behind = behind[found[behind] < word[behind]]
    known = found == word
    leaf = np.where(known, np.take(model.head_leaf, at), -1)
    return np.where(known, np.take(model.head_count, at), -1), np.where(leaf >= 0, leaf, shared)


def _features(word: np.ndarray, leaf: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Feature slots of every word: ``OF_CLASS`` for its class, then those for its member."""

    def back(values: np.ndarray, by: int, start: int) -> np.ndarray:
        out = np.full(len(values), start, values.dtype)
        out[by:] = np.where(doc[by:] == doc[:-by], values[:-by], out[by:])
        return out

    one, two = (back(word, by, _END) for by in (1, 2))
    ending, group = back(leaf, 1, OWN).astype(np.uint64), (leaf // CLASSES).astype(np.uint64)
    odd = np.uint64(0x9E3779B97F4A7C15)
    seen = (ending, one, two, one * odd + two, ending * odd + group, one + group * odd)
    starts = np.cumsum((0, *WIDTHS))
    slots = [ending.astype(np.int64)]
    slots += [(start + (words.mix(x) >> np.uint64(32)).astype(np.int64) % width) for x, start, width in zip(seen[1:], starts[1:], WIDTHS[1:])]
    return np.stack(slots)


def _errors(model: Model, weight: np.ndarray, slots: np.ndarray, leaf: np.ndarray):
    """Log probability of each leaf, and predicted minus true class and member."""
    group, member = np.divmod(leaf, CLASSES)
    row, out, errors = np.arange(len(leaf)), np.zeros(len(leaf)), []
    for features, start, goal in ((slots[:OF_CLASS], model.start[:1], group), (slots[OF_CLASS:], model.start[1 + group], member)):
        z = start + np.take(weight, features[0], axis=0)
        for feature in features[1:]:
            z += np.take(weight, feature, axis=0)
        z -= z.max(axis=1, keepdims=True)
        true = z[row, goal]
        np.exp(z, out=z)
        total = z.sum(axis=1)
        out += true - np.log(total)
        z /= total[:, None]
        z[row, goal] -= 1
        errors.append(z)
    return out, errors


def _train(model: Model, batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Weights after stepping through the texts, and how often each slot was met."""
    weight = model.weight.copy()
    squares = np.full(weight.shape, 1.0, np.float32)
    met = np.zeros(SLOTS, np.int64)
    for batch in words.pieces(batches):
        word, shared, doc = _tokens(batch["text"])
        leaf = _head(model, word, shared)[1]
        slots = _features(word, leaf, doc)
        for a in range(0, len(leaf), STEP_WORDS):
            part = slots[:, a : a + STEP_WORDS]
            _, errors = _errors(model, weight, part, leaf[a : a + STEP_WORDS])
            for features, error in zip((part[:OF_CLASS], part[OF_CLASS:]), errors):
                at = features.ravel().astype(np.uint16)
                order = np.argsort(at, kind="stable")
                first = np.flatnonzero(np.diff(at[order].astype(np.int64), prepend=-1))
                slot, times = at[order[first]].astype(np.int64), np.diff(np.append(first, len(at)))
                row, several = order % len(error), times > 1
                gradient = np.take(error, row[first], axis=0)
                if several.any():  # pairs of numbers are added as one, which halves the work
                    held = np.take(error, row[np.repeat(several, times)], axis=0)
                    starts = np.cumsum(times[several]) - times[several]
                    gradient[several] = np.add.reduceat(held.view(np.complex64), starts, axis=0).view(np.float32)
                gradient += np.float32(1e-12)  # squares of smaller numbers are slow to compute with
                total = np.take(squares, slot, axis=0) + gradient * gradient
                squares[slot] = total
                weight[slot] = np.take(weight, slot, axis=0) - RATE * gradient / np.sqrt(total)
                met[slot] += times
    return weight, met


def train_round(texts: DataFrame, model: Model, round: int) -> Model:
    """Distributed gradient steps over the column ``text``, by the tasks whose round this is.

    A slot's new weights average what the tasks arrived at, each counted as often as it met
    the slot. The model has a fixed size, and so has what each task hands on.
    """
    fields = "slots int, met binary, change binary"
    names = ["slots", "met", "change"]

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if TaskContext.get().partitionId() % ROUNDS != round:
            return
        weight, met = _train(shared.value, batches)
        change = (weight - shared.value.weight).astype(np.float16)
        for k in range(0, SLOTS, SLOTS_PER_ROW):
            if met[k : k + SLOTS_PER_ROW].any():
                blobs = met[k : k + SLOTS_PER_ROW].tobytes(), change[k : k + SLOTS_PER_ROW].tobytes()
                yield pa.RecordBatch.from_pydict(
                    {"slots": pa.array([k], pa.int32())} | {n: pa.array([b], pa.binary()) for n, b in zip(names[1:], blobs)}
                )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, met, change = None, 0, 0
        for batch in batches:
            for row in batch.to_pylist():
                k = row["slots"]
                times = np.frombuffer(row["met"], np.int64)
                met = met + times
                change = change + np.frombuffer(row["change"], np.float16).reshape(-1, CLASSES) * times[:, None].astype(float)
        yield pa.RecordBatch.from_pydict(
            {"slots": pa.array([k], pa.int32()), "met": [met.tobytes()], "change": [change.tobytes()]}
        )

    weight = model.weight.copy()
    with sent(texts.sparkSession, model) as shared:
        changes = texts.select("text").mapInArrow(step, fields).groupBy("slots").applyInArrow(add, fields).collect()
    for row in changes:
        met = np.frombuffer(row["met"], np.int64)
        change = np.frombuffer(row["change"], float).reshape(-1, CLASSES)
        weight[row["slots"] : row["slots"] + len(met)] += (change / np.maximum(met, 1)[:, None]).astype(np.float32)
    return model._replace(weight=weight)


def score_texts(documents: DataFrame, train: Column, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, n_tokens, n_known, train_tokens, base_score, score`` for every row.

    The model learns from the rows where ``train`` holds. Words are runs of non-space
    characters, A-Z in lower case, and each text has an end, which counts as one more word;
    a null text is empty. ``n_known`` counts words seen in training. ``score`` is the
    model's log10 probability of the text, ``base_score`` that of word counts with one
    added. Without any training text both rest on that one. Rows that repeat an id are
    scored each for itself.
    """
    docs = documents.select(F.col(id).alias("id"), F.col(text).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    learned = docs.where("train")
    vocabulary = staged(count_words(learned), "vocabulary")
    n, kinds = (int(x or 0) for x in vocabulary.agg(F.sum("n"), F.count("*")).first())
    model = untrained(vocabulary)
    with sent(docs.sparkSession, model) as known:
        successors = staged(_successors(learned, vocabulary, known), "rare-successors")
    for k in range(ROUNDS):
        model = train_round(learned, model, k)
    names = ["id", "n_tokens", "n_known", "counts", "model", "rare", "pairs", "alone"]
    kind = docs.schema["id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in words.pieces(batches):
            word, of_rest, doc = _tokens(batch["text"])
            count, leaf = _head(m, word, of_rest)
            slots, alone = _features(word, leaf, doc), np.empty(len(leaf))
            for a in range(0, len(leaf), STEP_WORDS):
                b = slice(a, a + STEP_WORDS)
                alone[b] = _errors(m, m.weight, slots[:, b], leaf[b])[0] - m.log_size[leaf[b]]
            seen, rare = count > 0, word[count < 0].view(np.int64)
            counts = np.where(seen, np.log(np.maximum(count, 0) + 1.0), 0)
            # Every word is what the next one follows, and the end of a text what its first word follows.
            left = np.where(seen & (count <= FEW), np.log(PRIOR / (np.maximum(count, 0) + PRIOR)), 0)
            logs = alone + np.where(leaf < OWN, 0, counts) + left
            joined = _after_few(count, word, m)
            n_docs = batch.num_rows

            def lists(values, chosen):
                cut = np.concatenate([[0], np.cumsum(np.bincount(doc[chosen], minlength=n_docs))]).astype(np.int32)
                return pa.ListArray.from_arrays(pa.array(cut), pa.array(values))

            sums = [np.bincount(doc, v, n_docs) for v in (counts, logs)]
            sizes = [np.bincount(doc, v, n_docs).astype(np.int64) for v in (np.ones(len(doc)), seen)]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *map(pa.array, sizes), *map(pa.array, sums), lists(rare, count < 0), lists(_pairs(word)[joined], joined), lists(alone[joined].astype(np.float32), joined)],
                names,
            )

    fields = f"id {kind}, n_tokens bigint, n_known bigint, counts double, model double, rare array<bigint>, pairs array<bigint>, alone array<float>"
    with sent(docs.sparkSession, model) as shared:
        scores = docs.select("id", "text").mapInArrow(score, fields)
        scored = staged(scores.withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(vocabulary.select("word", "n"), "word")
        .groupBy("row")
        .agg(
            F.sum(F.log(F.col("n") + 1.0)).alias("rare_counts"),
            F.sum(F.log(PRIOR / (F.col("n") + PRIOR))).alias("rare_left"),
            F.count("*").alias("rare_known"),
        )
    )
    followed = (
        scored.select("row", F.explode(F.arrays_zip("pairs", "alone")).alias("at"))
        .select("row", F.col("at.pairs").alias("pair"), "at.alone")
        .join(successors, "pair")
        .groupBy("row")
        .agg(F.sum(F.log1p(F.exp(F.col("gain") - F.col("alone")))).alias("gained"))
    )
    more = F.coalesce("rare_counts", F.lit(0.0))
    to_log10 = float(np.log(10))
    sequences = F.coalesce("rare_left", F.lit(0.0)) + F.coalesce("gained", F.lit(0.0))
    return scored.join(rare, "row", "left").join(followed, "row", "left").select(
        F.col("id").alias(id),
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        ((F.col("counts") + more - F.col("n_tokens") * float(np.log(n + kinds + 1))) / to_log10).alias("base_score"),
        ((F.col("model") + more + sequences) / to_log10).alias("score"),
    )


def is_held_out(id: Column) -> Column:
    """A seventh of the documents, by id, that the model does not learn from."""
    return F.pmod(F.crc32(F.coalesce(id.cast("string"), F.lit("")).cast("binary")), F.lit(7)) == 2


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely the model finds every document, beside plain word counts."""
    documents = tables.load(spark, tables_dir, "documents")
    out = score_texts(documents, ~is_held_out(F.col("doc_id")))
    return out.withColumn("held_out", is_held_out(F.col("doc_id"))).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
