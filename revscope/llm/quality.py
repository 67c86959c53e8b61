"""Quality classifier: histogram gradient-boosted trees over statistics of document texts.

Texts are reduced to a few dozen statistics per document in numpy batches. The trees are
grown on a bounded sample of labelled documents from binned statistics (histograms of
gradients), and kept as flat arrays: all documents of a batch walk all trees at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.llm import words
from revscope.llm.staging import with_field
from revscope.plans import tables

# Labelled documents that the trees are grown on; a uniform sample by id when there are more.
SAMPLE_ROWS = 20_000

TREES, DEPTH, BINS = 120, 5, 64
RATE, PENALTY, LEAST_WEIGHT = 0.12, 1.0, 4.0

_CODES = np.arange(256)
_UPPER = (_CODES >= 0x41) & (_CODES <= 0x5A)
_DIGIT = (_CODES >= 0x30) & (_CODES <= 0x39)
_LINE = _CODES == 0x0A
_STOP = np.isin(_CODES, list(b".,;:"))
_BANG = np.isin(_CODES, list(b"!?"))
_SYMBOL = (_CODES > 0x20) & (_CODES < 0x7F) & ~words.ALPHANUMERIC & ~_STOP & ~_BANG
_HIGH = _CODES >= 0x80


def statistics(text: pa.Array) -> np.ndarray:
    """One row of statistics per text; a null or empty text gives zeros."""
    w = words.words(text)
    ends = words.text_bytes(text)[1]
    n, n_bytes = np.diff(w.first), np.diff(ends)
    doc = np.repeat(np.arange(len(n)), n)
    length = w.end - w.start
    code = words.hash_words(w)
    per_word, per_byte = np.maximum(n, 1), np.maximum(n_bytes, 1)

    def in_texts(mask):
        return np.diff(np.concatenate([[0], np.cumsum(mask)])[ends])

    def in_words(values):
        return np.bincount(doc, values, len(n))

    def distinct(values, of):
        order = np.lexsort((values, of))
        v, d = values[order], of[order]
        new = np.ones(len(v), bool)
        new[1:] = (v[1:] != v[:-1]) | (d[1:] != d[:-1])
        runs = np.diff(np.append(np.flatnonzero(new), len(v)))
        most = np.zeros(len(n))
        np.maximum.at(most, d[new], runs)
        return np.bincount(d[new], minlength=len(n)), most

    same = np.zeros(len(code), bool)
    same[1:] = (code[1:] == code[:-1]) & (doc[1:] == doc[:-1])
    last, first = (w.text[w.end - 1], w.text[w.start]) if len(code) else (np.empty(0, np.uint8),) * 2
    kinds, most = distinct(code, doc)
    pair, pair_doc = words.windows(w, 3)
    pair_kinds, pair_most = distinct(words.hash_spans(code, pair, pair + 3), pair_doc)
    pairs = np.maximum(np.bincount(pair_doc, minlength=len(n)), 1)
    columns = [
        np.log1p(n),
        np.log1p(in_texts(_LINE[w.text])) / np.log1p(per_word),
        in_words(length) / per_word,
        np.sqrt(np.maximum(in_words(length.astype(float) ** 2) / per_word - (in_words(length) / per_word) ** 2, 0)),
        *(in_texts(of[w.text]) / per_byte for of in (_UPPER, _DIGIT, _LINE, _STOP, _BANG, _SYMBOL, _HIGH)),
        *(in_words(of[last]) / per_word for of in (_STOP, _BANG, _SYMBOL)),
        in_words(_UPPER[first]) / per_word,
        in_words((length == 1) & _SYMBOL[first]) / per_word,
        in_words(length > 20) / per_word,
        in_words(same) / per_word,
        kinds / per_word,
        most / per_word,
        pair_kinds / pairs,
        pair_most / pairs,
    ]
    return np.column_stack(columns).astype(np.float32)


class Trees(NamedTuple):
    """Complete binary trees as arrays ``(tree, node)``: children of node i are 2i+1 and 2i+2."""

    start: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        tree = np.arange(len(self.feature))
        node = np.zeros((len(x), len(tree)), np.int64)
        row = np.arange(len(x))[:, None]
        for _ in range(DEPTH):
            node = 2 * node + 1 + (x[row, self.feature[tree, node]] > self.threshold[tree, node])
        margin = self.start + self.leaf[tree, node - (2**DEPTH - 1)].sum(axis=1)
        return 1 / (1 + np.exp(-margin))


def grow_trees(x: np.ndarray, y: np.ndarray) -> Trees:
    """Boosted trees for labels 0/1, grown level by level from gradient histograms.

    Without rows of both labels the score is their share (one half without any row).
    """
    share = (y.sum() + 0.5) / (len(y) + 1)
    start = float(np.log(share / (1 - share)))
    inner, leaves = 2**DEPTH - 1, 2**DEPTH
    trees = Trees(
        start, np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf, np.float32), np.zeros((TREES, leaves))
    )
    if len(np.unique(y)) < 2:
        return trees
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])).astype(np.float32) for column in x.T]
    binned = np.column_stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, x.T)])
    features = x.shape[1]
    cell = binned + np.arange(features) * BINS
    margin = np.full(len(y), start)
    for t in range(TREES):
        p = 1 / (1 + np.exp(-margin))
        gradient, weight = p - y, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(DEPTH):
            n_nodes = 2**level
            at = (node[:, None] * (features * BINS) + cell).ravel()
            shape = (n_nodes, features, BINS)
            g, h = (
                np.bincount(at, np.repeat(v, features), n_nodes * features * BINS).reshape(shape).cumsum(axis=2)
                for v in (gradient, weight)
            )
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = (
                g**2 / (h + PENALTY)
                + (all_g - g) ** 2 / (all_h - h + PENALTY)
                - all_g**2 / (all_h + PENALTY)
            )
            gain[(h < LEAST_WEIGHT) | (all_h - h < LEAST_WEIGHT)] = 0
            best = gain.reshape(n_nodes, -1).argmax(axis=1)
            useful = gain.reshape(n_nodes, -1).max(axis=1) > 1e-9
            feature, cut = best // BINS, best % BINS
            first = n_nodes - 1
            trees.feature[t, first : first + n_nodes] = feature
            trees.threshold[t, first : first + n_nodes] = [
                cuts[f][c] if ok and c < len(cuts[f]) else np.inf for f, c, ok in zip(feature, cut, useful)
            ]
            node = 2 * node + (x[np.arange(len(y)), feature[node]] > trees.threshold[t, first + node])
        g, h = (np.bincount(node, v, leaves) for v in (gradient, weight))
        trees.leaf[t] = -RATE * g / (h + PENALTY)
        margin += trees.leaf[t, node]
    return trees


def train_quality(labelled: DataFrame, text: str = "text", label: str = "label") -> Trees:
    """Trees grown on ``labelled`` documents, whose number the caller bounds."""
    fields = "label double, statistics binary"

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.pieces(batches):
            rows = [row.tobytes() for row in statistics(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(rows, pa.binary())], ["label", "statistics"])

    rows = (
        labelled.select(F.col(label).cast("double").alias("label"), F.col(text).alias("text"))
        .where("label IS NOT NULL")
        .mapInArrow(measure, fields)
        .toArrow()
    )
    order = np.argsort([bytes(v.as_py()) for v in rows["statistics"]], kind="stable") if len(rows) else []
    x = np.frombuffer(b"".join(rows["statistics"].to_pylist()), np.float32).reshape(len(rows), -1)
    return grow_trees(x[order], rows["label"].to_numpy()[order]) if len(rows) else grow_trees(np.zeros((0, 1)), np.zeros(0))


def score_quality(documents: DataFrame, trees: Trees, text: str = "text", score: str = "score") -> DataFrame:
    """``documents`` with the probability of label 1 in a new column ``score`` (0 to 1).

    Whole texts are read; null and empty texts get the score of a text without words. The
    other columns pass through; one of the same name as ``score`` is replaced.
    """
    documents = documents.drop(score)
    model = documents.sparkSession.sparkContext.broadcast(trees)
    schema = with_field(documents, score, "double")

    def add_score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.pieces(batches, text):
            values = pa.array(model.value.score(statistics(batch[text])), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, values], [*batch.schema.names, score])

    return documents.mapInArrow(add_score, schema)


def is_held_out(id: Column) -> Column:
    """A third of the documents, by id, that no model learns from."""
    return F.pmod(F.crc32(F.coalesce(id.cast("string"), F.lit("")).cast("binary")), F.lit(3)) == 1


def label_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """At most ``rows`` labelled documents outside the held-out third, chosen by a hash of the id."""
    chosen = (
        labels.where(~is_held_out(F.col("doc_id")) & F.col(label).isNotNull())
        .select("doc_id", F.col(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(rows)
    )
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score and class, learned from the labelled two thirds."""
    documents = tables.load(spark, tables_dir, "documents")
    trees = train_quality(label_sample(documents, tables.load(spark, tables_dir, "labels"), "quality"))
    return score_quality(documents.select("doc_id", "text"), trees).select(
        "doc_id",
        F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
