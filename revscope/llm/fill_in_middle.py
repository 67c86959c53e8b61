"""Fill-in-the-middle texts: documents cut in three and reordered, so that a model learns to fill gaps.

Texts are cut into prefix, middle and suffix between units (words of letters, and single
other characters). Each part leaves as pieces of a bounded number of units, keyed by document
and by position in the output. Sorting each partition by these keys puts every output in
order, and pieces stream from there: into a digest, a joined text, or a reader that takes the
output apart by its marks alone. What it reads is sorted once more, into the order of the
original text, which shows that nothing was lost. Only one piece is held at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from revscope.llm.staging import text_of
from revscope.llm.words import pieces, text_bytes
from revscope.plans import tables

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: The marks in the order in which each form writes its parts.
FORMS = {"plain": [], "psm": [PREFIX, SUFFIX, MIDDLE], "spm": [SUFFIX, PREFIX, MIDDLE]}

# Percent of documents that stay plain, and of the others that start with the suffix.
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20

# Units in one piece.
PIECE_UNITS = 1 << 14

_ABOUT = "form string, n_units long, prefix_chars long, middle_chars long"
_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True


def _cut(seed: int, plain: int, suffix_first: int, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pieces of every document with their place in the output; the first one tells about the document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            text, offsets = text_bytes(batch["text"])
            begins = (text & 0xC0) != 0x80
            chars = np.concatenate([[0], np.cumsum(begins)])
            letter = _LETTER[text]
            begins[1:] &= ~(letter[1:] & letter[:-1])
            begins[offsets[:-1][offsets[:-1] < len(text)]] = True
            units = np.flatnonzero(begins)
            first = np.searchsorted(units, offsets)
            units = np.append(units, len(text))
            data, rows = text.tobytes(), []
            for i, name in enumerate(batch["name"].to_pylist()):
                whole = data[offsets[i] : offsets[i + 1]]
                digest = hashlib.sha256(f"{seed}:{name}".encode()).hexdigest()
                h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
                n = int(first[i + 1] - first[i])
                cuts = sorted((h[0] % (n + 1), h[1] % (n + 1)))
                marked = any(mark.encode() in whole for mark in (PREFIX, SUFFIX, MIDDLE))
                if not n or marked or h[2] % 100 >= 100 - plain:
                    form, parts = "plain", [("", 0, n)]
                    about = (form, n, None, None)
                else:
                    form = "spm" if h[3] % 100 < suffix_first else "psm"
                    spans = dict(zip((PREFIX, MIDDLE, SUFFIX), zip([0, *cuts], [*cuts, n])))
                    parts = [(mark, *spans[mark]) for mark in FORMS[form]]
                    # A cut at the very end lies on the next document's first unit, or on the end.
                    a, b = (chars[min(units[first[i] + c], offsets[i + 1])] for c in cuts)
                    about = (form, n, int(a - chars[offsets[i]]), int(b - a))
                key = hashlib.blake2b(repr(name).encode() + whole, digest_size=16).digest()
                at = 0
                for mark, low, high in parts:
                    for start in range(low, max(high, low + 1), size):
                        stop = min(start + size, high)
                        span = slice(units[first[i] + start], min(units[first[i] + stop], offsets[i + 1]))
                        rows.append((i, key, at, (mark.encode() if start == low else b"") + data[span], *(about if not at else (None,) * 4)))
                        at += 1
            i, key, at, piece, *told = zip(*rows)
            kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64())
            yield pa.record_batch(
                [
                    batch["id"].take(pa.array(i)),
                    pa.array(key, pa.binary()),
                    pa.array(at, pa.int64()),
                    pa.array(piece, pa.binary()).cast(pa.string()),
                    *(pa.array(values, kind) for values, kind in zip(told, kinds)),
                ],
                ["id", "key", "at", "piece", "form", "n_units", "prefix_chars", "middle_chars"],
            )

    return run


def output_pieces(
    documents: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    seed: int = 1,
    plain: int = PLAIN_PERCENT,
    suffix_first: int = SUFFIX_FIRST_PERCENT,
    piece_units: int = PIECE_UNITS,
) -> DataFrame:
    """``id, key, at, piece`` and, with a document's first piece, its form and sizes.

    Each partition holds whole documents (``key``), their pieces in output order (``at``). Cuts
    and form follow from ``seed`` and the id. Documents that are empty, or hold a mark, stay
    plain. A null text is empty; repeated rows give repeated pieces; other columns don't matter.
    """
    rows = documents.select(F.col(id).alias("id"), F.col(id).cast("string").alias("name"), text_of(text).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    split = _cut(seed, plain, suffix_first, piece_units)
    cut = rows.mapInArrow(split, f"id {id_type}, key binary, at long, piece string, {_ABOUT}")
    return cut.repartition("key").sortWithinPartitions("key", "at")


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, int, Iterator[str]]]:
    """Each document's first row, and its pieces as they stream by, each with how many equal rows it stands for."""
    rows = (row for batch in batches for row in batch.to_pylist())
    row = next(rows, None)
    while row:
        head, copies = row, 1
        while (row := next(rows, None)) and (row["key"], row["at"]) == (head["key"], 0):
            copies += 1

        def stream() -> Iterator[str]:
            nonlocal row
            last = 0
            yield head["piece"]
            while row and row["key"] == head["key"]:
                if row["at"] != last:
                    last = row["at"]
                    yield row["piece"]
                row = next(rows, None)

        yield head, copies, stream()


def read_parts(output: Iterator[str], form: str) -> Iterator[tuple[int, str]]:
    """The text of a transformed document, part by part as it streams by.

    Gives ``(part, text)``, where parts count from 0 in the order of the original document.
    Marks may lie across pieces.
    """
    marks, part, held = list(FORMS[form]), 0, ""
    for piece in output:
        held += piece
        while marks and (at := held.find(marks[0])) >= 0:
            yield part, held[:at]
            held = held[at + len(marks[0]) :]
            part = (PREFIX, MIDDLE, SUFFIX).index(marks.pop(0))
        keep = len(marks[0]) - 1 if marks else 0
        yield part, held[: len(held) - keep]
        held = held[len(held) - keep :]
    yield part, held


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of about ``size`` characters of text."""
    held, n = [], 0
    for row in rows:
        held.append(row)
        n += 100 + sum(len(v) for v in row if isinstance(v, str))
        if n >= size:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, n = [], 0
    if held:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _arrow(df: DataFrame, *columns: str, **more: pa.DataType) -> pa.Schema:
    return pa.schema([*to_arrow_schema(df.select(*columns).schema), *more.items()])


def _ddl(df: DataFrame, *columns: str) -> str:
    return ", ".join(f"{c} {df.schema[c].dataType.simpleString()}" for c in columns)


ABOUT = ("id", "form", "n_units", "prefix_chars", "middle_chars")


def fill_in_middle(documents: DataFrame, **options) -> DataFrame:
    """``id, form, n_units, prefix_chars, middle_chars, text``: every document in its transformed form.

    Options are those of ``output_pieces``.
    """
    arranged = output_pieces(documents, **options)
    schema = _arrow(arranged, *ABOUT, text=pa.string())

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for head, copies, output in _documents(batches):
                row = (*(head[c] for c in ABOUT), "".join(output))
                yield from [row] * copies

        yield from _batches(rows(), schema)

    return arranged.mapInArrow(join, f"{_ddl(arranged, *ABOUT)}, text string").withColumnRenamed("id", options.get("id", "doc_id"))


def transformation_digests(documents: DataFrame, **options) -> DataFrame:
    """Form and sizes of every document, with digests of its output and of the text read back from it.

    ``output_sha256`` and ``restored_sha256`` are digests of UTF-8 texts. Options are those of
    ``output_pieces``.
    """
    arranged = output_pieces(documents, **options)
    told = (*ABOUT, "key")
    read = _arrow(arranged, *told, part=pa.int64(), nth=pa.int64(), piece=pa.string(), output_sha256=pa.string(), copies=pa.int64())

    def take_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for head, copies, output in _documents(batches):
                digest = hashlib.sha256()

                def seen() -> Iterator[str]:
                    for piece in output:
                        digest.update(piece.encode())
                        yield piece

                nothing = (None,) * len(ABOUT)
                for nth, (part, piece) in enumerate(read_parts(seen(), head["form"])):
                    if piece:
                        yield *nothing, head["key"], part, nth, piece, None, None
                # Sorts behind the parts.
                yield *(head[c] for c in told[:-1]), head["key"], 3, 0, None, digest.hexdigest(), copies

        yield from _batches(rows(), read)

    parts = arranged.mapInArrow(
        take_apart, f"{_ddl(arranged, *told)}, part long, nth long, piece string, output_sha256 string, copies long"
    ).sortWithinPartitions("key", "part", "nth")
    restored = _arrow(arranged, *ABOUT, output_sha256=pa.string(), restored_sha256=pa.string())

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            digest = hashlib.sha256()
            for batch in batches:
                for row in batch.to_pylist():
                    if row["piece"] is not None:
                        digest.update(row["piece"].encode())
                        continue
                    yield from [(*(row[c] for c in ABOUT), row["output_sha256"], digest.hexdigest())] * row["copies"]
                    digest = hashlib.sha256()

        yield from _batches(rows(), restored)

    return parts.mapInArrow(
        restore, f"{_ddl(arranged, *ABOUT)}, output_sha256 string, restored_sha256 string"
    ).withColumnRenamed("id", options.get("id", "doc_id"))


def document_transformations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's form, sizes and digests after the fill-in-the-middle transformation."""
    return transformation_digests(tables.load(spark, tables_dir, "documents")).select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"
    )
