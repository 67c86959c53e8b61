"""Fill-in-the-middle texts against a direct transformation, on made-up texts."""

from __future__ import annotations

import hashlib
import re

import pytest

from revscope.llm import fill_in_middle as fim

TEXTS = ["", None, "a", "def f(x):\n    return x + 1\n", "ein Übermaß — 漢字", "holds <S> itself", "<P", "S><", "word " * 3000]
SCHEMA = "doc_id bigint, text string, form string, at int"


def transformed(i, text, seed=1, plain=10, suffix_first=20):
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text or "")
    n = len(units)
    digest = hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 100 - plain:
        return "plain", n, None, None, text or ""
    if h[3] % 100 < suffix_first:
        return "spm", n, len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", n, len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def rows():
    return [(i, TEXTS[i % len(TEXTS)], "x", 1) for i in range(90)] + [(3, TEXTS[3], "y", 2), (3, "another text of this id", "y", 2)]


@pytest.mark.parametrize("piece_units", [1, 3, 1 << 14])
def test_texts_and_round_trip(spark, rows, piece_units):
    if piece_units == 1:  # every unit is a piece: leave out the long texts
        rows = [row for row in rows if len(row[1] or "") < 100]
    docs = spark.createDataFrame(rows, SCHEMA)
    options = {"piece_units": piece_units, "suffix_first": 50}
    expected = sorted((i, *transformed(i, text, suffix_first=50)) for i, text, *_ in rows)
    assert {row[1] for row in expected} == {"plain", "psm", "spm"}
    got = fim.fill_in_middle(docs, **options).collect()
    assert sorted(map(tuple, got)) == expected

    def sha(text):
        return hashlib.sha256((text or "").encode()).hexdigest()

    digests = sorted((*row[:5], sha(row[5])) for row in expected)
    read = fim.transformation_digests(docs, **options).collect()
    assert sorted(tuple(r)[:6] for r in read) == digests
    assert sorted((r.doc_id, r.restored_sha256) for r in read) == sorted((i, sha(text)) for i, text, *_ in rows)


def test_parts_are_read_across_pieces():
    text = "<S>c <M d<P>a<<M>b>"
    for size in range(1, len(text) + 1):
        parts = ["", "", ""]
        for part, piece in fim.read_parts((text[k : k + size] for k in range(0, len(text), size)), "spm"):
            parts[part] += piece
        assert parts == ["a<", "b>", "c <M d"]


def test_no_documents(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).limit(0)
    assert fim.fill_in_middle(docs).count() == fim.transformation_digests(docs).count() == 0
