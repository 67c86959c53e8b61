"""Repeated lines against a plain count of whole lines, on made-up texts."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from revscope.llm import line_dedup
from tests.compare import assert_same

SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected_texts(rows, min_chars, min_documents):
    def key(line):
        return line.strip(SPACE).translate(LOWER)

    holders = defaultdict(list)
    for i, text, _ in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            if len(k) >= min_chars:
                holders[k].append(i)
    out = []
    for i, text, _ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < min_documents or i == max(holders[key(x)])]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


def test_lines_of_random_texts(spark, monkeypatch):
    draw = random.Random(5)
    common = ["Ein Satz, ÄHNLICH genug", "all rights reserved", "short", "", "exactly 10", "nine char"]

    def line():
        text = draw.choice(common) if draw.random() < 0.7 else f"own line {draw.random()}"
        return draw.choice(["", "\t", " "]) + (text.upper() if text.isascii() and draw.random() < 0.3 else text) + draw.choice(["", "\r", "  "])

    rows = [(i, "\n".join(line() for _ in range(draw.randrange(9))), "x") for i in range(60)]
    rows += [(100, None, None), (101, "", "x"), (102, "\n\n", "x"), (103, "all rights reserved\n" * 3 + "w " * 200_000, "x"), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id int, text string, shard string")

    def texts():
        return sorted(map(tuple, line_dedup.drop_repeated_lines(docs, min_chars=10, min_documents=4).collect()))

    expected = expected_texts(rows, 10, 4)
    assert texts() == expected and sum(row[2] for row in expected) > 50
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 1)
    monkeypatch.setattr(line_dedup, "TASK_LOOKUPS", 7)
    assert texts() == expected
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_text_ids_and_missing_ids(spark):
    rows = [("b", "the same"), ("a", "the same"), (None, "the same"), (None, "other")]
    docs = spark.createDataFrame(rows, "name string, body string")
    got = line_dedup.drop_repeated_lines(docs, "name", "body", min_chars=5, min_documents=3).collect()
    assert sorted((r.name, r.n_dropped, r.text) for r in got if r.name) == [("a", 1, ""), ("b", 0, "the same")]
    assert sorted(r.text for r in got if r.name is None) == ["", "other"]


@pytest.mark.parametrize("n", [1, 2, 1000, 70_000])
def test_every_line_has_a_slot_of_its_own(n):
    a, b = np.random.default_rng(n).integers(-(2**63), 2**63 - 1, (2, n), dtype=np.int64)
    a[: n // 2] = 7  # hashes that agree in one half
    slots = line_dedup.LineIndex.build(a, b).slots(a, b)
    assert sorted(slots.tolist()) == list(range(n))


def test_matches_statement(spark, small_dir):
    assert_same(line_dedup.document_lines(spark, small_dir), line_dedup.DOCUMENT_LINES_SQL, small_dir)
