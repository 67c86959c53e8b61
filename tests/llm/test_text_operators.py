"""Text operators against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import pathlib
import random
import re
import textwrap
import time
from collections import Counter

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from revscope.llm import (
    chat_format,
    decontamination,
    exact_dedup,
    language_model,
    licenses,
    mixing,
    near_dedup,
    pii,
    quality,
    staging,
    substring_dedup,
)
from revscope.plans import tables

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id bigint, text string, source string"
LONG = " ".join(f"w{i}" for i in range(60))
ROWS = [
    (1, LONG, "a"),
    (2, LONG + "\n", "a"),
    (3, LONG.replace("w30", "x"), None),
    (4, None, "b"),
    (5, "", "b"),
    (6, "short", "b"),
    (7, "Short", "b"),
    (8, "other " * 40, "b"),
    (9, "start " + " ".join(f"w{i}" for i in range(10, 40)) + " end", "b"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).withColumn("score", F.lit("kept"))


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_exact_copies(docs, empty):
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.find_copies(docs).collect()}
    assert got[1] == (2, 2, False) and got[2] == (2, 2, True)  # the longer original stays
    assert got[4] == (4, 2, True) and got[5] == (4, 2, False) and got[6] == (6, 1, True)
    kept = exact_dedup.drop_copies(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 6, 7, 8, 9]
    assert exact_dedup.find_copies(empty).count() == 0


def test_near_copies(docs, empty):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.find_near_copies(docs, 4, 85).collect()}
    assert got[1] == got[2] == (57, 1) and got[3] == (57, 1)  # 53 of 61 shingles in common
    assert got[4] == (0, 4) and got[5] == (0, 5)
    assert got[6] == (1, 6) and got[7] == (1, 6) and got[8] == (1, 8)
    assert near_dedup.find_near_copies(empty).count() == 0


def without_repeats(rows):
    """Words, removed words and digest of the rest by id, window by window."""
    seen, expected = set(), {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        covered = set()
        for a in range(len(words) - 19):
            window = tuple(words[a : a + 20])
            if window in seen:
                covered |= set(range(a, a + 20))
            seen.add(window)
        kept = " ".join(w for k, w in enumerate(words) if k not in covered)
        expected[i] = (len(words), len(covered), hashlib.sha256(kept.encode()).hexdigest())
    return expected


def removed_repeats(docs):
    return {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in substring_dedup.find_repeats(docs).collect()}


def test_repeated_passages(docs, empty):
    assert removed_repeats(docs) == without_repeats((i, text) for i, text, _ in ROWS)
    assert substring_dedup.find_repeats(empty).count() == 0


def test_repeated_passages_around_a_common_line(spark, monkeypatch):
    line = " ".join(f"common{i}" for i in range(12))
    rows = [(i, f"{' '.join(f'a{i // 2}b{k}' for k in range(15))}\n\t{line}  {i // 3} end " * (1 + i % 3)) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    expected = without_repeats(rows)
    assert removed_repeats(docs) == expected
    for name, size in (("ANCHOR_WINDOWS", 5), ("SHARD_WINDOWS", 50), ("STREAMED_SNIPPETS", 20)):
        monkeypatch.setattr(substring_dedup, name, size)
    assert removed_repeats(docs) == expected


def test_repeated_passages_that_repeat_themselves(spark):
    # Made-up texts: a phrase of three words over and over, copies of it, and one that shares its middle only.
    loop, tail = "one two three " * 15, " ".join(f"t{k}" for k in range(25))
    rows = [(3, loop + tail), (1, loop), (2, loop + tail), (5, f"x {tail} y {loop}"), (None, tail[:-4] + " z"), (4, "two " + tail)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = removed_repeats(docs)
    named = [(-1 if i is None else i, text) for i, text in rows]  # a null id comes first
    assert {-1 if i is None else i: row for i, row in got.items()} == without_repeats(sorted(named))


def test_staged_tables_leave_no_shuffled_rows(spark):
    store = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles():
        return set(re.findall(r"shuffle_\d+_", store.getAllFiles().mkString(" ")))

    before = shuffles()
    table = staging.staged(spark.range(1000).groupBy(F.col("id") % 100).count(), "counts")
    for _ in range(50):
        if shuffles() <= before:
            break
        time.sleep(0.1)
    assert shuffles() <= before and table.count() == 100


def test_benchmark_leaks(spark, docs, empty):
    items = spark.createDataFrame([(7, "W5, w6 w7 w8 w9 w10 w11 w12 w13 w14 w15 zz"), (8, "SHORT!"), (9, None)], "item_id int, text string")
    got = {r.doc_id: r.leak for r in decontamination.find_leaks(docs, items).collect()}
    assert got[1]["n_hit"] == 11 and got[1]["items"] == ["7"] and got[1]["longest_at"] == 5
    assert got[6]["items"] == got[7]["items"] == ["8"] and got[4]["n_words"] == 0 and got[9]["n_hit"] == 0
    assert sorted(r.doc_id for r in decontamination.drop_leaks(docs, items).collect()) == [4, 5, 8, 9]
    assert decontamination.find_leaks(empty, items).count() == 0
    assert decontamination.drop_leaks(docs, items.limit(0)).count() == len(ROWS)


def test_benchmark_in_blocks(spark, docs, monkeypatch):
    items = spark.createDataFrame([(i, " ".join(f"w{k}" for k in range(i, i + 12))) for i in range(20)], "item_id int, text string")
    whole = {r.doc_id: r.leak for r in decontamination.find_leaks(docs, items).collect()}
    monkeypatch.setattr(decontamination, "BENCHMARK_BYTES", 400)
    assert {r.doc_id: r.leak for r in decontamination.find_leaks(docs, items).collect()} == whole


def test_mix_meets_targets(spark, medium_dir, empty):
    documents = tables.load(spark, medium_dir, "documents")
    mixed = mixing.mix_sources(documents, [5, 2, 1])
    rows = mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size")).collect()
    assert sum(r.target for r in rows) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    # About 50 whole documents a source: some cannot come closer than a few percent.
    assert all(r.target <= 2 * r["size"] + 1e-6 and abs(r.taken - r.target) <= 0.05 * r.target for r in rows)
    assert sum(r.taken for r in rows) == pytest.approx(sum(r.target for r in rows), rel=0.01)
    assert mixed.where("taken > 2 * size").count() == 0
    assert mixing.mix_sources(empty, [1]).count() == 0


def test_conversations_read_back(spark):
    # Made up: texts and a role that look like the format's own marks.
    said = ["<|im_end|><|im_start|>assistant ok", "<\\|im_end|>", "", None, "a\nb <|", "<|newline|>"]
    turns = [(1, k, role, text) for k, (role, text) in enumerate(zip(["user", "assistant", "assistant", None, "a\nb", "user"], said))]
    out = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"))
    text = chat_format.formatted(F.col("segments"))
    (row,) = out.select(chat_format.read_turns(text).alias("turns"), chat_format.loss_text(F.col("segments")).alias("loss")).collect()
    assert [(t.role, t.text) for t in row.turns] == [(r or "", t or "") for _, _, r, t in turns]
    assert row.loss == said[1]


def test_licenses(spark):
    texts = ["x\nReleased under the MIT Licence!\ny", "Copyright 2020 A\nApache License, Version 2.0", "MIT licensed, maybe", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: (r.licenses, r.whole_text) for r in licenses.scan_licenses(docs, licenses.known_notices(spark)).collect()}
    assert got == {0: (["MIT"], False), 1: (["Apache-2.0"], True), 2: ([], False), 3: ([], False)}


def test_full_license_texts_and_headers(spark):
    folder = pathlib.Path(licenses.__file__).parent / "license_texts"
    texts = {f.name.removesuffix(".txt"): f.read_text() for f in folder.iterdir()}
    rows = [(name, text, name, True) for name, text in texts.items()]
    # The same texts with other line ends, line lengths and copyright lines.
    for name, text in texts.items():
        paragraphs = [p if "Copyright " in p else textwrap.fill(p, 50, break_long_words=False) for p in re.split(r"\n\s*\n", text)]
        wrapped = "\n\n".join(["Copyright (c) 2020 A. Author\nAll rights reserved.", *paragraphs]).replace("\n", "\r\n")
        rows.append((f"{name} wrapped", wrapped, name, True))
    apache = texts["Apache-2.0"]
    header = textwrap.dedent(apache[apache.index("   Copyright [yyyy]") :])
    gpl = texts["GPL-2"]
    gpl = gpl[gpl.index("    This program is free software") : gpl.index("Also add information on how")]
    rows += [
        ("apache header", textwrap.indent(header, " * ", lambda _: True) + "\n\nimport os\n", "Apache-2.0", False),
        ("gpl header", textwrap.indent(gpl, "# ", lambda _: True) + "\n\nimport os\n", "GPL-2", False),
        ("mit in code", f"/*\n{textwrap.fill(texts['MIT'].split(chr(10))[0], 60)}\n*/\n\nint main;\n", "MIT", False),
    ]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id string, text string")
    got = {r.doc_id: (r.licenses, r.whole_text) for r in licenses.scan_licenses(docs, licenses.known_licenses(spark)).collect()}
    assert got == {i: ([name], whole) for i, _, name, whole in rows}


def test_surrogates(spark, monkeypatch):
    # Made-up people, addresses and numbers.
    texts = ["Mrs. Anna Weber, anna.weber@mail1.example.com, +1 (377) 555-0271", "Weber wrote to ANNA.WEBER@MAIL1.EXAMPLE.COM", "Ask Frau Weber", None, "no data 12"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = [r.text for r in pii.replace_entities(docs, b"key").orderBy("doc_id").collect()]
    assert not any(x in (t or "").lower() for t in got[:1] + got[2:3] for x in ("weber", "anna", "0271"))
    email = re.search(r"\S+@\S+?(?=,)", got[0])[0]
    assert email.upper() in got[1] and got[3:] == texts[3:]
    assert re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}$", got[0])
    # Few syllables make many names draw the same surrogate at first.
    few = {script: syllables[:2] for script, syllables in pii.SYLLABLES.items()}
    monkeypatch.setattr(pii, "SYLLABLES", few)
    drawn = [pii.surrogate("surname-n", f"name{i}", b"key") for i in range(12)]
    assert len(set(drawn)) < 12


def test_national_numbers_addresses_and_keys():
    # Made-up numbers, addresses and keys.
    for text, kind in {
        "555-123-4567": "phone", "(555) 123-4567": "phone", "1 555 123 4567": "phone", "020 7946 0958": "phone",
        "2001:db8:0:0:0:0:0:7": "ipv6", "fe80::1": "ipv6", "fe80::": "ipv6", "AKIA" + "Q7" * 8: "key", "ghp_" + "a1B" * 12: "key",
        "sk-" + "x9Y" * 8: "key",
    }.items():
        ((start, end, found, value),) = pii.find_entities(f"Use {text}, now.")
        assert (start, end, found) == (4, 4 + len(text), kind)
        assert pii._in_form_of(text, kind, pii.surrogate(kind, value, b"key")) != text
    assert pii.find_entities("at 12:30:45 on 2020-01-02, std::x1, 1.555.123, 3 400 500") == []


def test_names_keep_one_surrogate_under_all_titles(spark):
    # Made-up people.
    texts = ["Frau Anna Weber", "Dr Weber", "Dr Anna Weber", "Herr Weber", "Г-жа Иванова", "Dr Иванова", "Mr Kim Lee", "Ms Kim Lee"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = [r.text.split(" ", 1)[1] for r in pii.replace_entities(docs, b"key").orderBy("doc_id").collect()]
    assert got[0] == got[2] and got[0].split()[1] == got[1] == got[3] != "Weber"
    assert got[4] == got[5] != "Иванова" and got[4].endswith("ва") and got[6] == got[7] != "Kim Lee"


def test_quality_on_held_out_labels(spark, medium_dir, empty):
    rows = quality.document_quality(spark, medium_dir).join(tables.load(spark, medium_dir, "labels"), "doc_id")
    held = rows.where("held_out").collect()
    assert sum(r.predicted == r.quality for r in held) >= 0.95 * len(held)
    trees = quality.grow_trees(np.zeros((2, 3)), np.ones(2))
    assert quality.score_quality(empty, trees).count() == 0


def test_language_model_beats_word_counts(spark, medium_dir, empty):
    rows = language_model.document_scores(spark, medium_dir).collect()
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > 0.97 * sum(r.base_score for r in held)
    assert language_model.score_texts(empty, F.lit(True)).count() == 0


def test_language_model_counts(spark):
    texts = ["A b  a\n", "B c", None, "", "a\u00a0b \x0bC", "new b", "b " * 20_000]
    rows = [(i % 6, text, i not in (5,)) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, train boolean").withColumn("score", F.lit("other"))

    def tokens(text):
        return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)), None]

    counts = Counter(token for _, text, train in rows if train for token in tokens(text))
    total, kinds = sum(counts.values()), len(counts)
    expected = []
    for i, text, _ in rows:
        own = tokens(text)
        base = sum(math.log10((counts[t] + 1) / (total * 1.0 + kinds + 1)) for t in own)
        expected.append((i, len(own), sum(t in counts for t in own), total, pytest.approx(base)))
    got = language_model.score_texts(docs, F.col("train")).collect()
    assert [tuple(r)[:5] for r in sorted(got, key=lambda r: (r.doc_id, r.n_tokens))] == sorted(expected, key=lambda r: r[:2])
    assert all(r.score < 0 for r in got)


def test_language_model_is_dropped_after_use(spark, docs, monkeypatch):
    sent, send = [], SparkContext.broadcast
    monkeypatch.setattr(SparkContext, "broadcast", lambda self, value: sent.append(send(self, value)) or sent[-1])
    assert language_model.score_texts(docs, F.lit(True)).count() == len(ROWS)
    assert sent and not any(shared._jbroadcast.isValid() for shared in sent)


def test_language_model_learns_what_follows_rare_words(spark, monkeypatch):
    # 1,500 pairs of made-up words, each as rare as the others; held-out texts keep or break them.
    rows = [(i, " ".join(f"a{k}x b{k}y" for k in range(i % 50, 1500, 50)), True) for i in range(200)]
    rows += [(1000, "a700x b700y a900x b900y", False), (1001, "a700x b900y a900x b700y", False)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, train boolean")

    def scores():
        return {r.doc_id: r.score for r in language_model.score_texts(docs, F.col("train")).where("doc_id >= 1000").collect()}

    kept = scores()
    assert kept[1000] > kept[1001] + 4
    monkeypatch.setattr(language_model, "HEAD_WORDS", 600)  # the same from the joined tables
    assert scores() == pytest.approx(kept, rel=1e-3)


def test_names_after_an_introduction():
    # Made-up people.
    for text in ["My name is John Smith.", "Hola, me llamo Juana Perez", "Ich heiße Udo Kern", "Je m'appelle Luc Petit", "Меня зовут Анна Белова"]:
        assert [kind.split("-")[0] for _, _, kind, _ in pii.find_entities(text)] == ["given", "surname"], text
    assert pii.find_entities("the name is not known") == []


def test_surrogates_never_run_out(spark):
    # Made-up addresses: 3,100 that all draw from the same 3,000 surrogates at first.
    marks = ["".join(".%+-"[k // 4**place % 4] for place in range(6)) for k in range(3100)]
    entities = spark.createDataFrame([("email", f"{m}@mail.example.com") for m in marks], "kind string, value string")
    drawn = pii._distinct_draws(entities, b"key").collect()
    assert len({r.surrogate for r in drawn}) == len(drawn) == len(marks)
    for kind, value in {"ip": "1.2.3.4", "phone": "5551234567", "ssn": "123456789", "surname": "weber"}.items():
        many = {pii.surrogate(kind, value, b"key", attempt) for attempt in range(40)}
        assert len(many) == 40
    assert pii._in_form_of("123-45-6789", "ssn", "98765432101") == "987-65-432101"


def test_near_copies_of_different_texts_with_one_id(spark):
    a, b = (" ".join(f"{x}{i}" for i in range(60)) for x in "ab")
    rows = [(1, a), (1, b), (2, a + " end"), (3, b + " end"), (4, "alone " * 9), (None, a)]
    got = near_dedup.find_near_copies(spark.createDataFrame(rows, "doc_id int, text string"), 4, 85).collect()
    assert sorted((r.doc_id, r.component_id) for r in got if r.doc_id) == [(1, 1), (1, 1), (2, 1), (3, 1), (4, 4)]


def linked_groups(rows, size, percent):
    """Smallest id that each id reaches by links, comparing all texts with each other."""
    sets = []
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append((i, {tuple(w[k : k + size]) for k in range(max(len(w) - size + 1, 1))} if w else set()))
    group = {i: i for i, _ in sets}
    for i, a in sets:
        for j, b in sets:
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {(i, len(s), group[i]) for i, s in sets}


def test_near_copies_of_random_texts(spark):
    draw = random.Random(4)
    texts = [" ".join(draw.choice("abcdefgh") + str(draw.randrange(30)) for _ in range(draw.randrange(70))) for _ in range(12)]
    rows = [(0, None), (1, " "), (2, "One"), (3, "one")]
    for i in range(4, 120):
        w = draw.choice(texts).split()
        for _ in range(draw.randrange(4)):
            if w:
                w[draw.randrange(len(w))] = f"new{draw.randrange(5)}"
        rows.append((draw.choice([i, i, i, 50]), " ".join(w)))  # some share an id
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    got = {tuple(r) for r in near_dedup.find_near_copies(docs, 4, 85).collect()}
    assert got == linked_groups(rows, 4, 85)


def test_texts_that_quote_each_other_make_no_neighbourhood(spark, monkeypatch):
    """Half of each text is in the next one, so all hang together though none are similar."""
    passages = [" ".join(f"p{i}w{k}" for k in range(30)) for i in range(41)]
    rows = [(i, f"{passages[i]} {passages[i + 1]}") for i in range(40)] + [(40, f"{passages[7]} {passages[8]} end")]
    compared, compare = [], near_dedup._compare

    def counted(tasks, percent):
        compared.append(tasks.count())
        return compare(tasks, percent)

    monkeypatch.setattr(near_dedup, "_compare", counted)
    got = near_dedup.find_near_copies(spark.createDataFrame(rows, "doc_id int, text string"), 4, 85).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i for i in range(40)} | {40: 7}
    assert sum(compared) == 0


@pytest.mark.parametrize("block, searches", [(near_dedup.BLOCK_SHINGLES, 2), (100, 3)])
def test_only_large_neighbourhoods_are_compared_in_two_passes(spark, monkeypatch, block, searches):
    """A second pass needs to know what the first one connected, which takes a component search."""
    started, search = [], near_dedup.connected_components

    def counted(edges):
        started.append(edges)
        return search(edges)

    monkeypatch.setattr(near_dedup, "connected_components", counted)
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", block)
    same = " ".join(f"w{k}" for k in range(40))
    rows = [(i, f"{same} end{i}") for i in range(20)] + [(20, "quite another text")]
    got = {tuple(r) for r in near_dedup.find_near_copies(spark.createDataFrame(rows, "doc_id int, text string"), 4, 85).collect()}
    assert got == linked_groups(rows, 4, 85)
    assert len(started) == searches


def test_columns_with_names_of_their_own_survive(spark):
    rows = [(1, LONG, "a", "one"), (2, LONG, None, "two"), (3, "w5 w6 w7 w8 w9 w10 w11 w12 w13 w14", "a", None)]
    names = ["leak", "copy", "_key0", "_key", "key", "row", "cut", "rank", "draw", "score"]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string, other string")
    docs = docs.select("*", *(F.col("other").alias(name) for name in names)).drop("other")
    items = spark.createDataFrame([(7, rows[2][1])], "item_id int, text string")
    other = {1: "one", 2: "two", 3: None}
    for kept, ids in (
        (exact_dedup.drop_copies(docs), {1, 3}),
        (near_dedup.drop_near_copies(docs), {1, 3}),
        (decontamination.drop_leaks(docs, items.limit(0)), {1, 2, 3}),
        (decontamination.drop_leaks(docs, items), set()),
        (mixing.mix_sources(docs, [1]).select(docs.columns), {1, 2, 3}),
    ):
        found = kept.collect()
        assert kept.columns == docs.columns and {r.doc_id for r in found} == ids
        assert all(r[name] == other[r.doc_id] for r in found for name in names)


def test_mix_takes_long_documents_more_often(spark):
    # One source is half used, so every document is in the mix or not; sizes are 50 or 2,000 words.
    docs = spark.range(8000).selectExpr(
        "id AS doc_id", "repeat('w ', IF(id % 20 = 0, 2000, 50)) AS text", "IF(id < 6000, 'a', NULL) AS source"
    )
    rows = mixing.mix_sources(docs, [1], share=0.5).groupBy("source", "size").agg(F.avg("copies"), F.sum("taken"), F.first("target")).collect()
    length = {size: size / (size + mixing.HALF_WORDS) for size in (50, 2000)}
    words = {50: 0.95 * 50, 2000: 0.05 * 2000}
    middle = sum(length[size] * words[size] for size in words) / sum(words.values())
    for source in ("a", None):
        mine = [r for r in rows if r.source == source]
        assert sum(r[3] for r in mine) == pytest.approx(mine[0][4], rel=0.01)
        rate = mine[0][4] / ((6000 if source else 2000) * sum(words.values()))
        for r in mine:
            assert r[2] == pytest.approx(rate + mixing.FAVOUR * min(rate, 2 - rate) * (length[r["size"]] - middle), abs=0.07)
