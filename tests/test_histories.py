"""Histories that cross the chunks they are cut into, on rows made up for the test."""

from __future__ import annotations

import datetime as dt

from revscope.operators import histories
from revscope.plans import tables


def _at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def test_sessions_cross_midnight_and_end_after_an_hour(spark):
    edits = [
        ("ann", _at("2006-01-01 23:30:00"), "A"),
        ("ann", _at("2006-01-02 00:30:00"), "B"),  # exactly an hour later
        ("ann", _at("2006-01-02 00:30:00"), "B"),
        ("ann", _at("2006-01-02 01:30:01"), "A"),
        ("bob", None, "A"),
    ]
    rows = histories.edit_sessions(spark.createDataFrame(edits, "editor string, ts timestamp_ntz, title string"))
    assert sorted(tuple(r) for r in rows.collect()) == [
        ("ann", _at("2006-01-01 23:30:00"), _at("2006-01-02 00:30:00"), 3, 2),
        ("ann", _at("2006-01-02 01:30:01"), _at("2006-01-02 01:30:01"), 1, 1),
    ]


def test_reverts_reach_back_one_day(spark):
    states = [
        (1, "2006-01-01 12:00:00", ["x", "y"]),
        (2, "2006-01-01 13:00:00", []),
        (3, "2006-01-02 12:00:00", ["y", "x", "x"]),  # brings back 1, exactly a day later
        (4, "2006-01-02 12:30:00", ["x", "y"]),  # changes nothing
        (5, "2006-01-02 13:00:01", []),  # 2 is more than a day old
    ]
    rows = [("T", i, _at(ts), "ann", state, _at("2006-02-01 00:00:00"), "f", str(i)) for i, ts, state in states]
    schema = (
        "title string, rev_id bigint, ts timestamp_ntz, editor string, categories array<string>, "
        "landed_at timestamp_ntz, source_file string, record string"
    )
    found = histories.article_revert_candidates(spark.createDataFrame(rows, schema)).collect()
    assert [(r.rev_id, r.restored_rev_id, r.n_undone) for r in found] == [(3, 1, 1)]


def test_last_delivery_reads_texts_only_for_ties(spark):
    first, last = _at("2006-02-01 00:00:00"), _at("2006-03-01 00:00:00")
    rows = [
        ("T", 1, "old", first, "f", "z"),
        ("T", 1, "new", last, "f", "a"),
        ("T", 1, "new", last, "f", "b"),  # another text, the same content
        ("U", 1, "small", last, "f", "a"),
        ("U", 1, "large", last, "f", "b"),  # only the text decides
        ("V", 1, "one", last, "e", "z"),
        ("V", 1, "two", last, "f", "a"),
    ]
    schema = "title string, rev_id int, editor string, landed_at timestamp_ntz, source_file string, record string"
    revisions = spark.createDataFrame(rows, schema)
    found = histories.last_delivered(revisions, ["title", "rev_id"], ["editor"])
    assert sorted(map(tuple, found.collect())) == [("T", 1, "new"), ("U", 1, "large"), ("V", 1, "two")]
    newest = histories.newest_deliveries(revisions, ["title", "rev_id"], ["editor"])
    assert "record" not in newest.columns and newest.count() == 4


def test_last_delivery_shuffles_no_record_text(spark, small_dir):
    revisions = tables.revisions(spark, small_dir, carry=("landed_at", "source_file", "record"))
    newest = histories.newest_deliveries(revisions, ["title", "rev_id"], ["editor"])
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        nodes = [newest._jdf.queryExecution().executedPlan()]
        exchanged = []
        while nodes:
            node = nodes.pop()
            children = node.children()
            nodes += [children.apply(i) for i in range(children.size())]
            if "Exchange" in node.nodeName():
                exchanged.append(node.output().mkString(","))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)
    assert exchanged and not any("record" in columns for columns in exchanged)
