"""Hand-worked cases: a seven-record dump with every report's expected values.

The records are made up for the test. Revision 106 has six header tokens and is kept;
revision 107 has five and is dropped.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from revscope.operators import articles, categories, editors, timeline
from revscope.sources.dump import parse_revisions

RECORDS = [
    "REVISION 1 101 Alpha 2006-01-01T10:00:00Z Ann 11\nCATEGORY A B",
    "REVISION 1 102 Alpha 2006-01-01T23:59:59Z Ann 11\nCATEGORY B C Geopolitics German_politicians",
    "REVISION 1 103 Alpha 2006-01-02T00:00:00Z ip:192.0.2.1 ip:192.0.2.1\nCATEGORY A Geopolitics",
    "REVISION 2 104 Washington,_D.C. 2006-01-02T08:00:00Z Bob 12\nCATEGORY Politics A A",
    "REVISION 3 105 Gamma 2006-01-02T09:00:00Z Cy 13\nCATEGORY",
    "REVISION 3 106 Gamma 2006-01-03T09:00:00Z Bob\nCATEGORY B",
    "REVISION 4 107 Delta 2006-01-03T10:00:00Z\nCATEGORY A",
]

D = dt.date


def dump_of(spark, records, source_file="revdump_200601_00000000.txt"):
    rows = [(r, source_file, dt.datetime(2006, 2, 1, 3, 0, 0)) for r in records]
    return spark.createDataFrame(rows, "record string, source_file string, landed_at timestamp_ntz")


@pytest.fixture(scope="module")
def revisions(spark):
    parsed = parse_revisions(dump_of(spark, RECORDS)).cache()
    yield parsed
    parsed.unpersist()


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_parse_keeps_six_token_headers(revisions):
    assert revisions.count() == 6
    gamma = revisions.where(F.col("rev_id") == 106).first()
    assert gamma.editor == "Bob" and gamma.editor_id is None


def test_categories_per_editor(revisions):
    pairs = categories.editor_category_pairs(revisions)
    assert rows(categories.categories_per_editor(pairs)) == [("Ann", 5), ("Bob", 3), ("ip:192.0.2.1", 2)]


def test_editor_breadth_share(revisions):
    (row,) = categories.editor_breadth_share(categories.editor_category_pairs(revisions)).collect()
    assert row.narrow_share == pytest.approx(2 / 3) and row.broad_share == pytest.approx(1 / 3)


def test_top_categories(revisions):
    got = categories.top_categories(categories.editor_category_pairs(revisions)).collect()
    assert [tuple(r) for r in got] == [
        ("A", 3), ("B", 2), ("Geopolitics", 2), ("C", 1), ("German_politicians", 1), ("Politics", 1),
    ]


def test_top_articles(revisions):
    got = [tuple(r) for r in articles.top_articles(revisions).collect()]
    assert got == [("Alpha", 3), ("Gamma", 2), ("Washington,_D.C.", 1)]


def test_top_article_categories(revisions):
    assert rows(articles.top_article_categories(revisions)) == [
        ("A", 2), ("B", 2), ("C", 1), ("Geopolitics", 1), ("German_politicians", 1), ("Politics", 1),
    ]


def test_top_article_categories_legacy(revisions):
    assert rows(articles.top_article_categories_legacy(revisions)) == [
        ("", 3), ("A", 3), ("B", 2), ("C", 1), ("Geopolitics", 1), ("German_politicians", 1), ("Politics", 1),
    ]


def test_topic_daily_edits(revisions):
    assert rows(timeline.topic_daily_edits(revisions)) == [(D(2006, 1, 1), 1), (D(2006, 1, 2), 1)]


def test_top_editors(revisions):
    assert [tuple(r) for r in editors.top_editors(revisions).collect()] == [("Ann", 2), ("Bob", 2), ("Cy", 1)]


def test_anonymous_share(revisions):
    (row,) = editors.anonymous_share(revisions).collect()
    assert row.year == 2015
    assert row.anonymous_share == pytest.approx(1 / 6) and row.registered_share == pytest.approx(5 / 6)


def test_editor_activity_summary(revisions):
    (row,) = editors.editor_activity_summary(editors.edits_per_editor(revisions)).collect()
    assert tuple(row)[:8] == (2015, 3, 0, 0, 0, 0, 0, 0)
    assert row.mean_edits == pytest.approx(5 / 3)


def test_daily_edits(revisions):
    assert rows(timeline.daily_edits(revisions)) == [
        (D(2006, 1, 1), 2), (D(2006, 1, 2), 2), (D(2006, 1, 3), 1),
    ]


def test_top_editor_daily_edits(revisions):
    assert rows(timeline.top_editor_daily_edits(revisions)) == [
        (D(2006, 1, 1), "Ann", 2), (D(2006, 1, 2), "Bob", 1), (D(2006, 1, 2), "Cy", 1), (D(2006, 1, 3), "Bob", 1),
    ]


def test_article_categories_deduplicate_and_sort(revisions):
    got = dict((r.title, r.categories) for r in articles.article_categories(revisions).collect())
    assert got == {
        "Alpha": ["A", "B", "C", "Geopolitics", "German_politicians"],
        "Washington,_D.C.": ["A", "Politics"],
        "Gamma": ["B"],
    }
