"""Growth, upkeep, edit wars and report changes, on rows made up for the test."""

from __future__ import annotations

import datetime as dt

from revscope.operators import growth, histories, validation

LANDED = dt.datetime(2007, 1, 1)
DELIVERY = "landed_at timestamp_ntz, source_file string, record string"


def _revisions(spark, rows, schema):
    return spark.createDataFrame([(*row, LANDED, "f", str(i)) for i, row in enumerate(rows)], f"{schema}, {DELIVERY}")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _day(text):
    return dt.date.fromisoformat(text)


def test_category_membership_by_month(spark):
    rows = [
        ("A", 1, _day("2006-01-03"), ["x"]),
        ("A", 2, _day("2006-01-09"), ["y"]),  # left again before the month's end
        ("A", 3, _day("2006-01-20"), ["x"]),
        ("B", 4, _day("2006-01-20"), ["x", "x"]),
        ("A", 9, _day("2006-03-01"), []),
        ("A", 5, _day("2006-04-01"), ["z"]),  # a later date, but an older revision
    ]
    revisions = _revisions(spark, rows, "title string, rev_id bigint, edit_date date, categories array<string>")
    assert _rows(growth.category_membership_changes(revisions)) == [
        (_day("2006-01-01"), "x", 2, 0, 2),
        (_day("2006-03-01"), "x", 0, 1, 1),
    ]


def test_monthly_growth_has_quiet_months_and_keeps_stated_words(spark):
    rows = [
        ("A", 1, _day("2006-01-03"), 10),
        ("A", 3, _day("2006-03-03"), None),
        ("B", 2, _day("2006-03-04"), None),
        ("A", 4, _day("2006-04-03"), 4),
    ]
    schema = "title string, rev_id bigint, edit_date date, word_count bigint"
    assert _rows(growth.monthly_growth(_revisions(spark, rows, schema))) == [
        (_day("2006-01-01"), 1, 1, 1, 10),
        (_day("2006-02-01"), 0, 0, 1, 10),
        (_day("2006-03-01"), 2, 1, 2, 10),
        (_day("2006-04-01"), 1, 0, 2, 4),
    ]
    assert _rows(growth.monthly_growth(_revisions(spark, [], schema))) == []


def test_sites_count_for_the_editor_who_brought_them(spark):
    rows = [
        ("A", 1, "ann", ["http://Www.Site.org/a?b", "site.org:80"]),
        ("A", 2, "bob", ["HTTPS://www.site.org#c", "http:///nothing"]),
        ("B", 3, "ann", ["www.site.org"]),
        ("B", 4, "bob", []),
    ]
    revisions = _revisions(spark, rows, "title string, rev_id bigint, editor string, external_links array<string>")
    assert _rows(growth.external_site_spread(revisions)) == [
        ("site.org", 1, 0, 1),
        ("www.site.org", 2, 1, 1),
    ]


def test_upkeep_looks_at_current_links_between_articles(spark, monkeypatch):
    rows = [
        ("A", 1, ["B"], ["x"], ["s"]),
        ("B", 1, ["C"], ["x"], ["s"]),  # an old link
        ("B", 2, ["A", "A"], ["x"], ["s"]),
        ("C", 1, ["C", "gone"], [], None),
        ("D", 1, None, ["x"], ["s"]),
        ("E", 1, ["A"], ["x"], ["s"]),
    ]
    schema = "title string, rev_id bigint, main_links array<string>, categories array<string>, external_links array<string>"
    revisions = _revisions(spark, rows, schema)
    expected = [("C", True, True, True, True), ("D", True, True, False, False), ("E", True, False, False, False)]
    assert _rows(growth.articles_needing_upkeep(revisions)) == expected
    monkeypatch.setattr(growth, "POPULAR_LINKS", 1)
    assert _rows(growth.articles_needing_upkeep(revisions)) == expected


def test_edit_wars_count_each_revert_once_per_editor(spark):
    states = [
        ("ann", "2006-01-01 22:00", ["x"]),
        ("bob", "2006-01-01 23:00", ["y"]),
        ("bob", "2006-01-01 23:30", ["z"]),
        ("cat", "2006-01-02 00:10", ["y", "z"]),
        ("ann", "2006-01-02 00:20", ["x"]),  # undoes bob twice and cat once, past midnight
        ("bob", "2006-01-02 00:30", ["y"]),  # undoes cat, ann and an edit of bob's own
    ]
    rows = [("T", i, dt.datetime.fromisoformat(ts), editor, state) for i, (editor, ts, state) in enumerate(states)]
    schema = "title string, rev_id bigint, ts timestamp_ntz, editor string, categories array<string>"
    assert _rows(histories.edit_war_pairs(_revisions(spark, rows, schema))) == [
        ("T", "ann", "bob", 1, 1),
        ("T", "ann", "cat", 1, 0),
        ("T", "bob", "ann", 1, 1),
        ("T", "bob", "cat", 1, 0),
    ]


def test_report_changes_against_the_run_before(spark):
    first, second = dt.datetime(2006, 1, 1), dt.datetime(2006, 1, 2)
    rows = [
        (7, "r", first, "a", 9),
        (7, "r", first, "b", 8),
        (7, "r", first, "c", 7),
        (3, "r", second, "b", 9),
        (3, "r", second, "a", 5),
        (3, "r", second, "a", 9),  # a repeated key counts with its largest number
        (3, "r", second, "d", 9),
        (3, "other", second, "a", 1),  # has no run before
    ]
    saved = spark.createDataFrame(rows, "run_id bigint, report string, run_at timestamp_ntz, key string, n bigint")
    assert _rows(validation.report_run_changes(saved)) == [
        (3, "r", "a", 1, 1, "same"),
        (3, "r", "b", 2, 2, "same"),
        (3, "r", "c", None, 3, "left"),
        (3, "r", "d", 3, None, "entered"),
    ]
