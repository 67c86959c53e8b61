"""Edge cases of parsing, bands, ties, empty input and text formats. All records are made up."""

from __future__ import annotations

import bz2
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from revscope.operators import categories, editors, ranking, validation
from revscope.sources.counts import (
    read_external_article_counts,
    read_external_editor_counts,
    read_saved_reports,
)
from revscope.sources.dump import malformed_records, parse_revisions, read_dump_text
from revscope.sources.report_files import read_csv, read_tuple_text, write_csv, write_tuple_text

from tests.test_hand_worked import dump_of


def header(rev_id, title="T", ts="2006-01-01T10:00:00Z", editor="Ed", extra=" 1"):
    return f"REVISION 1 {rev_id} {title} {ts} {editor}{extra}"


def test_five_tokens_and_trailing_space_are_malformed(spark):
    dump = dump_of(spark, [
        "REVISION 4 107 Delta 2006-01-03T10:00:00Z\nCATEGORY A",
        "REVISION 4 108 Delta 2006-01-03T10:00:00Z \nCATEGORY A",
        "REVISION 4 109 Delta 2006-01-03T10:00:00Z Ed\nCATEGORY A",
    ])
    assert [r.rev_id for r in parse_revisions(dump).collect()] == [109]
    bad = sorted((r.n_header_tokens for r in malformed_records(dump).collect()))
    assert bad == [5, 5]


def test_dates_ignore_session_time_zone(spark):
    dump = dump_of(spark, [
        header(1, ts="2006-08-28T23:11:16Z") + "\nCATEGORY A",
        header(2, ts="junk") + "\nCATEGORY A",
        header(3, ts="2006-08-28") + "\nCATEGORY A",
    ])
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = {r.rev_id: (r.edit_date, r.ts) for r in parse_revisions(dump).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got[1] == (dt.date(2006, 8, 28), dt.datetime(2006, 8, 28, 23, 11, 16))
    assert got[2] == (None, None)
    assert got[3] == (dt.date(2006, 8, 28), None)


def test_header_only_record_has_no_categories(spark):
    dump = dump_of(spark, [header(1), header(2) + "\nCATEGORY  A  A "])
    got = {r.rev_id: r.categories for r in parse_revisions(dump).collect()}
    assert got == {1: [], 2: ["A", "A"]}


def test_crlf_and_leading_newlines(spark):
    dump = dump_of(spark, [
        "\r\n" + header(1) + " \r\nCATEGORY A B\r\nIMAGE",
        "\n\n" + header(2) + "\nCATEGORY C",
    ])
    got = {r.rev_id: (r.editor_id, r.categories) for r in parse_revisions(dump).collect()}
    assert got == {1: ("1", ["A", "B"]), 2: ("1", ["C"])}


def test_full_parse_checks_tags(spark):
    record = "\n".join([
        header(1), "CATEGORY A", "IMAGE x.png", "MAIN B C B", "TALK", "USER", "USER_TALK",
        "OTHER xa:T", "EXTERNAL http://e.example.org", "TEMPLATE", "COMENT misspelt tag", "MINOR 1", "TEXTDATA 12",
    ])
    (row,) = parse_revisions(dump_of(spark, [record]), full=True).collect()
    assert row.main_links == ["B", "C", "B"] and row.talk_links == [] and row.templates == []
    assert row.comment is None and row.is_minor is True and row.word_count == 12


def test_bands_edges_inclusive(spark):
    counts = [1, 5, 6, 10, 11, 15, 16, 20, 21, 25, 26, 30, 31]
    per_editor = spark.createDataFrame([(f"e{n}", n) for n in counts], "editor string, n_edits bigint")
    (row,) = editors.editor_activity_summary(per_editor).collect()
    assert tuple(row)[1:8] == (2, 2, 2, 2, 2, 2, 1)
    labels = {r.n_edits: r.bucket for r in editors.editor_activity_buckets(per_editor).collect()}
    assert labels[5] == "1-5" and labels[6] == "6-10" and labels[30] == "26-30" and labels[31] == "31+"


def test_ties_break_by_key(spark):
    df = spark.createDataFrame([(f"e{i:02d}", 7) for i in range(21)], "editor string, n_edits bigint")
    got = [r.editor for r in ranking.top_k(df, "n_edits", "editor").collect()]
    assert got == [f"e{i:02d}" for i in range(20)]


def test_top_k_per_group_matches_full_sort(spark):
    rows = [("hot", f"t{i:03d}", i % 17) for i in range(300)] + [("cold", "a", 1), ("cold", "b", 1)]
    df = spark.createDataFrame(rows, "g string, key string, n bigint")
    got = sorted(tuple(r) for r in ranking.top_k_per_group(df, ["g"], "n", "key", k=5).collect())
    expected = []
    for g in ("hot", "cold"):
        ranked = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:5]
        expected += [(g, key, n, i + 1) for i, (_, key, n) in enumerate(ranked)]
    assert got == sorted(expected)


def test_shares_on_empty_and_all_registered(spark):
    empty = parse_revisions(dump_of(spark, []))
    (row,) = editors.anonymous_share(empty).collect()
    assert row.anonymous_share is None and row.registered_share is None
    (summary,) = editors.editor_activity_summary(editors.edits_per_editor(empty)).collect()
    assert tuple(summary)[1:8] == (0,) * 7 and summary.mean_edits is None
    (breadth,) = categories.editor_breadth_share(categories.editor_category_pairs(empty)).collect()
    assert breadth.narrow_share is None
    registered_only = parse_revisions(dump_of(spark, [header(1) + "\nCATEGORY A"]))
    assert editors.anonymous_share(registered_only).first().anonymous_share == 0.0


def test_repeated_revision_counts_twice(spark):
    dump = dump_of(spark, [header(1) + "\nCATEGORY A"] * 2 + [header(2, title="T_renamed") + "\nCATEGORY A"])
    revisions = parse_revisions(dump)
    got = sorted(tuple(r) for r in editors.edits_per_editor(revisions).collect())
    assert got == [("Ed", 3)]


def test_external_and_saved_lines(spark):
    # External count lines and saved report lines, made up for the test.
    articles = spark.createDataFrame(
        [("0;Bob;xa;2008;3",), ("1;Short;x",), ("0;Trail;xa;2008;4;;",), ("0;Cut;xa;2008;;",)], "line string"
    )
    assert sorted(tuple(r) for r in read_external_article_counts(articles).collect()) == [
        ("Bob", "3"), ("Trail", "4"),
    ]
    editors_lines = spark.createDataFrame([("1;Bob;",), ("2;Ann;5",), ("3;a;b;7",)], "line string")
    assert sorted(tuple(r) for r in read_external_editor_counts(editors_lines).collect()) == [
        ("Ann", "5"), ("a", "b"),
    ]
    saved = spark.createDataFrame(
        [(1, "r", "(Washington,_D.C.,12)"), (1, "r", "(a,)"), (1, "r", "(b,3) "), (1, "r", "")],
        "run_id bigint, report string, line string",
    )
    got = [(r.key, r.n) for r in read_saved_reports(saved, keep=("run_id", "report")).collect()]
    assert got == [("Washington,_D.C.", 12)]


def test_pairing_multiplies_duplicates_and_drops_unmatched(spark):
    ext = spark.createDataFrame([("A", "1"), ("A", "2"), ("B", "5")], "title string, external_value string")
    ours = spark.createDataFrame([(9, "A", 1), (9, "C", 4)], "run_id bigint, title string, n_edits bigint")
    assert validation.pair_counts(ext, ours, "title").count() == 2


def test_compare_counts_verdicts(spark):
    ours = spark.createDataFrame([("A", 3), ("B", 4), ("C", 5), ("D", 6)], "title string, n_edits bigint")
    ext = spark.createDataFrame(
        [("A", "3"), ("B", "n/a"), ("C", "7"), ("E", "1"), ("A", "03")], "title string, external_value string"
    )
    got = sorted(tuple(r) for r in validation.compare_counts(ours, ext, "title").collect())
    assert got == [
        ("A", "03", 3, "match"), ("A", "3", 3, "match"), ("B", "n/a", 4, "unparsable"),
        ("C", "7", 5, "differs"), ("D", None, 6, "missing_external"), ("E", "1", None, "missing_ours"),
    ]


def test_tuple_text_round_trip_keeps_commas(spark, scratch_dir):
    df = spark.createDataFrame([("Washington,_D.C.", 12), ("Plain", 3)], "title string, n_edits bigint")
    out = os.path.join(scratch_dir, "tuples")
    write_tuple_text(df, out)
    write_tuple_text(df, out)
    back = sorted(tuple(r) for r in read_tuple_text(spark, out, "title", "n_edits").collect())
    assert back == [("Plain", 3), ("Washington,_D.C.", 12)]


def test_csv_round_trip_keeps_separators_quotes_and_nulls(spark, scratch_dir):
    rows = [(dt.date(2006, 1, 1), "a;b", 1), (None, 'say "hi"', 2), (dt.date(2006, 1, 2), " pad,ded ", 3)]
    schema = "edit_date date, editor string, n_edits bigint"
    out = os.path.join(scratch_dir, "csv")
    write_csv(spark.createDataFrame(rows, schema), out)
    back = sorted((tuple(r) for r in read_csv(spark, out, schema).collect()), key=repr)
    assert back == sorted(rows, key=repr)


def test_text_dump_scan(spark, scratch_dir):
    records = [header(i) + f"\nCATEGORY C{i}" for i in range(200)]
    plain = os.path.join(scratch_dir, "dump")
    os.makedirs(plain)
    # Three newlines between some records, as some dumps have.
    body = "\n\n".join(r if i % 7 else "\n" + r for i, r in enumerate(records)) + "\n"
    with open(os.path.join(plain, "revdump_200601_aaaaaaaa.txt"), "w") as f:
        f.write(body)
    with bz2.open(os.path.join(plain, "revdump_200602_bbbbbbbb.txt.bz2"), "wt") as f:
        f.write(body)
    stamp = dt.datetime(2006, 2, 1, 3, 4, 5, tzinfo=dt.timezone.utc).timestamp()
    for name in os.listdir(plain):
        os.utime(os.path.join(plain, name), (stamp, stamp))
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        landed = {r.landed_at for r in read_dump_text(spark, plain).select("landed_at").distinct().collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert landed == {dt.datetime(2006, 2, 1, 3, 4, 5)}
    dump = read_dump_text(spark, plain)
    assert dump.count() == 400
    assert parse_revisions(dump).count() == 400
    crlf = os.path.join(scratch_dir, "crlf")
    os.makedirs(crlf)
    with open(os.path.join(crlf, "revdump_200603_cccccccc.txt"), "wb") as f:
        f.write(body.replace("\n", "\r\n").encode())
    assert parse_revisions(read_dump_text(spark, crlf)).count() == 200
    assert parse_revisions(read_dump_text(spark, f"{scratch_dir}/*")).count() == 600


def test_line_ends_are_part_of_count_lines(spark):
    lines = spark.createDataFrame([("(a,3)\r",), ("(b,4)\n",), ("(c,5)",)], "line string")
    assert [r.key for r in read_saved_reports(lines, keep=()).collect()] == ["c"]
    lines = spark.createDataFrame([("1;Bob;\r",), ("1;Eve;;",)], "line string")
    assert [r.editor for r in read_external_editor_counts(lines).collect()] == ["Bob"]


def test_counts_wide_fills_missing_keys(spark):
    counts = spark.createDataFrame([("A", 3), ("B", 1)], "category string, n_editors bigint")
    (row,) = ranking.counts_wide(counts, "category", "n_editors", ["B", "Z", "A"]).collect()
    assert row.asDict() == {"year": 2015, "B": 1, "Z": 0, "A": 3}


def test_parse_is_partition_independent(spark, medium_dir):
    from revscope.plans import tables

    dump = tables.dump(spark, medium_dir)
    one = parse_revisions(dump.coalesce(1)).agg(F.count("*"), F.sum("rev_id")).first()
    many = parse_revisions(dump.repartition(13)).agg(F.count("*"), F.sum("rev_id")).first()
    assert tuple(one) == tuple(many)


@pytest.mark.parametrize("needle,expected", [("politic", {1}), ("Politic", {2})])
def test_topic_needle_is_case_sensitive(spark, needle, expected):
    from revscope.operators import timeline

    dump = dump_of(spark, [
        header(1, ts="2006-01-01T00:00:00Z") + "\nCATEGORY Geopolitics",
        header(2, ts="2006-01-02T00:00:00Z") + "\nCATEGORY Politics_of_X",
    ])
    got = timeline.topic_daily_edits(parse_revisions(dump), needle).collect()
    assert {r.edit_date.day for r in got} == expected


@pytest.mark.parametrize("compress", [False, True])
def test_text_dump_records_survive_many_splits(spark, scratch_dir, compress):
    records = [header(i, title=f"T{i % 97}") + f"\nCATEGORY C{i % 13} D{i % 7}\nIMAGE\nMAIN T{(i + 1) % 97}" for i in range(5000)]
    folder = os.path.join(scratch_dir, "split")
    os.makedirs(folder)
    body = "\n\n".join(records) + "\n"
    if compress:
        with bz2.open(os.path.join(folder, "revdump_200604_dddddddd.txt.bz2"), "wt") as f:
            f.write(body)
    else:
        with open(os.path.join(folder, "revdump_200604_dddddddd.txt"), "w") as f:
            f.write(body)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        dump = read_dump_text(spark, folder)
        assert dump.rdd.getNumPartitions() > 1
        parsed = parse_revisions(dump)
        got = parsed.agg(F.count("*"), F.count_distinct("rev_id"), F.sum(F.size("categories"))).first()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert tuple(got) == (5000, 5000, 10000)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("split_bytes", ["64", "128m"])
def test_text_dump_records_end_at_empty_lines(spark, scratch_dir, line_end, split_bytes):
    # Made up: damaged header tags, short headers and stray empty lines, also where a file begins.
    files = [
        ["9 900 T 2006-01-01T10:00:00Z Ed", "CATEGORY A", "", header(1), "CATEGORY A", "TEXTDATA 1"],
        ["", "", header(2), "", "", "", "REVISIN 1 3 T 2006-01-01T10:00:00Z Ed 1", "CATEGORY A B", "", "REVISION", "CATEGORY a b c d e"],
        ["REVISION 1 4 T 2006-01-01T10:00:00Z", "", header(5), "CATEGORY", "", "1 6 T 2006-01-01T10:00:00Z Ed 7 8", ""],
    ]
    for i, lines in enumerate(files):
        with open(os.path.join(scratch_dir, f"revdump_{i}.txt"), "wb") as f:
            f.write(line_end.join(lines).encode())
    expected, record = [], []
    for line in [line for lines in files for line in [*lines, ""]]:
        if line:
            record.append(line)
        elif record:
            expected.append(line_end.join(record))
            record = []
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        dump = read_dump_text(spark, scratch_dir)
        assert sorted(r.record for r in dump.collect()) == sorted(expected)
        parsed = parse_revisions(dump).collect()
        assert malformed_records(dump).count() == len(expected) - len(parsed)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    # The record without a tag has enough tokens, so it counts, read one column to the left.
    assert sorted(str(r.rev_id) for r in parsed) == ["1", "2", "3", "5", "None"]
