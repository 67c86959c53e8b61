"""The batch jobs: outputs, reruns, missing input, stops and reapplied files."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from revscope.operators import timeline
from revscope.plans import jobs, reports, tables
from revscope.sources.dump import malformed_records, parse_revisions
from revscope.sources.report_files import read_csv


def test_report_job_writes_ten_reports_and_reruns(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "reports")
    dump_path = tables.table_path(small_dir, tables.DUMP)
    first = {r.report: r.n_rows for r in jobs.run_report_job(spark, dump_path, out).collect()}
    assert set(first) == set(jobs.TUPLE_REPORTS + jobs.CSV_REPORTS)
    assert first["top_categories"] == 20 and first["anonymous_share"] == 1
    second = {r.report: r.n_rows for r in jobs.run_report_job(spark, dump_path, out).collect()}
    assert first == second
    lines = sorted(r.value for r in spark.read.text(os.path.join(out, "top_articles")).collect())
    expected = sorted(f"({r.title},{r.n_edits})" for r in reports.top_articles(spark, small_dir).collect())
    assert lines == expected
    daily = read_csv(spark, os.path.join(out, "daily_edits"), "edit_date date, n_edits bigint")
    assert sorted(map(tuple, daily.collect()), key=repr) == sorted(
        map(tuple, reports.daily_edits(spark, small_dir).collect()), key=repr
    )


def test_report_job_fails_on_missing_input_before_writing(spark, scratch_dir):
    out = os.path.join(scratch_dir, "never")
    with pytest.raises(FileNotFoundError):
        jobs.run_report_job(spark, os.path.join(scratch_dir, "missing.parquet"), out)
    assert not os.path.exists(out)


def test_validation_job_counts_match_pairings(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "validation")
    result = {r.report: r.n_rows for r in jobs.revision_validation_job(spark, small_dir).collect()}
    from revscope.plans import validation

    assert result["validate_articles"] == validation.validate_articles(spark, small_dir).count()
    assert result["validate_editors"] == validation.validate_editors(spark, small_dir).count()
    jobs.run_validation_job(
        spark,
        tables.table_path(small_dir, tables.EXTERNAL_ARTICLES),
        tables.table_path(small_dir, tables.EXTERNAL_EDITORS),
        tables.table_path(small_dir, tables.REPORT_LINES),
        out,
    )
    line = spark.read.text(os.path.join(out, "validate_articles")).first()
    if line is not None:
        assert line.value.startswith("(") and "),(" in line.value


def test_load_table_counts_add_up(spark, small_dir):
    counts = jobs.load_revisions_table(spark, small_dir).collect()
    assert all(r.n_loaded + r.n_quarantined == r.n_records for r in counts)
    assert sum(r.n_loaded for r in counts) == parse_revisions(tables.dump(spark, small_dir)).count()


def test_loaded_and_quarantined_tables_match_the_parser(spark, small_dir, scratch_dir):
    dump, path = tables.dump(spark, small_dir), os.path.join(scratch_dir, "loaded")
    jobs.write_revisions_table(spark, dump, path)
    for got, expected in (
        (jobs.read_loaded(spark, path), parse_revisions(dump, carry=("source_file",))),
        (jobs.read_quarantine(spark, path), malformed_records(dump)),
    ):
        assert sorted(got.columns) == sorted(expected.columns)
        rows = [sorted(map(repr, df.select(expected.columns).collect())) for df in (got, expected)]
        assert rows[0] == rows[1] != []


def test_merge_rewrites_only_parts_with_new_revisions(spark, scratch_dir, monkeypatch):
    def delivery(day, *rev_ids, editor="Ed"):
        landed = dt.datetime(2006, 1, day)
        rows = [(f"REVISION 1 {i} T 2006-01-01T10:00:00Z {editor}", f"f{day}", landed) for i in rev_ids]
        return spark.createDataFrame(rows, "record string, source_file string, landed_at timestamp_ntz")

    def state():
        return {r.rev_id: r.editor for r in jobs.read_merged(spark, scratch_dir).collect()}

    far = 5 << jobs.PART_BITS
    jobs.merge_dump_files(spark, delivery(1, 1, 2, far), scratch_dir)
    assert jobs.outdated_parts(spark, scratch_dir) == []
    # A merge that stops before its commit leaves the table as it was.
    with monkeypatch.context() as broken:
        broken.setattr(jobs, "_commit_parts", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.merge_dump_files(spark, delivery(2, 2, editor="Lost"), scratch_dir)
    assert state() == {1: "Ed", 2: "Ed", far: "Ed"}
    jobs.merge_dump_files(spark, delivery(2, 2, 3, editor="New"), scratch_dir)
    assert state() == {1: "Ed", 2: "New", 3: "New", far: "Ed"}
    outdated = jobs.outdated_parts(spark, scratch_dir)
    assert [path.split("/data/")[1] for path in outdated] == ["version=0/part=0"]
    # An older delivery that lands late does not replace a newer one, and nothing new writes nothing.
    jobs.merge_dump_files(spark, delivery(1, 3, editor="Old").withColumn("source_file", F.lit("late")), scratch_dir)
    before = jobs.outdated_parts(spark, scratch_dir)
    jobs.merge_dump_files(spark, delivery(2, 2, 3, editor="New"), scratch_dir)
    assert state()[3] == "New" and jobs.outdated_parts(spark, scratch_dir) == before


def test_merge_reapplying_files_changes_nothing(spark, medium_dir, scratch_dir):
    dump = tables.dump(spark, medium_dir)
    table_dir = os.path.join(scratch_dir, "by_id")
    landings = sorted(r.landed_at for r in dump.select("landed_at").distinct().collect())
    cutoff = landings[len(landings) // 2]
    jobs.merge_dump_files(spark, dump.where(F.col("landed_at") <= cutoff), table_dir)
    merged = jobs.merge_dump_files(spark, dump, table_dir)
    once = sorted(map(tuple, merged.select("rev_id", "source_file", "title").collect()))
    again = jobs.merge_dump_files(spark, dump, table_dir)
    assert sorted(map(tuple, again.select("rev_id", "source_file", "title").collect())) == once
    fresh = jobs.merge_new_dump_files(spark, medium_dir)
    assert sorted(map(tuple, fresh.select("rev_id", "source_file", "title").collect())) == once


def test_incremental_daily_edits_survive_restarts(spark, medium_dir, scratch_dir):
    dump = tables.dump(spark, medium_dir)
    files = [r.source_file for r in dump.select("source_file").distinct().orderBy("source_file").collect()]
    state = os.path.join(scratch_dir, "daily_state")
    # Files land in three waves; the middle wave is applied twice, as after a restart.
    waves = [files[: len(files) // 3], files[: 2 * len(files) // 3], files[: 2 * len(files) // 3], files]
    for wave in waves:
        result = jobs.update_daily_edits(spark, dump.where(F.col("source_file").isin(wave)), state)
    expected = timeline.daily_edits(parse_revisions(dump))
    assert sorted(map(tuple, result.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_command_line_runs_both_jobs(spark, small_dir, scratch_dir, capsys):
    from revscope.__main__ import main

    out = os.path.join(scratch_dir, "cli")
    assert main(["report-job", tables.table_path(small_dir, tables.DUMP), out]) == 0
    printed = capsys.readouterr().out.splitlines()
    assert len(printed) == 10 and any(line.startswith("top_categories\t") for line in printed)
    assert main(["report-job", os.path.join(scratch_dir, "nothing-here"), out]) == 2
    assert main([
        "validation-job",
        tables.table_path(small_dir, tables.EXTERNAL_ARTICLES),
        tables.table_path(small_dir, tables.EXTERNAL_EDITORS),
        tables.table_path(small_dir, tables.REPORT_LINES),
        os.path.join(scratch_dir, "cli-validation"),
    ]) == 0
