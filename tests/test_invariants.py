"""Relations that must hold between reports, and results that must not depend on layout."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from revscope.operators import articles, categories, editors, timeline
from revscope.plans import reports, tables
from revscope.sources.dump import parse_revisions


@pytest.fixture(scope="module")
def revisions(spark, medium_dir):
    parsed = tables.revisions(spark, medium_dir).cache()
    yield parsed
    parsed.unpersist()


def test_shares_sum_to_one(revisions):
    share = editors.anonymous_share(revisions).first()
    assert share.anonymous_share + share.registered_share == pytest.approx(1.0)
    breadth = categories.editor_breadth_share(categories.editor_category_pairs(revisions)).first()
    assert breadth.narrow_share + breadth.broad_share == pytest.approx(1.0)


def test_bands_sum_to_registered_editors(revisions):
    per_editor = editors.edits_per_editor(revisions)
    summary = editors.editor_activity_summary(per_editor).first()
    assert sum(tuple(summary)[1:8]) == per_editor.count()
    mean = editors.mean_edits_per_editor(per_editor).first()
    assert summary.mean_edits == pytest.approx(mean.mean_edits)


def test_daily_and_per_editor_totals_agree(revisions):
    daily = timeline.daily_edits(revisions).agg(F.sum("n_edits")).first()[0]
    per_editor = editors.edits_per_editor(revisions).agg(F.sum("n_edits")).first()[0]
    assert daily == per_editor == revisions.where(~F.col("is_anonymous")).count()


def test_top_editor_days_sum_to_their_totals(revisions):
    top = {r.editor: r.n_edits for r in editors.top_editors(revisions).collect()}
    days = timeline.top_editor_daily_edits(revisions).groupBy("editor").agg(F.sum("n_edits").alias("n"))
    assert {r.editor: r.n for r in days.collect()} == top


def test_yearly_bands_cover_dated_registered_edits(revisions):
    yearly = editors.yearly_activity_summary(revisions).collect()
    dated = revisions.where(~F.col("is_anonymous") & F.col("edit_date").isNotNull()).count()
    assert sum(round(r.mean_edits * sum(tuple(r)[1:8])) for r in yearly) == dated


def test_legacy_lists_add_one_empty_category_per_title(revisions):
    legacy = articles.article_categories(revisions, legacy=True)
    assert legacy.where(F.array_contains("categories", "")).count() == revisions.select("title").distinct().count()


def test_results_do_not_depend_on_partitions_or_time_zone(spark, medium_dir):
    dump = tables.dump(spark, medium_dir)
    base = sorted(map(tuple, timeline.daily_edits(parse_revisions(dump)).collect()), key=repr)
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        shuffled = parse_revisions(dump.repartition(11))
        moved = sorted(map(tuple, timeline.daily_edits(shuffled).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert moved == base
    top = [tuple(r) for r in reports.top_categories(spark, medium_dir).collect()]
    again = [tuple(r) for r in categories.top_categories(categories.editor_category_pairs(parse_revisions(dump.repartition(5)))).collect()]
    assert top == again
