"""Physical plan properties that keep the queries fast at scale."""

from __future__ import annotations

import pytest

from revscope.plans import activity, reports, revisions, validation


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = [
    reports.top_categories, reports.editor_breadth_share, reports.top_articles, reports.top_article_categories,
    reports.topic_daily_edits, reports.top_editors, reports.anonymous_share, reports.editor_activity_summary,
    reports.daily_edits, reports.top_editor_daily_edits, activity.top_articles_per_category,
    activity.top_editors_per_article, activity.monthly_edits_by_kind, validation.compare_article_counts,
]


@pytest.mark.parametrize("query", REPORTS, ids=lambda q: q.__name__)
def test_no_python_rows_and_no_cartesian_products(spark, small_dir, query):
    plan = plan_of(query(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


@pytest.mark.parametrize("query", [reports.top_categories, reports.top_articles, reports.top_editors])
def test_top_k_keeps_k_rows_per_task(spark, small_dir, query):
    assert "TakeOrderedAndProject" in plan_of(query(spark, small_dir))


def test_dump_scan_reads_only_the_record(spark, small_dir):
    plan = plan_of(reports.daily_edits(spark, small_dir))
    assert "ReadSchema: struct<record:string>" in plan


def test_per_group_top_k_limits_before_the_shuffle(spark, small_dir):
    plan = plan_of(activity.top_articles_per_category(spark, small_dir))
    assert plan.count("WindowGroupLimit") >= 2 and "Partial" in plan


@pytest.mark.parametrize("query", [reports.top_editor_daily_edits, reports.top_article_categories])
def test_top_sets_join_as_broadcast_and_read_the_dump_once(spark, small_dir, query):
    df = query(spark, small_dir)
    assert "BroadcastHashJoin" in plan_of(df)
    df.collect()
    final = plan_of(df).split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final and final.count("FileScan parquet") == 1


def test_distinct_counts_combine_before_the_shuffle(spark, small_dir):
    plan = plan_of(reports.editors_per_category(spark, small_dir))
    assert "partial_count" in plan


@pytest.mark.parametrize("query", [revisions.parse_revisions, reports.daily_edits, reports.top_categories])
def test_each_header_is_split_once(spark, small_dir, query):
    plan = plan_of(query(spark, small_dir))
    assert plan.count("split(rtrim(") == 1


def test_article_categories_scan_once_without_a_join(spark, small_dir):
    plan = plan_of(reports.article_categories(spark, small_dir))
    assert plan.count("FileScan parquet") == 1 and "Join" not in plan
