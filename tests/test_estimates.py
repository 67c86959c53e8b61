"""Approximate queries stay within their stated error of the exact reports."""

from __future__ import annotations

from revscope.plans import approx, reports


def test_editors_per_category_estimates(spark, medium_dir):
    est = {r.category: r.n_editors_est for r in approx.approx_editors_per_category(spark, medium_dir).collect()}
    exact = {r.category: r.n_editors for r in reports.editors_per_category(spark, medium_dir).collect()}
    assert set(est) == set(exact)
    for category, n in exact.items():
        if n <= 100:
            assert est[category] == n, category
        else:
            assert abs(est[category] - n) <= 0.05 * n, category


def test_top_categories_estimates(spark, medium_dir):
    got = approx.approx_top_categories(spark, medium_dir).collect()
    exact = {r.category: r.n_editors for r in reports.editors_per_category(spark, medium_dir).collect()}
    top = reports.top_categories(spark, medium_dir).collect()
    x = top[-1].n_editors
    names = {r.category for r in got}
    assert len(got) == min(20, len(exact)) and len(names) == len(got)
    assert all(exact[c] >= 0.95 * x for c in names)
    assert all(c in names for c, n in exact.items() if n > 1.05 * x)
    assert all(abs(r.n_editors_est - exact[r.category]) <= 0.05 * exact[r.category] for r in got)


def test_daily_distinct_editors(spark, medium_dir):
    from pyspark.sql import functions as F

    from revscope.plans import tables

    exact = {
        r.edit_date: r.n
        for r in tables.revisions(spark, medium_dir)
        .groupBy("edit_date")
        .agg(F.count_distinct("editor").alias("n"))
        .collect()
    }
    est = {r.edit_date: r.n_editors_est for r in approx.approx_daily_distinct_editors(spark, medium_dir).collect()}
    assert set(est) == set(exact)
    for day, n in exact.items():
        assert est[day] == n if n <= 100 else abs(est[day] - n) <= 0.05 * n


def test_edit_count_quantiles(spark, medium_dir):
    values = sorted(r.n_edits for r in reports.edits_per_editor(spark, medium_dir).collect())
    got = {r.q: r.n_edits for r in approx.approx_edit_count_quantiles(spark, medium_dir).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    n = len(values)
    for q, v in got.items():
        assert v in values
        below = sum(1 for x in values if x < v) / n
        at_most = sum(1 for x in values if x <= v) / n
        assert below <= q + 0.01 and at_most >= q - 0.01
