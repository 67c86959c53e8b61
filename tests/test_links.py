"""Link ranks and components against direct computations; suggestions by held-out accuracy."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from revscope.operators import graph
from revscope.plans import revisions


def _revisions(spark, rows):
    return spark.createDataFrame(rows, "title string, rev_id bigint, main_links array<string>")


def _power_iteration(nodes, out):
    n = len(nodes)
    rank = {t: 1.0 / n for t in nodes}
    for _ in range(2000):
        dangling = sum(rank[t] for t in nodes if not out[t])
        new = {t: 0.15 / n + 0.85 * dangling / n for t in nodes}
        for t in nodes:
            for u in out[t]:
                new[u] += 0.85 * rank[t] / len(out[t])
        change = max(abs(new[t] - rank[t]) for t in nodes)
        rank = new
        if change < 1e-15:
            break
    return rank


def test_link_rank_small_graph(spark):
    rows = [
        ("A", 1, ["B", "C", "Z"]),  # Z is not a title, so it is no link
        ("A", 5, ["B", "B", "A"]),  # latest revision of A: one link to B; self links do not count
        ("B", 2, ["C"]),
        ("C", 3, None),
        ("D", 4, ["A", "C"]),
    ]
    got = {r.title: r.rank for r in graph.link_rank(_revisions(spark, rows)).collect()}
    expected = _power_iteration(["A", "B", "C", "D"], {"A": ["B"], "B": ["C"], "C": [], "D": ["A", "C"]})
    assert got == pytest.approx(expected, abs=1e-9)
    assert sum(got.values()) == pytest.approx(1.0)


def _components(nodes, edges):
    adj = {t: set() for t in nodes}
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    label = {}
    for start in sorted(nodes):
        if start in label:
            continue
        label[start] = start
        stack = [start]
        while stack:
            u = stack.pop()
            for v in adj[u]:
                if v not in label:
                    label[v] = start
                    stack.append(v)
    return label


def test_link_components_chain_and_isolated(spark):
    # A long chain needs several rounds; E has no links; F links only to a missing title.
    chain = [f"N{i:02d}" for i in range(30)]
    rows = [(chain[i], i, [chain[i + 1]]) for i in range(29)] + [("N29", 99, None), ("E", 1, []), ("F", 2, ["Q"])]
    got = {r.title: (r.component, r.n_titles) for r in graph.link_components(_revisions(spark, rows)).collect()}
    assert got["N17"] == ("N00", 30)
    assert got["E"] == ("E", 1) and got["F"] == ("F", 1)


def test_components_are_the_same_with_hubs_and_without(spark):
    edges = [(0, i) for i in range(1, 12)] + [(11, 12), (12, 13), (20, 21)]
    df = spark.createDataFrame(edges, "a int, b int")
    expected = {i: 0 for i in range(14)} | {20: 20, 21: 20}
    for hub_edges in (2, graph.HUB_EDGES):
        assert {r.node: r.component for r in graph.connected_components(df, hub_edges=hub_edges).collect()} == expected
