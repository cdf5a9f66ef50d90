"""Reply-graph queries against reference SQL and brute-force versions."""

from __future__ import annotations

import numpy as np
import pytest

from threadlake.operators import graph
from threadlake.queries import graph as q
from tests.conftest import assert_same_rows, duck_rows


@pytest.mark.parametrize("which", ["small", "odd"])
def test_reply_graph_and_reach(spark, small_root, odd_root, which):
    root = small_root if which == "small" else odd_root
    assert assert_same_rows(q.reply_graph(spark, root), root, q.REPLY_GRAPH_SQL) > 0
    assert assert_same_rows(q.focal_reach(spark, root), root, q.FOCAL_REACH_SQL) > 0


def _edges(root):
    _, rows = duck_rows(root, q.REPLY_GRAPH_SQL)
    return [(s, d, w) for s, d, w in rows if s != d]


def test_pagerank_matches_dense_solution(spark, odd_root):
    edges = _edges(odd_root)
    nodes = sorted({s for s, _, _ in edges} | {d for _, d, _ in edges})
    index = {u: i for i, u in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for s, _, w in edges:
        out[index[s]] += w
    m = np.zeros((n, n))
    for s, d, w in edges:
        m[index[d], index[s]] += w / out[index[s]]
    dangling = out == 0
    x = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = (1 - 0.85) / n + 0.85 * (m @ x + x[dangling].sum() / n)
        if np.abs(new - x).max() < 1e-15:
            x = new
            break
        x = new
    got = {r["user_id"]: r["score"] for r in q.reply_pagerank(spark, odd_root).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for u, i in index.items():
        assert abs(got[u] - x[i]) < 1e-10, u


def test_components_match_union_find(spark, odd_root):
    parent = {}

    def find(u):
        while parent[u] != u:
            parent[u] = parent[parent[u]]
            u = parent[u]
        return u

    for s, d, _ in _edges(odd_root):
        parent.setdefault(s, s)
        parent.setdefault(d, d)
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = {}
    for u in parent:
        members.setdefault(find(u), []).append(u)
    expected = {}
    for group in members.values():
        smallest = min(group)
        for u in group:
            expected[u] = (smallest, len(group))
    got = {r["user_id"]: (r["component"], r["n_members"]) for r in q.reply_components(spark, odd_root).collect()}
    assert got == expected


def test_components_of_long_chain(spark):
    from threadlake.operators.graph import connected_components

    # A path graph with shuffled labels needs many rounds of naive label propagation.
    labels = [f"u{(i * 7919) % 500:04d}" for i in range(500)]
    pairs = [(labels[i], labels[i + 1]) for i in range(499)] + [("x2", "x1")]
    got = {r["user_id"]: r["component"] for r in connected_components(spark.createDataFrame(pairs, "a string, b string")).collect()}
    assert len(got) == 502
    assert {v for k, v in got.items() if k.startswith("u")} == {min(labels)}
    assert got["x2"] == "x1" and got["x1"] == "x1"


def test_components_with_shuffle_joins(spark, monkeypatch):
    import threadlake.operators.joins as joins
    from threadlake.operators.graph import connected_components

    monkeypatch.setattr(joins.lookup_join, "__defaults__", ("left", 0))
    monkeypatch.setattr(joins.sized_join, "__defaults__", (0,))
    pairs = [("b", "a"), ("c", "b"), ("d", "c"), ("z", "y"), ("hub", "a"), ("hub", "q")]
    got = {r["user_id"]: r["component"] for r in connected_components(spark.createDataFrame(pairs, "a string, b string")).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "hub": "a", "q": "a", "y": "y", "z": "y"}


def test_components_force_no_broadcast(spark, odd_root):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        plan = q.reply_components(spark, odd_root)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    assert "Join" in plan and "Broadcast" not in plan


def test_rounds_do_not_shuffle_the_transitions(spark):
    transitions = graph._kept_by(spark.createDataFrame([("a", "b"), ("b", "a")], "src string, dst string"), "src")
    ranks = spark.createDataFrame([("a", 0.5), ("b", 0.5)], "src string, y double")
    joined = transitions.join(ranks.hint("merge"), "src")
    assert joined._jdf.queryExecution().executedPlan().toString().count("ENSURE_REQUIREMENTS") == 1
    assert sorted(map(tuple, joined.collect())) == [("a", "b", 0.5), ("b", "a", 0.5)]
    transitions.unpersist()
