"""Connected components against a brute-force union-find."""

from __future__ import annotations

import random

from ledgermatch.operators.groups import connected_components
from ledgermatch.plans import graphs


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in parent}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    edges = [(i, i + 1) for i in range(0, 60)]  # one long chain
    edges += [(rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(250)]
    edges += [(1000, 1000)]  # a self loop
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    want = _union_find(edges)
    # The least node of each component names it.
    assert got == {n: min(m for m in want if want[m] == want[n]) for n in want}


def test_long_chain_with_low_nodes_at_both_ends(spark):
    order = [0, *range(2, 500), 1]
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    found = connected_components(edges).collect()
    assert len(found) == 500 and {r.component for r in found} == {0}


def test_graph_of_match_groups_holds_only_lines(spark, monkeypatch):
    # Made-up keys: the first two keys share a line, the third stands alone.
    rows = [("NOSTRO_GL", "g", 1, 0, "A"), ("NOSTRO_SWIFT", "s", 1, 0, "A"), ("NOSTRO_SWIFT", "s", 1, 1, "B"),
            ("NOSTRO_GL", "g", 2, 1, "B"), ("NOSTRO_GL", "g", 3, 0, "C"), ("NOSTRO_SWIFT", "s", 3, 0, "C")]
    keyed = spark.createDataFrame(rows, "side string, feed_file_name string, line_no long, rule int, key string")
    nodes = []

    def counted(edges):
        out = connected_components(edges)
        nodes.append(out.count())
        return out

    monkeypatch.setattr(graphs, "connected_components", counted)
    got = {(r.side, r.line_no): (r.group_id, r.gl_lines, r.swift_lines) for r in graphs.match_groups_of(keyed).collect()}
    first, second = ("NOSTRO_GL|g|1", 2, 1), ("NOSTRO_GL|g|3", 1, 1)
    assert got == {("NOSTRO_GL", 1): first, ("NOSTRO_GL", 2): first, ("NOSTRO_SWIFT", 1): first,
                   ("NOSTRO_GL", 3): second, ("NOSTRO_SWIFT", 3): second}
    assert nodes == [5]
