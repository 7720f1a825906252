"""Connected parts of graphs against a union-find over small random graphs."""

from __future__ import annotations

import random

from graphloom.operators import components
from graphloom.operators.components import connected_components
from graphloom.plans import corpus as P


def _least_reachable(edges):
    part = {}
    def find(v):
        part.setdefault(v, v)
        while part[v] != v:
            part[v] = part[part[v]]
            v = part[v]
        return v

    for g, a, b in edges:
        x, y = find((g, a)), find((g, b))
        part[max(x, y)] = min(x, y)
    return {v: find(v)[1] for v in part}


def test_chains_hubs_and_loops(spark):
    r = random.Random(2)
    edges = [("chain", i, i + 1) for i in range(60)] + [("hub", 0, i) for i in range(5, 40)] + [("loop", 3, 3)]
    edges += [("random", r.randrange(80), r.randrange(80)) for _ in range(50)]
    got = connected_components(spark.createDataFrame(edges, "graph_id string, src long, dst long"), keys=["graph_id"]).collect()
    want = _least_reachable(e for e in edges if e[1] != e[2])
    assert {(x.graph_id, x.id): x.component for x in got} == want and len(got) == len(want)


def test_every_vertex_has_a_part(spark, small_dir):
    found = P.graph_components(spark, small_dir).collect()
    edges = [(e.graph_id, e.src, e.dst) for e in P.corpus_edges(spark, small_dir).select("graph_id", "src", "dst").collect()]
    assert {(x.graph_id, x.id): x.component for x in found} == _least_reachable(edges)
    assert sum(1 / x.size for x in found) - len({(x.graph_id, x.component) for x in found}) < 1e-6


def test_small_graphs_are_split_without_rounds(spark, monkeypatch):
    """Graphs that fit one block need no Spark job a round; larger ones get the same parts from the rounds."""
    edges = [("path", i, i + 1) for i in range(40)] + [("two", 5, 4), ("two", 9, 8), ("two", 8, 5), ("two", -1, -3), ("two", 7, 7), ("two", 4, 5)]
    df = spark.createDataFrame(edges, "g string, src long, dst long")
    want = {("path", i, 0) for i in range(41)} | {("two", i, 4) for i in (4, 5, 8, 9)} | {("two", -1, -3), ("two", -3, -3), ("two", 7, 7)}
    assert sorted(map(tuple, components.graph_parts(df, ["g"], block_pairs=3).collect())) == sorted(want)
    monkeypatch.setattr(components, "connected_components", None)
    assert sorted(map(tuple, components.graph_parts(df, ["g"]).collect())) == sorted(want)
