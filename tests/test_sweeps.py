"""Random-graph sweeps: keyed generation against reference SQL and a brute-force profile."""

from __future__ import annotations

import hashlib
import itertools
import os
import tempfile

import pytest
from graphloom_testing import assert_same_rows, run_duckdb

from graphloom.operators import measures as M
from graphloom.plans import sweeps as P
from graphloom.plans import sweeps_sql as S

# Made-up sweep rows: ordinary graphs, a complete pair, and two invalid rows.
SWEEPS = [
    ("a", 30, 0.1, 5),
    ("b", 40, 0.3, 6),
    ("b-again", 40, 0.3, 7),
    ("full", 3, 1.0, 1),
    ("empty", 10, 0.0, 2),
    ("bad-size", 0, 0.5, 3),
    ("bad-prob", 5, 1.5, 4),
]


@pytest.fixture(scope="module")
def sweep_dir(spark):
    root = tempfile.mkdtemp(prefix="sweeps-")
    df = spark.createDataFrame(SWEEPS, "sweep_id string, n int, p double, seed long")
    df.coalesce(1).write.parquet(os.path.join(root, "graph_sweeps.parquet"))
    return root


def _edges(n, p, seed):
    out = []
    for s, d in itertools.permutations(range(1, n + 1), 2):
        u = int(hashlib.md5(f"{seed}:{s}:{d}".encode()).hexdigest()[:13], 16) / 2**52
        if u < p:
            out.append((s, d))
    return out


def test_generation_matches_reference_sql(spark, sweep_dir):
    assert_same_rows(P.random_graph_sweep(spark, sweep_dir), run_duckdb(sweep_dir, S.RANDOM_GRAPH_SWEEP_SQL))


def test_generation_matches_python_hash(spark, sweep_dir):
    got = sorted(tuple(r) for r in P.random_graph_sweep(spark, sweep_dir).collect())
    expected = sorted(
        (sid, s, d) for sid, n, p, seed in SWEEPS if n >= 1 and 0 <= p <= 1 for s, d in _edges(n, p, seed)
    )
    assert got == expected
    assert {r.sweep_id: r.reason for r in P.invalid_sweep_rows(spark, sweep_dir).collect()} == {
        "bad-size": "size",
        "bad-prob": "probability",
    }


def test_profile_counts(spark, sweep_dir):
    prof = {r.sweep_id: r for r in P.sweep_graph_profile(spark, sweep_dir).collect()}
    assert set(prof) == {"a", "b", "b-again", "full", "empty"}
    for sid, n, p, seed in SWEEPS:
        if sid not in prof:
            continue
        e = _edges(n, p, seed)
        verts = {x for pair in e for x in pair}
        und = {frozenset(pair) for pair in e}
        tri = sum(
            1
            for x, y, z in itertools.combinations(sorted(verts), 3)
            if {frozenset((x, y)), frozenset((y, z)), frozenset((x, z))} <= und
        )
        r = prof[sid]
        assert (r.vertices, r.edges, r.triangles) == (len(verts), len(e), tri)
        if len(verts) >= 2:
            assert r.density == pytest.approx(2 * len(e) / (len(verts) * (len(verts) - 1)))
        else:
            assert r.density is None and r.max_rank is None
    assert prof["full"].max_rank == pytest.approx(1.0)


def test_adjacency_of_dense_graphs_is_not_broadcast(spark, sweep_dir, tmp_path):
    P.random_graph_sweep(spark, sweep_dir).write.parquet(f"{tmp_path}/edges")
    rows = M.triangle_rows(spark.read.parquet(f"{tmp_path}/edges"), P.KEY)
    assert "Broadcast" not in rows._jdf.queryExecution().executedPlan().toString()


def test_report_is_csv_with_header(spark, sweep_dir, tmp_path):
    profile = P.write_sweep_report(spark, sweep_dir, f"{tmp_path}/report")
    stored = spark.read.csv(f"{tmp_path}/report", header=True, schema=profile.schema)
    assert stored.columns == profile.columns
    assert sorted(stored.collect()) == sorted(profile.collect())
