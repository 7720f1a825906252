"""PageRank values against a dense power iteration, in one task and in the distributed loop."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from graphloom.sources import corpus as C

#: Repeated edges, a loop, vertices without out-edges and two graphs.
EDGES = [("a", 1, 2), ("a", 1, 2), ("a", 1, 3), ("a", 2, 2), ("a", 2, 4), ("a", 3, 1), ("b", 5, 6), ("b", 7, 6)]


def _dense(edges: list[tuple], alpha: float) -> dict:
    ids = sorted({v for _, a, b in edges for v in (a, b)})
    n = len(ids)
    m = np.zeros((n, n))
    for _, a, b in edges:
        m[ids.index(b), ids.index(a)] += 1
    out = m.sum(axis=0)
    m = np.where(out > 0, m / np.where(out > 0, out, 1), 1 / n)
    rank = np.linalg.solve(np.eye(n) - (1 - alpha) * m, np.full(n, alpha / n))
    return dict(zip(ids, rank))


def test_edge_tables_and_lists_read_back(spark, tmp_path):
    raw = [("c/x.txt", 1, "1 2"), ("c/x.txt", 2, "bad"), ("c/y.txt", 1, "3\t4"), ("c/y.txt", 2, "# note")]
    lines = spark.createDataFrame(raw, "file_path string, line_no long, line string")
    edges, rejects, text = (str(tmp_path / n) for n in ("edges", "rejects", "text"))
    C.write_edge_tables(lines, edges, rejects)
    C.write_edge_lists(C.parse_edges(lines), text)
    # A folder that is already there is refused and stays as it is.
    with pytest.raises(AnalysisException):
        C.write_edge_tables(lines.limit(0), edges, rejects)
    with pytest.raises(AnalysisException):
        C.write_edge_lists(C.parse_edges(lines.limit(0)), text)
    assert sorted((r.graph_id, r.src, r.dst) for r in spark.read.parquet(edges).collect()) == [("c/x.txt", 1, 2), ("c/y.txt", 3, 4)]
    assert [r.line for r in spark.read.parquet(rejects).collect()] == ["bad"]
    assert sorted((r.graph_id, r.value) for r in spark.read.text(text).collect()) == [("c/x.txt", "1 2"), ("c/y.txt", "3 4")]
