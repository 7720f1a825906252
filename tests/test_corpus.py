"""Corpus jobs against their reference SQL in DuckDB, plus small worked cases."""

from __future__ import annotations

import numpy as np
import pytest
from graphloom_testing import assert_same_rows, dataset, run_duckdb
from pyspark.sql import functions as F
from graphloom.operators import measures as M
from graphloom.plans import corpus as P
from graphloom.plans import corpus_sql as S
from graphloom.sources import corpus as C

CASES = [
    (P.corpus_edges, S.CORPUS_EDGES_SQL),
    (P.edge_line_rejects, S.EDGE_LINE_REJECTS_SQL),
    (P.corpus_vertices, S.CORPUS_VERTICES_SQL),
    (P.corpus_counts, S.CORPUS_COUNTS_SQL),
    (P.corpus_density, S.CORPUS_DENSITY_SQL),
    (P.vertex_degrees, S.VERTEX_DEGREES_SQL),
    (P.vertex_neighbours, S.VERTEX_NEIGHBOURS_SQL),
    (P.neighbourhood_within_hops, S.NEIGHBOURHOOD_WITHIN_TWO_HOPS_SQL),
    (P.vertex_triangles, S.VERTEX_TRIANGLES_SQL),
    (P.graph_catalog, S.GRAPH_CATALOG_SQL),
    (P.delimiter_conversion, S.DELIMITER_CONVERSION_SQL),
    (P.edge_list_export, S.EDGE_LIST_EXPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("ds", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, job, sql, ds):
    root = dataset(ds)
    assert_same_rows(job(spark, root), run_duckdb(root, sql))


# Made-up edge-list lines covering the loader's rules.
TINY_LINES = [
    "# a comment",
    "1 2",
    "2\t3",
    "",
    "3 1 extra",
    "1 2",
    "2 1",
    "3 4",
    "4 4",
    "  4 5\r",
    "6 7",
    "% not a comment",
    "12",
    "12 x7",
    "12,34",
    "99999999999999999999 1",
    "１ 2",
]


def tiny_edge_lines(spark):
    rows = [("corpus/test/tiny.txt", i + 1, line) for i, line in enumerate(TINY_LINES)]
    rows.append(("corpus/test/tiny.txt", 2, "1 2"))  # a copy of line 2
    rows.append(("corpus/test/notes.csv", 1, "1,2"))
    return spark.createDataFrame(rows, "file_path string, line_no long, line string")


def test_loader_rules(spark):
    lines = tiny_edge_lines(spark)
    edges = C.parse_edges(lines)
    assert edges.count() == 9
    rejects = {r.line_no: r.reason for r in C.reject_lines(lines).collect()}
    assert rejects == {12: "number", 13: "fields", 14: "number", 15: "fields", 16: "number", 17: "number"}
    counts = M.graph_counts(C.edge_pairs(edges)).collect()[0]
    assert (counts.vertices, counts.edges, counts.loops) == (7, 9, 1)
    d = M.graph_density(C.edge_pairs(edges)).collect()[0]
    assert d.density == pytest.approx(18 / 42)


def test_degrees_and_triangles_tiny(spark):
    edges = C.edge_pairs(C.parse_edges(tiny_edge_lines(spark)))
    deg = {r.id: r.degree for r in M.degrees(edges).collect()}
    assert deg == {1: 4, 2: 4, 3: 3, 4: 4, 5: 1, 6: 1, 7: 1}
    tri = {r.id: r.triangles for r in M.triangles(edges).collect()}
    assert tri == {1: 1, 2: 1, 3: 1, 4: 0, 5: 0, 6: 0, 7: 0}


def test_neighbourhood_path(spark):
    # Path 1-2-3-4-5-6.
    edges = spark.createDataFrame([("p", i, i + 1) for i in range(1, 6)], "graph_id string, src long, dst long")
    got = M.neighbourhood(edges, 3).filter(F.col("id") == 1).collect()
    assert {(r.nbr, r.dist) for r in got} == {(2, 1), (3, 2), (4, 3)}


def test_triangles_independent_of_partitioning(spark):
    edges = C.edge_pairs(C.parse_edges(spark.read.parquet(dataset("sf0.001") + "/edge_lines.parquet")))
    a = M.triangle_total(edges).collect()
    b = M.triangle_total(edges.repartition(3)).collect()
    assert sorted(a) == sorted(b)


@pytest.mark.parametrize("ds", ["sf0.01", "odd"])
def test_distinct_vertices_estimate(spark, ds):
    root = dataset(ds)
    exact = run_duckdb(root, S.CORPUS_COUNTS_SQL).set_index("graph_id").vertices
    est = P.corpus_distinct_vertices_approx(spark, root).toPandas().set_index("graph_id").vertices_est
    assert set(est.index) == set(exact.index)
    for g, n in exact.items():
        if n < 1000:
            assert est[g] == n, g
        else:
            assert abs(est[g] - n) <= 0.05 * n, g


@pytest.mark.parametrize("ds", ["sf0.01", "odd"])
def test_top_hubs_estimate(spark, ds):
    root = dataset(ds)
    deg = run_duckdb(root, "WITH " + S.PARSED_LINES_CTE + " SELECT graph_id, dst AS id, count(*) AS d FROM edges GROUP BY ALL")
    edges = run_duckdb(root, S.CORPUS_COUNTS_SQL).set_index("graph_id").edges
    hubs = P.corpus_top_hubs_approx(spark, root).toPandas()
    true = {(g, i): d for g, i, d in deg.itertuples(index=False)}
    for g, group in deg.groupby("graph_id"):
        got = hubs[hubs.graph_id == g]
        assert 0 < len(got) <= 10
        for r in got.itertuples():
            assert abs(r.in_degree_est - true[(g, r.id)]) <= 0.001 * edges[g]
        top = group.nlargest(10, "d", keep="all")
        tenth = group.d.nlargest(10).min()
        must = top[(top.d > 0.01 * edges[g]) & (top.d > tenth)]
        assert set(must.id) <= set(got.id), g


def test_copied_lines_are_merged_without_shuffling_text(spark):
    edges = C.parse_edges(tiny_edge_lines(spark))
    assert "SortAggregate" not in edges._jdf.queryExecution().executedPlan().toString()
    assert edges.groupBy("graph_id", "line_no").count().where("count > 1").isEmpty()
