"""Graph measures over edge tables keyed by graph.

Edges are ``(key..., src, dst)`` rows, one per edge line (repeats and loops
kept).  Every function takes the key columns (default ``graph_id``) so that a
whole collection of graphs is measured by one set of Spark jobs; a vertex is
``(key..., id)``.

Skew: one graph, or one hub vertex, may hold a large share of all rows.  All
aggregations here are keyed by at least ``(graph, vertex)`` or run with partial
(map-side) aggregation, and joins on hot keys are left to adaptive execution's
skew-join splitting.  Joins on vertices are always shuffled (``hint("merge")``): the size of
an adjacency cannot be told from its file, and a broadcast would gather it on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.operators.block_rank import BLOCK_PAIRS, larger_graphs
from graphloom.operators.block_triangles import block_triangles

KEYS = ("graph_id",)


def _k(keys: Sequence[str]) -> list[str]:
    return list(keys)


def vertices_from_edges(edges: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Distinct endpoints of each graph's edges: ``(key..., id)``."""
    return edges.select(*_k(keys), F.explode(F.array("src", "dst")).alias("id")).distinct()


def graph_vertices(edges: DataFrame, table: DataFrame, defaults: dict[str, object], keys: Sequence[str] = KEYS) -> DataFrame:
    """Vertices of a graph given by its edges and a vertex table ``(key..., id, attribute...)``: every id of
    either, with the attributes of the table or, for ids that it lacks, ``defaults``."""
    k = [*keys, "id"]
    given = table.select(*k, F.struct(*defaults).alias("_given"))
    return vertices_from_edges(edges, keys).join(given, k, "full").select(
        *k, *[F.when(F.col("_given").isNull(), F.lit(v)).otherwise(F.col(f"_given.{c}")).alias(c) for c, v in defaults.items()]
    )


def graph_counts(edges: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per graph: vertices, edges (repeats and loops counted), loops and distinct
    directed pairs."""
    k = _k(keys)
    pairs = (
        edges.groupBy(*k, "src", "dst")
        .agg(F.count(F.lit(1)).alias("mult"))
        .groupBy(*k)
        .agg(
            F.sum("mult").alias("edges"),
            F.sum(F.when(F.col("src") == F.col("dst"), F.col("mult")).otherwise(0)).alias("loops"),
            F.count(F.lit(1)).alias("distinct_pairs"),
            F.sum(F.when(F.col("src") != F.col("dst"), 1).otherwise(0)).alias("simple_pairs"),
        )
    )
    nv = vertices_from_edges(edges, keys).groupBy(*k).agg(F.count(F.lit(1)).alias("vertices"))
    return nv.join(pairs, k).select(
        *k,
        F.col("vertices").cast("bigint").alias("vertices"),
        F.col("edges").cast("bigint").alias("edges"),
        F.col("loops").cast("bigint").alias("loops"),
        F.col("distinct_pairs").cast("bigint").alias("distinct_pairs"),
        F.col("simple_pairs").cast("bigint").alias("simple_pairs"),
    )


def density_columns(vertices: str = "vertices", edges: str = "edges", simple_pairs: str = "simple_pairs"):
    """``density = 2E / (V(V-1))`` (may exceed 1 for multigraphs) and the simple-graph
    density ``P / (V(V-1))``; both null when ``V < 2``."""
    v = F.col(vertices).cast("double")
    denom = v * (v - F.lit(1.0))
    ok = F.col(vertices) >= 2
    return (
        F.when(ok, F.lit(2.0) * F.col(edges) / denom).alias("density"),
        F.when(ok, F.col(simple_pairs) / denom).alias("simple_density"),
    )


def graph_density(edges: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    k = _k(keys)
    d, sd = density_columns()
    return graph_counts(edges, keys).select(*k, d, sd)


def degrees(edges: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """In, out and total degree per vertex in one aggregation; a loop adds one to
    each of in and out."""
    k = _k(keys)
    ends = edges.select(
        *k,
        F.inline(
            F.array(
                F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
                F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
            )
        ),
    )
    return (
        ends.groupBy(*k, "id")
        .agg(F.sum("i").cast("bigint").alias("in_degree"), F.sum("o").cast("bigint").alias("out_degree"))
        .withColumn("degree", F.col("in_degree") + F.col("out_degree"))
    )


def neighbours(edges: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Distinct ``(key..., id, nbr)`` adjacent in either direction; a loop makes a
    vertex its own neighbour."""
    k = _k(keys)
    return edges.select(
        *k,
        F.inline(
            F.array(
                F.struct(F.col("src").alias("id"), F.col("dst").alias("nbr")),
                F.struct(F.col("dst").alias("id"), F.col("src").alias("nbr")),
            )
        ),
    ).distinct()


def neighbourhood(edges: DataFrame, hops: int, keys: Sequence[str] = KEYS) -> DataFrame:
    """Vertices within ``hops`` undirected steps: ``(key..., id, nbr, dist)`` with
    ``nbr != id`` and ``dist`` the shortest path length.

    Breadth-first: each pass joins the newest frontier to the adjacency on the
    frontier vertex and removes pairs already reached (``left_anti``).  Output is
    the whole neighbourhood; hubs make it large, but no task holds more than one
    hub's share because the frontier join is an equi-join split by AQE.
    """
    k = _k(keys)
    adj = neighbours(edges, keys).filter(F.col("id") != F.col("nbr"))
    reached = adj.withColumn("dist", F.lit(1))
    frontier = reached
    parts = [reached]
    for step in range(2, hops + 1):
        nxt = (
            frontier.select(*k, "id", F.col("nbr").alias("via"))
            .join(adj.select(*k, F.col("id").alias("via"), F.col("nbr").alias("nbr")), k + ["via"])
            .select(*k, "id", "nbr")
            .filter(F.col("id") != F.col("nbr"))
            .distinct()
        )
        seen = parts[0].select(*k, "id", "nbr")
        for p in parts[1:]:
            seen = seen.unionByName(p.select(*k, "id", "nbr"))
        frontier = nxt.join(seen, k + ["id", "nbr"], "left_anti").withColumn("dist", F.lit(step))
        parts.append(frontier)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*k, "id", "nbr", F.col("dist").cast("int").alias("dist"))


def simple_undirected(edges: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Undirected simple edges ``(key..., a, b)`` with ``a < b``: loops dropped,
    repeats and both directions merged."""
    k = _k(keys)
    return (
        edges.filter(F.col("src") != F.col("dst"))
        .select(*k, F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .distinct()
    )


def triangle_rows(edges: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Every triangle of the undirected simple graph once: ``(key..., v, x, y)``.

    Each edge is oriented from the endpoint of lower ``(degree, id)`` to the higher
    one, so a vertex keeps at most ``O(sqrt(E))`` out-neighbours even when it is a hub.
    They travel along each of its edges as one array and meet those of the other end;
    what both arrays hold closes a triangle.  Each is found once, at its lowest vertex.
    """
    k = _k(keys)
    und = simple_undirected(edges, keys)
    deg = (
        und.select(*k, F.explode(F.array("a", "b")).alias("id"))
        .groupBy(*k, "id")
        .agg(F.count(F.lit(1)).alias("deg"))
    )
    ranked = (
        und.join(deg.select(*k, F.col("id").alias("a"), F.col("deg").alias("da")).hint("merge"), k + ["a"])
        .join(deg.select(*k, F.col("id").alias("b"), F.col("deg").alias("db")).hint("merge"), k + ["b"])
    )
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    oriented = ranked.select(
        *k,
        F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("v"),
        F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("w"),
    )
    above = oriented.groupBy(*k, "v").agg(F.collect_list("w").alias("up"))
    along = above.select(*k, "v", "up", F.explode("up").alias("x"))
    met = along.join(above.select(*k, F.col("v").alias("x"), F.col("up").alias("up_x")).hint("merge"), k + ["x"])
    return met.select(*k, "v", "x", F.explode(F.array_intersect("up", "up_x")).alias("y"))


def triangles(edges: DataFrame, keys: Sequence[str] = KEYS, block_edges: int = BLOCK_PAIRS) -> DataFrame:
    """Triangles through each vertex of the undirected simple graph, zeros included.  Graphs of up to ``block_edges`` edges are
    counted in one task each, larger ones by joins.  ``edges`` are read several times."""
    k = _k(keys)
    larger = larger_graphs(edges, k, block_edges)
    counted = block_triangles(edges.join(larger, k, "left_anti"), k)
    if larger.isEmpty():
        return counted
    edges = edges.join(larger, k, "left_semi")
    tri = triangle_rows(edges, keys)
    per_vertex = (
        tri.select(*k, F.explode(F.array("v", "x", "y")).alias("id"))
        .groupBy(*k, "id")
        .agg(F.count(F.lit(1)).alias("triangles"))
    )
    verts = vertices_from_edges(edges, keys)
    found = verts.join(per_vertex.hint("merge"), k + ["id"], "left")
    return counted.unionByName(found.select(*k, "id", F.coalesce(F.col("triangles"), F.lit(0)).cast("bigint").alias("triangles")))


def triangle_total(edges: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Distinct undirected triangles per graph; each is counted at its three vertices."""
    total = (F.sum("triangles") / 3).cast("bigint")
    return triangles(edges, keys).groupBy(*_k(keys)).agg(total.alias("triangles"))
