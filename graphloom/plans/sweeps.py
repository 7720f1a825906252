"""Jobs over random-graph sweeps (table ``graph_sweeps``): generation, per-graph
profiles and viewer exports of laid-out graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.operators import layout as L
from graphloom.operators import measures as M
from graphloom.operators import pagerank as PR
from graphloom.session import StateStore
from graphloom.sinks import viewer as V
from graphloom.sources import sweeps as W
from graphloom.sources.tables import read_table

KEY = ("sweep_id",)


def _sweeps(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "graph_sweeps")


def random_graph_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Directed edges ``(sweep_id, src, dst)`` of every valid sweep row."""
    return W.random_edges(_sweeps(spark, root))


def invalid_sweep_rows(spark: SparkSession, root: str) -> DataFrame:
    """Sweep rows that generate nothing, with the reason."""
    return W.invalid_sweeps(_sweeps(spark, root))


def _generated(spark: SparkSession, root: str) -> DataFrame:
    """The generated edges, written once to the checkpoint folder: counts,
    ranks and triangles all read them, and regeneration means hashing every pair."""
    return StateStore(spark, "sweep-edges").keep(random_graph_sweep(spark, root), "edges")


def sweep_graph_profile(spark: SparkSession, root: str, tol: float = 0.01) -> DataFrame:
    """One row per valid sweep: vertices, edges, density ``2E/(V(V-1))``, the
    top delta-PageRank and the number of undirected triangles."""
    edges = _generated(spark, root)
    sweeps = _sweeps(spark, root)
    valid = sweeps.join(W.invalid_sweeps(sweeps).select("sweep_id"), "sweep_id", "left_anti").select("sweep_id")
    counts = M.graph_counts(edges, KEY)
    top = PR.pagerank_delta(edges, tol=tol, keys=KEY).groupBy("sweep_id").agg(F.max("rank").alias("max_rank"))
    tri = M.triangle_total(edges, KEY)
    density, _ = M.density_columns()
    zero = F.lit(0).cast("bigint")
    return (
        valid.join(counts, "sweep_id", "left")
        .join(top, "sweep_id", "left")
        .join(tri, "sweep_id", "left")
        .select(
            "sweep_id",
            F.coalesce("vertices", zero).alias("vertices"),
            F.coalesce("edges", zero).alias("edges"),
            density,
            "max_rank",
            F.coalesce("triangles", zero).alias("triangles"),
        )
    )


def write_sweep_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes the profile as CSV with headers into the new folder ``out``, by default below the checkpoint folder, and
    returns it."""
    store = StateStore(spark, "sweep-report")
    profile = store.keep(sweep_graph_profile(spark, root), "profile")
    profile.write.option("header", True).csv(out or f"{store.base}/report")
    return profile


def random_graph_visualisation(spark: SparkSession, root: str, rounds: int = 50) -> DataFrame:
    """Viewer JSON rows of every generated graph after ``rounds`` force rounds with
    repulsion between all its vertices."""
    edges = _generated(spark, root)
    keyed = edges.withColumnRenamed("sweep_id", "graph_id")
    pos = L.force_layout(keyed, L.LayoutConfig(rounds=rounds))
    nodes = pos.select(F.col("graph_id").alias("doc"), F.col("id").cast("string").alias("id"), "x", "y")
    lines = keyed.select(
        F.col("graph_id").alias("doc"),
        F.concat_ws("-", "src", "dst").alias("xml_id"),
        F.col("src").cast("string").alias("src"),
        F.col("dst").cast("string").alias("dst"),
    )
    return V.sigma_rows(nodes, lines)


def write_random_graph_visualisation(spark: SparkSession, root: str, out: str, rounds: int = 50) -> None:
    """Writes one viewer JSON document per sweep under ``<out>/doc=<sweep_id>``."""
    V.write_sigma_json(random_graph_visualisation(spark, root, rounds), out)
