"""Jobs over an edge-list corpus (table ``edge_lines``, listing ``graph_files``).

Each public function takes ``(spark, root)`` where ``root`` is a folder of
Parquet tables, and returns the job's result as a DataFrame; ``write_*``
functions run the job and store its outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.operators import measures as M
from graphloom.operators import pagerank as PR
from graphloom.operators.components import graph_parts
from graphloom.session import StateStore
from graphloom.sinks.versions import next_version, upsert_csv
from graphloom.sources import corpus as C
from graphloom.sources.tables import read_table


def _edges(spark: SparkSession, root: str) -> DataFrame:
    return C.parse_edges(read_table(spark, root, "edge_lines"))


def _pairs(spark: SparkSession, root: str) -> DataFrame:
    return C.edge_pairs(_edges(spark, root))


def corpus_edges(spark: SparkSession, root: str) -> DataFrame:
    """Typed edge table of every graph file: ``graph_id, line_no, src, dst``."""
    return _edges(spark, root)


def import_corpus_folder(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Typed edges ``(graph_id, pos, src, dst)`` of every edge-list file below ``folder``, read back from the new
    folder ``out``, which also gets the table of malformed lines."""
    C.import_edge_files(spark, folder, out)
    return spark.read.parquet(f"{out}/edges")


def edge_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Malformed lines of graph files with their reason (``fields`` or ``number``)."""
    return C.reject_lines(read_table(spark, root, "edge_lines"))


def corpus_vertices(spark: SparkSession, root: str) -> DataFrame:
    return M.vertices_from_edges(_pairs(spark, root))


def corpus_counts(spark: SparkSession, root: str) -> DataFrame:
    return M.graph_counts(_pairs(spark, root)).drop("simple_pairs")


def corpus_density(spark: SparkSession, root: str) -> DataFrame:
    return M.graph_density(_pairs(spark, root))


def vertex_degrees(spark: SparkSession, root: str) -> DataFrame:
    return M.degrees(_pairs(spark, root))


def vertex_neighbours(spark: SparkSession, root: str) -> DataFrame:
    return M.neighbours(_pairs(spark, root))


def neighbourhood_within_hops(spark: SparkSession, root: str, hops: int = 2) -> DataFrame:
    return M.neighbourhood(_pairs(spark, root), hops)


def vertex_triangles(spark: SparkSession, root: str) -> DataFrame:
    # The search goes over the edges several times, so they are parsed once.
    return M.triangles(StateStore(spark, "triangle-edges").keep(_pairs(spark, root), "edges"))


def graph_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected part of every vertex, direction ignored: ``component`` is the least id in it,
    ``size`` its number of vertices.  Each part can then be laid out on its own."""
    # Sizes go over the parts once more.
    placed = StateStore(spark, "graph-components").keep(graph_parts(_pairs(spark, root), ["graph_id"]), "parts")
    sizes = placed.groupBy("graph_id", "component").agg(F.count(F.lit(1)).alias("size"))
    return placed.join(sizes, ["graph_id", "component"]).select("graph_id", "id", "component", "size")


def pagerank_delta(spark: SparkSession, root: str, tol: float = 0.01, reset: float = 0.15) -> DataFrame:
    return PR.pagerank_delta(_pairs(spark, root), tol=tol, reset=reset)


def pagerank_surfer(spark: SparkSession, root: str, alpha: float = 0.15) -> DataFrame:
    return PR.pagerank_surfer(_pairs(spark, root), alpha=alpha)


def graph_catalog(spark: SparkSession, root: str) -> DataFrame:
    return C.graph_catalog(read_table(spark, root, "graph_files"))


def delimiter_conversion(spark: SparkSession, root: str, sep: str = "\t") -> DataFrame:
    return C.convert_delimiter(read_table(spark, root, "edge_lines"), sep, ",")


def edge_list_export(spark: SparkSession, root: str) -> DataFrame:
    return C.edge_list_lines(_edges(spark, root))


def _stored_lines(spark: SparkSession, root: str, store: StateStore) -> DataFrame:
    """Every line of every graph file, parsed once; only malformed lines keep their text."""
    lines = C.classify_lines(C.graph_lines(read_table(spark, root, "edge_lines")))
    text = F.when(F.col("status").isin("fields", "number"), F.col("line"))
    return store.keep(lines.withColumn("line", text), "lines")


def _profile(lines: DataFrame, files: DataFrame, tol: float) -> DataFrame:
    pairs = C.edge_pairs(lines.where("status = 'edge'"))
    density, _ = M.density_columns()
    top = PR.pagerank_delta(pairs, tol=tol).groupBy("graph_id").agg(F.max("rank").alias("max_rank"))
    sizes = files.select(F.col("file_path").alias("graph_id"), (F.col("size_bytes") / F.lit(1048576.0)).alias("size_mib"))
    g = F.col("graph_id")
    zero = F.lit(0).cast("bigint")
    return (
        lines.select("graph_id").distinct()
        .join(M.graph_counts(pairs), "graph_id", "left")
        .join(top, "graph_id", "left")
        .join(M.triangle_total(pairs), "graph_id", "left")
        .join(sizes, "graph_id", "left")
        .select(
            "graph_id",
            C.graph_category(g).alias("category"),
            C.graph_name(g).alias("name"),
            "size_mib",
            F.coalesce("vertices", zero).alias("vertices"),
            F.coalesce("edges", zero).alias("edges"),
            density,
            "max_rank",
            F.coalesce("triangles", zero).alias("triangles"),
        )
    )


def corpus_graph_profile(spark: SparkSession, root: str, tol: float = 0.01) -> DataFrame:
    """One report row per graph: category, name, size, counts, density, top
    delta-PageRank and triangle total."""
    lines = _stored_lines(spark, root, StateStore(spark, "corpus-profile"))
    return _profile(lines, read_table(spark, root, "graph_files"), tol)


def write_corpus_report(spark: SparkSession, root: str, out: str | None = None, tol: float = 0.01) -> DataFrame:
    """Profiles the corpus into the report kept at ``<out>/report``, a CSV folder with a header, and returns the report.
    Without ``out``, a new folder below the checkpoint folder is taken.

    Rows of graphs that were reported before are replaced, and those of other graphs stay.  The malformed lines of the corpus,
    with file and line number, become the current table at ``<out>/rejects``."""
    store = StateStore(spark, "corpus-lines")
    out = out or StateStore(spark, "corpus-report").base
    lines = _stored_lines(spark, root, store)
    C.malformed_lines(lines).write.parquet(next_version(spark, f"{out}/rejects"))
    report = upsert_csv(_profile(lines, read_table(spark, root, "graph_files"), tol), f"{out}/report", ["graph_id"])
    store.clear()
    return report


def corpus_distinct_vertices_approx(spark: SparkSession, root: str, lg_k: int = 16) -> DataFrame:
    """Estimated distinct endpoints per graph from one HLL sketch pass.

    Sketches merge across partitions, so a graph is never gathered into one
    task.  With ``lg_k = 16`` the relative standard error is about 0.4% and small
    graphs stay in the sketch's exact coupon modes."""
    ends = _pairs(spark, root).select("graph_id", F.explode(F.array("src", "dst")).alias("id"))
    sketch = F.hll_sketch_agg("id", lg_k)
    return ends.groupBy("graph_id").agg(F.hll_sketch_estimate(sketch).alias("vertices_est"))


def corpus_top_hubs_approx(spark: SparkSession, root: str, k: int = 10, tracked: int = 10000) -> DataFrame:
    """Up to ``k`` vertices per graph with the highest estimated in-degree, from
    one frequent-items sketch pass (``approx_top_k``; count error a small
    fraction of the graph's edges)."""
    top = F.expr(f"approx_top_k(dst, {int(k)}, {int(tracked)})")
    return (
        _pairs(spark, root)
        .groupBy("graph_id")
        .agg(top.alias("top"))
        .select("graph_id", F.explode("top").alias("t"))
        .select("graph_id", F.col("t.item").alias("id"), F.col("t.count").cast("bigint").alias("in_degree_est"))
    )
