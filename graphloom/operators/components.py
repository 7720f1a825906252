"""Connected components of undirected graphs by alternating star contraction.

Each round hangs every vertex's larger neighbours, then its smaller ones, on the
least vertex it knows.  The edge set shrinks to one star per component in a number of
rounds that grows with the logarithm of the longest path.  Minima are aggregated before
the shuffle, so a hub costs no more than its edges, and joins back on a hub are split by
adaptive execution.

In a collection of graphs (``graph_parts``) only those that do not fit one block need these rounds.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from graphloom.operators.block_rank import BLOCK_PAIRS, larger_graphs
from graphloom.session import StateStore


def _large_star(edges: DataFrame, keys: list[str]) -> DataFrame:
    both = edges.unionByName(edges.select(*keys, F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy(*keys, "u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    hung = both.where("v > u").join(least, [*keys, "u"])
    return hung.select(*keys, F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame, keys: list[str]) -> DataFrame:
    least = edges.groupBy(*keys, "u").agg(F.min("v").alias("m"))
    joined = edges.join(least, [*keys, "u"])
    hung = joined.where("v <> m").select(*keys, F.col("v").alias("u"), F.col("m").alias("v"))
    return hung.unionByName(least.select(*keys, "u", F.col("m").alias("v"))).distinct()


def connected_components(
    edges: DataFrame, src: str = "src", dst: str = "dst", keys: Sequence[str] = ()
) -> DataFrame:
    """``(*keys, id, component)`` for every vertex with an edge to another vertex:
    the least vertex of its component.

    Direction, repeated edges and loops do not matter; a vertex that has only loops is
    not listed.  ``keys`` separate independent graphs.  Null endpoints are ignored.
    """
    keys = list(keys)
    store = StateStore(edges.sparkSession, "components")
    state = store.cut(
        edges.where(F.col(src) != F.col(dst))
        .select(*keys, F.greatest(src, dst).alias("u"), F.least(src, dst).alias("v"))
        .distinct()
    )
    before = None
    while True:
        seen = Observation()
        step = _small_star(_large_star(state, keys), keys)
        state = store.cut(
            step.observe(
                seen,
                F.count(F.lit(1)).alias("n"),
                F.coalesce(F.sum(F.xxhash64(*keys, "u", "v").cast("decimal(38,0)")), F.lit(0)).alias("digest"),
            )
        )
        now = seen.get
        if now == before or not now["n"]:
            break
        before = now
    stars = state.select(*keys, F.col("u").alias("id"), F.col("v").alias("component"))
    roots = state.select(*keys, F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return stars.unionByName(roots)


def _least_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least vertex linked to each of ``0 .. n - 1`` by the edges ``a - b``."""
    root = np.arange(n)
    while True:
        ends = root[a], root[b]
        least, hung = np.minimum(*ends), root.copy()
        for end in ends:
            np.minimum.at(hung, end, least)
        while (hung != hung[hung]).any():
            hung = hung[hung]
        if (hung == root).all():
            return root
        root = hung


def graph_parts(edges: DataFrame, keys: Sequence[str], block_pairs: int = BLOCK_PAIRS) -> DataFrame:
    """``(*keys, id, component)`` for every vertex of a collection of graphs ``(*keys, src, dst)``, those with only loops
    included.  Graphs of up to ``block_pairs`` distinct edges are split in one task each."""
    keys = list(keys)
    store = StateStore(edges.sparkSession, "graph-parts")
    links = store.keep(edges.select(*keys, F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct(), "links")
    larger = store.keep(larger_graphs(links, keys, block_pairs), "larger")

    def split(graph: pd.DataFrame) -> pd.DataFrame:
        ends, ids = pd.factorize(pd.concat([graph["src"], graph["dst"]]), sort=True)
        parts = ids[_least_reachable(len(ids), ends[: len(graph)], ends[len(graph) :])]
        return pd.DataFrame({**{k: graph[k].iat[0] for k in keys}, "id": ids, "component": parts})

    kinds = links.schema
    schema = StructType([*(kinds[k] for k in keys), *(StructField(c, kinds["src"].dataType) for c in ("id", "component"))])
    tasks = 4 * edges.sparkSession.sparkContext.defaultParallelism
    small = links.join(larger, keys, "left_anti").repartition(tasks, *keys).groupBy(*keys).applyInPandas(split, schema)
    if larger.isEmpty():
        return small
    rest = links.join(larger, keys, "left_semi")
    linked = connected_components(rest, keys=keys)
    alone = rest.where("src = dst").select(*keys, F.col("src").alias("id")).join(linked, [*keys, "id"], "left_anti")
    return small.unionByName(linked).unionByName(alone.withColumn("component", F.col("id")))
