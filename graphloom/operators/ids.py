"""Numeric ids for string-keyed vertices.

``number_rows`` gives consecutive positions in a sort order without a global
window: rows are range-partitioned and sorted, each partition numbers its own
rows (``monotonically_increasing_id`` carries the partition in its upper bits and
the row's place in the partition in its lower bits), per-partition counts become
offsets, and the offsets (one row per partition, a size bounded by the partition
count) are broadcast back.

``hash_ids`` gives each string a 64-bit id from its bytes alone, with a collision
audit, for when no dictionary is wanted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphloom.session import StateStore

_LOW_BITS = (1 << 33) - 1


def number_rows(df: DataFrame, order_by: Sequence[str], start: int = 0, name: str = "pos") -> DataFrame:
    """Adds ``name``: consecutive positions from ``start`` in ``order_by`` order
    (ascending, strings by UTF-8 bytes).  ``order_by`` should identify rows."""
    spark = df.sparkSession
    cols = list(order_by)
    store = StateStore(spark, "numbering")
    local = (
        df.repartitionByRange(*cols)
        .sortWithinPartitions(*cols)
        .withColumn("_m", F.monotonically_increasing_id())
        .withColumn("_p", F.shiftright(F.col("_m"), 33))
        .withColumn("_l", F.col("_m").bitwiseAND(F.lit(_LOW_BITS)))
        .drop("_m")
    )
    local = store.keep(local, "local")
    counts = local.groupBy("_p").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_p", F.coalesce(F.sum("_c").over(w), F.lit(0)).alias("_off"))
    return (
        local.join(F.broadcast(offsets), "_p")
        .withColumn(name, F.col("_off") + F.col("_l") + F.lit(start))
        .drop("_p", "_l", "_off")
    )


def dense_ids(values: DataFrame, column: str, name: str = "id") -> DataFrame:
    """Distinct values of ``column`` numbered from 0 in byte order: ``(column, name)``."""
    return number_rows(values.select(column).distinct(), [column], start=0, name=name)


def hash_ids(values: DataFrame, column: str, name: str = "id") -> DataFrame:
    """``(column, name, collisions)`` for the distinct values of ``column``: a 64-bit
    ``xxhash64`` of the text (same in every run and partition) and the number of
    other distinct values sharing it."""
    d = values.select(column).distinct().withColumn(name, F.xxhash64(F.col(column)))
    per_id = d.groupBy(name).agg(F.count(F.lit(1)).alias("_n"))
    return d.join(per_id, name).select(column, name, (F.col("_n") - 1).alias("collisions"))


def rewrite_edges(edges: DataFrame, ids: DataFrame, key: str, name: str = "id") -> DataFrame:
    """Replaces the string endpoints ``src``/``dst`` of ``edges`` with ids from
    ``ids`` ``(key, name)`` by two equi-joins."""
    s = ids.select(F.col(key).alias("src"), F.col(name).alias("_src_id"))
    d = ids.select(F.col(key).alias("dst"), F.col(name).alias("_dst_id"))
    return edges.join(s, "src").join(d, "dst")
