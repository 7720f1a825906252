"""Vertex styling for viewers: size and colour from a measure (degree or rank)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.operators.measures import KEYS


def style_vertices(
    measured: DataFrame,
    measure: str = "measure",
    min_size: float = 2.0,
    max_size: float = 20.0,
    keys: Sequence[str] = KEYS,
) -> DataFrame:
    """Scales ``measure`` linearly within each graph to ``size`` and a blue-to-red
    colour ``(r, g, b)``; when all values of a graph tie, but for rounding, every vertex gets the
    midpoint.  Per-graph minimum and maximum are a small aggregate joined back."""
    k = list(keys)
    bounds = measured.groupBy(*k).agg(F.min(measure).alias("_lo"), F.max(measure).alias("_hi"))
    s = F.when(F.col("_hi") - F.col("_lo") > 1e-12 * F.abs("_hi"), (F.col(measure) - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))).otherwise(
        F.lit(0.5)
    )
    return (
        measured.join(bounds, k)
        .withColumn("_s", s)
        .select(
            *k,
            "id",
            F.col(measure),
            (F.lit(min_size) + (F.lit(max_size - min_size)) * F.col("_s")).alias("size"),
            F.round(F.lit(255.0) * F.col("_s")).cast("int").alias("r"),
            F.round(F.lit(64.0) * (F.lit(1.0) - F.abs(F.lit(2.0) * F.col("_s") - 1.0))).cast("int").alias("g"),
            F.round(F.lit(255.0) * (F.lit(1.0) - F.col("_s"))).cast("int").alias("b"),
        )
    )
