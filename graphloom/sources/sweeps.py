"""Random directed graphs from a table of sweep parameters ``(sweep_id, n, p, seed)``.

A valid row (``n >= 1`` and ``0 <= p <= 1``) stands for the graph on ids
``1..n`` that keeps each ordered pair ``src != dst`` with keyed randomness: the
first 13 hex digits of the MD5 of ``'<seed>:<src>:<dst>'`` read as an integer and
divided by ``2^52`` give ``u``, and the edge is kept when ``u < p``.  The draw
depends on the pair's key alone, so a graph is the same however its pairs are
partitioned or retried.

Generation is two explodes: one row per ``(sweep, src)``, spread over an
explicit number of partitions sized from the total pair count, then one row per
``dst`` inside each task.  Every pair must be drawn, so the work is
``sum(n * (n - 1))`` hashes; no graph is built in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TWO_52 = float(2**52)


def _valid(c_n: Column, c_p: Column) -> Column:
    return (c_n >= 1) & (c_p >= 0.0) & (c_p <= 1.0)


def invalid_sweeps(sweeps: DataFrame) -> DataFrame:
    """Rows that generate nothing, with the reason (``size`` or ``probability``)."""
    reason = F.when(~(F.col("n") >= 1) | F.col("n").isNull(), F.lit("size")).otherwise(F.lit("probability"))
    return sweeps.filter(~F.coalesce(_valid(F.col("n"), F.col("p")), F.lit(False))).select(
        "sweep_id", "n", "p", "seed", reason.alias("reason")
    )


def keyed_uniform(seed: Column, src: Column, dst: Column) -> Column:
    """``u`` in ``[0, 1)`` from the MD5 of ``'<seed>:<src>:<dst>'``."""
    digest = F.md5(F.concat_ws(":", seed.cast("string"), src.cast("string"), dst.cast("string")))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint") / F.lit(TWO_52)


def random_edges(sweeps: DataFrame, pairs_per_partition: int = 4_000_000) -> DataFrame:
    """``(sweep_id, src, dst)`` of every valid sweep row's graph."""
    spark = sweeps.sparkSession
    valid = sweeps.filter(F.coalesce(_valid(F.col("n"), F.col("p")), F.lit(False)) & (F.col("p") > 0.0))
    total = valid.agg(F.sum(F.col("n").cast("double") * F.col("n").cast("double"))).first()[0] or 0.0
    parts = max(spark.sparkContext.defaultParallelism, math.ceil(total / pairs_per_partition))
    sources = valid.select(
        "sweep_id", "n", "p", "seed", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("n").cast("bigint"))).alias("src")
    ).repartition(parts, "sweep_id", "src")
    pairs = sources.select(
        "sweep_id", "p", "seed", "src", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("n").cast("bigint"))).alias("dst")
    ).filter(F.col("src") != F.col("dst"))
    return pairs.filter(keyed_uniform(F.col("seed"), F.col("src"), F.col("dst")) < F.col("p")).select(
        "sweep_id", "src", "dst"
    )
