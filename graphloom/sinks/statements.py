"""A stored set of RDF statements that pattern queries can read by predicate.

Predicates are dealt to ``SHARDS`` folders by hash, so their number and length do not matter.  Within a folder the
files are sorted by predicate and subject: a frequent predicate spreads over many files, and a rare one takes a few
blocks of one.  Every load makes a new version of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.sinks.versions import current_version, next_version

SHARDS = 256


def _shard(predicate: Column) -> Column:
    return F.pmod(F.xxhash64(predicate), F.lit(SHARDS)).cast("int")


def write_statements(statements: DataFrame, path: str) -> None:
    """Makes ``statements``, which have a column ``p``, the current version of the table at ``path``."""
    order = ["shard", "p", "s", "o"]
    sorted_rows = statements.withColumn("shard", _shard(F.col("p"))).repartitionByRange(*order[:3]).sortWithinPartitions(*order)
    sorted_rows.write.partitionBy("shard").parquet(next_version(statements.sparkSession, path))


def read_statements(spark: SparkSession, path: str, predicates: Sequence[str] | None = None) -> DataFrame:
    """The stored statements; with ``predicates``, only their folders and blocks are read."""
    table = spark.read.parquet(current_version(spark, path))
    if predicates is not None:
        shards = [r[0] for r in spark.createDataFrame([(p,) for p in predicates], "p string").select(_shard(F.col("p"))).collect()]
        table = table.where(F.col("shard").isin(shards) & F.col("p").isin(list(predicates)))
    return table.drop("shard")
