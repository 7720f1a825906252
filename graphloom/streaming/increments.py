"""Exactly-once results from Structured Streaming through per-batch increments.

A streaming job tells repeats across batches apart by the keys that it keeps in Spark's
state store (``dropDuplicates``) or, where these would be as many as the input, by the
increments written before.  Each micro-batch writes only its own increment to ``<out>/batch=<id>``, replacing that folder.  A batch
replayed after a failure therefore rewrites the same folder instead of adding to
it, and the checkpoint location records which batches are done, so a restart
neither loses nor repeats input.  The current answer is a batch aggregate over
the written increments (sums for counts, a distinct union for monotone sets).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder (or file) as a stream of rows; new files become new batches."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def write_increments(
    stream: DataFrame,
    out: str,
    checkpoint: str,
    increment: Callable[[DataFrame, int], Iterable[tuple[str, DataFrame]]],
    output_mode: str = "append",
) -> StreamingQuery:
    """Starts a query whose batches write ``increment(batch, id)`` parts: each named
    DataFrame goes to ``<out>/<name>/batch=<id>`` (overwritten on replay).  A part is written
    before the next is asked for, so a generator may read what it gave before."""

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for name, df in increment(batch, batch_id):
                df.write.mode("overwrite").parquet(f"{out}/{name}/batch={batch_id}")
        finally:
            batch.unpersist()

    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(each)
        .trigger(availableNow=True)
        .start()
    )


def read_increments(
    spark: SparkSession, out: str, name: str, schema: StructType, before: int | None = None
) -> DataFrame:
    """All written increments of one part (empty with ``schema`` when none yet), or those
    of batches earlier than ``before``: a batch that is replayed must not read what it
    wrote the first time, as it replaces those files."""
    try:
        found = spark.read.schema(StructType([*schema.fields, StructField("batch", LongType())]) if before is not None else schema).parquet(f"{out}/{name}")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise
    if before is not None:
        found = found.where(F.col("batch") < before)
    return found.select(*schema.fieldNames())
