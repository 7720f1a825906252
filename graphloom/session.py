"""Session helpers: checkpoint storage and lineage cuts for iterative jobs.

Iterative jobs (PageRank, layout, neighbourhood search) cut their lineage by
writing state to Parquet under the cluster's checkpoint folder
(``spark.checkpoint.dir``).  Written files give Catalyst real statistics, so size
estimates do not compound round after round, and a lost executor only costs the
work since the last cut.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, from ``spark.checkpoint.dir``.

    On a cluster the setting is required.  In local mode (tests, notebooks on one
    machine) an unset value is filled with a fresh temporary folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; iterative jobs store their state there"
        )
    local = tempfile.mkdtemp(prefix="graphloom-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    sc.setCheckpointDir(local)
    return local


def _hadoop_delete(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(jpath, True)


_passing: ContextVar[list[StateStore] | None] = ContextVar("passing", default=None)


@contextmanager
def passing_state() -> Iterator[None]:
    """Removes, at the end of the block, what the stores created inside it have written.  Results that read from them
    must be stored elsewhere before."""
    stores: list[StateStore] = []
    token = _passing.set(stores)
    try:
        yield
    finally:
        _passing.reset(token)
        for store in stores:
            store.clear()


class StateStore:
    """Writes successive states of a loop to Parquet and reads them back.

    Each call to :meth:`cut` materialises a DataFrame under a folder created by
    this store, returns a fresh scan of it and removes the folder of the state
    before it.  The last state stays on disk because the returned DataFrame
    reads from it.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.base = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
        self._last: str | None = None
        self._step = 0
        stores = _passing.get()
        if stores is not None:
            stores.append(self)

    def cut(self, df: DataFrame) -> DataFrame:
        self._step += 1
        path = f"{self.base}/state-{self._step:05d}"
        df.write.mode("overwrite").parquet(path)
        out = self.spark.read.parquet(path)
        if self._last is not None:
            _hadoop_delete(self.spark, self._last)
        self._last = path
        return out

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Materialise a loop-invariant input once (edges, neighbourhoods)."""
        path = f"{self.base}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def clear(self) -> None:
        """Removes everything this store has written; DataFrames that read from it can no longer be used."""
        _hadoop_delete(self.spark, self.base)
