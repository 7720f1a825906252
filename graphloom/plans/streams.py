"""Streaming jobs run over a dataset folder: each table is read as a stream,
drained, and the answer read back from the written increments.

Outputs and stream checkpoints go to a fresh folder under the cluster's
checkpoint folder.  The same ``start_*`` functions of ``graphloom.streaming.jobs``
serve a continuously fed source folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from graphloom.session import checkpoint_root
from graphloom.streaming import jobs as J


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    base = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    return f"{base}/out", f"{base}/checkpoint"


def _table_glob(root: str, name: str) -> str:
    """A glob matching the table's Parquet file or folder: a file stream source
    needs a folder as its base, and the glob makes the dataset folder the base
    while picking only this table."""
    return f"{root.rstrip('/')}/{{{name}.parquet}}"


def _drain(queries) -> None:
    for q in queries:
        q.awaitTermination()


def corpus_stream_counts(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _folders(spark, "corpus-stream")
    _drain(J.start_corpus_counts(spark, _table_glob(root, "edge_lines"), out, ckpt))
    return J.current_corpus_counts(spark, out)


def corpus_stream_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Malformed lines of graph files, set aside while the corpus arrives as a stream."""
    out, ckpt = _folders(spark, "corpus-rejects")
    _drain(J.start_corpus_rejects(spark, _table_glob(root, "edge_lines"), out, ckpt))
    return J.current_corpus_rejects(spark, out)


def link_stream_indegree(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _folders(spark, "link-stream")
    _drain(J.start_link_indegree(spark, _table_glob(root, "link_lines"), out, ckpt))
    return J.current_link_indegree(spark, out)


def triple_stream_interactions(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _folders(spark, "triple-stream")
    _drain(J.start_triple_interactions(spark, _table_glob(root, "triple_lines"), out, ckpt))
    return J.current_triple_interactions(spark, out)
