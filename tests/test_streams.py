"""Streaming loads fed in several batches, stopped and restarted, against batch SQL."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from graphloom_testing import assert_same_rows, dataset, run_duckdb

from graphloom.plans import corpus_sql, links_sql, triples_sql
from graphloom.streaming import jobs as J

CASES = {
    "corpus counts": (
        "edge_lines",
        J.start_corpus_counts,
        J.current_corpus_counts,
        corpus_sql.CORPUS_STREAM_COUNTS_SQL,
    ),
    "corpus rejects": ("edge_lines", J.start_corpus_rejects, J.current_corpus_rejects, corpus_sql.EDGE_LINE_REJECTS_SQL),
    "link in-degrees": ("link_lines", J.start_link_indegree, J.current_link_indegree, links_sql.LINK_IN_DEGREE_SQL),
    "drug interactions": ("triple_lines", J.start_triple_interactions, J.current_triple_interactions, triples_sql.INTERACTION_PAIRS_SQL),
}


def _split_into_files(spark, table: str, parts: int) -> list[str]:
    """The table as ``parts`` Parquet files plus a file repeating some rows."""
    src = os.path.join(dataset("odd"), f"{table}.parquet")
    staging = tempfile.mkdtemp(prefix="stream-staging-")
    df = spark.read.parquet(src)
    df.repartition(parts).write.parquet(os.path.join(staging, "parts"))
    df.limit(50).coalesce(1).write.parquet(os.path.join(staging, "repeat"))
    folder = os.path.join(staging, "parts")
    files = sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet"))
    extra = [os.path.join(staging, "repeat", f) for f in os.listdir(os.path.join(staging, "repeat")) if f.endswith(".parquet")]
    return files + extra


@pytest.mark.parametrize("case", list(CASES))
def test_batches_and_restart_give_the_batch_answer(spark, case):
    table, start, current, sql = CASES[case]
    files = _split_into_files(spark, table, 3)
    base = tempfile.mkdtemp(prefix="stream-run-")
    source, out, ckpt = (os.path.join(base, d) for d in ("source", "out", "checkpoint"))
    os.makedirs(source)
    # First run sees two files, one per batch; the restart picks up the rest.
    for i, f in enumerate(files[:2]):
        shutil.copy(f, os.path.join(source, f"part-{i}.parquet"))
    for q in start(spark, source, out, ckpt, max_files_per_trigger=1):
        q.awaitTermination()
    for i, f in enumerate(files[2:], start=2):
        shutil.copy(f, os.path.join(source, f"part-{i}.parquet"))
    for q in start(spark, source, out, ckpt, max_files_per_trigger=1):
        q.awaitTermination()
    # A rerun with nothing new changes nothing.
    for q in start(spark, source, out, ckpt, max_files_per_trigger=1):
        q.awaitTermination()
    root = dataset("odd")
    assert_same_rows(current(spark, out), run_duckdb(root, sql))


@pytest.mark.parametrize("case", ["corpus counts", "drug interactions"])
def test_loads_do_not_remember_every_line(spark, case):
    """State that grows with the input would outgrow the executors' memory."""
    table, start, _, _ = CASES[case]
    base = tempfile.mkdtemp(prefix="stream-state-")
    os.makedirs(f"{base}/source")
    shutil.copy(_split_into_files(spark, table, 1)[0], f"{base}/source/part-0.parquet")
    for q in start(spark, f"{base}/source", f"{base}/out", f"{base}/checkpoint"):
        q.awaitTermination()
        assert q.recentProgress and not any(p.stateOperators for p in q.recentProgress)
