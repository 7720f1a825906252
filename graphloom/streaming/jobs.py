"""Streaming loads: running corpus counts, link in-degrees and the drug
interaction set, each fed by a stream of raw lines.

Every ``start_*`` function starts one or more queries that drain the source
(``availableNow``) and may be rerun with the same ``out`` and ``checkpoint``
folders when new files arrive or after a failure; every ``current_*`` function
reads the answer so far.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from graphloom.operators import measures as M
from graphloom.operators import patterns as T
from graphloom.sources import corpus as C
from graphloom.sources import links as L
from graphloom.sources import triples as R
from graphloom.streaming.increments import read_increments, read_stream, write_increments

EDGE_LINES = StructType(
    [StructField("file_path", StringType()), StructField("line_no", LongType()), StructField("line", StringType())]
)
DUMP_LINES = StructType(
    [StructField("dump_file", StringType()), StructField("line_no", LongType()), StructField("line", StringType())]
)
_COUNT = StructType([StructField("key", StringType()), StructField("n", LongType())])
_EDGE = StructType([StructField("graph_id", StringType()), *(StructField(c, LongType()) for c in ("line_no", "src", "dst"))])
_REJECT = StructType(
    [
        StructField("graph_id", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
        StructField("reason", StringType()),
    ]
)
_PAIR = StructType([StructField(c, StringType()) for c in ("d1", "d1_name", "d2", "d2_name", "i")])
_STMT = StructType([StructField(c, StringType()) for c in ("s", "p", "o")])


def _counts(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("n"))


def _summed(spark: SparkSession, out: str, name: str) -> DataFrame:
    return read_increments(spark, out, name, _COUNT).groupBy("key").agg(F.sum("n").cast("bigint").alias("n"))


# Corpus: edges per graph count each distinct (file, line) once; vertices per
# graph count each distinct (graph, id) once.  Each batch stores its parsed edges as
# they are, and the counts tell repeats apart when they are read: remembering every
# line in the state store takes several times the memory of the corpus.


def start_corpus_counts(
    spark: SparkSession, source: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> list[StreamingQuery]:
    lines = read_stream(spark, source, EDGE_LINES, max_files_per_trigger)
    unkeyed = lines.filter(C.is_graph_file(F.col("file_path"))).withColumnRenamed("file_path", "graph_id")
    text = F.when(F.col("status") != "edge", F.col("line"))
    # Batches are filtered once they are cached: a filter on parsed columns would parse each line again.
    parsed = C.classify_lines(unkeyed).withColumn("line", text)

    def parts(batch: DataFrame, _: int) -> list[tuple[str, DataFrame]]:
        edges = batch.filter(F.col("status") == "edge").select(*_EDGE.fieldNames())
        return [("edges", edges), ("rejects", C.malformed_lines(batch))]

    return [write_increments(parsed, f"{out}/lines", f"{checkpoint}/lines", parts)]


def start_corpus_rejects(
    spark: SparkSession, source: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> list[StreamingQuery]:
    """Quarantines malformed lines without counting the rest, into folders of its own.  Only malformed
    lines are remembered between batches, so the state stays small however large the corpus."""
    lines = read_stream(spark, source, EDGE_LINES, max_files_per_trigger)
    unkeyed = lines.filter(C.is_graph_file(F.col("file_path"))).withColumnRenamed("file_path", "graph_id")
    bad = C.malformed_lines(C.classify_lines(unkeyed)).dropDuplicates(["graph_id", "line_no"])
    return [write_increments(bad, f"{out}/lines", f"{checkpoint}/lines", lambda b, _: [("rejects", b)])]


def current_corpus_counts(spark: SparkSession, out: str) -> DataFrame:
    """``(graph_id, vertices, edges)`` over everything consumed so far."""
    edges = read_increments(spark, f"{out}/lines", "edges", _EDGE)
    count = F.count(F.lit(1))
    e = edges.select("graph_id", "line_no").distinct().groupBy("graph_id").agg(count.alias("edges"))
    v = M.vertices_from_edges(edges).groupBy("graph_id").agg(count.alias("vertices"))
    return e.join(v, "graph_id").select("graph_id", "vertices", "edges")


def current_corpus_rejects(spark: SparkSession, out: str) -> DataFrame:
    """Quarantined malformed lines so far, with their reason."""
    return read_increments(spark, f"{out}/lines", "rejects", _REJECT).dropDuplicates(["graph_id", "line_no"])


# Link dump: in-degree per destination over distinct (dump, line).


def start_link_indegree(
    spark: SparkSession, source: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> list[StreamingQuery]:
    lines = read_stream(spark, source, DUMP_LINES, max_files_per_trigger).dropDuplicates(["dump_file", "line_no"])
    pairs = L.uri_pairs(lines)
    return [write_increments(pairs, out, checkpoint, lambda b, _: [("in_degree", _counts(b, "dst_uri"))])]


def current_link_indegree(spark: SparkSession, out: str) -> DataFrame:
    """``(uri, in_degree)`` over everything consumed so far."""
    return _summed(spark, out, "in_degree").select(F.col("key").alias("uri"), F.col("n").alias("in_degree"))


# Drug interactions: the pair set is monotone in the statements (an inner-join
# star, no negation), so each batch only recomputes the pairs of the
# interactions it touches and the answer is the distinct union of all batches.


def start_triple_interactions(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    vocab: T.Vocabulary = T.Vocabulary(),
) -> list[StreamingQuery]:
    lines = read_stream(spark, source, DUMP_LINES, max_files_per_trigger)
    wanted = (F.col("p") == vocab.ph("interactor-in")) | (F.col("p") == vocab.ph("title")) | (
        (F.col("p") == T.RDF_TYPE) & (F.col("o") == vocab.ph("Drug"))
    )
    # Statements form a set, so copies of a line need no state of their own, and those of earlier batches are at hand.
    # They are filtered once the batch is cached: a filter on parsed columns would parse each line again.
    stmts = R.split_terms(lines).select("s", "p", "o")

    def parts(batch: DataFrame, batch_id: int) -> Iterator[tuple[str, DataFrame]]:
        takes_part = F.col("p") == vocab.ph("interactor-in")
        new = batch.filter(wanted).distinct()
        if batch_id:
            earlier = read_increments(batch.sparkSession, out, "statements", _STMT, before=batch_id)
            new = new.join(earlier, ["s", "p", "o"], "left_anti")
        yield "statements", new
        # Batches are planned without adaptive execution.  The stored statements are joined in the
        # caller's session, which has it and splits drugs with very many interactions.
        every = read_increments(spark, out, "statements", _STMT, before=batch_id + 1)
        if not batch_id:
            yield "pairs", T.interaction_pairs(every, vocab)
            return
        new = spark.read.schema(_STMT).parquet(f"{out}/statements/batch={batch_id}")
        part = every.filter(takes_part)
        # Interactions touched by this batch: new participations, and the
        # interactions of drugs whose type or title just arrived.
        new_drugs = new.filter(~takes_part).select("s").distinct()
        touched = (
            new.filter(takes_part)
            .select("o")
            .unionByName(part.join(new_drugs, "s", "left_semi").select("o"))
            .distinct()
        )
        scope_part = part.join(touched, "o", "left_semi")
        scope = scope_part.unionByName(
            every.filter(~takes_part).join(scope_part.select("s").distinct(), "s", "left_semi")
        )
        yield "pairs", T.interaction_pairs(scope, vocab)

    return [write_increments(stmts, out, checkpoint, parts)]


def current_triple_interactions(spark: SparkSession, out: str) -> DataFrame:
    """Distinct interaction pairs over everything consumed so far."""
    return read_increments(spark, out, "pairs", _PAIR).distinct()
