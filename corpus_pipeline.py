"""From crawled documents to a training mix: clean, deduplicate, decontaminate and order.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, sf_dir)``, works on everything the
step before it kept and returns the columns it was given, but for the last, which returns one row for
every reading of a document, in training order.  ``run`` stores each step's result as Parquet in the
shared checkpoint folder, so a lost executor or a restart repeats one step at most.

Rows are told apart by all their columns, so missing and shared document ids are safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm import decontamination, line_quality, mixing, simhash, suffix_dedup
from graphloom.session import StateStore, passing_state
from graphloom.sources.tables import read_table

#: Passages of this many words may stand in the corpus once only.
REPEATED_WORDS = 51


def _recount(docs: DataFrame) -> DataFrame:
    """``n_chars`` follows the text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes failed lines, and documents that fail the base check or lose too much."""
    judged = line_quality.clean_lines(docs, carry_row=True).where("kept")

    def column(name: str) -> Column:
        return F.col("clean_text").alias(name) if name == "text" else F.col(f"row.`{name}`")

    return _recount(judged.select(*map(column, docs.columns)))


def _row_key(docs: DataFrame) -> Column:
    """A key of every row that orders by document id, rows without one last.  Only rows equal in all columns share a key."""
    no_id = F.lit(0).cast(docs.schema["doc_id"].dataType)
    return F.struct(F.col("doc_id").isNull().alias("nameless"), F.coalesce("doc_id", no_id).alias("id"), F.xxhash64(*docs.columns).alias("row"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of every near-duplicate group: the one with the least id, or any if none has an id."""
    keyed = docs.withColumn("_row", _row_key(docs))
    first = simhash.near_duplicates(keyed.select("_row", "text"), id_col="_row").select(F.col("component_id").alias("_row")).distinct()
    return keyed.join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts out passages of over 50 words that occur more than once."""
    return _recount(suffix_dedup.remove_repeats(docs, words=REPEATED_WORDS))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts out benchmark passages, and drops documents made mostly of them."""
    return _recount(decontamination.remove_contamination(docs, read_table(spark, sf_dir, "benchmark")))


def order_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mixes sources to their target weights and puts documents in training order."""
    return _recount(mixing.in_training_order(mixing.schedule_documents(docs)))


STAGES = [
    ("quality rules", clean_documents),
    ("SimHash near-dedup", drop_near_duplicates),
    ("suffix-array dedup", drop_repeated_passages),
    ("benchmark decontamination", drop_benchmark_passages),
    ("mixing sources to target weights", order_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of the table ``documents``, in training order; only the last step's files remain."""
    store = StateStore(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with passing_state():
            docs = store.cut(stage(spark, docs, sf_dir))
    # Files are read in order of size, so the order is made again.
    return docs.orderBy("position")
