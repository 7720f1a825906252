"""Reports of the operators over a folder of Parquet tables, one row per document, page or conversation.

Each function takes ``(spark, folder)``, or the rows to report on where they do not lie in a table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm import (
    chat_format,
    decontamination,
    licenses,
    line_quality,
    manifest,
    simhash,
    suffix_dedup,
    text_fingerprints,
    token_counts,
    toxicity,
    url_filter,
)
from graphloom.sources.tables import read_table

#: Hosts and path beginnings with a fixed verdict.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with a fifth of the ids held out of training."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = toxicity.score_toxicity(docs, labels.where(~held_out))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Length, symbol and repetition statistics of every document, and whether cleaning keeps it."""
    return line_quality.clean_lines(read_table(spark, folder, "documents")).drop("clean_text")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by the trained trees."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of what formatted conversations say when read back, and of the text the loss covers."""
    said = chat_format.read_back(chat_format.format_conversations(turns))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return said.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def file_licenses(files: DataFrame) -> DataFrame:
    """Own or inherited licence of every file, by ``path`` and ``text``."""
    return licenses.scan_licenses(files)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and the items they come from."""
    found = decontamination.find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes that every document loses to repeats of 400 bytes or more, and a digest of the rest."""
    docs = read_table(spark, folder, "documents")
    cut = suffix_dedup.find_repeats(docs).select(
        F.col("doc_id").alias("_id"), "text_hash", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
    text = F.coalesce("text", F.lit(""))
    whole = docs.select("doc_id", F.xxhash64("text").alias("_hash"), F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("_whole"))
    return whole.join(cut, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("text_hash")), "left").select(
        "doc_id", "n_bytes",
        F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("kept_sha256", "_whole").alias("kept_sha256"),
    )


def token_lengths(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Tokens of every document under a byte-level BPE, from ``TOKENIZER_DIR`` unless a file is given."""
    chosen = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.count_tokens(read_table(spark, folder, "documents"), chosen)


def text_likeness(rows: DataFrame) -> DataFrame:
    """Fingerprints of every ``text`` and of its ``edited`` version, and how near the text is to that and to the ``next`` text."""
    compared = text_fingerprints.compare_texts(rows, others=["edited", "next"], keep=["doc_id", "edited_sha256"])
    return compared.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        F.col("edited_likeness").alias("near_edited"), F.col("next_likeness").alias("near_next"),
    )


def manifest_proofs(docs: DataFrame) -> DataFrame:
    """Leaf, roots and proof digest of every document, and whether it proves true with ``received_chars`` for its length."""
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    proved = manifest.build_manifest(docs, fields, received={"n_chars": "received_chars"})
    siblings = F.replace(F.array_join("proof", ""), F.lit(manifest.SELF), F.lit(""))
    return proved.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", "verified")
