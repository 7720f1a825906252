"""Edge-list corpus: raw text lines of graph files to typed edges.

Input is a table of raw lines ``(file_path, line_no, line)``, one row per line of
each file under a corpus root; copies of a line (same file and line number) count
once.  A file is a graph when its last path segment contains ``.txt``; the graph
id is its path.

Parsing rules, per line: trim spaces, tabs and carriage returns at both ends;
skip empty lines and ``#`` comments; split the rest on runs of spaces or tabs.
An edge line has at least two fields whose first two are ASCII decimal integers
(optional minus) within signed 64 bits; later fields are ignored.  Every other
line is malformed: ``fields`` when it has fewer than two fields, else ``number``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.functions.numbers import parse_long
from graphloom.session import StateStore
from graphloom.sources.text_files import number_lines, read_lines

GRAPH = "graph_id"


def last_segment(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def is_graph_file(path: Column) -> Column:
    return last_segment(path).contains(".txt")


def graph_lines(edge_lines: DataFrame) -> DataFrame:
    """Distinct lines of graph files: ``(graph_id, line_no, line)``.

    Copies share ``(file_path, line_no)``, so deduplicating on that key is a hash
    shuffle on a well-spread key even when one file holds a large share of rows.
    """
    return (
        edge_lines.filter(is_graph_file(F.col("file_path")))
        .dropDuplicates(["file_path", "line_no"])
        .select(F.col("file_path").alias(GRAPH), "line_no", "line")
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Label each line ``edge``, ``skip`` (blank or comment), ``fields`` or ``number``.

    Output: ``graph_id, line_no, line, status, src, dst`` (ids null unless edge).
    """
    text = F.btrim(F.col("line"), F.lit(" \t\r"))
    fields = F.split(text, r"[ \t]+")
    parsed = lines.select(
        GRAPH,
        "line_no",
        "line",
        text.alias("_text"),
        fields.alias("_fields"),
    ).select(
        GRAPH,
        "line_no",
        "line",
        "_text",
        F.size("_fields").alias("_n"),
        parse_long(F.get(F.col("_fields"), 0)).alias("src"),
        parse_long(F.get(F.col("_fields"), 1)).alias("dst"),
    )
    status = (
        F.when((F.col("_text") == "") | F.col("_text").startswith("#"), F.lit("skip"))
        .when(F.col("_n") < 2, F.lit("fields"))
        .when(F.col("src").isNull() | F.col("dst").isNull(), F.lit("number"))
        .otherwise(F.lit("edge"))
    )
    return parsed.select(GRAPH, "line_no", "line", status.alias("status"), "src", "dst")


def parse_edges(edge_lines: DataFrame) -> DataFrame:
    """Typed edges ``(graph_id, line_no, src, dst)``; repeats and loops kept.

    Copies of a line parse alike, so they are merged after parsing: numbers are shuffled instead of text.  Lines that are
    no edges lack an id.  They leave after the merge, as a filter on parsed columns would parse each line again."""
    lines = edge_lines.filter(is_graph_file(F.col("file_path"))).withColumnRenamed("file_path", GRAPH)
    parsed = classify_lines(lines).select(GRAPH, "line_no", "src", "dst").dropDuplicates([GRAPH, "line_no"])
    return parsed.filter("src is not null and dst is not null")


def malformed_lines(classified: DataFrame) -> DataFrame:
    """The malformed ones of classified lines, with their reason."""
    return classified.filter(F.col("status").isin("fields", "number")).select(
        GRAPH, "line_no", "line", F.col("status").alias("reason")
    )


def reject_lines(edge_lines: DataFrame) -> DataFrame:
    """Malformed lines ``(graph_id, line_no, line, reason)``."""
    return malformed_lines(classify_lines(graph_lines(edge_lines)))


def edge_pairs(edges: DataFrame) -> DataFrame:
    """Drop the line numbers: ``(graph_id, src, dst)`` with repeats."""
    return edges.select(GRAPH, "src", "dst")


def graph_name(path: Column) -> Column:
    """Last path segment up to its first ``.txt``."""
    seg = last_segment(path)
    return F.substring_index(seg, ".txt", 1)


def graph_category(path: Column) -> Column:
    """Name of the parent folder."""
    return F.regexp_extract(path, r"([^/]*)/[^/]*$", 1)


def encoded_limit(name: Column) -> Column:
    """Integer after the last ``_`` of a name when that suffix is all ASCII digits."""
    suffix = F.regexp_extract(name, r"_([^_]*)$", 1)
    return F.when(name.contains("_") & suffix.rlike(r"^[0-9]+\z"), suffix.try_cast("bigint"))


def graph_catalog(graph_files: DataFrame) -> DataFrame:
    """One row per listed graph file: category, name, encoded limit, size in MiB."""
    p = F.col("file_path")
    name = graph_name(p)
    return graph_files.filter(is_graph_file(p)).select(
        "file_path",
        graph_category(p).alias("category"),
        name.alias("name"),
        encoded_limit(name).alias("limit"),
        (F.col("size_bytes") / F.lit(1048576.0)).alias("size_mib"),
    )


def convert_delimiter(edge_lines: DataFrame, sep: str = "\t", new: str = ",") -> DataFrame:
    """Every line of every file with ``sep`` replaced by ``new``; nothing else changes."""
    return edge_lines.dropDuplicates(["file_path", "line_no"]).select(
        "file_path", "line_no", F.replace(F.col("line"), F.lit(sep), F.lit(new)).alias("line")
    )


def edge_list_lines(edges: DataFrame) -> DataFrame:
    """Clean ``src dst`` text per edge line: ``(graph_id, line_no, line)``."""
    return edges.select(
        GRAPH, "line_no", F.concat_ws(" ", F.col("src").cast("string"), F.col("dst").cast("string")).alias("line")
    )


def write_edge_tables(edge_lines: DataFrame, edges: str, rejects: str) -> None:
    """Writes the typed edges, a folder per graph, and the malformed lines with their reason, to new folders."""
    typed = parse_edges(edge_lines)
    typed.repartition(GRAPH, F.pmod(F.xxhash64("line_no"), F.lit(16))).write.partitionBy(GRAPH).parquet(edges)
    reject_lines(edge_lines).write.parquet(rejects)


def write_edge_lists(edges: DataFrame, out: str) -> None:
    """Writes clean ``src dst`` text, a folder per graph, to the new folder ``out``."""
    lines = edge_list_lines(edges).select(GRAPH, "line")
    lines.write.partitionBy(GRAPH).text(out)


def import_edge_files(spark: SparkSession, folder: str, out: str) -> None:
    """Loads every ``.txt`` file below ``folder`` (gzip files too) and writes two Parquet tables below the new folder
    ``out``: ``edges`` ``(graph_id, pos, src, dst)`` and ``rejects`` ``(graph_id, pos, line, reason)``.

    ``graph_id`` is the path below ``folder`` and ``pos`` the line's number in its file, whatever its size.  Each file is
    read once."""
    store = StateStore(spark, "edge-files")
    parsed = classify_lines(read_lines(spark, folder, "*.txt*").withColumnRenamed("file", GRAPH))
    malformed = F.col("status").isin("fields", "number")
    lines = number_lines(store.keep(parsed.withColumn("line", F.when(malformed, F.col("line"))), "lines"), GRAPH)
    edges = lines.where("status = 'edge'").select(GRAPH, F.col("line_no").alias("pos"), "src", "dst")
    edges.write.parquet(f"{out}/edges")
    malformed_lines(lines).withColumnRenamed("line_no", "pos").write.parquet(f"{out}/rejects")
    store.clear()
