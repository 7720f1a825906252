"""Removing benchmark passages from training documents.

Words are lower-cased runs of digits, letters and non-ASCII characters; every other
character separates.  A benchmark item is cut into windows of ten consecutive words (an
item with fewer words is one window), and a document word is contaminated if it lies in an
occurrence of such a window.

Documents are screened first with a hash set of the benchmark's short word blocks: whatever
holds a window of w words holds an aligned block of (w + 1) / 2 of them, so looking at every
aligned block misses nothing and costs a fraction of hashing every position.  Only documents
that pass are cut into all their windows, which are then matched word for word.  All steps are
built-in column expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 10
#: Largest hash set shipped with the plan.  Beyond it documents are not screened and all
#: their windows are matched, with the same result.
MAX_SET_SIZE = 200_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD_AND_GAP = r"([^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*)"


def normalised_words(text: Column) -> Column:
    """The words of a text as an array; empty for null."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), _SEPARATORS), "")


def _grams(words: Column, length: Column | int, step: int = 1) -> Column:
    """Every ``step``-th run of ``length`` words as ``(start, words)``, start from 1."""
    length = F.lit(length) if isinstance(length, int) else length
    last = F.size(words) - length + 1
    starts = F.when(last >= 1, F.sequence(F.lit(1), last, F.lit(step))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.struct(i.alias("start"), F.array_join(F.slice(words, i, length), " ").alias("gram")))


def benchmark_windows(
    benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text", window_words: int = WINDOW_WORDS
) -> DataFrame:
    """``(gram, length, items)``: every distinct window with the ids of its items, as strings."""
    words = benchmark.select(F.col(item_col).cast("string").alias("item"), normalised_words(F.col(text_col)).alias("words"))
    sized = words.where(F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(window_words)))
    return (
        sized.select("item", "length", F.explode(_grams(F.col("words"), F.col("length"))).alias("w"))
        .groupBy(F.col("w.gram").alias("gram"), "length")
        .agg(F.collect_set("item").alias("items"))
    )


def _screen(windows: DataFrame, words: str, lengths: list[int]) -> Column:
    """Whether a document, its words in column ``words``, may hold a window."""
    blocks = windows.select(
        ((F.col("length") + 1) / 2).cast("int").alias("block"), F.split("gram", " ").alias("w")
    ).select("block", F.explode(_grams(F.col("w"), F.col("block"))["gram"]).alias("gram"))
    found = blocks.select("block", F.xxhash64("gram").alias("h")).distinct().limit(MAX_SET_SIZE + 1).collect()
    if len(found) > MAX_SET_SIZE:
        return F.lit(True)

    def holds_block(block: int) -> Column:
        known = ", ".join(f"{r.h}L" for r in found if r.block == block)
        return F.expr(
            f"size({words}) >= {block} AND exists(sequence(1, size({words}) - {block} + 1, {block}), "
            f"i -> xxhash64(array_join(slice({words}, i, {block}), ' ')) IN ({known}))"
        )

    return reduce(Column.__or__, map(holds_block, sorted({(n + 1) // 2 for n in lengths})), F.lit(False))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    benchmark_text_col: str = "text",
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``text_hash``, ``n_words``, ``n_hit`` (words inside
    occurrences), ``hits`` (their merged ranges ``(first, last)``, words counted from 0) and ``items``
    (ids of the items found, sorted as strings).

    Null and empty texts have no words and no hits; items without words match nothing.  Repeated rows
    are kept.  Texts themselves are not shuffled.
    """
    windows = benchmark_windows(benchmark, item_col, benchmark_text_col, window_words)
    lengths = [r.length for r in windows.select("length").distinct().collect()]
    read = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), normalised_words(F.col(text_col)).alias("words")
    )
    screened = read.select(
        F.monotonically_increasing_id().alias("row"), "id", "text_hash", F.size("words").cast("long").alias("n_words"),
        F.when(_screen(windows, "words", lengths), F.col("words")).alias("words"),
    )

    def grams_of(length: int) -> Column:
        named = lambda g: F.struct(g["start"].alias("start"), g["gram"].alias("gram"), F.lit(length).alias("length"))
        return F.transform(_grams(F.col("words"), length), named)

    grams = F.concat(F.array().cast("array<struct<start:int,gram:string,length:int>>"), *map(grams_of, sorted(lengths)))
    placed = screened.select("row", "id", "text_hash", "n_words", F.explode_outer(F.when(F.col("words").isNotNull(), grams)).alias("g"))
    matched = placed.join(windows, (F.col("g.gram") == F.col("gram")) & (F.col("g.length") == F.col("length")), "left")
    per_doc = matched.groupBy("row").agg(
        F.first("id").alias("id"),
        F.first("text_hash").alias("text_hash"),
        F.first("n_words").alias("n_words"),
        F.collect_list(F.when(F.col("items").isNotNull(), F.struct((F.col("g.start") - 1).alias("first"), (F.col("g.start") + F.col("g.length") - 2).alias("last")))).alias("found"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    words_hit = F.sort_array(F.array_distinct(F.flatten(F.transform("found", lambda x: F.sequence(x["first"], x["last"])))))
    marked = per_doc.select("id", "text_hash", "n_words", "items", words_hit.alias("hit"))
    firsts = F.filter("hit", lambda x, i: (i == 0) | (F.get("hit", i - 1) < x - 1))
    lasts = F.filter("hit", lambda x, i: (i == F.size("hit") - 1) | (F.get("hit", i + 1) > x + 1))
    hits = F.zip_with(firsts, lasts, lambda first, last: F.struct(first.alias("first"), last.alias("last")))
    ranged = marked.select("id", "text_hash", "n_words", F.size("hit").cast("long").alias("n_hit"), hits.alias("hits"), "items")
    return ranged.select(F.col("id").alias(id_col), "text_hash", "n_words", "n_hit", "hits", "items")


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_hit_percent: int = 50,
    **options,
) -> DataFrame:
    """``docs`` without benchmark passages, columns as given: hit words are cut out together with
    the separators after them, and documents with more than ``max_hit_percent`` of their words hit go."""
    found = find_contamination(docs, benchmark, id_col, text_col, **options).where("n_hit > 0")
    hit = found.groupBy(F.col(id_col).alias("id"), "text_hash").agg(
        F.first("hits").alias("hits"), (F.first("n_hit") * 100 > F.first("n_words") * max_hit_percent).alias("goes")
    )
    # The row travels as one column, so its names cannot clash with those used here.
    rows = docs.select(F.struct("*").alias("row"))
    text = F.col(f"row.`{text_col}`")
    joined = rows.join(hit, F.col(f"row.`{id_col}`").eqNullSafe(F.col("id")) & (F.xxhash64(text) == F.col("text_hash")), "left")
    pieces = F.when(F.col("hits").isNotNull(), F.regexp_extract_all(text, F.lit(_WORD_AND_GAP), F.lit(1)))
    # What stays are the words before, between and after the hits.
    begin = lambda k: F.when(k == 0, 0).otherwise(F.get("hits", k - 1)["last"] + 1)
    end = lambda k: F.coalesce(F.get("hits", k)["first"], F.size("pieces"))
    left = F.flatten(F.transform(F.sequence(F.lit(0), F.size("hits")), lambda k: F.slice("pieces", begin(k) + 1, end(k) - begin(k))))
    lead = F.regexp_extract(text, "^" + _SEPARATORS, 0)
    cut = F.when(F.col("hits").isNotNull(), F.concat(lead, F.array_join(left, ""))).otherwise(text)
    return joined.where(~F.coalesce("goes", F.lit(False))).withColumn("pieces", pieces).select(*[cut.alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns])
