"""Finding the licence of every file in a tree.

Whole licence files, whole headers (blocks between blank lines) and single statements that speak of a licence are compared
to template texts by the cosine of their TF-IDF vectors; the best template above a threshold is the file's own licence.  A
licence file also speaks for its directory: files without a statement of their own inherit from the nearest ancestor
directory that has one.  Vectors are sparse rows joined on terms, and ancestors are path joins.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.llm.license_templates import RESERVED, TEMPLATES
from graphloom.session import StateStore

MIN_COSINE = 0.7
#: A text is compared if it holds one of these.
_SPEAKS = (
    r"(?i)licen[cs]e|all rights reserved|public domain|redistribution and use|permission is hereby granted|permission to use|free software"
    r"|\b[al]?gpl|\bcc[ -]by\b|\bcc0\b|creative commons"
)
_LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice|unlicense)([-._][^/]*)?$"
#: Comment signs at the beginnings of lines.
_MARGIN = r"(?m)^[ \t]*(?:#+|//+|/?\*+/?|--+|;+|%+|<!--)?[ \t]*"
#: Different spellings of the same words, replaced in this order in lower-case text.
_SPELLINGS = (
    (r"\b([al]?)gpl[- ]?v?(?=[0-9])", "$1gpl "),
    (r"\bagpl\b", "gnu affero general public license"),
    (r"\blgpl\b", "gnu lesser general public license"),
    (r"\bgpl\b", "gnu general public license"),
    (r"\b(?:version|v\.?) ?(?=[0-9])", " "),
    (r"\b([0-9]+)\.0\b", "$1"),
    (r"\blicen[cs]e[sd]?\b|\blicensing\b", "license"),
)
#: Words that say nothing about which licence it is.
_PLAIN_WORDS = (
    "a an and any are as at be for from in is it its of on or that the these this to under with you your spdx identifier "
    "code file package program project software work available distributed made provided published released"
).split()


def _terms(text: Column) -> Column:
    said = F.lower(F.regexp_replace(text, r"\s+", " "))
    for pattern, word in _SPELLINGS:
        said = F.regexp_replace(said, pattern, word)
    return F.filter(F.split(said, r"[^a-z0-9.]+|\.(?![0-9])"), lambda t: (t != "") & ~t.isin(_PLAIN_WORDS))


def _notices(path: Column, text: Column) -> Column:
    """Array of ``(scope, said)``: 3 the whole of a licence file, 2 blocks between blank lines, 1 lines and sentences."""
    blocks = F.filter(F.split(text, r"\r?\n[ \t\r]*\n"), lambda b: b.rlike(_SPEAKS))
    bare = F.transform(blocks, lambda b: F.regexp_replace(b, _MARGIN, ""))
    lines = F.flatten(F.transform(bare, lambda b: F.split(b, "\n")))
    sentences = F.flatten(F.transform(bare, lambda b: F.split(F.replace(b, F.lit("\n"), F.lit(" ")), r"(?<=[.;!?])\s+(?=\p{Lu})")))
    single = F.flatten(F.transform(lines, lambda x: F.split(x, r"(?<=[.;!?])\s+(?=\p{Lu})")))

    def of(scope: int, said: Column) -> Column:
        return F.transform(said, lambda x: F.struct(F.lit(scope).alias("scope"), x.alias("said")))

    whole = F.when(F.regexp_extract(path, r"([^/]*)$", 1).rlike(_LICENSE_FILE), F.array(text)).otherwise(F.array().cast("array<string>"))
    statements = F.filter(F.array_union(single, sentences), lambda x: x.rlike(_SPEAKS))
    return F.concat(of(3, whole), of(2, bare), of(1, statements))


def _likeness(notices: DataFrame, templates: list[tuple[str, str]], min_cosine: float) -> DataFrame:
    """``(notice, cosine, detail, license)``: the best template of every notice that has one.

    Rarity is counted over all notices and the templates, for the words of the templates; other words weigh like the
    average of those.  All that leaves Spark is one count for each such word."""
    spark = notices.sparkSession
    given = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(templates)], "template int, said string")
    known = {r.template: Counter(r.terms) for r in given.select("template", _terms(F.col("said")).alias("terms")).collect()}
    spread = Counter(t for counts in known.values() for t in counts)
    vocabulary = spark.createDataFrame([(t,) for t in spread], "term string")
    counted = notices.select("notice", F.explode("terms").alias("term")).groupBy("notice", "term").agg(F.count(F.lit(1)).alias("tf"))
    held = {r.term: r.n for r in counted.join(F.broadcast(vocabulary), "term").groupBy("term").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = 1 + len(templates) + notices.count()
    idf = {t: 1 + math.log(total / (1 + n + held.get(t, 0))) for t, n in spread.items()}
    other = sum(idf.values()) / len(idf)

    columns: dict[str, list] = defaultdict(list)
    for k, counts in known.items():
        norm = math.sqrt(sum((n * idf[t]) ** 2 for t, n in counts.items()))
        for t, n in counts.items():
            columns[t].append((k, n * idf[t] / norm))
    weights = spark.createDataFrame([(t, idf[t], columns[t]) for t in idf], "term string, idf double, held array<struct<template int, v double>>")
    w = F.col("tf") * F.coalesce("idf", F.lit(other))
    vectors = counted.join(F.broadcast(weights), "term", "left").groupBy("notice").agg(
        F.sqrt(F.sum(w * w)).alias("norm"),
        F.sqrt(F.sum(F.when(F.col("idf").isNotNull(), w * w))).alias("shared"),
        F.collect_list(F.when(F.col("idf").isNotNull(), F.struct(w.alias("w"), "held"))).alias("parts"),
    )
    # No cosine exceeds the share of a vector that lies in words of the templates.
    near = vectors.where(F.col("shared") >= min_cosine * F.col("norm") * 0.999999).select("notice", "norm", F.explode("parts").alias("part"))
    products = near.select("notice", "norm", F.col("part.w").alias("w"), F.inline("part.held"))
    cosines = products.groupBy("notice", "template").agg(F.round(F.sum(F.col("w") * F.col("v")) / F.max("norm"), 6).alias("cosine"))
    names = spark.createDataFrame([(k, sum(known[k].values()), name) for k, (name, _) in enumerate(templates)], "template int, detail int, license string")
    best = cosines.where(F.col("cosine") >= min_cosine).join(F.broadcast(names), "template").groupBy("notice")
    return best.agg(F.max(F.struct("cosine", "detail", "license")).alias("best")).select("notice", "best.*")


def scan_licenses(
    files: DataFrame,
    path_col: str = "path",
    text_col: str = "text",
    min_cosine: float = MIN_COSINE,
    templates: Iterable[tuple[str, str]] = TEMPLATES,
) -> DataFrame:
    """``(path_col, own_license, cosine, license, inherited_from)`` for every distinct path.

    ``own_license`` is the template most like what the file says.  A whole licence file goes before a header and that
    before a single statement; ties go to the longer template, then to the later name; "all rights reserved" counts only
    where nothing else is said.  ``license`` is that or the one inherited from the directory ``inherited_from``.  Both are
    null where nothing is found.  Null texts state nothing; rows with a null path are left out; rows sharing a path are one
    file.  ``templates`` are pairs of a licence and a text, a list that fits the driver.
    """
    placed = files.where(F.col(path_col).isNotNull()).select(F.col(path_col).alias("path"), F.col(text_col).alias("text"))
    said = placed.where(F.col("text").rlike(_SPEAKS)).select("path", F.inline(_notices(F.col("path"), F.col("text"))))
    termed = said.select("path", "scope", _terms(F.col("said")).alias("terms")).where(F.size("terms") > 0)
    store = StateStore(files.sparkSession, "licenses")
    stated = store.keep(termed.select("path", "scope", F.xxhash64("terms").alias("notice"), "terms"), "notices")
    distinct = store.keep(stated.select("notice", "terms").dropDuplicates(["notice"]), "distinct")
    found = _likeness(distinct, list(templates), min_cosine)
    rank = F.struct((F.col("license") != RESERVED).alias("granted"), "scope", "cosine", "detail", "license")
    own = stated.select("path", "scope", "notice").join(found, "notice").groupBy("path").agg(F.max(rank).alias("best"))

    folder = F.regexp_replace("path", r"[^/]*$", "")
    speaking = own.where(F.regexp_extract("path", r"([^/]*)$", 1).rlike(_LICENSE_FILE))
    given = speaking.groupBy(folder.alias("folder")).agg(F.max("best").alias("given"))
    paths = placed.select("path").distinct()
    parts = F.split("folder", "/")
    upward = F.transform(
        F.sequence(F.lit(0), F.size(parts) - 1),
        lambda i: F.concat(F.array_join(F.slice(parts, F.lit(1), i), "/"), F.when(i > 0, "/").otherwise("")),
    )
    folders = paths.select(folder.alias("folder")).distinct().select("folder", F.explode(upward).alias("ancestor"))
    above = folders.join(given.select(F.col("folder").alias("ancestor"), F.col("given.license").alias("given")), "ancestor")
    nearest = above.groupBy("folder").agg(F.max_by(F.struct("ancestor", "given"), F.length("ancestor")).alias("near"))
    return (
        paths.withColumn("folder", folder).join(own, "path", "left").join(nearest, "folder", "left")
        .select(
            F.col("path").alias(path_col), F.col("best.license").alias("own_license"), F.col("best.cosine").alias("cosine"),
            F.coalesce("best.license", "near.given").alias("license"),
            F.when(F.col("best").isNull(), F.col("near.ancestor")).alias("inherited_from"),
        )
    )
