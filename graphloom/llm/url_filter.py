"""Blocking URLs by rules, and by gradient-boosted trees where no rule fits.

Rules name a host with its subdomains and the beginning of a path; the longest that fits decides.
URLs decided by a rule are the labelled examples for the trees, which see only lexical features:
lengths, path depth, digit share, character entropy, parameter counts, and how often URLs with
the same host suffix are blocked.  The trees judge the remaining URLs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.session import StateStore

#: Labelled URLs that the trees are grown on, chosen by a hash of the URL.
TRAINING_ROWS = 20_000
TREES = 20
DEPTH = 4

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_FEATURES = ["url_length", "host_length", "path_length", "depth", "labels", "digits", "entropy", "parameters", "hyphens", "suffix_blocked", "suffix_seen"]


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z lower-cased; empty without ``://`` or for null."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest of ``rules`` (``host/path``) that fits, or null."""
    fitting = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + rest))
        fitting = F.when(fits, F.lit(rule)).otherwise(fitting)
    return fitting


def _entropy(text: Column) -> Column:
    """Shannon entropy of the characters of a text, in bits."""
    n = F.length(text)
    share = lambda c: (n - F.length(F.replace(text, c, F.lit("")))) / n
    return F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), lambda h, c: h - F.when(c == "", 0.0).otherwise(share(c) * F.log2(share(c))))


def lexical_features(urls: DataFrame) -> DataFrame:
    """Adds the lexical features of ``url`` with its ``host`` and ``path``, and the host's ``suffix``."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    return urls.select(
        "*",
        F.length(url).alias("url_length"), F.length("host").alias("host_length"), F.length("path").alias("path_length"),
        F.size(F.filter(F.split("path", "/"), lambda p: p != "")).alias("depth"), F.size(F.split("host", r"\.")).alias("labels"),
        ((size - F.length(F.translate(url, "0123456789", ""))) / size).alias("digits"),
        F.coalesce(_entropy(url), F.lit(0.0)).alias("entropy"),
        (F.length(url) - F.length(F.translate(url, "=&", ""))).alias("parameters"),
        (F.length(url) - F.length(F.translate(url, "-_", ""))).alias("hyphens"),
        F.substring_index("host", ".", -1).alias("suffix"),
    )


def judge_urls(
    pages: DataFrame, rules: Mapping[str, str], id_col: str = "page_id", url_col: str = "url", training_rows: int = TRAINING_ROWS
) -> DataFrame:
    """``(id_col, host, path, rule, verdict, block_probability)`` for every row of ``pages``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``.  ``block_probability`` is the trees' and decides, from 0.5 on,
    where ``rule`` is null.  A null URL has an empty host and path and is judged like any other.  If the rules
    label no URL, or all alike, there is nothing to learn and URLs without a rule are allowed.
    """
    store = StateStore(pages.sparkSession, "urls")
    named = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")).select("*", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = named.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else F.create_map().cast("map<string,string>")
    told = F.element_at(verdicts, F.col("rule"))
    seen = lexical_features(ruled.withColumn("told", told))
    labelled = seen.where("told is not null").withColumn("label", (F.col("told") == "block").cast("double"))
    sample = store.keep(labelled.orderBy(F.xxhash64("url"), "id").limit(training_rows), "training")
    counted = labelled.groupBy("suffix").agg(((F.sum("label") + 1) / (F.count(F.lit(1)) + 2)).alias("suffix_blocked"), F.log1p(F.count(F.lit(1))).alias("suffix_seen"))
    suffixes = store.keep(counted, "suffixes")

    def with_suffix(urls: DataFrame) -> DataFrame:
        return urls.join(suffixes, "suffix", "left").fillna({"suffix_blocked": 0.5, "suffix_seen": 0.0})

    if len(sample.select("label").distinct().take(2)) < 2:
        judged = seen.withColumn("block_probability", F.lit(0.0))
    else:
        assemble = VectorAssembler(inputCols=_FEATURES, outputCol="features")
        trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1).fit(assemble.transform(with_suffix(sample)))
        judged = trees.transform(assemble.transform(with_suffix(seen))).withColumn("block_probability", vector_to_array("probability")[1])
    verdict = F.coalesce("told", F.when(F.col("block_probability") >= 0.5, "block").otherwise("allow"))
    return judged.select(F.col("id").alias(id_col), "host", "path", "rule", verdict.alias("verdict"), "block_probability")
