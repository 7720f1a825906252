"""Operators that compare documents, against brute force on small random corpora."""

from __future__ import annotations

import hashlib
import random
import re
import time
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from graphloom_testing import dataset
from pyspark.sql import functions as F

import corpus_pipeline
from graphloom.llm import decontamination, queries, simhash, suffix_dedup

SCHEMA = "doc_id long, text string"


def _words(seed: int, n: int, vocabulary: int = 400) -> str:
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(vocabulary)}" for _ in range(n))


def test_near_duplicates_are_the_connected_fingerprints(spark):
    base = _words(1, 300).split()
    texts = [_words(i, 60) for i in range(40)]
    for i in range(60):
        copy = list(base)
        copy[random.Random(i).randrange(300)] = f"new{i}"
        texts.append(" ".join(copy))
    texts += [texts[0].upper(), None, "", "one", "one", " \n"]
    df = spark.createDataFrame(list(enumerate(texts)), SCHEMA).withColumn("bits", F.lit("clash"))
    got = {r.doc_id: r for r in simhash.near_duplicates(df).collect()}
    bits = {i: int(r.fingerprint, 16) for i, r in got.items()}
    component = {i: i for i in bits}
    changed = True
    while changed:
        changed = False
        for i in bits:
            least = min(component[j] for j in bits if (bits[i] ^ bits[j]).bit_count() <= 3)
            changed |= least < component[i]
            component[i] = least
    assert {i: r.component_id for i, r in got.items()} == component
    assert bits[101] == 0 and component[100] == 0 and len(set(component.values())) < 60


def _brute_repeats(texts: dict[int, bytes], length: int) -> dict[int, tuple[int, int, bytes]]:
    times = Counter(t[i : i + length] for t in texts.values() for i in range(len(t) - length + 1))
    out = {}
    for d, t in texts.items():
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if times[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        if any(gone):
            runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
            out[d] = sum(gone), runs, bytes(b for b, g in zip(t, gone) if not g)
    return out


@pytest.mark.parametrize("seed", [5, 6])
def test_repeats_are_removed_byte_for_byte(spark, seed):
    r = random.Random(seed)
    letters = lambda n: "".join(r.choice("abcd\u00e9 ") for _ in range(n))
    passages = [letters(n) for n in (90, 130, 200, 400, 101, 96)]
    texts = {}
    for i in range(120):
        texts[i] = letters(r.randrange(400)) + "".join(r.choice(passages)[r.randrange(9) :] + letters(r.randrange(150)) for _ in range(r.randrange(4)))
    texts |= {200: texts[3], 201: "ab" * 300, 202: "x" * 97, 203: "x" * 96, 204: "", 205: texts[7][:90] + "!" + texts[7][90:], None: "n" + passages[3]}
    df = spark.createDataFrame([*texts.items(), (999, None)], SCHEMA).repartition(5)
    got = {x.doc_id: (x.n_removed, x.n_spans, bytes(x.kept)) for x in suffix_dedup.find_repeats(df, length=96).collect()}
    assert got == _brute_repeats({i: t.encode() for i, t in texts.items()}, 96)


def test_repeats_of_over_fifty_words_are_removed(spark):
    passage, short = _words(900, 51, 90), _words(901, 50, 90)
    assert len(passage) < suffix_dedup.LENGTH
    docs = [(i, f"{_words(i, 70, 9000)} {passage}{'.' * (i % 2)}\n{_words(50 + i, 70, 9000)} {short} end{i}", 0) for i in range(6)]
    docs += [(20, f"start {passage}, stop", 0), (21, _words(902, 200, 9000), 0), (None, None, 0)]
    df = spark.createDataFrame(docs, "doc_id long, text string, n_chars int")
    got = {r.doc_id: r for r in corpus_pipeline.drop_repeated_passages(spark, df, "").collect()}
    assert got.keys() == {d[0] for d in docs} and got[21].text == docs[-2][1] and got[None].text is None
    assert got[20].text == "start  stop" and got[20].n_chars == 11
    assert all(passage not in got[i].text and short in got[i].text for i in range(6))


def test_merged_runs_are_sorted_with_true_common_prefixes():
    r = random.Random(3)
    size = suffix_dedup._KEY
    runs = [sorted(bytes(r.choice(b"ab") for _ in range(9)).ljust(size, b"-") for _ in range(r.randrange(30))) for _ in range(5)]

    def coded(keys):
        before = b""
        for k in keys:
            n = next((i for i, (x, y) in enumerate(zip(k, before)) if x != y), size if before else 0)
            before = k
            yield n, k

    ordered, places = [], [iter(x) for x in runs]
    for run, shared in suffix_dedup.merge_runs([coded(x) for x in runs]):
        key = next(places[run])
        assert not ordered or shared == next((i for i, (x, y) in enumerate(zip(key, ordered[-1])) if x != y), size)
        ordered.append(key)
    assert ordered == sorted(k for x in runs for k in x)


def test_contamination_by_brute_force(spark):
    items = [(1, _words(50, 14)), (2, _words(51, 30)), (3, "The THEON"), (4, "scum"), (5, None), (6, "...")]
    docs = {i: _words(i, 40) for i in range(20)}
    docs |= {30: docs[1] + " " + items[0][1].upper() + "! " + docs[2], 31: _words(51, 30), 32: "it is the, theon scum", 33: None, 34: ""}
    split = lambda t: re.findall(r"[^\x00-\x2f:-`{-\x7f]+", (t or "").lower())
    windows = defaultdict(set)
    for item, text in items:
        w = split(text)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            windows[tuple(w[i : i + n])].add(str(item))
    df = spark.createDataFrame(list(docs.items()), SCHEMA).withColumn("items", F.lit(0))
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.find_contamination(df, bench).collect()}
    for d, text in docs.items():
        w, hit, named = split(text), set(), set()
        for g, ids in windows.items():
            for i in range(len(w) - len(g) + 1):
                if tuple(w[i : i + len(g)]) == g:
                    hit.update(range(i, i + len(g)))
                    named |= ids
        assert (got[d].n_words, got[d].n_hit, got[d]["items"]) == (len(w), len(hit), sorted(named))
    left = decontamination.remove_contamination(df, bench)
    assert left.columns == df.columns and left.count() == len(docs) - 2
    assert decontamination.find_contamination(left, bench).where("n_hit > 0").count() == 0


def test_near_duplicates_are_told_apart_by_row(spark):
    texts = [_words(i, 80, 9000) for i in range(5)]
    rows = [(None, texts[0]), (None, texts[0]), (None, texts[1]), (3, texts[1]), (4, texts[2]), (4, texts[3]), (9, texts[4]), (8, texts[4]), (8, texts[4])]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = corpus_pipeline.drop_near_duplicates(spark, df, "")
    assert got.columns == df.columns
    assert Counter(map(tuple, got.collect())) == Counter([(None, texts[0]), (3, texts[1]), (4, texts[2]), (4, texts[3]), (8, texts[4])])


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    prose = lambda i: ". ".join(_words(100 * i + k, 12, 5000) for k in range(20)) + "."
    docs = [(i, prose(i), "en", f"s{i % 3}", 0) for i in range(30)]
    docs += [(100, docs[4][1], "en", "s1", 0), (101, "of " * 90, "en", "s1", 0), (102, None, None, None, None), (None, prose(77), None, None, None)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, _words(5, 20))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    table = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        table = stage(spark, table, str(tmp_path))
        assert table.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert {r.doc_id for r in table.collect()} == {*range(30), None}
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} <= {*range(30), None}


def test_pipeline_keeps_training_order_and_cleans_up(spark, tmp_path):
    docs = [(i, " ".join(_words(i, 12) + "." for i in range(20 * i, 20 * i + 20)), "en", f"s{i % 3}", 0) for i in range(300)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("none", "x y z")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    root = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(root.iterdir())
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        mix = corpus_pipeline.run(spark, str(tmp_path))
    finally:
        spark.conf.set(setting, "true")
    positions = [r.position for r in mix.collect()]
    assert len(positions) > 300 and positions == sorted(positions)
    assert [p.name.split("-")[:2] for p in set(root.iterdir()) - before] == [["corpus", "pipeline"]]


def test_reported_passages_equal_brute_force(spark):
    """The report at its 400 bytes, over all documents of the smallest dataset."""
    folder = dataset("sf0.001")
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    brute = _brute_repeats(texts, 400)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in queries.repeated_passages(spark, folder).collect()}
    want = {d: (0, 0, t) for d, t in texts.items()} | brute
    assert len(brute) > 10 and got == {d: (len(texts[d]), n, runs, hashlib.sha256(kept).hexdigest()) for d, (n, runs, kept) in want.items()}


def test_a_text_full_of_benchmark_passages_is_cut_in_time(spark):
    item = " ".join(f"question{i}" for i in range(10))
    text = " ".join(f"{item} between{i} and" for i in range(20_000))
    docs = spark.createDataFrame([(1, text), (2, f"so {item}, {item} it ends")], "doc_id long, text string")
    bench = spark.createDataFrame([("a", item)], "item_id string, text string")
    begun = time.monotonic()
    cut = {r.doc_id: r.text for r in decontamination.remove_contamination(docs, bench, max_hit_percent=100).collect()}
    assert cut == {1: " ".join(f"between{i} and" for i in range(20_000)), 2: "so it ends"}
    assert time.monotonic() - begun < 60
