"""Fingerprints, manifest and conversation trie against plain computations on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from graphloom.llm import manifest, prefix_trie, text_fingerprints


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()


def test_extensions_equal_a_character_by_character_comparison():
    r = random.Random(3)
    texts = ["".join(r.choice("abé\U0001f600") for _ in range(n)) for n in (0, 1, 40, 300)] + ["ab" * 100, "ab" * 99 + "b"]
    hashes, joined = text_fingerprints.PrefixHashes(texts), "".join(texts)
    for _ in range(300):
        a, b = r.randrange(len(joined)), r.randrange(len(joined))
        ahead, behind = len(joined) - max(a, b), min(a, b)
        forward = next((i for i in range(ahead) if joined[a + i] != joined[b + i]), ahead)
        backward = next((i for i in range(behind) if joined[a - 1 - i] != joined[b - 1 - i]), behind)
        one = lambda v: np.array([v])
        assert hashes.extension(one(a), one(b), one(ahead)) == forward
        assert hashes.extension(one(a), one(b), one(behind), back=True) == backward


def test_likeness_follows_what_texts_share(spark):
    r = random.Random(8)
    words = lambda n: " ".join("".join(r.choice("abcdefghij") for _ in range(6)) for _ in range(n))
    start, middle, end, other = words(60), words(60), words(60), words(180)
    text = " ".join([start, middle, end])
    cases = {
        "same": (text, text, 1, 1), "moved": (text, " ".join([end, start, middle]), 0.95, 1), "half": (text, text[: len(text) // 2] + other[len(text) // 2 :], 0.5, 0.52),
        "one word": (text, text.replace(middle[:6], "x", 1), 0.98, 0.999), "stranger": (text, other, 0, 0.02), "empty": (None, "", 1, 1), "none": (text, None, 0, 0),
        "repeats": ("The " * 30_000, "The " * 20_000, 0.66, 0.67), "long": (text * 400, text * 400 + "!", 0.999, 0.99999999),
    }
    rows = [(i, a, b, "clash") for i, (a, b, _, _) in enumerate(cases.values())] * 2
    df = spark.createDataFrame(rows, "doc_id long, text string, other string, fingerprint string")
    got = text_fingerprints.compare_texts(df, others=["other"]).collect()
    assert len(got) == 2 * len(cases)
    for row in got:
        name, (a, b, least, most) = list(cases.items())[row.doc_id]
        assert least <= row.other_likeness <= most, (name, row.other_likeness)
        assert row.n_chars == len(a or "") and (row.fingerprint == row.other_fingerprint) == ((a or "") == (b or ""))
    assert text_fingerprints.compare_texts(df.limit(0), others=["other"]).count() == 0


def _root(hashes: list[str]) -> str:
    while len(hashes) > 1:
        hashes = [_digest("".join(hashes[i : i + 2])) for i in range(0, len(hashes), 2)]
    return hashes[0]


def test_manifest_of_groups_beyond_one_superblock(spark):
    big = 2 * manifest.BLOCK + 3
    rows = [(i, "big", f"t{i}", f"t{i}" if i % 5 else "changed") for i in range(big)]
    rows += [(1, None, "é", "é"), (None, "odd", None, None), (7, "odd", "", None), (7, "odd", "x", "x"), (7, "odd", "x", "x"), (2, "alone", "x", "x")]
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string, arrived string").withColumns({"id": F.lit(1), "hash": F.lit(2), "tree": F.lit(3)})
    got = manifest.build_manifest(df.repartition(7), ["doc_id", "text"], received={"text": "arrived"}).collect()
    leaf = lambda i, text: _digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, text)))
    groups = defaultdict(list)
    for i, lang, text, _ in rows:
        groups[lang].append((i is not None, i or 0, leaf(i, text)))
    subroots = {lang: _root([h for *_, h in sorted(leaves)]) for lang, leaves in groups.items()}
    root = _root([subroots[lang] for lang in (None, "alone", "big", "odd")])
    changed = {leaf(i, a): leaf(i, b) for i, _, a, b in rows if a != b}
    assert sorted(r.leaf for r in got) == sorted(leaf(i, text) for i, _, text, _ in rows)
    for row in got:
        assert row.root == root == manifest.fold(row.leaf, row.proof) and row.subroot in subroots.values()
        assert row.folded_root == manifest.fold(changed.get(row.leaf, row.leaf), row.proof)
        assert row.verified == (row.leaf not in changed)
    assert manifest.build_manifest(df.limit(0), ["text"]).count() == 0


def _plain_trie(said: dict[int, tuple]) -> list[tuple]:
    members = defaultdict(list)
    for c in sorted(said):
        for d in range(len(said[c]) + 1):
            members[said[c][:d]].append(c)
    rows, below = [], defaultdict(list)
    for node in sorted(members, key=len, reverse=True):
        m, kids = members[node], below[node]
        leaves = sum(k[0] for k in kids) or 1
        saved = sum(k[1] for k in kids) + (len(m) - 1) * (len(node[-1][1].split()) if node else 0)
        if node:
            below[node[:-1]].append((leaves, saved))
        ends = _digest(",".join(str(c) for c in m if said[c] == node))
        rows.append((m[0], len(node), members[node[:-1]][0] if node else None, len(m), len(kids), leaves, saved, ends))
    return sorted(rows, key=lambda r: r[:2])


@pytest.mark.parametrize("run_turns", [12, 200, 100_000])
def test_trie_does_not_depend_on_where_runs_are_cut(spark, run_turns):
    r = random.Random(run_turns)
    said = {c: tuple((r.choice("ua"), r.choice(["", "one", "two words", "é \n x"])) for _ in range(r.choice([1, 2, 3, 9]))) for c in range(300)}
    said |= {c: said[5] for c in range(300, 420)} | {500: (("u", "long"),) * 900, 501: (("u", "long"),) * 880, 502: ()}
    rows = [(c, i if i else None, role or None, text or None, "clash") for c, turns in said.items() for i, (role, text) in enumerate(turns)]
    rows.append((None, 1, "u", "belongs to no conversation", "clash"))
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in said] + [(None,)], "conv_id long")
    got = prefix_trie.conversation_trie(df, ids, run_turns=run_turns, run_paths=4)
    assert sorted((tuple(x) for x in got.collect()), key=lambda x: x[:2]) == _plain_trie(said)


def test_trie_keeps_repeated_turns_and_takes_empty_tables(spark):
    df = spark.createDataFrame([(1, 0, "u", "a"), (1, 0, "u", "a"), (2, 0, "u", "a")], "conv_id long, turn long, role string, text string")
    assert [tuple(x)[:4] for x in prefix_trie.conversation_trie(df).orderBy("depth").collect()] == [(1, 0, None, 2), (1, 1, 1, 2), (1, 2, 1, 1)]
    assert prefix_trie.conversation_trie(df.limit(0)).count() == 0
