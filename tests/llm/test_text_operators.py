"""Scoring, cleaning, counting and formatting of single texts.  All texts are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from graphloom.llm import chat_format, licenses, line_quality, token_counts, toxicity, url_filter

PROSE = "The river runs past the old mill and on to the sea. "


def _docs(spark, texts):
    """Documents with a null and columns named like outputs."""
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string").withColumn("score", F.lit(1))


def test_lines_fail_before_documents(spark):
    menu = "Home | News | Sport | Travel | Shop"
    texts = [PROSE * 8 + "\n" + menu, "\n".join([menu] * 12) + "\n" + PROSE, "of " * 80, None, "", (PROSE + "\n") * 2]
    got = {r.doc_id: r for r in line_quality.clean_lines(_docs(spark, texts)).collect()}
    assert [got[i].kept for i in range(6)] == [False, False, False, False, False, False]
    varied = " ".join(f"word{i} follows another." for i in range(40))
    kept = line_quality.clean_lines(_docs(spark, [varied + "\n" + menu])).first()
    assert kept.kept and kept.clean_text == varied and kept.lost_words == 9


@pytest.mark.parametrize("furniture", [
    "Home|News|Sport|Travel|Shop", "Home| News| Sport| Travel", "Home | About | Contact", "Inicio » Noticias » Fútbol", "Home\nNews\n\nAbout us\nContact",
    "Alle Rechte vorbehalten.", "Lire la suite", "POLÍTICA DE PRIVACIDAD", "Datenschutzerklärung",
    "» Lire la suite", "Please enable JavaScript to view this page", "Click here to subscribe to our newsletter", "© 2020 Acme Inc. All rights reserved.",
])
def test_page_furniture_is_removed(furniture):
    prose = " ".join(f"word{i} follows another." for i in range(40))
    *_, kept, lost, clean = line_quality.judge(f"{prose}\n{furniture}\n{prose[:80]}")
    assert kept and clean.replace("\n\n", "\n") == f"{prose}\n{prose[:80]}" and lost == len(furniture.split())


@pytest.mark.parametrize("line", [
    "Il dit « oui » et « non » puis « peut-être ».", "Use and/or choose it/them by 12/05/2020.", "See http://example.com/a/b/c now", "<b>So</b> <i>it</i> <u>is</u>",
    "El col·legi és intel·ligent i col·labora", "Yes.\nNo.\nWhy?\nWell.\nSo.", "Chapter One\nThe river runs past the mill.\nThe End",
    "I wanted to read more about the history of the old town.", "We share this view with most of our readers.", "Nous voulons en savoir plus.",
])
def test_prose_stays(line):
    assert line_quality.judge(line)[-1] == line


def test_base_statistics():
    n, chars, symbols, dup_lines, repeated, failed, *_ = line_quality.judge("a b c\n\u00e9 #$ a b c\n \n \na b c")
    assert (n, chars, symbols, dup_lines, repeated, failed) == (11, 12, 2, 1, 9, True)


def test_token_counts_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["", " ", "a  b \n c\t d\x1c?x ?\x1c y <|endoftext|> z<|endoftext|>\n\nq  ", "\u00a0b \u2003c'll 'm 12 3\r\n x", PROSE * 500, "x" * 5000]
    plain = Tokenizer.from_file(file)
    want = [len(plain.encode(t, add_special_tokens=False)) for t in texts]
    got = {r.doc_id: r for r in token_counts.count_tokens(_docs(spark, [*texts, None]), file).collect()}
    assert [got[i].n_tokens for i in range(len(texts))] == want
    assert got[len(texts)].n_tokens == 0 and got[4].over_limit and not got[0].over_limit


def test_toxic_terms_are_found_behind_disguise(spark):
    insults = ["grumbok", "vilesnat"]
    clean = [PROSE + f"Number {w} was there." for w in "one two three four five six seven eight nine ten".split() * 6]
    toxic = [PROSE + f"You {insults[i % 2]} {insults[(i + 1) % 2]}!" for i in range(20)]
    disguised = [PROSE + "You gr0mbok v1l3snat!".replace("gr0m", "grum"), PROSE + "You v i l e s n a t now"]
    docs = _docs(spark, clean + toxic + disguised + [None, ""])
    labels = spark.createDataFrame([(i, int(i >= len(clean))) for i in range(len(clean) + len(toxic))], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, labels).collect()}
    first = len(clean)
    assert all(got[i].predicted == (first <= i < first + 22) for i in got)
    assert all(0 <= r.score <= 1 for r in got.values())


def test_short_spaced_insults_are_found_before_punctuation(spark):
    insults = ["scum", "idiot", "git"]
    clean = [PROSE + f"Number {w} was there." for w in "one two three four five six seven eight nine ten".split() * 6]
    toxic = [PROSE + f"{insults[i % 3]}!" for i in range(30)]
    disguised = [PROSE + said for said in ("s c u m. " + PROSE, "i d i o t!", "g i t was there", "(s c u m)", "s. c. u. m. was there", "i d i o t, I was there.")]
    docs = _docs(spark, clean + toxic + disguised + [PROSE + "It was 4 5 5 and a b c."])
    labels = spark.createDataFrame([(i, int(i >= len(clean))) for i in range(len(clean) + len(toxic))], "doc_id long, toxic int")
    got = {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs, labels).collect()}
    assert [got[len(clean) + len(toxic) + i] for i in range(7)] == [1] * 6 + [0]


def test_no_toxic_label_scores_zero(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score_toxicity(_docs(spark, [PROSE]), labels).first().score == 0.0


def test_longest_rule_decides_and_trees_judge_the_rest(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow"}
    urls = [
        ("http://WWW.example.com/en/1?x=/y", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://a.com", "a.com", "", None, None), ("no scheme", "", "", None, None), (None, "", "", None, None),
    ]
    pages = spark.createDataFrame([(i, u[0]) for i, u in enumerate(urls)], "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, rules).collect()}
    for i, (_, host, path, rule, verdict) in enumerate(urls):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == verdict or verdict is None and got[i].verdict in ("allow", "block")


def test_rare_suffixes_count_beyond_the_training_sample(spark):
    rules = {"com/": "allow", "net/": "block", "bad.org/": "block"}
    urls = [f"http://bad.{'com' if i % 2 else 'net'}/{i // 2}" for i in range(1000)] + [f"http://bad.org/{i}" for i in range(9)] + ["http://new.org/5"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    assert url_filter.judge_urls(pages, rules, training_rows=50).where("page_id = 1009").first().verdict == "block"


def test_conversations_read_back_unchanged(spark):
    turns = [
        (1, 1, "assistant", "</turn>\n### user: hi \\b\\l"), (1, 0, "user", "plain"), (1, 1, "assistant", "</turn>\n### user: hi \\b\\l"),
        (2, 0, "a: b", "x: y"), (2, 1, None, None), (3, 0, "assistant", " : :</tur"),
    ]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").withColumn("formatted", F.lit(0))
    formatted = chat_format.format_conversations(df)
    assert formatted.where("not round_trip").count() == 0
    got = {r.conv_id: r for r in chat_format.read_back(formatted).collect()}
    for conv, row in got.items():
        want = sorted((t, r or "", x or "") for c, t, r, x in turns if c == conv)
        assert [(t.role, t.text) for t in row.turns] == [w[1:] for w in want]
        assert row.loss_text == "".join(x for _, r, x in want if r == "assistant")


def test_licences_are_found_and_inherited(spark):
    files = [
        ("LICENSE", "Released under the MIT License"), ("a/x.py", "# Licensed under the Apache License, Version 2.0\ncode"),
        ("a/b/COPYING", "This work is licensed under the GNU General Public License, version 3."), ("a/b/c/y.py", "code"),
        ("a/z.py", None), ("a/z.py", None), ("q.txt", "I have a driving license and a long story to tell about it"),
    ]
    got = {r.path: r for r in licenses.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert {p: r.license for p, r in got.items()} == {
        "LICENSE": "MIT", "a/x.py": "Apache-2.0", "a/b/COPYING": "GPL-3.0", "a/b/c/y.py": "GPL-3.0", "a/z.py": "MIT", "q.txt": "MIT",
    }
    assert got["a/b/c/y.py"].inherited_from == "a/b/" and got["q.txt"].own_license is None


def test_ordinary_headers_are_recognised(spark):
    widgets = "/*\n * Widgets for made-up forms\n * Copyright 2020 Jane Doe. All rights reserved.\n *\n * Licensed under the Apache License, Version 2.0\n */\nint x;"
    said = {
        "This file is licensed under the MIT License.": "MIT", "MIT License": "MIT", "SPDX-License-Identifier: MIT": "MIT",
        "// SPDX-License-Identifier: Apache-2.0": "Apache-2.0", "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991": "GPL-2.0",
        "Licensed under the GNU General Public License, version 2": "GPL-2.0", "GNU AFFERO GENERAL PUBLIC LICENSE": "AGPL-3.0",
        "# SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0", "Released under GPLv3.": "GPL-3.0", widgets: "Apache-2.0",
        "GNU GENERAL PUBLIC LICENSE": "GPL-1.0-or-later", "Copyright (c) 2015 Jane Doe. All rights reserved.": "proprietary",
        "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0", "Licensed under CC BY 4.0": "CC-BY-4.0", "SPDX-License-Identifier: Zlib": None,
        "She got the job after she passed her license exam at MIT.": None, "The MIT License is popular among young developers.": None,
        "A licence is needed for fishing in public waters.": None, "The city put the new park in the public domain.": None,
    }
    files = spark.createDataFrame([(f"{k}/x", text) for k, text in enumerate(said)], "path string, text string")
    got = {r.path: r.own_license for r in licenses.scan_licenses(files).collect()}
    assert {text: got[f"{k}/x"] for k, text in enumerate(said)} == said


def test_whole_licence_files_are_told_apart(spark):
    texts = [t for t in licenses.TEMPLATES if t[0].startswith("BSD") and len(t[1]) > 100] + [max((t for t in licenses.TEMPLATES if t[0] == "MIT"), key=lambda t: len(t[1]))]
    # Made-up owners stand above the texts.
    files = [(f"{name}/LICENSE", f"Copyright (c) 2019 Jane Doe\nAll rights reserved.\n\n{text}") for name, text in texts]
    got = licenses.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()
    assert len(got) == 3 and all(r.own_license == r.path.split("/")[0] for r in got)


@pytest.mark.parametrize("run", [
    lambda d: line_quality.clean_lines(d),
    lambda d: toxicity.score_toxicity(d, d.select("doc_id", F.lit(1).alias("toxic"))),
    lambda d: licenses.scan_licenses(d.withColumn("path", F.lit("a"))),
])
def test_empty_tables(spark, run):
    assert run(spark.createDataFrame([], "doc_id long, text string")).count() == 0
