"""Viewer documents: styling by rank, and files that many tasks write in parts."""

from __future__ import annotations

import csv
import json

import pytest

from graphloom.operators import patterns as T


def _document(folder) -> str:
    return "\n".join(part.read_text() for part in sorted(folder.glob("part-*")))


@pytest.fixture
def small_partitions(spark):
    """Lets a few thousand rows stand for a large document."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    yield
    spark.conf.set(setting, before)


def test_patterns_may_come_in_any_order(spark):
    # Made-up statements; the rarest predicate is joined first.
    rows = [(f"e{i}", "http://x/in", f"i{i % 5}") for i in range(20)] + [(f"e{i}", "http://x/name", f'"{i}"') for i in range(8)] + [("e1", T.RDF_TYPE, "http://x/T")]
    statements = spark.createDataFrame(rows, "s string, p string, o string")
    patterns = [("?a", "x:in", "?i"), ("?b", "x:in", "?i"), ("?b", "x:name", "?n"), ("?a", "a", "x:T")]
    results = []
    for order in (patterns, patterns[::-1], patterns[2:] + patterns[:2]):
        found = T.solve_patterns(statements, order, {"x": "http://x/"}, [("?a", "?b")])
        results.append(sorted((r.a, r.b, r.i, r.n) for r in found.collect()))
    assert results == [[("e1", "e6", "i1", '"6"')]] * 3
    assert T.join_order([("?a", "in", "?i"), ("?b", "name", "?n"), ("?b", "in", "?i"), ("?a", "type", "T")], {"in": 20, "name": 8, "type": 1})[0][1] == "type"
    with pytest.raises(ValueError):
        T.solve_patterns(statements, [("?a", "x:in", "?i"), ("?b", "x:name", "?n")], {"x": "http://x/"})
    made = T.fill_template(found, [("?a", "a", "x:Pair"), ("?a", "x:has", "_:v"), ("_:v", "x:val", "?n")], {"x": "http://x/"}).collect()
    blank = next(r.o for r in made if r.p == "http://x/has")
    assert blank.startswith("_:b") and {tuple(r) for r in made} == {
        ("e1", T.RDF_TYPE, "http://x/Pair"), ("e1", "http://x/has", blank), (blank, "http://x/val", '"6"')
    }
