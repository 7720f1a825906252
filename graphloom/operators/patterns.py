"""Triple-pattern matching over statement tables ``(s, p, o)``.

A pattern is a tuple ``(s, p, o)`` whose items are constants (terms in stored
form) or variables written ``?name``.  Each pattern becomes one filter and
projection over the statements; patterns are joined on their shared variables
(inner equi-joins), which is how a conjunctive query with a star or chain shape
evaluates.  Solutions are sets (distinct rows).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.functions.terms import RDF_TYPE

Pattern = tuple[str, str, str]


@dataclass(frozen=True)
class Vocabulary:
    """Namespaces of the drug dumps and of the reified graph vocabulary."""

    pharma: str = "http://vocab.example.org/pharma#"
    graphdl: str = "http://vocab.example.org/graphdl#"

    def ph(self, local: str) -> str:
        return self.pharma + local

    def gdl(self, local: str) -> str:
        return self.graphdl + local


def _is_var(term: str) -> bool:
    return term.startswith("?")


def match_pattern(statements: DataFrame, pattern: Pattern) -> DataFrame:
    """Solutions of one pattern: one column per distinct variable."""
    cond: Column = F.lit(True)
    cols: dict[str, str] = {}
    for pos, term in zip(("s", "p", "o"), pattern):
        if _is_var(term):
            name = term[1:]
            if name in cols:
                cond = cond & (F.col(pos) == F.col(cols[name]))
            else:
                cols[name] = pos
        else:
            cond = cond & (F.col(pos) == F.lit(term))
    return statements.filter(cond).select(*[F.col(pos).alias(name) for name, pos in cols.items()]).distinct()


def match_patterns(statements: DataFrame, patterns: Sequence[Pattern]) -> DataFrame:
    """Solutions of a conjunction of patterns, joined on shared variables in order;
    each pattern after the first must share a variable with those before it."""
    result: DataFrame | None = None
    for pat in patterns:
        part = match_pattern(statements, pat)
        if result is None:
            result = part
            continue
        shared = [c for c in part.columns if c in result.columns]
        if not shared:
            raise ValueError(f"pattern {pat} shares no variable with the patterns before it")
        result = result.join(part, shared) if len(part.columns) > len(shared) else result.join(part, shared, "left_semi")
    assert result is not None
    # Every variable is kept, so joined solutions are as distinct as those of each pattern.
    return result


def expand_term(term: str, prefixes: Mapping[str, str], place: int = 0) -> str:
    """A term as stored: ``a`` in the predicate's place (1) is ``rdf:type``, and ``prefix:name`` is written out.  Variables,
    blank nodes, literals and whole IRIs stay."""
    if place == 1 and term == "a":
        return RDF_TYPE
    prefix, colon, name = term.partition(":")
    return prefixes[prefix] + name if colon and prefix in prefixes and not name.startswith("//") else term


def _expand(patterns: Sequence[Pattern], prefixes: Mapping[str, str]) -> list[Pattern]:
    return [tuple(expand_term(term, prefixes, place) for place, term in enumerate(pattern)) for pattern in patterns]


def join_order(patterns: Sequence[Pattern], rows: Mapping[str, int]) -> list[Pattern]:
    """The patterns, rarest first by the number of ``rows`` of their predicate, each sharing a variable with those before it."""
    left, known, order = list(patterns), set(), []
    while left:
        linked = [p for p in left if not order or known & {t for t in p if _is_var(t)}]
        if not linked:
            raise ValueError(f"no variable joins {left} to the other patterns")
        # A constant subject or object narrows a pattern further.
        best = min(linked, key=lambda p: (sum(map(_is_var, p)) == 3, rows.get(p[1], sum(rows.values())), sum(map(_is_var, p)), p))
        left.remove(best)
        order.append(best)
        known |= {t for t in best if _is_var(t)}
    return order


def solve_patterns(
    statements: DataFrame, patterns: Sequence[Pattern], prefixes: Mapping[str, str] | None = None, different: Sequence[tuple[str, str]] = ()
) -> DataFrame:
    """Distinct solutions of ``patterns``, written in any order with ``prefixes`` and ``a``; pairs of variables in
    ``different`` must not be equal."""
    whole = _expand(patterns, prefixes or {})
    named = sorted({p for _, p, _ in whole if not _is_var(p)})
    counts = {r["p"]: r["n"] for r in statements.where(F.col("p").isin(named)).groupBy("p").agg(F.count(F.lit(1)).alias("n")).collect()}
    found = match_patterns(statements, join_order(whole, {p: counts.get(p, 0) for p in named}))
    for a, b in different:
        found = found.where(F.col(a.lstrip("?")) != F.col(b.lstrip("?")))
    return found


def fill_template(solutions: DataFrame, template: Sequence[Pattern], prefixes: Mapping[str, str] | None = None) -> DataFrame:
    """Distinct statements ``(s, p, o)`` of a template filled for every solution.

    ``?name`` takes the solution's value, and ``_:name`` is a fresh blank node for each solution: its label is the MD5 of the name
    and the solution as JSON, so the same solution always yields the same node."""
    solution = F.to_json(F.struct(*solutions.columns))

    def value(term: str) -> Column:
        if _is_var(term):
            return F.col(term[1:])
        if term.startswith("_:"):
            return F.concat(F.lit("_:b"), F.md5(F.concat(F.lit(term[2:] + ":"), solution)))
        return F.lit(term)

    rows = [F.struct(*(value(t).alias(c) for t, c in zip(line, "spo"))) for line in _expand(template, prefixes or {})]
    return solutions.select(F.inline(F.array(*rows))).distinct()


def drug_star(statements: DataFrame, vocab: Vocabulary = Vocabulary()) -> DataFrame:
    """``(d, d_name, i)``: typed drugs with a title taking part in an interaction."""
    return match_patterns(
        statements,
        [
            ("?d", vocab.ph("interactor-in"), "?i"),
            ("?d", vocab.ph("title"), "?d_name"),
            ("?d", RDF_TYPE, vocab.ph("Drug")),
        ],
    ).select("d", "d_name", "i")


def interaction_pairs(statements: DataFrame, vocab: Vocabulary = Vocabulary()) -> DataFrame:
    """Distinct bindings ``(d1, d1_name, d2, d2_name, i)`` of different titled drugs
    sharing an interaction; both orientations appear.  The star is built once and
    self-joined on the interaction, whose participant groups are small."""
    star = drug_star(statements, vocab)
    # The star is a set, and so are its pairs.
    a = star.select(F.col("d").alias("d1"), F.col("d_name").alias("d1_name"), "i")
    b = star.select(F.col("d").alias("d2"), F.col("d_name").alias("d2_name"), "i")
    return (
        a.join(b, "i")
        .filter(F.col("d1") != F.col("d2"))
        .select("d1", "d1_name", "d2", "d2_name", "i")
    )


def limit_bindings(bindings: DataFrame, n: int, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` bindings by ``order_by`` (default: all columns, ascending,
    byte order) with their 1-based position ``pos``; ``n <= 0`` keeps all."""
    from graphloom.operators.ids import number_rows

    cols = list(order_by) if order_by else list(bindings.columns)
    if n > 0:
        top = bindings.orderBy(*cols).limit(n)
        return number_rows(top, cols, start=1, name="pos").select(
            F.col("pos").cast("int").alias("pos"), *bindings.columns
        )
    return number_rows(bindings, cols, start=1, name="pos").select(
        F.col("pos").cast("int").alias("pos"), *bindings.columns
    )


def reify_bindings(
    bindings: DataFrame, src: str = "d1", dst: str = "d2", edge: str = "i", vocab: Vocabulary = Vocabulary()
) -> DataFrame:
    """Reified-graph statements per binding: the edge typed Edge with source and
    target, both ends typed Node.  Names are dropped; statements are distinct."""
    t = F.lit(RDF_TYPE)
    rows = F.array(
        F.struct(F.col(edge).alias("s"), t.alias("p"), F.lit(vocab.gdl("Edge")).alias("o")),
        F.struct(F.col(edge).alias("s"), F.lit(vocab.gdl("source")).alias("p"), F.col(src).alias("o")),
        F.struct(F.col(edge).alias("s"), F.lit(vocab.gdl("target")).alias("p"), F.col(dst).alias("o")),
        F.struct(F.col(src).alias("s"), t.alias("p"), F.lit(vocab.gdl("Node")).alias("o")),
        F.struct(F.col(dst).alias("s"), t.alias("p"), F.lit(vocab.gdl("Node")).alias("o")),
    )
    return bindings.select(F.inline(rows)).distinct()


#: Statements of the interaction graph for one binding: an edge between two nodes that own their names as attributes.
INTERACTION_TEMPLATE: list[Pattern] = [
    ("?i", "a", "gdl:Edge"),
    ("?i", "gdl:source", "?d1"),
    ("?i", "gdl:target", "?d2"),
    ("?d1", "a", "gdl:Node"),
    ("?d1", "gdl:hasAttributeValue", "_:a1"),
    ("_:a1", "gdl:forAttribute", "gdl:id"),
    ("_:a1", "gdl:val", "?d1_name"),
    ("?d2", "a", "gdl:Node"),
    ("?d2", "gdl:hasAttributeValue", "_:a2"),
    ("_:a2", "gdl:forAttribute", "gdl:id"),
    ("_:a2", "gdl:val", "?d2_name"),
]


def construct_bindings(bindings: DataFrame, vocab: Vocabulary = Vocabulary()) -> DataFrame:
    """Fills the interaction template for each binding ``(d1, d1_name, d2, d2_name, i)``."""
    return fill_template(bindings.select("d1", "d1_name", "d2", "d2_name", "i"), INTERACTION_TEMPLATE, {"gdl": vocab.graphdl})


def interaction_edges(bindings: DataFrame) -> DataFrame:
    """One edge per interaction: the greatest ``(d1, d2)`` of its bindings,
    comparing d1 first (byte order)."""
    best = F.max(F.struct("d1", "d2"))
    return bindings.groupBy("i").agg(best.alias("_e")).select(
        "i", F.col("_e.d1").alias("src"), F.col("_e.d2").alias("dst")
    )
