"""RDF term expressions.

A term is one string: a bare IRI, a blank node ``_:label``, or a literal written
as ``"lexical"`` followed by an optional ``@tag`` or ``^^<datatype>`` suffix
(escapes kept as found).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Well-known vocabulary IRIs.
RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
RDFS_LABEL = "http://www.w3.org/2000/01/rdf-schema#label"

# Text between the first and the last double quote; (?s) lets values span lines.
_LEXICAL = r'(?s)^"(.*)"[^"]*$'
# The quoted part of a literal and whatever follows its closing quote.
_SPLIT = r'(?s)^(".*")([^"]*)$'


def is_literal(term: Column) -> Column:
    return term.startswith('"')


def is_blank(term: Column) -> Column:
    return term.startswith("_:")


def is_iri(term: Column) -> Column:
    return ~is_literal(term) & ~is_blank(term)


def clean_value(term: Column) -> Column:
    """Plain value of a term: a literal loses its quotes and @tag or ^^<type>
    suffix (escapes and blanks inside the quotes stay); other terms are kept."""
    return F.when(is_literal(term), F.regexp_extract(term, _LEXICAL, 1)).otherwise(term)


def ntriples_term(term: Column) -> Column:
    """A term as written in an N-Triples line.

    IRIs get angle brackets; blank nodes are kept; literals are kept except that a
    bare datatype IRI after ``^^`` is bracketed and raw newline, carriage return
    and tab characters become the escapes ``\\n``, ``\\r`` and ``\\t``.
    """
    quoted = F.regexp_extract(term, _SPLIT, 1)
    suffix = F.regexp_extract(term, _SPLIT, 2)
    escaped = F.replace(
        F.replace(F.replace(quoted, F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r")),
        F.lit("\t"),
        F.lit("\\t"),
    )
    fixed_suffix = F.when(
        suffix.startswith("^^") & ~suffix.startswith("^^<"),
        F.concat(F.lit("^^<"), F.substring(suffix, 3, 1 << 30), F.lit(">")),
    ).otherwise(suffix)
    return (
        F.when(is_literal(term), F.concat(escaped, fixed_suffix))
        .when(is_blank(term), term)
        .otherwise(F.concat(F.lit("<"), term, F.lit(">")))
    )
