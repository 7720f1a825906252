"""Column expressions shared by the jobs."""
from graphloom.functions.numbers import parse_double, parse_int, parse_long
from graphloom.functions.terms import RDF_TYPE, RDFS_LABEL, clean_value, is_literal, ntriples_term

__all__ = [
    "RDF_TYPE",
    "RDFS_LABEL",
    "clean_value",
    "is_literal",
    "ntriples_term",
    "parse_double",
    "parse_int",
    "parse_long",
]
