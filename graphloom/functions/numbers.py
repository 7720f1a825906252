"""Strict number parsing as column expressions.

Spark's casts accept more than plain decimal text (``1.5d``, ``Infinity``,
surrounding blanks), so parsing first checks the text against a pattern and only
then casts; invalid text gives null instead of an error under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional minus sign and ASCII digits only; \z anchors at the very end of the text.
INTEGER_PATTERN = r"^-?[0-9]+\z"
# Optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_long(text: Column) -> Column:
    """Signed 64-bit integer from ASCII decimal text, else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_double(text: Column, trim: bool = True) -> Column:
    """Double from decimal text (optionally trimmed of blanks), else null."""
    t = F.trim(text) if trim else text
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_int(text: Column, trim: bool = True) -> Column:
    """32-bit integer from decimal text (optionally trimmed), else null."""
    t = F.trim(text) if trim else text
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("int"))
