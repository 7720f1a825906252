"""Chat conversations as training text, proven to read back unchanged.

A rendered conversation is a row of turns::

    ### role: text</turn>

A turn is first rendered as it is and parsed again.  If the parser does not give back the
same single turn, or the text holds a control string, its role and text are escaped: a
backslash, ``<``, ``#`` and ``:`` become backslash codes without any of these characters, so
no control string is left.  The parser splits at the end mark, cuts the role at the first
``: `` and undoes the codes; it needs to know nothing else.

Everything is column expressions; a conversation is one row of the result, so its turns are
brought together once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START = "### "
END = "</turn>\n"
_CONTROL = r"###|</turn>|\\"
#: Escape codes; the backslash comes first when escaping and last when reading.
_CODES = (("\\", "\\b"), ("<", "\\l"), ("#", "\\h"), (":", "\\c"))


def _escape(text: Column) -> Column:
    for plain, code in _CODES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def _unescape(text: Column) -> Column:
    for plain, code in reversed(_CODES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit(": "), text, F.lit(END))


def parse_turns(formatted: Column) -> Column:
    """The turns of a rendered conversation as ``array<struct<role, text>>``."""
    pieces = F.split(formatted, END)
    bodies = F.slice(pieces, F.lit(1), F.size(pieces) - 1)

    def turn(body: Column) -> Column:
        colon = F.instr(body, ": ")
        role = F.substring(body, F.lit(len(START) + 1), colon - len(START) - 1)
        return F.struct(_unescape(role).alias("role"), _unescape(F.substring(body, colon + 2, F.length(body))).alias("text"))

    return F.transform(bodies, turn)


def format_conversations(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
    trained_role: str = "assistant",
) -> DataFrame:
    """One row per conversation: ``conv_col``, ``formatted``, ``loss_spans`` (start from 0 and length in
    characters of each text of ``trained_role``) and ``round_trip`` (whether parsing gives the source back).

    Turns are ordered by ``turn_col``, then role and text, so repeated turn numbers have a fixed order and
    repeated rows stay.  A null role or text is an empty one.  Other columns are not read.
    """
    plain = turns.select(
        F.col(conv_col), F.col(turn_col).alias("_turn"),
        F.coalesce(role_col, F.lit("")).alias("_role"), F.coalesce(text_col, F.lit("")).alias("_text"),
    )
    source = F.array(F.struct(F.col("_role").alias("role"), F.col("_text").alias("text")))
    conflict = F.col("_role").rlike(_CONTROL) | F.col("_text").rlike(_CONTROL) | (parse_turns(_render(F.col("_role"), F.col("_text"))) != source)
    written = (
        plain.withColumn("_conflict", conflict)
        .withColumn("_as_role", F.when(F.col("_conflict"), _escape(F.col("_role"))).otherwise(F.col("_role")))
        .withColumn("_as_text", F.when(F.col("_conflict"), _escape(F.col("_text"))).otherwise(F.col("_text")))
        .withColumn("_piece", _render(F.col("_as_role"), F.col("_as_text")))
    )
    before = Window.partitionBy(conv_col).orderBy("_turn", "_role", "_text").rowsBetween(Window.unboundedPreceding, -1)
    placed = written.withColumn("_at", F.coalesce(F.sum(F.length("_piece")).over(before), F.lit(0)))
    start = F.col("_at") + F.length("_as_role") + len(START) + 2
    rows = F.sort_array(F.collect_list(F.struct("_at", "_turn", "_role", "_text", "_piece", start.alias("start"), F.length("_as_text").cast("long").alias("length"))))
    joined = placed.groupBy(conv_col).agg(rows.alias("_rows")).select(
        conv_col, "_rows", F.array_join(F.col("_rows._piece"), "").alias("formatted")
    )
    expected = F.transform("_rows", lambda r: F.struct(r["_role"].alias("role"), r["_text"].alias("text")))
    spans = F.transform(
        F.filter("_rows", lambda r: r["_role"] == trained_role), lambda r: F.struct(r["start"].alias("start"), r["length"].alias("length"))
    )
    return joined.select(conv_col, "formatted", spans.alias("loss_spans"), (parse_turns(F.col("formatted")) == expected).alias("round_trip"))


def read_back(formatted: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """What a rendered conversation says: ``(conv_col, turns, loss_text, formatted)``, with ``loss_text`` the
    unescaped text under the loss spans, in order."""
    masked = F.transform("loss_spans", lambda s: _unescape(F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return formatted.select(conv_col, parse_turns(F.col("formatted")).alias("turns"), F.array_join(masked, "").alias("loss_text"), "formatted")
