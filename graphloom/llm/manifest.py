"""A Merkle manifest of a dataset: one root hash for all rows, and a proof for each of them.

Every row is a leaf.  The leaves of a group, in order, are hashed in pairs, and their parents in
pairs again, until one node remains: the group's root.  The roots of all groups form one more tree,
whose top is the root of the dataset.  A node without a partner is hashed alone.

Trees are cut into superblocks of ``BLOCK`` consecutive nodes.  Going up, each superblock is reduced to its
top node, and the tops are the leaves of the next, far smaller level.  Going down, the nodes of a superblock
meet the part of the proof that lies above it, so one task at a time finishes its reduction, joins the
proofs and folds each received leaf up to the root.  A superblock has a fixed size, whatever the size of its group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.operators.ids import number_rows
from graphloom.session import StateStore

_LEVELS = 12
#: Leaves of a superblock.
BLOCK = 1 << _LEVELS
#: Stands for the node itself in a proof step; hashes are hexadecimal.
SELF = "*"


def leaf_hash(columns: Sequence[Column]) -> Column:
    """SHA-256 of a row: each value as its UTF-8 byte count, ``:`` and its text, or ``-`` if null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(node: str, proof: Sequence[str]) -> str:
    """The root that a node and its proof lead to."""
    for step in proof:
        node = sha256(step.replace(SELF, node).encode()).hexdigest()
    return node


def _reduce(nodes: list[str], alone: bool) -> tuple[str, list[list[str]]]:
    """The top of one superblock and the proof steps of each level, by node.  A superblock that is ``alone``
    ends with its last node; others go up the same number of levels as their neighbours."""
    steps: list[list[str]] = []
    while len(nodes) > 1 if alone else len(steps) < _LEVELS:
        level = []
        for i in range(0, len(nodes) - 1, 2):
            level += [SELF + nodes[i + 1], nodes[i] + SELF]
        if len(nodes) % 2:
            level.append(SELF)
        steps.append(level)
        nodes = [sha256("".join(nodes[i : i + 2]).encode()).hexdigest() for i in range(0, len(nodes), 2)]
    return nodes[0], steps


def _top(key: tuple, nodes: pd.DataFrame) -> pd.DataFrame:
    nodes = nodes.sort_values("place")
    size = int(nodes["size"].iloc[0])
    top, _ = _reduce(nodes["hash"].tolist(), size <= BLOCK)
    return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "size": [-(-size // BLOCK)], "hash": [top]})


def _prove(nodes: pd.DataFrame, above: pd.DataFrame) -> tuple[pd.DataFrame, list[list[str]]]:
    """The nodes of a superblock in order, with their whole proofs."""
    nodes = nodes.sort_values("place")
    _, steps = _reduce(nodes["hash"].tolist(), int(nodes["size"].iloc[0]) <= BLOCK)
    outer = list(above["proof"].iloc[0])
    return nodes, [[level[i >> up] for up, level in enumerate(steps)] + outer for i in range(len(nodes))]


def _prove_nodes(nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    nodes, proofs = _prove(nodes, above)
    return pd.DataFrame({"tree": nodes["tree"], "place": nodes["place"], "proof": proofs})


def _prove_leaves(nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    nodes, proofs = _prove(nodes, above)
    received = nodes["received"].where(nodes["received"].notna(), nodes["hash"])
    return pd.DataFrame(
        {
            "id": nodes["id"], "leaf": nodes["hash"], "subroot": above["subroot"].iloc[0], "root": above["root"].iloc[0],
            "proof": proofs, "folded_root": list(map(fold, received, proofs)),
        }
    )


def _block() -> Column:
    return F.shiftright("place", _LEVELS).alias("block")


def _grow(store: StateStore, leaves: DataFrame, name: str) -> tuple[list[DataFrame], DataFrame]:
    """All levels of some trees below their roots, and the roots: ``(tree, place, size, hash)``."""
    levels, nodes = [], leaves
    while not levels or (nodes.agg(F.max("size")).first()[0] or 0) > 1:
        levels.append(nodes)
        tops = nodes.select("tree", "place", "size", "hash").groupBy("tree", _block())
        nodes = store.keep(tops.applyInPandas(_top, "tree long, place long, size long, hash string"), f"{name}-{len(levels)}")
    return levels, nodes


def _meet(nodes: DataFrame, above: DataFrame, prove, schema: str) -> DataFrame:
    return nodes.groupBy("tree", _block()).cogroup(above.groupBy("tree", "place")).applyInPandas(prove, schema)


def _descend(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Proofs of the nodes of the lowest level, from those of the roots."""
    for nodes in reversed(levels):
        above = _meet(nodes.select("tree", "place", "size", "hash"), above, _prove_nodes, "tree long, place long, proof array<string>")
    return above


def build_manifest(
    records: DataFrame, fields: Sequence[str], group_col: str = "lang", order_col: str = "doc_id", received: Mapping[str, str] | None = None
) -> DataFrame:
    """``(order_col, leaf, subroot, root, proof, folded_root, verified)`` for every row of ``records``.

    ``fields`` are hashed into the leaf.  Groups are ordered by ``group_col`` (null first, then by bytes) and rows
    within a group by ``order_col`` (null first), rows that share it by leaf; repeated rows are leaves of their own.
    ``received`` names, for some fields, the column with the value as it arrived: ``folded_root`` follows from the
    leaf of these values, and ``verified`` tells whether it is the root.  A proof lists, from the leaf up, what was
    hashed at each step, with ``*`` for the node itself.  An empty table has no rows in its manifest.
    """
    store = StateStore(records.sparkSession, "manifest")
    received = dict(received or {})
    arrived = F.lit(None).cast("string")
    if received:
        changed = ~F.lit(True)
        for field, column in received.items():
            changed = changed | ~F.col(field).eqNullSafe(F.col(column))
        arrived = F.when(changed, leaf_hash([F.col(received.get(f, f)) for f in fields]))
    leaves = records.select(
        F.col(order_col).alias("id"), F.col(group_col).alias("group"), leaf_hash([F.col(f) for f in fields]).alias("hash"), arrived.alias("received")
    )
    placed = number_rows(leaves, ["group", "id", "hash"], name="at")
    sizes = placed.groupBy("group").agg(F.min("at").alias("start"), F.count(F.lit(1)).alias("size"))
    groups = store.keep(number_rows(sizes, ["start"], name="tree"), "groups")
    named = groups.withColumnRenamed("group", "of")
    nodes = placed.join(named, F.col("group").eqNullSafe(F.col("of"))).select(
        "tree", (F.col("at") - F.col("start")).alias("place"), "size", "hash", F.col("id").cast("string").alias("id"), "received"
    )
    nodes = store.keep(nodes, "leaves")

    levels, subroots = _grow(store, nodes, "group")
    roots = subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(groups.count()).cast("long").alias("size"), "hash")
    upper, root = _grow(store, roots, "dataset")
    top = root.select("tree", "place", F.array().cast("array<string>").alias("proof"))
    above_groups = _descend(upper, top).select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "proof")
    above = _descend(levels[1:], above_groups)
    whole = root.first()
    known = subroots.select("tree", F.col("hash").alias("subroot"), F.lit(whole and whole["hash"]).cast("string").alias("root"))
    above = store.keep(above.join(known, "tree"), "above")

    proved = _meet(nodes, above, _prove_leaves, "id string, leaf string, subroot string, root string, proof array<string>, folded_root string")
    return proved.select(
        F.col("id").cast(records.schema[order_col].dataType).alias(order_col), "leaf", "subroot", "root", "proof", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )
