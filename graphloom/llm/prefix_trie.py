"""The trie of conversation beginnings: every distinct sequence of first turns, with what it shares.

Distinct conversations are sorted by their turns, so those that begin alike are neighbours, and the
number of turns that two neighbours share (their LCP) is an edge between them.  Union-find takes these edges in
descending depth.  Where two components meet, the trie branches; between two meetings a component climbs a
chain of nodes that all its conversations share.

The sorted order is cut into runs of bounded size, wherever Spark happens to cut its partitions.  Within a
run, a node is final unless it lies on the path of the run's first or last conversation, as the neighbouring run may share it.
So a run is contracted to these two paths, each open node holding what hangs below it, and the paths of
all runs are the sorted input of the next pass, until one run holds them all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.session import StateStore

#: A run is closed once it holds this many turns and ``RUN_PATHS`` paths.
RUN_TURNS = 200_000
RUN_PATHS = 64

_NODE = [
    ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
    ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()), ("key", pa.binary()), ("parent_key", pa.binary()),
]
#: What hangs below each node of a path without passing through a deeper node of it, with the node's depth.
_LOADS = pa.list_(
    pa.struct([("depth", pa.int32()), *((n, pa.int64()) for n in ("least", "convs", "children", "leaves", "saved")), ("ends", pa.string())])
)
_PATH = [("turns", pa.list_(pa.binary())), ("words", pa.list_(pa.int32())), ("loads", _LOADS)]
_SCHEMA = pa.schema(_NODE + _PATH)
_NO_ENDS = hashlib.sha256(b"").hexdigest()


class _Load:
    """Sums over the part of a subtree that is known."""

    __slots__ = ("least", "convs", "children", "leaves", "saved", "ends")

    def __init__(self, least=None, convs=0, children=0, leaves=0, saved=0, ends=None):
        self.least, self.convs, self.children, self.leaves, self.saved, self.ends = least, convs, children, leaves, saved, ends

    def add(self, other: _Load) -> None:
        if self.least is None or (other.least is not None and other.least < self.least):
            self.least = other.least
        self.convs += other.convs
        self.children += other.children
        self.leaves += other.leaves
        self.saved += other.saved
        self.ends = self.ends or other.ends


class _Path(NamedTuple):
    turns: list[bytes]
    words: list[int]
    loads: dict[int, _Load]


class _Component:
    """Neighbouring paths that share their turns down to ``depth``; ``load`` is what lies at and below that node."""

    __slots__ = ("depth", "path", "load", "above", "orphans", "open_at")

    def __init__(self, number: int, path: _Path, open_at: int | None):
        self.depth, self.path, self.open_at = len(path.turns), number, open_at
        self.above = dict(path.loads)
        self.load = self.above.pop(self.depth, None) or _Load()
        self.orphans: list[int] = []

    def absorb(self, other: _Component) -> None:
        self.load.add(other.load)
        small, large = sorted((self.above, other.above), key=len)
        for depth, load in small.items():
            if depth in large:
                large[depth].add(load)
            else:
                large[depth] = load
        self.above = large
        few, many = sorted((self.orphans, other.orphans), key=len)
        many.extend(few)
        self.orphans = many
        if self.open_at is None or (other.open_at is not None and other.open_at < self.open_at):
            self.open_at = other.open_at


def _shared(a: list[bytes], b: list[bytes]) -> int:
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


class _Run:
    """Builds the forest of one run of sorted paths."""

    def __init__(self, paths: list[_Path], known: bool, last: bool):
        """``known``: an earlier pass may have referred to these nodes; ``last``: no other run shares them."""
        self.paths = paths
        self.nodes: list[list] = []
        self.open = {at: _Path(paths[at].turns, paths[at].words, {}) for at in (() if last else (0, len(paths) - 1))}
        self.keys = {at: self._node_keys(paths[at].turns) for at in (range(len(paths)) if known else self.open)}
        self.known = known
        self.parts = [_Component(i, p, i if i in self.open else None) for i, p in enumerate(paths)]
        self.parent = list(range(len(paths)))

    @staticmethod
    def _node_keys(turns: list[bytes]) -> list[bytes]:
        digest = hashlib.md5(usedforsecurity=False)
        keys = [digest.digest()]
        for turn in turns:
            digest.update(turn)
            keys.append(digest.copy().digest())
        return keys

    def _find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def _climb(self, part: _Component, depth: int) -> None:
        """Settles the nodes of a component that lie deeper than ``depth``."""
        words = self.paths[part.path].words
        while part.depth > depth:
            at, load = part.depth, part.load
            if part.open_at is None:
                load.saved += (load.convs - 1) * words[at - 1] if at else 0
                load.leaves = load.leaves or 1
                for orphan in part.orphans:
                    self.nodes[orphan][2] = load.least
                part.orphans = [len(self.nodes)]
                key = self.keys[part.path][at] if self.known else None
                self.nodes.append([load.least, at, None, load.convs, load.children, load.leaves, load.saved, load.ends or _NO_ENDS, key, None])
                up = _Load(load.least, load.convs, 1, load.leaves, load.saved)
            else:
                self.open[part.open_at].loads[at] = load
                key = self.keys[part.open_at][at]
                for orphan in part.orphans:
                    self.nodes[orphan][9] = key
                part.orphans = []
                up = _Load()
            part.depth -= 1
            if part.depth in part.above:
                up.add(part.above.pop(part.depth))
            part.load = up

    def build(self) -> None:
        edges = [(_shared(a.turns, b.turns), i) for i, (a, b) in enumerate(zip(self.paths, self.paths[1:]))]
        for depth, i in sorted(edges, reverse=True):
            a, b = self._find(i), self._find(i + 1)
            self._climb(self.parts[a], depth)
            self._climb(self.parts[b], depth)
            self.parts[a].absorb(self.parts[b])
            self.parent[b] = a
        self._climb(self.parts[self._find(0)], -1)

    def batches(self) -> Iterator[pa.RecordBatch]:
        """The final nodes, then the paths that are left open."""
        columns = list(zip(*self.nodes)) or [()] * len(_NODE)
        nodes = [pa.array(values, field) for values, (_, field) in zip(columns, _NODE)]
        yield pa.RecordBatch.from_arrays(nodes + [pa.nulls(len(self.nodes), t) for _, t in _PATH], schema=_SCHEMA)
        loads = [
            [(depth, x.least, x.convs, x.children, x.leaves, x.saved, x.ends) for depth, x in path.loads.items()] for path in self.open.values()
        ]
        names = [f.name for f in _LOADS.value_type]
        paths = [[p.turns for p in self.open.values()], [p.words for p in self.open.values()], [[dict(zip(names, x)) for x in y] for y in loads]]
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(len(self.open), t) for _, t in _NODE] + [pa.array(v, t) for v, (_, t) in zip(paths, _PATH)], schema=_SCHEMA
        )


def _read_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[_Path]:
    for batch in batches:
        for turns, words, loads in zip(*(column.to_pylist() for column in batch.columns)):
            yield _Path(turns, words, {x.pop("depth"): _Load(**x) for x in loads})


def _contract(batches: Iterator[pa.RecordBatch], known: bool, last: bool, run_turns: int, run_paths: int) -> Iterator[pa.RecordBatch]:
    """Builds the forests of a sorted partition, run by run."""
    held: list[_Path] = []
    size = 0

    def settle() -> Iterator[pa.RecordBatch]:
        run = _Run(held, known, last)
        run.build()
        yield from run.batches()

    for path in _read_paths(batches):
        if size >= run_turns and len(held) >= run_paths and not last:
            yield from settle()
            held, size = [], 0
        held.append(path)
        size += len(path.turns) + 1
    if held:
        yield from settle()


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Least id, number and digest of the ids of equal conversations; rows arrive sorted by sequence and id."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for _, same in groupby(rows, key=lambda row: row[0]):
        least = next(same)[1]
        digest, count = hashlib.sha256(str(least).encode()), 1
        for _, conv in same:
            digest.update(b",%d" % conv)
            count += 1
        yield pa.RecordBatch.from_pylist([{"conv_id": least, "convs": count, "ends": digest.hexdigest()}])


def _spark_type(field: pa.DataType) -> str:
    from pyspark.sql.pandas.types import from_arrow_type

    return from_arrow_type(field).simpleString()


_SPARK_SCHEMA = ", ".join(f"{name} {_spark_type(field)}" for name, field in _NODE + _PATH)


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``(conv_id, turns, words)``: a digest of each turn, in order, and the number of words in its text."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct(
        "turn",
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("digest"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"),
    )
    said = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("said"))
    if conversations is not None:
        said = conversations.where("conv_id is not null").select("conv_id").distinct().join(said, "conv_id", "left")
    nothing = F.array()
    return said.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.coalesce("said.digest", nothing.cast("array<binary>")).alias("turns"),
        F.coalesce("said.words", nothing.cast("array<int>")).alias("words"),
    )


def conversation_trie(
    turns: DataFrame, conversations: DataFrame | None = None, run_turns: int = RUN_TURNS, run_paths: int = RUN_PATHS
) -> DataFrame:
    """One row for every distinct beginning of conversations, the empty one included.

    ``turns`` holds ``conv_id, turn, role, text``; other columns are not read.  ``conversations`` names, by ``conv_id``,
    the conversations to expect, so that those without turns count too.  Returns ``conv_id`` (the least
    conversation that begins so), ``depth`` (turns), ``parent_conv_id`` (that of the beginning one turn shorter),
    ``n_convs``, ``n_children``, ``n_leaves`` (longest beginnings among those that start with it), ``saved_tokens`` (words
    that need not be read again if every shared turn at or below the node is read once) and ``ends_sha256`` (of the
    ascending, comma-joined ids of the conversations that end there).

    A null role or text is an empty one.  Turns are ordered by number, null first; those that share one have a fixed order
    among themselves, and repeated rows are repeated turns.  Turns without a conversation id belong to no conversation and are
    left out.  No conversations give no rows.  The turns of one conversation must fit into a task, at some 100 bytes each;
    ``run_turns`` and ``run_paths`` bound what a task holds at a time and do not change the result.
    """
    spark: SparkSession = turns.sparkSession
    store = StateStore(spark, "prefix-trie")
    whole = store.keep(_sequences(turns, conversations), "sequences")
    sequence = F.unhex(F.md5(F.array_join(F.transform("turns", F.hex), "")))
    ends = (
        whole.select(sequence.alias("sequence"), "conv_id")
        .repartition("sequence")
        .sortWithinPartitions("sequence", "conv_id")
        .mapInArrow(_ends, "conv_id long, convs long, ends string")
    )
    zero = F.lit(0).cast("long")
    load = F.struct(
        F.size("turns").alias("depth"), F.col("conv_id").alias("least"), "convs",
        zero.alias("children"), zero.alias("leaves"), zero.alias("saved"), "ends",
    )
    paths = whole.join(ends, "conv_id").select("turns", "words", F.array(load).alias("loads")).repartitionByRange("turns")
    passes: list[DataFrame] = []
    last = False
    while not last:
        known = bool(passes)
        if known:
            paths = passes[-1].where("turns is not null").select("turns", "words", "loads")
            left = paths.agg(F.count("turns").alias("paths"), F.sum(F.size("turns") + 1).alias("turns")).first()
            runs = min((left["turns"] or 0) // run_turns, left["paths"] // run_paths)
            last = runs <= 1
            paths = paths.coalesce(1) if last else paths.repartitionByRange(runs, "turns")
        built = paths.sortWithinPartitions("turns").mapInArrow(
            lambda batches, known=known, last=last: _contract(batches, known, last, run_turns, run_paths), _SPARK_SCHEMA
        )
        passes.append(store.keep(built, f"pass-{len(passes)}"))

    nodes = passes[0]
    for later in passes[1:]:
        nodes = nodes.unionByName(later)
    nodes = nodes.where("depth is not null")
    parents = nodes.where("key is not null").select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent"))
    return nodes.join(parents, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "parent").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256",
    )
