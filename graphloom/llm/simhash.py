"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint holds one bit per position of the 64-bit hashes of a document's word
shingles: set if it is set in more than half of them.  Documents link when their
fingerprints differ in few bits.

Search: a fingerprint is cut into two 32-bit segments.  Two fingerprints within three
bits agree in one of the segments but for at most one bit.  So each fingerprint is
stored under both segments and looked up under every segment value one set bit away
(of two values that differ in one bit, one is the other with a bit added, so looking up
in that direction finds every pair).  Whatever meets under one segment value is checked on
the complete distance.  Equal fingerprints are merged beforehand, so exact copies, however
many, are one entry; and a value's group returns a spanning forest of its links, never all
pairs.  A group holds distinct fingerprints only, 17 bytes each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.operators.components import connected_components
from graphloom.session import StateStore

SEED = 42
MAX_BITS = 3
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The signed 64-bit fingerprint of a text; zero for a text without words (or null)."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))))
    digest = xxhash.xxh64_intdigest
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(shingles), _CHUNK):
        part = np.fromiter((digest(s, SEED) for s in shingles[at : at + _CHUNK]), ">u8")
        bits = np.unpackbits(part.view(np.uint8)).reshape(-1, 64)
        set_bits += np.add.reduce(bits, axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(shingles)).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``(id_col, bits)``: the fingerprint of every row as a signed long."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())], [id_col, "bits"])

    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, bits long")


def _forest(own: np.ndarray, visiting: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join whatever is connected in one group: fingerprints stored there
    link to each other and to those looking up.  Every member is reached once."""
    left = np.concatenate([own, visiting])
    stored = np.arange(left.size) < own.size
    while stored.any():
        frontier = [left[0]]
        left, stored = left[1:], stored[1:]
        from_stored = [True]
        while frontier and left.size:
            x, is_stored = frontier.pop(), from_stored.pop()
            near = np.bitwise_count(left ^ x) <= max_bits
            if not is_stored:
                near &= stored
            if near.any():
                found = left[near]
                yield np.full(found.size, x), found
                frontier.extend(found)
                from_stored.extend(stored[near])
                left, stored = left[~near], stored[~near]


def _link_groups(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within groups of equal ``slot``; rows arrive sorted by slot, stored ones first."""
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def settle(slot, bits, probe) -> Iterator[pa.RecordBatch]:
        edges = np.flatnonzero(np.diff(slot)) + 1
        starts, ends = np.r_[0, edges], np.r_[edges, slot.size]
        busy = (ends - starts > 1) & ~probe[starts]
        for s, e in zip(starts[busy], ends[busy]):
            members, visiting = bits[s:e], probe[s:e]
            for a, b in _forest(members[~visiting], members[visiting], max_bits):
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["src", "dst"])

    for batch in batches:
        if not batch.num_rows:
            continue
        slot, bits = (batch.column(i).to_numpy() for i in (0, 1))
        bits, probe = bits.view(np.uint64), batch.column(2).to_numpy(zero_copy_only=False)
        if held and slot[0] != held[-1][0][-1]:
            yield from settle(*map(np.concatenate, zip(*held)))
            held = []
        last = int(np.searchsorted(slot, slot[-1]))
        if last:
            held.append((slot[:last], bits[:last], probe[:last]))
            yield from settle(*map(np.concatenate, zip(*held)))
            held = []
        held.append((slot[last:], bits[last:], probe[last:]))
    if held:
        yield from settle(*map(np.concatenate, zip(*held)))


def link_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(src, dst)`` links between the distinct fingerprints in column ``bits`` that join
    exactly what is connected through differences of at most ``max_bits`` (three or fewer) bits."""
    if not 0 <= max_bits <= 3:
        raise ValueError("two segments with one changed bit each find differences of up to three bits")
    value = F.when(F.col("half") == 0, F.shiftrightunsigned("bits", 32)).otherwise(F.col("bits").bitwiseAND(F.lit(0xFFFFFFFF)))
    segments = distinct.select("bits", F.explode(F.array(F.lit(0), F.lit(1))).alias("half")).select(
        "bits", (F.col("half") * F.lit(1 << 32)).alias("base"), value.alias("value")
    )
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("k"))
    slots = (
        segments.select("bits", "base", "value", F.explode(F.sequence(F.lit(-1), F.lit(31))).alias("k"))
        .where((F.col("k") < 0) | (F.col("value").bitwiseAND(bit) == 0))
        .select(
            (F.col("base") + F.when(F.col("k") < 0, F.col("value")).otherwise(F.col("value").bitwiseOR(bit))).alias("slot"),
            "bits",
            (F.col("k") >= 0).alias("probe"),
        )
    )
    return (
        slots.repartition("slot")
        .sortWithinPartitions("slot", "probe")
        .mapInArrow(lambda batches: _link_groups(batches, max_bits), "src long, dst long")
    )


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``(id_col, fingerprint, component_id)`` for every row of ``docs``.

    ``fingerprint`` is 16 hex digits; ``component_id`` is the least id among all documents
    reachable through links, the document itself included.  Null and empty texts have
    fingerprint zero and link like any other.  Repeated rows are kept.
    """
    store = StateStore(docs.sparkSession, "simhash")
    marked = store.keep(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    classes = store.keep(marked.groupBy("bits").agg(F.min(id_col).alias("first")), "classes")
    groups = connected_components(link_fingerprints(classes.select("bits"), max_bits)).withColumnRenamed("id", "bits")
    rooted = classes.join(groups, "bits", "left").select("bits", "first", F.coalesce("component", "bits").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(least, "root").select("bits", "component_id")
    return marked.join(named, "bits").select(
        id_col, F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )
