"""Removing long byte strings that occur more than once in a corpus.

The result is exact: a byte goes if it lies in a string of ``length`` bytes that also starts
anywhere else.  Sorting every suffix would move hundreds of times the corpus, so suffixes are
sampled by content:

1.  Every window of ``length`` bytes has an anchor, its place with the least hash of a short
    string.  Equal windows have equal anchors, so only suffixes starting at anchors are needed:
    about one in 130 bytes for 400.  Consecutive windows with one anchor form a block.
2.  The anchored suffixes, cut to a short prefix and a signature of their block, go through a
    distributed merge sort.  Tasks send sorted, front-coded runs to key ranges; a
    loser tree merges them, comparing two keys only behind the prefix both are known to share.  Its
    common-prefix lengths say which suffixes repeat, and which whole blocks do.
3.  Blocks that share a suffix with others but differ in context hold the ends of repeated
    passages.  Their bytes are brought together by suffix and compared window by window.

Texts are joined by document id and a hash of the text, so repeated ids are safe.

Passages can also be measured in words: every word then stands as a code of a few bytes, and
the same search runs over the codes.  Spacing and punctuation around words make no difference there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.session import StateStore

LENGTH = 400
PREFIX = 48
_KEY = PREFIX + 8
_PIECE = 1 << 19
_RUN_BLOCKS = 1 << 18
#: Documents whose suffixes set the key ranges of the merge.
_SAMPLED_DOCS = 2000
#: Bytes of a word's code.  Two different words share one with a chance of one in four billion.
_CODE = 4
_KNOWN_WORDS = 500_000
_WORD = re.compile(rb"[^ \t\n\r\x0b\x0c]+")
_EDGES = b"\"'.,;:?!()[]{}<>"

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64)
_PLACE = np.uint64((1 << 28) - 1)


def _powers(base: int) -> np.ndarray:
    steps = np.full(2 * _PIECE + 1, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_tables: list[np.ndarray] = []


def _power_tables() -> list[np.ndarray]:
    if not _tables:
        _tables.extend((_powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))))
    return _tables


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _Hashes:
    """Hashes of all substrings of a buffer, from running sums of weighted bytes."""

    def __init__(self, data: np.ndarray):
        up, self._down = _power_tables()
        self._sums = np.zeros(data.size + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * up[: data.size], out=self._sums[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return _mix((self._sums[end] - self._sums[start]) * self._down[start])

    def every(self, length: int) -> np.ndarray:
        n = self._sums.size - length
        return _mix((self._sums[length:] - self._sums[:n]) * self._down[:n])


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    n = values.size
    rows = np.concatenate([values, np.full(-n % width, np.iinfo(np.uint64).max, np.uint64)]).reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def _blocks(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``(text, first window, last window, key)`` of every block, a buffer at a time."""
    pieces: list[tuple[int, int, bytes]] = []
    size = 0
    for k, text in enumerate(texts):
        for at in range(0, len(text) - length + 1, _PIECE - length + 1):
            piece = text[at : at + _PIECE]
            if size + len(piece) > 2 * _PIECE - 1:
                yield _blocks_of(pieces, length)
                pieces, size = [], 0
            pieces.append((k, at, piece))
            size += len(piece)
    if pieces:
        yield _blocks_of(pieces, length)


def _blocks_of(pieces: list[tuple[int, int, bytes]], length: int) -> tuple[np.ndarray, ...]:
    data = np.frombuffer(b"".join(p for _, _, p in pieces), np.uint8)
    sizes = np.array([len(p) for _, _, p in pieces])
    starts = np.cumsum(sizes) - sizes
    hashes = _Hashes(data)
    order = (hashes.every(PREFIX) & ~_PLACE) | np.arange(data.size - PREFIX + 1, dtype=np.uint64)
    anchors = (_sliding_least(order, length - PREFIX + 1) & _PLACE).astype(np.int64)
    windows = sizes - length + 1
    piece = np.repeat(np.arange(sizes.size), windows)
    window = np.arange(windows.sum()) + np.repeat(starts - (np.cumsum(windows) - windows), windows)
    anchor = anchors[window]
    new = np.flatnonzero((np.diff(anchor) != 0) | (np.diff(piece) != 0)) + 1
    head, tail = np.r_[0, new], np.r_[new, window.size] - 1
    lo, hi, at, piece = window[head], window[tail], anchor[head], piece[head]
    shape = ((at - lo) << 32 | (hi - lo)).astype(np.uint64)
    signature = _mix(hashes.of(lo, hi + length) ^ _mix(shape + np.uint64(1)))
    key = np.empty((at.size, _KEY), np.uint8)
    key[:, :PREFIX] = np.lib.stride_tricks.sliding_window_view(data, PREFIX)[at]
    key[:, PREFIX:] = signature.astype(">u8").view(np.uint8).reshape(-1, 8)
    doc = np.array([k for k, _, _ in pieces])[piece]
    shift = np.array([a for _, a, _ in pieces])[piece] - starts[piece]
    return doc, lo + shift, hi + shift, key


def _utf8(column: pa.Array) -> list[bytes]:
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


class _Codes(dict):
    """The code of every word, without the punctuation at its edges."""

    def __missing__(self, word: bytes) -> bytes:
        code = xxhash.xxh32_digest(word.strip(_EDGES) or word)
        if len(self) < _KNOWN_WORDS:
            self[word] = code
        return code


_codes = _Codes()


def _compared(column: pa.Array, by_words: bool) -> list[bytes]:
    """The strings to search for repeats: the texts, or the codes of their words."""
    texts = _utf8(column)
    return [b"".join(map(_codes.__getitem__, t.split())) for t in texts] if by_words else texts


def _word_ranges(text: bytes, ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Where the words lie whose codes fill ``ranges``."""
    words = [m.span() for m in _WORD.finditer(text)]
    return [(words[-(-start // _CODE)][0], words[end // _CODE - 1][1]) for start, end in ranges]


def _runs(batches: Iterator[pa.RecordBatch], length: int, limits: np.ndarray, by_words: bool) -> Iterator[pa.RecordBatch]:
    """Sorted, front-coded runs of anchored suffixes, one row for every key range."""
    held: list[tuple] = []
    count = 0

    def flush() -> Iterator[pa.RecordBatch]:
        ids = pa.concat_arrays([h[0] for h in held])
        texts, lo, hi, key = (np.concatenate(x) for x in list(zip(*held))[1:])
        order = np.argsort(key.view(f"S{_KEY}").ravel(), kind="stable")
        key = key[order]
        differs = key[1:] != key[:-1]
        shared = np.r_[0, np.where(differs.any(axis=1), differs.argmax(axis=1), _KEY)].astype(np.uint8)
        part = np.searchsorted(limits, np.ascontiguousarray(key[:, :PREFIX]).view(f"S{PREFIX}").ravel(), side="right")
        cuts = np.flatnonzero(np.r_[True, np.diff(part) != 0])
        shared[cuts] = 0
        for s, e in zip(cuts, np.r_[cuts[1:], part.size]):
            tails = key[s:e][np.arange(_KEY) >= shared[s:e, None]].tobytes()
            rows = order[s:e]
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([int(part[s])], pa.int32()),
                "shared": pa.array([shared[s:e].tobytes()], pa.binary()),
                "tails": pa.array([tails], pa.binary()),
                "ids": pa.ListArray.from_arrays(pa.array([0, e - s], pa.int32()), ids.take(pa.array(rows))),
                "texts": pa.array([texts[rows]], pa.list_(pa.int64())),
                "lo": pa.array([lo[rows]], pa.list_(pa.int64())),
                "hi": pa.array([hi[rows]], pa.list_(pa.int64())),
            })

    for batch in batches:
        text_hash = batch.column(1).to_numpy()
        for doc, lo, hi, key in _blocks(_compared(batch.column(2), by_words), length):
            held.append((batch.column(0).take(pa.array(doc)), text_hash[doc], lo, hi, key))
            count += doc.size
            if count >= _RUN_BLOCKS:
                yield from flush()
                held, count = [], 0
    if held:
        yield from flush()


def _read_run(shared: bytes, tails: bytes) -> Iterator[tuple[int, bytes]]:
    """The keys of a front-coded run with the length each shares with the one before."""
    key, at = b"", 0
    for n in shared:
        if n < _KEY:
            key = key[:n] + tails[at : at + _KEY - n]
            at += _KEY - n
        yield n, key


def merge_runs(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, int]]:
    """``(run, shared)`` for every key of all runs in sorted order: the run it comes from and the
    length it shares with the key before it.

    A loser tree: each inner node keeps the run that lost there and the prefix it shares with
    the winner.  Of two runs, the one sharing more with the last key is smaller; only if both
    share the same length are keys compared, and only from there on.
    """
    n = len(runs)
    shared, key = [0] * n, [b""] * n
    over = [False] * n

    def advance(r: int) -> None:
        step = next(runs[r], None)
        if step is None:
            over[r], shared[r] = True, -1
        else:
            shared[r], key[r] = step

    def duel(a: int, b: int) -> tuple[int, int]:
        x, y = shared[a], shared[b]
        if x != y:
            return (a, b) if x > y else (b, a)
        if x < 0:
            return a, b
        p, q = key[a][x:], key[b][x:]
        if p == q:
            shared[b] = _KEY
            return a, b
        differing = int.from_bytes(p) ^ int.from_bytes(q)
        common = x + len(p) - (differing.bit_length() + 7) // 8
        if p < q:
            shared[b] = common
            return a, b
        shared[a] = common
        return b, a

    for r in range(n):
        advance(r)
        if not over[r]:
            shared[r] = 0
    loser = [0] * n
    winners = [0] * n + list(range(n))
    for node in range(n - 1, 0, -1):
        winners[node], loser[node] = duel(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if n > 1 else 0
    while not over[best]:
        yield best, shared[best]
        advance(best)
        if shared[best] == _KEY:
            continue
        node = (best + n) // 2
        while node:
            best, loser[node] = duel(best, loser[node])
            node //= 2


def _merge_range(table: pa.Table, id_col: str) -> pa.Table:
    """Blocks whose suffix repeats within one key range: ``whole`` if the entire block does, ``compare``
    if its windows are to be looked at, as every kind of block of a suffix with differing blocks is once."""
    runs = [_read_run(s, t) for s, t in zip(table["shared"].to_pylist(), table["tails"].to_pylist())]
    merged = np.fromiter((r << 8 | s for r, s in merge_runs(runs)), np.int64)
    run, shared = merged >> 8, merged & 255
    place = np.empty(run.size, np.int64)
    place[np.argsort(run, kind="stable")] = np.arange(run.size)
    suffix = np.cumsum(np.r_[True, shared[1:] < PREFIX]) - 1
    kind = np.cumsum(np.r_[True, shared[1:] < _KEY]) - 1
    first_of_kind = np.r_[True, shared[1:] < _KEY]
    whole = np.bincount(kind)[kind] > 1
    kinds = np.bincount(suffix[first_of_kind])[suffix]
    alone = np.zeros(suffix[-1] + 1, bool)
    alone[suffix[~whole]] = True
    compare = first_of_kind & (kinds > 1) & alone[suffix]
    keep = np.flatnonzero(whole | compare)
    rows = pa.array(place[keep])

    def flat(name: str) -> pa.Array:
        return table[name].combine_chunks().flatten().take(rows)

    part = np.int64(table["part"][0].as_py()) << 40
    return pa.table({
        id_col: flat("ids"), "text_hash": flat("texts"), "lo": flat("lo"), "hi": flat("hi"),
        "suffix": pa.array(suffix[keep] + part), "whole": pa.array(whole[keep]), "compare": pa.array(compare[keep]),
    })


def _contexts(batches: Iterator[pa.RecordBatch], length: int, by_words: bool) -> Iterator[pa.RecordBatch]:
    """The bytes of the blocks to compare."""
    for batch in batches:
        ids, hashes, blocks = batch.column(0), batch.column(1), batch.column(3).to_pylist()
        rows, out = [], []
        for k, (text, own) in enumerate(zip(_compared(batch.column(2), by_words), blocks)):
            for b in own:
                if b["compare"]:
                    rows.append(k)
                    out.append((b["suffix"], b["lo"], b["whole"], text[b["lo"] : b["hi"] + length]))
        if rows:
            suffix, lo, whole, span = zip(*out)
            at = pa.array(rows)
            yield pa.RecordBatch.from_arrays(
                [ids.take(at), hashes.take(at), pa.array(suffix, pa.int64()), pa.array(lo, pa.int64()), pa.array(whole), pa.array(span, pa.binary())],
                [batch.schema.names[0], "text_hash", "suffix", "lo", "whole", "span"],
            )


def _repeated_windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Ranges of repeated bytes in blocks that do not repeat as a whole; rows come sorted by suffix."""

    def settle(group: pa.Table) -> Iterator[pa.RecordBatch]:
        suffix = group["suffix"].to_numpy()
        seen, owner, place = [], [], []
        for k, span in enumerate(group["span"].to_pylist()):
            found = _Hashes(np.frombuffer(span, np.uint8)).every(length)
            seen.append(found ^ _mix(np.full(1, suffix[k]).view(np.uint64)))
            owner.append(np.full(found.size, k))
            place.append(np.arange(found.size))
        seen, owner, place = map(np.concatenate, (seen, owner, place))
        _, at, times = np.unique(seen, return_inverse=True, return_counts=True)
        hit = (times[at] > 1) & ~group["whole"].to_numpy()[owner]
        owner, place = owner[hit], place[hit]
        if owner.size:
            new = np.flatnonzero((np.diff(owner) != 0) | (np.diff(place) != 1)) + 1
            head, tail = np.r_[0, new], np.r_[new, owner.size] - 1
            rows, base = pa.array(owner[head]), group["lo"].to_numpy()[owner[head]]
            yield pa.RecordBatch.from_arrays(
                [group[0].combine_chunks().take(rows), group[1].combine_chunks().take(rows), pa.array(base + place[head]), pa.array(base + place[tail] + length)],
                [group.schema.names[0], "text_hash", "start", "end"],
            )

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        suffix = batch.column("suffix").to_numpy()
        last = int(np.searchsorted(suffix, suffix[-1]))
        if held and (last or suffix[0] != held[-1].column("suffix")[-1].as_py()):
            yield from settle(pa.Table.from_batches([*held, batch.slice(0, last)]))
            held, batch = [], batch.slice(last)
        elif last:
            yield from settle(pa.Table.from_batches([batch.slice(0, last)]))
            batch = batch.slice(last)
        held.append(batch)
    if held:
        yield from settle(pa.Table.from_batches(held))


def _cut(text: bytes, ranges: list[tuple[int, int]]) -> tuple[int, int, bytes]:
    """``(bytes removed, runs removed, what is left)``."""
    kept, at, removed, runs = [], 0, 0, 0
    for start, end in sorted(ranges):
        if start > at or not runs:
            kept.append(text[at:start])
            runs += 1
            removed += end - start
        else:
            removed += max(0, end - at)
        at = max(at, end)
    kept.append(text[at:])
    return removed, runs, b"".join(kept)


def _key_limits(keyed: DataFrame, length: int, by_words: bool) -> np.ndarray:
    """Limits of equally full key ranges, from the suffixes of a bounded sample of documents."""
    total = keyed.count()
    parts = int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = keyed.select("id", "text").sample(min(1.0, _SAMPLED_DOCS / max(total, 1)), seed=1)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *_, key in _blocks(_compared(batch.column(1), by_words), length):
                yield pa.RecordBatch.from_pydict({"key": pa.array([k.tobytes() for k in key[::8, :PREFIX]], pa.binary())})

    found = np.array(sorted(bytes(r.key) for r in sample.mapInArrow(keys, "key binary").collect()), f"S{PREFIX}")
    return np.unique(found[(np.arange(1, parts) * found.size) // parts]) if found.size else found


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, words: int | None = None) -> DataFrame:
    """``docs`` with repeated bytes cut out of ``text_col``; characters cut in half at an edge go as a whole."""
    found = find_repeats(docs, id_col, text_col, length, words)
    halves = F.udf(lambda b: bytes(b).decode("utf-8", "ignore"), "string")
    left = found.select(F.col(id_col).alias("id"), "text_hash", halves("kept").alias("kept")).alias("cut")
    same = F.col(f"d.{id_col}").eqNullSafe(F.col("cut.id")) & (F.xxhash64(F.col(f"d.{text_col}")) == F.col("cut.text_hash"))
    joined = docs.alias("d").join(left, same, "left")
    return joined.select(*[F.coalesce("cut.kept", F.col(f"d.{c}")).alias(c) if c == text_col else F.col(f"d.`{c}`") for c in docs.columns])


def find_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, words: int | None = None) -> DataFrame:
    """Documents that lose bytes: ``(id_col, text_hash, n_removed, n_spans, kept)``, with ``kept`` the bytes left.

    Documents without repeats, null and empty texts are not listed; join on the id and
    ``xxhash64(text)``.  Repeated rows repeat each other as a whole and are listed once.
    A null id is an id like any other.

    With ``words``, passages of that many words are found in place of ``length`` bytes, and only whole words go.
    """
    by_words = words is not None
    shortest = length
    if by_words:
        shortest, length = 2 * words - 1, words * _CODE
    if length < 2 * PREFIX:
        raise ValueError(f"passages must have at least {2 * PREFIX} bytes or {2 * PREFIX // _CODE} words")
    spark = docs.sparkSession
    store = StateStore(spark, "repeats")
    id_type = docs.schema[id_col].dataType.simpleString()
    keyed = docs.where(F.octet_length(text_col) >= shortest).select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    limits = _key_limits(keyed, length, by_words)
    runs = keyed.mapInArrow(
        lambda batches: _runs(batches, length, limits, by_words),
        f"part int, shared binary, tails binary, ids array<{id_type}>, texts array<long>, lo array<long>, hi array<long>",
    )
    blocks = runs.groupBy("part").applyInArrow(
        lambda table: _merge_range(table, "id"),
        f"id {id_type}, text_hash long, lo long, hi long, suffix long, whole boolean, compare boolean",
    )
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    document = F.col("id").alias("_id"), F.col("text_hash").alias("_hash")
    per_doc = blocks.groupBy(*document).agg(F.collect_list(F.struct("lo", "hi", "suffix", "whole", "compare")).alias("blocks"))
    once = keyed.join(per_doc, same).select("id", "text_hash", "text", "blocks")
    marked = store.keep(once, "marked")
    ends = (
        marked.where(F.exists("blocks", lambda b: b["compare"]))
        .mapInArrow(lambda batches: _contexts(batches, length, by_words), f"id {id_type}, text_hash long, suffix long, lo long, whole boolean, span binary")
        .repartition("suffix")
        .sortWithinPartitions("suffix")
        .mapInArrow(lambda batches: _repeated_windows(batches, length), f"id {id_type}, text_hash long, start long, end long")
        .groupBy(*document)
        .agg(F.collect_list(F.struct("start", "end")).alias("ends"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, out = [], []
            columns = _utf8(batch.column(2)), batch.column(3).to_pylist(), batch.column(4).to_pylist()
            for k, (text, own, more) in enumerate(zip(*columns)):
                ranges = [(b["lo"], b["hi"] + length) for b in own if b["whole"]] + [(e["start"], e["end"]) for e in more or ()]
                if ranges:
                    rows.append(k)
                    out.append(_cut(text, _word_ranges(text, ranges) if by_words else ranges))
            removed, runs, kept = zip(*out) if out else ((), (), ())
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), batch.column(1).take(at), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                [id_col, "text_hash", "n_removed", "n_spans", "kept"],
            )

    return (
        marked.join(ends, same, "left")
        .select("id", "text_hash", "text", "blocks", "ends")
        .mapInArrow(cut, f"`{id_col}` {id_type}, text_hash long, n_removed long, n_spans long, kept binary")
        .dropDuplicates([id_col, "text_hash"])
    )
