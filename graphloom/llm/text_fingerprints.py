"""Fingerprints and likeness of texts from prefix polynomial hashes.

The characters of a text are the coefficients of a polynomial.  Its values over every
prefix, modulo a prime, are kept in an array; the hash of any span then takes one
subtraction and one multiplication, and two spans are equal if their hashes are (under two
bases, so that a chance hit needs some 2^62 comparisons).  A binary search over span lengths
finds the longest common extension of two places.

The hash of the whole text, with its length, is the fingerprint.  Likeness is the share of
the longer text that both have in common: the extension from the front, the one from the
end and, between them, every common passage that holds a whole block of ``BLOCK``
characters.  Blocks of one text are looked up at every place of the other and extended both ways.

All texts of a batch lie in one array, so each step works on all pairs at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PRIME = (1 << 31) - 1
BASES = (1_000_003, 2_097_593)
BLOCK = 32
#: Characters hashed together; a longer text is hashed alone.
BATCH_CHARS = 1 << 20
_PAIR_SALT = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of both bases and of their inverses."""

    def table(base: int) -> np.ndarray:
        found = np.ones(1, np.uint64)
        while found.size < size:
            found = np.concatenate([found, found * np.uint64(pow(base, found.size, PRIME)) % PRIME])
        return found[:size].astype(np.uint32)

    return np.stack([table(b) for b in BASES]), np.stack([table(pow(b, -1, PRIME)) for b in BASES])


def _steps(start: np.ndarray, stop: np.ndarray, step: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Every ``step``-th place of the ranges ``[start, stop)``, and the range that each belongs to."""
    count = np.maximum(0, -(-(stop - start) // step))
    owner = np.repeat(np.arange(count.size), count)
    within = np.arange(owner.size) - (np.cumsum(count) - count)[owner]
    return start[owner] + within * step, owner


class PrefixHashes:
    """Prefix hashes of several texts; places are positions in their concatenation."""

    def __init__(self, texts: Sequence[str]):
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        self.ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
        self.starts = np.concatenate([[0], self.ends[:-1]]).astype(np.int64)
        size = 1 << max(10, int(codes.size).bit_length())
        powers, self._inverse = _powers(size)
        self._sums = np.zeros((len(BASES), codes.size + 1), np.uint32)
        for sums, power in zip(self._sums, powers):
            terms = (codes + np.uint64(1)) * power[: codes.size] % PRIME
            sums[1:] = np.cumsum(terms) % PRIME

    def span(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the spans ``[start, end)``; equal spans have equal hashes wherever they lie."""
        high, low = (
            (sums[end].astype(np.uint64) + np.uint64(PRIME) - sums[start]) * inverse[start] % PRIME
            for sums, inverse in zip(self._sums, self._inverse)
        )
        return high << np.uint64(31) | low

    def extension(self, first: np.ndarray, second: np.ndarray, limit: np.ndarray, back: bool = False) -> np.ndarray:
        """Length of the longest common span that starts at both places (or ends there, if ``back``), up to ``limit``."""
        low, high = np.zeros_like(limit), limit.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            if back:
                same = self.span(first - middle, first) == self.span(second - middle, second)
            else:
                same = self.span(first, first + middle) == self.span(second, second + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def fingerprints(self) -> list[str]:
        """Hash and length of each text as 24 hex digits."""
        return [f"{h:016x}{n:08x}" for h, n in zip(self.span(self.starts, self.ends).tolist(), (self.ends - self.starts).tolist())]

    def likeness(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Share of the longer text that the texts numbered ``first`` and ``second`` have in common."""
        a, a_end, b, b_end = self.starts[first], self.ends[first], self.starts[second], self.ends[second]
        shorter, longer = np.minimum(a_end - a, b_end - b), np.maximum(a_end - a, b_end - b)
        head = self.extension(a, b, shorter)
        tail = self.extension(a_end, b_end, shorter - head, back=True)
        inside = self._common_passages(a + head, a_end - tail, b + head, b_end - tail)
        return np.where(longer == 0, 1.0, (head + tail + inside) / np.maximum(longer, 1))

    def _common_passages(self, a: np.ndarray, a_end: np.ndarray, b: np.ndarray, b_end: np.ndarray) -> np.ndarray:
        """Characters of each pair of ranges that lie in common passages: the lesser count of the two sides."""
        blocks, block_pair = _steps(b, b_end - BLOCK + 1, BLOCK)
        places, pair = _steps(np.where(b_end - b < BLOCK, a_end, a), a_end - BLOCK + 1)
        if not blocks.size or not places.size:
            return np.zeros_like(a)
        wanted = self.span(blocks, blocks + BLOCK) ^ block_pair.astype(np.uint64) * _PAIR_SALT
        order = np.argsort(wanted)
        wanted = wanted[order]
        hits, matches = [], []
        for at in range(0, places.size, BATCH_CHARS):
            part = slice(at, at + BATCH_CHARS)
            sought = self.span(places[part], places[part] + BLOCK) ^ pair[part].astype(np.uint64) * _PAIR_SALT
            slot = np.minimum(np.searchsorted(wanted, sought), wanted.size - 1)
            found = np.flatnonzero(wanted[slot] == sought)
            hits.append(found + at)
            matches.append(order[slot[found]])
        hit, match = np.concatenate(hits), np.concatenate(matches)
        # In repetitive text every place hits; of a run of hits, one a block and the last cover the same characters.
        fresh = np.diff(hit, prepend=-2) != 1
        run_start = np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
        kept = ((np.arange(hit.size) - run_start) % BLOCK == 0) | np.append(fresh[1:], True)
        x, y, owner = places[hit[kept]], blocks[match[kept]], pair[hit[kept]]
        after = self.extension(x, y, np.minimum(a_end[owner] - x, b_end[owner] - y))
        before = self.extension(x, y, np.minimum(x - a[owner], y - b[owner]), back=True)

        def covered(place: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
            offset = np.cumsum(end - start + 1) - (end - start + 1)
            at = place - start[owner] + offset[owner]
            size = int(offset[-1] + end[-1] - start[-1] + 2)
            depth = np.cumsum(np.bincount(at - before, minlength=size) - np.bincount(at + after, minlength=size))
            total = np.concatenate([[0], np.cumsum(depth > 0)])
            return total[offset + end - start] - total[offset]

        return np.minimum(covered(x, a, a_end), covered(y, b, b_end))


def _batches(rows: list[tuple[str, ...]]) -> Iterator[list[tuple[str, ...]]]:
    """Consecutive rows with at most ``BATCH_CHARS`` characters, or one longer row."""
    held, size = [], 0
    for row in rows:
        chars = sum(map(len, row))
        if held and size + chars > BATCH_CHARS:
            yield held
            held, size = [], 0
        held.append(row)
        size += chars
    if held:
        yield held


def compare_texts(rows: DataFrame, text_col: str = "text", others: Sequence[str] = (), keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Fingerprint of every row's text, and its likeness to the texts in the columns ``others``.

    Returns the columns ``keep`` unchanged, ``n_chars`` (code points), ``fingerprint``, and for each other column
    ``c`` its ``c_fingerprint`` and ``c_likeness`` (0 to 1; 1 for equal texts, two empty ones included).

    A null text is an empty one.  Repeated rows are kept, and equal texts have equal fingerprints in every run.
    Columns not named are not read.  A batch takes about 60 bytes a character, a long text as much by itself.
    """
    keep, texts = list(keep), [text_col, *others]
    fields = [f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep] + ["n_chars long", "fingerprint string"]
    fields += [f"`{c}_fingerprint` string, `{c}_likeness` double" for c in others]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            columns = [[t or "" for t in batch.column(len(keep) + i).to_pylist()] for i in range(len(texts))]
            for part in _batches(list(zip(*columns))):
                number = {t: i for i, t in enumerate(dict.fromkeys(t for row in part for t in row))}
                hashes = PrefixHashes(list(number))
                prints = hashes.fingerprints()
                which = [np.fromiter((number[row[i]] for row in part), np.int64, len(part)) for i in range(len(texts))]
                result = [c.slice(done, len(part)) for c in batch.columns[: len(keep)]]
                result += [pa.array(list(map(len, (row[0] for row in part))), pa.int64()), pa.array([prints[i] for i in which[0]], pa.string())]
                for other in which[1:]:
                    result += [pa.array([prints[i] for i in other], pa.string()), pa.array(hashes.likeness(which[0], other))]
                done += len(part)
                names = [*keep, "n_chars", "fingerprint", *(f"{c}_{part_name}" for c in others for part_name in ("fingerprint", "likeness"))]
                yield pa.RecordBatch.from_arrays(result, names)

    return rows.select(*keep, *texts).mapInArrow(run, ", ".join(fields))
