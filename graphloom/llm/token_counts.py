"""Token counts of texts under a given tokenizer, lengths only.

Texts are cut at safe boundaries: before a single space or newline that stands
between two non-blank characters.  Byte-level BPE with the usual word pattern never
forms a token across such a point, so counts of the pieces add up to the count of the
text.  Pieces repeat heavily, so each Python worker encodes a distinct piece once and
keeps its length in a table of bounded size; what is new is encoded in batches of a
fixed number of bytes, whatever the mix of short and long texts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import repeat

import pyarrow as pa
from pyspark.sql import DataFrame

BATCH_BYTES = 1 << 20
KNOWN_PIECES = 1_000_000

_CUT = re.compile(r"(?<=\S)(?=[ \n]\S)")


class PieceCounter:
    """Counts tokens of texts through a table of already encoded pieces."""

    def __init__(self, tokenizer_bytes: bytes, batch_bytes: int = BATCH_BYTES, known_pieces: int = KNOWN_PIECES):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._encoder = Tokenizer.from_buffer(tokenizer_bytes)
        self._encoder.no_truncation()
        self._encoder.no_padding()
        self._batch_bytes = batch_bytes
        self._known_pieces = known_pieces
        self._length: dict[str, int] = {"": 0}

    def _learn(self, pieces: list[str]) -> None:
        batch: list[str] = []
        size = 0
        for piece in pieces:
            batch.append(piece)
            size += len(piece) + 16
            if size >= self._batch_bytes:
                self._encode(batch)
                batch, size = [], 0
        if batch:
            self._encode(batch)

    def _encode(self, batch: list[str]) -> None:
        found = self._encoder.encode_batch_fast(batch, add_special_tokens=False)
        self._length.update(zip(batch, map(len, found)))

    def count(self, text: str) -> int:
        pieces = _CUT.split(text)
        known = self._length
        new = [p for p in dict.fromkeys(pieces) if p not in known]
        if new:
            if len(known) + len(new) > self._known_pieces:
                known.clear()
                new = list(dict.fromkeys(pieces))
            self._learn(new)
        return sum(map(known.__getitem__, pieces))


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_tokens: int = 1024,
) -> DataFrame:
    """``(id_col, n_bytes, n_tokens, over_limit)`` for every row; null texts count as empty.

    ``tokenizer_file`` is a ``tokenizers`` JSON file of a byte-level BPE.  It is read once
    on the submitting machine and travels with the tasks, so executors need no copy.  No
    begin, end or padding tokens are counted and nothing is truncated.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    with open(tokenizer_file, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _worker_counter(tokenizer_file, shared)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            sizes = pa.array((len(t.encode("utf-8", "surrogatepass")) for t in texts), pa.int64())
            counts = list(map(counter.count, texts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), sizes, pa.array(counts, pa.int64()), pa.array([n > m for n, m in zip(counts, repeat(max_tokens))], pa.bool_())],
                [id_col, "n_bytes", "n_tokens", "over_limit"],
            )

    schema = f"`{id_col}` {id_type}, n_bytes long, n_tokens long, over_limit boolean"
    return docs.select(id_col, text_col).mapInArrow(run, schema)


_counters: dict[str, PieceCounter] = {}


def _worker_counter(name: str, shared) -> PieceCounter:
    """One counter per worker process, kept between tasks."""
    if name not in _counters:
        _counters[name] = PieceCounter(shared.value)
    return _counters[name]
