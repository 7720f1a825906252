"""Toxicity scores of texts, seen through disguised spelling.

Noisy channel: a disguised word (digits and symbols for letters, letters spaced out or repeated)
is a lattice of the characters it may stand for.  A character trigram model counted over the
whole corpus weighs the paths, and Viterbi decoding restores the likeliest one.  Words without
disguise have one path and stay as they are.

The restored words are scored with terms learned from labelled documents: a word or a word
beginning that most often stands in toxic documents.  A document's strongest terms go into a small logistic model.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.session import StateStore

#: Labelled documents that the terms and the logistic model are learned from, chosen by a hash of the id.
TRAINING_ROWS = 20_000
#: A term must occur in this share of the toxic training documents, and in three of them.
MIN_SUPPORT = 0.01
_BEGINNINGS = range(4, 9)
_KNOWN_WORDS = 500_000
#: Cost of a word boundary among letters that were spaced out, in log probability.
_SPACED_GAP_COST = 2.0

#: What a character may stand for in disguised spelling.
_STANDS_FOR = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "bg", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e",
}
_FILLERS = set("*._-~'`^")
_EDGES = "\"'.,;:?!()[]{}<>«»…"
_LETTERS = re.compile(r"[^\W\d_]+")
_SIGNS = re.compile(r"[\d@$!|+(€*._~^-]")
_TRIPLED = re.compile(r"(.)\1\1")
_SYMBOL_TAIL = re.compile(r"([^\w\s])\1+$")

#: Symbols of the character model: 0 for a gap, a to z, and one for every other letter.
_OTHER = 27
_CODES = bytes(_OTHER if b > 127 else b - 96 if 97 <= b <= 122 else b - 64 if 65 <= b <= 90 else 0 for b in range(256))


def _code(c: str) -> int:
    return ord(c) - 96 if "a" <= c <= "z" else _OTHER if c.isalpha() else 0


def count_trigrams(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(gram, n)``: how often each character trigram occurs in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(28**3, np.int64)
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                codes = np.frombuffer(b"\0\0" + (text or b"").translate(_CODES) + b"\0", np.uint8).astype(np.int32)
                total += np.bincount(codes[:-2] * 784 + codes[1:-1] * 28 + codes[2:], minlength=28**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"gram": pa.array(seen, pa.int64()), "n": pa.array(total[seen], pa.int64())})

    return docs.select(text_col).mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))



def _spaced_out(tokens: list[str]) -> Iterator[str]:
    """Runs of three or more characters that stand alone, joined.  Punctuation around a character does not
    count, but ends the run if the character before had none: ``s o. I`` is two runs, ``s. o. I.`` is one."""
    letters = {t: t if len(t) == 1 else t.strip(_EDGES) for t in set(tokens) if len(t) == 1 or (t[0] in _EDGES or t[1] in _EDGES) and len(t.strip(_EDGES)) == 1}
    run, ended, last = "", True, -1
    for at in (*[k for k, t in enumerate(tokens) if t in letters], len(tokens) + 1):
        if at != last + 1:
            if _is_spaced_word(run):
                yield run
            run, ended = "", True
        if at < len(tokens):
            run += letters[tokens[at]]
            stops = tokens[at][-1] != run[-1]
            if stops and not ended and _is_spaced_word(run):
                yield run
                run = ""
            ended, last = stops or not run, at


def _is_spaced_word(run: str) -> bool:
    return len(run) > 3 or len(run) == 3 and bool(_LETTERS.search(run))


class Restorer:
    """Restores disguised words under a character trigram model (log probabilities, 28 x 28 x 28)."""

    def __init__(self, log_probability: np.ndarray):
        self._log = log_probability.tolist()
        self._known: dict[str, tuple[str, ...]] = {}

    def decode(self, disguised: str, gap_cost: float = 8.0) -> str:
        """The likeliest reading of a disguised string; it may fall into several words, each further one at ``gap_cost``."""
        # A path is its last character and the path before it, so that states share their beginnings.
        best: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
        last = ""
        for c in disguised:
            options = _STANDS_FOR.get(c) or (c if c.isalpha() else "")
            if not options and c not in _FILLERS:
                options = " "
            following: dict[tuple[int, int], tuple[float, tuple | None]] = {}

            def offer(state: tuple[int, int], score: float, path: tuple | None) -> None:
                if state not in following or following[state][0] < score:
                    following[state] = score, path

            for (a, b), (score, path) in best.items():
                if not options or c == last:
                    offer((a, b), score - (2.0 if options else 0.0), path)
                for o in options:
                    k = _code(o)
                    offer((b, k), score + self._log[a][b][k], (o, path))
                    if b and k:
                        offer((0, k), score - gap_cost + self._log[a][b][0] + self._log[b][0][k], (" " + o, path))
            best, last = following, c
        _, path = max(((score + self._log[a][b][0], path) for (a, b), (score, path) in best.items()), key=lambda end: end[0])
        read = []
        while path:
            said, path = path
            read.append(said)
        return "".join(reversed(read))

    def words(self, text: str) -> set[str]:
        """The distinct restored words of a text, lower-cased."""
        tokens = text.lower().split()
        known = self._known
        if len(known) > _KNOWN_WORDS:
            known.clear()
        found: set[str] = set()
        for token in set(tokens):
            restored = known.get(token)
            if restored is None:
                restored = known[token] = self._restore(token)
            found.update(restored)
        for spaced in _spaced_out(tokens):
            found.update(self.decode(spaced, _SPACED_GAP_COST).split())
            found.update(self.decode(spaced).split())
        return found

    def _restore(self, token: str) -> tuple[str, ...]:
        core = _SYMBOL_TAIL.sub("", token.strip(_EDGES))
        if _LETTERS.search(core) and _SIGNS.search(core) or _TRIPLED.search(core):
            return (*self.decode(core).split(), *_LETTERS.findall(core))
        return tuple(_LETTERS.findall(core))


def _terms(word: str) -> list[str]:
    return [word + "$", *(word[:k] for k in _BEGINNINGS if len(word) > k)]


def _evidence(words: set[str], weights: dict[str, float], cache: dict[str, float]) -> tuple[float, float]:
    """The strongest term weight of a text and the sum of the next three, one term a word."""
    found = []
    for w in words:
        weight = cache.get(w)
        if weight is None:
            weight = cache[w] = max((weights.get(t, 0.0) for t in _terms(w)), default=0.0)
        if weight:
            found.append(weight)
    found.sort(reverse=True)
    return (found[0] if found else 0.0), sum(found[1:4])


def _log_probabilities(counts: DataFrame) -> np.ndarray:
    n = np.zeros(28**3)
    for r in counts.collect():
        n[r.gram] = r.n
    n = n.reshape(28, 28, 28)
    pairs = n.sum(axis=0) + 0.1
    backed = pairs / pairs.sum(axis=1, keepdims=True)
    return np.log((n + 2 * backed) / (n.sum(axis=2, keepdims=True) + 2))


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    b = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ b))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(b.size)
        b += np.linalg.solve(curve, x.T @ (y - p) - 0.1 * b)
    return b


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    training_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """``(id_col, score, predicted)`` for every row of ``docs``: 0 to 1, and 1 from 0.5 on.

    ``labels`` names the documents to learn from, by ``id_col``; only their texts and ``label_col`` are
    used.  Null and empty texts get the score of a text without evidence.  Without a toxic label every score is 0.
    """
    spark = docs.sparkSession
    store = StateStore(spark, "toxicity")
    id_type = docs.schema[id_col].dataType.simpleString()
    log_probability = _log_probabilities(count_trigrams(docs, text_col))
    chosen = (
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("_id"), (F.col(label_col) == 1).alias("toxic"))
        .orderBy(F.xxhash64("_id"), "_id", "toxic")
        .limit(training_rows)
        .dropDuplicates(["_id"])
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(log_probability)
        for batch in batches:
            words = [sorted(restorer.words(t or "")) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.list_(pa.string()))], ["toxic", "words"])

    training = store.keep(
        docs.select(id_col, text_col).join(F.broadcast(chosen), F.col(id_col) == F.col("_id")).select("toxic", text_col)
        .mapInArrow(read, "toxic boolean, words array<string>"),
        "training",
    )

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {True: Counter(), False: Counter()}
        for batch in batches:
            for toxic, words in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts[toxic].update({t for w in words for t in _terms(w)})
        for toxic, found in counts.items():
            columns = pa.array(list(found), pa.string()), pa.array([toxic] * len(found), pa.bool_()), pa.array(list(found.values()), pa.int64())
            yield pa.RecordBatch.from_arrays(list(columns), ["term", "toxic", "n"])

    sizes = training.agg(F.count_if("toxic").alias("toxic"), F.count(F.lit(1)).alias("all")).first()
    if not sizes["toxic"]:
        return docs.select(id_col, F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    share = sizes["toxic"] / sizes["all"]
    per_term = training.mapInArrow(tally, "term string, toxic boolean, n long").groupBy("term").agg(
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("bad"), F.sum("n").alias("n")
    )
    purity = (F.col("bad") + 2 * share) / (F.col("n") + 2)
    learned = per_term.where((F.col("bad") >= max(3, math.ceil(MIN_SUPPORT * sizes["toxic"]))) & (purity > 0.5))
    weights = {r.term: math.log(r.p / (1 - r.p)) for r in learned.select("term", purity.alias("p")).collect()}

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_evidence(set(w), weights, {}) for w in batch.column(1).to_pylist()]
            top, more = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(top, pa.float64()), pa.array(more, pa.float64())], ["toxic", "top", "more"])

    seen = training.mapInArrow(weigh, "toxic boolean, top double, more double").toPandas()
    x = np.column_stack([np.ones(len(seen)), seen["top"], seen["more"]])
    model = _fit_logistic(x, seen["toxic"].to_numpy(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(log_probability)
        cache: dict[str, float] = {}
        for batch in batches:
            out = []
            for text in batch.column(1).to_pylist():
                if len(cache) > _KNOWN_WORDS:
                    cache.clear()
                out.append((1.0, *_evidence(restorer.words(text or ""), weights, cache)))
            p = 1 / (1 + np.exp(-np.array(out).reshape(-1, 3) @ model))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(p), pa.array((p >= 0.5).astype(np.int32))], [id_col, "score", "predicted"])

    return docs.select(id_col, text_col).mapInArrow(score, f"`{id_col}` {id_type}, score double, predicted int")
