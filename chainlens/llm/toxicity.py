"""Toxicity of documents by a weighted lexicon.

Texts are folded first: case, look-alike letters of other scripts, full-width
and mathematical letters, and digits or signs that stand in for letters.  An
Aho-Corasick automaton then finds the word beginnings of the lexicon; where an
exception phrase starts at the same place, the longer match wins and counts
nothing.  The sum of weights and its share of the words become a probability.

The lexicon holds a few stated words and those word beginnings that labelled
toxic documents use far more often than others.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.llm.common import text_or_empty
from chainlens.llm.sampling import bounded_sample

#: Insults that count before anything is learned.
SEED_WORDS = ("idiot", "moron", "imbecile", "stupid", "loser", "scum", "trash", "pathetic", "worthless", "disgusting")
SEED_WEIGHT = 3.0
#: Harmless phrases that begin like an entry.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "class clown", "clown fish", "pond scum")

#: Letters of other scripts that look like Latin ones.
LOOKALIKES = dict(zip("асеорхуіјѕԁɡһԛԝӏαορνικτ", "aceopxyijsdghqwlaopvikt"))
#: Digits and signs written for letters.
STAND_INS = dict(zip("013457@$", "oieastas"))

#: Labelled documents used per label: half to choose the lexicon, half to calibrate the score.
SAMPLE_PER_LABEL = 4_000
PREFIX_SIZES = range(4, 11)
#: An entry begins words of at least this share of the toxic sample, and this many of its documents.
LEAST_SHARE, LEAST_DOCS = 0.004, 5
#: Smallest log odds of an entry between toxic and other documents.
LEAST_LOG_ODDS = 2.5


@lru_cache(maxsize=1)
def _fold_table() -> np.ndarray:
    """For each code point its folded letter; anything else becomes a space, signs for letters stay."""
    table = np.full(0x20000, 0x20, np.uint32)
    for code in range(0x21, 0x20000):
        c = unicodedata.normalize("NFKC", chr(code)).lower()
        c = LOOKALIKES.get(c, STAND_INS.get(c, c))
        if len(c) == 1 and c.isalnum():
            table[code] = ord(c)
    return table


def folded(text: str) -> str:
    """Folded words, each with a space before it."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    out = _fold_table()[np.minimum(codes, 0x1FFFF)]
    signs = np.flatnonzero((codes == ord("$")) | (codes == ord("@")))
    if len(signs):  # a sign stands for a letter only between letters
        letter = np.r_[out != 0x20, False]
        letter[signs] = False
        out[signs[~(letter[signs - 1] & letter[signs + 1])]] = 0x20
    return " " + out.tobytes().decode("utf-32-le")


@dataclass
class ToxicityModel:
    """Weights of word beginnings and the logistic function over the two measures of a text."""

    weights: dict[str, float] = field(default_factory=lambda: dict.fromkeys(SEED_WORDS, SEED_WEIGHT))
    coefficients: tuple[float, float, float] = (-3.0, 0.5, 1.0)
    exceptions: tuple[str, ...] = EXCEPTIONS

    def measure(self, texts: Iterator[str]) -> np.ndarray:
        """Per text: log of the summed weights, and log of their sum per thousand words."""
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for entry, weight in [*self.weights.items(), *((e, 0.0) for e in self.exceptions)]:
            automaton.add_word(" " + entry, weight)
        automaton.make_automaton()
        rows = []
        for text in texts:
            flat = folded(text)
            total = sum(weight for _, weight in automaton.iter_long(flat))
            words = len(flat.split()) if total else 0
            rows.append((math.log1p(total), math.log1p(1000 * total / (words + 20))))
        return np.array(rows).reshape(-1, 2)

    def score(self, texts: Iterator[str]) -> np.ndarray:
        base, total, share = self.coefficients
        x = self.measure(texts)
        return 1 / (1 + np.exp(-(base + total * x[:, 0] + share * x[:, 1])))


def _prefixes(text: str) -> set[str]:
    return {w[:n] for w in set(folded(text).split()) for n in PREFIX_SIZES if n <= len(w)}


def _document_counts(texts: DataFrame, among: frozenset[str] | None) -> DataFrame:
    """In how many texts each word beginning occurs; only those among the given ones, if any are."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                found = _prefixes(text.as_py())
                seen.update(found if among is None else found & among)
        yield pa.record_batch({"entry": pa.array(seen.keys(), pa.string()), "n": pa.array(seen.values(), pa.int64())})

    return texts.select("text").mapInArrow(count, "entry string, n long").groupBy("entry").agg(F.sum("n").alias("n"))


def choose_entries(toxic: dict[str, int], other: dict[str, int], n_toxic: int, n_other: int) -> dict[str, float]:
    """Weights (log odds) of the shortest telling word beginnings, each made as long as it can be without loss."""
    odds = {e: math.log((n + 0.5) / (n_toxic + 1)) - math.log((other.get(e, 0) + 0.5) / (n_other + 1))
            for e, n in toxic.items()}
    good = {e for e, o in odds.items() if o >= LEAST_LOG_ODDS}
    longer: dict[str, list[str]] = {}
    for e in good:
        longer.setdefault(e[:-1], []).append(e)
    chosen = {}
    for e in good:
        if e[:-1] in good:
            continue
        while same := [x for x in longer.get(e, ()) if toxic[x] == toxic[e]]:
            e = same[0]
        chosen[e] = odds[e]
    return chosen


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Newton steps for a logistic regression with a small ridge."""
    x, w = np.c_[np.ones(len(x)), x], np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(3), x.T @ (y - p) - 0.01 * w)
    return tuple(float(v) for v in w)


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from labels (doc_id, toxic) of docs, from SAMPLE_PER_LABEL documents of each label at most.

    Null labels are left out.  Without documents of both labels the stated lexicon is returned.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id") \
        .agg(F.max("toxic").cast("int").alias("label"))
    sample = bounded_sample(known, SAMPLE_PER_LABEL)
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(F.broadcast(sample), "doc_id")
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2))
    choose = texts.where(half == 0)
    sizes = {r.label: r.n for r in choose.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not (sizes.get(1) and sizes.get(0)):
        return ToxicityModel()
    least = max(LEAST_DOCS, int(LEAST_SHARE * sizes[1]))
    counts = lambda label, among: {r.entry: r.n for r in _document_counts(choose.where(F.col("label") == label), among)
                                   .where(F.col("n") >= (least if among is None else 1)).collect()}
    toxic = counts(1, None)
    chosen = choose_entries(toxic, counts(0, frozenset(toxic)), sizes[1], sizes[0])
    model = ToxicityModel(weights=dict.fromkeys(SEED_WORDS, SEED_WEIGHT) | chosen)

    def measures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = model.measure(t.as_py() for t in batch.column(1))
            yield pa.record_batch({"label": batch.column(0), "a": x[:, 0], "b": x[:, 1]})

    rows = texts.where(half == 1).select("label", "text").mapInArrow(measures, "label int, a double, b double").collect()
    if len({r.label for r in rows}) == 2:
        model.coefficients = _logistic(np.array([(r.a, r.b) for r in rows]), np.array([r.label for r in rows]))
    return model


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1) of every row of docs; a null text scores like an empty one."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"doc_id": batch.column(0), "score": model.score(t.as_py() for t in batch.column(1))})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    return texts.mapInArrow(score, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of docs that score below threshold, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            yield batch.filter(pa.array(model.score(t.as_py() or "" for t in texts) < threshold))

    return docs.mapInArrow(keep, docs.schema)
