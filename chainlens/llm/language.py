"""Language of documents by error-correcting output codes.

Every language gets a codeword of bits.  One binary classifier per bit tells,
from character n-grams, whether the text's language has that bit set; decoding
chooses the language whose codeword loses least, weighing each bit by how well
its classifier separates the languages.  A few wrong bits are thus corrected,
and a close second shows that a text is ambiguous.

The classifiers need only n-gram counts per language.  Tasks count, Spark adds
the counts up, and all labelled documents take part.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.llm.common import text_or_empty

UNKNOWN = "und"
ORDERS = (1, 2, 3)
#: Hashed n-grams per order.
BUCKETS = 1 << 13
#: Up to this many languages every way to part them gets a bit; beyond, bits are drawn at random.
EXHAUSTIVE = 5
#: n-grams after which more text adds no confidence, and how fast confidence grows until then.
FULL_EVIDENCE, SHARPNESS = 60, 12.0
#: Lead of the best language over the second, in probability, below which a text is ambiguous.
CLEAR_LEAD = 0.3
_CHUNK = 1 << 18

_letters: np.ndarray | None = None


def _letter_table() -> np.ndarray:
    """Lower-case letter for each code point (the first, where there are several), or a space."""
    global _letters
    if _letters is None:
        _letters = np.full(sys.maxunicode + 1, 0x20, np.uint32)
        for code in range(len(_letters)):
            c = chr(code)
            if unicodedata.category(c)[0] in "LM":
                _letters[code] = ord(c.lower()[0])
    return _letters


def ngrams(text: str) -> Iterator[np.ndarray]:
    """Hashed n-grams of the letters of a text, in chunks; runs of anything else count as one space."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    for i in range(0, len(codes), _CHUNK):
        c = _letter_table()[codes[i:i + _CHUNK]]
        c = np.r_[np.uint32(32), c, np.uint32(32)]
        c = c[np.r_[True, (c[1:] != 32) | (c[:-1] != 32)]]
        if len(c) < 3:
            continue
        h = np.zeros(len(c), np.uint32)
        for k, order in enumerate(ORDERS):
            h = (h[:len(c) - order + 1] + c[order - 1:]) * np.uint32(0x9E3779B1)
            h ^= h >> np.uint32(15)
            yield (h & np.uint32(BUCKETS - 1)) + np.uint32(k * BUCKETS)


def codewords(count: int) -> np.ndarray:
    """One row of +1 and -1 per language."""
    if count <= EXHAUSTIVE:
        bits = (np.arange(1, 1 << max(0, count - 1))[None, :] >> np.arange(count)[:, None]) & 1
        return np.where(bits, 1, -1)
    rng, best, far = np.random.default_rng(0), None, -1
    for _ in range(200):
        code = rng.choice([-1, 1], (count, int(np.ceil(10 * np.log2(count)))))
        apart = (code[:, None] != code[None]).sum(2) + np.eye(count, dtype=int) * code.shape[1]
        if apart.min() > far:
            best, far = code, apart.min()
    return best


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray  # languages x bits
    weights: np.ndarray  # n-grams x bits: log odds of the bit
    trust: np.ndarray  # weight of each bit's loss

    @classmethod
    def from_counts(cls, counts: dict[str, np.ndarray]) -> LanguageModel:
        """counts: language -> occurrences of each hashed n-gram."""
        languages = sorted(counts)
        code = codewords(len(languages))
        share = np.array([counts[x] + 0.5 for x in languages]).reshape(len(languages), len(ORDERS) * BUCKETS)
        for k in range(len(ORDERS)):
            part = share[:, k * BUCKETS:(k + 1) * BUCKETS]
            part /= part.sum(1, keepdims=True)
        ones, zeros = np.maximum(code, 0), np.maximum(-code, 0)
        odds = np.log((share.T @ ones) / ones.sum(0)) - np.log((share.T @ zeros) / zeros.sum(0))
        margin = (share @ odds) / len(ORDERS) * code  # what each language's typical text gives for each bit
        trust = np.clip(margin.min(0), 1e-3, None) if code.size else np.ones(0)
        return cls(languages, code, odds.astype(np.float32), trust / max(trust.sum(), 1e-9))

    def predict(self, text: str) -> tuple[str, float, bool]:
        """Language, probability, and whether another language comes close.  Accents alone are no letters."""
        if not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, True
        total, n = np.zeros(self.code.shape[1]), 0
        for h in ngrams(text):
            total += self.weights[h].sum(0)
            n += len(h)
        if not n or not self.languages:
            return UNKNOWN, 0.0, True
        margin = total / n * self.code
        loss = (np.log1p(np.exp(-4 * margin)) * self.trust).sum(1)
        p = np.exp(-SHARPNESS * min(1.0, n / len(ORDERS) / FULL_EVIDENCE) * (loss - loss.min()))
        p /= p.sum()
        best = int(p.argmax())
        second = np.partition(p, -2)[-2] if len(p) > 1 else 0.0
        return self.languages[best], float(p[best]), bool(p[best] - second < CLEAR_LEAD)


def fit(docs: DataFrame) -> LanguageModel:
    """Learn from the rows of docs (text, lang) whose lang is known."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = counts.setdefault(lang, np.zeros(len(ORDERS) * BUCKETS, np.int64))
                for h in ngrams(text.as_py()):
                    own += np.bincount(h, minlength=len(own))
        for lang, own in counts.items():
            seen = np.flatnonzero(own)
            yield pa.record_batch({"lang": pa.array([lang] * len(seen), pa.string()), "gram": seen.astype(np.int32),
                                   "n": own[seen]})

    known = docs.where("lang is not null and text is not null").select("lang", "text")
    rows = known.mapInArrow(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counts: dict[str, np.ndarray] = {}
    for r in rows.groupBy("lang").agg(F.collect_list("gram").alias("grams"), F.collect_list("n").alias("n")).collect():
        counts[r.lang] = np.zeros(len(ORDERS) * BUCKETS)
        counts[r.lang][r.grams] = r.n
    return LanguageModel.from_counts(counts)


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score (0 to 1) and ambiguous for every row of docs (doc_id, text), from the whole text.

    A null text and one without letters are "und" with score 0.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(t.as_py()) for t in batch.column(1)]
            lang, score, close = zip(*found) if found else ((), (), ())
            yield pa.record_batch({"doc_id": batch.column(0), "lang_pred": pa.array(lang, pa.string()),
                                   "score": pa.array(score, pa.float64()), "ambiguous": pa.array(close, pa.bool_())})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    return texts.mapInArrow(predict, "doc_id long, lang_pred string, score double, ambiguous boolean")
