"""Repeated-passage removal against a brute-force search of every window."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import zstandard

from chainlens.llm import jobs, passages


def _expected(rows, window):
    """rows: (doc_id, text), unique ids.  Returns doc_id -> (words, removed, digest of the rest)."""
    first, out = set(), {}
    for doc_id, text in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        kept = [True] * len(words)
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            if key in first:
                kept[i:i + window] = [False] * window
            first.add(key)
        rest = " ".join(w for w, k in zip(words, kept) if k)
        out[doc_id] = (len(words), kept.count(False), hashlib.sha256(rest.encode()).hexdigest())
    return out


def _got(result):
    return {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in result.collect()}


def test_whole_table(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text").collect()
    assert _got(jobs.documents_without_repeats(spark, f"{data_root}/sf0.01")) == _expected(map(tuple, rows), 20)


@pytest.mark.parametrize("window", [3, 7, 20])
def test_small_alphabet(spark, window, monkeypatch):
    """Few different words give repeats within documents, overlaps and very common prefixes."""
    rng = random.Random(window)
    rows = [(i, " ".join(rng.choice("ab" if i % 3 else "abcdefgh") for _ in range(rng.randrange(60)))) for i in range(150)]
    rows += [(200, "x " * 300), (201, None), (202, "\x1c  y\x0bz"), (203, rows[5][1]), (-4, rows[7][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert _got(passages.drop_repeated_passages(docs, window)) == _expected(rows, window)


def test_windows_around_a_common_phrase_are_spread(spark, monkeypatch):
    """A phrase that is the anchor of nearly every window must not bring them all into one group."""
    rng = random.Random(8)
    phrases = [[str(rng.random()).encode() for _ in range(passages.ANCHOR)] for _ in range(20_000)]
    phrase = min(phrases, key=lambda p: passages._anchors(passages.word_hashes(p), passages.ANCHOR)[0])
    words = lambda n: " ".join(str(rng.randrange(10**6)) for _ in range(n))
    rows = [(i, f"{words(14)} {b' '.join(phrase).decode()} {words(14)}") for i in range(400)]
    rows += [(i + 400, text + " end") for i, text in rows[:50]]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    monkeypatch.setattr(passages, "GROUP_WINDOWS", 100)
    sizes = Counter()
    for r in passages.grouped_windows(docs.selectExpr("doc_id", "crc32(text) row_key", "text"), 20).where("not cut").collect():
        sizes[r.bucket] += int(np.frombuffer(zstandard.ZstdDecompressor().decompress(r.windows), "<i8").sum())
    assert sum(sizes.values()) >= 6000 and max(sizes.values()) < 400
    assert _got(passages.drop_repeated_passages(docs, 20)) == _expected(rows, 20)


def test_odd_rows(spark):
    text = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(1, text, 0), (1, text, 0), (2, text + " end", 0), (None, "a", 0)],
                                 "doc_id long, text string, spans int")
    got = sorted((str(r.doc_id), r.n_words, r.n_removed) for r in passages.drop_repeated_passages(docs).collect())
    assert got == [("1", 30, 0), ("1", 30, 0), ("2", 31, 30), ("None", 1, 0)]
    assert passages.drop_repeated_passages(docs.limit(0)).count() == 0
