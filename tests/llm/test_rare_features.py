"""Fingerprints of rare byte sequences, against their definition window by window."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from chainlens.llm import rare_features as rare

RANKS = np.array(random.Random(5).sample(range(rare.LEVELS), rare.LEVELS), np.uint64)


def _text(seed, words, vocabulary=3000):
    rng = random.Random(seed)
    return " ".join(format(rng.randrange(vocabulary) ** 3, "x") for _ in range(words))


def _entropy(window):
    return -sum(n / len(window) * math.log2(n / len(window)) for n in Counter(window).values())


def test_entropy_of_every_window():
    data = ("aaaa" * 20 + _text(1, 60) + "\n" * 30).encode()
    levels = rare.entropy_levels(np.frombuffer(data, np.uint8))
    expected = [_entropy(data[i:i + rare.WINDOW]) / math.log2(rare.WINDOW) * (rare.LEVELS - 1)
                for i in range(len(data) - rare.WINDOW + 1)]
    assert len(levels) == len(expected) and all(abs(a - b) <= 1.01 for a, b in zip(levels, expected))


def _slow_features(text):
    """The rarest window of every run, found one by one."""
    data = text.encode().ljust(rare.WINDOW, b"\0")
    windows = [np.frombuffer(data[i:i + rare.WINDOW], np.uint8) for i in range(len(data) - rare.WINDOW + 1)]
    keys = [int(RANKS[rare.entropy_levels(w)[0]]) << 52 | int(rare.window_hashes(w)[0]) >> 12 for w in windows]
    return list(dict.fromkeys(min(keys[i:i + rare.RUN]) for i in range(max(1, len(keys) - rare.RUN + 1))))


def test_features_are_the_rarest_windows(monkeypatch):
    texts = ["", "a", "short", _text(2, 4), "x" * 500, _text(3, 300), "", "é漢" * 40, _text(4, 9)]
    expected = [_slow_features(t) if t else [] for t in texts]
    assert [f.tolist() for f in rare.features(texts, RANKS)] == expected
    # The same where texts are cut into pieces.
    monkeypatch.setattr(rare, "BYTES_AT_ONCE", 100)
    rare._powers.cache_clear()
    assert [f.tolist() for f in rare.features(texts, RANKS)] == expected
    rare._powers.cache_clear()


def test_likeness():
    mark = lambda text: rare.fingerprint(rare.features([text], RANKS)[0])
    a, b = _text(6, 2000, 10**6), _text(7, 2000, 10**6)
    assert rare.likeness(mark(a), mark(a)) == 1 and rare.likeness(mark(a), mark(b)) < 0.05
    assert 0.4 < rare.likeness(mark(a), mark(a[:len(a) // 2] + b[:len(b) // 2])) < 0.65
    assert rare.likeness(mark(a), mark(a.replace(a[500:510], "-" * 10))) > 0.9
    assert (rare.likeness("", ""), rare.likeness("", mark(a)), rare.likeness(mark(a), "")) == (1, 0, 0)


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_documents(spark, data_root, table):
    docs = spark.read.parquet(f"{data_root}/{table}/documents.parquet").select("doc_id", "text")
    ranks = rare.learn_ranks(docs)
    assert sorted(ranks.tolist()) == list(range(rare.LEVELS))
    got = rare.fingerprint_texts(docs, ranks, {"text": "mark"}).collect()
    texts = dict(docs.collect())
    assert len(got) == len(texts)
    assert all(r.mark == rare.fingerprint(rare.features([texts[r.doc_id] or ""], ranks)[0]) for r in got)


def test_odd_rows_and_clashing_names(spark):
    rows = [(None, None, "k"), (1, "", "k"), (1, "", "k"), (2, "text", "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, mark string")
    got = rare.fingerprint_texts(docs, RANKS, {"text": "print"}, {"same": ("print", "print")})
    assert got.columns == ["doc_id", "mark", "print", "same"]
    assert sorted((r.doc_id or 0, r.print == "", r.same) for r in got.collect()) == \
        [(0, True, 1), (1, True, 1), (1, True, 1), (2, False, 1)]
    with pytest.raises(ValueError, match="mark"):
        rare.fingerprint_texts(docs, RANKS, {"text": "mark"})
    assert rare.fingerprint_texts(docs.limit(0), rare.learn_ranks(docs.limit(0)), {"text": "print"}).count() == 0
