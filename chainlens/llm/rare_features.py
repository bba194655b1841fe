"""Fingerprints of texts made of their least probable byte sequences, which tell how much two texts share.

Every run of RUN neighbouring windows of WINDOW bytes gives one feature: the window whose entropy
is rarest in the corpus, where equally rare ones are told apart by a hash of their bytes.  The choice
depends on nothing but these bytes, so a passage keeps its features wherever it stands.  Features go
into a chain of Bloom filters, FEATURES to each, in the order of the text.  Two fingerprints are
compared filter by filter: the bits in common, less what chance gives, as a share of the most possible.

The corpus enters by one table of fixed size, the rank of each level of entropy, counted over all
windows of all texts.  Fingerprints are comparable only if made with the same table.

Defined results for odd rows:
- a null text counts as empty, and the fingerprint of an empty text is the empty string;
- a text shorter than a window is filled up with zero bytes;
- very long texts are read in overlapping pieces, which changes nothing in the result;
- a text of nearly the same bytes throughout has few features, in the extreme a single one;
- two empty texts have likeness 1, an empty and another text 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of a window, and neighbouring windows of which the rarest is a feature (a power of two).
WINDOW, RUN = 16, 16
#: Levels into which entropies fall.  Windows below LEAST_ENTROPY bits a byte, such as ruled lines, are chosen last.
LEVELS, LEAST_ENTROPY = 1000, 1.5
#: Features that share a Bloom filter, its bits, and bits set by a feature.
FEATURES, FILTER_BITS, HASHES = 256, 2048, 4
#: Bytes worked on at once; each takes some 60 bytes of memory meanwhile.
BYTES_AT_ONCE = 1 << 19
#: Rows whose texts a task holds as Python strings.
ROWS_AT_ONCE = 500

_ODD = np.uint64(0x9E3779B97F4A7C15)
_NONE = np.uint64(2**64 - 1)
_UNIT = 1 << 16


@cache
def _entropy_steps() -> np.ndarray:
    """By how much c log2 c grows from c - 1 to c, in whole units, so that sums do not depend on their order."""
    c = np.arange(1, WINDOW + 1)
    return np.diff(np.rint(c * np.log2(c) * _UNIT).astype(np.int64), prepend=[0, 0])


@cache
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2^64."""
    inverse = pow(int(_ODD), -1, 2**64)
    grow = lambda base: np.multiply.accumulate(np.r_[np.uint64(1), np.full(length, base, np.uint64)])
    return grow(_ODD), grow(np.uint64(inverse))


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """The level of entropy of every window of data."""
    before, after = np.ones(len(data), np.uint8), np.ones(len(data), np.uint8)
    for k in range(1, WINDOW):
        same = data[k:] == data[:-k]
        before[k:] += same
        after[:-k] += same
    step = _entropy_steps()
    first = step.cumsum()[np.bincount(data[:WINDOW])].sum()
    changes = step[before[WINDOW:]] - step[after[:-WINDOW]]
    ordered = first + np.r_[0, changes].cumsum()
    most = int(WINDOW * np.log2(WINDOW) * _UNIT)
    return (most - ordered).clip(0) * (LEVELS - 1) // most


def window_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the bytes of every window, whatever its place in data."""
    up, down = _powers(BYTES_AT_ONCE * 2)
    if len(data) > BYTES_AT_ONCE * 2:
        raise ValueError("too many bytes at once")
    sums = np.r_[np.uint64(0), ((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)]).cumsum(dtype=np.uint64)]
    h = (sums[WINDOW:] - sums[:-WINDOW]) * down[:len(data) - WINDOW + 1]
    return (h ^ (h >> np.uint64(31))) * _ODD


def _pieces(texts: Iterator[str], overlap: int) -> Iterator[tuple[int, bytes]]:
    """(number of the text, bytes) of each text, in pieces that share overlap bytes with the one before."""
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "replace")
        if data:
            data = data.ljust(WINDOW, b"\0")
            for start in range(0, max(1, len(data) - overlap), BYTES_AT_ONCE - overlap):
                yield i, data[start:start + BYTES_AT_ONCE]


def _together(pieces: Iterator[tuple[int, bytes]]) -> Iterator[tuple[np.ndarray, list[tuple[int, int, int]]]]:
    """Many pieces in one array, a run apart, with (number of the text, start, windows) of each."""
    held, places, size = [], [], 0
    for i, data in pieces:
        if size and size + len(data) + RUN > BYTES_AT_ONCE * 2:
            yield np.frombuffer(b"".join(held), np.uint8), places
            held, places, size = [], [], 0
        places.append((i, size, len(data) - WINDOW + 1))
        held += [data, bytes(RUN)]
        size += len(data) + RUN
    if held:
        yield np.frombuffer(b"".join(held), np.uint8), places


def _inside(places: list[tuple[int, int, int]], size: int) -> np.ndarray:
    """Whether a window lies within one piece."""
    edges = np.zeros(size + 1, np.int8)
    edges[[start for _, start, _ in places]] = 1
    edges[[start + windows for _, start, windows in places]] = -1
    return edges[:size].cumsum(dtype=np.int8).astype(bool)


def features(texts: list[str], ranks: np.ndarray) -> list[np.ndarray]:
    """The distinct features of every text, in order."""
    found: list[list[np.ndarray]] = [[] for _ in texts]
    for data, places in _together(_pieces(texts, WINDOW + RUN - 2)):
        key = (ranks[entropy_levels(data)] << np.uint64(52)) | (window_hashes(data) >> np.uint64(12))
        key[~_inside(places, len(key))] = _NONE
        step = 1
        while step < RUN:
            np.minimum(key[:-step], key[step:], out=key[:-step])
            step *= 2
        for i, start, windows in places:
            runs = key[start:start + max(1, windows - RUN + 1)]
            found[i].append(runs[:1])
            found[i].append(runs[1:][runs[1:] != runs[:-1]])
    return [np.array(list(dict.fromkeys(np.concatenate(f).tolist())) if f else [], np.uint64) for f in found]


def fingerprint(feature: np.ndarray) -> str:
    """The chain of Bloom filters that holds features, in hexadecimal digits."""
    filters = np.zeros(-(-len(feature) // FEATURES) * FILTER_BITS, np.uint8)
    first = np.arange(len(feature)) // FEATURES * FILTER_BITS
    mixed = feature * _ODD
    mixed ^= mixed >> np.uint64(29)
    for k in range(HASHES):
        bit = (mixed >> np.uint64(k * (FILTER_BITS.bit_length() - 1))) & np.uint64(FILTER_BITS - 1)
        filters[first + bit.view(np.int64)] = 1
    return np.packbits(filters).tobytes().hex()


def likeness(a: str, b: str) -> float:
    """From 0 (no more in common than by chance) to 1 (equal): the mean over the filters of both, weighted by their bits."""
    if a == b or not (a and b):
        return float(a == b)
    x, y = (np.frombuffer(bytes.fromhex(f), np.uint64).reshape(-1, FILTER_BITS // 64) for f in (a, b))
    m, n = (np.bitwise_count(f).sum(axis=1, dtype=np.int64) for f in (x, y))
    best_x, best_y = np.zeros(len(x)), np.zeros(len(y))
    for i, row in enumerate(x):
        common = np.bitwise_count(row & y).sum(axis=1, dtype=np.int64)
        chance = m[i] * n / FILTER_BITS
        alike = (common - chance) / ((m[i] + n) / 2 - chance)
        best_x[i] = alike.max()
        best_y = np.maximum(best_y, alike)
    return float(np.clip((best_x.clip(0) @ m + best_y @ n) / (m.sum() + n.sum()), 0, 1))


def learn_ranks(docs: DataFrame, text: str = "text") -> np.ndarray:
    """The rank of each level of entropy, the rarest first, over all windows of the text column."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(LEVELS, np.int64)
        for batch in batches:
            for data, places in _together(_pieces((t.as_py() or "" for t in batch.column(0)), WINDOW - 1)):
                levels = entropy_levels(data)
                seen += np.bincount(levels[_inside(places, len(levels))], minlength=LEVELS)
        yield pa.record_batch({"level": np.flatnonzero(seen), "n": seen[seen > 0]})

    windows = np.zeros(LEVELS, np.int64)
    for r in docs.select(text).mapInArrow(count, "level long, n long").groupBy("level").agg(F.sum("n").alias("n")).collect():
        windows[r.level] = r.n
    weak = np.arange(LEVELS) < LEAST_ENTROPY / np.log2(WINDOW) * LEVELS
    ranks = np.empty(LEVELS, np.uint64)
    ranks[np.lexsort((windows, weak))] = np.arange(LEVELS)
    return ranks


def fingerprint_texts(df: DataFrame, ranks: np.ndarray, columns: dict[str, str],
                      compare: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Replace text columns of df by their fingerprints; columns maps each text column to the new name.

    compare names further columns: the likeness of two of the fingerprints each.
    """
    others = [f for f in df.schema.fields if f.name not in columns]
    compare = compare or {}

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                made = {new: [fingerprint(f) for f in features([t.as_py() or "" for t in batch.column(i)], ranks)]
                        for i, new in enumerate(columns.values())}
                near = {new: pa.array(map(likeness, made[a], made[b]), pa.float64()) for new, (a, b) in compare.items()}
                kept = {f.name: batch.column(len(columns) + i) for i, f in enumerate(others)}
                yield pa.record_batch(kept | {new: pa.array(v, pa.string()) for new, v in made.items()} | near)

    clash = {f.name for f in others} & {*columns.values(), *compare}
    if clash:
        raise ValueError(f"columns {sorted(clash)} exist already")
    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in others]
    schema += [f"`{n}` string" for n in columns.values()] + [f"`{n}` double" for n in compare]
    return df.select(*columns, *[f.name for f in others]).mapInArrow(compute, ", ".join(schema))
