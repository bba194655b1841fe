"""Remove passages that repeat anywhere in the corpus, by prefix-partitioned suffix trees.

A suffix starts at every word.  Only its first `window` words matter, so trees end
at that depth, and a node that deep with two or more leaves is a repeated window.

Suffixes are split into groups that fit in memory by a prefix of variable length:
the words up to and including the suffix's smallest-hashed run of ANCHOR words.
Equal windows have equal prefixes and meet in one group.  Neighbouring suffixes
mostly end their prefixes at the same anchor, so they go to the same group as one
stretch of text instead of one copy of the text each.  Where so many windows share
an anchor that their group would not fit, the prefix is the whole window.

Every task first builds the tree of its own documents.  Later occurrences found
there are settled at once and only the first one travels, so a passage that a
third of the corpus shares arrives once per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.llm.common import text_or_empty

ANCHOR = 6
#: Words on one edge of a tree.
EDGE = 4
#: Text that a task builds one tree over, and text that a group of suffixes is sized for.
TASK_BYTES, GROUP_BYTES = 6_000_000, 16_000_000
LEAST_GROUPS = 64
#: An anchor with twice as many different windows has them spread over all groups; one with fewer than these never.
GROUP_WINDOWS = 100_000

_SEGMENTS = pa.schema([("bucket", pa.int32()), ("cut", pa.bool_()), ("doc_ids", pa.binary()), ("row_keys", pa.binary()),
                       ("starts", pa.binary()), ("windows", pa.binary()), ("text", pa.binary())])
_SEGMENTS_DDL = ("bucket int, cut boolean, doc_ids binary, row_keys binary, starts binary, windows binary, text binary")
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = h * _ODD
    return h ^ (h >> np.uint64(32))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def deep_nodes(words: np.ndarray, at: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Grow the suffix tree over the suffixes of words that start at the positions `at`, down to depth words.

    Level by level, suffixes under a node are parted by their next words; a suffix left alone is a
    leaf and needs no further look.  Returns indices into `at` and the node (at full depth) of each.
    """
    leaves = np.arange(len(at))
    node = np.zeros(len(at), np.uint64)
    for low in range(0, depth, EDGE):
        if not len(leaves):
            break
        here = at[leaves]
        for word in range(low, min(low + EDGE, depth)):
            node = _mixed(node ^ words[here + word])
        order = np.argsort(node)
        node, leaves = node[order], leaves[order]
        same = node[1:] == node[:-1]
        shared = np.r_[same, False] | np.r_[False, same]
        node, leaves = node[shared], leaves[shared]
    return leaves, node


def later_occurrences(words: np.ndarray, at: np.ndarray, depth: int, rank: tuple[np.ndarray, ...]) -> np.ndarray:
    """Indices into `at` of windows that also occur earlier; rank holds the sort keys of `at`, first the weightiest."""
    leaves, node = deep_nodes(words, at, depth)
    order = np.lexsort([*(r[leaves] for r in reversed(rank)), node])
    leaves = leaves[order]
    lows, highs = _runs(node[order])
    first = np.repeat(leaves[lows[:len(leaves)]], (highs - lows)[:len(leaves)])
    after = np.zeros(len(leaves), bool)
    for r in rank:
        after |= r[leaves] != r[first]
    return leaves[after]


def _anchors(words: np.ndarray, window: int) -> np.ndarray:
    """For every window start, the smallest hash of a run of ANCHOR words inside the window."""
    run = min(ANCHOR, window)
    n = len(words) - run + 1
    h = np.zeros(n, np.uint64)
    for i in range(run):
        h = _mixed(h ^ words[i:i + n])
    width, have = window - run + 1, 1
    while have < width:
        step = min(have, width - have)
        h = np.minimum(h[:-step], h[step:])
        have += step
    return h


def _window_hashes(words: np.ndarray, window: int) -> np.ndarray:
    """For every window start, a hash of the whole window."""
    h, have = words, 1
    while have < window:
        step = min(have, window - have)
        h = _mixed(_mixed(h[:-step]) ^ h[step:])
        have += step
    return h


def _runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches in which all keys stay equal."""
    change = np.zeros(max(0, len(keys[0]) - 1), bool)
    for k in keys:
        change |= k[1:] != k[:-1]
    edges = np.flatnonzero(change) + 1
    return np.r_[0, edges].astype(np.int64), np.r_[edges, len(keys[0])].astype(np.int64)


class _Batch:
    """Documents of one task: (doc_id, key of the row, text)."""

    def __init__(self, rows: list[tuple[int, int, bytes]], window: int) -> None:
        self.window = window
        rows = sorted(rows, key=lambda r: r[:2])
        self.ids = np.array([r[0] for r in rows], np.int64)
        self.keys = np.array([r[1] for r in rows], np.uint32)
        split = [r[2].split() for r in rows]
        lengths = np.array([len(s) for s in split])
        self.words = [w for s in split for w in s]
        windows = np.maximum(lengths - window + 1, 0)
        self.doc = np.repeat(np.arange(len(windows)), windows)
        self.start = np.arange(len(self.doc)) - np.repeat(np.cumsum(windows) - windows, windows)
        self.at = (np.cumsum(lengths) - lengths)[self.doc] + self.start

    def anchor_sizes(self) -> tuple[np.ndarray, np.ndarray]:
        """Anchors and how many different windows have each."""
        if not len(self.at):
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        hashes = word_hashes(self.words)
        _, first = np.unique(_window_hashes(hashes, self.window)[self.at], return_index=True)
        return np.unique(_anchors(hashes, self.window)[self.at[first]], return_counts=True)

    def rows(self, groups: int, crowded: np.ndarray) -> Iterator[dict]:
        """Stretches of windows by group; windows with a crowded anchor are grouped by all their words."""
        doc, start, at = self.doc, self.start, self.at
        if not len(at):
            return
        hashes = word_hashes(self.words)
        later = np.zeros(len(at), bool)
        later[later_occurrences(hashes, at, self.window, (self.ids[doc], self.keys[doc], start))] = True
        anchor = _anchors(hashes, self.window)[at]
        if len(crowded):
            anchor = np.where(np.isin(anchor, crowded), _window_hashes(hashes, self.window)[at], anchor)
        a, b = _runs(doc, later, np.where(later, 0, anchor))
        cut = later[a]
        bucket = np.where(cut, self.ids[doc[a]] % groups, (_mixed(anchor[a]) % np.uint64(groups)).astype(np.int64))
        order = np.lexsort([np.arange(len(a)), cut, bucket])
        lows, highs = _runs(bucket[order], cut[order])
        packer = zstandard.ZstdCompressor(level=5)
        for low, high in zip(lows, highs):
            own = order[low:high]
            d, s, n = doc[a[own]], start[a[own]], b[own] - a[own]
            text = b""
            if not cut[own[0]]:
                places = at[a[own]]
                text = b" ".join([w for p, q in zip(places.tolist(), (places + n + self.window - 1).tolist())
                                  for w in self.words[p:q]])
            pack = lambda x, kind: packer.compress(x.astype(kind).tobytes())
            yield {"bucket": int(bucket[own[0]]), "cut": bool(cut[own[0]]), "doc_ids": pack(self.ids[d], "<i8"),
                   "row_keys": pack(self.keys[d], "<u4"), "starts": pack(s, "<i8"), "windows": pack(n, "<i8"),
                   "text": packer.compress(text)}


def _cuts(ids: np.ndarray, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Table:
    return pa.table({"cut_id": ids.astype(np.int64), "cut_key": keys.astype(np.int64), "low": starts.astype(np.int64),
                     "high": ends.astype(np.int64)})


def _batches(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[tuple[_Batch, int]]:
    """Rows (doc_id, row_key, text) in batches of about TASK_BYTES, with the bytes of text in each."""
    held, size = [], 0
    for batch in batches:
        for doc_id, key, text in zip(*(c.to_pylist() for c in batch.columns)):
            text = text.encode()
            if held and size + len(text) > TASK_BYTES:
                yield _Batch(held, window), size
                held, size = [], 0
            held.append((doc_id, key, text))
            size += len(text)
    if held:
        yield _Batch(held, window), size


def crowded_anchors(texts: DataFrame, window: int, size: int) -> np.ndarray:
    """Anchors whose windows would not fit in one group; size is the bytes of all texts.

    A batch leaves out anchors with less than its share of GROUP_WINDOWS, so a sum lacks less than GROUP_WINDOWS.
    """
    share = GROUP_WINDOWS / max(size, 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, own_size in _batches(batches, window):
            anchors, windows = batch.anchor_sizes()
            many = windows >= share * own_size
            yield pa.record_batch({"anchor": anchors[many].view(np.int64), "windows": windows[many].astype(np.int64)})

    rows = texts.mapInArrow(count, "anchor long, windows long").groupBy("anchor").agg(F.sum("windows").alias("windows")) \
        .where(F.col("windows") >= GROUP_WINDOWS).select("anchor").toPandas()
    return rows["anchor"].to_numpy(np.int64).view(np.uint64)


def grouped_windows(texts: DataFrame, window: int) -> DataFrame:
    """The windows of texts (doc_id, row_key, text) as packed stretches, each with the group (bucket) it belongs to."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(LEAST_GROUPS, 4 * size // GROUP_BYTES)
    crowded = crowded_anchors(texts, window, size)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _ in _batches(batches, window):
            yield pa.RecordBatch.from_pylist(list(batch.rows(groups, crowded)), schema=_SEGMENTS)

    return texts.mapInArrow(split, _SEGMENTS_DDL)


def repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """Word ranges of texts (doc_id, row_key, text) covered by windows that occur earlier: cut_id, cut_key, low, high."""
    def settle(table: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor().decompress
        known, hashes, ids, keys, starts, counts = [], [], [], [], [], []
        for row in table.to_batches():
            for i in range(len(row)):
                cell = lambda name: unpack(row.column(name)[i].as_py())
                own = [np.frombuffer(cell(c), t) for c, t in
                       (("doc_ids", "<i8"), ("row_keys", "<u4"), ("starts", "<i8"), ("windows", "<i8"))]
                if row.column("cut")[i].as_py():
                    known.append(_cuts(own[0], own[1], own[2], own[2] + own[3] + window - 1))
                    continue
                hashes.append(word_hashes(cell("text").split()))
                for to, part in zip((ids, keys, starts, counts), own):
                    to.append(part)
        if hashes:
            ids, keys, starts, counts = map(np.concatenate, (ids, keys, starts, counts))
            segment = np.repeat(np.arange(len(counts)), counts)
            inside = np.arange(len(segment)) - np.repeat(np.cumsum(counts) - counts, counts)
            first = np.cumsum(counts + window - 1) - (counts + window - 1)
            start = starts[segment] + inside
            later = np.sort(later_occurrences(np.concatenate(hashes), first[segment] + inside, window,
                                              (ids[segment], keys[segment], start)))
            if len(later):
                a, b = _runs(segment[later], start[later] - np.arange(len(later)))
                of = segment[later[a]]
                known.append(_cuts(ids[of], keys[of], start[later[a]], start[later[b - 1]] + window))
        return pa.concat_tables(known) if known else _cuts(*[np.zeros(0, np.int64)] * 4)

    return grouped_windows(texts, window).groupBy("bucket") \
        .applyInArrow(settle, "cut_id long, cut_key long, low long, high long")


def drop_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word of docs (doc_id, text) that lies in a window of words which also starts earlier.

    Words are runs of characters other than ASCII white space and are compared unchanged.  Earlier
    means a smaller doc_id, or the same document and an earlier start; all windows are judged on the
    input.  Rows that share a doc_id are ordered by a checksum of their text, and wholly repeated rows
    count as one; a null doc_id comes first.  A null text has no words.  Returns one row per input
    row: doc_id, n_words, n_removed, kept_text (kept words joined by single spaces), kept_sha256.
    """
    lowest = -(1 << 63)
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(lowest)).alias("doc_id"),
                        text_or_empty().alias("text"))
    texts = texts.select("doc_id", F.crc32("text").alias("row_key"), "text")
    spans = repeated_spans(texts, window).groupBy("cut_id", "cut_key") \
        .agg(F.collect_list(F.struct("low", "high")).alias("spans"))
    joined = texts.join(spans, (F.col("doc_id") == F.col("cut_id")) & (F.col("row_key") == F.col("cut_key")), "left") \
        .select("doc_id", "text", "spans.low", "spans.high")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_without(text.as_py(), low, high) for text, low, high in
                    zip(batch.column(1), batch.column(2), batch.column(3))]
            n_words, n_removed, kept = zip(*rows) if rows else ((), (), ())
            yield pa.record_batch({"doc_id": batch.column(0), "n_words": pa.array(n_words, pa.int64()),
                                   "n_removed": pa.array(n_removed, pa.int64()), "kept_text": pa.array(kept, pa.string()),
                                   "kept_sha256": pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string())})

    return joined.mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string") \
        .withColumn("doc_id", F.when(F.col("doc_id") != lowest, F.col("doc_id")))


def _without(text: str, low: pa.Scalar, high: pa.Scalar) -> tuple[int, int, bytes]:
    words = text.encode().split()
    if not low.is_valid:
        return len(words), 0, b" ".join(words)
    kept = np.ones(len(words), bool)
    for a, b in zip(low.values.to_pylist(), high.values.to_pylist()):
        kept[a:b] = False
    return len(words), int((~kept).sum()), b" ".join([words[i] for i in np.flatnonzero(kept)])
