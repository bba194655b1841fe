"""Pack documents into training sequences of fixed length by bounded-space best fit.

Each task packs its documents online.  It keeps a fixed number of open windows;
a document goes whole into the window that it fills best.  If none has room, the
fullest window is topped up with the document's beginning and emitted.  Windows
still open at the end of a task are merged with those of neighbouring tasks, so
that only one sequence per merged group can stay short.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.llm.common import text_or_empty, written
from chainlens.llm.tokens import word_encoder

#: A document is not cut for a gap below this, nor so that a shorter beginning or end results.
LEAST_PIECE = 16
#: Neighbouring tasks whose open windows are merged together.
MERGED_TASKS = 8
#: Bytes of text tokenized at once.
_TEXT_BYTES = 2_000_000

PIECE = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
         "offset long")
_OPEN = PIECE + ", merge_group int, ids binary"
_ARROW = pa.schema([(c, pa.int64()) for c in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                                              "offset")])
_OPEN_ARROW = _ARROW.append(pa.field("merge_group", pa.int32())).append(pa.field("ids", pa.binary()))


def _spans(groups: np.ndarray) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches with equal numbers."""
    edges = np.flatnonzero(np.diff(groups)) + 1
    return ([0, *edges.tolist()], [*edges.tolist(), len(groups)]) if len(groups) else ([], [])


class Packer:
    """Open windows of one task.  Pieces are (doc_id, start, ids, doc_tokens)."""

    def __init__(self, size: int, windows: int, first_sequence: int) -> None:
        self.size, self.windows, self.sequence = size, windows, first_sequence
        self.open: list[tuple[int, int, list]] = []  # (room left, number, pieces), least room first
        self.number = 0
        self.done: list[tuple] = []

    def emit(self, pieces: list) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.done.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), total, self.sequence, offset))
            offset += len(ids)
        self.sequence += 1

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        total, start = len(ids), 0
        while total - start >= self.size:
            self.emit([(doc_id, start, ids[start:start + self.size], total)])
            start += self.size
        if start < total:
            self.place((doc_id, start, ids[start:], total))

    def place(self, piece: tuple) -> None:
        doc_id, start, ids, total = piece
        at = bisect_left(self.open, len(ids), key=lambda w: w[0])
        if at < len(self.open):
            room, number, pieces = self.open.pop(at)
        elif len(self.open) < self.windows:
            self.number += 1
            room, number, pieces = self.size, self.number, []
        else:
            room, _, pieces = self.open.pop(0)
            cut = min(room, len(ids) - LEAST_PIECE)
            if cut >= LEAST_PIECE:
                pieces.append((doc_id, start, ids[:cut], total))
                piece = (doc_id, start + cut, ids[cut:], total)
            self.emit(pieces)
            self.place(piece)
            return
        pieces.append(piece)
        if room == len(ids):
            self.emit(pieces)
        else:
            insort(self.open, (room - len(ids), number, pieces), key=lambda w: w[0])

    def merge_open(self) -> None:
        """Join the open windows end to end and cut them into full sequences; the last may be short."""
        held, room = [], self.size
        for _, _, pieces in self.open:
            for doc_id, start, ids, total in pieces:
                while len(ids):
                    held.append((doc_id, start, ids[:room], total))
                    taken = len(ids[:room])
                    start, ids, room = start + taken, ids[room:], room - taken
                    if not room:
                        self.emit(held)
                        held, room = [], self.size
        if held:
            self.emit(held)
        self.open = []

    def take(self, schema: pa.Schema) -> pa.RecordBatch:
        columns = [list(c) for c in zip(*self.done)] or [[] for _ in _ARROW.names]
        columns += [[None] * len(self.done)] * (len(schema) - len(columns))
        self.done = []
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def pack(docs: DataFrame, tokenizer: str, end_id: int, size: int = 2048, windows: int = 64) -> DataFrame:
    """Pack every row of docs (doc_id, text) into sequences of at most size tokens.

    tokenizer is the path of a tokenizers file that splits at white space; end_id closes each
    document.  A null or empty text is the end token alone.  Rows may repeat or lack a doc_id;
    each is packed by itself.  Returns one row per piece: doc_id, start (the document's tokens
    before it), length, ids_crc32 (of its ids as little-endian unsigned 32-bit numbers),
    doc_tokens, sequence_id, offset in the sequence.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, encoder = TaskContext.get().partitionId(), word_encoder(tokenizer)
        packer = Packer(size, windows, part << 32)
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            part_of = np.cumsum(pc.binary_length(texts).to_numpy()) // _TEXT_BYTES
            for first, last in zip(*_spans(part_of)):
                own = texts.slice(first, last - first).to_pylist()
                for doc_id, tokens in zip(batch.column(0).slice(first, last - first).to_pylist(), encoder.encode(own)):
                    packer.add(doc_id, np.append(tokens, np.uint32(end_id)))
            yield packer.take(_OPEN_ARROW)
        left = [(d, s, len(i), None, t, None, None, part // MERGED_TASKS, i.astype("<u4").tobytes())
                for _, _, pieces in packer.open for d, s, i, t in pieces]
        if left:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*left), _OPEN_ARROW)], schema=_OPEN_ARROW)

    def merge(table: pa.Table) -> pa.Table:
        packer = Packer(size, windows, (1 << 62) | (table["merge_group"][0].as_py() << 32))
        rows = sorted(table.select(["doc_id", "start", "doc_tokens", "ids"]).to_pylist(),
                      key=lambda r: (r["doc_id"] is None, r["doc_id"] or 0, r["start"], r["ids"]))
        packer.open = [(0, 0, [(r["doc_id"], r["start"], np.frombuffer(r["ids"], "<u4"), r["doc_tokens"])]) for r in rows]
        packer.merge_open()
        return pa.Table.from_batches([packer.take(_ARROW)])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    packed = written(texts.mapInArrow(work, _OPEN), "packed")
    merged = packed.where("merge_group is not null").groupBy("merge_group").applyInArrow(merge, PIECE)
    return packed.where("merge_group is null").drop("merge_group", "ids").unionByName(merged)


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
