"""Find benchmark items inside documents, allowing small edits.

An item that occurs with at most k edits keeps one of any k + 1 pieces of it
intact.  All pieces are searched at once with an Aho-Corasick automaton; around
each hit the whole item is compared with Myers' bit-parallel edit distance.
Short items must occur unchanged and as whole words, as edited ones cannot be
told from chance.  Items are loaded in blocks of bounded size, so neither the
driver nor a task holds more than one block whatever the benchmark's size.
"""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.llm.common import text_or_empty

#: Edits allowed per character of an item.
ERROR_RATE = 0.08
#: Shorter items are searched without edits and at word boundaries only.
EDITS_FROM = 20
#: Characters of items in one automaton.
BLOCK_CHARS = 5_000_000

#: Vowel signs and accents that follow their letter belong to its word.
_MARKS = "".join(c for c in map(chr, range(0x300, 0xFE00)) if unicodedata.category(c) in ("Mn", "Mc"))
_WORD = re.compile(rf"[^\W_]+(?:[{_MARKS}]+[^\W_]*)*")
#: A space, or a character of a script that writes words without spaces (Thai to Khmer, Japanese, Chinese).
_UNJOINED = re.compile("[ \u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff"
                       "\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")


def folded(text: str) -> str:
    """Lower-case words joined by single spaces; case, punctuation and layout do not count as edits."""
    return " ".join(_WORD.findall(text.lower()))


def best_match(pattern: str, text: str) -> tuple[int, int]:
    """Smallest edit distance of pattern to any part of text, and where that part ends (Myers, 1999)."""
    size = len(pattern)
    full, top = (1 << size) - 1, 1 << (size - 1)
    masks: dict[str, int] = defaultdict(int)
    for i, c in enumerate(pattern):
        masks[c] |= 1 << i
    plus, minus, distance = full, 0, size
    best, end = size, 0
    for at, c in enumerate(text, 1):
        equal = masks.get(c, 0)
        vertical = equal | minus
        horizontal = (((equal & plus) + plus) ^ plus) | equal
        up = minus | (full & ~(horizontal | plus))
        down = plus & horizontal
        if up & top:
            distance += 1
        elif down & top:
            distance -= 1
        if distance < best:
            best, end = distance, at
            if not best:
                break
        up, down = (up << 1) & full, (down << 1) & full
        plus = down | (full & ~(vertical | up))
        minus = up & vertical
    return best, end


def _whole_words(text: str, start: int, end: int) -> bool:
    """Whether no word of text runs across start or end."""
    return all(at in (0, len(text)) or _UNJOINED.search(text, at - 1, at + 1) for at in (start, end))


class ItemSearch:
    """Search of one block of items (item_id, folded text); those shorter than edits_from must occur unchanged."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float, edits_from: int = EDITS_FROM) -> None:
        import ahocorasick

        self.edits_from = edits_from
        self.items = [(item_id, text, int(len(text) * error_rate) if len(text) >= edits_from else 0)
                      for item_id, text in items]
        pieces: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for n, (_, text, edits) in enumerate(self.items):
            cuts = [len(text) * i // (edits + 1) for i in range(edits + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces[text[a:b]].append((n, b))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        if pieces:
            self.automaton.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """item_id, edits, size of the item and end position in the folded text of each item found; its closest occurrence."""
        starts: dict[int, list[int]] = defaultdict(list)
        if len(self.automaton):
            for end, places in self.automaton.iter(text):
                for n, offset in places:
                    starts[n].append(end + 1 - offset)
        for n, own in starts.items():
            item_id, pattern, edits = self.items[n]
            if len(pattern) < self.edits_from:
                ends = (a + len(pattern) for a in own if _whole_words(text, a, a + len(pattern)))
                if end := next(ends, None):
                    yield item_id, 0, len(pattern), end
                continue
            best = (edits + 1, 0)
            for a, b in _spans(sorted(own), edits, len(pattern)):
                distance, end = best_match(pattern, text[a:b])
                best = min(best, (distance, a + end))
            if best[0] <= edits:
                yield item_id, best[0], len(pattern), best[1]


def _spans(starts: list[int], edits: int, size: int) -> Iterator[tuple[int, int]]:
    """Stretches of text that cover every possible occurrence; overlapping ones are read once."""
    a = b = None
    for start in starts:
        low, high = max(0, start - edits), max(0, start + size + edits)
        if b is not None and low <= b:
            b = max(b, high)
            continue
        if b is not None:
            yield a, b
        a, b = low, high
    if b is not None:
        yield a, b


def _blocks(items: DataFrame, search_from: int) -> Iterator[list[tuple[int, str]]]:
    usable = items.where(F.col("text").isNotNull()).select("item_id", "text")
    chars = usable.agg(F.sum(F.length("text"))).first()[0] or 0
    count = chars // BLOCK_CHARS + 1
    for n in range(count):
        rows = usable.where(F.pmod(F.xxhash64("text"), F.lit(count)) == n).distinct().collect()
        texts = [(r.item_id, folded(r.text)) for r in rows]
        yield sorted((t for t in texts if len(t[1]) >= max(search_from, 1)), key=str)


def contaminated(docs: DataFrame, items: DataFrame, error_rate: float = ERROR_RATE, edits_from: int = EDITS_FROM,
                 search_from: int = 1) -> DataFrame:
    """Which documents (doc_id, text) hold which items (item_id, text), with up to error_rate edits per character.

    Items of fewer than edits_from characters count only unchanged and as whole words.  An item of one common word is
    thus found in every document with that word; items of fewer than search_from characters are not searched at all.
    Returns one row per document row and item found: doc_id, item_id, edits (of the closest
    occurrence), item_chars, text_end (its end in the folded text).  Null texts hold nothing;
    repeated rows are reported each.
    """
    schema = "doc_id long, item_id long, edits long, item_chars long, text_end long"
    names = [f.strip().split()[0] for f in schema.split(",")]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    found = None
    for block in _blocks(items, search_from):
        def search(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            finder = ItemSearch(block, error_rate, edits_from)
            for batch in batches:
                rows = [(doc_id, *match)
                        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))
                        for match in finder.find(folded(text.as_py()))]
                columns = zip(*rows) if rows else [()] * len(names)
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=names)

        part = texts.mapInArrow(search, schema)
        found = part if found is None else found.unionByName(part)
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame, error_rate: float = ERROR_RATE, edits_from: int = EDITS_FROM,
                      search_from: int = 1) -> DataFrame:
    """The rows of docs that hold no item, with all their columns; the parameters are those of contaminated()."""
    for block in _blocks(items, search_from):
        def keep(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            finder = ItemSearch(block, error_rate, edits_from)
            for batch in batches:
                texts = batch.column(batch.schema.get_field_index("text"))
                yield batch.filter(pa.array([next(finder.find(folded(t.as_py() or "")), None) is None for t in texts],
                                            pa.bool_()))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
