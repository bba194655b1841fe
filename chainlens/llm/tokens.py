"""Fast exact token ids for tokenizers that never join text across white space.

Most words of a corpus repeat, so each task encodes a word once and looks it up
after that.  The cache is bounded and lives as long as the Python worker; when it
is full, words that have not come up again make room.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache
from itertools import repeat

import numpy as np

#: Distinct words that a worker remembers before it forgets the rare ones (about 300 bytes each).
CACHED_WORDS = 400_000
_JOINED_WORDS = 200


class WordEncoder:
    """Token ids of UTF-8 texts, word by word."""

    def __init__(self, path: str, limit: int = CACHED_WORDS) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.limit = limit
        self.index: dict[bytes, int] = {}
        self.ids, self.starts, self.lengths = array("I"), array("q"), array("I")
        self.reused = bytearray()

    def _forget_rare(self) -> None:
        """Keep the words looked up again since the last time; none if they would fill half the cache."""
        kept = np.flatnonzero(np.frombuffer(self.reused, np.uint8))
        if len(kept) > self.limit // 2:
            kept = kept[:0]
        lengths = np.frombuffer(self.lengths, np.uint32)[kept]
        ids = self._joined_ids(kept, lengths)
        words = list(self.index)
        self.index = {words[i]: n for n, i in enumerate(kept.tolist())}
        self.ids, self.lengths = array("I", ids.tobytes()), array("I", lengths.tobytes())
        self.starts = array("q", (np.cumsum(lengths, dtype=np.int64) - lengths).tobytes())
        self.reused = bytearray(len(kept))

    def _joined_ids(self, at: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The ids of the words with these numbers and lengths, one after another."""
        ends = np.cumsum(lengths, dtype=np.int64)
        shift = np.frombuffer(self.starts, np.int64)[at] - (ends - lengths)
        return np.frombuffer(self.ids, np.uint32)[np.repeat(shift, lengths) + np.arange(lengths.sum(dtype=np.int64))]

    def _learn(self, words: list[bytes]) -> None:
        """Encode words many at a time; where each token starts tells which word it belongs to."""
        for k in range(0, len(words), _JOINED_WORDS):
            part = words[k:k + _JOINED_WORDS]
            texts = [w.decode() for w in part]
            found = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
            sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
            at = np.fromiter((start for start, _ in found.offsets), np.int64, len(found))
            lengths = np.bincount(np.searchsorted(np.cumsum(sizes), at, "right"), minlength=len(part))
            starts = len(self.ids) + np.cumsum(lengths) - lengths
            self.index.update(zip(part, range(len(self.index), len(self.index) + len(part))))
            self.ids.extend(found.ids)
            self.starts.frombytes(starts.astype(np.int64).tobytes())
            self.lengths.frombytes(lengths.astype(np.uint32).tobytes())
            self.reused.extend(bytes(len(part)))

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids (uint32) of each text, equal to encoding it whole without special tokens."""
        split = [t.split() for t in texts]
        words = [w for s in split for w in s]
        if len(self.index) > self.limit:
            self._forget_rare()
        at = np.fromiter(map(self.index.get, words, repeat(-1)), np.int64, len(words))
        known = at >= 0
        np.frombuffer(self.reused, np.uint8)[at[known]] = 1
        if not known.all():
            missing = np.flatnonzero(~known)
            new = [words[i] for i in missing.tolist()]
            self._learn(list(dict.fromkeys(new)))
            at[missing] = np.fromiter(map(self.index.__getitem__, new), np.int64, len(new))
        lengths = np.frombuffer(self.lengths, np.uint32)[at]
        ids = self._joined_ids(at, lengths)
        bounds = np.r_[0, np.cumsum(lengths, dtype=np.int64)][np.cumsum([len(s) for s in split], dtype=np.int64)]
        return np.split(ids, bounds[:-1])


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """This worker's encoder for a tokenizer file."""
    return WordEncoder(path)
