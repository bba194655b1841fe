"""Packing: every token of every document lies in exactly one piece, sequences are gapless and nearly full."""

import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from chainlens.llm import jobs, packing
from chainlens.llm.tokens import WordEncoder


def _check(pieces, texts, size=2048):
    """texts: doc_id -> text.  Compares with tokenizing each text whole."""
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    assert set(by_doc) == set(texts)
    for doc_id, own in by_doc.items():
        ids = np.array(tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [1], "<u4")
        at = 0
        for p in sorted(own, key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids)) and p.length > 0
            assert p.ids_crc32 == zlib.crc32(ids[at:at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    for own in by_sequence.values():
        at = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= size
    return sum(p.length for p in pieces) / (len(by_sequence) * size)


def test_whole_table(spark, data_root):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()}
    assert _check(jobs.packed_documents(spark, f"{data_root}/sf0.001").collect(), texts) > 0.95


def test_odd_rows(spark):
    # Made-up texts: null, empty, white space only, control characters, a special token's name, one long text.
    texts = {1: None, 2: "", 3: " \n\t", 4: "a\x1cb c\x85d", 5: "x<|endoftext|>y <|startoftext|>", 6: "word " * 9000,
             7: "it's WE'LL é ́x"}
    rows = [(k, v, k, "clash") for k, v in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start long, ids string")
    _check(packing.pack(docs, packing.default_tokenizer(), 1, windows=2).collect(), texts)


def test_empty_table_and_repeated_ids(spark):
    docs = spark.createDataFrame([(5, "same"), (5, "same"), (None, "other")], "doc_id long, text string")
    pieces = packing.pack(docs, packing.default_tokenizer(), 1).collect()
    assert sorted(str(p.doc_id) for p in pieces) == ["5", "5", "None"]
    assert packing.pack(docs.limit(0), packing.default_tokenizer(), 1).count() == 0


def test_encoder_forgets_only_rare_words():
    encoder = WordEncoder(packing.default_tokenizer(), limit=6)
    texts = [f"the cat's {n} words, rare{n} Uncommon{n}ly {'x' * n} seen." for n in range(1, 12)]
    for text in texts * 2:
        expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode([text.encode(), b"", b"the cat's"])[0].tolist() == expected
    assert b"the" in encoder.index and b"rare1" not in encoder.index


def test_encoder_starts_over_at_its_limit():
    encoder = WordEncoder(packing.default_tokenizer(), limit=2)
    whole = Tokenizer.from_file(packing.default_tokenizer())
    for text in ("one two three", "four five", "one six"):
        assert encoder.encode([text.encode()])[0].tolist() == whole.encode(text, add_special_tokens=False).ids
