"""Exact and SimHash deduplication against brute force."""

import hashlib
import os
import random

import numpy as np
import pytest
import xxhash

from chainlens.llm import exact_dedup, jobs, simhash
from chainlens.llm.components import connected_components


def _groups(links, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_exact_duplicates_of_whole_table(spark, data_root, table):
    if not os.path.exists(f"{data_root}/{table}"):
        pytest.skip(f"no table set {table}")
    rows = spark.read.parquet(f"{data_root}/{table}/documents.parquet").select("doc_id", "text").collect()
    by_text = {}
    for r in rows:
        by_text.setdefault(r.text or "", []).append(r.doc_id)
    for r in jobs.exact_duplicate_documents(spark, f"{data_root}/{table}").collect():
        text = next(r2.text for r2 in rows if r2.doc_id == r.doc_id) or ""
        assert (r.keep_id, r.group_size) == (max(by_text[text]), len(by_text[text]))
        assert r.kept == (r.doc_id == r.keep_id) and r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_exact_duplicates_odd_rows(spark):
    rows = [(1, None, 1), (2, "", 2), (3, "a", 3), (3, "a", 3), (4, "a ", 4), (None, "b", 5), (None, "b", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep_id long")
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert got == {(1, 2, 2, False), (2, 2, 2, True), (3, 3, 2, True), (4, 4, 1, True), (None, None, 2, True)}
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(str(r.doc_id) for r in left.collect()) == ["2", "3", "4", "None"]
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_filters_merge_without_loss():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 2**64, 5000, np.uint64)
    values = np.concatenate([values, values[:700], np.array([0, 2**64 - 1], np.uint64)])
    f, c = exact_dedup.counted(values, np.ones(len(values), np.int64))
    for bits in (8, 13):
        parts = [exact_dedup.decode_filter(r, bits) for r in exact_dedup.encode_filter(f, c, bits)]
        assert np.array_equal(np.concatenate([p[0] for p in parts]), f)
        assert np.array_equal(np.concatenate([p[1] for p in parts]), c)


def test_fingerprint_of_a_short_text():
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("a b c", "b c a", "c a b", "a b c")]
    bits = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 4)
    assert simhash.fingerprint(b"A b\tc\n a B c", 3) == bits
    assert simhash.fingerprint(b"One", 3) == xxhash.xxh64_intdigest("one", 42)
    assert simhash.fingerprint(b" \x0b\n", 3) == 0


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_close_pairs_connect_what_brute_force_connects(spark, max_bits):
    rng = random.Random(max_bits)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for seed in list(prints)[:6]:  # chains and crowds of near copies
        for _ in range(12):
            seed ^= 1 << rng.randrange(64)
            prints.add(seed)
            prints.add(seed ^ (1 << rng.randrange(40)) ^ (1 << rng.randrange(64)))
    signed = [p - 2**64 if p >> 63 else p for p in sorted(prints)]
    table = spark.createDataFrame([(p,) for p in signed], "fp long")
    links = [(r.a, r.b) for r in simhash.close_pairs(table, max_bits).collect()]
    near = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits
    assert all(near(a, b) for a, b in links)
    truth = [(a, b) for i, a in enumerate(signed) for b in signed[i + 1:] if near(a, b)]
    assert _groups(links, signed) == _groups(truth, signed)


def test_near_duplicates_odd_rows(spark):
    docs = spark.createDataFrame([(7, None, "x"), (3, " ", "y"), (9, "some words here", "z"), (9, "some words here", "z"),
                                  (4, "SOME words\nhere", None)], "doc_id long, text string, fp string")
    got = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {(7, 3), (3, 3), (9, 4), (4, 4)}
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [3, 4]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    table = spark.createDataFrame(links, "a long, b long")
    got = {r.node: r.component for r in connected_components(table).collect()}
    assert got == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 140)}}
