"""Benchmark search against a plain edit-distance table."""

import random

from chainlens.llm import decontaminate, jobs
from chainlens.llm.decontaminate import best_match, folded


def _table(pattern, text):
    """Smallest edit distance of pattern to any part of text, by the full table."""
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        last, row = row, [i]
        for j, t in enumerate(text, 1):
            row.append(min(last[j - 1] + (p != t), last[j] + 1, row[j - 1] + 1))
    return min(row)


def test_bit_parallel_distance():
    rng = random.Random(5)
    for _ in range(300):
        pattern = "".join(rng.choices("abc", k=rng.randint(1, 90)))
        text = "".join(rng.choices("abc", k=rng.randint(0, 60)))
        assert best_match(pattern, text)[0] == _table(pattern, text)


def test_edited_items_are_found_up_to_the_budget(spark, monkeypatch):
    rng = random.Random(6)
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(n))
    items = [(i, words(18)) for i in range(8)]
    docs, truth = [], set()
    for d in range(40):
        item_id, text = rng.choice(items)
        text = list(text)
        for _ in range(rng.randint(0, 22)):
            at = rng.randrange(len(text))
            text[at:at + 1] = rng.choice([[], ["x"], [text[at], "y"]])
        docs.append((d, words(12) + " " + "".join(text).upper() + "!! " + words(9), "clash"))
    for d, text, _ in docs:
        for item_id, item in items:
            item = folded(item)
            if _table(item, folded(text)) <= int(len(item) * decontaminate.ERROR_RATE):
                truth.add((d, item_id))
    docs += [(500, None, ""), (501, "", ""), (None, items[0][1], "")]
    table = spark.createDataFrame(docs, "doc_id long, text string, edits string")
    bench = spark.createDataFrame([*items, (90, None), (91, ""), (92, "short")], "item_id long, text string")
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 400)  # several blocks
    got = {(r.doc_id, r.item_id) for r in decontaminate.contaminated(table, bench).collect()}
    assert got == truth | {(None, 0)} and len(truth) > 8
    clean = decontaminate.drop_contaminated(table, bench)
    assert clean.columns == table.columns
    assert {r.doc_id for r in clean.collect()} == {d[0] for d in docs} - {d for d, _ in got}
    assert decontaminate.contaminated(table, bench.limit(0)).count() == 0


def test_short_items_are_found_unchanged_as_whole_words(spark):
    # Made-up questions and documents.
    items = [(1, "Who wrote Hamlet?"), (2, "谁写了红楼梦？"), (3, "हिन्दी"), (4, "?!")]
    docs = [(1, "Quiz: who wrote\nHAMLET"), (2, "who wrote hamlets"), (3, "who wrota hamlet"), (4, "请问谁写了红楼梦呢"),
            (5, "谁写了西游记"), (6, "हिन्दी में"), (7, "हन्द"), (8, "who wrote hamlets, who wrote Hamlet."), (9, "?!")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.edits) for r in decontaminate.contaminated(table, bench).collect()}
    assert got == {(1, 1, 0), (4, 2, 0), (6, 3, 0), (8, 1, 0)}
    assert {r.doc_id for r in decontaminate.drop_contaminated(table, bench).collect()} == {2, 3, 5, 7, 9}
    longer = decontaminate.contaminated(table, bench.where("item_id < 3"), search_from=8)
    assert {(r.doc_id, r.item_id, r.item_chars) for r in longer.collect()} == {(1, 1, 16), (8, 1, 16)}
    # Two items of one id keep their own sizes.
    twins = spark.createDataFrame([(1, "who wrote"), (1, "quiz")], "item_id long, text string")
    assert {r.item_chars for r in decontaminate.contaminated(table.where("doc_id = 1"), twins).collect()} == {9, 4}


def test_planted_items(spark, data_root):
    items = [folded(r.text) for r in spark.read.parquet(f"{data_root}/sf0.01/benchmark.parquet").collect()]
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()
    whole = {r.doc_id for r in docs if any(i in folded(r.text) for i in items)}
    assert whole and whole <= {r.doc_id for r in jobs.contaminated_documents(spark, f"{data_root}/sf0.01").collect()}
