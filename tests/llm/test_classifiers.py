"""Language, toxicity and URL classifiers: accuracy on rows they did not learn from, and odd rows."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from chainlens.llm import jobs, language, toxicity, urls
from chainlens.llm.sampling import bounded_sample


def test_language_of_held_out_documents(spark, data_root):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()}
    rows = jobs.document_languages(spark, f"{data_root}/sf0.01").collect()
    assert sorted(r.doc_id for r in rows) == sorted(truth)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1 for r in rows)
    held_out = [r for r in rows if r.held_out]
    assert sum(r.lang_pred == truth[r.doc_id] for r in held_out) / len(held_out) > 0.97


def test_language_odd_rows(spark):
    # Made-up texts in two made-up languages.
    known = [(i, "bababa dada bada " * 9, "xx") for i in range(5)] + [(i, "kiki mimi kimi " * 9, "yy") for i in range(5)]
    model = language.fit(spark.createDataFrame([*known, (9, None, "xx"), (9, "kiki", None)], "doc_id long, text string, lang string"))
    asked = [(1, None), (2, ""), (3, "123 !?"), (4, "kiki"), (5, "dada " * 100_000), (None, "mimi kiki")]
    got = {r.doc_id: (r.lang_pred, r.score) for r in
           language.predict_language(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert [got[k][0] for k in (1, 2, 3, 4, 5, None)] == ["und", "und", "und", "yy", "xx", "yy"]
    assert got[1][1] == 0
    assert [model.predict(t)[0] == "und" for t in ("\u0301", "\U00020000\U00020001", "\u0130", "\u0301a")] == [True, False, False, False]
    nothing = language.fit(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert nothing.predict("some text")[0] == "und"


@pytest.mark.parametrize("count", [2, 4, 9, 30])
def test_codewords_correct_errors(count):
    code = language.codewords(count)
    apart = (code[:, None] != code[None]).sum(2)[~np.eye(count, dtype=bool)]
    assert apart.min() >= (1 if count == 2 else code.shape[1] // 4 + 1)


def test_toxicity_of_held_out_documents(spark, data_root):
    truth = {r.doc_id: r.toxic for r in spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").collect()}
    rows = jobs.toxic_documents(spark, f"{data_root}/sf0.1").where("held_out").collect()
    rows = [r for r in rows if r.doc_id in truth]
    assert all(zlib.crc32(str(r.doc_id).encode()) % 5 == 0 and r.predicted == int(r.score >= 0.5) for r in rows)
    toxic = [r for r in rows if truth[r.doc_id] == 1]
    clean = [r for r in rows if truth[r.doc_id] == 0]
    assert sum(r.predicted for r in toxic) / len(toxic) > 0.8
    assert sum(r.predicted for r in clean) / len(clean) < 0.02


def test_folding_and_exceptions():
    # Made-up insults with disguised letters.
    model = toxicity.ToxicityModel()
    insults = ["you IDIOT", "1d10t", "іdіоt", "ｉｄｉｏｔ", "stup!d, $tupid? st@pid stu\tpid s$upid idiot$$$"]
    scores = model.score(iter(["", "a kind word", "empty the trash can", *insults]))
    assert (scores[:3] < 0.1).all() and (scores[3:] > 0.5).all()


def test_toxicity_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 3), (2, "", 3), (None, "idiot " * 50_000, 3)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, None), (None, 1), (7, 1)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    assert model == toxicity.ToxicityModel()
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, model).collect()}
    assert scores[1] == scores[2] < 0.5 < scores[None]
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_sample_is_bounded(spark):
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(100)], "doc_id long, label int")
    got = [r.label for r in bounded_sample(labels, 30).collect()]
    assert (got.count(0), got.count(1)) == (30, 25)


RULES = [("org/", "allow"), ("example.org/es/", "block"), ("com/de/", "block")]


def test_hosts_paths_and_rules(spark):
    cases = {
        None: ("", "", None), "": ("", "", None), "no scheme/x": ("", "", None),
        "HTTP://WWW.Example.ORG/es/A?b#c": ("www.example.org", "/es/A", "example.org/es/"),
        "http://example.org/en": ("example.org", "/en", "org/"), "x://a.org": ("a.org", "", None),
        "x://notorg/": ("notorg", "/", None), "x://org/://com/de/": ("org", "/://com/de/", "org/"),
        "x://É.com/de/\ny#": ("É.com", "/de/\ny", "com/de/"), "a://b.com?/de/": ("b.com", "", None)}
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(cases)], "page_id long, url string, rule string")
    rows = sorted(urls.judge_urls(pages, RULES).collect())
    assert [(r.host, r.path, r.rule) for r in rows] == list(cases.values())
    assert all(r.verdict in ("allow", "block") for r in rows)
    assert all(r.verdict == dict(RULES)[r.rule] for r in rows if r.rule)
    assert urls.judge_urls(pages.limit(0), RULES).count() == 0


def test_models_learn_what_rules_know(spark):
    rng = random.Random(3)
    name = lambda letters: "".join(rng.choices(letters, k=8))
    examples = [(f"http://{name('abcde')}.net/{name('abcde')}", True) for _ in range(300)]
    examples += [(f"http://{name('vwxyz')}.net/{name('vwxyz')}", False) for _ in range(300)]
    model = urls.fit(spark.createDataFrame(examples, "url string, accepted boolean"))
    fresh = [f"http://{name('abcde')}.net/".encode() for _ in range(50)] + [f"http://{name('vwxyz')}.net/".encode() for _ in range(50)]
    right = (model.score(fresh) >= model.threshold) == (np.arange(100) < 50)
    assert right.mean() > 0.95


@pytest.mark.parametrize("common", [urls.COMMON, 20])
def test_url_scores_follow_exact_counts(spark, monkeypatch, common):
    """Far more different sequences than any fixed set of counters could keep apart."""
    monkeypatch.setattr(urls, "COMMON", common)
    rng = random.Random(4)
    examples = [("http://" + "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=60)), i % 3 > 0) for i in range(4000)]
    counts = {True: Counter(), False: Counter()}
    for url, accepted in examples:
        if zlib.crc32(url.encode()) % urls.CALIBRATION:
            padded = "\0" * urls.MAX_ORDER + url
            for at in range(urls.MAX_ORDER, len(padded)):
                for order in range(urls.MAX_ORDER + 1):
                    counts[accepted].update([padded[at - order:at + 1], (padded[at - order:at],)])

    def expected(url):
        padded, gain = "\0" * urls.MAX_ORDER + url, 0
        for at in range(urls.MAX_ORDER, len(padded)):
            for side, sign in ((True, 1), (False, -1)):
                p = 1 / 256
                for order in range(urls.MAX_ORDER + 1):
                    p = (counts[side][padded[at - order:at + 1]] + urls.BACKOFF * p) \
                        / (counts[side][padded[at - order:at],] + urls.BACKOFF)
                gain += sign * math.log(p)
        return gain / len(url)

    model = urls.fit(spark.createDataFrame(examples, "url string, accepted boolean"))
    asked = [url for url, _ in examples[:40]] + ["http://example.org/", "x"]
    assert model.score([u.encode() for u in asked]) == pytest.approx([expected(u) for u in asked], abs=1e-6)
