"""Page text: made pages the classifier has not seen, the whole pages table, and odd pages."""

import html
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainlens.llm import page_text
from chainlens.llm.dom import Page
from chainlens.llm.page_samples import sample_page


@pytest.fixture(scope="module")
def trees(spark):
    return page_text.train(spark)


def test_unseen_made_pages(trees):
    right = 0
    for seed in range(10**6, 10**6 + 200):
        page = Page(sample_page(seed))
        own = [page.marks[0] == "1"] * len(page.tags)
        for i in range(1, len(own)):
            own[i] = own[page.parents[i]] if page.marks[i] is None else page.marks[i] == "1"
        chosen = page_text.consistent(page.parents, trees.probability(np.array(page.features())).tolist(), page.follows())
        right += page.text(chosen) == page.text(own)
    assert right >= 180


def test_whole_table(spark, data_root, trees):
    pages = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")
    source = {r.page_id: r.html for r in pages.collect()}
    for r in page_text.main_text(pages, trees).collect():
        article = re.search("(?s)<article>(.*)</article>", source[r.page_id])[1]
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", " ", b)).split()) for b in re.split("</?(?:h1|p)>", article)]
        assert r.text == "\n".join(b for b in blocks if b) and r.n_chars == len(r.text)


def test_odd_pages(spark, trees):
    long = "<article><h1>Title</h1>" + "<p>one &amp; two&nbsp;three\n four" * 20_000 + "</article>"
    rows = [(1, None, None), (2, "u", ""), (3, "u", "<div" * 3 + "</p></b>"), (4, "u", "<div>" * 3000), (None, "u", long)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in page_text.main_text(docs, trees).collect()}
    assert got[1] == got[2] == got[4] == ""
    assert got[None] == "Title" + "\none & two three four" * 20_000
    assert page_text.main_text(docs.limit(0), trees).count() == 0


def test_head_without_end_tag(spark, data_root, trees):
    pages = spark.read.parquet(f"{data_root}/sf0.001/pages.parquet")
    whole = {r.page_id: r.text for r in page_text.main_text(pages, trees).collect()}
    for start in ("<body>", ""):
        cut = pages.withColumn("html", F.regexp_replace("html", "</head><body>", start))
        assert {r.page_id: r.text for r in page_text.main_text(cut, trees).collect()} == whole and all(whole.values())


def test_formulas_objects_and_drawings_are_text(spark, data_root, trees):
    # Made-up elements put into the first paragraph of every article.
    added = ("<math><semantics><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></semantics></math> "
             "<object data='a.pdf'>see the file</object> <svg><title>t</title><text>drawn</text></svg> ")
    pages = spark.read.parquet(f"{data_root}/sf0.001/pages.parquet") \
        .withColumn("html", F.regexp_replace("html", "</h1><p>", "</h1><p>" + added))
    for r in page_text.main_text(pages, trees).collect():
        assert r.text.split("\n")[1].startswith("x=2 see the file drawn ")


def test_no_element_contradicts_those_above():
    parents = [-1, 0, 1, 2, 3, 0]
    assert page_text.consistent(parents, [0.1, 0.9, 0.9, 0.1, 0.9, 0.2])[3:] in ([False, False, False], [True, True, False])


MENU = "<nav><ul><li><a href='/a'>Home</a></li><li><a href='/b'>News</a></li></ul></nav>"
FOOTER = "<footer>&copy; 2024 Example Press. All rights reserved.</footer>"
TITLE = "<h1>How the harbour was built</h1>"
PROSE = ("<p>The first stones were laid in spring, when the river stood low and the workers could walk to the bank.</p>"
         "<p>It took eleven years until ships could enter, and another three until the cranes arrived from the north.</p>")
LINES = ["How the harbour was built", "The first stones were laid in spring, when the river stood low and the workers could walk to the bank.",
         "It took eleven years until ships could enter, and another three until the cranes arrived from the north."]


# Made-up pages without an element that names the article.
@pytest.mark.parametrize("page, lines", [
    (f"<html><head><title>x</title></head><body>{TITLE}{PROSE}</body></html>", LINES),
    (f"<html><body>{MENU}{TITLE}{PROSE}{FOOTER}</body></html>", LINES),
    (f"<html><body><div>{TITLE}{PROSE}</div></body></html>", LINES),
    (f"<html><body>{MENU}<div>{TITLE}{PROSE}</div>{FOOTER}</body></html>", LINES),
    (f"<html><body>Opened last week, after long works.{PROSE}</body></html>", ["Opened last week, after long works.", *LINES[1:]]),
    (f"{TITLE}{PROSE}", LINES),
    ("The first stones were laid in spring, when the river stood low.", ["The first stones were laid in spring, when the river stood low."]),
    (f"<body>{MENU}<article>{TITLE}{PROSE}<ul><li><a href='/map'>A map of the old harbour</a></li><li>Its first ships</li></ul>"
     f"</article>{FOOTER}</body>", [*LINES, "A map of the old harbour", "Its first ships"])])
def test_articles_without_a_container(spark, trees, page, lines):
    frame = spark.createDataFrame([(1, "u", page)], "page_id long, url string, html string")
    assert page_text.main_text(frame, trees).first().text.split("\n") == lines


def test_deep_nesting_takes_seconds():
    started = time.monotonic()
    page = Page("<p><button>" + "<div><b>" * 50_000 + "text" + "</b></i>" * 50_000)
    assert len(page.features()) == len(page.tags) > 100_000 and time.monotonic() - started < 30
