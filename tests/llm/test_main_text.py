from __future__ import annotations

import random

import pytest

from ecoshelf.llm.main_text import SIDE, fit_trees, layout, main_texts
from ecoshelf.llm.page_elements import Elements, joined_blocks

WORDS = "salt river of the and window seven green, letters. morning paper under stone kept only".split()
# Made-up pages with odd markup, and the text that has to come out.
ODD = [
    (None, ""),
    ("", ""),
    ("<html><body></body></html>", ""),
    ("<!-- only a comment --><script>var a = '<p>no</p>'</script>", ""),
    ("<nav><a href=1>Home</a> <a href=2>News</a></nav><article><h1>A &amp; B</h1><p><b>One long&nbsp;sentence, with a <a href=3>link</a>"
     " in it,\n and more of\tit.<br><p>The second one is a long sentence too, is it not?<script>x('</p>')</script> Yes.</article>"
     "<footer>&copy; all of us</footer>",
     "A & B\nOne long sentence, with a link in it, and more of it.\nThe second one is a long sentence too, is it not? Yes."),
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    sentence = lambda low, high: " ".join(rng.choices(WORDS, k=rng.randint(low, high))).capitalize() + "."
    return [sentence(15, 80) for _ in range(60)], [sentence(1, 9) for _ in range(60)]


@pytest.fixture(scope="module")
def trees(spark, texts):
    pages = [(f"<div><p>{a}</p><p>{b}</p></div>",) for a, b in zip(*texts)]
    return fit_trees(spark.createDataFrame(pages, "html string"))


def test_main_text_of_new_layouts(spark, texts, trees):
    rng = random.Random(42)
    htmls = [layout(rng, *texts) for _ in range(300)]
    wanted = ["\n".join(joined_blocks([t for t in Elements(h).texts if t[2][:1] != SIDE])) for h in htmls]
    pages = spark.createDataFrame([(i, None, h, "x") for i, h in enumerate(htmls)], "page_id long, url string, html string, text string")
    rows = main_texts(pages, trees).collect()
    assert len(rows) == 300 and all(r.n_chars == len(r.text) for r in rows)
    assert sum(r.text == wanted[r.page_id] for r in rows) > 0.9 * 300


def test_odd_pages(spark, trees):
    rows = [(i, "u", html) for i, (html, _) in enumerate(ODD)] * 2
    got = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string"), trees).collect()
    assert sorted((r.page_id, r.text) for r in got) == sorted([(i, text) for i, (_, text) in enumerate(ODD)] * 2)


def test_pages_without_text(spark):
    pages = spark.createDataFrame([(1, None, None), (2, "u", "<p></p>")], "page_id long, url string, html string")
    for some in (pages, pages.limit(0)):
        assert fit_trees(some) is None
        assert [r.text for r in main_texts(some, None).collect()] == [""] * some.count()


def test_elements_end_where_browsers_end_them():
    page = Elements("<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td><p>e<tr><td>f</table><div><p>g<div>h</p>i</div></div>j")
    texts = [(page.tags[element], text) for element, _, text, _ in page.texts]
    assert texts == [("li", "a"), ("li", "b"), ("li", "c"), ("td", "d"), ("p", "e"), ("td", "f"), ("p", "g"), ("div", "h"), ("div", "i"), ("html", "j")]
    assert all(page.end[i] <= page.end[page.parent[i]] for i in range(len(page.tags)))
    deep = Elements("<div>" * 50_000 + "x")
    assert deep.end[1] == 50_001
