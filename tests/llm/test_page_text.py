"""Main texts of made-up pages, and of stored ones against the article they mark."""

import html
import re

import numpy as np
import pytest

from sediment.llm.page_text import CELLS, PageModel, Tree, main_texts, train

SENTENCE = "The river rose again in spring, and the people of the lower town moved their boats and tools uphill. "


@pytest.fixture(scope="module")
def pages(spark, small):
    return spark.read.parquet(f"{small}/pages.parquet")


@pytest.fixture(scope="module")
def model(pages):
    return train(pages)


def test_marked_articles_are_read_whole(pages, model):
    """The stored pages hold paragraphs that are not closed and references such as &amp;."""
    found = {r.page_id: r.text for r in main_texts(pages, model).collect()}
    for r in pages.collect():
        article = re.search("<article>(.*)</article>", r.html, re.S)[1]
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", "", b)).split()) for b in re.split("</?p>|</?h1>", article)]
        assert found[r.page_id] == "\n".join(b for b in blocks if b)


def test_pages_that_mark_nothing_are_read_by_their_texts(pages, model):
    """The same pages with plain elements in place of the telling ones."""
    from pyspark.sql import functions as F

    plain = pages.withColumn("html", F.regexp_replace("html", "<(/?)(?:article|nav|footer|div)[^>]*>", "<$1div>"))
    want = {r.page_id: r.text for r in main_texts(pages, model).collect()}
    got = {r.page_id: r.text for r in main_texts(plain, model).collect()}
    shared = sum(len(set(got[i].split("\n")) & set(t.split("\n"))) for i, t in want.items())
    assert shared >= 0.95 * sum(len(set(t.split("\n"))) for t in want.values())
    assert shared >= 0.95 * sum(len(set(t.split("\n"))) for t in got.values())


PAGE = f"""<!DOCTYPE html><html><head><title>Site</title></head><body class="has-sidebar">
<header><a href="/">Site name</a></header><div id="mainMenu"><ul><li><a href="/a">News</a><li><a href="/b">Sport</a></ul></div>
<div class="cookie-notice">{SENTENCE * 2}</div>
<div class="page"><div class="postBody"><header><h1>High&nbsp;water &amp; boats</h1></header>
<p>{SENTENCE * 3}<p>Short <b>b</b>it.<br>Next line &lt;here&gt;
<script>if (a < b) document.write("<p>no</p>")</script><style>p {{ color: red }}</style><!-- <p>not this</p> -->
<table><tr><td>1 < 2<td>two</table><aside>{SENTENCE}</aside><form><label>Mail</label><input value=">"></form></div>
<section id='comments'><h2>Comments</h2>{"".join(f'<div class="c"><p>{SENTENCE * 4}</p></div>' for _ in range(30))}</section></div>
<div class="sidebar"><p>{SENTENCE * 3}</p></div><footer><p>{SENTENCE}</p></footer></body></html>"""
WANT = f"High water & boats\n{(SENTENCE * 3).strip()}\nShort bit. Next line <here>\n1 < 2\ntwo"


def test_named_boilerplate_goes_and_the_article_stays(model):
    assert model.main_texts([Tree(PAGE)]) == [WANT]


def test_without_labelled_pages_long_texts_are_found():
    found = PageModel(np.zeros((3, 3, 3)), np.zeros((CELLS, 3))).main_texts([Tree(PAGE)])[0].split("\n")
    assert WANT.split("\n")[1] in found and set(found) <= set(WANT.split("\n"))


def test_odd_pages(spark, model):
    odd = [None, "", "<", "<p", "<!-- open", "<script>open", "</div></p>", "<div>" * 3000, "<a \"'=" * 20_000, "<li>" * 20_000 + "x", "< " * 50_000]
    rows = spark.createDataFrame([(i, page, "clash") for i, page in enumerate(odd * 2)], "page_id int, html string, text string")
    found = main_texts(rows, model)
    assert found.columns == ["page_id", "text"] and found.count() == 2 * len(odd)
    assert all(r.text == "" for r in found.where("page_id < 8").collect())
    assert main_texts(rows.where("false"), train(rows.where("false"))).isEmpty()
