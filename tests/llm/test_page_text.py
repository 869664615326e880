"""Main text of made-up pages, with and without a marked article."""

from __future__ import annotations

import html
import re

import pytest

from rowsmith.llm import page_text
from rowsmith.sources.tables import read_table

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<header><h2>Site</h2></header><nav><ul><li><a href="/">Home</a></li></ul></nav><!-- note --><div class="ad-box">Buy</div>
<div id="cookieNotice">We use cookies</div>{}<form><p>Your name</p><input></form>
<section class="comments"><p>First!</p></section><aside>Links</aside><footer>&copy; Me</footer></body></html>"""


@pytest.mark.parametrize("body,text", [
    ("<article><h1>A &amp; B</h1><p>One\n two<br>three<p><b>Four</b> &lt;5&gt;<div class='share'>Tweet</div></article>",
     "A & B\nOne two three\nFour <5>"),
    ("<main><table><tr><td>a<td>b<tr><td>c</table><ul><li>x<li>y</ul></main>", "a\nb\nc\nx\ny"),
    ("<div><p>Plain page</p> tail</div>", "Plain page\ntail"),
    ("", ""),
])
def test_one_page(spark, body, text):
    pages = spark.createDataFrame([(1, "http://a.example/x", PAGE.format(body), "x")], "page_id bigint, url string, html string, host string")
    assert [tuple(r) for r in page_text.extract_pages(pages).collect()] == [(1, "http://a.example/x", text)]


@pytest.mark.parametrize("page,text", [
    ('<div class="has-sidebar"><article><p>Story</p><div class="share">Tweet</div></article></div>', "Story"),
    ('<div id="header-wrap"><main><div class="no-sidebar"><article>Story</article></div></main></div>', "Story"),
    ('<article>Story</article><div class="sidebar"><article>Card</article></div>', "Story"),
    ('<p>Story</p><div id="comments"><article>First!</article></div>', "Story"),
    ('<div class="no-comments"><article>Story</article></div>', "Story"),
    ('<aside class="sidebar"><article>Card</article></aside><p>Story</p>', "Story"),
    ("<html><head><title>T</title><body><p>Story</p>", "Story"),
    ("<head><title>T</title><meta charset=utf-8><p>Story</p>", "Story"),
    ("<head><noscript><p>Turn it on</p></noscript></head><p>Story</p>", "Story"),
    ("<head><title>T</title> Story", "Story"),
])
def test_article_inside_marked_wrappers_and_open_heads(page, text):
    assert "\n".join(words for _, words, main, _ in page_text.read_blocks(page) if main) == text


def test_repeated_texts_outside_an_article_are_template(spark):
    rows = [(i, f"https://B.example/{i}", f"<div>Our motto</div><div>Read this:</div><p>Story {i}</p><p>More {i * 7}</p><div>All rights</div>")
            for i in range(8)]
    rows += [(20 + i, "https://c.example/", "<article><p>Same story</p></article>") for i in range(8)]
    rows += [(40, None, None), (41, "nonsense", ""), (42, None, "just < text &amp"), (43, "x", "<p>" * 3000 + "deep")]
    found = {r.page_id: r.text for r in page_text.extract_pages(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert len(found) == len(rows)
    assert all(found[i] == f"Story {i}\nMore {i * 7}" for i in range(8))
    assert {found[20 + i] for i in range(8)} == {"Same story"}
    assert found[40] == found[41] == "" and found[42] == "just < text &" and found[43] == "deep"


def test_unmarked_header_and_footer_around_a_list(spark):
    """Several classes of tokens cover all pages of these made-up hosts; which is the outermost mustn't depend on hashes."""
    items = "".join(f"<li>Part {n}</li>" for n in range(6))
    rows = [(i, f"http://h{i // 4}.example/{i}", f"<div>Our motto</div><ul>{items}</ul><p>Story {i}</p><div>All rights</div>") for i in range(80)]
    found = page_text.extract_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Story {i}" for i in range(80)}


def test_articles_of_whole_pages(spark, medium):
    pages = {r.page_id: r.html for r in read_table(spark, medium, "pages").collect()}
    for r in page_text.page_text_job(spark, medium).collect():
        article = re.search("<article>(.*?)</article>", pages[r.page_id], re.S)[1]
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", "", b)).split()) for b in re.split("</?(?:p|h1)>", article)]
        assert r.text == "\n".join(b for b in blocks if b) and r.n_chars == len(r.text)
