"""Main text of web pages.  The pages are made up for the tests."""

from __future__ import annotations

import pytest

from fleetlake.llm.pages import main_text, page_text

FIRST = "The harbour opened early, before the fog had lifted, and the first boats left at six."
SECOND = "By noon, the market was full of people, fish, ice and noise; nobody minded the rain."
MENU = '<ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li><li><a href="/c">Contact us</a></li></ul>'


@pytest.mark.parametrize(
    "page",
    [
        f"<html><body><nav>{MENU}</nav><article><p>{FIRST}<p>{SECOND}</article><footer>&copy; 2024, all rights reserved</footer>",
        f"<div class='menu'>{MENU}</div><div class='has-sidebar'><div><p>{FIRST}</p><p>{SECOND}</p></div></div><div id='sidebar'><p>Other, news, here, and there</p></div>",
        f"{MENU}<div><div><p>{FIRST}</p></div><div><p>{SECOND}</p></div></div><div class='cookieNotice'>We use cookies, partners, and more, on this site.</div>",
        f"<main><article><div class='ad'>Buy, buy, buy!</div>{FIRST}<div>{SECOND}</div><form><p>Your name, please</p></form></article>"
        f"<section id='comments'><article class='comment'><p>{'I was there, too, and saw it all. ' * 9}</p></article></section></main>",
        f"<table><tr><td>{MENU}<td><p>{FIRST}<p>{SECOND}<tr><td>x</table><script>if (a < b) '<p>no, no, no</p>'</script><style>p {{ }}</style>",
        f"<body><!-- <p>not, this, one</p> --><article><p>{FIRST}</p>{MENU}<p>{SECOND}</p></article></body>",
    ],
)
def test_the_article_is_found(page):
    assert main_text(page) == f"{FIRST}\n\n{SECOND}"


def test_white_space_and_character_references():
    page = "<article><h1>Fish &amp;\n  chips</h1><p>One&nbsp;<b>t</b>wo<br>three &#233;&lt;p&gt;</p><pre>a\n\tb</pre><p> </p></article>"
    assert main_text(page) == "Fish & chips\n\nOne two three é<p>\n\na b"


def test_odd_pages(spark):
    long = f"<article>{'<p>Word, word and word.</p>' * 50_000}</article>"
    deep = "<div>" * 3000 + FIRST
    pages = [None, "", " ", "<", "<p", "</p></div>", f"<nav>{MENU}</nav>", "just text", "<article></article>", long, deep, "<a href='x'>only a link</a>"]
    rows = spark.createDataFrame([(i, p, 1) for i, p in enumerate(pages)], "page_id int, html string, text int")
    found = {r.page_id: r.found for r in rows.select("page_id", page_text("html").alias("found")).collect()}
    assert [found[i] for i in (0, 1, 2, 5, 6, 7, 8)] == ["", "", "", "", "", "just text", ""]
    assert found[9] == "\n\n".join(["Word, word and word."] * 50_000)
    assert found[10] == FIRST
    assert rows.limit(0).select(page_text("html")).count() == 0
