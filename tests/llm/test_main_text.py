"""Articles of made-up pages and of the test pages."""

import re
import time
from html import unescape

from usagelens.llm.main_text import extract_main_text, main_text

PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body>
<header><a href="/">Site</a><form><input name=q><button>Go</button></form></header>
<div class="cookie-notice"><p>We use cookies to make this site work as well as it can, please accept them.</p></div>
<div class="wrap"><div class="post"><h1>A title</h1>
<p>The first long paragraph &amp; its text, with a <a href="/x">link</a> and
  a line&nbsp;break inside it.<p>Short.<ul><li>One item<li>Two items</ul>
<script>document.write("<p>no</p>")</script><blockquote>A quoted remark of some length for good measure.</blockquote>
<p>The last long paragraph ends the article with quite a few more words.</p></div>
<div id="comments"><p>I am a reader and this comment of mine is at least as long as a paragraph.</p></div></div>
<aside><p>Popular stories that have little to do with the article above them.</p></aside>
<footer>&copy; Site</footer></body></html>"""


def test_keeps_the_article_and_nothing_around_it():
    assert main_text(PAGE).split("\n") == [
        "A title",
        "The first long paragraph & its text, with a link and a line break inside it.",
        "Short.",
        "One item",
        "Two items",
        "A quoted remark of some length for good measure.",
        "The last long paragraph ends the article with quite a few more words.",
    ]


def test_keeps_all_parts_of_an_article():
    long = [f"Paragraph {i} has quite a few words, as those of an article do, and then some more." for i in range(9)]
    p = [f"<p>{x}</p>" for x in long]
    heading = f"<body><nav>Menu</nav><h1>A title</h1><div class=content>{''.join(p)}</div></body>"
    assert main_text(heading).split("\n") == ["A title", *long]
    sections = f"<body><div><section>{''.join(p[:7])}</section><section>{''.join(p[7:])}</section></div></body>"
    assert main_text(sections).split("\n") == long
    articles = f"<body><article>{''.join(p[:7])}</article><p>Between</p><article>{''.join(p[7:])}</article></body>"
    assert main_text(articles).split("\n") == long


def test_articles_in_oddly_written_pages():
    long = ["A first paragraph that has a good number of words in it.", "A second one that goes on for just as long as the first."]
    p = "".join(f"<p>{x}</p>" for x in long)
    menu = "<nav><a href=/>Home</a></nav>"
    pages = {
        "head without an end": f"<html><head><title>T</title><meta charset=utf-8><body>{menu}{p}</body></html>",
        "neither head's end nor body": f"<head><title>T</title>{menu}<div>{p}</div>",
        "text right after the title": f"<head><title>T</title> {long[0]} <p>{long[1]}</p>",
        "one form around everything": f"<body><form action=/ method=post>{menu}<div>{p}</div><button>Go</button></form></body>",
        "a form with a title": f"<body>{menu}<form><h1>{long[0]}</h1><p>{long[1]}</p></form></body>",
        "misleading name": f'<body>{menu}<div class="main side-by-side">{p}</div></body>',
        "sidebar around a marked article": f'<body><div class="sidebar"><article>{p}</article></div></body>',
        "names inside an article": f'<article><p>{long[0]}</p><p class="legal">{long[1]}</p></article>',
        "results in an article": f'<article><p>{long[0]}</p><div class="search-results">{long[1]}</div></article>',
        "marked section": f"<body><![foo[ bar ]]>{p}</body>",
    }
    assert {name: main_text(html).split("\n") for name, html in pages.items()} == dict.fromkeys(pages, long)


def test_long_comments_do_not_hide_a_short_article():
    comment = "<p>A reader writes and writes and writes some more about it.</p>" * 20
    page = f'<body><h1>News</h1><p>A short piece of news.</p><div id="comments">{comment}</div><form>{comment}</form></body>'
    assert main_text(page) == "News\nA short piece of news."


def test_deep_pages_take_time_in_proportion():
    start = time.process_time()
    found = main_text("<div>text " * 16_000)
    assert found.count("text") == 16_000
    assert time.process_time() - start < 2


def test_odd_pages():
    assert [main_text(h) for h in (None, "", "<nav>a</nav>", "<!-- x --><script>1")] == ["", "", "", ""]
    assert main_text("plain text") == "plain text"
    assert main_text("<p>" + "word " * 200_000 + "</p>") == ("word " * 200_000).strip()
    assert main_text("<div>" * 3_000 + "deep text" + "</div>" * 10) == "deep text"


def test_test_pages(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    html = {r["page_id"]: r["html"] for r in pages.collect()}
    found = extract_main_text(pages).collect()
    assert len(found) == len(html)
    for row in found:
        article = re.search("<article>(.*?)</article>", html[row["page_id"]], re.S)[1]
        blocks = [re.sub(r"\s+", " ", unescape(re.sub("<[^>]+>", "", b))).strip() for b in re.split("</?(?:p|h1)>", article)]
        assert row["text"] == "\n".join(filter(None, blocks))


def test_clashing_columns_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, "<p>a b</p>", "old"), (1, None, None)], "page_id long, html string, text string")
    found = extract_main_text(rows)
    assert found.columns == ["page_id", "text"]
    assert sorted(r["text"] for r in found.collect()) == ["", "a b"]
    assert extract_main_text(rows.limit(0)).collect() == []
