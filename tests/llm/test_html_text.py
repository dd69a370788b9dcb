import re
import time
from html import unescape

from paysift.llm.html_text import extract_text, main_text, page_texts

LONG = "Some words that make up a paragraph of the story, which goes on for a while and then ends. "


def text_without_marks(article):
    """What a reader sees of an article without adverts or menus in it."""
    spaced = re.sub(r"<[^>]+>", " ", re.sub(r"</?[abi]\b[^>]*>|(?s:<!--.*?-->)", "", article))
    return " ".join(unescape(spaced).split())


def page(body):
    return f"<html><head><title>No</title><style>p{{}}</style></head><body>{body}</body></html>"


def test_keeps_the_article_alone():
    """The page is made up for the test."""
    html = page(
        "<header><h1>Site</h1></header><ul class='main-menu'><li><a href='/'>Home</a></li></ul>"
        "<div id=content><div class=story><h1>Title</h1><p>One&nbsp;&amp; <b>t</b>wo<br>three</p><p>Short.</p>"
        f"<p>{LONG * 3}</p><div class='ad'>Buy</div><script>var a = '<p>no</p>';</script><p>{LONG}</p></div>"
        "<div id='comments'><p>" + LONG + "</p></div></div><footer>&copy; 2020</footer>"
    )
    assert main_text(html) == " ".join(f"Title One & two three Short. {LONG * 3} {LONG}".split())


def test_wrappers_with_marked_names_keep_their_text():
    """The pages are made up for the test."""
    story, widget = f"<h1>Title</h1><p>{LONG * 3}</p>", "<div class='sidebar'><p>Other</p></div>"
    whole = " ".join(f"Title {LONG * 3}".split())
    for body in (
        f"<div class='content has-sidebar'>{story}{widget}</div>",
        f"<div id=page class=no-comments><article>{story}</article>{widget}</div>",
        f"<form id=aspnet>{widget}<main>{story}</main></form>",
        f"<div class=has-sidebar><article>{story}</article></div><div class=comments><p>{LONG * 2}</p></div>",
        f"<nav><p>{LONG * 9}</p></nav><div class=no-menu>{story}</div>",
    ):
        assert main_text(page(body)) == whole


def test_title_lead_and_short_sections_stay():
    """The pages are made up for the test."""
    lead, text, last = f"<h1>Title</h1><p>{LONG}</p><p>{LONG}</p>", f"<p>{LONG}</p>" * 30, f"<p>{LONG}</p>"
    whole = " ".join(f"Title {LONG * 33}".split())
    for body in (
        f"<article>{lead}<div class=body>{text}</div><section>{last}</section></article><div><p>Other</p></div>",
        f"<main>{lead}<article>{text}</article><section>{last}</section></main><div><p>Other</p></div>",
        f"<div><div>{lead}<div>{text}</div><div>{last}</div></div></div><div><a href='/'>Other</a></div>",
    ):
        assert main_text(page(body)) == whole


def test_articles_keep_sections_with_marked_words():
    """The pages are made up for the test."""
    story = f"<p>{LONG * 3}</p>"
    for part, text in (
        (f"<section id='related-work'><h2>Related work</h2><p>{LONG}</p></section>", f"Related work {LONG}"),
        ("<h2 id='navigation-at-sea'>Navigation at sea</h2>", "Navigation at sea"),
        ("<h2 class=notice>Notice</h2>", "Notice"),
        (f"<p class='notice'>Note<p>{LONG}", LONG),
        (f"<ul><li class='ad'>Buy<li>{LONG}<ul><li>inner</ul><li>last</ul>", f"{LONG} inner last"),
        (f"<table><tr><td class=ad>Buy<td>{LONG}<tr><td>last</table>", f"{LONG} last"),
        (f"<dl><dt>Term<dd class=share>Tweet<dt>{LONG}</dl>", f"Term {LONG}"),
        (f"<b><div>{LONG}</b>more</div>", f"{LONG}more"),
        ("<div class='share buttons'>Tweet</div>", ""),
    ):
        assert main_text(page(f"<article>{story}{part}{story}</article>")) == " ".join(f"{LONG * 3} {text} {LONG * 3}".split())


def test_many_unclosed_tags_take_seconds():
    started = time.monotonic()
    for tags in ("<b>x</i>", "<div>x ", "<p><b>", "<li><i>x", "<table><td>x "):
        assert "x" in main_text(page(tags * 100_000 + "x"))
    assert time.monotonic() - started < 60


def test_odd_pages():
    assert [main_text(x) for x in (None, "", "<p>", "<script>x", "a &lt; b", "<b>a</b>b <p>c")] == ["", "", "", "", "a < b", "ab c"]
    assert main_text(page("<div>" * 3000 + "deep")) == "deep"
    assert len(main_text(page(f"<p>{LONG * 5000}</p>"))) == len(LONG) * 5000 - 1


def test_query_covers_every_page(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        pages = {r["page_id"]: r["html"] for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
        rows = page_texts(spark, folder).collect()
        assert len(rows) == len(pages)
        for row in rows:
            html = pages[row["page_id"]] or ""
            article = html.partition("<article>")[2].partition("</article>")[0]
            assert row["text"] == text_without_marks(article)
            assert row["n_chars"] == len(row["text"]) and bool(row["text"]) == bool(html)


def test_other_columns_and_empty_tables(spark):
    pages = spark.createDataFrame([(1, None, "<p>a", "x"), (1, None, "<p>a", "x")], "page_id long, url string, html string, text string")
    assert [r["text"] for r in extract_text(pages).collect()] == ["a", "a"]
    assert extract_text(pages.limit(0)).count() == 0
