"""Tests for HTML article extraction. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablemill.llm.html_text import extract_article_text, extract_main_text
from tablemill.llm.queries import page_articles
from tests.llm.samples import PAGES_SCHEMA, documents, generate_text

A = generate_text(1)
B = generate_text(2, 60)
C = generate_text(3, 40)
NOISE = generate_text(4, 300)
LINKS_HTML = "".join(
    f'<li><a href="/{n}">Another story, number {n}, to read</a>' for n in range(30)
)
HTML_FRAGMENTS = "<p>|</p>|<li>|<td>|<tr>|<a href>|</a>|</div>|<div>|<hr>|x|<".split(
    "|"
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav>
        <main><article><header><h1>T</h1>
        </header><p>{A}<aside>{NOISE}</aside><p>{B}<div class=ad-slot>Buy</div><p>{C}
        <footer>Tags</footer></article><section id=comments><article><p>{NOISE}</article></section>
        </main><footer>{NOISE}</footer>""",
    "named": f"""<div class="page has-sidebar"><div id="cookieNotice"><p>{NOISE}</div>
        <div class=post>
        <h1>T</h1><div class="entry-content"><p>{A}<p>{B}<form><p>Your name</form><p>{C}</div></div>
        <div class="sidebar"><p>{NOISE}</p></div></div>""",
    "unnamed": f"""<div class=x1><ul>{LINKS_HTML}</ul></div><div class=x2><h1>T</h1><p>{A}<p>{B}
        <ul>{LINKS_HTML}</ul><p>{C}</div><div class=x3><p>All rights reserved, since always.</div>""",
    "thread": f"""<p>{C}<h1>Site</h1><div><h1>T</h1><p>{A}<p>{B}<p>{C}</div><div><h3>3 answers</h3>
        {f"<div class=z><div>Kim, 2 days ago</div><p>{NOISE}</div>" * 3}</div><p>Imprint""",
    "teasers": f"""<div><h1>T</h1><p>{A}<p>{B}<p>{C}</div>
        <div>{"<article><h2>Other news</h2><p>Something else happened.</article>" * 3}</div>""",
    "split": f"""<div><ul>{LINKS_HTML}</ul></div><div><h1>T</h1><div class=k><p>{A}<p>{B}</div>
        <div class=q>Buy it</div><div class=k><div><p>{C}</div></div></div>""",
    "table": f"""<table><tr><td><ul>{LINKS_HTML}</ul><td><h1>T</h1>{A}<br><br>{B}<br> <br>{C}
        <tr><td>Imprint</table>""",
    "wrapped": f"<form id=page><nav>{LINKS_HTML}</nav><div><h1>T</h1><p>{A}<p>{B}<p>{C}</div></form>",
    "hidden": f"""<title>Site</title><script>if (a<b) x="<p>{NOISE}</p>"</script><article>
        <h1 title="a>b">T</h2><!-- <p>{NOISE} --><p>{A}<span hidden>no</span><button>Go</button>
        <div style="display: none"><p>{NOISE}</div><STYLE>p{{}}</STYLE><p><b>{B}<br><p>{C}""",
}


def test_query_extracts_text_of_each_article_element(data):
    expected = {}
    for page in data.records("pages"):
        article = (
            (page["html"] or "").partition("<article>")[2].partition("</article>")[0]
        )
        blocks = (
            re.sub("<[^>]*>", " ", block) for block in re.split("</?(?:p|h1)>", article)
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected[page["page_id"]] = (page["url"], text, len(text))
    rows = data.run(page_articles)
    assert {
        row["page_id"]: (row["url"], row["text"], row["n_chars"]) for row in rows
    } == expected


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_article_text(LAYOUTS[layout]).split("\n\n") == ["T", A, B, C]


def test_preserves_article_content_and_decodes_entities():
    page = f"""<article><h2>A &amp;lt; b&#x21;</h2><p> In<i>line</i>\n<a href=x>link</a><br>1 < 2
        <ul><li>one<li>two</ul><blockquote><p>{A}</blockquote><table><tr><td>x<td>y</table>end"""
    assert extract_article_text(page).split("\n\n") == [
        *("A &lt; b!", "Inline link 1 < 2", "one", "two", A, "x", "y", "end")
    ]


@pytest.mark.parametrize(
    "page", ["", "<p> </p>", f"<nav>{NOISE}</nav>", f"<ul>{LINKS_HTML}</ul>"]
)
def test_page_without_article_returns_empty_string(page):
    assert extract_article_text(page) == ""


@pytest.mark.parametrize(
    "filler", ["<div>", "<b>", "</i>", "<b><p></b>", "<p a='", "<!--", "<", "&#9"]
)
def test_deeply_nested_and_malformed_markup_parses_in_linear_time(filler):
    assert extract_article_text(f"<article><p>{A}</p>{filler * 50_000}").startswith(A)


def test_oversized_character_reference_does_not_raise():
    assert extract_article_text(f"<p>a&#{'9' * 10_000};b") == "a�b"


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_does_not_raise_or_leak_markup(fragments):
    assert not re.search("<(p|li|td|div)>", extract_article_text("".join(fragments)))


def test_handles_edge_case_rows(spark):
    long_html = f"<p>{A}</p>" * 5000
    pages = documents(
        spark,
        [(1, None, None), (2, "u", ""), *[(None, "u", long_html)] * 2],
        PAGES_SCHEMA,
    )
    result_df = extract_main_text(pages, output="size")
    assert result_df.columns == pages.columns
    assert [row.size for row in result_df.collect()] == [
        "",
        "",
        *["\n\n".join([A] * 5000)] * 2,
    ]
    assert extract_main_text(pages.limit(0)).count() == 0
    assert (
        extract_main_text(spark.sql("SELECT string(X'61FF') AS html")).first().text
        == "a\ufffd"
    )
