"""Test extraction of known articles from many page layouts. All pages, notices and comments are synthetic."""

import html
import re
import time

import pytest

from ledgerloom.llm.main_text import extract_article
from ledgerloom.llm.queries import page_texts
from tests.llm.support import make_prose, sample_rows, write_corpus
from tests.support import multiset, rows

PARAGRAPHS = [make_prose(40, seed).replace(" ", ", ", 3) for seed in range(4)]
ARTICLE = " ".join(PARAGRAPHS)
FIRST, SECOND = (
    "".join(f"<p>{text}</p>" for text in half)
    for half in (PARAGRAPHS[:2], PARAGRAPHS[2:])
)
BODY = FIRST + SECOND
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{make_prose(12, n)}</a></li>' for n in range(10, 30))
    + "</ul>"
)
FILLER_HTML = "".join(
    f"<p>{make_prose(60, seed).replace(' ', ', ')}</p>" for seed in range(30, 40)
)

LAYOUTS = {
    "tags": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{BODY}</article><aside>{FILLER_HTML}</aside>"
    "<footer>All rights reserved</footer>",
    "classes": f'<div id="topMenu">{LINKS}</div><div class="cookie-notice"><p>{make_prose(40, 50)}</p></div>'
    f'<div class="c1">{BODY}</div><div class="right sidebar">{FILLER_HTML}</div>',
    "scores alone": f"<div><div>{LINKS}</div><div>{BODY}</div><div>Best prices!</div></div><div>Imprint</div>",
    "longer comments": f'<main><div>{BODY}</div><section id="comments"><article>{FILLER_HTML}</article></section></main>',
    "split by an advert": f'<div><div>{FIRST}</div><div class="ad">Buy, buy, buy</div><div>{SECOND}</div></div>',
    "clutter inside": f"<article>{FIRST}<form><label>Your mail</label><button>Send</button></form>{LINKS}"
    f'<script>x = "</p><p>no"</script><style>p {{}}</style><!-- <p>no</p> --><p hidden>no</p>{SECOND}</article>',
    "form around all": f'<form><div class="menu">{LINKS}</div><div class="post">{BODY}</div></form>',
    "hinted wrapper": f'<div class="sidebar-layout"><main>{BODY}</main><div class="widget">{FILLER_HTML}</div></div>',
    "teaser beside": f'<article>{BODY}</article><div class="sidebar"><article>{FILLER_HTML}</article></div>',
    "table": f'<table><tr><td><a href="/">Home</a><br><a href="/n">News</a><td>{"<br><br>".join(PARAGRAPHS)}</table>',
    "no end tags": "<BODY><DIV CLASS=nav>Home</DIV></span><DIV>"
    + "".join(f"<P><B>{text}" for text in PARAGRAPHS),
    "compound names": f'<div id="maincontent">{BODY}</div><div id="rightsidebar">{FILLER_HTML}</div>',
    "comments under a heading": f"<div>{BODY}<h3>12 Comments</h3>{FILLER_HTML}</div>",
    "unmarked comments": f"<div>{BODY}</div><div>"
    + f'<div><a href="/u">Jo</a><p>{PARAGRAPHS[0]}</div>' * 4,
    "deep": "<div>" * 5000 + BODY,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert (
        extract_article(
            f"<!DOCTYPE html><html><head><title>A <b></title></head>{LAYOUTS[layout]}"
        )
        == ARTICLE
    )


def test_preserves_short_blocks_headings_lists_and_links_in_article():
    page = (
        "<article><header><h1>Title</h1><div class=share>Share</div></header><p>Hi.</p><ul><li>one<li>two</ul>"
        '<p>See <a href="/x" title="a > b">th</a>is<br/>now</p><script src="x"/><table><tr><td>1<td>2</table></article>'
    )
    assert extract_article(page) == "Title Hi. one two See this now 1 2"


@pytest.mark.parametrize(
    "page",
    [
        f'<div><h1>Title</h1><div class="part">{BODY}</div><div class="part"><p>End.</div><div><p>Imprint</div></div>',
        f"<div><div><h1>Title</h1></div><section>{BODY}</section><section><p>End.</section></div>",
        f"<article><h1>Title</h1>{BODY}<p>End.<section><article>{FILLER_HTML}</article></section></article>",
        f"<main><article><h1>Title</h1>{BODY}<p>End.</article><section><article>{FILLER_HTML}</article></section></main>",
        f"<div><h1>Title</h1>{BODY}<h2>Comments (2)</h2><h3>Jo</h3>{FILLER_HTML}<h2>End.</h2></div>",
    ],
    ids=[
        "twin parts",
        "sections",
        "comments within",
        "comments beside",
        "comments between",
    ],
)
def test_includes_title_and_short_final_section(page):
    assert extract_article(page) == f"Title {ARTICLE} End."


def test_prefers_short_article_over_longer_unmarked_notice():
    assert (
        extract_article(
            f"<article><h1>Title</h1><p>Hi.</article><div><p>{PARAGRAPHS[0]}</div>"
        )
        == "Title Hi."
    )


def test_decodes_html_entities_once_and_collapses_whitespace():
    page = (
        "<p> a &amp;lt; b &lt;i&gt; 1 < 2\n\t&eacute;&nbsp; &#x1F600; &#"
        + "0" * 5000
        + "65; &#"
        + "9" * 5000
        + ";"
    )
    assert extract_article(page) == "a &lt; b <i> 1 < 2 é 😀 A �"


def test_selects_first_container_on_score_tie():
    first, second = (
        f"<div><div><p>{letter * 200}</p><p>{letter * 200}</p></div>{LINKS}</div>"
        for letter in "ab"
    )
    assert extract_article(first + second) == f"{'a' * 200} {'a' * 200}"


@pytest.mark.parametrize("unclosed", ["<a ", "<!--", '<a b="', "<script>", "<![", "</"])
def test_parses_malformed_markup_in_linear_time(unclosed):
    start_time = time.process_time()
    assert extract_article("<p>text</p>" + unclosed * 200_000) == "text"
    assert time.process_time() - start_time < 10


def test_returns_one_row_per_page(spark, samples, tmp_path):
    def extract_expected_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    long_text = make_prose(100_000)
    cases = [
        (*page, extract_expected_text(page[2]))
        for page in sample_rows(samples / "sf0.01", "pages")
    ]
    cases += [
        (None, None, None, ""),
        (-1, "u", "", ""),
        (-2, "u", f"<nav>{LINKS}</nav><footer>Imprint</footer>", ""),
    ]
    cases += [
        (-3, "u", f"<p>{long_text}", long_text),
        *[(-4, "u", "bare 😀", "bare 😀")] * 2,
    ]
    extracted = page_texts(
        spark, write_corpus(tmp_path, pages=[case[:3] for case in cases])
    )
    assert rows(extracted) == multiset(
        *((page_id, url, text, len(text)) for page_id, url, _, text in cases)
    )
