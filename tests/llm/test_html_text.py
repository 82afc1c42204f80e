"""Tests for main text extraction from synthetic HTML pages, with and without semantic markup."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricetide.llm import queries
from pricetide.llm.html_text import (
    cluster_threshold,
    extract_main_text,
    extract_article_text,
    smooth,
)
from pricetide.sources.tables import create_small_dataframe
from tests.llm import corpus
from tests.support import assert_same_rows

FIRST_PARAGRAPH = (
    "The river rose through the night, and by morning the lower town could be reached only by boat. "
    * 3
)
SECOND_PARAGRAPH = (
    "Engineers had warned of the weak dam for years, but the repairs were put off again and again. "
    * 4
)
BLOCKS = [
    "The flood",
    FIRST_PARAGRAPH.strip(),
    "Why?",
    SECOND_PARAGRAPH.strip(),
    "The end.",
]
BODY = f"<p>{FIRST_PARAGRAPH}</p><h2>Why?</h2><p>{SECOND_PARAGRAPH}</p><p>The end.</p>"
ARTICLE = f"<h1>The flood</h1>{BODY}"
MENU = (
    "<ul>"
    + "".join(
        f'<li><a href="/{name}">{name}</a></li>' for name in ("Home", "World", "Sport")
    )
    + "</ul>"
)
READER_COMMENT = (
    "I was there, and it was even worse than this report makes it sound, believe me. "
    * 12
)

LAYOUTS = {
    "semantic": f"""<header><h1>Daily News</h1>{MENU}</header><main><article><header><h1>The flood</h1></header>{BODY}
        <footer>Filed under weather</footer><section id="comments"><article><p>{READER_COMMENT}</p></article></section>
        </article><aside><p>{READER_COMMENT}</p></aside></main><footer>All rights reserved</footer>""",
    "named boxes": f"""<body class="has-sidebar"><div class="cookie-bar">We use cookies on this site.</div>
        <div id="topNav">{MENU}</div><div class="content">{ARTICLE}</div><div class="sidebar"><p>{READER_COMMENT}</p></div>
        <div class="comments"><div class="comment"><p>{READER_COMMENT}</p></div></div>""",
    "nameless boxes": f"""<div><div>We use cookies. <a href="#">Fine</a></div><div>{MENU}</div><div>{ARTICLE}</div>
        <div><h3>More</h3>{MENU}</div><div><span>Made by us</span> <a href="/">Imprint</a></div></div>""",
    "nameless comments": f"""<div>{MENU}</div><div><div>{ARTICLE}</div><div><h3>3 responses</h3>
        {f'<div><a href="/u">Sam</a> <span>today</span><p>{READER_COMMENT}</p></div>' * 3}</div></div>""",
    "table layout": f"<table><tr><td>{MENU}<td>{ARTICLE}<td>Buy now</table>",
    "advert inside": f"""<div class="post"><h1>The flood</h1><p>{FIRST_PARAGRAPH}</p><div class="ad-slot">{READER_COMMENT}</div>
        <h2>Why?</h2><form><label>Your address</label><input></form>
        <p>{SECOND_PARAGRAPH}<script>x = "<p>"</script><p>The end.</div>""",
    "parts": f"""{MENU}<div><h1>The flood</h1><div class="part"><p>{FIRST_PARAGRAPH}</p><h2>Why?</h2></div>
        <div class="part"><p>{SECOND_PARAGRAPH}</p><p>The end.</p></div></div>{MENU}""",
    "one box per block": f"{MENU}<div>{''.join(f'<div>{block}</div>' for block in BLOCKS)}</div><div>Imprint</div>",
    "all in a form": f'<form><nav>{MENU}</nav><div class="main-and-sidebar"><div>{ARTICLE}</div></div></form>',
    "teasers": f"<article><h2>Other news</h2><p>Read it.</p></article><article>{ARTICLE}</article>",
    "title in a box": f"{MENU}<div><div><h1>The flood</h1><div>By our reporter</div></div><div>{BODY}</div></div>",
    "flat": f"<div>We use cookies to make this site work.</div>{MENU}{ARTICLE}<div>All rights are reserved.</div>",
    "line breaks": f"<table><tr><td>{MENU}</td><td>{'<br> <br/>'.join(BLOCKS)}</td></tr></table>",
    "bare": ARTICLE,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    page = f"<!DOCTYPE html><html><head><title>News</title><style>p {{}}</style></head>{LAYOUTS[layout]}"
    assert extract_article_text(page).split("\n\n") == BLOCKS


def test_decodes_entities_and_normalizes_whitespace():
    page = '<p> a&amp;b\n &lt;i&gt; caf&#233;<br>x<b>y</b><!-- no --> <a href="/">z</a><span hidden>no</span></p>'
    text = extract_article_text(
        f"<article>{page}<ul><li>one<li>two</ul><p> </p></article>"
    )
    assert text == "a&b <i> café xy z\n\none\n\ntwo"


def test_smoothing_raises_short_line_between_long_lines_above_threshold():
    smoothed = np.log1p(
        smooth(np.array([0, 2, 0, 0, 0, 0, 300, 2, 300, 0, 0, 0, 0]), sigma=1)
    )
    assert smoothed[1] < cluster_threshold(smoothed) < smoothed[7]


def test_long_deeply_nested_pages_are_not_truncated():
    assert (
        extract_article_text("<div>" * 5000 + "<p>word</p>" * 20_000).count("word")
        == 20_000
    )


TAGS = [
    "p",
    "li",
    "td",
    "tr",
    "div",
    "a href=x",
    "b",
    "article",
    "nav",
    "script",
    "svg",
    "h1",
    "p hidden",
    "table",
]
FRAGMENTS = [*(f"<{tag}>" for tag in TAGS), *(f"</{tag.split()[0]}>" for tag in TAGS)]
FRAGMENTS += ["text ", "<![x", "<!--", "&#", "<", ">"]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30))
def test_malformed_html_yields_normalized_blocks(fragments):
    for block in extract_article_text("".join(fragments)).split("\n\n"):
        assert block == " ".join(block.split())


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page in corpus.read_records(sample_dir, "pages"):
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        text_blocks = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, text_blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_texts(spark, str(sample_dir)), expected)


def test_preserves_rows_for_null_empty_and_duplicate_pages(spark):
    text_by_html = {
        None: "",
        "": "",
        f"<nav>{MENU}</nav><footer>Us</footer>": "",
        "<p>\U0001f4c8": "\U0001f4c8",
    }
    rows = [(None, "stale", page_html) for page_html in text_by_html] * 2
    pages_df = create_small_dataframe(spark, rows, "id long, text string, html string")
    assert_same_rows(
        extract_main_text(pages_df),
        [(None, text, len(text)) for text in text_by_html.values()] * 2,
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []
