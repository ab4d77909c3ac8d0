"""Tests for HTML content extraction. All pages, including their comments and ads, are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.rows import random_text
from tunefold.llm.html_extraction import (
    cluster_threshold,
    select_content_lines,
    gaussian_smooth,
)
from tunefold.llm.html_lines import parse_lines

BLOCKS = [
    "A headline",
    random_text(1, 70),
    "Short.",
    random_text(2, 90),
    random_text(3, 60),
    "The end.",
]
HEADLINE = f"<h1>{BLOCKS[0]}</h1>"
BODY = [f"<p>{block}</p>" for block in BLOCKS[1:]]
ARTICLE = HEADLINE + "".join(BODY)
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{random_text(n, 3)}</a>' for n in range(8))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f'<div><a href="/u">name</a><span>today</span><p>{random_text(n, 25)}</p></div>'
    for n in range(6)
)
NOTICE = f"<p>{random_text(7, 25)}</p>"
HTML_FRAGMENTS = "<p> </p> <div> </div> <b> </b> <td> <tr> <li> </html> <h1> </h2> <![ <!-- < > &# x <nav>".split()

LAYOUTS = {
    "elements": f"<header><h1>Site</h1>{NOTICE}</header><main><article><header>{HEADLINE}<p>By A</p></header>"
    f"{''.join(BODY)}<footer>{NOTICE}</footer></article><section>{COMMENTS_HTML}</section></main>"
    f"<aside>{random_text(8, 900)}</aside>",
    "classes": f'<body class="has-sidebar"><div id="cookieBar">{NOTICE}</div><div class="post">{HEADLINE}{BODY[0]}'
    f'<div class="ad-slot">{NOTICE}</div>{"".join(BODY[1:])}<div class="comments"><p>{random_text(8, 900)}</div></div>',
    "no hints": f"<div>{NOTICE}</div><div>{MENU}</div><div><div>{ARTICLE}</div><div>{COMMENTS_HTML}</div></div>"
    f"<div>{NOTICE}</div>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<td>{NOTICE}<tr><td>{NOTICE}</table>",
    "sections": f"<div>{MENU}</div><div>{HEADLINE}</div>"
    + "".join(f'<div class="part">{part}</div>' for part in BODY),
    "flat": f"<title>Other</title>{MENU}{ARTICLE}{MENU}<form>{NOTICE}<input><button>Send</button></form>",
    "in a form": f"<form><div>{MENU}</div><div>{ARTICLE}</div><div>{NOTICE}</div></form>",
}


def extract_text_blocks(page: str) -> list[str]:
    return [line.text for line in select_content_lines(*parse_lines(page), sigma=1.0)]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_text_blocks(LAYOUTS[layout]) == BLOCKS


def test_strips_markup_decodes_entities_and_normalizes_whitespace():
    page = """<article><p> a\n\t<b>b</b>c &amp;lt; &#233;&copy;<br>d<script>x = "</p>";</script><!-- no -->
        <p hidden>no<p>e <a href=x>link</a> f<span style="display: none">no</span><ul><li>g<li>h</ul>i <"""
    assert extract_text_blocks(page) == ["a bc &lt; é© d", "e link f", "g", "h", "i <"]


def test_smoothing_keeps_short_line_inside_content_region():
    ratios = gaussian_smooth(
        np.array([1.0, 0, 2, 0, 0, 300, 300, 5, 300, 300, 0, 0, 3, 1]), 1.0
    )
    assert np.flatnonzero(ratios >= cluster_threshold(ratios)).tolist() == [
        5,
        6,
        7,
        8,
        9,
    ]


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_parses_malformed_html_without_error(fragments):
    lines, blocks = parse_lines("".join(fragments))
    assert all(
        line.block.first <= index < line.block.stop for index, line in enumerate(lines)
    )
    assert len(select_content_lines(lines, blocks, 1.0)) <= len(lines)
