"""Tests for main text extraction from HTML. All pages, ads and comments are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from kegstack.llm import queries
from kegstack.llm.main_text import extract_main_text, extract_page_text
from tests.comparing import assert_rows, get_physical_plan
from tests.llm.corpus import PAGES_SCHEMA, make_df, read_rows

FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower town, mill and all, stood in water."
SECOND_PARAGRAPH = "Nobody was hurt. The council, which met at noon, has promised pumps, sand and a report."
BODY = f"<p>{FIRST_PARAGRAPH}</p><h2>Aftermath</h2><p>{SECOND_PARAGRAPH}</p><ul><li>Pumps<li>Sand</ul><p>Ends</p>"
ARTICLE = "\n\n".join(
    ["Flood", FIRST_PARAGRAPH, "Aftermath", SECOND_PARAGRAPH, "Pumps", "Sand", "Ends"]
)
LINKS = (
    "<ul>"
    + "<li><a href='/x'>Another story, told at some length.</a></li>" * 12
    + "</ul>"
)
LONG_COMMENT = f"<p>{'I disagree, strongly, and at length. ' * 30}</p>"

LAYOUTS = {
    "semantic": f"""
        <head><title>Site</title><style>p {{}}</style><script>var a = "</p>";</script></head>
        <header><h1>Site</h1><p>News, daily.</p></header><nav>{LINKS}</nav>
        <div>We use biscuits, to be sure, and you agree.</div>
        <main><article><header><h1><a href="/">Flood</a></h1><p>By someone</p></header>
        <div>{BODY}<div class="ad-slot">Buy, now!</div></div><footer>Tags</footer></article>
        <section id="comments"><article>{LONG_COMMENT}</article></section></main>
        <aside>{LONG_COMMENT}</aside><form><label>Mail</label><button>Go</button></form>""",
    "named by classes": f"""
        <body class="has-sidebar"><div id="topMenu">Home</div><div class="cookie-notice">Hi.</div>
        <div class="post"><h1>Flood</h1><div class="entry">{BODY}</div></div>
        <div class="comments">{LONG_COMMENT}</div><div role="contentinfo">Imprint.</div>""",
    "unnamed": f"""
        <div class="x1">{LINKS}</div><div class="y">Cheap boots, today.</div>
        <div class="z"><h1>Flood</h1>{BODY}</div>
        <div class="w"><p>All rights reserved.</p></div>""",
    "nameless regions": f"""
        <div><p>Gazette</p><p>News, daily.</p></div><div><h1>Flood</h1>{BODY}</div>
        <div>{f"<div><b>Someone</b><p>{SECOND_PARAGRAPH}</p></div>" * 8}</div>
        <div><p>About us: we are a paper.</p><p>Write, or call.</p></div>""",
    "generated names": f"""
        <div class="c3ad7"><h1>Flood</h1><div class="k9x">{BODY}</div></div>
        <div class="q1w">{f'<div class="m2n"><p>{FIRST_PARAGRAPH}</p></div>' * 10}</div>""",
    "teasers": f"""
        <div><h1>Flood</h1>{BODY}</div><div>{f"<article><p>{FIRST_PARAGRAPH}</p></article>" * 3}</div>""",
    "nested replies": f"<article><h1>Flood</h1>{BODY}{f'<article>{LONG_COMMENT}</article>' * 2}</article>",
    "in a table": f"""
        <table><tr><td><p>Weather: wet.<p>Tides: high.<td><h1>Flood</h1>{BODY}<td>{LINKS}""",
    "in one form": f"""
        <form><div class="with-sidebar"><div class="z"><h1>Flood</h1>{BODY}</div>
        <div class="sidebar">More.</div></div></form>""",
    "in a form without a title": f"""
        <form><div class="menu">Home</div><div class="z"><h2>Flood</h2>{BODY}</div></form>""",
    "topics as classes": f"""
        <article class="post category-social tag-menu"><h1>Flood</h1>{BODY}</article>
        <div id="comments">{LONG_COMMENT}</div>""",
    "layout as a class": f"""
        <div class="page with-sidebar"><div class="z"><h2>Flood</h2>{BODY}</div>
        <div class="sidebar">{LONG_COMMENT}</div></div>""",
    "main by role": f"<div role='main'><h1>Flood</h1>{BODY}</div><div class='w'>{LONG_COMMENT * 3}</div>",
    "microdata": f"""
        <div itemprop="articleBody"><h2>Flood</h2>{BODY}</div><div class="w">{LONG_COMMENT * 3}</div>""",
    "custom elements": f"""
        <site-header>News, daily.</site-header><news-story><h1>Flood</h1>{BODY}</news-story>
        <reader-comments>{LONG_COMMENT}</reader-comments>""",
    "one teaser": f"""
        <div class="z"><h1>Flood</h1>{BODY}</div>
        <div class="w"><article><h3><a href="/x">Drought</a></h3><p>Read on.</p></article></div>""",
    "one reply": f"<article><h1>Flood</h1>{BODY}<article><p>So sad.</p></article></article>",
    "body as an inner article": f"<article><h1>Flood</h1><article>{BODY}</article></article>",
    "linked title, long thread": f"""
        <article><h2><a href="/">Flood</a></h2>{BODY}</article><div id="comments">{LONG_COMMENT}</div>""",
    "furniture inside the article": f"""
        <article><h1>Flood</h1>{BODY}<span class="comments">{LONG_COMMENT}</span>
        <div aria-hidden="true">Close</div><div><label>Mail</label><input></div></article>""",
    "unclosed": f"<nav>Home</nav></div><article><h1>Flood</h1>{BODY.replace('</p>', '<b><br>')}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_page_text(LAYOUTS[layout]) == ARTICLE


def test_uses_ratio_threshold_without_semantic_markup():
    assert "Cheap boots" in extract_page_text(LAYOUTS["unnamed"], threshold=0.05)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a &amp;amp;\n\tb&#233;&lt;p&gt; </p>", "a &amp; bé<p>"),
        (
            "<p>in<b>li</b>ne <a href=x>a</a><br>break<br> <br>block",
            "inline a break\n\nblock",
        ),
        ("<p>a<!-- b --><span hidden>c</span><i style='display: none'>d</i>e", "ae"),
        ("<table><tr><th>a<th>b<tr><td>1<td>2</table>", "a\n\nb\n\n1\n\n2"),
        ("<nav>Home</nav><footer>Imprint, and more.</footer>", ""),
        ("<form><h2>Write to us</h2><div><p>We answer, mostly.</p></div></form>", ""),
        ("no markup, 1 < 2 &amp", "no markup, 1 < 2 &"),
        pytest.param("kept" + "<a " * 100_000, "kept", id="unfinished tags"),
        pytest.param("kept" + "<!--" * 100_000, "kept", id="unfinished comments"),
        pytest.param(f"&#{'0' * 5_000}65;", "A", id="leading zeros"),
        pytest.param(
            f"&#{'9' * 5_000};", "\N{REPLACEMENT CHARACTER}", id="vast number"
        ),
    ],
)
def test_decodes_entities_and_normalizes_whitespace(page, text):
    assert extract_page_text(page) == text


@given(
    st.lists(
        st.sampled_from(re.findall(r"<[^>]*>|\w+", LAYOUTS["semantic"]) + ["<![", "&#"])
    )
)
def test_malformed_html_yields_trimmed_blocks(fragments):
    blocks = extract_page_text("".join(fragments)).split("\n\n")
    assert blocks == [" ".join(block.split()) for block in blocks]


def test_handles_null_empty_long_and_deeply_nested_pages(spark):
    expected_by_page = {
        None: "",
        "": "",
        f"<p>{FIRST_PARAGRAPH}" * 20_000: "\n\n".join([FIRST_PARAGRAPH] * 20_000),
        "<div>" * 30_000 + "deep": "deep",
    }
    rows = [(None, None, page, 0) for page in expected_by_page] * 2
    extracted_df = extract_main_text(make_df(spark, rows, f"{PAGES_SCHEMA}, text int"))
    assert_rows(
        extracted_df, [(None, None, *pair) for pair in expected_by_page.items()] * 2
    )
    assert "Exchange" not in get_physical_plan(extracted_df)


def test_sample_page_text_matches_article_element(spark, sample_root):
    def get_article_text(page: str) -> str:
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    data_dir = str(sample_root / "sf0.1")
    pages = read_rows(data_dir, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, get_article_text(page), len(get_article_text(page)))
        for page_id, url, page in pages
    ]
    assert_rows(queries.page_main_text(spark, data_dir), expected)
