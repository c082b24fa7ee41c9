"""Tests for HTML article extraction. All pages are synthetic; some are deliberately malformed."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import queries
from riskloom.llm.html_extraction import extract_articles
from riskloom.llm.kernels.tree_scoring import main_text
from tests.llm.support import create_df, sorted_rows, generate_text
from tests.support import sample_dir, read_sample_table

ONE, TWO, THREE, CHATTER = (
    " ".join(generate_text(70, seed).split()) for seed in range(4)
)
LINKS = "<ul>" + "<li><a href='/'>Some other page</a>" * 8 + "</ul>"
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}<p>{TWO}<p>{THREE}"

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>
        <header><h1>Title</h1></header><p>{ONE}</p><aside><p>{CHATTER}</aside><p>{TWO}</p>
        <div class="adSlot">Buy, buy</div><form><p>Sign up, now<input></form><p>{THREE}</p>
        <footer>Filed under news</footer></article></main><footer><p>{CHATTER}</footer>""",
    "longer comments": f"""<div class="post">{ARTICLE_HTML}</div>
        <section id="comments">{f"<article><p>{CHATTER}</article>" * 30}</section>""",
    "names run together": f"""<div id="siteheader"><p>{CHATTER}</div>
        <div class="post comments-open">{ARTICLE_HTML}<div class="adbox"><p>{CHATTER}</div></div>
        <ol class="commentlist">{f"<li><p>{CHATTER}" * 9}</ol><p id="cookiebar">{CHATTER}""",
    "names that only look alike": f"""<div class="commentary navy"><h1 class="subheader">Title</h1>
        <p class="lead">{ONE}<p class="address">{TWO}<p class="shared">{THREE}</div>""",
    "no names": f"""<div>{LINKS}</div><div>We use cookies.</div>
        <div><div>{ARTICLE_HTML}<div>{LINKS}</div></div><div>{LINKS}<p>About us</div></div>
        <div>All rights reserved, always.</div>""",
    "split between siblings": f"""<div><h1>Title</h1><div><p>{ONE}<p>{TWO}</div>
        <div><a href="/">Read this too, and this</a></div><div><p>{THREE}</div></div>""",
    "sections": f"""<article><h1>Title</h1><section><div><p>{ONE}<p>{TWO}</div></section>
        <section><p>{THREE}</section></article><div><p>{CHATTER}</div>""",
    "table": f"""<table><tr><td>{LINKS}<td><h1>Title</h1>{ONE}<br><br>{TWO}<br> <br>{THREE}
        <tr><td>Contact</table>""",
    "form around all": f"""<form><div class="layout has-sidebar"><div class="menu">{LINKS}</div>
        <div>{ARTICLE_HTML}</div><div class="sidebar"><p>{CHATTER}</div></div></form>""",
    "hidden parts": f"""<title>Tab</title><script>let p = "</p><p>{CHATTER}";</script><article>
        {ARTICLE_HTML}<span class="ad">Buy</span><button>Like</button><svg><text>icon</svg>
        <p hidden>{CHATTER}</p><div style="display: none"><p>{CHATTER}</div>
        <!-- <p>{CHATTER} --><![if x]><noscript><p>No scripts</noscript></article><a href="cu""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert main_text(LAYOUTS[layout]).split("\n\n") == ["Title", ONE, TWO, THREE]


def test_preserves_article_text_and_block_boundaries():
    page = """<article><h2> A &amp;lt; B </h2><p>x<b>y</b>\n\t z<br>w &#233;&#x41; 1 < 2
        <p>Short<p>Short<p><a href="/">A whole link</a><ul><li>first<li>second</ul>
        loose text <blockquote>quoted</blockquote> more<p hidden>gone<p>back</article>"""
    assert main_text(page).split("\n\n") == [
        *(
            "A &lt; B",
            "xy z w éA 1 < 2",
            "Short",
            "Short",
            "A whole link",
            "first",
            "second",
        ),
        *("loose text", "quoted", "more", "back"),
    ]


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert main_text("<div><b>" * 20_000 + ONE) == ONE
    assert main_text("<blockquote>deeper" * 20_000).count("deeper") == 20_000
    assert main_text("<article>" + f"<p><b>{ONE}<br>" * 5000).count(ONE) == 5000


def test_malformed_entities_and_comments_leave_no_markup():
    assert (
        main_text(f"<p>a &#{'9' * 5000}; b &amp<p>c<!-- <p>never closed")
        == "a \ufffd b &\n\nc"
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([*re.findall("<[^>]*>", "".join(LAYOUTS.values())), *"<&#![x "])
    )
)
def test_arbitrary_markup_yields_whitespace_normalized_blocks(fragments):
    text = main_text("".join(fragments))
    assert all(
        block and block == " ".join(block.split())
        for block in text.split("\n\n")
        if text
    )


def test_extracts_exact_article_text_from_sample_pages(spark):
    expected = []
    for page in read_sample_table("pages", "sf0.01").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(
        queries.page_articles(spark, sample_dir("sf0.01")).collect()
    ) == sorted(expected)


def test_preserves_other_columns_for_edge_case_rows(spark):
    schema = "page_id bigint, text int, html string"
    boilerplate = f"<nav>{LINKS}</nav><div class=ad>{ONE}</div><article></article>"
    rows = [(None, 0, None), (1, 0, ""), (2, 0, boilerplate), *[(3, 0, "🎮 plain")] * 2]
    expected = [(None, "", 0), (1, "", 0), (2, "", 0), *[(3, "🎮 plain", 7)] * 2]
    assert sorted_rows(
        extract_articles(create_df(spark, rows, schema)).collect()
    ) == sorted_rows(expected)
    assert extract_articles(create_df(spark, [], schema)).collect() == []
