"""Tests for main text extraction from HTML. All pages and hosts are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodmill.llm import html_extraction
from moodmill.llm.html_containers import read_page
from moodmill.llm.tables import SCHEMAS
from tests.builders import make_df
from tests.compare import assert_rows_equal
from tests.llm.corpus import generate_prose, with_conflicting_columns

NAV_MENU_HTML = (
    "<ul><li><a href=/a>Home</a><li><a href=/b>News</a><li><a href=/c>About</a></ul>"
)
TEMPLATES = [
    """<!DOCTYPE html><head><title>{x}</title><script>var t="</p>";</script><style>p{{}}</style>
    </head><body><nav>{menu}</nav><!-- <p>{x} --><div class="ad">{x}</div>
    <article>{title}{body}</article><footer>{x}""",
    """<header><h1>Site</h1>{menu}</header><div id="cookie-notice">{x}</div><main><article>
    <header>{title}</header><div class="entry-content">{body}<div class="adBox">{x}</div></div>
    <footer>{x}</footer><section id="comments"><article><p>{long}</article></section></article>
    <aside>{long}</aside></main><form><label>{x}</label><textarea>{x}</textarea></form>""",
    """<form id="page"><div class="layout has-sidebar"><div>{menu}</div><div class="post post-17">
    {title}<div class="txt">{body}</div></div><div class="sidebar"><p>{long}</div></div></form>""",
    """<table><tr><td>{menu}<td>{title}{body}<tr><td class=copyright>{x}</table>""",
    """{menu}{title}{body}<p hidden>{x}<div style="display: none">{long}</div>""",
    """<div class="content-sidebar-wrap"><div role="main">{title}{body}</div>
    <div role="complementary">{long}</div></div>""",
]


def extract_main_text(html):
    blocks, _, best_container = read_page(html)
    return "\n".join(blocks[best_container.first : best_container.end])


@pytest.mark.parametrize("template", TEMPLATES, ids=range(len(TEMPLATES)))
def test_extracts_article_from_common_layouts(template):
    rng = random.Random(1)
    blocks = [generate_prose(rng, size) for size in (5, 40, 1, 60)]
    html = template.format(
        title=f"<h1>{blocks[0]}</h1>",
        body="".join(f"<p>{block}</p>" for block in blocks[1:]),
        menu=NAV_MENU_HTML,
        x=generate_prose(rng, 12),
        long=generate_prose(rng, 90),
    )
    assert extract_main_text(html) == "\n".join(blocks)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p><b>one<br><p> t<i>w</i>o \n\t too</P>", "one\ntwo too"),
        ("<p>&lt;p&gt; &amp;amp; &#233;&#xE9;&eacute;&nbsp;x", "<p> &amp; ééé x"),
        ("<p title='a>b'>1 < 2<br>3</p></span></div>tail", "1 < 2 3\ntail"),
        ("<ul><li>a<ul><li>b</ul>c<li>d</ul>", "a\nb\nc\nd"),
        ("<article><p><a href=x>all link</a><p>b</article>", "all link\nb"),
        (
            "<section><div>the longer part</div></section><section><p>b",
            "the longer part\nb",
        ),
        (
            "<div class=t><h1>a</h1></div><div class=ad>x</div><div class=t>b</div>",
            "a\nb",
        ),
        (
            "<div><div class=col-8>the longer part</div><div class=col-4>x",
            "the longer part",
        ),
        (
            "<article><h1>a</h1><section id=discussion>b</section><article>a comment",
            "a\nb",
        ),
        ("plain text", "plain text"),
        ("<nav>only a menu</nav><script>never closed", ""),
        ("<p>cut off <a href=", "cut off"),
    ],
)
def test_extracts_text_from_edge_case_markup(html, text):
    assert extract_main_text(html) == text


def test_replaces_oversized_character_reference():
    assert extract_main_text(f"a&#{'9' * 5000};b") == "a\ufffdb"


def test_parses_deeply_nested_html_without_recursion():
    assert extract_main_text("<div><b>" * 20_000 + "deep") == "deep"


MALFORMED_HTML_FRAGMENTS = "<p> </p> <div> </div> <a href=x> </a> <li> <td> <svg> <nav> <!-- <script> <article> x = ' <"


@given(st.lists(st.sampled_from(MALFORMED_HTML_FRAGMENTS.split(" ")), max_size=40))
@settings(deadline=None)
def test_malformed_html_yields_nonempty_normalized_blocks(fragments):
    blocks, _, _ = read_page(" ".join(fragments))
    assert all(block and block == " ".join(block.split()) for block in blocks)


@pytest.mark.parametrize("broadcast_hosts", [1000, 0])
def test_host_consensus_overrides_page_level_container(
    spark, monkeypatch, broadcast_hosts
):
    monkeypatch.setattr(html_extraction, "MAX_BROADCAST_HOSTS", broadcast_hosts)
    rng, rows, expected = random.Random(1), [], []

    def add_page(url, article, comments, expected_text=None, overridden=False):
        page_id = len(rows)
        html = f'<div class="k1 n-{page_id}"><p>{article}</div><div class="k2"><p>{comments}</div>'
        rows.append((page_id, url, html))
        expected.append(
            (
                page_id,
                url,
                article if expected_text is None else expected_text,
                overridden,
            )
        )

    for size in (80, 90, 100, 110, 120, 130, 140, 150, 50_000):
        add_page(
            "https://one.example/a", generate_prose(rng, size), generate_prose(rng, 5)
        )
    comments = generate_prose(rng, 300)
    add_page("http://reader@ONE.example:80/b", "short", comments, overridden=True)
    add_page("https://one.example/c", "", comments, overridden=True)
    add_page("https://two.example/", "short", comments, expected_text=comments)
    add_page(None, "short", comments, expected_text=comments)
    edge_rows = [
        (None, "https://one.example", None),
        (50, "https://one.example", "<main>other"),
    ]
    rows += [*edge_rows, rows[0]]
    expected += [
        (*edge_rows[0][:2], "", False),
        (*edge_rows[1][:2], "other", False),
        expected[0],
    ]

    pages_df = with_conflicting_columns(make_df(spark, SCHEMAS["pages"], rows))
    assert_rows_equal(
        html_extraction.extract_main_text(pages_df).drop("own_path"), expected
    )
