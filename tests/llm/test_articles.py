"""Tests for article extraction from synthetic HTML pages."""

import html
import re
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platterwatch.llm.articles import LineBlockConfig, extract_articles
from platterwatch.operators.bounded import create_small_df
from tests.llm.corpus import collected, generate_text, with_conflicting_columns

BLOCKS = ["A heading", generate_text(70, 1), "Short.", generate_text(50, 2), "The end."]
BODY = f"<h1>{BLOCKS[0]}</h1>" + "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
MENU = "<ul>" + "<li><a href='/a?b>c'>A rather long menu entry</a>" * 30 + "</ul>"

article = LineBlockConfig().article


def test_extracts_article_using_only_text_density():
    page = f"""<div>{MENU}</div><div>Buy this now!</div><div>{BODY}</div><div>Small print</div>
               <div><div><div>{generate_text(30, 3)}</div></div></div>"""
    assert article(page) == "\n".join(BLOCKS)


@pytest.mark.parametrize(
    "layout",
    [
        "<div class=a1>{side}</div><div class=b2>{body}</div><div class=c3>{side}</div>",
        "<table><tr><td id=l>{menu}</td><td id=m>{body}</td><td id=r>{side}</td></table>",
        "<div>{side}</div><main>{body}{menu}</main>",
        "<div>{body}</div><article>Read this next</article>",
        "<div class=text>{rows}</div><div>{side}</div>",
    ],
)
def test_excludes_dense_sidebar_text(layout):
    rows = "".join(
        f"<div class=row><div id=c{n}>{b}</div></div>" for n, b in enumerate(BLOCKS)
    )
    page = layout.format(body=BODY, menu=MENU, rows=rows, side=generate_text(40, 5))
    assert article(page) == "\n".join(BLOCKS)


@pytest.mark.parametrize(
    "wrapper",
    [
        "<form id=page>{menu}<div>{body}</div><footer>Legal</footer></form>",
        "{menu}<article class='post tag-social-media'>{body}</article><aside>{side}</aside>",
        "<div class=content-sidebar-wrap><div>{body}</div><div class=sidebar>{side}</div></div>",
        "<div class=content-sidebar-wrap><article>{body}</article></div><div>{side}</div>",
    ],
)
def test_keeps_article_inside_boilerplate_like_wrapper(wrapper):
    assert article(
        wrapper.format(body=BODY, menu=MENU, side=generate_text(40, 5))
    ) == "\n".join(BLOCKS)


@pytest.mark.parametrize("container", ["article", "div"])
@pytest.mark.parametrize(
    "block",
    [
        "<h2 id=related-work>Short.</h2>",
        "<pre><span class=comment>Short.</span></pre>",
        "<p title='the hidden cost of class=ad'>Short.</p>",
        "<h3><a href=/x>Short.</a></h3>",
        "<p><a href=/x>Short.</a></p>",
        "<ul><li><a href=/x>Short.</a></ul>",
    ],
)
def test_keeps_article_blocks_that_resemble_boilerplate(container, block):
    page = f"{MENU}<{container}>{BODY.replace('<p>Short.</p>', block)}</{container}>"
    assert article(page) == "\n".join(BLOCKS)


def test_removes_comment_section_much_longer_than_article():
    page = (
        f"<div>{BODY}</div><div id=comments>{f'<p>{generate_text(100, 6)}' * 200}</div>"
    )
    assert article(page) == "\n".join(BLOCKS)


def reference_line_block_extraction(sections: list[list[str]]) -> str:
    """Apply the basic line-block algorithm to sections of text blocks spaced three lines apart."""
    peaks = [
        max(sum(map(len, section[i : i + 3])) for i in range(len(section)))
        for section in sections
    ]
    candidates = [
        section
        for section, peak in zip(sections, peaks)
        if peak >= min(160, max(peaks))
    ]
    max_length = max(len("".join(section)) for section in candidates)
    return "\n".join(
        line
        for section in candidates
        if 2 * len("".join(section)) >= max_length
        for line in section
    )


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(1, 200).map("x".__mul__), min_size=1), min_size=1))
def test_page_without_markup_hints_matches_reference(sections):
    page = "".join(
        f"<div id={'k' * n}q><p>{'<p>'.join(section)}</div>"
        for n, section in enumerate(sections)
    )
    assert article(page) == reference_line_block_extraction(sections)


def test_density_segmentation_removes_boilerplate_from_sample_pages(sample_dir):
    pages = pq.read_table(f"{sample_dir}/pages.parquet")["html"].to_pylist()
    articles = list(map(article, pages))
    with patch.object(
        LineBlockConfig, "_stretches", lambda _, weights: [slice(0, len(weights))]
    ):
        assert all(
            len(article(page)) > len(text) for page, text in zip(pages, articles)
        )

    unmarked = [
        re.sub(r"<(/?)(nav|article|footer)>", r"<\1div id=x\2>", page) for page in pages
    ]
    unmarked = [page.replace('class="ad"', "") for page in unmarked]
    assert sum(
        article(page) == text for page, text in zip(unmarked, articles)
    ) > 0.95 * len(pages)


def test_keeps_all_sections_of_similar_length():
    page = f"<div><div>{BODY}</div></div>{MENU}<div><div>{BODY}</div></div>"
    assert article(page) == "\n".join(BLOCKS * 2)


@pytest.mark.parametrize("container", ["article", "div"])
@pytest.mark.parametrize(
    "furniture",
    [
        "<aside>{}</aside>",
        "<div style='display: none'>{}</div>",
        "<div class='box ad-slot'><div>{}</div></div>",
        "<section id=readerComments><article><p>{}</article></section>",
        '<p class="cookie_notice">{}',
        "<form><textarea></form></textarea>{}</form>",
        "<SCRIPT>var p = '</p><p>{}'</SCRIPT >",
        "<!-- <p>{}</p> -->",
    ],
)
def test_removes_long_boilerplate_inside_article(container, furniture):
    body = BODY.replace(
        "<p>Short", furniture.format(generate_text(400, 4)) + "<p>Short"
    )
    page = f"<body class='sidebar'><div class='has-ads'><{container}>{body}</{container}></div>"
    assert article(page) == "\n".join(BLOCKS)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>o<b>n</b>e &amp;lt; &#233;&eacute;\n\t 1 < 2<br>next",
            "one &lt; éé 1 < 2\nnext",
        ),
        (
            "<header>Site</header><article><header>Title</header>Hi</article>More",
            "Title\nHi",
        ),
        ("</p></div>plain text<a href='never closed", "plain text"),
        (f"<title>Menu</title>{MENU}<footer>Legal</footer>", ""),
        ("<div>" * 50_000 + "deep" + "</i>" * 50_000 + "<!--" * 50_000, "deep"),
        (f"&#{'0' * 5000}65; &#{'9' * 5000};", "A \ufffd"),
    ],
    ids=["inline", "headers", "broken", "no article", "deep", "long references"],
)
def test_markup_edge_cases(page, text):
    assert article(page) == text


@settings(deadline=None)
@given(st.lists(st.text('ab é<>&;"\n', max_size=300), max_size=8))
def test_text_blocks_round_trip_through_html(blocks):
    body = "".join(f"<p>{html.escape(block)}" for block in blocks)
    page = f"<nav>{MENU}</nav><article>{body}</article><footer>Legal"
    assert article(page) == "\n".join(
        " ".join(block.split()) for block in blocks if block.strip()
    )


def test_extracts_text_for_every_row(spark):
    expected_texts = {
        None: "",
        "": "",
        BODY: "\n".join(BLOCKS),
        BODY * 2000: "\n".join(BLOCKS * 2000),
    }
    rows = [(page, "replaced") for page in [*expected_texts, BODY]]
    pages_df = with_conflicting_columns(
        create_small_df(spark, rows, "html string, text string")
    )
    actual = collected(extract_articles(pages_df))
    assert [row["text"] for row in actual] == [expected_texts[page] for page, _ in rows]
    assert extract_articles(pages_df.limit(0)).collect() == []
