"""Tests for main content extraction from synthetic HTML pages."""

import html
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from codelattice.llm.html_extraction import (
    extract_main_text,
    page_texts,
    with_main_text,
)
from tests.llm.support import (
    sort_by_id,
    make_dataframe,
    collect_sorted_tuples,
    with_extra_columns,
)
from tests.support.tables import read_rows

PAGE_SCHEMA = {"page_id": pa.int64(), "html": pa.string()}
PROSE = "The river rose overnight, flooding the meadows, the mill and, by morning, half the town."
LINKS = "".join(
    f'<li><a href="/{n}">A link with a long title, number {n}</a>' for n in range(40)
)


def test_extracts_articles_from_sample_pages(spark, corpus):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages = sort_by_id(read_rows(corpus, "pages"), "page_id")
    expected = [
        (p["page_id"], p["url"], text := extract_article(p["html"]), len(text))
        for p in pages
    ]
    assert collect_sorted_tuples(page_texts(spark, corpus)) == expected


def test_content_scoring_finds_article_without_semantic_markup():
    page = f"""<div><ul>{LINKS}</ul></div>
        <div><h1>Flood</h1><div>{f"<p>{PROSE}" * 9}</div><div>Sign in</div>
        <div>{f"<p>{PROSE}" * 3}</div><p>{PROSE}<p>Print this page</div><div>Imprint</div>"""
    assert extract_main_text(page) == "\n".join(["Flood", *[PROSE] * 13])


def test_removes_boilerplate_even_when_nested_in_or_longer_than_article():
    filler = f"<p>{PROSE}" * 20
    page = f"""<body class="has-sidebar"><form><header><h1>Site</h1></header>
        <div id="cookie-notice">{filler}</div><main><article><h1>Flood</h1>
        <section><p>One<div class="ad slot">Buy</div><p hidden>No</p><p>Two</section>
        <form><p>Subscribe <input></form><ul>{LINKS}</ul><section><p>{PROSE}<p>{PROSE}</section>
        <section class="comments"><article>{filler}</article></section></article>
        <aside>{filler}</aside></main><footer>{filler}</footer></form>"""
    assert extract_main_text(page) == f"Flood\nOne\nTwo\n{PROSE}\n{PROSE}"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp;lt; b&#233;&#x1F600; &copy 1 < 2", "a &lt; bé😀 © 1 < 2"),
        (
            "<P>wo<B>rd</B>\n\t next&nbsp;<br>line<br> <br>block",
            "word next line\nblock",
        ),
        (
            '<script>"</p><p>no"</script ><p title="a>b">yes<!-- <p>no --><style>p{',
            "yes",
        ),
        (
            "<article><ul><li>a<li>b<ol><li>c</ol></ul><table><tr><td>d<td>e",
            "a\nb\nc\nd\ne",
        ),
        ("<article>bare<p>in</p>after</article><p>outside", "bare\nin\nafter"),
        ("<article><p><a href=x>all of it linked</a><p>more", "all of it linked\nmore"),
        ("<div><div><p>tie</div>x</div><div><div><p>two</div>x</div>", "tie"),
        ("<p>cut off <a href='x", "cut off"),
        ("no markup", "no markup"),
        ("<nav>only a menu</nav><title>and a title</title>", ""),
    ],
)
def test_handles_markup_edge_cases(page, text):
    assert extract_main_text(page) == text


MARKUP = [
    "<p>",
    "</p>",
    "<div>",
    "</div>",
    "<li>",
    "<td>",
    "<a>",
    "</h2>",
    "<h1>",
    "<br>",
    "<!--",
]


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([*MARKUP, *"<>/='\"& \nx", "</html>", "<article>"])).map(
        "".join
    )
)
def test_malformed_html_yields_trimmed_lines(page):
    text = extract_main_text(page)
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "<div>" * 20_000 + "deep"),
        (4, f"<p>{PROSE}" * 20_000),
    ]
    pages_df = with_extra_columns(
        make_dataframe(spark, rows + [(None, "x")] * 2, PAGE_SCHEMA), "text n_chars"
    )
    assert collect_sorted_tuples(with_main_text(pages_df), "page_id", "text") == [
        *[(None, "x"), (None, "x"), (1, ""), (2, ""), (3, "deep")],
        (4, "\n".join([PROSE] * 20_000)),
    ]
    assert with_main_text(make_dataframe(spark, [], PAGE_SCHEMA)).isEmpty()


def test_decodes_numeric_character_references_of_any_length():
    references = f"&#{'9' * 5_000}; &#{'0' * 5_000}233; &#{'0' * 5_000};"
    assert (
        extract_main_text(f"<p>Odd signs: {references}</p>")
        == "Odd signs: \ufffd é \ufffd"
    )


def test_removes_boilerplate_with_camel_case_class_names():
    class_names = ("commentList", "cookieBanner", "SideBar", "ADVERT")
    boilerplate = "".join(
        f'<div CLASS="{name}"><p>Not, at, all, wanted.</p></div>'
        for name in class_names
    )
    page = f'<article><p>The story itself.</p>{boilerplate}<p role="Alert">No.</p></article>'
    assert extract_main_text(page) == "The story itself."


def test_heading_anchors_and_syntax_highlighting_are_not_boilerplate():
    code_block = (
        '<pre><code>x = 1 <span class="token comment"># one</span></code></pre>'
    )
    page = f'<article><h2 id="related-work">Related work</h2><p>See below.</p>{code_block}</article>'
    assert extract_main_text(page) == "Related work\nSee below.\nx = 1 # one"
