"""Tests for main text extraction. The pages, reader comments and malformed markup are synthetic."""

import html
import re
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cratecast.llm import html_tree
from cratecast.llm.html_tree import parse_page
from cratecast.llm.queries import page_texts
from cratecast.llm.site_templates import extract_main_text, extract_page_text
from tests.llm.corpus import generate_text, table, with_conflicting_columns
from tests.support import create_df

SCHEMA = "page_id long, url string, html string"
ARTICLE_TEXT = " ".join(generate_text(1, 60).split())

HTML_TO_TEXT_CASES = {
    "": "",
    "plain &amp; simple < 3": "plain & simple < 3",
    "<P>un<b>bro</B>ken<br>line<p>next\n\t block<ul><li>a<li>b</ul>": "unbroken line next block a b",
    "<p>&lt;p&gt; &#233;&#x1F600; &amp;amp; &nosuch;": "<p> é😀 &amp; &nosuch;",
    '<title>t</title><script>x="</p><p>"</script><!-- <p>no --><style>p{}</style><p title="a>b">yes<script>open': "yes",
    "<header>Site</header><article><header><h1>Title</h1></header><p>Body<footer>Tags</footer></article>": "Title Body",
    "<article><p>Body <span class=ad><span>buy</span> now</span> goes on<form>Send</form></article>": "Body goes on",
    '<main><p>Body<p hidden>no<p style="display: none">no</main><p>Elsewhere': "Body",
    "<article><h1>Title</h1></article><section id=userComments><article>Long reader comment</article>": "Title",
    "<article><h1>Title</h1><ul><li><a>one</a><li><a>two</a></ul></article><article>Teaser</article>": "Title one two",
    f"<form><div class='with-sidebar'><h1>Title</h1><p>{ARTICLE_TEXT}<aside>Aside</aside></div></form>": f"Title {ARTICLE_TEXT}",
    f"<div><a>Home</a> <a>News</a></div><div><h1>Title</h1><div><p>{ARTICLE_TEXT}</div></div><div>Teaser": f"Title {ARTICLE_TEXT}",
    "<div>" * 20_000 + "deep": "deep",
    f"&#{'1' * 5000}; <p>&#{'0' * 5000}233; &#{'0' * 5000} &#x{'F' * 5000};": "\ufffd é \ufffd \ufffd",
}


@pytest.mark.parametrize("page", HTML_TO_TEXT_CASES, ids=range(len(HTML_TO_TEXT_CASES)))
def test_extracts_text_from_markup_without_site_templates(page):
    assert extract_page_text(parse_page(page)) == (HTML_TO_TEXT_CASES[page], 0)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a> </a> <h1> <nav> <article> <li> <br/> <!-- < > x &".split()
        )
    )
)
def test_handles_arbitrary_markup(parts):
    page = parse_page("".join(parts))
    all_digests = {element.digest for element in page.elements}
    assert extract_page_text(page, all_digests)[0].count("x") <= parts.count("x")
    assert extract_page_text(page, all_digests, all_digests)[0] == ""


def test_repeated_tags_and_character_references_are_cached():
    with (
        mock.patch.object(html_tree, "_kind", wraps=html_tree._kind) as kind_spy,
        mock.patch.object(html_tree, "unescape", wraps=html.unescape) as unescape_spy,
    ):
        page = parse_page("<p class=story>caf&eacute;&nbsp; noir</p>" * 500)
    assert page.blocks == ["café noir"] * 500
    assert kind_spy.call_count <= 3 and unescape_spy.call_count <= 3


def test_removes_deeply_nested_template():
    page = parse_page("<article>Body</article>" + "<div>x" * 50_000)
    assert extract_page_text(
        page, {element.digest for element in page.elements if element.tag == "div"}
    ) == ("Body", 50_000)


@pytest.mark.parametrize("huge", [False, True])
def test_removes_recurring_subtrees_without_semantic_markup(spark, request, huge):
    if huge:
        request.getfixturevalue("as_if_huge")

    def build_article(page_id):
        return [
            f"Title {page_id}",
            " ".join(generate_text(page_id, 40).split()),
            *["A line that others quote."] * (page_id < 4),
        ]

    def build_page(page_id):
        title, *paragraphs = build_article(page_id)
        return (
            f"<div class=x1>{generate_text(99, 300)}</div><div class=x2><h1>{title}</h1><div class=x3>Offer {page_id % 3}</div>"
            f"<p>{'<p>'.join(paragraphs)}<p data-n={page_id}>Thanks for reading us.</div><div class=x4>Imprint</div>"
        )

    rows = [
        (page_id, f"https://me@News.example:8080/{page_id}", build_page(page_id))
        for page_id in range(12)
    ]
    expected = [(page_id, " ".join(build_article(page_id))) for page_id in range(12)]
    duplicate_html = "<article><p>Thanks for reading us.</article>"
    rows += [(20, "//copies.example/", duplicate_html)] * 8 + [
        (21, None, duplicate_html),
        (None, "http://news.example", None),
    ]
    expected += [(20, "Thanks for reading us.")] * 8 + [
        (21, "Thanks for reading us."),
        (None, ""),
    ]
    extracted = extract_main_text(
        with_conflicting_columns(create_df(spark, rows, SCHEMA))
    ).collect()
    assert sorted(((row.page_id, row.text) for row in extracted), key=str) == sorted(
        expected, key=str
    )
    assert all(
        (row.template_chars > 1000) == (row.page_id in range(12)) for row in extracted
    )


def test_extracts_exact_article_text_from_sample_pages(spark, medium_dir):
    def extract_article_text(page_html):
        return " ".join(
            html.unescape(
                re.sub(
                    "<[^>]*>", " ", re.search("(?s)<article>.*</article>", page_html)[0]
                )
            ).split()
        )

    extracted = page_texts(spark, medium_dir).collect()
    expected = {
        row["page_id"]: (row["url"], extract_article_text(row["html"]))
        for row in table(medium_dir, "pages")
    }
    assert {row.page_id: (row.url, row.text) for row in extracted} == expected
    assert all(row.n_chars == len(row.text) for row in extracted)


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(create_df(spark, [], SCHEMA)).isEmpty()
