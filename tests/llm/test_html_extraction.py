"""Tests for HTML parsing, message passing and main text extraction. All pages defined here are synthetic."""

import html
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.labelled_pages import MAIN_TEXTS, PAGES
from tests.llm.support import collect_and_check_passthrough, documents
from wattloom.llm import queries
from wattloom.llm.content_model import Forest, compute_pairwise_marginals
from wattloom.llm.dom import TEXT, join_blocks, parse_page
from wattloom.llm.example_pages import generate_example_pages
from wattloom.llm.html_extraction import extract_main_text, fit_content_model
from wattloom.llm.node_features import FeatureTree, extract_node_features

ARTICLE_BLOCKS = [
    "Ferry service resumes after the storm",
    "The first boat left the harbour at dawn, carrying supplies and a handful of stranded commuters.",
    "What comes next",
    "Repairs to the pier will take until spring, according to the council, which meets again on Monday.",
]
BODY_TEMPLATE = f'<p>{ARTICLE_BLOCKS[1].replace("harbour", "<a href=/h>harbour</a>")}</p><h2>{ARTICLE_BLOCKS[2]}</h2>{{}}<p>{ARTICLE_BLOCKS[3]}</p>'
MENU_HTML = (
    "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/s>Sport</a></ul>"
)
COMMENT_HTML = "<p>I was on that boat and I must say that the whole thing was handled rather badly by everyone.</p>"

TAGS = (
    "p",
    "div",
    "li",
    "td",
    "h1",
    "br",
    "body",
    "title",
    "svg",
    "script",
    "a href",
    "span class=ad",
    "i hidden",
)
HTML_FRAGMENTS = [
    *(form.format(tag) for tag in TAGS for form in ("<{}>", "</{}>")),
    "word ",
    " ",
    "<",
    "<![",
    "<!--",
    "&#",
    '"',
]

LAYOUTS = {
    "semantic": f"""<header><h1>Gazette</h1><nav>{MENU_HTML}</nav></header><div role=dialog>We use cookies. Agree?</div>
        <main><article><header><h1>{ARTICLE_BLOCKS[0]}</h1></header>{BODY_TEMPLATE.format("<div class=ad-slot>Buy boats today.</div>")}
        <footer>Filed under boats.</footer></article><section id=comments><h2>Comments</h2>
        {f"<article>{COMMENT_HTML}</article>" * 300}</section></main><aside>{COMMENT_HTML}</aside><footer>© Gazette</footer>""",
    "named": f"""<div id=topNav>{MENU_HTML}</div><div class="layout with-sidebar"><div class=post><h1>{ARTICLE_BLOCKS[0]}</h1>
        <div class=post-body>{BODY_TEMPLATE.format("<form><label>Your mail, please.</label></form>")}</div>
        <div class=comment-list>{COMMENT_HTML * 5}</div></div><div class=sidebar>{COMMENT_HTML}</div></div>""",
    "bare": f"<div>{MENU_HTML}</div><div><h1>{ARTICLE_BLOCKS[0]}</h1>{BODY_TEMPLATE.format('')}</div><div>Gazette, since 1901</div>",
    "table": f"<table><tr><td>{MENU_HTML}<td><h1>{ARTICLE_BLOCKS[0]}</h1>{BODY_TEMPLATE.format('')}<tr><td>Gazette, since 1901</table>",
    "form": f"<form><div class=menu>{MENU_HTML}</div><div id=content><h1>{ARTICLE_BLOCKS[0]}</h1>{BODY_TEMPLATE.format('')}</div></form>",
    "wrapped": f"<div>{MENU_HTML}</div><div><h1>{ARTICLE_BLOCKS[0]}</h1><div><p>{'</div><div><p>'.join(ARTICLE_BLOCKS[1:])}</div></div>",
    "unnamed comments": f"<main><article><h1>{ARTICLE_BLOCKS[0]}</h1>{BODY_TEMPLATE.format('')}</article><div>{COMMENT_HTML}</div></main>",
    "plain": f"<h1>{ARTICLE_BLOCKS[0]}</h1>{BODY_TEMPLATE.format('')}",
}


@pytest.fixture(scope="module")
def extract(spark):
    model = fit_content_model(
        spark.createDataFrame(
            [(None, "x"), ("<p>x", None)], "html string, main_text string"
        )
    )

    def extract_texts(pages):
        pages_df = documents(spark, [(None, page) for page in pages]).withColumnRenamed(
            "text", "html"
        )
        return [
            row["text"]
            for row in collect_and_check_passthrough(
                extract_main_text(pages_df.selectExpr("*", "1 AS text"), model)
            )
        ]

    return extract_texts


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p>a <b>b</b>c\n\t d<p><i>e<br>f", "a bc d\ne\nf"),
        ("<p>&lt;&amp;amp; &#233;&#x1F600;&nbsp;x &copy", "<&amp; é😀 x ©"),
        pytest.param(
            f"&#{'9' * 5000};&#xD800;<![odd]> cut off<a href=",
            "�� cut off",
            id="broken",
        ),
        (
            '<title>t</title><script>a = "</p>"</script><style>p{}</style>x<!-- <p>no -->y',
            "xy",
        ),
        (
            "<div hidden><div>a</div>b</div><p style='display: none'>c</p>d<button>e</button>",
            "d",
        ),
        (
            "<span hidden><span>a</span>b</span>c <span class=ad>d</span> <span class=ad>e</span>",
            "c d e",
        ),
        (
            "</div><ul><li>a<ul><li>b</ul><li>c</ul><table><tr><td>d<td>e</table>1 < 2",
            "a\nb\nc\nd\ne\n1 < 2",
        ),
    ],
)
def test_splits_visible_text_into_blocks(markup, text):
    assert (
        join_blocks(node for node in parse_page(markup).nodes if node.tag == TEXT)
        == text
    )


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30))
def test_malformed_html_parses_to_valid_tree(fragments):
    tree = extract_node_features(parse_page("".join(fragments)))
    assert (tree.depth[1:] == tree.depth[tree.parent[1:]] + 1).all()


def test_message_passing_matches_brute_force_marginals():
    parents = np.array([0, 0, 1, 1, 3, 0, 5])
    depths = np.array([0, 1, 2, 2, 3, 1, 2])
    potentials = np.random.default_rng(0).normal(0, 2, (2, 7, 2, 2))
    expected = np.zeros_like(potentials)
    nodes = np.arange(7)
    for page, states in product(range(2), map(np.array, product([1], *[(0, 1)] * 6))):
        indices = page, nodes, states[parents], states
        expected[indices] += np.exp(potentials[indices][1:].sum())
    forest = Forest([FeatureTree(parents, depths, np.zeros((7, 1)), np.zeros(7))] * 2)
    actual = compute_pairwise_marginals(forest, potentials.reshape(14, 2, 2)).reshape(
        potentials.shape
    )
    assert np.allclose(actual, expected / expected.sum(axis=(2, 3), keepdims=True))


def test_extracts_article_from_handwritten_layouts(extract):
    assert dict(zip(LAYOUTS, extract(LAYOUTS.values()))) == dict.fromkeys(
        LAYOUTS, "\n".join(ARTICLE_BLOCKS)
    )


def test_extraction_is_robust_to_misleading_opaque_and_non_english_names(extract):
    assert dict(zip(PAGES, extract(PAGES.values()))) == MAIN_TEXTS


def test_held_out_pages_are_extracted_accurately(extract):
    pages, expected_texts = zip(*generate_example_pages(200, seed=1))
    actual_counts, expected_counts = (
        Counter(" ".join(texts).split()) for texts in (extract(pages), expected_texts)
    )
    assert (actual_counts & expected_counts).total() > 0.98 * max(
        actual_counts.total(), expected_counts.total()
    )


def test_handles_null_empty_deeply_nested_long_and_duplicate_pages(extract):
    paragraphs = [
        f"Paragraph number {number} has a few more words in it."
        for number in range(5000)
    ]
    nested_page = "<div>" * 3000 + LAYOUTS["plain"]
    pages = [
        None,
        None,
        "",
        f"<nav>{MENU_HTML}</nav>",
        "<a <!",
        nested_page,
        f"<article><p>{'<p>'.join(paragraphs)}",
    ]
    assert extract(pages) == [
        "",
        "",
        "",
        "",
        "",
        "\n".join(ARTICLE_BLOCKS),
        "\n".join(paragraphs),
    ]
    assert extract([]) == []


def test_extracts_exact_article_text_from_generated_pages(spark, sample_dir):
    def extract_article_text(markup):
        blocks = re.split(
            "<p>|</h1>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    expected = {
        row.page_id: extract_article_text(row.html)
        for row in queries.read_table(spark, sample_dir, "pages").collect()
    }
    actual = queries.main_texts(spark, sample_dir).collect()
    assert {row.page_id: row.text for row in actual} == expected
    assert all(row.n_chars == len(row.text) for row in actual)
