"""Main text extraction from web pages, using a graphical model over each page's DOM tree.

The model is fitted on a bounded number of labelled pages and has a fixed size of 400 KB. Inference takes a
single pass over the pages with no shuffle.
"""

from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.llm.batches import Columns, derive_columns
from wattloom.llm.columns import isolate_columns
from wattloom.llm.content_model import ContentModel, Forest
from wattloom.llm.dom import TEXT, Page, join_blocks, parse_page
from wattloom.llm.example_pages import generate_example_pages
from wattloom.llm.node_features import (
    extract_node_features,
    propagate_to_descendants,
    is_clutter,
    label_nodes,
)
from wattloom.llm.scratch import keep

MAX_TRAINING_PAGES = 100
MAX_TRAINING_PAGE_BYTES = 200_000

_OVERSAMPLING_FACTOR = 20


@isolate_columns("html")
def extract_main_text(
    pages: DataFrame, model: ContentModel, threshold: float = 0.5
) -> DataFrame:
    """Replace ``html`` with the ``text`` of the leaf nodes whose marginal content probability exceeds ``threshold``.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined
    with newlines in document order. A ``br`` ends a block. ``confidence`` is the mean marginal of the returned text.

    A null or empty page, or one without content, gives an empty text and a null confidence. Malformed, deeply
    nested and long pages are parsed in full. Rows are processed independently, so ids, ties and duplicates have
    no effect. Other columns pass through, but existing ``text`` and ``confidence`` columns are overwritten.
    Empty input gives an empty result.
    """
    extract = partial(_extract_main_text, model=model, threshold=threshold)
    return derive_columns(pages, ["html"], extract, "text string, confidence double")


def fit_content_model(
    labelled: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_page_bytes: int = MAX_TRAINING_PAGE_BYTES,
    examples: int = 1200,
) -> ContentModel:
    """Fit a model on rows of ``html`` and ground-truth ``main_text``, which has one block per line.

    Up to ``max_pages`` rows of at most ``max_page_bytes`` each are sampled by hash, skipping rows with a null.
    ``examples`` synthetic pages from ``generate_example_pages`` are added to cover layouts the sample lacks.
    """
    sample = _sample_pages(
        labelled.select("html", "main_text"), F.lit(True), max_pages, max_page_bytes
    ).collect()
    pages = [
        (parse_page(html), main_text)
        for html, main_text in (*sample, *generate_example_pages(examples))
    ]
    if not pages:
        raise ValueError("There are no labelled pages to learn from.")
    labels = np.concatenate([label_nodes(page, main_text) for page, main_text in pages])
    return ContentModel.fit(
        Forest([extract_node_features(page) for page, _ in pages]), labels
    )


def label_by_markup(
    pages: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_page_bytes: int = MAX_TRAINING_PAGE_BYTES,
) -> DataFrame:
    """Return ``html`` and a ``main_text`` label derived from semantic markup, for a bounded sample of pages.

    If a page has exactly one ``article`` element and it contains an ``h1``, the article's full text is the label.
    For other pages, and for articles that may contain clutter, ``main_text`` is null, so name-based heuristics
    never decide what a label contains.
    """
    sample = _sample_pages(
        pages.select("html"),
        F.col("html").contains("<article"),
        max_pages,
        max_page_bytes,
    )
    return keep(
        derive_columns(
            sample,
            ["html"],
            _extract_markup_labels,
            "main_text string",
            keep_inputs=True,
        ),
        "labels",
    )


def _sample_pages(
    pages: DataFrame, is_eligible: Column, max_pages: int, max_page_bytes: int
) -> DataFrame:
    """Sample eligible rows by smallest hash. Downsampling first avoids every task returning a full top-k."""
    row_bytes = sum(F.octet_length(name).cast("long") for name in pages.columns)
    row_hash = F.xxhash64(*pages.columns)
    stride = max(pages.count() // (_OVERSAMPLING_FACTOR * max(max_pages, 1)), 1)
    return (
        pages.filter(
            (row_hash % stride == 0) & (row_bytes <= max_page_bytes) & is_eligible
        )
        .orderBy(row_hash)
        .limit(max_pages)
    )


def _parse_all(markup: pa.Array) -> list[Page]:
    return [
        parse_page((html or b"").decode(errors="replace"))
        for html in markup.cast(pa.large_binary()).to_pylist()
    ]


def _extract_main_text(
    markup: pa.Array, model: ContentModel, threshold: float
) -> Columns:
    pages = _parse_all(markup)
    forest = Forest([extract_node_features(page) for page in pages])
    marginals = model.content_marginals(forest)
    is_content = marginals > threshold
    page_starts = forest.offsets[:-1]
    texts = [
        join_blocks(
            node for node in compress(page.nodes, content_mask) if node.tag == TEXT
        )
        for page, content_mask in zip(pages, np.split(is_content, page_starts[1:]))
    ]
    total_weight, weighted_sum = (
        np.add.reduceat(forest.share * is_content * factor, page_starts)
        for factor in (1, marginals)
    )
    return {
        "text": texts,
        "confidence": pa.array(
            weighted_sum / np.where(total_weight > 0, total_weight, 1),
            mask=total_weight == 0,
        ),
    }


def _extract_markup_labels(markup: pa.Array) -> Columns:
    return {"main_text": [_extract_article_text(page) for page in _parse_all(markup)]}


def _extract_article_text(page: Page) -> str | None:
    nodes = page.nodes
    is_article = [node.tag == "article" for node in nodes]
    article_nodes = list(compress(nodes, propagate_to_descendants(nodes, is_article)))
    if (
        sum(is_article) != 1
        or not any(node.tag == "h1" for node in article_nodes)
        or any(map(is_clutter, article_nodes))
    ):
        return None
    return join_blocks(node for node in article_nodes if node.tag == TEXT)
