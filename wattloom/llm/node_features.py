"""DOM node features for the content extraction model: markup, share of the page text, and position."""

import zlib
from bisect import bisect
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from wattloom.llm.dom import (
    ARTICLE,
    COMMENTS,
    HEADINGS,
    TEXT,
    Node,
    Page,
    part_named,
    normalize_whitespace,
)

FEATURE_SLOTS = 1 << 14

_SHARE_BIN_EDGES = (0.05, 0.2, 0.5, 0.85)
_LINK_BIN_EDGES = (0.25, 0.6, 0.9)
_LENGTH_BIN_EDGES = (25, 80, 250)
_CAPTION_CHARS = 40


class FeatureTree(NamedTuple):
    """Per-node arrays of parent index, depth, hashed feature slots and, for leaves, share of the page text."""

    parent: np.ndarray
    depth: np.ndarray
    features: np.ndarray
    share: np.ndarray


def extract_node_features(page: Page) -> FeatureTree:
    """Extract features for every node in a page."""
    nodes = page.nodes
    text_lengths = [len(node.text.strip()) for node in nodes]
    chars = _subtree_sums(nodes, text_lengths)
    link_chars = _subtree_sums(nodes, [node.link_chars for node in nodes])
    non_link_chars = [total - linked for total, linked in zip(chars, link_chars)]
    containers = _find_containers(nodes, non_link_chars)
    heading = _find_headline(page, non_link_chars, containers)
    has_headline = _subtree_sums(nodes, [i == heading for i in range(len(nodes))])
    first_leaves = _first_leaves(nodes)
    captions = _caption_features(nodes, first_leaves, has_headline)
    repeats = _repetition_features(nodes, first_leaves, chars, heading)
    clutter_flags = [
        (is_clutter(node) and node.claim != "id topic")
        or caption == f"opens {COMMENTS}"
        or repeat == "thread"
        for node, caption, repeat in zip(nodes, captions, repeats)
    ]
    in_clutter = propagate_to_descendants(
        nodes,
        [
            flag and not contains_headline
            for flag, contains_headline in zip(clutter_flags, has_headline)
        ],
    )
    flows = _text_flow_features(nodes, first_leaves, chars)
    articles = [
        i for i, node in enumerate(nodes) if node.part == ARTICLE and not in_clutter[i]
    ]
    main_relations = _relation_features(
        nodes, {_find_main_container(nodes, non_link_chars, containers, in_clutter)}
    )
    headline_relations = _relation_features(
        nodes, {containers[heading]} if heading else set()
    )
    enclosing_articles = [i for i in articles if main_relations[i] in ("holds", "is")]
    article_relations = _relation_features(
        nodes, set(enclosing_articles[-1:] or articles)
    )
    features = [
        _base_feature_slots(
            node.tag,
            node.part,
            "holds" if has_headline[i] else "before" if i < heading else "after",
            headline_relations[i],
            article_relations[i],
            main_relations[i],
            bisect(_SHARE_BIN_EDGES, non_link_chars[i] / max(non_link_chars[0], 1)),
            bisect(_LINK_BIN_EDGES, link_chars[i] / max(chars[i], 1)),
            bisect(_LENGTH_BIN_EDGES, chars[i]),
        )
        + _context_feature_slots(
            node.tag,
            *((node.claim, node.part) if is_clutter(node) else ("", "")),
            captions[i],
            repeats[i],
            flows[i],
            headline_relations[i],
            link_chars[i] > non_link_chars[i],
        )
        for i, node in enumerate(nodes)
    ]
    parents, depths = np.array([(node.parent, node.depth) for node in nodes]).T
    return FeatureTree(
        parents,
        depths,
        np.array(features, np.int16),
        np.array(text_lengths) / max(chars[0], 1),
    )


def is_clutter(node: Node) -> bool:
    """Return whether a node's markup identifies it as a page section other than the article."""
    return node.part not in ("", ARTICLE)


def propagate_to_descendants(nodes: list[Node], flags: list[bool]) -> list[bool]:
    """Return, for each node, whether it or any of its ancestors is flagged."""
    flags = list(flags)
    for i, node in enumerate(nodes):
        flags[i] = flags[i] or flags[node.parent]
    return flags


def label_nodes(page: Page, main_text: str) -> np.ndarray:
    """Label the root and every node containing ground-truth main text as 1, and all other nodes as 0."""
    main_lines = {normalize_whitespace(line) for line in main_text.split("\n")}
    leaves = [node for node in page.nodes if node.tag == TEXT]
    split_blocks = {
        leaf.block
        for leaf, next_leaf in zip(leaves, leaves[1:])
        if leaf.block == next_leaf.block
    }
    is_main = [
        node.tag == TEXT
        and normalize_whitespace(node.text)
        in (main_text if node.block in split_blocks else main_lines)
        for node in page.nodes
    ]
    return np.minimum(_subtree_sums(page.nodes, [True, *is_main[1:]]), 1)


def _subtree_sums(nodes: list[Node], values: list[int]) -> list[int]:
    sums = list(values)
    for i in range(len(nodes) - 1, 0, -1):
        sums[nodes[i].parent] += sums[i]
    return sums


def _first_leaves(nodes: list[Node]) -> list[int]:
    """Return the index of the first text leaf in each node's subtree, or 0 (the root) if there is none."""
    first_leaves = [i if node.tag == TEXT else 0 for i, node in enumerate(nodes)]
    for i in range(len(nodes) - 1, 0, -1):
        first_leaves[nodes[i].parent] = first_leaves[i] or first_leaves[nodes[i].parent]
    return first_leaves


def _last_leaves(nodes: list[Node]) -> list[int]:
    last_leaves = [i if node.tag == TEXT else 0 for i, node in enumerate(nodes)]
    for i in range(len(nodes) - 1, 0, -1):
        last_leaves[nodes[i].parent] = max(last_leaves[i], last_leaves[nodes[i].parent])
    return last_leaves


def _caption_features(
    nodes: list[Node], first_leaves: list[int], has_headline: list[int]
) -> list[str]:
    """Label elements that are, start with or follow a subheading, including the section type its text suggests."""
    captions = [""] * len(nodes)
    last_section_by_parent = {}
    for i, node in enumerate(nodes):
        first_leaf = nodes[first_leaves[i]]
        if node.tag == TEXT or has_headline[i]:
            continue
        if nodes[first_leaf.parent].tag in HEADINGS:
            part, is_topic = part_named(
                first_leaf.text
                if len(first_leaf.text.strip()) <= _CAPTION_CHARS
                else ""
            )
            section_type = (
                "plain" if part in ("", ARTICLE) else "topic" if is_topic else part
            )
            captions[i] = f"{'is' if node.tag in HEADINGS else 'opens'} {section_type}"
            if node.tag in HEADINGS:
                last_section_by_parent[node.parent] = section_type
        elif node.parent in last_section_by_parent:
            captions[i] = f"follows {last_section_by_parent[node.parent]}"
    return captions


def _repetition_features(
    nodes: list[Node], first_leaves: list[int], chars: list[int], heading: int
) -> list[str]:
    """Label elements that are a ``record``, a ``thread`` of records, or a heading directly ``before`` either.

    Records are structurally identical siblings with multiple text leaves that start or end with a short line,
    such as a commenter's name. Comments follow the article, so nodes up to and including the first text after
    the headline are never records.
    """
    leaf_counts = _subtree_sums(nodes, [node.tag == TEXT for node in nodes])
    has_byline = [
        min(chars[first], chars[last]) <= _CAPTION_CHARS
        for first, last in zip(first_leaves, _last_leaves(nodes))
    ]
    child_tags: list[set[str]] = [set() for _ in nodes]
    for node in nodes[1:]:
        child_tags[node.parent].add(node.tag)
    first_body_leaf = next(
        (i for i in range(heading + 1, len(nodes)) if nodes[i].tag == TEXT), 0
    )
    signatures = {
        i: (node.parent, node.tag, nodes[first_leaf].depth, frozenset(child_tags[i]))
        for i, (node, first_leaf) in enumerate(zip(nodes, first_leaves))
        if first_leaf > first_body_leaf and leaf_counts[i] > 1 and has_byline[i]
        if nodes[nodes[first_leaf].parent].tag not in HEADINGS[:3]
    }
    signature_counts = Counter(signatures.values())
    labels = [""] * len(nodes)
    record_chars = Counter()
    for i, signature in signatures.items():
        if signature_counts[signature] > 1 and signature[1] in (
            "article",
            "div",
            "li",
            "p",
            "section",
        ):
            labels[i] = "record"
            record_chars[signature[0]] += chars[i]
    next_sibling_labels = {}
    for i in range(len(nodes) - 1, 0, -1):
        parent = nodes[i].parent
        if record_chars[i] and chars[i] - record_chars[i] <= _CAPTION_CHARS:
            labels[i] = "thread"
            record_chars[parent] += record_chars[i]
        elif nodes[i].tag in HEADINGS and next_sibling_labels.get(parent) in (
            "record",
            "thread",
        ):
            labels[i] = "before"
        next_sibling_labels[parent] = labels[i]
    return labels


def _text_flow_features(
    nodes: list[Node], first_leaves: list[int], chars: list[int]
) -> list[str]:
    """Label elements as ``code`` (within a code or pre tag) or ``inline`` (shorter than their text block)."""
    block_chars = Counter()
    for node, n_chars in zip(nodes, chars):
        block_chars[node.block] += n_chars if node.tag == TEXT else 0
    in_code = propagate_to_descendants(
        nodes, [node.tag in ("code", "pre") for node in nodes]
    )
    return [
        (
            ""
            if node.tag == TEXT
            else (
                "code"
                if is_code
                else (
                    "inline"
                    if 0 < n_chars < block_chars[nodes[first_leaf].block]
                    else ""
                )
            )
        )
        for node, first_leaf, n_chars, is_code in zip(
            nodes, first_leaves, chars, in_code
        )
    ]


def _relation_features(nodes: list[Node], targets: set[int]) -> list[str]:
    """Classify each node as a target, a descendant of one, an ancestor of one, or unrelated."""
    if not targets:
        return ["none"] * len(nodes)
    flags = [i in targets for i in range(len(nodes))]
    return [
        (
            "is"
            if is_target
            else "within" if in_target else "holds" if has_target else "outside"
        )
        for is_target, in_target, has_target in zip(
            flags, propagate_to_descendants(nodes, flags), _subtree_sums(nodes, flags)
        )
    ]


def _find_containers(nodes: list[Node], non_link_chars: list[int]) -> list[int]:
    """Return the index of each node's nearest non-wrapper ancestor."""
    containers = [0] * len(nodes)
    for i, node in enumerate(nodes):
        is_wrapper = (
            non_link_chars[node.parent] == non_link_chars[i]
            and nodes[node.parent].tag != "article"
        )
        containers[i] = containers[node.parent] if is_wrapper else node.parent
    return containers


def _find_headline(page: Page, non_link_chars: list[int], containers: list[int]) -> int:
    """Return the index of the leaf most likely to be the article headline, or 0 (the root) if there is none.

    Prefers an ``h1`` or ``h2`` that makes up at least a third of the page title, then an ``h1`` grouped with
    the body text. The grouping check excludes site names, which sit in a separate container with only links.
    """
    candidates = []
    for i, node in enumerate(page.nodes):
        element = page.nodes[node.parent]
        if node.tag == TEXT and element.tag in ("h1", "h2"):
            text = normalize_whitespace(node.text)
            matches_title = text in page.title and 3 * len(text) >= len(page.title)
            in_content = (
                containers[i] == element.parent
                or page.nodes[containers[i]].part == ARTICLE
            )
            if matches_title or (
                element.tag == "h1" and non_link_chars[i] and in_content
            ):
                candidates.append((matches_title, non_link_chars[i], -i))
    return -max(candidates)[2] if candidates else 0


def _find_main_container(
    nodes: list[Node],
    non_link_chars: list[int],
    containers: list[int],
    in_clutter: list[bool],
) -> int:
    """Return the index of the element with the most non-link text in its own paragraphs, ignoring clutter."""
    scores = [0] * len(nodes)
    for i, node in enumerate(nodes):
        if node.tag == TEXT and not in_clutter[i]:
            scores[containers[i]] += non_link_chars[i]
    return scores.index(max(scores))


@lru_cache(maxsize=1 << 16)
def _base_feature_slots(
    tag: str,
    part: str,
    heading: str,
    headed: str,
    declared: str,
    core: str,
    share: int,
    links: int,
    length: int,
) -> tuple[int, ...]:
    kind = "text" if tag == TEXT else part if part in ("", ARTICLE) else "clutter"
    features = (
        "bias",
        f"tag {tag} {core == 'within'}",
        f"part {part} {heading == 'holds'}",
        f"kind {kind}",
        f"heading {kind} {heading}",
        f"declared {kind} {declared}",
        f"core {kind} {core}",
        f"headed {kind} {headed} {core}",
        f"place {kind} {heading} {declared} {core}",
        f"region {kind} {headed} {declared} {core}",
        f"share {kind} {share} {core == 'within'}",
        f"links {kind} {links} {tag == 'p'}",
        f"length {kind} {length} {core == 'within'}",
    )
    return _hash_to_slots(features)


@lru_cache(maxsize=1 << 16)
def _context_feature_slots(
    tag: str,
    claim: str,
    part: str,
    caption: str,
    repeat: str,
    flow: str,
    headed: str,
    is_linked: bool,
) -> tuple[int, ...]:
    """Hash the context features that support or contradict the section type implied by an element's markup."""
    features = (
        f"claim {claim} {caption.partition(' ')[0]} {is_linked}",
        f"claim and caption {claim} {caption}",
        f"claim of {claim} {part == COMMENTS} {tag in HEADINGS}",
        f"claim in place {claim} {repeat} {headed}",
        f"flow {flow} {claim}",
        f"caption {caption} {repeat} {is_linked}",
        f"caption in place {caption} {bool(claim)} {headed}",
        f"repeat {repeat} {tag}",
    )
    return _hash_to_slots(features)


def _hash_to_slots(features: tuple[str, ...]) -> tuple[int, ...]:
    return tuple(zlib.crc32(feature.encode()) % FEATURE_SLOTS for feature in features)
