"""Extracts the main content of a web page using composite text density.

Each visible element gets a density score: characters per tag, penalised by link density. The element with the highest
sum of child densities is the content root. The minimum density on the path from it to the body is the threshold for
including any other content (Sun, Song and Liao, "DOM based content extraction via text density").

Adverts and user comments can be as dense as the article, so markup is also considered, but only after the whole page
has been scored. Tags and ARIA roles that indicate boilerplate are trusted. A keyword in a class or id only marks an
element as suspected boilerplate, which takes effect only if the page structure supports it.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from enum import Enum
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame

from roadworthy.llm.page_tree import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    PARAGRAPH_TAGS,
    Element,
    parse_page,
)
from roadworthy.llm.tasks import apply_text_udf

# Tags that render no prose, followed by the tags, ARIA roles and class/id keywords that indicate boilerplate.
_HIDDEN_TAGS = frozenset(
    "script style title noscript template iframe svg canvas select button textarea".split()
)
_FURNITURE_TAGS = frozenset("nav menu header footer aside dialog".split())
_FURNITURE_ROLES = frozenset(
    "navigation menu banner contentinfo complementary search dialog alert".split()
)
_COMMENT_WORDS = frozenset("comment comments replies".split())
_FURNITURE_WORDS = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead footer sidebar widget related
    share social cookie cookies consent notice banner popup modal newsletter subscribe signup login discussion
    ad ads advert adverts advertisement sponsor sponsored promo""".split()
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HEADING_RANKS = {f"h{level}": 7 - level for level in range(1, 7)}
_TITLE_RANK = _HEADING_RANKS["h1"]
_LIST_TAGS = frozenset("ul ol div table".split())
_MENU_LINK_DENSITY = 0.8

# Paragraph text shorter than a sentence or two is treated as a byline or caption rather than prose.
_MIN_PROSE_CHARS = 80

_Mark = Enum("_Mark", "NONE DOUBTED COMMENTS FURNITURE")


@dataclass
class _SubtreeStats:
    """Statistics for an element's subtree. ``heading`` and ``prose`` exclude descendants labelled as boilerplate."""

    chars: int
    mark: _Mark
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    heading: int = 0
    prose: int = 0
    density: float = 0.0
    density_sum: float = 0.0


_PageStats = dict[Element, _SubtreeStats]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the ``text`` extracted from ``html`` for every input row, including duplicates.

    The text consists of the content blocks in document order, with whitespace collapsed to single spaces. It is empty
    if the page is null, empty or entirely boilerplate. Ties for the content root go to the first element. There is no
    limit on page length or nesting depth, other columns are ignored, and empty input returns no rows.
    """
    text = apply_text_udf(
        lambda html: main_text(html.decode(errors="replace")), pa.string(), "html"
    )
    return pages.select("page_id", "url", text.alias("text"))


def main_text(html: str) -> str:
    """Extract the main text of a single HTML page."""
    elements, texts = parse_page(html.removeprefix("﻿"))
    content_elements = _content(
        _compute_subtree_stats(_prune_subtrees(elements, _is_hidden))
    )
    return " ".join(
        "".join(
            text if element in content_elements else " " for element, text in texts
        ).split()
    )


def composite_density(
    chars: int, tags: int, link_chars: int, link_tags: int, page_link_share: float
) -> float:
    """Return characters per tag, scaled by a log factor that penalises links. Zero denominators are treated as 1."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    base = log(
        chars / max(chars - link_chars, 1) * link_chars + page_link_share * chars + e
    )
    return (
        chars / tags * log(chars / max(link_chars, 1) * tags / max(link_tags, 1), base)
    )


def _compute_subtree_stats(elements: list[Element]) -> _PageStats:
    stats = {
        element: _SubtreeStats(element.own_chars, _classify_boilerplate(element))
        for element in elements
    }
    in_article = _map_to_nearest_root(
        elements, _filter_by_tag(elements, "article", "main")
    )
    for element in reversed(elements[1:]):
        node = stats[element]
        parent = stats[element.parent]
        if element.tag == "a":
            node.link_chars = node.chars
        if element.tag == "p":
            node.prose = node.chars - node.link_chars
        if element.tag in _HEADING_RANKS and not node.link_chars:
            node.heading = _HEADING_RANKS[element.tag]
        if (
            element.tag in _LIST_TAGS
            and node.link_tags > 1
            and node.link_chars > _MENU_LINK_DENSITY * node.chars
        ):
            node.mark = _Mark.FURNITURE
        if (
            element.tag == "header"
            and node.heading == _TITLE_RANK
            and element in in_article
        ):
            node.mark = _Mark.NONE
        parent.chars += node.chars
        parent.tags += node.tags + 1
        parent.link_chars += node.link_chars
        parent.link_tags += node.link_tags + (element.tag == "a")
        if node.mark is _Mark.NONE:
            parent.heading, parent.prose = (
                max(parent.heading, node.heading),
                parent.prose + node.prose,
            )

    body = stats[elements[0]]
    # Apply a minimum link share, because the logarithm's base would be 1 on a page with no links.
    link_share = max(body.link_chars / max(body.chars, 1), 0.05)
    for element, node in stats.items():
        node.density = composite_density(
            node.chars, node.tags, node.link_chars, node.link_tags, link_share
        )
        # Treat text directly inside a container as an implicit paragraph.
        node.density_sum = composite_density(
            element.own_chars * _is_container(element), 0, 0, 0, link_share
        )
        if element.parent is not None:
            stats[element.parent].density_sum += node.density
    return stats


def _content(stats: _PageStats) -> set[Element]:
    """Return the elements whose direct text is main content.

    Subtrees are selected by density. Markup is then used to add the content root's title, the rest of its enclosing
    article, and any other articles.
    """
    path = _path_to_body(_find_densest_element(stats))
    root = next(filter(_is_container, path))
    body = path[-1]
    main_article = next(filter(_is_article, path), root)
    protected = set(path)
    in_main_article = _map_to_nearest_root(stats, {main_article})

    def is_boilerplate(element: Element) -> bool:
        is_exempt = (
            element in protected
            or element in in_main_article
            and _is_article_section(element, stats)
        )
        return stats[element].mark is not _Mark.NONE and not is_exempt

    candidates = {
        element: stats[element] for element in _prune_subtrees(stats, is_boilerplate)
    }
    if not stats[path[0]].density_sum:
        return set(candidates) if stats[body].chars > stats[body].link_chars else set()
    threshold = min(stats[element].density for element in path)
    dense = _prune_subtrees(
        candidates, lambda element: stats[element].density < threshold
    )
    blocks = [
        root,
        *(
            element
            for element in dense
            if element not in protected and _is_content_block(element, root, stats)
        ),
    ]
    sections = (
        element
        for element in main_article.children
        if element.tag == "section" and main_article is not body
    )
    article_by_element = _map_to_nearest_root(
        candidates, _filter_by_tag(candidates, "article")
    )
    title = _find_title(article_by_element.get(root, root), candidates)
    selected = {
        article_by_element.get(block, block)
        for block in (*blocks, *sections, *title, *_find_articles(candidates))
    }
    return set(_map_to_nearest_root(candidates, selected))


def _find_densest_element(stats: _PageStats) -> Element:
    """Return the element with the highest density sum outside definite boilerplate.

    If it is suspected boilerplate, fall back to the best unlabelled element, but only if that is more article-like:
    it has paragraphs where the first has none, or a higher-ranked heading. A comment section without its own title
    also loses to a fallback with enough prose.
    """
    best, fallback = (
        max(
            _prune_subtrees(stats, lambda element: stats[element].mark in excluded),
            key=lambda element: _candidate_score(element, stats),
        )
        for excluded in ({_Mark.FURNITURE}, set(_Mark) - {_Mark.NONE})
    )
    features = _get_content_features(best, stats)
    if (
        any(stats[element].mark is _Mark.COMMENTS for element in _path_to_body(best))
        and features[1] < _TITLE_RANK
    ):
        return (
            fallback
            if stats[fallback].prose >= _MIN_PROSE_CHARS
            or _get_content_features(fallback, stats) > features
            else best
        )
    return fallback if _get_content_features(fallback, stats) > features else best


def _candidate_score(element: Element, stats: _PageStats) -> float:
    """Return the density sum, or 0 for a body that only wraps containers, whose boilerplate could outscore articles."""
    is_wrapper = (
        element.parent is None
        and not element.own_chars
        and any(map(_is_container, element.children))
    )
    return (
        0.0
        if is_wrapper and not _filter_by_tag(element.children, *PARAGRAPH_TAGS)
        else stats[element].density_sum
    )


def _get_content_features(element: Element, stats: _PageStats) -> tuple[bool, int]:
    """Return whether an element has paragraphs, and the highest heading rank in it or its enclosing article."""
    heading_rank = stats[element].heading
    for ancestor in _path_to_body(element):
        if _is_article(ancestor) or stats[ancestor].mark is not _Mark.NONE:
            heading_rank = max(heading_rank, stats[ancestor].heading)
            break
    return stats[element].prose > 0, heading_rank


def _is_content_block(
    element: Element, content_root: Element, stats: _PageStats
) -> bool:
    """Check whether an element that meets the density threshold should be included with its whole subtree.

    A container qualifies if its density sum exceeds that of each child. A container with only inline text has no
    block children to sum, and qualifies only if the content root has no paragraph tags either, ignoring headings.
    """
    if not _is_container(element):
        return True
    children = [child for child in element.children if child in stats]
    if not _filter_by_tag(children, *BLOCK_TAGS):
        return not _filter_by_tag(
            content_root.children, *PARAGRAPH_TAGS - _HEADING_RANKS.keys()
        )
    return all(
        stats[child].density_sum < stats[element].density_sum for child in children
    )


def _is_article_section(element: Element, stats: _PageStats) -> bool:
    """Check whether suspected boilerplate inside the article is content: it has the title, prose under its own
    heading, or more prose than its parent. Comment sections qualify only if the parent has too little prose.
    """
    node = stats[element]
    parent = stats[element.parent]
    if (
        node.mark is _Mark.FURNITURE
        or node.mark is _Mark.COMMENTS
        and parent.prose >= _MIN_PROSE_CHARS
    ):
        return False
    return (
        node.heading == _TITLE_RANK
        or node.prose >= _MIN_PROSE_CHARS
        and (node.heading > 0 or node.prose > parent.prose)
    )


def _is_article(element: Element) -> bool:
    return element.tag in ("article", "main") or bool(
        _filter_by_tag(element.children, "h1")
    )


def _is_hidden(element: Element) -> bool:
    style = (element.attributes.get("style") or "").replace(" ", "").lower()
    return (
        element.tag in _HIDDEN_TAGS
        or "hidden" in element.attributes
        or "display:none" in style
    )


def _classify_boilerplate(element: Element) -> _Mark:
    attrs, tokens = element.attributes, set()
    if element.tag in _FURNITURE_TAGS or attrs.get("role") in _FURNITURE_ROLES:
        return _Mark.FURNITURE
    # Skip inline elements within prose, where a class like "comment" only styles the article's own text.
    if attrs and (element.tag in BLOCK_TAGS or _is_container(element.parent)):
        # Ignore heading ids, which are usually slugs of the heading text and do not indicate its purpose.
        names = f"{attrs.get('class') or ''} {'' if element.tag in _HEADING_RANKS else attrs.get('id') or ''}"
        tokens = {token.lower() for token in _NAME_TOKEN_PATTERN.findall(names)}
    if tokens & _COMMENT_WORDS:
        return _Mark.COMMENTS
    return (
        _Mark.DOUBTED
        if tokens & _FURNITURE_WORDS or element.tag == "form"
        else _Mark.NONE
    )


def _find_title(content_root: Element, stats: _PageStats) -> list[Element]:
    """Find the main heading for a content root that has none, as titles are too short to meet the density threshold.

    Use the last heading before the content root, or else the first one after it. If the heading is in an ``article``
    or ``main`` element that does not contain the content root, return that whole element.
    """
    headings = _find_main_headings(stats)
    if not headings or not _map_to_nearest_root(
        stats, {content_root}
    ).keys().isdisjoint(headings):
        return []
    heading = next(
        (
            heading
            for heading in reversed(headings)
            if heading.first < content_root.first
        ),
        headings[0],
    )
    ancestor = next(
        (
            element
            for element in _path_to_body(heading)
            if element.tag in ("article", "main")
        ),
        None,
    )
    if ancestor:
        return [heading if ancestor in _path_to_body(content_root) else ancestor]
    return (
        [heading]
        if content_root.parent.first <= heading.first < content_root.first
        else []
    )


def _find_articles(stats: _PageStats) -> list[Element]:
    """Return the ``article`` elements that have a main heading and multiple paragraphs, which excludes teasers."""
    article_by_element = _map_to_nearest_root(stats, _filter_by_tag(stats, "article"))
    paragraphs = (
        element
        for element in _filter_by_tag(stats, "p")
        if stats[element].chars > stats[element].link_chars
    )
    paragraph_counts = Counter(
        article_by_element[element]
        for element in paragraphs
        if element in article_by_element
    )
    return [
        article_by_element[heading]
        for heading in _find_main_headings(stats)
        if paragraph_counts[article_by_element.get(heading)] > 1
    ]


def _find_main_headings(stats: _PageStats) -> list[Element]:
    return [
        element
        for element in stats
        if element.tag == "h1" and not stats[element].link_chars
    ]


def _filter_by_tag(elements: Iterable[Element], *tags: str) -> set[Element]:
    return {element for element in elements if element.tag in tags}


def _prune_subtrees(
    elements: Iterable[Element], should_prune: Callable[[Element], bool]
) -> list[Element]:
    """Drop elements matching ``should_prune`` and their descendants, preserving order. The body is always retained."""
    retained = {}
    for element in elements:
        if (
            element.parent is None
            or element.parent in retained
            and not should_prune(element)
        ):
            retained[element] = None
    return list(retained)


def _map_to_nearest_root(
    elements: Iterable[Element], roots: set[Element]
) -> dict[Element, Element]:
    """Map each root and its descendants to the nearest enclosing root. ``elements`` must be in document order."""
    nearest_root = {}
    for element in elements:
        if root := element if element in roots else nearest_root.get(element.parent):
            nearest_root[element] = root
    return nearest_root


def _path_to_body(element: Element) -> list[Element]:
    path = [element]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    return path


def _is_container(element: Element) -> bool:
    return element.tag in CONTAINER_TAGS or element.parent is None
