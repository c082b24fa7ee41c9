"""Extract a page's main content by propagating paragraph scores up the DOM tree."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from riskloom.llm.kernels.page_tree import (
    ARTICLE_WORDS,
    BOILERPLATE_WORDS,
    HEADINGS,
    Block,
    Element,
    parse_page,
)

# Elements that count as their container's text rather than as containers themselves.
_PROSE_TAGS = HEADINGS | frozenset(
    "blockquote dd dl dt figcaption figure hgroup li ol p pre ul".split()
)
# Article elements that are kept regardless of link density.
_LINE_TAGS = HEADINGS | frozenset("li p td th tr".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_COMMAS = ",\N{ARABIC COMMA}\N{IDEOGRAPHIC COMMA}\N{FULLWIDTH COMMA}"

# Fraction of a paragraph's points credited to its container and each successive ancestor.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# A paragraph accrues its first point over this many characters, plus one per 100 characters.
_FIRST_POINT_CHARS = 25
_MAX_LENGTH_POINTS = 3
# A container marked as an article by its tag or name gets double its score plus this bonus.
_INITIAL_SCORE_BONUS = 5
# Sibling thresholds: a fraction of the best container's points, and an absolute minimum.
_SIBLING_SHARE, _SIBLING_POINTS = 0.2, 5
_MAX_LINK_DENSITY = 0.5


@dataclass(slots=True)
class _SubtreeStats:
    """Totals for an element's subtree, and the ``score`` propagated from its paragraphs."""

    chars: int = 0
    link_chars: int = 0
    points: float = 0.0
    score: float = 0.0

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)


def main_text(html: str) -> str:
    """Return the text of the top-scoring container and its qualifying siblings, in page order."""
    elements, blocks = parse_page(html)
    boilerplate = _find_boilerplate(elements, _compute_subtree_stats(elements, blocks))
    blocks = [block for block in blocks if block.element not in boilerplate]
    stats = _compute_subtree_stats(elements, blocks)
    containers = {None: None}
    for element in elements:
        containers[element] = (
            containers[element.parent] if element.tag in _PROSE_TAGS else element
        )
    for block in blocks:
        container = containers[block.element]
        points = _score_block(block)
        for weight in _ANCESTOR_WEIGHTS:
            if container:
                stats[container].score += weight * points
                container = containers[container.parent]

    def score_candidate(element: Element) -> float:
        subtree = stats[element]
        is_article = element.tag in ("article", "main") or element.words & ARTICLE_WORDS
        score = (
            2 * subtree.score + _INITIAL_SCORE_BONUS
            if is_article and subtree.score
            else subtree.score
        )
        return score * (1 - subtree.link_density)

    best = max(elements, key=score_candidate)
    if not score_candidate(best):
        return ""
    selected = _expand_to_siblings(best, stats)
    for element in elements:
        is_menu = (
            element.tag not in _LINE_TAGS
            and stats[element].link_density > _MAX_LINK_DENSITY
        )
        if element.parent in selected and not is_menu:
            selected.add(element)
    return "\n\n".join(block.text for block in blocks if block.element in selected)


def _score_block(block: Block) -> float:
    length = len(block.text)
    length_points = min(length / _FIRST_POINT_CHARS, 1) + min(
        length / 100, _MAX_LENGTH_POINTS
    )
    return (length_points + sum(map(block.text.count, _COMMAS))) * (
        1 - block.link_chars / length
    )


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _compute_subtree_stats(
    elements: list[Element], blocks: list[Block]
) -> dict[Element, _SubtreeStats]:
    stats = {element: _SubtreeStats() for element in elements}

    def accumulate(
        element: Element, chars: int, link_chars: int, points: float
    ) -> None:
        subtree = stats[element]
        subtree.chars += chars
        subtree.link_chars += link_chars
        subtree.points += points

    for block in blocks:
        accumulate(
            block.element, len(block.text), block.link_chars, _score_block(block)
        )
    for element in reversed(elements[1:]):
        child_stats = stats[element]
        accumulate(
            element.parent,
            child_stats.chars,
            child_stats.link_chars,
            child_stats.points,
        )
    return stats


def _find_boilerplate(
    elements: list[Element], stats: dict[Element, _SubtreeStats]
) -> set[Element]:
    """Return the elements marked as boilerplate by tag or name, and all their descendants.

    An article's own header is exempt, as are wrappers such as a form around the whole page. A
    wrapper contains either the main element, or the title and most of the page's points.
    """
    main_containers, title_containers = set(), set()
    for element in reversed(elements):
        for containers, tag in ((main_containers, "main"), (title_containers, "h1")):
            if element.tag == tag or element in containers:
                containers.update((element, element.parent))

    boilerplate, article_elements = set(), set()
    for element in elements:
        if element.tag == "article" or element.parent in article_elements:
            article_elements.add(element)
        markers = element.words & BOILERPLATE_WORDS | _BOILERPLATE_TAGS & {element.tag}
        is_article_part = element in article_elements or element.words & ARTICLE_WORDS
        is_article_header = markers == {"header"} and is_article_part
        has_most_points = 2 * stats[element].points > stats[elements[0]].points
        is_wrapper = element in main_containers or (
            element in title_containers and has_most_points and element.tag != "header"
        )
        if element.parent in boilerplate or (
            markers and not is_article_header and not is_wrapper
        ):
            boilerplate.add(element)
    return boilerplate


def _expand_to_siblings(
    best: Element, stats: dict[Element, _SubtreeStats]
) -> set[Element]:
    """Return the best container, or its enclosing article, with its qualifying siblings.

    A container other than ``article`` or ``main`` expands to its parent if all its text qualifies.
    """
    best = next(
        (
            element
            for element in _iter_self_and_ancestors(best)
            if element.tag == "article"
        ),
        best,
    )
    min_points = max(_SIBLING_SHARE * stats[best].points, _SIBLING_POINTS)

    def should_include(sibling: Element) -> bool:
        if sibling is best or stats[sibling].link_density > _MAX_LINK_DENSITY:
            return sibling is best
        has_same_markup = (sibling.tag, sibling.words) == (best.tag, best.words)
        meets_threshold = stats[sibling].points >= min_points
        if best.tag in ("article", "main"):
            return has_same_markup and meets_threshold
        is_header = sibling.tag == "header" or "header" in sibling.words
        is_matching_section = has_same_markup and (
            bool(best.words) or best.tag == "section"
        )
        return (
            sibling.tag in _PROSE_TAGS
            or is_header
            or is_matching_section
            or meets_threshold
        )

    while best.parent:
        siblings = [child for child in best.parent.children if stats[child].chars]
        selected = set(filter(should_include, siblings))
        selected_chars = sum(stats[element].chars for element in selected)
        if best.tag in ("article", "main") or selected_chars < stats[best.parent].chars:
            return selected
        best = best.parent
    return {best}
