"""Identify the boilerplate and content regions of a page from its markup and text density."""

import math
import re
from collections import defaultdict
from collections.abc import Iterable

from firstrung.llm.html_blocks import HEADING_TAGS, PARAGRAPH_TAGS, Block, Element

# Tags, ARIA roles and class or id keywords that indicate boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies copyright disclaimer discussion disqus foot footer gdpr login masthead menu "
    "modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies reply "
    "respond share sharing side sidebar signup skip social sponsor sponsored subscribe tags toolbar topbar "
    "trending widget".split()
)

# Classes with these prefixes describe a topic or layout, e.g. ``tag-cookies`` and ``has-sidebar``.
_DESCRIPTIVE_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

# Headings that start a comments or related-articles section.
_TRAILING_SECTION_HEADING = re.compile(
    r"\W*\d* ?(reader'?s?'? )?(comments?|comentarios|commentaires|kommentare|replies|responses)[\W\d]*"
    r"|leave a (comment|reply)\W*|related (articles|posts|stories)\W*",
    re.IGNORECASE,
)

_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Per-level decay of the text score, so a parent outscores its child only if it adds enough text.
_DECAY = 0.7

# Extra weight that text next to the title contributes to its own container's score.
_TITLE_BONUS = 3


class Layout:
    """Page regions as element sets: boilerplate (``furniture``), the ``article``, if any, and the ``densest`` region.

    The densest region does not rely on article markup, so it also works for pages that have none.
    """

    def __init__(self, elements: list[Element], blocks: list[Block]):
        self._elements = elements
        self._titled = self._around(
            element for element in elements if element.tag == "h1"
        )
        self.furniture = self._find_furniture(blocks)
        candidate_blocks = [
            block for block in blocks if block.element not in self.furniture
        ]
        self.article = self._within(
            self._find_articles(self._text_below(candidate_blocks))
        )
        self.densest = self._within(self._find_densest(candidate_blocks))

    def _find_furniture(self, blocks: list[Block]) -> set[Element]:
        """Find boilerplate elements, ignoring forms and classes like ``sidebar-layout`` that wrap the whole page."""
        text_lengths = self._text_below(blocks)
        total_length = text_lengths[self._elements[0]]
        content_elements = self._within(
            element
            for element in self._elements
            if _is_article(element) or _is_main(element)
        )
        main_ancestors = self._around(filter(_is_main, self._elements))
        article_ancestors = self._around(
            element for element in self._titled if _is_article(element)
        )
        headings = (block for block in blocks if block.element.box.tag in HEADING_TAGS)
        trailing_sections = {
            block.element.box.parent
            for block in headings
            if _TRAILING_SECTION_HEADING.fullmatch(block.text)
        }
        trailing_sections = trailing_sections - self._titled if self._titled else set()

        def is_boilerplate(element: Element) -> bool:
            role = element.attributes.get("role")
            if (
                element.tag in BOILERPLATE_TAGS
                or role in BOILERPLATE_ROLES
                or element in trailing_sections
            ):
                return True
            if element.tag == "header":
                return element not in content_elements
            names = _extract_class_and_id_words(element)
            is_page_header = "header" in names and element not in content_elements
            if not (
                element.tag == "form" or names & BOILERPLATE_NAMES or is_page_header
            ):
                return False
            is_page_wrapper = (
                element in self._titled and 2 * text_lengths[element] > total_length
            )
            return not (
                element in main_ancestors
                or element in article_ancestors
                or is_page_wrapper
            )

        return self._within(filter(is_boilerplate, self._elements))

    def _find_articles(self, text_lengths: dict[Element, float]) -> list[Element]:
        """Return the largest article, preferring one that contains the title, or fall back to the main regions."""
        main_regions = [
            element
            for element in self._elements
            if _is_main(element) and text_lengths[element]
        ]
        articles = [
            element
            for element in self._elements
            if _is_article(element) and text_lengths[element]
        ]
        best = max(
            articles,
            key=lambda article: (article in self._titled, text_lengths[article]),
            default=None,
        )
        scope = max(main_regions, key=text_lengths.get, default=self._elements[0])
        # Treat a small article without the title as a teaser rather than the main content.
        return (
            [best]
            if best
            and (best in self._titled or 4 * text_lengths[best] >= text_lengths[scope])
            else main_regions
        )

    def _find_densest(self, blocks: list[Block]) -> list[Element]:
        """Return the container with the highest text score and any siblings that continue its content."""
        scores = self._text_below(blocks, _DECAY)
        prose_lengths = defaultdict(float)
        title_parents = {
            block.element.box.parent
            for block in blocks
            if block.element.box.tag == "h1"
        }
        for block in blocks:
            box = block.element.box
            if box.parent in title_parents and box.tag not in HEADING_TAGS:
                scores[box.parent] += _TITLE_BONUS * block.plain_length
            if box.tag in PARAGRAPH_TAGS:
                prose_lengths[box.parent] += block.plain_length
        if not scores:
            return []
        best = max(scores, key=scores.get)

        def is_continuation(sibling: Element) -> bool:
            is_related = (sibling.tag, sibling.attributes) == (
                best.tag,
                best.attributes,
            ) or sibling in title_parents
            return sibling.tag in PARAGRAPH_TAGS | HEADING_TAGS or prose_lengths[
                sibling
            ] > (0 if is_related else prose_lengths[best] or math.inf)

        return [
            best,
            *(
                element
                for element in self._elements
                if element.parent is best.parent and is_continuation(element)
            ),
        ]

    def _text_below(
        self, blocks: Iterable[Block], decay: float = 1.0
    ) -> dict[Element, float]:
        """Count non-link characters under each element, applying ``decay`` per level above a block's container."""
        direct_lengths = defaultdict(float)
        subtree_lengths = defaultdict(float)
        for block in blocks:
            direct_lengths[block.element.box] += block.plain_length
        for element in reversed(self._elements):
            if element.parent and (
                element in direct_lengths or element in subtree_lengths
            ):
                subtree_lengths[element.parent] += direct_lengths.get(
                    element, 0
                ) + decay * subtree_lengths.get(element, 0)
            if element in direct_lengths:
                subtree_lengths[element] += direct_lengths[element] * decay
        return subtree_lengths

    def _within(self, roots: Iterable[Element]) -> set[Element]:
        descendants = set(roots)
        for element in self._elements:
            if element.parent in descendants:
                descendants.add(element)
        return descendants

    @staticmethod
    def _around(elements: Iterable[Element]) -> set[Element]:
        ancestors = set()
        for element in elements:
            while element and element not in ancestors:
                ancestors.add(element)
                element = element.parent
        return ancestors


def _is_article(element: Element) -> bool:
    return element.tag == "article" or element.attributes.get("role") == "article"


def _is_main(element: Element) -> bool:
    return element.tag == "main" or element.attributes.get("role") == "main"


def _extract_class_and_id_words(element: Element) -> set[str]:
    """Return the lowercase words in the element's class and id.

    Skips the body's attributes, which describe the whole page, and heading ids, which repeat the heading text.
    """
    attributes = element.attributes
    if not attributes or element.tag in ("body", "html") or element.box.tag == "pre":
        return set()
    names = [
        *attributes.get("class", "").split(),
        "" if element.tag in HEADING_TAGS else attributes.get("id", ""),
    ]
    return {
        part.lower()
        for name in names
        if not name.startswith(_DESCRIPTIVE_PREFIXES)
        for part in _NAME_PARTS.findall(name)
    }
