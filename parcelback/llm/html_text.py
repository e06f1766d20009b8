"""Extract the main text of web pages by scoring the element tree.

A page is parsed into elements and text blocks. Elements marked up as boilerplate (menus, footers, ads, comments and
so on) are removed. Each remaining paragraph is scored by length and comma count, and its score propagates to its
ancestors with a weight that decays at each level. A container's score is discounted by its link density.
Paragraphs next to a headline are boosted, and those in a thread of posts are heavily down-weighted.
The highest-scoring container is selected, along with siblings that appear to continue its content.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame

from parcelback.llm.batches import map_column
from parcelback.llm.columns import null_to_empty
from parcelback.llm.html_tree import (
    CONTAINER_TAGS,
    BOILERPLATE_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    BOILERPLATE_KEYWORDS,
    LIKELY_CONTENT_KEYWORDS,
    PARAGRAPH_TAGS,
    UNLIKELY_CONTENT_KEYWORDS,
    TextBlock,
    Element,
    Page,
)

# Matches comment section headings in English, French, German and Spanish.
_COMMENTS_HEADING = re.compile(
    r"[\d ]*(reader |user )?(comments?|replies|commentaires?|kommentare?|comentarios?)[\d ():]*",
    re.IGNORECASE,
)
_MASTHEAD_KEYWORDS = frozenset("banner header masthead topbar".split())
_SENTENCE_ENDS = tuple('.!?…。"”»')

_ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_SHORT_BLOCK_CHARS = 25
_MAX_LABEL_CHARS = 80
_MAX_MASTHEAD_CHARS = 200
_SIBLING_SCORE_RATIO = 0.2
_POST_SCORE_RATIO = 0.02
_HEADLINE_FACTOR = 2


def _is_marked_as_boilerplate(element: Element) -> bool:
    if element.tag in ("html", "body", "main") or (
        element.tag == "article" and element.holds_headline
    ):
        return False
    if element.names & BOILERPLATE_KEYWORDS:
        return True
    if "header" in (element.tag, *element.names) and element.holds_headline:
        return not (
            element.article
            or element.parent.tag == "main"
            or element.parent.names & LIKELY_CONTENT_KEYWORDS
        )
    return (
        element.tag in BOILERPLATE_TAGS
        or element.tag == "form"
        or bool(element.names & UNLIKELY_CONTENT_KEYWORDS)
    )


def _remove_boilerplate(page: Page) -> None:
    """Remove boilerplate elements from the page in two passes.

    Some sites wrap the whole page in a form, or in an element named after its sidebar or ads. Possible wrappers are
    therefore deferred to the second pass and evaluated by their fraction of the remaining text.
    """

    def is_definite_boilerplate(element: Element) -> bool:
        if not _is_marked_as_boilerplate(element):
            is_plain_container = (
                element.tag in ("div", "section") and not element.holds_headline
            )
            return is_plain_container and bool(
                _COMMENTS_HEADING.fullmatch(page.blocks[element.first].text)
            )
        wraps_article = (
            element.holds_article
            and page.is_mostly(element)
            and not element.names & BOILERPLATE_KEYWORDS
        )
        return element.tag in BOILERPLATE_TAGS or not (
            element.holds_headline or wraps_article
        )

    def is_non_wrapper_boilerplate(element: Element) -> bool:
        is_masthead = (
            element.names & _MASTHEAD_KEYWORDS
            and element.chars <= _MAX_MASTHEAD_CHARS
            and not element.holds_article
        )
        return _is_marked_as_boilerplate(element) and bool(
            is_masthead or not page.is_mostly(element)
        )

    page.remove(is_definite_boilerplate)
    page.remove(is_non_wrapper_boilerplate)


def _is_label(block: TextBlock) -> bool:
    """Return whether a block is a short label (e.g. a name, date or linked title) rather than prose or a subheading."""
    is_heading_or_sentence = block.owner.tag in HEADING_TAGS or block.text.endswith(
        _SENTENCE_ENDS
    )
    return len(block.text) <= _MAX_LABEL_CHARS and (
        block.link_chars > 0 or not is_heading_or_sentence
    )


def _find_post_elements(page: Page) -> set[Element]:
    """Find the elements of comments and teasers that have no identifying keyword.

    Posts are detected as sibling containers that share a tag and class and all start with a label.
    """
    sibling_groups = defaultdict(list)
    for element in page.elements[1:]:
        if (
            element.tag in ("article", "div", "li")
            and element.last > element.first
            and not element.holds_headline
        ):
            sibling_groups[element.parent, element.tag, element.css_class].append(
                element
            )
    posts = set()
    for siblings in sibling_groups.values():
        if len(siblings) > 1 and all(
            _is_label(page.blocks[sibling.first]) for sibling in siblings
        ):
            posts.update(siblings)
    for element in page.elements[1:]:
        if element.parent in posts:
            posts.add(element)
    return posts


def _score_paragraph(text: str) -> float:
    if len(text) < _SHORT_BLOCK_CHARS:
        return len(text) / 100
    return 1 + sum(map(text.count, ",，、،")) + min(len(text) / 100, 3)


class _ContentScores:
    """Content scores per element: `points` from descendant paragraphs, and `own` from those it directly contains."""

    def __init__(self, page: Page, posts: set[Element]) -> None:
        self.page = page
        self.points = Counter()
        self.own = Counter()
        self.bonus = Counter()
        self.under_headline = {
            block.owner.parent for block in page.blocks if block.owner.tag == "h1"
        }
        # A wrapper that adds no text does not count as an ancestor level, and its child inherits its bonus.
        effective_parents = {}
        for element in page.elements[1:]:
            has_content_hint = (
                element.tag == "main" or element.names & LIKELY_CONTENT_KEYWORDS
            )
            bonus = (
                0
                if element in posts
                else 25 if element.tag == "article" else 10 if has_content_hint else 0
            )
            if element.parent.chars == element.chars:
                effective_parents[element], self.bonus[element] = effective_parents.get(
                    element.parent
                ), max(bonus, self.bonus[element.parent])
            else:
                effective_parents[element], self.bonus[element] = element.parent, bonus
        for owner, text, _ in page.blocks:
            points = _score_paragraph(text) * (
                _POST_SCORE_RATIO if owner in posts else 1
            )
            container = owner.parent if owner.tag in PARAGRAPH_TAGS else owner
            self.own[container] += points
            for weight in _ANCESTOR_SCORE_WEIGHTS:
                self.points[container] += weight * points
                if not (container := effective_parents.get(container)):
                    break

    def score(self, element: Element) -> float:
        points = self.points[element] + _HEADLINE_FACTOR * self.own[element] * (
            element in self.under_headline
        )
        return (
            (points + self.bonus[element]) * (1 - element.link_density)
            if points
            else 0.0
        )

    def story(self) -> set[Element]:
        """Return the top-scoring container, expanded to its enclosing article or wrappers, and its related siblings."""
        best = max(reversed(self.page.elements), key=self.score)
        if not self.score(best):
            return set()
        best, best_points = best.article or best, self.points[best]
        while (
            best.parent
            and best.tag not in ("article", "main")
            and best.parent.chars == best.chars
        ):
            best = best.parent
        siblings = [
            element for element in self.page.elements if element.parent is best.parent
        ]
        siblings = [element for element in siblings if element.link_density <= 0.25]
        continuations = (
            sibling
            for sibling in siblings
            if self._continues(best, best_points, sibling)
        )
        return {best, *self._opening(best, siblings), *continuations}

    @staticmethod
    def _opening(best: Element, siblings: list[Element]) -> list[Element]:
        """Return the headline and lead elements that precede `best` within a shared parent container."""
        if (
            best.holds_headline
            or not best.parent
            or best.parent.tag in ("html", "body")
        ):
            return []
        preceding = [sibling for sibling in siblings if sibling.first < best.first]
        start = max(
            (sibling.first for sibling in preceding if sibling.holds_headline),
            default=best.first,
        )
        return [sibling for sibling in preceding if sibling.first >= start]

    def _continues(self, best: Element, best_points: float, sibling: Element) -> bool:
        """Return whether `sibling` is part of the same content as the top-scoring container `best`."""
        same_tag_and_class = (sibling.tag, sibling.css_class) == (
            best.tag,
            best.css_class,
        )
        is_label = _is_label(self.page.blocks[sibling.first])
        if best.tag in ("article", "main"):
            is_headline = sibling.tag == "h1" and (
                best.tag == "main" or not best.holds_headline
            )
            return is_headline or (
                same_tag_and_class
                and self.bonus[sibling] > 0
                and sibling.chars >= _SIBLING_SCORE_RATIO * best.chars
            )
        if sibling.tag in PARAGRAPH_TAGS or sibling.tag in LIST_TAGS:
            return not (is_label and best.holds_headline)
        are_paragraphs = (
            best.first == best.last and sibling.first == sibling.last and not is_label
        )
        if same_tag_and_class and (
            best.css_class or best.tag == "section" or are_paragraphs
        ):
            return True
        # Ignore points from paragraphs in nested containers, since that structure is typical of comments and teasers.
        return self.own[sibling] >= max(10, _SIBLING_SCORE_RATIO * best_points)


def main_text(html: str) -> str:
    """Return a page's main text in document order, one block per line, with whitespace collapsed within each block."""
    page = Page(html)
    _remove_boilerplate(page)
    if posts := _find_post_elements(page):
        # Per the HTML standard, nested articles represent comments on the outer article.
        page.remove(
            lambda element: element in posts
            and element.tag == "article"
            and bool(element.parent.article)
        )
    content_elements = _ContentScores(page, posts).story()
    for element in page.elements[1:]:
        is_link_list = (
            element.tag in LIST_TAGS or element.tag in CONTAINER_TAGS
        ) and element.link_density > 0.6
        if element.parent in content_elements and not is_link_list:
            content_elements.add(element)
    return "\n".join(
        block.text for block in page.blocks if block.owner in content_elements
    )


def extract_main_text(
    pages: DataFrame, *, html: str = "html", keep: Sequence[str] | None = None
) -> DataFrame:
    """Add a `text` column with the main content of each full page, with character references decoded.

    Null or empty pages, and pages with only boilerplate and links, yield an empty string. Malformed markup is parsed
    on a best-effort basis, and nesting depth is unlimited. Rows are processed independently, without a shuffle.
    """
    return map_column(
        pages,
        null_to_empty(html),
        lambda batch: [list(map(main_text, batch.to_pylist()))],
        "text string",
        keep,
    )
