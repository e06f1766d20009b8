"""Parse a web page into an element tree and a list of text blocks, with semantic hints taken from the markup."""

import re
from collections import Counter
from collections.abc import Callable
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by their role in text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noframes noscript object script select style svg template textarea title "
    "video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dt figcaption li p pre summary".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav search".split())
LIST_TAGS = frozenset("dl ol ul".split())
CONTAINER_TAGS = frozenset(
    "article body center details div fieldset figure form hgroup html main section table tbody td tfoot th thead "
    "tr".split()
)
_BLOCK_TAGS = PARAGRAPH_TAGS | BOILERPLATE_TAGS | LIST_TAGS | CONTAINER_TAGS | {"hr"}
# Maps a start tag to the open tags it implicitly closes, up to the nearest enclosing list or table.
_IMPLIED_END_TAGS = {
    tag: group
    for group in ({"li"}, {"dd", "dt"}, {"td", "th"}, {"tr"})
    for tag in group
}

# Keywords in an element's class, id or role that indicate its purpose.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alertdialog comment commentlist comments "
    "complementary consent contentinfo cookie cookies disqus gdpr newsletter popup promo recommended related replies "
    "reply respond sponsor sponsored subscribe".split()
)
UNLIKELY_CONTENT_KEYWORDS = frozenset(
    "alert banner breadcrumb breadcrumbs copyright dialog discussion foot footer header login masthead menu modal nav "
    "navbar navigation notice overlay pager pagination search share sharing side sidebar signup social tags toolbar "
    "topbar widget".split()
)
LIKELY_CONTENT_KEYWORDS = frozenset(
    "article body content entry main post story text".split()
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Keywords that also match inside compound names, such as usercomments or adbox.
_EMBEDDED_KEYWORD_PATTERN = re.compile(
    r"advert|breadcrumb|comment(?!a[rt])|cookie|footer|newsletter|sidebar|sponsor"
    r"|\bad(?=s?(?:banner|block|box|container|slot|unit|wrap))"
)
# Class names that describe an element's state or topic, such as has-sidebar or tag-cookies, not its purpose.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_MARKUP_START_PATTERN = re.compile(r"<[a-zA-Z/!?]")
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


def _extract_element_keywords(tag: str, attributes: dict[str, str | None]) -> set[str]:
    if not attributes:
        return set()
    labels = [
        attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
    ]
    # An aria-label longer than two words is a title and does not indicate the element's purpose.
    if (
        tag in _BLOCK_TAGS
        and len(aria_words := (attributes.get("aria-label") or "").split()) <= 2
    ):
        labels += aria_words
    words = " ".join(
        _NAME_WORD_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", " ".join(labels)))
    ).lower()
    return {*words.split(), *_EMBEDDED_KEYWORD_PATTERN.findall(words)}


class Element:
    """A tree node with character counts for its subtree and the indices of its `first` and `last` text blocks."""

    def __init__(
        self, tag: str, attributes: dict[str, str | None], parent: "Element | None"
    ) -> None:
        self.tag = tag
        self.parent = parent
        self.css_class = attributes.get("class")
        self.names = _extract_element_keywords(tag, attributes)
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        self.unseen = bool(
            tag in _NON_TEXT_TAGS
            or (is_hidden and tag not in ("html", "body"))
            or (parent and parent.unseen)
        )
        self.in_link = bool(
            (tag == "a" and "href" in attributes) or (parent and parent.in_link)
        )
        self.block = self if tag in _BLOCK_TAGS or parent is None else parent.block
        self.article = self if tag == "article" else parent and parent.article
        self.holds_headline = tag in ("h1", "main")
        self.holds_article = tag == "article"
        self.chars = self.link_chars = self.first = self.last = 0

    def include(self, chars: int, link_chars: int, first: int, last: int) -> None:
        self.chars, self.link_chars = self.chars + chars, self.link_chars + link_chars
        self.first, self.last = min(self.first, first), max(self.last, last)

    @property
    def link_density(self) -> float:
        return self.link_chars / self.chars if self.chars else 0.0


class TextBlock(NamedTuple):
    """A run of text that a browser would render as a separate block."""

    owner: Element
    text: str
    link_chars: int


class Page(HTMLParser):
    """A parsed page: its elements that contain text (parents first) and its text blocks in document order.

    Unclosed tags are closed implicitly, as in a browser.
    """

    def __init__(self, html: str) -> None:
        super().__init__()
        self.elements = [Element("html", {}, None)]
        self.blocks: list[TextBlock] = []
        self._open = self.elements[:]
        self._n_open = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self.feed(_OVERSIZED_CHARREF_PATTERN.sub("\ufffd", html))
        # Any unparsed input is either text or a truncated tag or comment. Flush it only if it is text.
        if not _MARKUP_START_PATTERN.match(self.rawdata):
            self.close()
        self._end_block()
        for element in reversed(self.elements[1:]):
            element.parent.holds_headline |= element.holds_headline
            element.parent.holds_article |= element.holds_article
        self._measure()

    def remove(self, predicate: Callable[[Element], bool]) -> None:
        """Remove the block-level elements that match `predicate`, along with their descendants."""
        removed = set()
        for element in self.elements[1:]:
            if element.parent in removed or (
                element.block is element and predicate(element)
            ):
                removed.add(element)
        if removed:
            self.blocks = [block for block in self.blocks if block.owner not in removed]
            self._measure()

    def is_mostly(self, element: Element) -> bool:
        return 2 * element.chars > self.elements[0].chars

    def _measure(self) -> None:
        root, *descendants = self.elements
        for element in self.elements:
            element.chars, element.link_chars, element.first, element.last = (
                0,
                0,
                len(self.blocks),
                -1,
            )
        for index, (owner, text, link_chars) in enumerate(self.blocks):
            owner.include(len(text), link_chars, index, index)
        for element in reversed(descendants):
            if element.chars:
                element.parent.include(
                    element.chars, element.link_chars, element.first, element.last
                )
        self.elements = [root, *(element for element in descendants if element.chars)]

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat `<![` as the start of a comment regardless of what follows, as browsers do."""
        return self.parse_bogus_comment(start)

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    TextBlock(
                        self._open[-1].block, text, min(self._link_chars, len(text))
                    )
                )
            self._pieces, self._link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if (tag in _BLOCK_TAGS or tag == "br") and not self._open[-1].unseen:
            self._end_block()
        if tag == "a":
            self.handle_endtag("a")
        elif (
            tag in _BLOCK_TAGS
            and self._open[-1].block.tag == "p"
            and self._open[-1].tag not in _NON_TEXT_TAGS
        ):
            self.handle_endtag("p")
        if any(
            self._n_open[implied_tag] for implied_tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            boundary_tags = _IMPLIED_END_TAGS[tag] | LIST_TAGS | {"table"}
            nearest_tag = next(
                element.tag
                for element in reversed(self._open)
                if element.tag in boundary_tags
            )
            if nearest_tag in _IMPLIED_END_TAGS[tag]:
                self.handle_endtag(nearest_tag)
        if tag not in _VOID_TAGS:
            element = Element(tag, dict(attrs), self._open[-1])
            element.unseen |= (
                tag not in _BLOCK_TAGS
                and bool(element.names & BOILERPLATE_KEYWORDS)
                and not self._n_open["code"]
            )
            self.elements.append(element)
            self._open.append(element)
            self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        target_open_count = self._n_open[tag] - 1
        while 0 <= target_open_count < self._n_open[tag]:
            if self._open[-1].tag in _BLOCK_TAGS and not self._open[-1].unseen:
                self._end_block()
            self._n_open[self._open.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._open[-1].in_link else 0
