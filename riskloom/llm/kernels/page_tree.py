"""Parse a web page into block-level elements, tolerating malformed HTML as a browser would."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that delimit a text block.
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary"
    " table td th tr ul".split()
)
# Elements whose content is excluded from the extracted text.
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
# Void elements and tags that do not affect the block structure.
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
# The open elements that each start tag implicitly closes, if they are the innermost blocks.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "tr": ("td", "th", "tr"),
} | {cell: ("td", "th") for cell in ("td", "th")}

# Keywords in a class, id or role that indicate boilerplate or main content, respectively.
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb"
    " breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright"
    " dialog disqus footer gdpr header masthead menu menubar modal nav navbar navigation newsletter"
    " notice pager pagination popup promo recommended related replies reply respond responses share"
    " sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
ARTICLE_WORDS = frozenset("article body content entry main post story".split())

# A boilerplate keyword with a position prefix or container suffix, e.g. "topnav" or "commentlist".
_POSITION_PREFIXES = "bottom|global|left|main|page|reader|right|side|site|top|user"
_CONTAINER_SUFFIXES = "area|bar|block|box|container|form|item|links|list|section|slot|thread|unit|wrap|wrapper"
_COMPOUND = re.compile(
    f"(?:{_POSITION_PREFIXES})?({'|'.join(sorted(BOILERPLATE_WORDS))})(?:{_CONTAINER_SUFFIXES})?"
)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Classes that describe an element's features, state or topic, e.g. "has-sidebar", "comments-open".
_DESCRIPTIVE_CLASS = re.compile(
    r"(?<!\S)(?:(?:has|with|no|tag|category)[-_]\S*|comments[-_](?:open|closed|enabled|disabled))"
)
_TAG_START = re.compile(r"<[A-Za-z/!?]")
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{20,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element, with the hint ``words`` from its class, id, role and itemprop."""

    tag: str
    parent: Element | None = None
    words: frozenset[str] = frozenset()
    children: list[Element] = field(default_factory=list)


@dataclass(frozen=True, slots=True)
class Block:
    """A run of text between block boundaries, with its innermost enclosing element."""

    element: Element
    text: str
    link_chars: int


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Return the elements in document order (root first) and the visible text blocks."""
    parser = _Parser()
    # HTMLParser can fail on marked sections and oversized numeric character references. Treat them
    # as comments and replacement characters, as browsers do.
    html = _OVERSIZED_CHAR_REF.sub(
        "\N{REPLACEMENT CHARACTER}", html.replace("<![", "<!_[")
    )
    # Browsers also drop an unterminated tag or comment at the end of a truncated page.
    truncated_tag = _TAG_START.search(html, html.rfind(">") + 1)
    parser.feed(html[: truncated_tag.start()] if truncated_tag else html)
    parser.feed("<!-- -->")
    parser.close()
    parser.end_block()
    return parser.elements, parser.blocks


@dataclass(frozen=True, slots=True)
class _OpenTag:
    """An open tag, with the innermost implicitly closable block and innermost visible element."""

    tag: str
    closable: str
    element: Element
    is_muted: bool


class _Parser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.elements, self.blocks = [Element("root")], []
        self._stack = [_OpenTag("root", "", self.elements[0], False)]
        self._open_tags = Counter()
        self._parts = []
        self._link_chars = 0
        self._in_link = False
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "hr" or (tag == "br" and self._after_break):
            self.end_block()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True
        elif tag not in _IGNORED_TAGS:
            self._open(tag, dict(attrs))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr"):
            self.handle_starttag(tag, attrs)
        elif tag in _BLOCK_TAGS:
            self.end_block()

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._open_tags[tag] and (
            tag in _BLOCK_TAGS or self._stack[-1].is_muted or self._stack[-1].tag == tag
        ):
            self._close(tag)
        elif tag == "p":
            self.end_block()

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].is_muted:
            self._parts.append(data)
            self._after_break &= data.isspace()
            self._link_chars += len(data.strip()) if self._in_link else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            link_chars = min(self._link_chars, len(text))
            self.blocks.append(Block(self._stack[-1].element, text, link_chars))
        self._parts, self._link_chars, self._after_break = [], 0, False

    def _open(self, tag: str, attrs: dict[str, str | None]) -> None:
        if tag == "a":
            self._in_link = "href" in attrs
            return
        if tag in _BLOCK_TAGS:
            while self._stack[-1].closable in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self._close(self._stack[-1].closable)
        parent = self._stack[-1]
        words = _extract_hint_words(attrs)
        is_boilerplate = (
            tag not in _BLOCK_TAGS
            and words & BOILERPLATE_WORDS
            and not self._open_tags["pre"]
        )
        skip_text = (
            parent.is_muted
            or tag in _NON_CONTENT_TAGS
            or _is_hidden(attrs)
            or bool(is_boilerplate)
        )
        element = parent.element
        if tag in _BLOCK_TAGS and not skip_text:
            self.end_block()
            element = Element(tag, parent.element, words)
            parent.element.children.append(element)
            self.elements.append(element)
        closable = (
            tag if tag in _BLOCK_TAGS or tag in _NON_CONTENT_TAGS else parent.closable
        )
        self._stack.append(_OpenTag(tag, closable, element, skip_text))
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and its descendants, including any unclosed link."""
        while True:
            open_tag = self._stack[-1]
            if open_tag.tag in _BLOCK_TAGS and not open_tag.is_muted:
                self.end_block()
                self._in_link &= open_tag.tag in HEADINGS
            self._stack.pop()
            self._open_tags[open_tag.tag] -= 1
            if open_tag.tag == tag:
                return


def _extract_hint_words(attrs: dict[str, str | None]) -> frozenset[str]:
    if not attrs:
        return frozenset()
    hints = " ".join(
        attrs.get(name) or "" for name in ("class", "id", "role", "itemprop")
    )
    words = map(str.lower, _WORD.findall(_DESCRIPTIVE_CLASS.sub("", hints)))
    return frozenset(
        match[1] if (match := _COMPOUND.fullmatch(word)) else word for word in words
    )


def _is_hidden(attrs: dict[str, str | None]) -> bool:
    return (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attrs.get("style") or ""))
    )
