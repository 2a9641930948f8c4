"""Tokenization of a web page into a sequence of tags and text runs, with their enclosing elements."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

LINK = "link"
CELL = "cell"

# HTML tags grouped by their role in a page.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TABLE_PARTS = frozenset("table caption thead tbody tfoot tr td th".split())
TEXT_BLOCKS = _HEADINGS | frozenset(
    "p blockquote pre ul ol li dl dt dd figure figcaption br hr".split()
)
LAYOUT_BLOCKS = _TABLE_PARTS | frozenset(
    "div section center address details summary header nav aside footer form menu dialog".split()
)
PAGE_BLOCKS = frozenset("html body main article".split())
_BLOCKS = TEXT_BLOCKS | LAYOUT_BLOCKS | PAGE_BLOCKS
_SEMANTIC_TAGS = frozenset(
    "article section header nav aside footer form menu dialog button select label".split()
)
_HIDDEN_TAGS = frozenset(
    "title script style template noscript iframe object svg canvas audio video textarea".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SIBLING_CLOSED_TAGS = frozenset("li dt dd tr td th option a".split())

# Headings that introduce a comments or related-articles section, in English, German, French and Spanish.
_ASIDE_HEADING = re.compile(
    r"(?:\d+ |readers?'? )?(?:comments?|kommentare?|commentaires?|comentarios?)(?: \(\d+\))?:?"
    r"|\d+ (?:replies|responses)|leave a (?:comment|reply)|related (?:articles|posts|stories)",
    re.IGNORECASE,
)
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects integer strings with thousands of digits, and eight digits already exceed the Unicode range.
_LONG_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_PROSE_WORDS = 5


@dataclass(eq=False)
class Element:
    """An HTML element. ``names`` holds the words in its class, id and role, plus its tag if that is semantic.

    Word counts cover the subtree: ``words`` in total, ``link_words`` in links, and ``prose`` in longer non-link runs.
    """

    tag: str = ""
    parent: Element | None = None
    names: set[str] = field(default_factory=set)
    id_words: frozenset[str] = frozenset()
    block: str = "body"
    unseen: bool = False
    linked: bool = False
    marks_article: bool = False
    in_article: bool = False
    words: int = 0
    link_words: int = 0
    prose: int = 0


class Token(NamedTuple):
    """A tag of the element ``box``, or a text run of ``words`` words inside it. ``feature`` determines its weight.

    An ``implied`` end tag closes its element but has no weight of its own.
    """

    feature: str
    words: int
    text: str
    ends_block: bool
    box: Element
    implied: bool = False


class Page(NamedTuple):
    """A page's visible tokens and elements, in document order. The first element is the document root."""

    tokens: list[Token]
    boxes: list[Element]


class _Tokenizer(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._box = Element()
        self.page = Page([], [self._box])
        self._open_tags: Counter[str] = Counter()
        self._in_running_text = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if (
            tag in _BLOCKS
            and tag not in _VOID_TAGS
            and (self._box.tag == "p" or not self._box.unseen)
        ):
            self._close("p")
        if tag in _SIBLING_CLOSED_TAGS and self._box.tag == tag:
            self._close(tag)
        element = self._enter(tag, {name: value or "" for name, value in attrs})
        self._add_tag(element)
        if not element.unseen:
            self.page.boxes.append(element)
        if tag not in _VOID_TAGS:
            self._box = element
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if (
            (element := self._close(tag, is_written=True))
            and element.block == tag
            and tag not in TEXT_BLOCKS
        ):
            self._in_running_text = False

    def handle_data(self, data: str) -> None:
        element, word_count = self._box, len(data.split())
        if element.unseen:
            return
        if element.tag in _HEADINGS and word_count:
            self._read_heading(element, data)
        element.words += word_count
        if element.linked:
            element.link_words += word_count
        elif word_count >= _PROSE_WORDS and element.block not in _HEADINGS:
            element.prose += word_count
        self.page.tokens.append(
            Token(
                LINK if element.linked else element.block,
                word_count,
                data,
                False,
                element,
            )
        )
        self._in_running_text |= word_count > 0 and element.block == "p"

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # Browsers parse "<![...>" as a comment, whereas the base class may raise an error.
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        while self._box.parent:
            self._close(self._box.tag)

    def _enter(self, tag: str, attributes: dict[str, str]) -> Element:
        parent = self._box
        is_article = tag == "article" or attributes.get("itemprop") == "articleBody"
        hidden = (
            "hidden" in attributes
            or "style" in attributes
            and _HIDING_STYLE.search(attributes["style"])
        )
        element = Element(
            tag,
            parent,
            block=self._block(tag),
            marks_article=is_article,
            in_article=parent.in_article or is_article,
        )
        element.unseen = parent.unseen or tag in _HIDDEN_TAGS or bool(hidden)
        element.linked = parent.linked or tag == "a" and "href" in attributes
        # Skip classes inside code blocks (syntax highlighting) and on <html> or <body> (page state).
        if (
            attributes
            and tag not in ("html", "body")
            and not (self._open_tags["pre"] or self._open_tags["code"])
        ):
            element.names = _split_name_words(
                f"{attributes.get('class', '')} {attributes.get('role', '')}"
            )
            element.id_words = frozenset(
                _split_name_words(attributes.get("id", "")) - element.names
            )
            element.names |= element.id_words
        if tag in _SEMANTIC_TAGS:
            element.names.add(tag)
        # Per the HTML standard, a header is the page banner only outside article, main and section elements.
        if parent.in_article or self._open_tags["main"] or self._open_tags["section"]:
            element.names.discard("header")
        return element

    def _block(self, tag: str) -> str:
        """Return the block type for an element's text. A table in running text is treated as data, not layout."""
        if tag == "table":
            return CELL if self._in_running_text else tag
        if tag in _TABLE_PARTS and self._box.block == CELL:
            return CELL
        return tag if tag in _BLOCKS else self._box.block

    def _read_heading(self, heading: Element, text: str) -> None:
        """Update element names from a heading's text.

        Id words that repeat the heading are dropped, since they describe a topic rather than a page region.
        A comments or related-articles heading marks its container as an aside.
        """
        containers = (
            [heading.parent]
            if heading.parent.tag in LAYOUT_BLOCKS and not heading.parent.words
            else []
        )
        for element in (heading, *containers):
            element.names -= element.id_words & _split_name_words(text)
        if containers and _ASIDE_HEADING.fullmatch(text.strip()):
            heading.parent.names.add("aside")

    def _close(self, tag: str, is_written: bool = False) -> Element | None:
        """Close the innermost open element with this tag, if any, along with its unclosed descendants."""
        while self._open_tags[tag]:
            element, self._box = self._box, self._box.parent
            self._open_tags[element.tag] -= 1
            self._box.words += element.words
            self._box.link_words += element.link_words
            self._box.prose += element.prose
            self._add_tag(element, implied=not is_written or element.tag != tag)
            if element.tag == tag:
                return element
        return None

    def _add_tag(self, element: Element, implied: bool = False) -> None:
        if not element.unseen:
            is_block = element.tag in _BLOCKS
            self.page.tokens.append(
                Token(
                    f"<{element.block}>" if is_block else "<inline>",
                    0,
                    "",
                    is_block,
                    element,
                    implied,
                )
            )


def _split_name_words(names: str) -> set[str]:
    return set(map(str.lower, _NAME_PART.findall(names)))


def parse_page(html: str) -> Page:
    """Parse all visible content of a page, tolerating malformed markup. Boilerplate is not filtered out here."""
    tokenizer = _Tokenizer()
    tokenizer.feed(_LONG_REFERENCE.sub(r"&#\1", html))
    tokenizer.close()
    return tokenizer.page
