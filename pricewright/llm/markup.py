"""A lenient HTML parser that keeps only what article extraction needs: block elements and their text."""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from typing import NamedTuple

import xxhash

# Standard HTML tags, grouped by how they affect text extraction.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_WIDGET_TAGS = frozenset(
    "audio button canvas datalist label noscript object select svg template video".split()
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?![^\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for name in ("iframe", "noframes", "script", "style", "textarea", "title")
}
# Open elements that each start tag implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")

_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Keywords in class, id and role attributes that commonly indicate boilerplate or article content.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr "
    "header login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "recommended related replies reply respond search share sharing side sidebar signup social sponsor sponsored "
    "subscribe topbar widget".split()
)
_ARTICLE_WORDS = frozenset("article articlebody content entry main post story".split())
_LAYOUT_WORDS = frozenset("menu nav side sidebar".split())

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([A-Za-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# A digit followed by a letter indicates an auto-generated name, which has no meaningful keywords.
_GENERATED_NAME = re.compile(r"[0-9][A-Za-z]")
_SERIAL_NUMBER = re.compile(r"[-_][0-9]{2,}\b")
# No valid code point has this many digits, and Python raises an error when parsing very long integers.
_LONG_NUMBER = re.compile(r"&#[0-9]{32,};?")


@dataclass(eq=False, slots=True)
class Element:
    """A block element. `role` is a hash of its DOM path, and it contains the page's `blocks[first:end]`."""

    tag: str
    label: str
    parent: Element | None
    role: int
    first: int
    end: int = 0
    is_furniture: bool = False
    is_hidden: bool = False
    in_article: bool = False
    hints_article: bool = False
    may_wrap_page: bool = False
    children: list[Element] = field(default_factory=list)


class Block(NamedTuple):
    """The text between two block boundaries. `prose` is its number of non-link characters."""

    text: str
    prose: int
    element: Element
    token: int


class Page(NamedTuple):
    """A parsed page: its elements (root first) and text blocks, both in document order."""

    elements: list[Element]
    blocks: list[Block]


def parse_page(source: str) -> Page:
    """Parse any string as HTML. Unmatched end tags are ignored, and unclosed elements end with their parent."""
    parser, pos = _PageParser(), 0
    while tag_match := _TAG.search(source, pos):
        parser.add_text(source[pos : tag_match.start()])
        pos, (closing, tag, attributes) = tag_match.end(), tag_match.groups("")
        if closing:
            parser.close(tag.lower())
        elif raw_end_pattern := _RAW_TEXT_END_PATTERNS.get(tag.lower()):
            pos = raw_end_pattern.search(source, pos).end()
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(source[pos:])
    parser.close_down_to(0)
    return parser.page


class _PageParser:
    def __init__(self) -> None:
        self.stack = [Element("", "", None, 0, 0)]
        self.page = Page(self.stack[:], [])
        self.open_depths: defaultdict[str, list[int]] = defaultdict(list)
        self.siblings: Counter[tuple[Element, str]] = Counter()
        self.pieces: list[str] = []
        self.link_chars, self.in_link = 0, False
        self.muted_tag = ""
        self.muted_depth = 0
        self.muted_within = 0

    def add_text(self, text: str) -> None:
        if text and not self.muted_depth:
            self.pieces.append(
                html.unescape(_LONG_NUMBER.sub("�", text)) if "&" in text else text
            )
            self.link_chars += len(self.pieces[-1].strip()) if self.in_link else 0

    def open(self, tag: str, attributes: str) -> None:
        if self.muted_depth:
            self.muted_depth += tag == self.muted_tag
        elif tag in _BLOCK_TAGS:
            self._open_block(tag, attributes)
        elif tag in ("br", "hr"):
            self._end_block()
        elif (
            tag not in _VOID_TAGS
            and tag not in ("html", "head", "body")
            and not attributes.endswith(('"/', " /"))
        ):
            keywords, is_hidden = _parse_attributes(attributes)[1:]
            if tag in _WIDGET_TAGS or is_hidden or keywords & _BOILERPLATE_WORDS:
                self.muted_tag, self.muted_depth = tag, 1
            elif tag == "a":
                self.in_link = "href" in attributes.lower()
        if self.muted_depth and tag in _BLOCK_TAGS:
            self.muted_within += 1

    def close(self, tag: str) -> None:
        if self.muted_depth and (tag not in _BLOCK_TAGS or self.muted_within):
            self.muted_depth -= tag == self.muted_tag
            self.muted_within = (self.muted_within - (tag in _BLOCK_TAGS)) * bool(
                self.muted_depth
            )
        elif tag == "a":
            self.in_link = False
        elif tag in _BLOCK_TAGS:
            self.muted_depth = 0
            depths = self.open_depths[tag]
            self.close_down_to(depths[-1] if depths else len(self.stack))
            self.in_link = False

    def close_down_to(self, depth: int) -> None:
        self._end_block()
        while len(self.stack) > depth:
            element = self.stack.pop()
            element.end = len(self.page.blocks)
            if element.parent:
                self.open_depths[element.tag].pop()

    def _open_block(self, tag: str, attributes: str) -> None:
        self._end_block()
        while self.stack[-1].tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
            self.close_down_to(len(self.stack) - 1)
        parent, (name, keywords, is_hidden) = self.stack[-1], _parse_attributes(
            attributes
        )
        label = f"{tag} {name}"
        # Layout containers with the same label can have different roles, so distinguish them by sibling index.
        self.siblings[parent, label] += tag in ("div", "section", "table", "td", "tr")
        element = Element(
            tag,
            label,
            parent,
            _hash_token(parent.role, f"<{label} {self.siblings[parent, label]}"),
            0,
        )
        element.first, element.is_hidden = (
            len(self.page.blocks),
            is_hidden or parent.is_hidden,
        )
        element.is_furniture = tag in _BOILERPLATE_TAGS or bool(
            keywords & _BOILERPLATE_WORDS
        )
        element.hints_article = tag in ("article", "main") or bool(
            keywords & _ARTICLE_WORDS
        )
        element.may_wrap_page = tag == "form" or bool(
            keywords & _ARTICLE_WORDS and keywords & _LAYOUT_WORDS
        )
        element.in_article = tag == "article" or parent.in_article
        self.open_depths[tag].append(len(self.stack))
        for collection in (parent.children, self.stack, self.page.elements):
            collection.append(element)

    def _end_block(self) -> None:
        if self.pieces:
            text = " ".join("".join(self.pieces).split())
            element = self.stack[-1]
            if text and not element.is_hidden:
                non_link_chars = max(len(text) - self.link_chars, 0)
                self.page.blocks.append(
                    Block(
                        text, non_link_chars, element, _hash_token(element.role, text)
                    )
                )
            self.pieces, self.link_chars = [], 0


def _parse_attributes(attributes: str) -> tuple[str, set[str], bool]:
    """Return the class, id, role and itemprop names without serial numbers, their keywords, and a hidden flag."""
    if not attributes:
        return "", set(), False
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    ).split()
    names = [
        name
        for name in names
        if not name.startswith(("category-", "has-", "no-", "tag-", "with-"))
    ]
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    keywords = {
        word.lower()
        for name in names
        for word in _NAME_WORD.findall(name)
        if not _GENERATED_NAME.search(name)
    }
    return _SERIAL_NUMBER.sub("", " ".join(names)), keywords, is_hidden


def _hash_token(path_hash: int, text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), path_hash) >> 1
