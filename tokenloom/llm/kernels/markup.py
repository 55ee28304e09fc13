"""Parse possibly malformed HTML into blocks of visible text, each labelled with its page zone."""

import re
from collections import Counter
from enum import IntEnum
from functools import lru_cache
from html import unescape
from typing import NamedTuple


class Zone(IntEnum):
    """Page region inferred from markup, ordered from least to most likely to be article content.

    ``FURNITURE`` is boilerplate, such as navigation, footers and ads.
    """

    HIDDEN = 0
    FURNITURE = 1
    FORM = 2
    UNMARKED = 3
    MAIN = 4
    ARTICLE = 5


class Block(NamedTuple):
    """A block of text and the space-separated tags seen since the previous block."""

    tags: str
    text: str
    zone: Zone
    is_prose: bool


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML element categories, ARIA roles, and keywords commonly used in class names and ids.
_INLINE_TAGS = _name_set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr "
    "picture q rb ruby s samp small source span strike strong sub sup time tt u var wbr"
)
_PROSE_TAGS = _name_set("blockquote h1 h2 h3 h4 h5 h6 p pre")
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_AUTO_CLOSING_TAGS = _name_set("li dt dd td th tr option")
_HIDDEN_TAGS = _name_set(
    "audio button canvas datalist object select svg template video"
)
_BOILERPLATE_TAGS = _name_set("aside dialog footer header menu nav search")
_BOILERPLATE_ROLES = _name_set(
    "alert banner complementary contentinfo dialog menu navigation search"
)
_LAYOUT_WORDS = _name_set(
    "banner footer header masthead menu modal nav navbar navigation sidebar"
)
_BOILERPLATE_WORDS = _LAYOUT_WORDS | _name_set(
    "ad ads advert adverts advertisement breadcrumb breadcrumbs comment comments consent cookie "
    "cookies newsletter notice pagination popup promo related replies share social sponsor "
    "sponsored subscribe widget"
)
_CONTENT_NAMES = _name_set(
    "article article-body article-content content entry entry-content main main-content post "
    "post-body post-content story story-body"
)
# Class name prefixes that indicate a state or a topic, such as "has-sidebar" or "tag-social".
_MODIFIERS = _name_set("category has is no tag with without")
# An element marked as boilerplate only by a layout keyword, as in "page sticky-header", is treated as
# a page wrapper if its text exceeds the non-boilerplate text by this ratio. Wrappers may be nested.
_WRAPPER_RATIO = 4
_MAX_WRAPPERS = 3

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]) .*? (?:</\1[^>]*>?|\Z)
           | (/?) ([a-z][^\s/>]*) ((?: [^>=]+ | =\s*+(?:"[^"]*"|'[^']*')? )*+) >?
           | [!?/][^>]*>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Numeric character references this long are invalid, and may exceed Python's int parsing limit.
_OVERLONG_REFERENCE_PATTERN = re.compile(r"&#\d{64,};?")


class _Element(NamedTuple):
    name: str
    zone: Zone
    block_name: str
    layout_no: int | None = None


class _PageParser:
    """Collects text blocks while tracking the stack of open elements.

    Elements marked as boilerplate only by a layout keyword are indexed in document order. The
    keyword is ignored for those listed in ``wrapper_indices``.
    """

    def __init__(self, wrapper_indices: list[int]) -> None:
        self.blocks: list[Block] = []
        self._wrappers = wrapper_indices
        self._layout_sizes = []
        self._marks_content = False
        self._stack = [_Element("", Zone.UNMARKED, "")]
        self._open = Counter()
        self._tags, self._texts = [], []
        self._zone = Zone.UNMARKED
        self._only_links = True
        self._is_prose = False

    def add_text(self, text: str) -> None:
        _, zone, block_name, layout_index = self._stack[-1]
        if zone == Zone.HIDDEN:
            return
        if layout_index is not None:
            self._layout_sizes[layout_index] += len(text.strip())
        if zone != self._zone:
            self.end_block()
            self._zone = zone
        self._texts.append(unescape(text))
        self._is_prose = block_name in _PROSE_TAGS
        self._only_links = self._only_links and (
            self._open["a"] > 0 or not text.strip()
        )

    def add_tag(self, slash: str, name: str, attributes: str) -> None:
        if name == "br":
            self.add_text(" ")
        elif self._texts and name not in _INLINE_TAGS:
            self.end_block()
        self._tags.append(f"<{slash}{name}>")
        if slash:
            self._close(name)
        elif name not in _VOID_TAGS and not (
            name in _HIDDEN_TAGS and attributes.endswith("/")
        ):
            parent_tag = self._stack[-1].block_name
            if name not in _INLINE_TAGS and (
                parent_tag == "p" or (parent_tag == name and name in _AUTO_CLOSING_TAGS)
            ):
                self._close(parent_tag)
            self._push(name, attributes)

    def likely_wrapper(self) -> int | None:
        """Return the index of the layout element that appears to wrap the page content, if any."""
        if self._marks_content or not self._layout_sizes:
            return None
        max_size = max(self._layout_sizes)
        content_size = sum(
            len(block.text) for block in self.blocks if block.zone >= Zone.UNMARKED
        )
        return (
            self._layout_sizes.index(max_size)
            if max_size > _WRAPPER_RATIO * content_size
            else None
        )

    def end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            is_menu = self._only_links and self._zone == Zone.UNMARKED
            zone = Zone.FURNITURE if is_menu else self._zone
            self.blocks.append(Block(" ".join(self._tags), text, zone, self._is_prose))
            self._tags = []
        self._texts, self._only_links = [], True

    def _push(self, name: str, attributes: str) -> None:
        _, parent_zone, block_name, layout_index = self._stack[-1]
        zone = _classify_zone(name, attributes, parent_zone)
        if zone == Zone.FURNITURE != parent_zone:
            wrapper_zone = _classify_zone(
                name, attributes, parent_zone, _BOILERPLATE_WORDS - _LAYOUT_WORDS
            )
            if wrapper_zone != zone:
                index = len(self._layout_sizes)
                self._layout_sizes.append(0)
                zone, layout_index = (
                    (wrapper_zone, None) if index in self._wrappers else (zone, index)
                )
        self._marks_content |= zone >= Zone.MAIN
        self._stack.append(
            _Element(
                name, zone, block_name if name in _INLINE_TAGS else name, layout_index
            )
        )
        self._open[name] += 1

    def _close(self, name: str) -> None:
        """Close the innermost element with this name, if any, and its unclosed descendants."""
        depth = self._open[name]
        while depth and self._open[name] == depth:
            self._open[self._stack.pop().name] -= 1


def text_blocks(html: str) -> list[Block]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed."""
    html = _OVERLONG_REFERENCE_PATTERN.sub("\ufffd", html)
    parser = _parse_html(html, [])
    wrapper_indices = []
    while (
        len(wrapper_indices) < _MAX_WRAPPERS
        and (index := parser.likely_wrapper()) is not None
    ):
        wrapper_indices.append(index)
        parser = _parse_html(html, wrapper_indices)
    return parser.blocks


def _parse_html(html: str, wrapper_indices: list[int]) -> _PageParser:
    parser, position = _PageParser(wrapper_indices), 0
    for match in _MARKUP_PATTERN.finditer(html):
        if match.start() > position:
            parser.add_text(html[position : match.start()])
        _, slash, name, attributes = match.groups()
        if name:
            parser.add_tag(slash, name.lower(), attributes)
        position = match.end()
    parser.add_text(html[position:])
    parser.end_block()
    return parser


@lru_cache(maxsize=4096)
def _classify_zone(
    name: str,
    attribute_text: str,
    parent_zone: Zone,
    hint_words: frozenset[str] = _BOILERPLATE_WORDS,
) -> Zone:
    attribute_pairs = _ATTRIBUTE_PATTERN.findall(attribute_text.lower())
    attributes = {key: value.strip("\"'") for key, value in attribute_pairs}
    style = attributes.get("style", "").replace(" ", "")
    role = attributes.get("role")
    is_hidden = (
        name in _HIDDEN_TAGS or "hidden" in attributes or "display:none" in style
    )
    if parent_zone == Zone.HIDDEN or is_hidden:
        return Zone.HIDDEN
    if name in ("html", "body"):
        return parent_zone
    if "main" in (name, role):
        return max(parent_zone, Zone.MAIN)
    labels = f"{attributes.get('class', '')} {attributes.get('id', '')}".replace(
        "_", "-"
    ).split()
    label_words = [label.split("-") for label in labels]
    hints = {
        words[index]
        for words in label_words
        if words[0] not in _MODIFIERS
        for index in (0, -1)
    }
    boilerplate_hints = hints & hint_words | {name} & _BOILERPLATE_TAGS
    # A header inside an article contains the headline, so it is not boilerplate.
    if (
        boilerplate_hints - ({"header"} if parent_zone == Zone.ARTICLE else set())
        or role in _BOILERPLATE_ROLES
    ):
        return Zone.FURNITURE
    if parent_zone == Zone.FURNITURE:
        return parent_zone
    if name == "form":
        return Zone.FORM
    if "article" in (name, role) or attributes.get("itemprop") == "articlebody":
        return Zone.ARTICLE
    return (
        max(parent_zone, Zone.MAIN)
        if _CONTENT_NAMES.intersection(labels)
        else parent_zone
    )
