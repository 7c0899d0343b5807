"""Parse a web page into a tree of hashed elements and a list of text fragments.

Like a browser, the parser tolerates unclosed, stray and misnested tags. It is single-pass and
non-recursive, so it runs in linear time even on deeply nested or malformed pages.
"""

import html
import re
from collections import Counter
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Standard HTML elements, grouped by how they affect text extraction.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PROSE_TAGS = HEADING_TAGS | set(
    "p pre blockquote ul ol li dl dt dd figure figcaption address".split()
)
_BLOCK_TAGS = PROSE_TAGS | set(
    """html body main article section div center header footer nav aside menu dialog form fieldset
    legend details summary hgroup table caption thead tbody tfoot tr td th hr""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FORMATTING_TAGS = set(
    "b i u s em strong small big font tt code sub sup mark abbr head".split()
)
_RAW_TEXT_TAGS = "script style title textarea noscript iframe noembed noframes".split()
# Any block tag implicitly closes an open paragraph. These tags also close their open siblings.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

# Tags, ARIA roles and class or id words that mark an element as boilerplate.
_BOILERPLATE_TAGS = set(
    "nav aside footer menu dialog form button select svg template".split()
)
_BOILERPLATE_ROLES = set(
    "navigation banner contentinfo complementary search form menu dialog alert alertdialog".split()
)
_BOILERPLATE_WORDS = set(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar
    navigation menu breadcrumb breadcrumbs pagination masthead footer sidebar related share sharing
    social cookie cookies consent notice newsletter subscribe signup login popup modal comment
    comments replies""".split()
)

_TOKEN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
           | [!?/][^>]*+>? )""",
    re.VERBOSE | re.DOTALL,
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# A class such as has-sidebar or category-social describes the page, not the element.
_MODIFIER_CLASS = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_RELEVANT_ATTRIBUTE = re.compile(r"class|id|role|style|itemprop", re.IGNORECASE)
_NUMERIC_ENTITY = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Style(NamedTuple):
    """A parsed start tag, with the `words` of its class and id and its `role` on the page.

    The role is "article", "main", "header", "furniture" (boilerplate) or empty. `key` is a hash of
    the tag and the words.
    """

    tag: str
    words: tuple[str, ...]
    role: str
    key: int


class Element:
    """An HTML element spanning the text fragments [`first`, `end`), with `size` characters in total.

    `path` hashes the styles from the root down to it. `content` hashes its subtree's tags and text.
    `shape` hashes its path and subtree structure, ignoring text and counting consecutive children
    with the same shape once.
    """

    __slots__ = (
        *("style", "parent", "block", "in_link", "first", "end", "size"),
        *("path", "content", "shape", "last_child"),
    )

    def __init__(self, style: Style, parent: "Element | None", first: int):
        self.style = style
        self.parent = parent
        self.first = first
        self.end = first
        self.size = 0
        self.block = parent.block if parent and style.tag not in _BLOCK_TAGS else self
        self.in_link = style.tag == "a" or (parent is not None and parent.in_link)
        self.path = self.shape = _chain_hash(parent.path if parent else 0, style.key)
        self.content = xxh3_64_intdigest(style.tag)
        self.last_child = None

    def holds(self, other: "Element") -> bool:
        """Return whether this element contains all the text of `other`."""
        return self.first <= other.first and other.end <= self.end


class Page:
    """A parsed page: its non-empty `elements` in preorder and its text `pieces` in document order.

    Each entry in `pieces` is a tuple of decoded text, enclosing element and text block number.
    Pages parsed together can share a `style_cache`.
    """

    def __init__(
        self, source: str, style_cache: dict[tuple[str, str], Style] | None = None
    ):
        self._styles = {} if style_cache is None else style_cache
        self.pieces: list[tuple[str, Element, int]] = []
        self.root = self._top = Element(self._style("body", ""), None, 0)
        self.elements = [self.root]
        self._open = Counter()
        self._block_number = 0
        position = 0
        while token := _TOKEN.search(source, position):
            if token.start() > position:
                self._add_text(source[position : token.start()])
            position = token.end()
            closing, tag, attributes = token.groups()
            if tag is None or (tag := tag.lower()) in _FORMATTING_TAGS:
                continue
            if tag == "br":
                self._add_text(" ")
            elif closing:
                self._end(tag)
            elif tag in _END_TAG_PATTERNS:
                position = _END_TAG_PATTERNS[tag].search(source, position).end()
            else:
                self._start(tag, attributes)
        self._add_text(source[position:])
        while self._top is not self.root:
            self._close()
        self.root.end = len(self.pieces)
        self.elements = [element for element in self.elements if element.size]

    def _style(self, tag: str, attributes: str) -> Style:
        start_tag = tag, attributes if _RELEVANT_ATTRIBUTE.search(attributes) else ""
        if start_tag not in self._styles:
            self._styles[start_tag] = _parse_style(*start_tag)
        return self._styles[start_tag]

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_NUMERIC_ENTITY.sub(r"&#\1", text))
        element = self._top
        self.pieces.append((text, element, self._block_number))
        if stripped := text.strip():
            element.size += len(stripped)
            element.content = xxh3_64_intdigest(stripped, element.content)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._block_number += 1
            while (open_block := self._top.block).style.tag in _IMPLIED_END_TAGS.get(
                tag, ("p",)
            ):
                self._close_through(open_block.style.tag)
        elif tag == "a":
            self._end(tag)
        is_empty = tag in _VOID_TAGS or (tag == "svg" and attributes.endswith("/"))
        if not is_empty and tag not in ("html", "body"):
            self._top = Element(
                self._style(tag, attributes), self._top, len(self.pieces)
            )
            self.elements.append(self._top)
            self._open[tag] += 1

    def _end(self, tag: str) -> None:
        self._block_number += tag in _BLOCK_TAGS
        if self._open[tag]:
            self._close_through(tag)

    def _close_through(self, tag: str) -> None:
        while self._close().style.tag != tag:
            pass

    def _close(self) -> Element:
        element, parent = self._top, self._top.parent
        element.end, self._top = len(self.pieces), parent
        self._open[element.style.tag] -= 1
        self._block_number += element.block is element
        if element.size:
            parent.size += element.size
            parent.content = _chain_hash(parent.content, element.content)
            if element.shape != parent.last_child:
                parent.shape = _chain_hash(parent.shape, element.shape)
                parent.last_child = element.shape
        return element


def _chain_hash(state: int, value: int) -> int:
    return xxh3_64_intdigest(value.to_bytes(8), state)


def _parse_style(tag: str, attributes: str) -> Style:
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    class_and_id = _MODIFIER_CLASS.sub(
        "", f"{values.get('class', '')} {values.get('id', '')}"
    )
    words = tuple(word.lower() for word in _NAME_WORD.findall(class_and_id))
    aria_role = values.get("role", "").lower()
    is_hidden = "hidden" in values or _HIDDEN_STYLE.search(values.get("style", ""))
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS or aria_role in _BOILERPLATE_ROLES or is_hidden
    )
    # Skip the word check for headings, whose ids are usually generated from their text.
    if is_boilerplate or (
        tag not in HEADING_TAGS and not _BOILERPLATE_WORDS.isdisjoint(words)
    ):
        role = "furniture"
    elif "article" in (tag, aria_role) or values.get("itemprop") == "articleBody":
        role = "article"
    elif "main" in (tag, aria_role):
        role = "main"
    else:
        role = (
            "header"
            if tag == "header" or ("header" in words and tag not in HEADING_TAGS)
            else ""
        )
    return Style(tag, words, role, xxh3_64_intdigest(" ".join([tag, *words])))
