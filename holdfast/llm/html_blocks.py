"""Parse a page's HTML into blocks of visible text, tolerating unclosed tags and duplicate end tags."""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from typing import NamedTuple

# How strongly the markup identifies a block as main content, from weakest to strongest.
UNDECLARED, IN_MAIN, IN_ARTICLE = range(3)

# HTML elements grouped by their role in a page.
PROSE_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
LIST_TAGS = frozenset("ul ol li dl dt dd figure figcaption".split())
CONTAINER_TAGS = frozenset(
    "html head body main article section div center address details summary fieldset hgroup table caption thead"
    " tbody tfoot tr td th header footer nav menu aside form dialog".split()
)
BLOCK_TAGS = PROSE_TAGS | LIST_TAGS | CONTAINER_TAGS
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BOILERPLATE_TAGS = frozenset(
    "nav menu aside footer dialog button select label noscript template svg canvas object audio video".split()
)
# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
IMPLIED_END_TAGS |= {"tr": ("td", "th", "tr"), "body": ("head",)}

# Keywords in a class, id or role that indicate boilerplate, a page header or an article, respectively.
BOILERPLATE_WORDS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination toolbar footer contentinfo copyright sidebar aside"
    " complementary cookie cookies consent notice popup modal dialog newsletter subscribe signup login ad ads advert"
    " adverts advertisement sponsor sponsored promo comment comments reply replies share social related".split()
)
HEADER_WORDS = frozenset("header masthead banner topbar".split())
ARTICLE_WORDS = frozenset("article post entry story".split())

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?
    |(script|style|title|textarea|iframe)(?=[\s/>]).*?(?:</\1[^>]*>?|\Z)
    |(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Numeric character references this long are not valid code points and can exceed Python's integer parsing limit.
_OVERLONG_REFERENCE = re.compile("&#[0-9]{99,};?")
# Class names that describe an element's context or topic rather than the element itself.
_INCIDENTAL_CLASS = re.compile(
    r"(?<!\S)(?:has|no|tag|category)[-_]\S*|(?<![a-z])with[-_]\S*"
)


class Block(NamedTuple):
    """A block of text, such as a paragraph or heading.

    `path` is a hash of its `depth` enclosing containers, stopping at any declared article. `is_bare` marks text
    placed directly in a container rather than in a paragraph, heading or list.
    """

    text: str
    path: int
    depth: int
    declared: int
    is_title: bool
    is_menu: bool
    is_bare: bool


class _Element(NamedTuple):
    tag: str = ""
    block_tag: str = ""
    path: int = 0
    depth: int = 0
    declared: int = UNDECLARED
    in_link: bool = False
    in_form: bool = False
    is_furniture: bool = False


def extract_blocks(page_html: str) -> list[Block]:
    """Return the page's blocks in document order, excluding those marked up as boilerplate or hidden."""
    parser, position = _BlockParser(), 0
    for match in _MARKUP.finditer(page_html):
        if match.start() > position:
            parser.add_text(page_html[position : match.start()])
        position = match.end()
        _, closing, tag, attributes = match.groups()
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(page_html[position:])
    parser.end_block()
    return parser.blocks


def _create_child_element(parent: _Element, tag: str, attribute_text: str) -> _Element:
    """Create an element from its tag, its attributes and the state inherited from `parent`."""
    attributes = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attribute_text.lower())
    }
    identifiers = " ".join(
        [attributes[name] for name in ("class", "id", "role") if name in attributes]
    )
    is_main = tag == "main" or attributes.get("role") == "main"
    is_article = tag == "article" or attributes.get("itemprop") == "articlebody"
    declared = max(parent.declared, IN_MAIN * is_main, IN_ARTICLE * is_article)

    # Main content resets the flag, as its wrapper may be named after a sidebar. Per the HTML standard, a nested
    # article is treated as a comment.
    is_boilerplate = (parent.is_furniture and not is_main) or (
        tag == "article" and parent.declared == IN_ARTICLE
    )
    is_boilerplate |= tag in BOILERPLATE_TAGS or "hidden" in attributes
    is_boilerplate |= "display:none" in attributes.get("style", "").replace(" ", "")
    if (identifiers or tag == "header") and not is_main and tag not in ("html", "body"):
        words = set(re.findall("[a-z]+", _INCIDENTAL_CLASS.sub("", identifiers)))
        has_article_word = not words.isdisjoint(ARTICLE_WORDS)
        is_boilerplate |= bool(words & BOILERPLATE_WORDS) and not (
            is_article and has_article_word
        )
        is_boilerplate |= (
            bool({tag, *words} & HEADER_WORDS)
            and declared == UNDECLARED
            and not has_article_word
        )

    path, depth = parent.path, parent.depth
    if tag in CONTAINER_TAGS and parent.declared < IN_ARTICLE:
        path = zlib.crc32(
            f"{tag}.{attributes.get('class', '').partition(' ')[0]}".encode(), path
        )
        depth = depth + 1
    return _Element(
        tag,
        tag if tag in BLOCK_TAGS else parent.block_tag,
        path,
        depth,
        declared,
        parent.in_link or (tag == "a" and "href" in attributes),
        # Reset on entering declared content, because some sites wrap the whole page in a form.
        tag == "form" or (parent.in_form and declared == parent.declared),
        is_boilerplate,
    )


class _BlockParser:
    """Incremental parser that tracks the stack of open elements and buffers the current block's text."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._stack = [_Element()]
        self._open_tags = Counter()
        self._parts = []
        self._link_chars = 0
        self._after_break = False

    def add_text(self, text: str) -> None:
        element = self._stack[-1]
        if not (element.is_furniture or element.in_form):
            self._parts.append(
                text := html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", text))
            )
            self._link_chars += element.in_link and len(text.strip())
            self._after_break &= text.isspace()

    def open(self, tag: str, attributes: str) -> None:
        if tag == "hr" or (tag == "br" and self._after_break):
            self.end_block()
        elif tag == "br":
            self.add_text(" ")
            self._after_break = True
        elif tag in BLOCK_TAGS:
            self.end_block()
            while (
                current_tag := self._stack[-1].block_tag
            ) == "p" or current_tag in IMPLIED_END_TAGS.get(tag, ()):
                self.close(current_tag)
        if tag not in VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            self._stack.append(_create_child_element(self._stack[-1], tag, attributes))
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        target_count = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_count >= 0:
            if self._stack[-1].tag in BLOCK_TAGS:
                self.end_block()
            self._open_tags[self._stack.pop().tag] -= 1

    def end_block(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            _, tag, path, depth, declared, *_ = self._stack[-1]
            is_prose = tag == "h1" or (declared == IN_ARTICLE and tag in PROSE_TAGS)
            is_menu = 2 * self._link_chars > len(text) and not is_prose
            is_bare = tag not in PROSE_TAGS and tag not in LIST_TAGS
            self.blocks.append(
                Block(text, path, depth, declared, tag == "h1", is_menu, is_bare)
            )
        self._parts, self._link_chars, self._after_break = [], 0, False
