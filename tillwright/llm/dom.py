"""A lenient, linear-time HTML parser that builds a tree of block elements and the text blocks between them."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

# Block-level HTML tags, grouped by semantic role.
TAG_ROLES = {
    "article": "article",
    "main": "main",
    "menu": "nav menu",
    "header": "header",
    "footer": "footer address",
    "sidebar": "aside",
    "notice": "dialog",
    "form": "form fieldset legend label button",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table caption thead tbody tfoot tr td th",
    "inset": "blockquote pre figure figcaption",
    "box": "div section center details summary hgroup",
}
# Common keywords in class, id and role attributes, grouped by the page section they indicate.
ATTRIBUTE_WORDS = {
    "content": "article body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination skip tabs toolbar",
    "header": "banner brand header logo masthead topbar",
    "footer": "colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary rail side sidebar widget widgets",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup",
    "advert": "ad ads adsbygoogle advert advertisement advertising promo promotion sponsor sponsored",
    "form": "form login newsletter search signup subscribe",
    "comment": "comment comments discussion disqus feedback replies reply respond responses thread",
    "extra": "byline meta more popular recommended related share sharing social tags teaser trending",
}
# Each cue maps to one bit in a node's ``cues`` bitmask.
CUES = ("text", *(f"<{role}>" for role in TAG_ROLES), *ATTRIBUTE_WORDS)
LABEL_ATTRIBUTE = "data-main"


def cue_mask(*names: str) -> int:
    """Return the bitmask for the named :data:`CUES`."""
    return sum(1 << CUES.index(name) for name in names)


_TAG_CUES = {
    tag: cue_mask(f"<{role}>")
    for role, tags in TAG_ROLES.items()
    for tag in tags.split()
}
_WORD_CUES = {
    word: cue_mask(name)
    for name, words in ATTRIBUTE_WORDS.items()
    for word in words.split()
}
_TEXT_MASK = cue_mask("text")

# Elements not rendered as text, void elements, and open elements that a start tag implicitly closes.
_NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist noscript object select svg template video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CELL_TAGS = ("td", "th")
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": _CELL_TAGS,
    "th": _CELL_TAGS,
    "tr": (*_CELL_TAGS, "tr"),
}

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(?P<raw>script|style|title|textarea|iframe)(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass
class DomForest:
    """DOM nodes of multiple pages in document order. Each root is its own parent; ``ends`` are exclusive subtree ends."""

    parents: list[int] = field(default_factory=list)
    ends: list[int] = field(default_factory=list)
    depths: list[int] = field(default_factory=list)
    cues: list[int] = field(default_factory=list)
    inherited_cues: list[int] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    link_chars: list[int] = field(default_factory=list)
    inline_tags: list[int] = field(default_factory=list)
    labels: list[bool] = field(default_factory=list)

    def add_page(self, page_html: str) -> None:
        """Parse a page and append its tree. Unclosed elements end with their parent; unmatched end tags are ignored."""
        parser, position = _PageParser(self), 0
        for match in _MARKUP_PATTERN.finditer(page_html):
            if match.start() > position:
                parser.text(page_html[position : match.start()])
            position = match.end()
            _, closing_slash, tag, raw_attributes = match.groups()
            if closing_slash:
                parser.close(tag.lower())
            elif tag:
                parser.open(tag.lower(), raw_attributes)
        parser.text(page_html[position:])
        parser.close("")


class _PageParser:
    """Parser state for one page: the stack of open elements and the text buffered since the last block boundary."""

    def __init__(self, forest: DomForest) -> None:
        self.forest = forest
        self.pieces = []
        self.link_chars = 0
        self.inline_tags = 0
        self.link_depth = None
        # Stack entries are (tag, node index) pairs; the index is None for elements that are not rendered.
        self.stack, self.open_tags = [], Counter()
        self._push("", self._node(0))

    def text(self, raw_text: str) -> None:
        if self.stack[-1][1] is not None:
            decoded = (
                html.unescape(
                    _OVERLONG_CHAR_REF_PATTERN.sub(
                        "\N{REPLACEMENT CHARACTER}", raw_text
                    )
                )
                if "&" in raw_text
                else raw_text
            )
            self.pieces.append(decoded)
            if self.link_depth is not None:
                self.link_chars += len(decoded)

    def open(self, tag: str, raw_attributes: str) -> None:
        is_block = tag in _TAG_CUES
        if is_block or tag in ("br", "hr"):
            self._end_block()
        while is_block and self.stack[-1][0] in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
            self._pop()
        attributes = (
            {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
            }
            if raw_attributes
            else {}
        )
        if (
            tag in _VOID_TAGS
            or tag in ("html", "body")
            or (raw_attributes.endswith("/") and tag in _NON_RENDERED_TAGS)
        ):
            self.inline_tags += 1
        elif (
            self.stack[-1][1] is None
            or tag in _NON_RENDERED_TAGS
            or (attributes and _is_hidden(attributes))
        ):
            self._push(tag, None)
        elif is_block:
            self._push(
                tag,
                self._node(
                    _TAG_CUES[tag] | _attribute_cues(attributes),
                    attributes.get(LABEL_ATTRIBUTE),
                ),
            )
        else:
            self.inline_tags += 1
            if tag == "a" and "href" in attributes:
                self.link_depth = len(self.stack)

    def close(self, tag: str) -> None:
        if self.open_tags[tag]:
            while self._pop() != tag:
                continue
        elif tag == "a":
            self.link_depth = None
        elif tag in ("p", "br"):
            self._end_block()

    def _push(self, tag: str, node: int | None) -> None:
        self.stack.append((tag, node))
        self.open_tags[tag] += 1

    def _pop(self) -> str:
        self._end_block()
        tag, node = self.stack.pop()
        self.open_tags[tag] -= 1
        if node is not None:
            self.forest.ends[node] = len(self.forest.ends)
        if self.link_depth is not None and self.link_depth > len(self.stack):
            self.link_depth = None
        return tag

    def _end_block(self) -> None:
        if self.pieces and self.stack[-1][1] is not None:
            if text := " ".join("".join(self.pieces).split()):
                self._node(_TEXT_MASK, text=text)
            self.pieces, self.link_chars, self.inline_tags = [], 0, 0

    def _node(self, cues: int, label: str | None = None, text: str = "") -> int:
        forest = self.forest
        node = len(forest.parents)
        parent = self.stack[-1][1] if self.stack else node
        forest.parents.append(parent)
        forest.ends.append(node + 1)
        forest.depths.append(len(self.stack))
        forest.cues.append(cues)
        forest.inherited_cues.append(
            forest.inherited_cues[parent] | forest.cues[parent] if self.stack else 0
        )
        forest.texts.append(text)
        forest.link_chars.append(min(self.link_chars, len(text)))
        forest.inline_tags.append(self.inline_tags if text else 0)
        forest.labels.append(
            label == "1" if label or not self.stack else forest.labels[parent]
        )
        return node


def _is_hidden(attributes: dict[str, str]) -> bool:
    style = attributes.get("style")
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(style and _HIDDEN_STYLE_PATTERN.search(style))
    )


def _attribute_cues(attributes: dict[str, str]) -> int:
    cues = 0
    for name in attributes.keys() & {"class", "id", "role", "itemprop"}:
        for word in _NAME_TOKEN_PATTERN.findall(attributes[name]):
            cues |= _WORD_CUES.get(word.lower(), 0)
    return cues
