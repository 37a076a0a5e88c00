"""Parse HTML into leaf blocks: runs of text that a browser renders on separate lines."""

import re
from collections import defaultdict
from collections.abc import Iterable
from html.parser import HTMLParser
from typing import NamedTuple


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML element categories: block-level elements, void elements, elements with no readable text,
# and document structure elements.
_HEADING_TAGS = _tag_set("h1 h2 h3 h4 h5 h6")
_BLOCK_TAGS = _HEADING_TAGS | _tag_set(
    "address article aside blockquote br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr legend li main menu nav ol p pre search "
    "section summary table tbody td tfoot th thead tr ul"
)
_VOID_TAGS = _tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_SKIPPED_TAGS = _tag_set(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video"
)
_DOCUMENT_TAGS = _tag_set("body head html")
# Maps a start tag to (tags it implicitly closes, scope boundary tags that stop the search).
_IMPLICIT_CLOSE_RULES = {
    "a": (_tag_set("a"), _BLOCK_TAGS),
    "dd": (_tag_set("dd dt"), _tag_set("dl")),
    "dt": (_tag_set("dd dt"), _tag_set("dl")),
    "li": (_tag_set("li"), _tag_set("menu ol ul")),
    "td": (_tag_set("td th"), _tag_set("table")),
    "th": (_tag_set("td th"), _tag_set("table")),
    "tr": (_tag_set("tr"), _tag_set("table")),
}

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none", re.IGNORECASE)
# Eight digits already exceed the Unicode range, and int() rejects strings with thousands of digits.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """A block of text and its position in the document tree.

    ``path`` holds the ancestor tags of the block's longest text node, plus the dot-prefixed words
    of their class, id and role attributes. ``tag`` is the innermost block-level ancestor.
    ``closed`` and ``opened`` count the block-level elements closed and opened since the previous
    block.
    """

    text: str
    tag: str
    path: frozenset[str]
    link_share: float
    closed: int
    opened: int


class _Element(NamedTuple):
    """An open element. ``block`` is the stack index of the nearest block-level element."""

    tag: str
    path: frozenset[str]
    is_unread: bool
    block: int
    depth: int


def leaf_blocks(html: str) -> list[Block]:
    """Return a page's text blocks in document order, tolerating malformed markup.

    Character references are decoded and whitespace is collapsed to single spaces. As in a browser,
    an unterminated tag or comment at the end of the page is not treated as text.
    """
    parser = _BlockParser()
    parser.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html) + " ")
    parser.close()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._stack = [_Element("body", frozenset(), False, 0, 0)]
        self._places: dict[str, list[int]] = defaultdict(list)
        self._leaves: list[tuple[str, _Element]] = []
        self._last_depth = self._lowest_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._stack[-1].is_unread:
            self._end_block()
        if tag in _BLOCK_TAGS and tag != "br" and self._places["p"]:
            self._close_implied(("p",), _SKIPPED_TAGS)
        if tag in _IMPLICIT_CLOSE_RULES:
            self._close_implied(*_IMPLICIT_CLOSE_RULES[tag])
        if tag not in _VOID_TAGS and tag not in _DOCUMENT_TAGS:
            self._open(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        index = self._innermost(_HEADING_TAGS if tag in _HEADING_TAGS else (tag,))
        if tag in _BLOCK_TAGS and not self._stack[-1].is_unread:
            self._end_block()
        # An inline formatting end tag does not close a paragraph opened after its start tag.
        if (
            tag in _BLOCK_TAGS
            or tag in _SKIPPED_TAGS
            or tag == "a"
            or index > self._innermost(("p",))
        ):
            self._close_from(index)

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].is_unread:
            self._leaves.append((data, self._stack[-1]))

    def close(self) -> None:
        self._end_block()

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip ``<![...>`` as browsers do, where the base class would raise an error."""
        return self.parse_bogus_comment(i, report)

    def _innermost(self, tags: Iterable[str]) -> int:
        """Return the stack index of the innermost open element matching ``tags``, or 0 if none."""
        return max(
            [self._places[tag][-1] for tag in tags if self._places[tag]], default=0
        )

    def _open(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._stack[-1]
        index = len(self._stack)
        path_tokens = {tag}
        is_skipped = parent.is_unread or tag in _SKIPPED_TAGS
        if attributes:
            names = " ".join(
                attributes.get(name) or "" for name in ("class", "id", "role")
            )
            path_tokens.update(f".{word.lower()}" for word in _NAME_WORD.findall(names))
            has_hidden_style = bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
            is_skipped = is_skipped or has_hidden_style or "hidden" in attributes
        path = parent.path if path_tokens <= parent.path else parent.path | path_tokens
        nesting = (
            (index, parent.depth + 1)
            if tag in _BLOCK_TAGS
            else (parent.block, parent.depth)
        )
        self._stack.append(_Element(tag, path, is_skipped, *nesting))
        self._places[tag].append(index)

    def _close_implied(
        self, tags_to_close: Iterable[str], boundary_tags: Iterable[str]
    ) -> None:
        if (index := self._innermost(tags_to_close)) and index > self._innermost(
            boundary_tags
        ):
            self._close_from(index)

    def _close_from(self, index: int) -> None:
        if 0 < index <= self._stack[-1].block and not self._stack[index].is_unread:
            self._end_block()
        while 0 < index < len(self._stack):
            self._places[self._stack.pop().tag].pop()
        self._lowest_depth = min(self._lowest_depth, self._stack[-1].depth)

    def _end_block(self) -> None:
        if not self._leaves:
            return
        leaves, self._leaves = self._leaves, []
        raw_text = "".join([text for text, _ in leaves])
        if text := " ".join(raw_text.split()):
            _, parent = max(leaves, key=lambda leaf: len(leaf[0].strip()))
            link_chars = sum(
                len(leaf_text) for leaf_text, element in leaves if "a" in element.path
            )
            depth_changes = (
                self._last_depth - self._lowest_depth,
                parent.depth - self._lowest_depth,
            )
            tag = self._stack[parent.block].tag
            self.blocks.append(
                Block(
                    text,
                    tag,
                    parent.path,
                    min(link_chars / len(text), 1),
                    *depth_changes,
                )
            )
            self._last_depth = self._lowest_depth = parent.depth
