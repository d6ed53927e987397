"""Parse HTML pages into trees of block elements whose leaves are text blocks."""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

from toxledger.llm.html.names import Tokens, tokens_of

# Tags that start a new block, grouped by semantic role.
BLOCK_KINDS = {
    "box": "div body html center address details summary fieldset hgroup",
    "section": "section",
    "article": "article",
    "main": "main",
    "paragraph": "p",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "quote": "blockquote pre figure figcaption",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table caption thead tbody tfoot tr td th",
    "header": "header",
    "form": "form legend",
    "furniture": "nav aside footer menu dialog",
    "inline": "",
}
KIND_IDS = {kind: kind_id for kind_id, kind in enumerate(BLOCK_KINDS)}

# Elements whose content is not rendered as body text, and void elements, which have no content.
NON_CONTENT_TAGS = "script style title noscript template svg iframe object video audio select textarea button"
VOID_TAGS = "area base br col embed hr img input link meta param source track wbr"

# Tags with an optional end tag, mapped to (open tags they implicitly close, scope boundary tags).
IMPLIED_END_TAGS = {
    "a": ("a", "table"),
    "li": ("li", "ul ol menu"),
    "dt": ("dt dd", "dl"),
    "dd": ("dt dd", "dl"),
    "td": ("td th", "table"),
    "th": ("td th", "table"),
    "tr": ("tr", "table"),
}

_TAG_KIND_IDS = {
    tag: KIND_IDS[kind] for kind, tags in BLOCK_KINDS.items() for tag in tags.split()
}
_UNSEEN = frozenset(NON_CONTENT_TAGS.split())
_VOID = frozenset(VOID_TAGS.split())
_ANCHORED_KIND_IDS = {KIND_IDS[kind] for kind in ("section", "title", "heading")}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Forest(NamedTuple):
    """The nodes of a batch of pages in document order, so subtree ``i`` spans ``[i, ends[i])``.

    A root has parent -1. A text block inherits the kind and attribute tokens (``names``) of its
    element. A block with inline elements split out has several leaves, and ``spliced`` maps the
    first of them to all the block's raw text pieces as ``(leaf, text)`` pairs.
    """

    parents: np.ndarray
    ends: np.ndarray
    kinds: np.ndarray
    link_chars: np.ndarray
    names: list[Tokens]
    texts: list[str]
    spliced: dict[int, list[tuple[int | None, str]]]


def parse_pages(
    pages: Sequence[str], is_suspect: Callable[[Tokens], bool] = lambda _: False
) -> Forest:
    """Parse each page into exactly one tree, even if it is empty or malformed.

    An inline element becomes a separate leaf if ``is_suspect`` flags its attribute tokens as
    possible boilerplate.
    """
    nodes, spliced = [], {}
    for page in pages:
        builder = _TreeBuilder(nodes, spliced, is_suspect)
        # Treat marked sections as comments, as browsers do; some Python versions raise on them.
        builder.feed(page.removeprefix("\ufeff").replace("<![", "<!-["))
        builder.close()
    *numeric_fields, tokens, texts = zip(*nodes)
    return Forest(
        *np.array(numeric_fields, np.int64), list(tokens), list(texts), spliced
    )


def join_text_pieces(pieces: Iterable[str]) -> str:
    """Concatenate a block's text pieces, collapsing and trimming whitespace."""
    return " ".join("".join(pieces).split())


class _OpenElement(NamedTuple):
    """An open element, with the node index and stack position of its nearest enclosing block.

    ``aside`` holds the attribute tokens of the enclosing inline element flagged as possible
    boilerplate, if any.
    """

    tag: str
    node: int
    block_level: int
    unseen: bool = False
    linked: bool = False
    aside: Tokens = ()


class _TreeBuilder(HTMLParser):
    def __init__(
        self, nodes: list[list], spliced: dict, is_suspect: Callable[[Tokens], bool]
    ):
        super().__init__()
        self._nodes = nodes
        self._spliced = spliced
        self._is_suspect = is_suspect
        self._stack = [
            _OpenElement("", self._add_node(-1, _TAG_KIND_IDS["html"], ()), 0)
        ]
        self._levels: dict[str, list[int]] = defaultdict(list, {"": [0]})
        self._pieces: list[tuple[_OpenElement, str]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID:
            if tag in ("br", "hr"):
                self._end_block()
            return
        self._end_implied(tag)
        parent, level = self._stack[-1], len(self._stack)
        kind = _TAG_KIND_IDS.get(tag, self._nodes[parent.node][2])
        tokens, is_hidden = (
            _read_attributes(attrs, kind in _ANCHORED_KIND_IDS)
            if attrs
            else ((), False)
        )
        skip_text = (
            parent.unseen
            or tag in _UNSEEN
            or (is_hidden and tag not in ("html", "body"))
        )
        if tag in _TAG_KIND_IDS:
            self._end_block()
            node = self._add_node(parent.node, kind, tokens)
            self._stack.append(
                _OpenElement(tag, node, level, skip_text, parent.linked, parent.aside)
            )
        else:
            in_link = parent.linked or tag in ("a", "label")
            inline_tokens = parent.aside or (
                tokens if tokens and self._is_suspect(tokens) else ()
            )
            self._stack.append(
                _OpenElement(
                    tag,
                    parent.node,
                    parent.block_level,
                    skip_text,
                    in_link,
                    inline_tokens,
                )
            )
        self._levels[tag].append(level)

    def handle_endtag(self, tag: str) -> None:
        if self._levels[tag]:
            level = self._levels[tag][-1]
            # A misnested inline end tag does not close the blocks that are still open inside it.
            is_misnested = (
                level < self._stack[-1].block_level and tag not in _TAG_KIND_IDS
            )
            if not is_misnested or tag == "a" or self._stack[level].unseen:
                self._close_from(level)
        elif tag == "p":
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unseen:
            self._pieces.append((self._stack[-1], data))

    def close(self) -> None:
        super().close()
        self._close_from(0)

    def _end_implied(self, tag: str) -> None:
        block_level = self._stack[-1].block_level
        if tag in _TAG_KIND_IDS and self._stack[block_level].tag == "p":
            if self._stack[-1].unseen == self._stack[block_level].unseen:
                self._close_from(block_level)
        if tag in IMPLIED_END_TAGS:
            close_level, boundary_level = map(self._innermost, IMPLIED_END_TAGS[tag])
            if close_level > boundary_level:
                self._close_from(close_level)

    def _innermost(self, tags: str) -> int:
        return max(
            (self._levels[tag][-1] for tag in tags.split() if self._levels[tag]),
            default=0,
        )

    def _close_from(self, level: int) -> None:
        while len(self._stack) > level:
            element = self._stack[-1]
            if element.block_level == len(self._stack) - 1:
                self._end_block()
                self._nodes[element.node][1] = len(self._nodes)
            self._levels[self._stack.pop().tag].pop()

    def _end_block(self) -> None:
        if not self._pieces:
            return
        pieces, self._pieces, first_leaf = self._pieces, [], len(self._nodes)
        pieces_by_tokens = defaultdict(list)
        for element, data in pieces:
            pieces_by_tokens[element.aside].append((element.linked, data))
        leaves = {
            tokens: self._add_leaf(leaf_pieces, tokens)
            for tokens, leaf_pieces in pieces_by_tokens.items()
        }
        if len(leaves) > 1 and len(self._nodes) > first_leaf:
            self._spliced[first_leaf] = [
                (leaves[element.aside], data) for element, data in pieces
            ]

    def _add_leaf(
        self, pieces: list[tuple[bool, str]], inline_tokens: Tokens
    ) -> int | None:
        if not (text := join_text_pieces(data for _, data in pieces)):
            return None
        parent = self._stack[-1].node
        _, _, kind, _, tokens, _ = self._nodes[parent]
        kind, tokens = (
            (KIND_IDS["inline"], inline_tokens) if inline_tokens else (kind, tokens)
        )
        link_chars = sum(len(data.strip()) for in_link, data in pieces if in_link)
        return self._add_node(parent, kind, tokens, min(link_chars, len(text)), text)

    def _add_node(
        self,
        parent: int,
        kind: int,
        tokens: Tokens,
        link_chars: int = 0,
        text: str = "",
    ) -> int:
        self._nodes.append(
            [parent, len(self._nodes) + 1, kind, link_chars, tokens, text]
        )
        return len(self._nodes) - 1


def _read_attributes(
    attrs: list[tuple[str, str | None]], id_is_anchor: bool
) -> tuple[Tokens, bool]:
    """Return an element's distinct attribute tokens and whether it is hidden."""
    tokens, is_hidden = (), False
    for name, value in attrs:
        if name in ("class", "id", "role", "itemprop"):
            tokens += tokens_of(value or "", id_is_anchor and name == "id")
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value or "")
        ):
            is_hidden = True
    return tuple(dict.fromkeys(tokens)), is_hidden
