"""Parse HTML into a tree of block elements whose leaves are blocks of visible text."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Bit flags derived from an element's tag, role, class or id.
ARTICLE, CONTENT_NAME, CHROME, HEADING, TITLE = (1 << bit for bit in range(5))

# HTML tags grouped by how they render.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup legend li main menu nav ol p pre search section summary table td th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes. Every block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys((*_HEADING_TAGS, "p"), _HEADING_TAGS),
}
# Tags, ARIA roles and class/id keywords that indicate main content or boilerplate.
_ARTICLE_ROLES = frozenset("article articlebody main".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog aside banner complementary contentinfo dialog footer form header menu nav navigation "
    "search".split()
)
_CONTENT_KEYWORDS = frozenset(
    "article body content entry main post prose story text".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright disclaimer disqus foot footer gdpr header login masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo recommended related replies reply share sharing side sidebar "
    "signup social sponsor sponsored subscribe tags toolbar topbar widget".split()
)

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


@dataclass(slots=True)
class Node:
    """An element, or a text leaf if ``text`` is set. ``parent`` indexes the page's nodes and is -1 for the root."""

    parent: int
    depth: int
    marks: int = 0
    text: str = ""
    linked: int = 0


def parse_page(html: str) -> list[Node]:
    """Return the root and all nodes with visible text in document order, handling malformed HTML much like a browser."""
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", html.removeprefix("\ufeff")))
    builder.close()
    return builder.nodes


def _marks(tag: str, attributes: dict[str, str]) -> int:
    roles = {
        tag,
        attributes.get("role", "").lower(),
        attributes.get("itemprop", "").lower(),
    }
    flags = HEADING * (tag in _HEADING_TAGS) | TITLE * (tag == "h1")
    flags |= ARTICLE * bool(roles & _ARTICLE_ROLES) | CHROME * bool(
        roles & _BOILERPLATE_ROLES
    )
    if attributes or "-" in tag:
        names = f"{tag} {attributes.get('class', '')} {attributes.get('id', '')}"
        tokens = set(map(str.lower, _NAME_TOKEN_PATTERN.findall(names)))
        flags |= (
            CHROME
            if tokens & _BOILERPLATE_KEYWORDS
            else CONTENT_NAME * bool(tokens & _CONTENT_KEYWORDS)
        )
    return flags


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node(parent=-1, depth=0)]
        # Stack of open elements: (tag, index of the innermost block node, whether the content is hidden).
        self._open = [("", 0, False)]
        self._open_tags: Counter[str] = Counter()
        self._block_tags = [""]
        self._pieces: list[str] = []
        self._linked = 0
        self._line_is_empty = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag == "hr" or (tag == "br" and self._line_is_empty):
                self._end_text()
            elif tag == "br":
                self.handle_data(" ")
                self._line_is_empty = True
            return
        if tag == "a":
            self.handle_endtag("a")
        while (
            tag in _BLOCK_TAGS
            and self._block_tags[-1] in ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            and not self._in_widget()
        ):
            self.handle_endtag(self._block_tags[-1])

        attributes = {name: value or "" for name, value in attrs}
        _, node_index, hidden = self._open[-1]
        hidden |= (
            tag in _NON_CONTENT_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        )
        if tag in _BLOCK_TAGS or "-" in tag:
            self._end_text()
            self.nodes.append(
                Node(
                    node_index,
                    self.nodes[node_index].depth + 1,
                    _marks(tag, attributes),
                )
            )
            self._block_tags.append(tag)
            node_index = len(self.nodes) - 1
        self._open.append((tag, node_index, hidden))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close_innermost() != tag:
                pass
        elif tag == "p":
            self._end_text()

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._pieces.append(data)
            self._line_is_empty &= data.isspace()
            self._linked += len(data.strip()) if self._open_tags["a"] else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        super().close()
        while len(self._open) > 1:
            self._close_innermost()
        self._end_text()

    def _in_widget(self) -> bool:
        return self._open[-1][2] and any(
            self._open_tags[tag] for tag in _NON_CONTENT_TAGS
        )

    def _close_innermost(self) -> str:
        tag, node_index, _ = self._open[-1]
        if node_index != self._open[-2][1]:
            self._end_text()
            self._block_tags.pop()
            if node_index == len(self.nodes) - 1:
                self.nodes.pop()
        self._open.pop()
        self._open_tags[tag] -= 1
        return tag

    def _end_text(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            parent = self._open[-1][1]
            self.nodes.append(
                Node(
                    parent,
                    self.nodes[parent].depth + 1,
                    0,
                    text,
                    min(self._linked, len(text)),
                )
            )
        self._pieces, self._linked = [], 0
