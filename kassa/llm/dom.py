"""A small tree of a web page's blocks, with the text each of them shows."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

#: Elements that start a new block of text. All others belong to the text around them.
BLOCKS = frozenset(
    "address article aside blockquote body button center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol optgroup option p pre search section "
    "select summary table tbody td tfoot th thead tr ul".split()
)
_EMPTY = frozenset(["hr"])
#: Elements whose content is not shown as text. Left open, code hides the rest of the page, the others hide nothing.
_CODE, _HIDDEN = ("script", "style"), ("title", "template", "noscript", "iframe", "svg", "textarea", "object")
_TOKEN = re.compile(
    # comments, tags, declarations
    r"<!--.*?(?:-->|(?P<open>\Z))"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*>",
    re.DOTALL,
)
_END_OF_HIDDEN = re.compile(rf"</({'|'.join(_CODE + _HIDDEN)})\s*+>", re.IGNORECASE)
_ATTRIBUTE = re.compile(r"\b(class|id|role|aria-label|hidden)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.IGNORECASE)
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: An element of the first kind ends open ones of the second, up to one of the third.
_ENDS = {
    "li": (("li",), ("ul", "ol", "menu", "dir")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("tr", "table")),
    "th": (("td", "th"), ("tr", "table")),
    "option": (("option",), ("select",)),
}
_ENDS_PARAGRAPH = (("p",), ("td", "th", "button", "table"))


@dataclass(slots=True)
class Node:
    """One block element; ``first`` and ``last`` say which text segments lie inside it."""

    tag: str
    parent: int
    depth: int
    names: tuple[str, ...] = ()
    children: list[int] = field(default_factory=list)
    first: int = 0
    last: int = 0
    tags: int = 0


@dataclass(slots=True)
class Segment:
    """Text without a block boundary inside, the node that shows it, and how much of it is linked."""

    node: int
    text: str
    linked: int


def parse(html: str) -> tuple[list[Node], list[Segment]]:
    """The blocks of a page, parents first, and its text in page order. Node 0 is the page itself.

    Any text is accepted. Elements left open end with their parent; end tags
    without a start are ignored.
    """
    nodes, segments = [Node("body", -1, 0)], []
    stack, held, linked, in_link = [0], [], 0, False
    # Where elements of each tag stand in the stack, innermost last.
    open_at: defaultdict[str, list[int]] = defaultdict(list)
    ends = defaultdict(list)
    for found in _END_OF_HIDDEN.finditer(html):
        ends[found[1].lower()].append(found.span())

    def flush() -> None:
        nonlocal linked
        if held:
            text = " ".join(unescape("".join(held)).split())
            if text:
                segments.append(Segment(stack[-1], text, min(linked, len(text))))
            held.clear()
        linked = 0

    def close(tags: tuple[str, ...], within: tuple[str, ...]) -> None:
        at = max([open_at[tag][-1] for tag in tags if open_at[tag]], default=0)
        if at and all(not open_at[tag] or open_at[tag][-1] < at for tag in within):
            flush()
            for node in stack[at:]:
                nodes[node].last = len(segments)
                open_at[nodes[node].tag].pop()
            del stack[at:]

    def end_of(tag: str, start: int) -> tuple[int, int] | None:
        """Begin and end of the first end tag of a hidden element after ``start``."""
        at = bisect_left(ends[tag], (start, 0))
        return ends[tag][at] if at < len(ends[tag]) else None

    def add(text: str) -> None:
        nonlocal linked
        held.append(text)
        if in_link:
            linked += len(text)

    at = 0
    # Behind the last ">" there are no tags, and each attempt to find one would run to the end.
    last = html.rfind(">") + 1
    while found := _TOKEN.search(html, at, last):
        if found.start() > at:
            add(html[at : found.start()])
        at = found.end()
        tag = found["tag"]
        if tag is None:
            if found["open"] is not None:
                at = len(html)
            continue
        tag = tag.lower()
        if not found["end"] and tag in _CODE + _HIDDEN:
            if end := end_of(tag, at):
                at = end[1]
                continue
            if tag in _CODE:
                at = len(html)
                continue
        if tag not in BLOCKS:
            nodes[stack[-1]].tags += 1
            if tag == "a":
                in_link = not found["end"]
            elif tag == "br":
                held.append(" ")
            continue
        if tag == "body":
            nodes[0].names += _names(found["attributes"])
        elif found["end"]:
            close((tag,), ())
        else:
            if tag in _ENDS:
                close(*_ENDS[tag])
            elif tag not in ("button", "select"):
                close(*_ENDS_PARAGRAPH)
            flush()
            parent = stack[-1]
            nodes.append(Node(tag, parent, len(stack), _names(found["attributes"]), first=len(segments), last=len(segments)))
            nodes[parent].children.append(len(nodes) - 1)
            if tag not in _EMPTY:
                open_at[tag].append(len(stack))
                stack.append(len(nodes) - 1)
    comment = html.find("<!--", at)
    add(html[at:comment] if comment >= 0 else html[at:])
    flush()
    for node in stack:
        nodes[node].last = len(segments)
    return nodes, segments


def _names(attributes: str) -> tuple[str, ...]:
    """Lower-case words of the attributes that name a block's purpose."""
    if "=" not in attributes and "hidden" not in attributes:
        return ()
    found = []
    for name, *values in _ATTRIBUTE.findall(attributes):
        found += [name.lower()] if name.lower() == "hidden" else _NAME.findall(" ".join(values))
    return tuple(x.lower() for x in found)
