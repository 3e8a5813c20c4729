"""A small, forgiving HTML tree for headline extraction, built on html.parser.

Web pages are rarely well-formed XML, so Spark's xpath functions cannot read
them. This builder accepts truncated documents, unclosed and stray tags and
entities, the way browsers-lite parsers do:

* a start tag opens an element under the current one (void elements such as
  ``br`` and ``img`` never hold children);
* an end tag closes the nearest open element of that name and is ignored when
  there is none;
* whatever is still open at the end of the text is closed there.

Only what headline extraction needs is offered: tag and attribute lookup,
class-token matching, descendants in document order and joined text.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

VOID_ELEMENTS = frozenset(
    "area base basefont bgsound br col command embed frame hr image img input isindex "
    "keygen link menuitem meta nextid param source spacer track wbr".split()
)
# Text inside these elements is not page text.
_NON_TEXT = frozenset({"script", "style", "template"})


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: Node | None = None):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Node | str] = []
        self.parent = parent

    def get(self, name: str, default: str = "") -> str:
        return self.attrs.get(name, default)

    def has_class(self, token: str) -> bool:
        return token in self.attrs.get("class", "").split()

    def descendants(self) -> Iterator[Node]:
        stack = list(reversed([c for c in self.children if isinstance(c, Node)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Node)]))

    def find_all(self, tag: str, class_token: str | None = None, **attrs: str) -> list[Node]:
        out = []
        for node in self.descendants():
            if node.tag != tag:
                continue
            if class_token is not None and not node.has_class(class_token):
                continue
            if any(node.attrs.get(k.replace("_", "-")) != v for k, v in attrs.items()):
                continue
            out.append(node)
        return out

    def find(self, tag: str, class_token: str | None = None, **attrs: str) -> Node | None:
        found = self.find_all(tag, class_token, **attrs)
        return found[0] if found else None

    def text(self) -> str:
        parts: list[str] = []
        stack: list[Node | str] = list(reversed(self.children))
        while stack:
            item = stack.pop()
            if isinstance(item, str):
                parts.append(item)
            elif item.tag not in _NON_TEXT:
                stack.extend(reversed(item.children))
        return "".join(parts)


class _Builder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("[document]", {})
        self.open: list[Node] = [self.root]

    def handle_starttag(self, tag, attrs):
        values = {name: ("" if value is None else value) for name, value in attrs}
        node = Node(tag, values, self.open[-1])
        self.open[-1].children.append(node)
        if tag not in VOID_ELEMENTS:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        values = {name: ("" if value is None else value) for name, value in attrs}
        self.open[-1].children.append(Node(tag, values, self.open[-1]))

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse(html: str | None) -> Node:
    """Parse ``html`` into a tree; empty or broken input gives a (possibly empty) tree."""
    builder = _Builder()
    if html:
        try:
            builder.feed(html)
            builder.close()
        except (AssertionError, ValueError):
            pass
    return builder.root
