"""A minimal HTML tree on the standard library parser, for per-page field extraction.

Pages are parsed once into nodes; the extractors walk the tree. Text of an element is each
text node below it, trimmed, joined with no separator (empty pieces dropped).
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Node | None"):
        self.tag, self.attrs, self.children, self.parent = tag, attrs, [], parent

    def iter(self):
        """Element descendants in document order."""
        return (n for n in self._below() if isinstance(n, Node))

    def strings(self):
        return (n for n in self._below() if not isinstance(n, Node))

    def _below(self):
        """Elements and texts in document order. Pages may nest thousands deep, so this keeps its own stack."""
        todo = self.children[::-1]
        while todo:
            n = todo.pop()
            yield n
            if isinstance(n, Node):
                todo.extend(reversed(n.children))

    def text(self) -> str:
        return "".join(s.strip() for s in self.strings() if s.strip())

    def only_string(self) -> str | None:
        """The element's sole string (through single-child elements), else None."""
        node = self
        while True:
            if len(node.children) != 1:
                return None
            ch = node.children[0]
            if not isinstance(ch, Node):
                return ch
            node = ch

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def next_element_sibling(self):
        if self.parent is None:
            return
        sibs = self.parent.children
        i = next(k for k, s in enumerate(sibs) if s is self)
        for s in sibs[i + 1:]:
            if isinstance(s, Node):
                yield s


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)
        if tag not in VOID:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        self.cur.children.append(Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur))

    def handle_endtag(self, tag):
        n = self.cur
        while n is not None and n.tag != tag:
            n = n.parent
        if n is not None and n.parent is not None:
            self.cur = n.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def parse_html(body: str | None) -> Node:
    b = _Builder()
    if body:
        b.feed(body)
        b.close()
    return b.root


def first(root: Node, tag: str, pred=lambda n: True) -> Node | None:
    return next((n for n in root.iter() if n.tag == tag and pred(n)), None)


def table_rows(table: Node) -> list[Node]:
    """Rows of a table (directly or inside its row groups), excluding rows of nested tables."""
    out, todo = [], table.children[::-1]
    while todo:
        n = todo.pop()
        if not isinstance(n, Node) or n.tag == "table":
            continue
        if n.tag == "tr":
            out.append(n)
        else:
            todo.extend(reversed(n.children))
    return out


def cells(row: Node, tags=("td", "th")) -> list[Node]:
    return [c for c in row.children if isinstance(c, Node) and c.tag in tags]
