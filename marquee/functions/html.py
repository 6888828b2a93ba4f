"""A small, forgiving HTML tree for stored pages.

Pages are read the way a browser reads them: entities are decoded, script
and style content is ignored, an end tag closes every element opened inside
it, a new list item closes the previous one, and a truncated page is used as
far as it arrived (a start tag cut off at the end is dropped). This is a
per-row helper for a Python function; all cleaning of the extracted strings
happens afterwards in native Spark expressions.
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser

# Elements that never have content.
VOID = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "link",
                  "meta", "param", "source", "track", "wbr"})
# Elements whose text is never shown.
HIDDEN = frozenset({"script", "style", "template", "iframe", "noembed", "noframes"})
# Elements whose content is text even where it looks like markup; entities
# count in the second group only.
RAW = ("script", "style", "iframe", "noembed", "noframes", "xmp")
RAW_WITH_ENTITIES = ("title", "textarea")
COMMENT_END = re.compile(r"--!?>")
# Start tags that implicitly close an open element of the same kind, within
# the nearest enclosing container.
IMPLIED_CLOSE = {
    "li": ("li", frozenset({"ul", "ol", "menu"})),
    "dt": ("dt|dd", frozenset({"dl"})),
    "dd": ("dt|dd", frozenset({"dl"})),
    "option": ("option", frozenset({"select", "datalist", "optgroup"})),
    "tr": ("tr", frozenset({"table", "tbody", "thead", "tfoot"})),
    "td": ("td|th", frozenset({"tr", "table"})),
    "th": ("td|th", frozenset({"tr", "table"})),
}
# Block start tags that close an open paragraph.
CLOSES_P = frozenset({"address", "article", "aside", "blockquote", "div", "dl", "fieldset",
                      "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr",
                      "main", "nav", "ol", "p", "pre", "section", "table", "ul"})


class Node:
    # Without links to parents a tree is freed as soon as its page is done.
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []

    def get(self, name: str, default=None):
        return self.attrs.get(name, default)

    def has_class(self, cls: str) -> bool:
        return cls in (self.attrs.get("class") or "").split()

    def iter(self):
        """Descendant elements in document order."""
        stack = list(reversed([c for c in self.children if isinstance(c, Node)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Node)]))

    def find_all(self, tag: str | None = None, cls: str | None = None, **attrs) -> list["Node"]:
        """Descendants matching a tag, a class token and exact attribute values.

        An attribute value of ``True`` only requires the attribute to exist.
        """
        out = []
        for n in self.iter():
            if tag is not None and n.tag != tag:
                continue
            if cls is not None and not n.has_class(cls):
                continue
            ok = True
            for k, v in attrs.items():
                k = k.replace("_", "-")
                if v is True:
                    if k not in n.attrs:
                        ok = False
                        break
                elif n.attrs.get(k) != v:
                    ok = False
                    break
            if ok:
                out.append(n)
        return out

    def find(self, tag: str | None = None, cls: str | None = None, **attrs) -> "Node | None":
        found = self.find_all(tag, cls, **attrs)
        return found[0] if found else None

    def strings(self) -> list[str]:
        """Text nodes below this element, in order."""
        out = []
        stack = list(reversed(self.children))
        while stack:
            c = stack.pop()
            if isinstance(c, str):
                out.append(c)
            else:
                stack.extend(reversed(c.children))
        return out

    def text(self) -> str:
        """Text nodes trimmed and joined without separator."""
        return "".join(s.strip() for s in self.strings())

    def raw_text(self) -> str:
        """Text nodes joined as they are."""
        return "".join(self.strings())

    def single_string(self) -> str | None:
        """The element's text when it is exactly one text node (looking
        through single-child elements), else None."""
        node = self
        while len(node.children) == 1:
            child = node.children[0]
            if isinstance(child, str):
                return child
            node = child
        return None


class _Builder(HTMLParser):
    CDATA_CONTENT_ELEMENTS = RAW + RAW_WITH_ENTITIES

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {})
        self.stack = [self.root]
        self.in_text = False  # the last thing read was text, so more text belongs to the same node

    def parse_comment(self, i, report=1):
        """A comment that never ends takes the rest of the page."""
        self.in_text = False
        if self.rawdata.startswith((">", "->"), i + 4):
            return self.rawdata.index(">", i) + 1
        end = COMMENT_END.search(self.rawdata, i + 4)
        return end.end() if end else len(self.rawdata)

    def parse_marked_section(self, i, report=1):
        """``<![...]>`` means nothing in a page and is read like a comment."""
        self.in_text = False
        end = self.rawdata.find(">", i)
        return end + 1 if end != -1 else len(self.rawdata)

    def handle_decl(self, decl):
        self.in_text = False

    def unknown_decl(self, data):
        self.in_text = False

    def handle_pi(self, data):
        self.in_text = False

    def handle_comment(self, data):
        self.in_text = False

    def _close_to(self, index: int) -> None:
        del self.stack[index:]

    def _implied(self, tag: str) -> None:
        if tag in IMPLIED_CLOSE:
            names, scope = IMPLIED_CLOSE[tag]
            targets = set(names.split("|"))
            for i in range(len(self.stack) - 1, 0, -1):
                t = self.stack[i].tag
                if t in targets:
                    self._close_to(i)
                    return
                if t in scope:
                    return
        if tag in CLOSES_P:
            for i in range(len(self.stack) - 1, 0, -1):
                t = self.stack[i].tag
                if t == "p":
                    self._close_to(i)
                    return
                if t in ("button", "table", "td", "th") or t in CLOSES_P:
                    return

    def handle_starttag(self, tag, attrs):
        self.in_text = False
        self._implied(tag)
        parent = self.stack[-1]
        node = Node(tag, {k: ("" if v is None else v) for k, v in attrs})
        parent.children.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        # A self-closing slash is ignored on non-void elements, as browsers do.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self.in_text = False
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                self._close_to(i)
                return

    def handle_data(self, data):
        top = self.stack[-1]
        if top.tag in HIDDEN:
            return
        if any(n.tag in HIDDEN for n in self.stack):
            return
        if top.tag in RAW_WITH_ENTITIES:
            data = unescape(data)
        if self.in_text and top.children and isinstance(top.children[-1], str):
            top.children[-1] += data
        else:
            top.children.append(data)
        self.in_text = True


def parse(html: str | None) -> Node | None:
    """Build the tree of a page; None for a missing page."""
    if html is None:
        return None
    b = _Builder()
    b.feed(html)
    if re.match(r"</?[A-Za-z]|<[!?]", b.rawdata) and b.cdata_elem is None:
        return b.root  # what is left is a tag cut off at the end
    b.close()
    return b.root


def select(root: Node | None, *steps: tuple) -> list[Node]:
    """Descendant-combinator selection, like the CSS ``a b c``.

    Each step is ``(tag, cls, attrs)`` (any may be None / empty). Returns the
    nodes matching the last step that have ancestors matching the earlier
    steps in order, in document order and without repeats.
    """
    if root is None or not steps:
        return []

    def matches(n: Node, step) -> bool:
        tag, cls, attrs = step
        if tag is not None and n.tag != tag:
            return False
        if cls is not None and not n.has_class(cls):
            return False
        for k, v in (attrs or {}).items():
            if v is True:
                if k not in n.attrs:
                    return False
            elif n.attrs.get(k) != v:
                return False
        return True

    out = []
    # Walk in document order, tracking how many leading steps are satisfied
    # by the ancestors of each node.
    stack = [(c, 0) for c in reversed(root.children) if isinstance(c, Node)]
    while stack:
        node, depth = stack.pop()
        here = depth
        if depth < len(steps) - 1 and matches(node, steps[depth]):
            here = depth + 1
        elif depth == len(steps) - 1 and matches(node, steps[depth]):
            out.append(node)
        for c in reversed(node.children):
            if isinstance(c, Node):
                stack.append((c, here))
    return out


def select_one(root: Node | None, *steps: tuple) -> Node | None:
    found = select(root, *steps)
    return found[0] if found else None


def by_attribute(root: Node | None, attr: str) -> dict[str, list[Node]]:
    """Elements carrying ``attr``, grouped by its value, in document order
    (one walk of the tree)."""
    out: dict[str, list[Node]] = {}
    if root is None:
        return out
    for n in root.iter():
        v = n.attrs.get(attr)
        if v is not None:
            out.setdefault(v, []).append(n)
    return out


def first_below(nodes: list[Node], tag: str, cls: str | None = None) -> Node | None:
    """The first descendant matching ``tag``/``cls`` of the first node that
    has one (nodes in document order)."""
    for n in nodes:
        found = n.find(tag, cls=cls)
        if found is not None:
            return found
    return None
