"""Reading product cards and pager links out of one listing page.

A small element tree is built with the standard library's ``html.parser``
(void elements never open, an end tag closes up to its matching open tag,
stray end tags are ignored, entities are decoded) and queried with the few
selectors the two shop layouts need. Class tests match whole tokens. A
field's text is all of its descendant text with Unicode white space stripped
at both ends.

This is per-page Python, called batch-wise from ``mapInArrow``; everything
downstream of the card fields is Spark expressions.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track",
        "wbr"}


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: "Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Node | str] = []
        self.parent = parent

    def classes(self) -> set[str]:
        return set((self.attrs.get("class") or "").split())

    def elements(self) -> Iterator["Node"]:
        return (c for c in self.children if isinstance(c, Node))

    def descendants(self) -> Iterator["Node"]:
        stack = list(reversed(list(self.elements())))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed(list(node.elements())))

    def text(self) -> str:
        parts: list[str] = []
        stack: list[Node | str] = [self]
        while stack:
            item = stack.pop()
            if isinstance(item, str):
                parts.append(item)
            else:
                stack.extend(reversed(item.children))
        return "".join(parts)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.open = [self.root]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {k: (v or "") for k, v in attrs}, self.open[-1])
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.open[-1].children.append(Node(tag, {k: (v or "") for k, v in attrs}, self.open[-1]))

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse(html: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def _matches(node: Node, tag: str | None, cls: str | None) -> bool:
    return (tag is None or node.tag == tag) and (cls is None or cls in node.classes())


def find_first(node: Node, tag: str | None = None, cls: str | None = None) -> Node | None:
    return next((d for d in node.descendants() if _matches(d, tag, cls)), None)


def find_all(node: Node, tag: str | None = None, cls: str | None = None) -> list[Node]:
    return [d for d in node.descendants() if _matches(d, tag, cls)]


def child(node: Node | None, cls: str) -> Node | None:
    if node is None:
        return None
    return next((c for c in node.elements() if cls in c.classes()), None)


def clean(text: str | None) -> str | None:
    return None if text is None else text.strip()


def pager_numbers(html: str) -> list[int]:
    """Numbers of the pager links of a paged listing's landing page, in document order;
    links whose text is not decimal digits (such as 'next') are skipped."""
    pager = find_first(parse(html), "ul", "pagination__list")
    if pager is None:
        return []
    numbers = []
    for link in find_all(pager, "a", "js-search-link"):
        text = link.text().strip()
        if text and text.isdecimal():
            numbers.append(int(text))
    return numbers


def paged_layout_cards(html: str) -> list[tuple[str | None, str | None, str | None, str | None]]:
    """(title, price text, stock text, error) per card of a paged listing page."""
    return [card[:4] for card in paged_layout_cards_with_regular_price(html)]


def paged_layout_cards_with_regular_price(html: str) -> list[tuple[str | None, ...]]:
    """The same cards, each with the text of the regular price that a discounted one shows."""
    listing = next((d for d in parse(html).descendants() if d.attrs.get("id") == "js-product-list"), None)
    if listing is None:
        return []
    cards = []
    for card in find_all(listing, "div", "product-miniature__inner"):
        title = child(card, "product-miniature__title")
        prices = child(card, "product-miniature__prices")
        price, regular = child(prices, "price"), child(prices, "regular-price")
        stock = child(card, "product-quantities")
        fields = [clean(n.text()) if n is not None else None for n in (title, price, stock)]
        error = next((e for e, n in zip(("no title", "no price", "no stock"), (title, price, stock)) if n is None),
                     None)
        cards.append((*fields, error, clean(regular.text()) if regular is not None else None))
    return cards


def single_page_layout_cards(html: str) -> list[tuple[str | None, list[str] | None, str | None, str | None]]:
    """(title, price texts, stock text, error) per card of a single-page listing."""
    listing = find_first(parse(html), "div", "main-products")
    if listing is None:
        return []
    cards = []
    for details in find_all(listing, "div", "product-details"):
        body = find_first(details, "div", "caption")
        if body is None:
            cards.append((None, None, None, "no caption"))
            continue
        title = find_first(body, "h4", "name")
        price = find_first(body, "div", "price")
        stock = find_first(body, "div", "availability")
        texts = None
        if price is not None:
            texts = [t for t in (clean(c if isinstance(c, str) else c.text()) for c in price.children) if t]
        error = None
        if title is None:
            error = "no title"
        elif not texts:
            error = "no price"
        elif stock is None:
            error = "no stock"
        cards.append((clean(title.text()) if title is not None else None, texts,
                       clean(stock.text()) if stock is not None else None, error))
    return cards
