"""One-pass extraction of listing cards from the HTML of a result page.

This module runs inside Spark tasks (``mapInArrow``), one call per page, and
uses only the standard library so it can be shipped to executors by value.

The parser follows the lenient rules of a browser-less HTML tree builder:

* tag and attribute names are case-insensitive; for a repeated attribute the
  last value wins;
* void elements (``<br>``, ``<img>``, ...) never enclose anything;
* an end tag closes the most recent open element of that name together with
  everything opened inside it; an end tag with no open element is ignored;
* text inside ``<script>``, ``<style>`` and comments is not markup and not text;
* entities are decoded (``&nbsp;`` is U+00A0, ``&sup2;`` is ``²``).

A card is any element whose class attribute, split at (Unicode) white space,
holds the card class token. Cards are numbered in the order of their start
tags; a card nested in another card is a card too, and its elements also
count as descendants of the outer card. Each field is the text of the *first* matching
descendant in document order.
"""

from __future__ import annotations

from dataclasses import dataclass
from html.parser import HTMLParser

# Elements that have no end tag and no content in HTML.
VOID_ELEMENTS = frozenset(
    ["area", "base", "br", "col", "embed", "hr", "img", "input", "keygen", "link",
     "meta", "param", "source", "track", "wbr"]
)

# Elements whose content is raw text, not markup.
RAW_TEXT_ELEMENTS = frozenset(["script", "style"])


@dataclass(frozen=True)
class CardSelectors:
    """Where each field sits inside a listing card.

    The defaults describe the result pages of the listing site: classes are
    matched as whole tokens of the class attribute, ``itemprop`` exactly.
    """

    card_class: str = "l-card__content"
    price_box_tag: str = "div"
    price_box_class: str = "listing-price"
    price_tag: str = "p"
    price_class: str = "l-text--variant-body-small"
    total_price_class: str = "l-text--variant-heading-small"
    location_tag: str = "section"
    location_class: str = "card__location"
    street_tag: str = "p"
    street_class: str = "card__street"
    heading_tag: str = "h2"
    heading_class: str = "card__address"
    itemprop_tag: str = "p"
    floor_size_prop: str = "floorSize"
    rooms_prop: str = "numberOfRooms"
    bathrooms_prop: str = "numberOfBathroomsTotal"


DEFAULT_SELECTORS = CardSelectors()


class _Element:
    __slots__ = ("tag", "n_buffers", "card", "is_open")

    def __init__(self, tag: str):
        self.tag = tag
        self.n_buffers = 0
        self.card = None
        self.is_open = True


class _Card:
    __slots__ = ("box", "location", "price", "total_price", "street", "heading",
                 "floor_size", "rooms", "bathrooms")

    def __init__(self):
        self.box = None
        self.location = None
        self.price = None
        self.total_price = None
        self.street = None
        self.heading = None
        self.floor_size = None
        self.rooms = None
        self.bathrooms = None

    def fields(self) -> tuple[str, str, str, str, str, str]:
        def text(buf):
            return "" if buf is None else "".join(buf)

        def stripped(buf):
            return "" if buf is None else "".join(buf).strip()

        if self.street is not None and self.heading is not None:
            address = text(self.street) + ", " + text(self.heading)
        else:
            address = ""
        return (
            text(self.price),
            text(self.total_price),
            address,
            stripped(self.floor_size),
            stripped(self.rooms),
            stripped(self.bathrooms),
        )


class _CardParser(HTMLParser):
    def __init__(self, selectors: CardSelectors, with_fields: bool):
        super().__init__(convert_charrefs=True)
        self.sel = selectors
        self.with_fields = with_fields
        self.stack: list[_Element] = []
        self.open_cards: list[_Card] = []
        self.cards: list[_Card] = []
        self.active: list[list[str]] = []
        self.raw_depth = 0

    # -- tree building -------------------------------------------------
    def handle_starttag(self, tag, attrs):
        attr = {}
        for name, value in attrs:
            attr[name] = value if value is not None else ""
        classes = attr["class"].split() if "class" in attr else ()
        is_card = self.sel.card_class in classes
        if tag in VOID_ELEMENTS:
            if is_card:
                self.cards.append(_Card())
            return
        el = _Element(tag)
        if self.with_fields and self.open_cards:
            for card in self.open_cards:
                self._match(card, el, classes, attr.get("itemprop"))
        if is_card:
            card = _Card()
            self.cards.append(card)
            self.open_cards.append(card)
            el.card = card
        if tag in RAW_TEXT_ELEMENTS:
            self.raw_depth += 1
        self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].tag == tag:
                while len(self.stack) > i:
                    self._pop()
                return

    def _pop(self):
        el = self.stack.pop()
        el.is_open = False
        if el.n_buffers:
            del self.active[len(self.active) - el.n_buffers:]
        if el.card is not None:
            self.open_cards.pop()
        if el.tag in RAW_TEXT_ELEMENTS:
            self.raw_depth -= 1

    def handle_data(self, data):
        if self.active and not self.raw_depth:
            for buf in self.active:
                buf.append(data)

    # -- selectors -----------------------------------------------------
    def _capture(self, el: _Element) -> list[str]:
        buf: list[str] = []
        self.active.append(buf)
        el.n_buffers += 1
        return buf

    def _match(self, card: _Card, el: _Element, classes, itemprop):
        s = self.sel
        tag = el.tag
        if card.box is None and tag == s.price_box_tag and s.price_box_class in classes:
            card.box = el
        elif card.box is not None and card.box.is_open and tag == s.price_tag:
            if card.price is None and s.price_class in classes:
                card.price = self._capture(el)
            if card.total_price is None and s.total_price_class in classes:
                card.total_price = self._capture(el)
        if card.location is None and tag == s.location_tag and s.location_class in classes:
            card.location = el
        elif card.location is not None and card.location.is_open:
            if card.street is None and tag == s.street_tag and s.street_class in classes:
                card.street = self._capture(el)
            if card.heading is None and tag == s.heading_tag and s.heading_class in classes:
                card.heading = self._capture(el)
        if itemprop is not None and tag == s.itemprop_tag:
            if card.floor_size is None and itemprop == s.floor_size_prop:
                card.floor_size = self._capture(el)
            elif card.rooms is None and itemprop == s.rooms_prop:
                card.rooms = self._capture(el)
            elif card.bathrooms is None and itemprop == s.bathrooms_prop:
                card.bathrooms = self._capture(el)

    def finish(self) -> list[_Card]:
        self.close()
        while self.stack:
            self._pop()
        return self.cards


def parse_cards(html: str | None, selectors: CardSelectors = DEFAULT_SELECTORS):
    """The six text fields of every card of a page, in card order.

    Returns a list of ``(price, total_price, address, floor_size,
    number_of_rooms, number_of_bathrooms)`` tuples; a missing field is ''.
    """
    if html is None:
        return []
    parser = _CardParser(selectors, with_fields=True)
    parser.feed(html)
    return [card.fields() for card in parser.finish()]


def count_cards(html: str | None, selectors: CardSelectors = DEFAULT_SELECTORS) -> int:
    """Number of listing cards on a page; 0 for a missing body."""
    if html is None:
        return 0
    parser = _CardParser(selectors, with_fields=False)
    parser.feed(html)
    return len(parser.finish())
