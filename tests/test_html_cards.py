"""The page parser: card detection, field selection, text and entity handling."""

from __future__ import annotations

import html

from hypothesis import given, settings
from hypothesis import strategies as st

from rentlake.functions.html_cards import CardSelectors, count_cards, parse_cards

EMPTY = ("", "", "", "", "", "")


def card(inner: str, cls: str = "l-card l-card__content") -> str:
    return f'<div class="{cls}">{inner}</div>'


FULL = (
    '<section class="card__location"><h2 class="l-text card__address"><span>Centro, Cidade</span></h2>'
    '<p class="l-text card__street">Rua A, 10</p></section>'
    '<p itemprop="floorSize">&nbsp;70 m&sup2; </p>'
    '<p itemprop="numberOfRooms"><span>2</span>\n</p>'
    '<p itemprop="numberOfBathroomsTotal"> 1 </p>'
    '<div class="listing-price"><p class="l-text l-text--variant-heading-small">Total R$ 3.120</p>'
    '<p class="l-text l-text--variant-body-small">\n  R$ 2.500/mês\n</p></div>'
)


def test_full_card():
    assert parse_cards(f"<html><body>{card(FULL)}</body></html>") == [
        ("\n  R$ 2.500/mês\n", "Total R$ 3.120", "Rua A, 10, Centro, Cidade", "70 m²", "2", "1")
    ]


def test_no_cards_and_lookalikes():
    assert parse_cards(None) == []
    assert parse_cards("<html><body><p>nada</p></body></html>") == []
    assert parse_cards(card(FULL, cls="l-card__content-ad")) == []
    assert parse_cards(card(FULL, cls="l-card__content-x")) == []
    assert count_cards(None) == 0


def test_script_style_and_comments_are_not_markup():
    page = (
        '<script>var t = "<div class=\\"l-card__content\\">";</script>'
        '<style>.l-card__content{}</style><!-- <div class="l-card__content"></div> -->'
        + card('<p itemprop="floorSize">50 m2<script>ignored()</script></p>')
    )
    assert parse_cards(page) == [("", "", "", "50 m2", "", "")]


def test_empty_card_gives_empty_fields():
    assert parse_cards(card("")) == [EMPTY]
    assert parse_cards('<img class="l-card__content">') == [EMPTY]


def test_nested_card_is_a_card_and_counts_for_the_outer_one():
    inner = card('<p itemprop="numberOfRooms">3</p>')
    outer = card(inner + '<p itemprop="numberOfRooms">9</p><p itemprop="floorSize">80</p>')
    assert parse_cards(outer) == [("", "", "", "80", "3", ""), ("", "", "", "", "3", "")]


def test_first_price_box_only():
    first_without = '<div class="listing-price"><span>x</span></div>'
    second = ('<div class="listing-price"><p class="l-text--variant-body-small">R$ 1</p>'
              '<p class="l-text--variant-heading-small">R$ 2</p></div>')
    assert parse_cards(card(first_without + second)) == [EMPTY]
    outside = '<p class="l-text--variant-body-small">R$ 1</p>'
    assert parse_cards(card(outside + second)) == [("R$ 1", "R$ 2", "", "", "", "")]


def test_address_rules():
    section = '<section class="card__location">{}</section>'
    heading = '<h2 class="card__address">Centro, Cidade</h2>'
    street = '<p class="card__street">{}</p>'
    assert parse_cards(card(section.format(heading)))[0][2] == ""
    assert parse_cards(card(section.format(street.format("") + heading)))[0][2] == ", Centro, Cidade"
    assert parse_cards(card(street.format("Rua B") + section.format(heading)))[0][2] == ""


def test_unclosed_and_stray_tags():
    page = card('<br><img src="a.jpg"><p itemprop="floorSize">70<br>m&sup2;</span></p></b>'
                '<p itemprop="numberOfRooms">2')
    assert parse_cards(page) == [("", "", "", "70m²", "2", "")]


def test_entities_and_unicode_whitespace_stripped():
    page = card('<p itemprop="numberOfBathroomsTotal">&nbsp;  3 &amp; 4\t\n</p>')
    assert parse_cards(page)[0][5] == "3 & 4"


def test_cards_numbered_in_start_tag_order():
    page = "".join(card(f'<p itemprop="numberOfRooms">{i}</p>') for i in range(5))
    assert [c[4] for c in parse_cards(page)] == ["0", "1", "2", "3", "4"]
    assert count_cards(page) == 5


def test_custom_selectors():
    sel = CardSelectors(card_class="item", floor_size_prop="area")
    page = '<li class="item"><p itemprop="area">33</p></li>'
    assert parse_cards(page, sel) == [("", "", "", "33", "", "")]


# -- round trip on generated cards -----------------------------------------------------

FIELD_TEXT = st.text(st.sampled_from(list("ab R$0123456789.,-/&<>'\"²ã\xa0\n\t")), max_size=12)
FILLER = st.sampled_from(["", "<br>", "<img src='a.png'>", "<!-- x <p> -->", "<script>var s='<p>';</script>",
                          "<span>t</span>", "<p class='card__description'>texto &amp; mais</p>"])


def _render(fields, filler):
    price, total, street, heading, floor, rooms, baths = (html.escape(f) for f in fields)
    return (
        f'<div class="l-card l-card__content">{filler}'
        f'<section class="card__location"><h2 class="card__address">{heading}</h2>{filler}'
        f'<p class="card__street">{street}</p></section>'
        f'<p itemprop="floorSize">{floor}</p>{filler}<p itemprop="numberOfRooms">{rooms}</p>'
        f'<p itemprop="numberOfBathroomsTotal">{baths}</p>'
        f'<div class="listing-price"><p class="l-text--variant-heading-small">{total}</p>'
        f'<p class="l-text--variant-body-small">{price}</p></div></div>'
    )


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.tuples(*[FIELD_TEXT] * 7), FILLER), max_size=5), FILLER)
def test_generated_cards_round_trip(cards, between):
    page = "<html><body>" + between.join(_render(f, filler) for f, filler in cards) + "</body></html>"
    expected = [
        (price, total, f"{street}, {heading}", floor.strip(), rooms.strip(), baths.strip())
        for (price, total, street, heading, floor, rooms, baths), _ in cards
    ]
    assert parse_cards(page) == expected
    assert count_cards(page) == len(cards)


def test_class_tokens_split_at_any_white_space():
    page = '<div class="l-card\xa0l-card__content\n x"><p itemprop="numberOfRooms">2</p></div>'
    assert parse_cards(page) == [("", "", "", "", "2", "")]
    assert parse_cards('<div class="l-card__contentx l-card">x</div>') == []
