"""Listings followed by their numbers, on a few made-up cards with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

from rentlake import schemas
from rentlake.plans import numbers

START = dt.date(2024, 1, 1)


def day(n):
    return START + dt.timedelta(days=n)


def tables(spark, cards):
    """Bronze and links from (day from START, listing number, rent, total, street number, area); every row is there twice."""
    bronze = [(day(d), 10, i, price, total, f"Rua {street}, Norte, Cidade" if isinstance(street, int) else street, area, "2", "1")
              for i, (d, _, price, total, street, area) in enumerate(cards)]
    links = [(10, i, number) for i, (_, number, *_) in enumerate(cards) if number != "no link"]
    return spark.createDataFrame(bronze * 2, schemas.BRONZE), spark.createDataFrame(links * 2, schemas.LISTING_LINKS)


def test_identity_audit(spark):
    """Flat 1 has two numbers on day 3; number 7 shows two areas; flat 3 with number 8 is in order."""
    cards = [(0, 5, "900", "?", 1, "50 m²"), (3, 5, "950", "", 1, "50 m²"), (3, 6, "900", "", 1, "50 m²"), (4, 6, "900", "", 1, "50 m²"),
             (0, 7, "900", "", 2, "50 m²"), (0, 7, "900", "", 2, "50 m²"), (1, 7, "900", "", 2, "55 m²"), (0, 8, "900", "", 3, "50 m²"),
             (9, 8, "a combinar", "", 1, "50 m²"), (9, None, "900", "", 1, "50 m²"), (9, "no link", "900", "", 3, "50 m²")]
    got = {(r.address.split(",")[0], r.floor_size, r.listing_number): tuple(r)[5:] for r in numbers.identity_audit(*tables(spark, cards)).collect()}
    assert got == {("Rua 1", 50, 5): (2, 2, 1, 2), ("Rua 1", 50, 6): (2, 2, 1, 2), ("Rua 2", 50, 7): (2, 1, 2, 1), ("Rua 2", 55, 7): (1, 1, 2, 1)}


def test_listing_versions(spark):
    """A rent goes up and comes back; the later card of day 5 counts, and a card without a rent doesn't."""
    cards = [(0, 5, "900", "1000", 1, "50 m²"), (2, 5, "900", "1000", 1, "50 m²"), (5, 5, "900", "1000", 1, "50 m²"), (5, 5, "950", "1050", 1, "50 m²"),
             (6, 5, "a combinar", "1050", 1, "50 m²"), (9, 5, "900", "1000", 1, "50 m²"), (12, 5, "900", "1000", 1, "50 m²"),
             (1, 6, "700", "800", 1, "50 m²"), (1, None, "1", "1", 1, "50 m²")]
    got = sorted((r.listing_number, r.valid_from, r.price, r.valid_to, r.last_seen) for r in numbers.listing_versions(*tables(spark, cards)).collect())
    assert got == [(5, day(0), 900, day(4), day(2)), (5, day(5), 950, day(8), day(5)), (5, day(9), 900, None, day(12)), (6, day(1), 700, None, day(1))]


def test_same_flat_listings(spark):
    """Equal flats of one building are told apart by their fees, and with equal fees by their rents."""
    cards = [(0, 10, "R$ 900,00", "1000", 1, "50 m2"), (5, 10, "950", "1050", 1, "50 m²"),  # fees 100, rent rises
             (20, 11, "950", "1050", "RUA 1,  Norte, Cidade", "50m²"),  # listed anew
             (3, 12, "900", "1000", 1, "50 m²"), (3, 12, "900", "1000", 1, "5 m²"), (4, 12, "900", "1000", 1, "50 m²"),  # another agent
             (0, 13, "900", "1010", 1, "50 m²"), (0, 14, "2000", "2100", 1, "50 m²"), (0, 15, "900", "1000", 2, "50 m²"),  # other flats
             (0, 16, "?", "1000", 1, "50 m²"), (0, 17, "?", "1000", 1, "50 m²")]  # unreadable rents stay alone
    got = {r.listing_number: (r.flat_number, r.numbers_of_flat, r.at_once) for r in numbers.same_flat_listings(*tables(spark, cards)).collect()}
    alone = {n: (n, 1, False) for n in (13, 14, 15, 16, 17)}
    assert got == {10: (10, 3, True), 11: (10, 3, False), 12: (10, 3, True)} | alone


def test_no_cards(spark):
    bronze, links = spark.createDataFrame([], schemas.BRONZE), spark.createDataFrame([], schemas.LISTING_LINKS)
    for job in (numbers.identity_audit, numbers.listing_versions, numbers.same_flat_listings):
        assert job(bronze, links).count() == 0
