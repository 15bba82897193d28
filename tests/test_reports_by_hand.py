"""Reports over a few made-up listings, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from rentlake import schemas
from rentlake.plans import market, quality, reports

MONDAY, TUESDAY, NEXT_MONDAY = dt.date(2024, 7, 1), dt.date(2024, 7, 2), dt.date(2024, 7, 8)


def gold(spark):
    rows = [(1000, 1200, 50, 1, 1, " Norte"), (2000, 2400, 100, 3, 2, " Norte"), (900, 900, 0, 1, 1, " Sul")]
    return spark.createDataFrame(
        [(p, t, f"Rua {i},{name}, Cidade", area, rooms, baths, -23.5, -46.6, name)
         for i, (p, t, area, rooms, baths, name) in enumerate(rows)], schemas.GOLD)


def bronze(spark):
    """Flat A on three days with one change of rent, twice on the first; flat B once; one unreadable rent."""
    a, b = ("Rua A, Norte, Cidade", "50 m²", "2", "1"), ("Rua B, Sul, Cidade", "80 m²", "3", "2")
    rows = [(MONDAY, "R$ 1.000", a), (MONDAY, "R$ 1.000", a), (TUESDAY, "R$ 1.000", a), (NEXT_MONDAY, "R$ 1.300", a),
            (TUESDAY, "R$ 3.000", b), (TUESDAY, "a combinar", b)]
    return spark.createDataFrame([(day, i, 0, rent, "R$ 5.000", *flat) for i, (day, rent, flat) in enumerate(rows)],
                                 schemas.BRONZE)


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def test_gold_reports(spark):
    listings = gold(spark).cache()
    assert rows_of(reports.neighborhood_profile(listings)) == [
        (" Norte", 2, 1500.0, 1800.0, 75.0, 2.0, 1.5), (" Sul", 1, 900.0, 900.0, 0.0, 1.0, 1.0)]
    assert rows_of(reports.neighborhood_price_per_m2(listings)) == [(" Norte", 2, 20.0, 24.0), (" Sul", 1, None, None)]
    assert rows_of(reports.room_mix(listings)) == [(" Norte", 1, 1, 0.5), (" Norte", 3, 1, 0.5), (" Sul", 1, 1, 1.0)]
    assert [r.price for r in reports.neighborhood_detail(listings).orderBy("price").collect()] == [1000, 2000]


def test_history_reports(spark):
    history = bronze(spark).cache()
    assert rows_of(reports.rent_trend_by_day(history)) == [
        (MONDAY, 1, 1000.0, 5000.0, 50.0), (TUESDAY, 2, 2000.0, 5000.0, 65.0), (NEXT_MONDAY, 1, 1300.0, 5000.0, 50.0)]
    assert rows_of(reports.neighborhood_rent_trend(history)) == [
        (" Norte", MONDAY, 1, 1000.0), (" Norte", NEXT_MONDAY, 1, 1300.0), (" Sul", MONDAY, 1, 3000.0)]
    a, b = ("Rua A, Norte, Cidade", 50, 2, 1), ("Rua B, Sul, Cidade", 80, 3, 2)
    assert rows_of(reports.listing_history(history)) == [
        (*a, MONDAY, NEXT_MONDAY, 3, 1000, 1300, 1300), (*b, TUESDAY, TUESDAY, 1, 3000, 3000, 3000)]
    assert rows_of(reports.rent_change_events(history)) == [(*a, NEXT_MONDAY, TUESDAY, 1000, 1300)]
    assert rows_of(reports.listing_churn(history)) == [
        (MONDAY, 1, 1, 0), (TUESDAY, 2, 1, 1), (NEXT_MONDAY, 1, 0, None)]


def test_bronze_quality_report(spark):
    """One card three times, and one with nothing readable but its rooms; the next day has no comma in its address."""
    good = (MONDAY, 1, 0, "R$ 1.000", "R$ 1.200", "Rua A, Norte, Cidade", "50 m²", "2", "1")
    rows = [good, good, good, (MONDAY, 1, 1, "a combinar", "", "", "m²", "2", "1 - 2"), (TUESDAY, 2, 0, "R$ 900", "?", "Rua A", "40", "?", "1")]
    assert rows_of(reports.bronze_quality_report(spark.createDataFrame(rows, schemas.BRONZE))) == [(MONDAY, 4, 2, 1, 1, 1, 0, 1, 1, 1), (TUESDAY, 1, 0, 0, 1, 0, 1, 0, 0, 1)]


def test_address_variants(spark):
    """Case, white space and the form of an accent make variants; another street and the empty address don't."""
    written = ["Rua São, Norte", "RUA SÃO, Norte", " Rua  Sa\u0303o, Norte", "Rua São, Norte", "Rua Sao, Norte", "", ""]
    cards = [(MONDAY, i, 0, "1", "1", address, "1", "1", "1") for i, address in enumerate(written)]
    assert rows_of(reports.address_variants(spark.createDataFrame(cards, schemas.BRONZE))) == [("rua são, norte", 3, 4)]


def gazetteer(spark, answers):
    return spark.createDataFrame([(address, rank, lat, lon, "", None, None) for address, rank, lat, lon in answers], schemas.GAZETTEER)


def test_ungeocoded_addresses(spark):
    """The second answer doesn't help where the first has no place."""
    silver = spark.createDataFrame([(p, p, a, 50, 1, 1) for p, a in [(1, "A"), (2, "A"), (1, "B"), (1, "C"), (1, "a")]], schemas.SILVER)
    answers = gazetteer(spark, [("B", 1, -23.0, -46.0), ("B", 0, None, None), ("C", 0, -23.0, -46.0), ("C", 1, None, None), ("D", 0, None, None)])
    assert rows_of(quality.ungeocoded_addresses(silver, answers)) == [("A", 2, "no_answer"), ("B", 1, "no_geometry"), ("a", 1, "no_answer")]


def test_gazetteer_quality(spark):
    """A degree of latitude is 111.195 km; 0.1 degrees are within 20 km, and second answers aren't judged."""
    near = [(f"Rua {i}, {i}, Norte, Cidade", 0, -23.0, -46.0) for i in range(3)]
    answers = near + [("Rua X, Norte, Cidade", 0, -24.0, -46.0), ("Rua X, Norte, Cidade", 1, -23.0, -46.0), ("Rua Y, Norte, Cidade", 0, -23.1, -46.0),
                      ("Rua 0, 0, Norte, Cidade", 1, 10.0, 10.0), ("Rua Z, Sul, Cidade", 0, 50.0, 8.0), ("Norte", 0, 50.0, 8.0), ("Rua W, Norte, Cidade", 0, None, None)]
    (row,) = quality.gazetteer_quality(gazetteer(spark, answers)).collect()
    assert tuple(row)[:6] == ("Rua X, Norte, Cidade", "Norte", -24.0, -46.0, -23.0, -46.0) and row.answers == 2
    assert row.distance_km == pytest.approx(111.195, abs=0.001)


def test_serving_diff(spark):
    """A changed rent is one row gone and one new; repeated rows count once."""
    row = lambda price, neighborhood=" Norte": (price, 2000, "Rua A, Norte, Cidade", 50, 2, 1, -23.5, -46.6, neighborhood)
    new, old = [row(1), row(2), row(2), row(5, None)], [row(1), row(1), row(3), row(5, None)]
    got = quality.serving_diff(spark.createDataFrame(new, schemas.GOLD), spark.createDataFrame(old, schemas.GOLD))
    assert sorted((r.price, r.change) for r in got.collect()) == [(2, "added"), (3, "removed")]


def test_listing_funnel(spark):
    """Monday: one card shown twice is served twice, an area 100 times too large is an outlier, others lack a field, a comma or a place."""
    def card(day, i, address, rent="R$ 900", area=None):
        return (day, i, 0, rent, f"R$ {1000 + i % 3}", address, area or f"{50 + i % 2} m²", "2", "1")

    served = [card(TUESDAY, i, f"Rua {i}, Norte, Cidade") for i in range(40)]
    monday = [card(MONDAY, 1, "Rua 1, Norte, Cidade")] * 2 + [card(MONDAY, 2, "Rua 2, Norte, Cidade", area="5000 m²"), card(MONDAY, 3, "Rua 3", "?"),
                                                             card(MONDAY, 4, "Rua 4"), card(MONDAY, 5, "Rua 99, Norte, Cidade"), card(MONDAY, 6, "Rua 98, Norte, Cidade")]
    answers = [(f"Rua {i}, Norte, Cidade", 0, -23 - i % 2 / 100, -46 - i % 3 / 100) for i in range(40)] + [("Rua 98, Norte, Cidade", 0, float("nan"), -46.0)]
    got = quality.listing_funnel(spark.createDataFrame(monday + served, schemas.BRONZE), gazetteer(spark, answers))
    assert got.columns[1:] == ["cards", *quality.FATES]
    assert rows_of(got) == [(MONDAY, 7, 1, 1, 2, 1, 2), (TUESDAY, 40, 0, 0, 0, 0, 40)]


def test_number_repair(spark):
    """Three spellings of one card: silver reads one rightly and two wrongly; what it can't read is no misreading."""
    texts = [("R$ 1.234", "70 m²"), ("R$ 1.234,00", "70 m²"), ("R$ 1.234", "70 m2"), ("R$ 1.234", "70 m2"), ("R$ 1.234,0000000", "70 m²"), ("R$ 1.234", "50 - 70 m²")]
    cards = [(MONDAY, i, 0, price, "R$ 2.000", "Rua A, Norte, Cidade", area, "2", "1") for i, (price, area) in enumerate(texts)]
    assert rows_of(quality.number_repair(spark.createDataFrame(cards, schemas.BRONZE))) == [(1234, 2000, "Rua A, Norte, Cidade", 70, 2, 1, 2)]


def test_no_listings(spark):
    empty, answers = spark.createDataFrame([], schemas.BRONZE), gazetteer(spark, [("A", 0, 1.0, 1.0)])
    assert [df.count() for df in (quality.listing_funnel(empty, answers), market.dashboard_history(empty, answers), quality.number_repair(empty))] == [0, 0, 0]
