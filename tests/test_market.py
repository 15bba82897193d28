"""The market over time on a few made-up listings, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rentlake import schemas
from rentlake.plans import market, medallion, reports

START = dt.date(2024, 1, 1)


def bronze(spark, rows):
    """Bronze from (day from START, street number, rent); a street's area is Norte or, from 50 on, Sul."""
    return spark.createDataFrame(
        [(START + dt.timedelta(day), i, 0, rent if isinstance(rent, str) else f"R$ {rent}", "R$ 9.000",
          f"Rua {n}, {'Norte' if n < 50 else 'Sul'}, Cidade", "50 m²", "2", "1") for i, (day, n, rent) in enumerate(rows)], schemas.BRONZE)


def seen(n, first, last):
    return [(day, n, 1000) for day in (first, last)]


def test_time_on_market(spark):
    """Norte: flats stay 5, 10 and 20 days and one is still listed after 12; Sul: one of two is still listed."""
    rows = seen(1, 0, 99)  # start unknown, and sets the days of the history
    rows += seen(2, 10, 14) + seen(3, 10, 19) + seen(4, 20, 39) + seen(5, 85, 96)
    rows += seen(60, 7, 13) + seen(61, 80, 93) + [(50, 62, "a combinar")]
    got = sorted(map(tuple, market.time_on_market(bronze(spark, rows)).collect()))
    # Norte: 3/4 after 5 days, 2/4 after 10. Sul: 1/2 after 7 days; the other is listed until day 93, in the last week.
    assert got == [(" Norte", 4, 3, 10), (" Sul", 2, 1, 7)]
    lasting = market.time_on_market(bronze(spark, seen(1, 0, 99) + seen(2, 10, 14) + seen(3, 10, 99) + seen(4, 12, 99))).collect()
    assert [tuple(r) for r in lasting] == [(" Norte", 3, 1, None)]


def test_rent_index_follows_the_same_flats(spark):
    """Two flats rise by 10 % and 21 % into February; a costly new one and a gap in April don't count."""
    rows = [(0, 1, 1000), (31, 1, 1100), (0, 2, 2000), (1, 2, 2000), (31, 2, 2420), (32, 3, 8000), (60, 1, 1100), (121, 1, 4000), (152, 1, 2000)]
    got = market.neighborhood_rent_index(bronze(spark, rows)).orderBy("month").collect()
    change = (1.1 * 1.21) ** 0.5
    assert [(r.month.month, r.matched_flats) for r in got] == [(2, 2), (3, 1), (6, 1)]
    assert [r.change for r in got] == pytest.approx([change, 1.0, 0.5])
    assert [r.rent_index for r in got] == pytest.approx([100 * change, 100 * change, 50 * change])
    # What costs more than the total, nothing, or can't be read, and flats seen in one month only, leave it as it is.
    more = rows + [(0, 4, 9500), (31, 4, 9600), (0, 5, 0), (31, 5, 100), (0, 6, "?"), (31, 6, 700), (0, 7, 5000), (60, 7, 100)]
    assert market.neighborhood_rent_index(bronze(spark, more)).orderBy("month").collect() == got


def test_latest_offers(spark):
    """Flat 1 was last seen on the eighth day from the end, flat 2 on the seventh, flat 3 at two rents on the last."""
    rows = [(92, 1, 1000), (80, 2, 700), (93, 2, 1000), (99, 3, 1500), (99, 3, 1600), (98, 3, 1400), (99, 4, "a combinar"), (95, 4, 800)]
    got = sorted((r.address.split(",")[0], r.price, (r.last_seen - START).days) for r in market.latest_offers(bronze(spark, rows)).collect())
    assert got == [("Rua 2", 1000, 93), ("Rua 3", 1500, 99), ("Rua 3", 1600, 99), ("Rua 4", 800, 95)]


def test_dashboard_history_is_each_months_profile(spark):
    """Every month equals the profile over what had been collected by then; a month without collection has none."""
    rows = [(day, n, 1000 + 10 * n) for n in range(1, 60) for day in (n % 30, 95 + n % 3)] + [(100, 60, 90_000), (2, 61, 800)]
    places = [(f"Rua {n}, {'Norte' if n < 50 else 'Sul'}, Cidade", 0, -23 - n / 1000, -46.5 - n % 9 / 1000, "", "", None) for n in range(1, 62)]
    gazetteer = spark.createDataFrame(places, schemas.GAZETTEER)
    # The dear flat of April is an outlier only there.
    cards = bronze(spark, rows).withColumn("total_price", F.col("price")).withColumn("floor_size", (F.col("page_id") % 7 + 40).cast("string"))
    got = {}
    for r in market.dashboard_history(cards, gazetteer).collect():
        got.setdefault(r.month, []).append(tuple(r)[1:])
    ends = {dt.date(2024, 1, 1): dt.date(2024, 1, 31), dt.date(2024, 4, 1): dt.date(2024, 4, 30)}
    assert sorted(got) == sorted(ends)
    assert sum(r[1] for r in got[dt.date(2024, 1, 1)]) == 60
    for month, end in ends.items():
        profile = reports.neighborhood_profile(medallion.gold_from(cards.where(F.col("scrape_date") <= F.lit(end)), gazetteer))
        expected = sorted(map(tuple, profile.collect()))
        assert [r[:2] for r in sorted(got[month])] == [r[:2] for r in expected]
        assert [v for r in sorted(got[month]) for v in r[2:]] == pytest.approx([v for r in expected for v in r[2:]])
