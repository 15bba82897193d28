"""Approximate reports, ranking ties and models, checked against exact brute force."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from rentlake import schemas
from rentlake.plans import medallion, reports
from rentlake.sources.tables import TableFolder


def test_quartiles_within_allowed_error(spark, sf_medium):
    gold = medallion.gold_of(spark, sf_medium)
    prices = {}
    for row in gold.select("neighborhood", "price").collect():
        prices.setdefault(row.neighborhood, []).append(row.price)
    for row in reports.neighborhood_rent_quantiles(gold).collect():
        values = sorted(prices[row.neighborhood])
        n = len(values)
        assert row.listings == n
        for q, got in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions, (row.neighborhood, q, got)
            assert min(abs(p - target) for p in positions) <= max(0.01 * n, 0), (row.neighborhood, q)


def test_distinct_addresses_within_five_percent(spark, sf_medium):
    bronze = TableFolder(spark, sf_medium).bronze_listings()
    exact = {r.scrape_date: (r.rows, r.n) for r in bronze.groupBy("scrape_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.when(F.col("address") != "", F.col("address"))).alias("n")).collect()}
    for row in reports.daily_distinct_addresses_approx(bronze).collect():
        rows, n = exact[row.scrape_date]
        assert row.rows == rows
        assert abs(row.approx_addresses - n) <= 0.05 * n


def _gold_rows(spark, spec):
    # Made-up gold rows: one neighborhood per key of ``spec`` with the given rents.
    rows = []
    for name, prices in spec.items():
        for i, p in enumerate(prices):
            rows.append((p, p + 100, f"Rua {name} {i}, {name}, Cidade", 50 + i, 2, 1, -23.5, -46.6, f" {name}"))
    return spark.createDataFrame(rows, schemas.GOLD)


def test_rank_keeps_ties_at_the_boundary(spark):
    spec = {"A": [3000] * 3, "B": [2000] * 3, "C": [2000] * 3, "D": [1000] * 3, "E": [5000] * 2}
    got = {r.neighborhood: r.rent_rank for r in reports.neighborhood_rank(
        _gold_rows(spark, spec), k=2, min_listings=3).collect()}
    assert got == {" A": 1, " B": 2, " C": 2}


def test_regression_on_a_known_line(spark):
    rows = [(1000 + 20 * s, 0, f"Rua {s}, Linha, Cidade", s, 1, 1, 0.0, 0.0, " Linha") for s in (30, 40, 50, 60)]
    rows += [(1500, 0, f"Rua {s}, Plano, Cidade", s, 1, 1, 0.0, 0.0, " Plano") for s in (30, 40, 50)]
    rows += [(1500, 0, f"Rua {i}, Igual, Cidade", 40, 1, 1, 0.0, 0.0, " Igual") for i in range(3)]
    got = {r.neighborhood: r for r in reports.rent_floor_regression(spark.createDataFrame(rows, schemas.GOLD)).collect()}
    assert set(got) == {" Linha", " Plano"}
    assert abs(got[" Linha"].slope - 20) < 1e-9 and abs(got[" Linha"].intercept - 1000) < 1e-6
    assert abs(got[" Linha"].r2 - 1.0) < 1e-9
    assert got[" Plano"].r2 is None and abs(got[" Plano"].slope) < 1e-12
