"""Physical-plan properties that keep the jobs efficient on large inputs."""

from __future__ import annotations

import contextlib
import io

from rentlake import schemas
from rentlake.operators import clean, enrich, extract, outliers
from rentlake.plans import medallion, reports
from rentlake.sources.tables import TableFolder, read_bronze_table, read_result_pages

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_page_window_reaches_the_scan_and_prunes_columns(spark, sf_medium):
    pages = read_result_pages(spark, TableFolder(spark, sf_medium).path("result_pages"))
    plan = plan_of(extract.bronze_rows(extract.page_window(pages, "2024-07-01")))
    assert "EqualTo(scrape_date,2024-07-01)" in plan
    assert "GreaterThanOrEqual(page_number,0)" in plan and "LessThanOrEqual(page_number,9)" in plan
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "html" in read_schema and "url" not in read_schema and "fetched_at" not in read_schema


def test_silver_stays_in_the_jvm_with_partial_aggregation(spark, sf_medium):
    bronze = read_bronze_table(spark, TableFolder(spark, sf_medium).path("bronze_listings"))
    plan = plan_of(clean.silver(bronze))
    assert not any(node in plan for node in PYTHON_NODES)
    assert plan.count("HashAggregate") >= 2
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "page_id" not in read_schema and "card_index" not in read_schema


def test_outlier_filters_are_pushed_to_the_stored_input(spark, sf_medium):
    plan = plan_of(medallion.gold_of(spark, sf_medium))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line][0]
    for column in schemas.OUTLIER_COLUMNS:
        assert f"GreaterThanOrEqual({column}," in pushed and f"LessThanOrEqual({column}," in pushed


def test_lookup_join_broadcasts_small_tables_and_salts_otherwise(spark):
    # Made-up listings and one geocoder answer.
    listings = spark.createDataFrame(
        [(1000 + i, 1200, "Rua Quente, 1, Centro, Cidade" if i % 3 else f"Rua {i}, B, C", 40, 1, 1)
         for i in range(300)], schemas.SILVER)
    answers = spark.createDataFrame([("Rua Quente, 1, Centro, Cidade", -23.5, -46.6)], schemas.RESOLVED)
    assert "BroadcastHashJoin" in plan_of(enrich.geocode_lookup(listings, answers), "simple")
    salted = plan_of(enrich.geocode_lookup(listings, answers, broadcast_rows=0), "simple")
    join_lines = [line for line in salted.splitlines() if "Join" in line and "_lookup_salt" in line]
    assert join_lines, salted


def test_reports_are_single_aggregations_without_python(spark, sf_medium):
    gold = spark.createDataFrame([], schemas.GOLD)
    for report in (reports.neighborhood_profile, reports.neighborhood_price_per_m2,
                   reports.rent_floor_regression, reports.neighborhood_rent_quantiles):
        plan = plan_of(report(gold), "simple")
        assert not any(node in plan for node in PYTHON_NODES), report.__name__
        assert "Exchange hashpartitioning(neighborhood" in plan, report.__name__


def test_cascade_statistics_are_global_aggregates(spark):
    df = spark.createDataFrame([(float(v),) for v in range(50)], "x double")
    plan = plan_of(outliers.zscore_filter(df, "x"), "simple")
    assert "Window" not in plan and "CartesianProduct" not in plan


def test_texts_are_parsed_once_before_filters(spark, sf_medium):
    from rentlake.plans import medallion
    from rentlake.streaming import listings as streams

    folder = TableFolder(spark, sf_medium)
    bronze = read_bronze_table(spark, folder.path("bronze_listings"))
    stream = streams.read_stream(spark, folder.path("bronze_listings").replace(".parquet", ".parque[t]"),
                                 schemas.BRONZE, base_path=sf_medium)
    for df in (clean.silver(bronze), streams.silver_stream(stream),
               medallion.drop_incomplete_from_tables(spark, sf_medium)):
        plan = plan_of(df, "simple")
        filters = [line for line in plan.splitlines() if "Filter" in line]
        assert all("regexp" not in line for line in filters), filters
        assert plan.count("regexp_replace(price") == 1, plan


def test_date_filters_prune_bronze_store_folders(spark, sf_small, tmp_store):
    import datetime as dt

    from pyspark.sql import functions as F

    from rentlake.sources import bronze_store

    store = f"{tmp_store}/bronze"
    bronze_store.bronze_write(read_bronze_table(spark, TableFolder(spark, sf_small).path("bronze_listings")), store)
    day = bronze_store.bronze_scan(spark, store).where(F.col("scrape_date") == F.lit(dt.date(2024, 3, 1)))
    partition_filters = [line for line in plan_of(day).splitlines() if "PartitionFilters" in line]
    assert partition_filters and "2024-03-01" in partition_filters[0]
