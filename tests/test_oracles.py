"""Spark queries against their reference SQL in DuckDB, on normal and odd tables."""

from __future__ import annotations

import os

import pytest
from reference_sql import assert_same_rows

from rentlake.plans import extraction, market, medallion, numbers, places, quality, reports
from rentlake.streaming import listings as streams

CASES = {
    "page_scan": (extraction.page_scan_from_tables, extraction.PAGE_SCAN_SQL),
    "page_window": (extraction.page_window_from_tables, extraction.PAGE_WINDOW_SQL),
    "digits_to_int": (medallion.digits_to_int_from_tables, medallion.DIGITS_TO_INT_SQL),
    "count_to_int": (medallion.count_to_int_from_tables, medallion.COUNT_TO_INT_SQL),
    "address_to_string": (medallion.address_to_string_from_tables, medallion.ADDRESS_TO_STRING_SQL),
    "neighborhood": (medallion.neighborhood_from_tables, medallion.NEIGHBORHOOD_SQL),
    "drop_incomplete": (medallion.drop_incomplete_from_tables, medallion.DROP_INCOMPLETE_SQL),
    "dedup_rows": (medallion.dedup_rows_from_tables, medallion.DEDUP_ROWS_SQL),
    "bronze_to_silver": (medallion.bronze_to_silver_from_tables, medallion.SILVER_SQL),
    "row_count": (medallion.row_count_from_tables, medallion.ROW_COUNT_SQL),
    "geocode_lookup": (medallion.geocode_lookup_from_tables, medallion.GEOCODE_LOOKUP_SQL),
    "column_moments": (medallion.column_moments_from_tables, medallion.COLUMN_MOMENTS_SQL),
    "zscore_filter": (medallion.zscore_filter_from_tables, medallion.ZSCORE_FILTER_SQL),
    "zscore_cascade": (medallion.zscore_cascade_from_tables, medallion.ZSCORE_CASCADE_SQL),
    "outlier_audit": (medallion.outlier_audit_from_tables, medallion.OUTLIER_AUDIT_SQL),
    "silver_to_gold": (medallion.silver_to_gold_from_tables, medallion.GOLD_SQL),
    "schema_contract": (medallion.schema_contract_from_tables, medallion.SERVING_SQL),
    "gold_to_serving": (medallion.gold_to_serving_from_tables, medallion.SERVING_SQL),
    "silver_quarantine": (quality.silver_quarantine_from_tables, quality.SILVER_QUARANTINE_SQL),
    "ungeocoded_addresses": (quality.ungeocoded_addresses_from_tables, quality.UNGEOCODED_ADDRESSES_SQL),
    "neighborhood_profile": (reports.neighborhood_profile_from_tables, reports.NEIGHBORHOOD_PROFILE_SQL),
    "neighborhood_detail": (reports.neighborhood_detail_from_tables, reports.NEIGHBORHOOD_DETAIL_SQL),
    "neighborhood_price_per_m2": (reports.neighborhood_price_per_m2_from_tables,
                                  reports.NEIGHBORHOOD_PRICE_PER_M2_SQL),
    "neighborhood_rank": (reports.neighborhood_rank_from_tables, reports.NEIGHBORHOOD_RANK_SQL),
    "room_mix": (reports.room_mix_from_tables, reports.ROOM_MIX_SQL),
    "rent_floor_regression": (reports.rent_floor_regression_from_tables, reports.RENT_FLOOR_REGRESSION_SQL),
    "rent_trend_by_day": (reports.rent_trend_by_day_from_tables, reports.RENT_TREND_BY_DAY_SQL),
    "neighborhood_rent_trend": (reports.neighborhood_rent_trend_from_tables,
                                reports.NEIGHBORHOOD_RENT_TREND_SQL),
    "listing_history": (reports.listing_history_from_tables, reports.LISTING_HISTORY_SQL),
    "bronze_quality_report": (reports.bronze_quality_report_from_tables, reports.BRONZE_QUALITY_REPORT_SQL),
    "address_variants": (reports.address_variants_from_tables, reports.ADDRESS_VARIANTS_SQL),
    "gazetteer_quality": (quality.gazetteer_quality_from_tables, quality.GAZETTEER_QUALITY_SQL),
    "listing_churn": (reports.listing_churn_from_tables, reports.LISTING_CHURN_SQL),
    "rent_change_events": (reports.rent_change_events_from_tables, reports.RENT_CHANGE_EVENTS_SQL),
    "neighborhood_rent_quantiles": (reports.neighborhood_rent_quantiles_from_tables,
                                    reports.NEIGHBORHOOD_RENT_QUANTILES_SQL),
    "zscore_until_stable": (medallion.zscore_until_stable_from_tables, medallion.ZSCORE_UNTIL_STABLE_SQL),
    "field_formats": (quality.field_formats_from_tables, quality.FIELD_FORMATS_SQL),
    "current_market": (market.current_market_from_tables, market.CURRENT_MARKET_SQL),
    "time_on_market": (market.time_on_market_from_tables, market.TIME_ON_MARKET_SQL),
    "neighborhood_rent_index": (market.neighborhood_rent_index_from_tables, market.NEIGHBORHOOD_RENT_INDEX_SQL),
    "neighborhood_repair": (places.neighborhood_repair_from_tables, places.NEIGHBORHOOD_REPAIR_SQL),
    "comparable_listings": (places.comparable_listings_from_tables, places.COMPARABLE_LISTINGS_SQL),
    "rent_map_tiles": (places.rent_map_tiles_from_tables, places.RENT_MAP_TILES_SQL),
    "dashboard_history": (market.dashboard_history_from_tables, market.DASHBOARD_HISTORY_SQL),
    "listing_funnel": (quality.listing_funnel_from_tables, quality.LISTING_FUNNEL_SQL),
    "number_repair": (quality.number_repair_from_tables, quality.NUMBER_REPAIR_SQL),
    "identity_audit": (numbers.identity_audit_from_tables, numbers.IDENTITY_AUDIT_SQL),
    "listing_versions": (numbers.listing_versions_from_tables, numbers.LISTING_VERSIONS_SQL),
    "neighborhood_profile_stream": (streams.neighborhood_profile_stream_from_tables,
                                    streams.NEIGHBORHOOD_PROFILE_STREAM_SQL),
}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, folder_name, name):
    query, sql = CASES[name]
    folder = os.path.join(data_dir, folder_name)
    assert_same_rows(query(spark, folder), folder, sql)


def test_gold_counts_are_a_subset_of_silver(spark, sf_medium):
    silver = medallion.silver_of(spark, sf_medium)
    gold = medallion.gold_of(spark, sf_medium)
    assert 0 < gold.count() <= silver.count()
    located = gold.select(*silver.columns).subtract(silver)
    assert located.count() == 0


def test_sequential_cascade_differs_from_one_shot(spark, sf_medium):
    """Statistics recomputed on survivors remove more here than statistics taken once."""
    from rentlake.operators import outliers

    enriched = medallion.enriched_of(spark, sf_medium)
    sequential = outliers.zscore_cascade(enriched).kept
    once = enriched
    for c in ["total_price", "latitude", "longitude", "floor_size"]:
        once = once.where(outliers.keep_predicate(c, outliers.column_moments(enriched, c), 3.0))
    assert sequential.count() < once.count() < enriched.count()
    assert sequential.subtract(enriched).count() == 0


def test_quarantine_and_silver_account_for_every_row(spark, sf_medium, tmp_store):
    from pyspark.sql import functions as F

    from rentlake.sources.tables import TableFolder

    bronze = TableFolder(spark, sf_medium).bronze_listings()
    rejected, silver_rows = quality.silver_quarantine(bronze, f"{tmp_store}/rejected", f"{tmp_store}/silver")
    stored = spark.read.parquet(f"{tmp_store}/silver")
    assert silver_rows == stored.count()
    assert sorted(map(tuple, stored.collect()), key=repr) == \
        sorted(map(tuple, medallion.silver_of(spark, sf_medium).collect()), key=repr)
    quarantined = spark.read.parquet(f"{tmp_store}/rejected")
    assert quarantined.count() == rejected
    accepted = bronze.join(quarantined.select("page_id", "card_index", "scrape_date").distinct(),
                           ["page_id", "card_index", "scrape_date"], "left_anti")
    assert accepted.count() + rejected == bronze.count()
    assert quarantined.where(F.size("failed_fields") == 0).count() == 0
