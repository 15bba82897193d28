"""Stores and sinks: partition replacement, layer overwrite, contract and publish."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rentlake import schemas
from rentlake.sources import bronze_store, layers, serving

D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)


def _bronze(spark, rows):
    return spark.createDataFrame(rows, schemas.BRONZE)


# Listing rows below are made up for the tests.
def _row(day, page, idx, price="R$ 1.000"):
    return (day, page, idx, price, "R$ 1.200", "Rua A, Centro, Cidade", "50 m²", "2", "1")


def test_bronze_write_replaces_only_the_batch_dates(spark, tmp_store):
    store = f"{tmp_store}/bronze"
    bronze_store.bronze_write(_bronze(spark, [_row(D1, 1, 0), _row(D2, 2, 0), _row(D2, 2, 1)]), store)
    bronze_store.bronze_write(_bronze(spark, [_row(D2, 9, 0, "R$ 2.000")]), store)
    bronze_store.bronze_write(_bronze(spark, [_row(D2, 9, 0, "R$ 2.000")]), store)
    got = sorted((r.scrape_date, r.page_id, r.price) for r in bronze_store.bronze_scan(spark, store).collect())
    assert got == [(D1, 1, "R$ 1.000"), (D2, 9, "R$ 2.000")]


def test_bronze_scan_matches_columns_by_name(spark, tmp_store):
    store = f"{tmp_store}/bronze"
    bronze_store.bronze_write(_bronze(spark, [_row(D1, 1, 0)]), store)
    reordered = ["number_of_bathrooms", "card_index", "address", "price", "page_id", "total_price",
                 "floor_size", "number_of_rooms", "scrape_date"]
    _bronze(spark, [_row(D2, 2, 0)]).select(reordered).write.mode("append").partitionBy("scrape_date").parquet(store)
    rows = bronze_store.bronze_scan(spark, store).orderBy("scrape_date").collect()
    assert [tuple(r) for r in rows] == [_row(D1, 1, 0), _row(D2, 2, 0)]


def test_clear_dates_empties_only_those_dates(spark, tmp_store):
    store = f"{tmp_store}/bronze"
    bronze_store.bronze_write(_bronze(spark, [_row(D1, 1, 0), _row(D2, 2, 0), _row(D3, 3, 0)]), store)
    bronze_store.clear_dates(spark, store, [D2])
    assert sorted(r.scrape_date for r in bronze_store.bronze_scan(spark, store).collect()) == [D1, D3]


def test_layer_overwrite_replaces_and_refuses_its_own_input(spark, tmp_store):
    path = f"{tmp_store}/silver"
    spark.createDataFrame([(1, 1, "old", 1, 1, 1)], schemas.SILVER).write.parquet(path)
    new = spark.createDataFrame([(2, 2, "new", 2, 2, 2), (3, 3, "new", 3, 3, 3)], schemas.SILVER)
    assert layers.layer_overwrite(new, path) == 2
    assert sorted(r.price for r in layers.silver_scan(spark, path).collect()) == [2, 3]
    with pytest.raises(ValueError):
        layers.layer_overwrite(layers.silver_scan(spark, path).where(F.col("price") > 2), path)
    assert layers.silver_scan(spark, path).count() == 2


def _gold(spark, rows):
    return spark.createDataFrame(rows, schemas.GOLD)


GOLD_ROW = (1000, 1200, "Rua A, Centro, Cidade", 50, 2, 1, -23.5, -46.6, " Centro")


def test_schema_contract_widens_and_checks(spark):
    out = serving.schema_contract(_gold(spark, [GOLD_ROW]).withColumn("extra", F.lit(1)))
    assert out.schema == schemas.SERVING
    assert tuple(out.first()) == GOLD_ROW
    with pytest.raises(serving.SchemaContractError, match="latitude"):
        serving.schema_contract(_gold(spark, [GOLD_ROW[:6] + (None, -46.6, " Centro")]))
    with pytest.raises(serving.SchemaContractError, match="neighborhood"):
        serving.schema_contract(_gold(spark, [GOLD_ROW]).drop("neighborhood"))
    with pytest.raises(serving.SchemaContractError, match="price"):
        serving.schema_contract(_gold(spark, [GOLD_ROW]).withColumn("price", F.lit("x")))
    with pytest.raises(serving.SchemaContractError, match="latitude"):
        serving.schema_contract(_gold(spark, [GOLD_ROW]).withColumn("latitude", F.col("latitude").cast("float")))


def test_table_publish_replaces_and_keeps_old_table_on_failure(spark):
    first = serving.table_publish(_gold(spark, [GOLD_ROW]), "publish_test", "listings")
    assert first.count() == 1
    two = [GOLD_ROW, (900,) + GOLD_ROW[1:]]
    assert serving.table_publish(_gold(spark, two), "publish_test", "listings").count() == 2
    bad = [GOLD_ROW[:2] + (None,) + GOLD_ROW[3:]]
    with pytest.raises(serving.SchemaContractError, match="address"):
        serving.table_publish(_gold(spark, bad), "publish_test", "listings")
    assert spark.table("publish_test.listings").count() == 2
    assert spark.table("publish_test.listings").schema == schemas.SERVING
    tables = [t.name for t in spark.catalog.listTables("publish_test")]
    assert tables == ["listings"]


def test_table_publish_restores_the_old_table_if_the_swap_fails(spark):
    serving.table_publish(_gold(spark, [GOLD_ROW]), "swap_test", "listings")
    with pytest.raises(Exception, match="missing_table"):
        serving._swap_in(spark, "swap_test", "listings", "x", "ALTER TABLE swap_test.missing_table RENAME TO swap_test.listings")
    assert [tuple(r) for r in spark.table("swap_test.listings").collect()] == [GOLD_ROW]
    assert [t.name for t in spark.catalog.listTables("swap_test")] == ["listings"]


def test_legacy_files_read_with_declared_schema(spark, tmp_store):
    import os

    folder = f"{tmp_store}/legacy"
    os.makedirs(folder)
    texts = spark.createDataFrame([("R$ 1", "R$ 2", "Rua A, B, C", "50 m²", "2", "1")], schemas.BRONZE_TEXT)
    texts.toPandas().to_parquet(f"{folder}/scraped_rent_sp_2024-01-05.parquet")
    # An empty day whose columns were stored as double, and a file with another name.
    import pandas as pd

    pd.DataFrame({c: pd.Series([], dtype="float64") for c in schemas.CARD_TEXT_COLUMNS}) \
        .to_parquet(f"{folder}/scraped_rent_sp_2024-01-06.parquet")
    texts.toPandas().to_parquet(f"{folder}/other.parquet")
    texts.toPandas().to_parquet(f"{folder}/old_scraped_rent_sp_2024-01-05.parquet")
    from rentlake.plans.imports import legacy_bronze_import

    rows = legacy_bronze_import(spark, folder, f"{tmp_store}/store").collect()
    assert [tuple(r) for r in rows] == [(dt.date(2024, 1, 5), "R$ 1", "R$ 2", "Rua A, B, C", "50 m²", "2", "1")]


def test_publish_when_a_forgotten_table_holds_the_folder(spark):
    """A catalog that did not outlive its session can leave a table's folder behind."""
    import os

    spark.sql("CREATE DATABASE IF NOT EXISTS orphan_test")
    location = spark.catalog.getDatabase("orphan_test").locationUri.rstrip("/") + "/listings"
    local = location[len("file:"):] if location.startswith("file:") else location
    os.makedirs(local, exist_ok=True)
    with open(os.path.join(local, "part-00000-left-behind.parquet"), "wb") as out:
        out.write(b"files of a table the catalog no longer knows")
    first = serving.table_publish(_gold(spark, [GOLD_ROW]), "orphan_test", "listings")
    assert [tuple(r) for r in first.collect()] == [GOLD_ROW]
    two = [GOLD_ROW, (900,) + GOLD_ROW[1:]]
    assert serving.table_publish(_gold(spark, two), "orphan_test", "listings").count() == 2
    bad = [GOLD_ROW[:2] + (None,) + GOLD_ROW[3:]]
    with pytest.raises(serving.SchemaContractError):
        serving.table_publish(_gold(spark, bad), "orphan_test", "listings")
    assert spark.table("orphan_test.listings").count() == 2
    assert os.path.exists(os.path.join(local, "part-00000-left-behind.parquet"))
