"""Streaming jobs: restart from the checkpoint, re-delivered input, batch equivalence."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rentlake import schemas
from rentlake.operators import clean, extract
from rentlake.plans import medallion
from rentlake.sources.tables import TableFolder
from rentlake.streaming import listings as streams


def _split(path: str, folder: str, parts: int) -> list[str]:
    table = pq.read_table(path)
    size = (table.num_rows + parts - 1) // parts
    os.makedirs(folder, exist_ok=True)
    names = []
    for i in range(parts):
        name = os.path.join(folder, f"chunk-{i}.parquet")
        pq.write_table(table.slice(i * size, size), name)
        names.append(name)
    return names


@pytest.fixture
def arrivals(tmp_path):
    """A landing folder and a holding folder; files move in as they 'arrive'."""
    landing, holding = tmp_path / "landing", tmp_path / "holding"
    landing.mkdir()

    def deliver(name):
        shutil.copy(name, landing / os.path.basename(name))

    return str(landing), str(holding), deliver


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_silver_stream_restarts_without_loss_or_repeats(spark, sf_small, tmp_path, arrivals):
    landing, holding, deliver = arrivals
    chunks = _split(os.path.join(sf_small, "bronze_listings.parquet"), holding, 4)
    store, checkpoint = str(tmp_path / "silver"), str(tmp_path / "checkpoint")
    for name in chunks[:2]:
        deliver(name)
    streams.bronze_stream_to_silver(spark, landing, store, checkpoint, max_files_per_trigger=1)
    for name in chunks[2:]:
        deliver(name)
    # The first chunk arrives a second time under another name.
    shutil.copy(chunks[0], os.path.join(landing, "chunk-0-again.parquet"))
    streams.bronze_stream_to_silver(spark, landing, store, checkpoint, max_files_per_trigger=1)
    streams.bronze_stream_to_silver(spark, landing, store, checkpoint)
    got = spark.read.schema(schemas.SILVER).parquet(store)
    assert got.count() == got.distinct().count()
    assert _rows(got) == _rows(medallion.silver_of(spark, sf_small))


def test_profile_stream_matches_batch(spark, sf_small, tmp_path, arrivals):
    landing, holding, deliver = arrivals
    chunks = _split(os.path.join(sf_small, "bronze_listings.parquet"), holding, 3)
    store, checkpoint = str(tmp_path / "profile"), str(tmp_path / "checkpoint")
    deliver(chunks[0])
    streams.neighborhood_profile_stream(spark, landing, store, checkpoint)
    for name in chunks[1:]:
        deliver(name)
    streams.neighborhood_profile_stream(spark, landing, store, checkpoint)
    silver = medallion.silver_of(spark, sf_small).withColumn("neighborhood", F.get(F.split("address", ","), 1))
    batch = silver.where(F.col("neighborhood").isNotNull()).groupBy("neighborhood").agg(
        F.count(F.lit(1)).alias("listings"), F.round(F.avg("price"), 6).alias("avg_price"),
        F.round(F.avg("floor_size"), 6).alias("avg_floor_size"))
    got = spark.read.parquet(store).select("neighborhood", "listings", F.round("avg_price", 6),
                                           F.round("avg_floor_size", 6))
    assert _rows(got) == _rows(batch)


def test_pages_stream_adds_each_card_once(spark, sf_medium, tmp_path, arrivals):
    landing, holding, deliver = arrivals
    chunks = _split(os.path.join(sf_medium, "result_pages.parquet"), holding, 3)
    store, checkpoint = str(tmp_path / "bronze"), str(tmp_path / "checkpoint")
    deliver(chunks[0])
    streams.pages_stream_to_bronze(spark, landing, store, checkpoint)
    deliver(chunks[1])
    shutil.copy(chunks[0], os.path.join(landing, "chunk-0-again.parquet"))
    streams.pages_stream_to_bronze(spark, landing, store, checkpoint)
    deliver(chunks[2])
    streams.pages_stream_to_bronze(spark, landing, store, checkpoint)
    got = spark.read.schema(schemas.BRONZE).parquet(store).select([f.name for f in schemas.BRONZE.fields])
    batch = extract.bronze_rows(TableFolder(spark, sf_medium).result_pages())
    assert _rows(got) == _rows(batch)


def test_card_count_stream_sets_late_fetches_aside(spark, sf_medium, tmp_path, arrivals):
    landing, holding, deliver = arrivals
    chunks = _split(os.path.join(sf_medium, "result_pages.parquet"), holding, 2)
    store, checkpoint = str(tmp_path / "counts"), str(tmp_path / "checkpoint")
    deliver(chunks[1])
    streams.daily_card_counts_stream(spark, landing, store, checkpoint)
    deliver(chunks[0])
    streams.daily_card_counts_stream(spark, landing, store, checkpoint)
    pages = TableFolder(spark, sf_medium).result_pages()
    counted = extract.with_card_counts(pages.select("scrape_date", "fetched_at", "html"))
    late = F.col("fetched_at") >= F.to_timestamp(F.date_add("scrape_date", 2))
    batch = counted.groupBy("scrape_date").agg(
        F.count_if(~late).alias("fetches"),
        F.coalesce(F.sum(F.when(~late, F.col("cards"))), F.lit(0)).cast("long").alias("cards"),
        F.count_if(late).alias("late_fetches"))
    assert _rows(spark.read.parquet(store).select("scrape_date", "fetches", "cards", "late_fetches")) == _rows(batch)


def test_silver_stream_drops_incomplete_rows(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    day = __import__("datetime").date(2024, 1, 1)
    # Made-up bronze rows: two copies of one card and one card whose rent does not parse.
    rows = [(day, 1, 0, "R$ 1", "R$ 2", "Rua A, B", "50 m²", "2", "1"),
            (day, 1, 1, "R$ 1", "R$ 2", "Rua A, B", "50 m²", "2", "1"),
            (day, 1, 2, "Sob consulta", "R$ 2", "Rua A, B", "50 m²", "2", "1")]
    spark.createDataFrame(rows, schemas.BRONZE).write.parquet(str(landing / "batch"))
    store, checkpoint = str(tmp_path / "silver"), str(tmp_path / "checkpoint")
    streams.bronze_stream_to_silver(spark, str(landing / "batch"), store, checkpoint)
    assert [tuple(r) for r in spark.read.schema(schemas.SILVER).parquet(store).collect()] == [
        (1, 2, "Rua A, B", 50, 2, 1)]
    assert clean.silver(spark.createDataFrame(rows, schemas.BRONZE)).count() == 1
