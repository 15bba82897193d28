"""Readers for the raw input tables, always with their declared schemas.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``:
``result_pages`` (saved search-result pages), ``late_pages`` (pages fetched days
after their run date), ``bronze_listings`` (daily listing snapshots),
``listing_links`` (the site's listing number behind each card) and ``gazetteer``
(cached geocoder answers).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentlake import schemas
from rentlake.runtime import spread


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_result_pages(spark: SparkSession, path: str) -> DataFrame:
    """Saved result pages: one row per fetch, html NULL for a timed-out fetch."""
    return spark.read.schema(schemas.RESULT_PAGES).parquet(path)


def read_bronze_table(spark: SparkSession, path: str) -> DataFrame:
    """A flat bronze table whose files carry scrape_date as a column."""
    return spark.read.schema(schemas.BRONZE).parquet(path)


def read_gazetteer(spark: SparkSession, path: str) -> DataFrame:
    """Cached geocoder answers, one row per (address, result_rank)."""
    return spark.read.schema(schemas.GAZETTEER).parquet(path)


def read_listing_links(spark: SparkSession, path: str) -> DataFrame:
    """The site's listing number behind each bronze card."""
    return spark.read.schema(schemas.LISTING_LINKS).parquet(path)


class TableFolder:
    """The input tables of one data folder, read with declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def result_pages(self) -> DataFrame:
        """Saved pages, spread over all cores: parsing a page is the costliest step."""
        return spread(read_result_pages(self.spark, self.path("result_pages")))

    def bronze_listings(self) -> DataFrame:
        """Bronze snapshots, spread over all cores when stored in too few splits."""
        return spread(read_bronze_table(self.spark, self.path("bronze_listings")))

    def gazetteer(self) -> DataFrame:
        return read_gazetteer(self.spark, self.path("gazetteer"))

    def late_pages(self) -> DataFrame:
        """Pages that came in days after their run date."""
        return spread(read_result_pages(self.spark, self.path("late_pages")))

    def listing_links(self) -> DataFrame:
        return read_listing_links(self.spark, self.path("listing_links"))
