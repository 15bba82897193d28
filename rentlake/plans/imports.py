"""Bringing saved data of other shapes into the bronze store.

* a folder tree of saved HTML pages, ``<scrape_date>/page_<page_number>_<page_id>.html``;
* old per-day bronze exports, ``scraped_rent_sp_<yyyy-mm-dd>.parquet``, whose
  date exists only in the file name;
* result pages that were fetched days after their run date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake import schemas
from rentlake.functions.html_cards import DEFAULT_SELECTORS, CardSelectors
from rentlake.operators import clean, extract
from rentlake.plans import extraction, medallion
from rentlake.runtime import materialize, run_folder
from rentlake.sources import bronze_store, layers

# Path of a saved page: the run date folder, then page number and page id in the name.
HTML_PATH_PATTERN = r"/(\d{4}-\d{2}-\d{2})/page_(\d+)_(\d+)\.html$"


def read_html_folder(spark: SparkSession, root: str) -> DataFrame:
    """Saved HTML pages under ``root``, each file read whole as one row.

    Only files whose path matches the naming scheme are kept; scrape_date,
    page_number and page_id come from the path.
    """
    raw = (
        spark.read.format("text").option("wholetext", True)
        .option("recursiveFileLookup", True).option("pathGlobFilter", "page_*_*.html")
        .load(root)
        .select(F.col("value").alias("html"), F.col("_metadata.file_path").alias("path"))
    )
    named = raw.where(F.col("path").rlike(HTML_PATH_PATTERN))
    return named.select(
        F.regexp_extract("path", HTML_PATH_PATTERN, 3).cast("long").alias("page_id"),
        F.regexp_extract("path", HTML_PATH_PATTERN, 2).cast("int").alias("page_number"),
        F.to_date(F.regexp_extract("path", HTML_PATH_PATTERN, 1)).alias("scrape_date"),
        "html",
    )


def html_folder_to_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows of every listing card in a folder tree of saved pages (no page window)."""
    return extract.bronze_rows(read_html_folder(spark, root))


def legacy_bronze_import(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Import old per-day files into a date-partitioned store and read the store back."""
    bronze_store.legacy_write(bronze_store.read_legacy_day_files(spark, folder), store)
    return spark.read.schema(
        "scrape_date date, " + schemas.ddl(schemas.BRONZE_TEXT)
    ).parquet(store).select("scrape_date", *schemas.CARD_TEXT_COLUMNS)


def nightly_refresh(pages: DataFrame, gazetteer: DataFrame, run_date: dt.date | str,
                    bronze: str, silver: str, gold: str,
                    database: str = medallion.DEFAULT_DATABASE,
                    table: str = medallion.DEFAULT_TABLE) -> DataFrame:
    """One night end to end; each stage starts only after the previous one succeeded.

    1. the run date's page window into its bronze partition (fails on an
       empty batch before anything is written);
    2. silver rebuilt from the whole bronze store;
    3. gold rebuilt from silver and the gazetteer;
    4. gold checked against the serving contract and published last.

    Silver and gold are written as new versions (see ``sources.layers``), which become
    current only after the serving table was replaced: a stage that fails leaves all
    three as they were. Read the layers with ``layers.silver_scan`` and ``gold_scan``.

    ``run_date`` is the only time input, so a re-run gives the same stores.
    """
    spark = pages.sparkSession
    extraction.pages_to_bronze(pages, run_date, bronze)
    new_silver, new_gold = layers.next_version(spark, silver), layers.next_version(spark, gold)
    medallion.bronze_to_silver(bronze_store.bronze_scan(spark, bronze), new_silver)
    medallion.silver_to_gold(spark, new_silver, gazetteer, new_gold)
    served = medallion.gold_to_serving(spark, new_gold, database, table)
    layers.switch_version(spark, silver)
    layers.switch_version(spark, gold)
    return served


def late_pages_refresh(pages: DataFrame, bronze: str, silver: str,
                       selectors: CardSelectors = DEFAULT_SELECTORS) -> DataFrame:
    """Add pages fetched days late to the stored bronze dates and silver; return the rows new in silver.

    Each page inside its own run date's weekday window adds its cards to that date, unless
    the date already has the page. A page's cards are written to one file, which appears
    whole or not at all: after a stop, running the job again adds just the missing pages.
    Silver is completed from the dates concerned, also where a stop came before it, and
    replaced as a new version. Nothing is rewritten if nothing is new.
    """
    spark = pages.sparkSession
    late = pages.where(F.col("html").isNotNull() & extract.in_page_window(F.col("page_number"), F.col("scrape_date")))
    dates = [r[0] for r in late.select("scrape_date").distinct().collect()]
    concerned = F.col("scrape_date").isin(dates)
    page = ["scrape_date", "page_id"]
    known = bronze_store.bronze_scan(spark, bronze).where(concerned).select(*page).distinct()
    new = extract.page_cards(late, selectors).join(known, page, "left_anti").dropDuplicates(page)
    bronze_store.bronze_append(extract.cards_of(new), bronze)
    before = layers.silver_scan(spark, silver)
    of_dates = clean.silver(bronze_store.bronze_scan(spark, bronze).where(concerned))
    added = materialize(of_dates.join(before, schemas.SILVER_COLUMNS, "left_anti"), run_folder(spark, "late-silver"))
    if not added.isEmpty():
        layers.layer_safe_replace(before.unionByName(added), silver)
    return added
