"""Saved result pages to bronze, and reports on how the page fetches went.

``pages_to_bronze`` extracts one run date's page window in a single pass,
stages the rows (counting them during the staging write), refuses an empty
batch, and only then replaces that date's partition of the bronze store.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rentlake import schemas
from rentlake.functions.html_cards import DEFAULT_SELECTORS, CardSelectors
from rentlake.operators import extract
from rentlake.runtime import list_files, remove_own_folder, run_folder
from rentlake.sources import bronze_store
from rentlake.sources.tables import TableFolder

log = logging.getLogger(__name__)

# Reference SQL (DuckDB) for the page window of the earliest run date.
PAGE_WINDOW_SQL = """
WITH day AS (SELECT min(scrape_date) AS d FROM result_pages)
SELECT page_id, page_number, scrape_date, status_code
FROM result_pages, day
WHERE scrape_date = day.d
  AND page_number BETWEEN (isodow(day.d) - 1) * 10 AND (isodow(day.d) - 1) * 10 + 9
"""

PAGE_SCAN_SQL = "SELECT page_id, page_number, scrape_date, fetched_at, html FROM result_pages"


def _as_date(value: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def _stage(batch: DataFrame, folder: str, partition_by: str | None = None) -> int:
    observation = Observation("staged_rows")
    writer = batch.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(folder)
    return int(observation.get["rows"])


def fetched_days_after(days: int):
    """Whether a fetch happened at or after midnight UTC ``days`` days after its run date.

    Compares epoch seconds, so the session time zone plays no part.
    """
    cutoff = (F.unix_date("scrape_date").cast("long") + days) * 86400
    return F.unix_seconds("fetched_at") >= cutoff


def pages_to_bronze(pages: DataFrame, run_date: dt.date | str, store: str,
                    selectors: CardSelectors = DEFAULT_SELECTORS) -> DataFrame:
    """Extract ``run_date``'s page window into that date's bronze partition.

    Every fetch in the weekday window counts, repeated fetches included.
    Raises ``ValueError`` without touching the store when no card is found;
    otherwise replaces the date's rows and returns them as stored.
    """
    spark = pages.sparkSession
    day = _as_date(run_date)
    batch = extract.bronze_rows(extract.page_window(pages, day), selectors)
    batch = batch.withColumn("scrape_date", F.lit(day))
    staging = run_folder(spark, "bronze-batch")
    try:
        if _stage(batch, staging) == 0:
            raise ValueError(f"no listing card was extracted for run date {day}; nothing written")
        staged = spark.read.schema(schemas.BRONZE).parquet(staging)
        bronze_store.bronze_write(staged, store)
    finally:
        remove_own_folder(spark, staging)
    return bronze_store.bronze_scan(spark, store).where(F.col("scrape_date") == F.lit(day))


def bronze_backfill(pages: DataFrame, first: dt.date | str, last: dt.date | str, store: str,
                    selectors: CardSelectors = DEFAULT_SELECTORS) -> list[dt.date]:
    """Re-extract every run date from ``first`` to ``last`` into the bronze store.

    All dates are extracted in one pass (each by its own weekday window) and
    written with one dynamic partition overwrite; dates without any card are
    emptied and returned. Re-running the same range, also after a stop at
    any point, leaves the same store.
    """
    spark = pages.sparkSession
    first, last = _as_date(first), _as_date(last)
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    windowed = pages.where(
        (F.col("scrape_date") >= F.lit(first)) & (F.col("scrape_date") <= F.lit(last))
        & extract.in_page_window(F.col("page_number"), F.col("scrape_date"))
    )
    staging = run_folder(spark, "bronze-backfill")
    try:
        _stage(extract.bronze_rows(windowed, selectors), staging, partition_by="scrape_date")
        with_cards = {
            dt.date.fromisoformat(name.split("=", 1)[1])
            for name in list_files(spark, staging) if name.startswith("scrape_date=")
        }
        if with_cards:
            staged = spark.read.schema(schemas.BRONZE).parquet(staging)
            bronze_store.bronze_write(staged, store)
        empty = [d for d in days if d not in with_cards]
        bronze_store.clear_dates(spark, store, empty)
        if empty:
            log.warning("run dates without any card: %s", ", ".join(d.isoformat() for d in empty))
    finally:
        remove_own_folder(spark, staging)
    return empty


def page_fetch_report(pages: DataFrame, selectors: CardSelectors = DEFAULT_SELECTORS) -> DataFrame:
    """Per run date: fetches that were usable, empty, blocked, failed, timed out or late.

    ok + no_cards + blocked + error + timeout = fetches. A fetch is late when
    fetched at or after midnight UTC of the day after its run date.
    """
    counted = extract.with_card_counts(
        pages.select("scrape_date", "fetched_at", "status_code", "html"), selectors)
    status = F.col("status_code")
    late = fetched_days_after(1)
    return counted.groupBy("scrape_date").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if((status == 200) & (F.col("cards") > 0)).alias("ok"),
        F.count_if((status == 200) & (F.col("cards") == 0)).alias("no_cards"),
        F.count_if(status == 429).alias("blocked"),
        F.count_if(status.isNotNull() & (status != 200) & (status != 429)).alias("error"),
        F.count_if(status.isNull()).alias("timeout"),
        F.count_if(late).alias("late"),
        F.sum("cards").cast("long").alias("cards"),
    )


def page_window_coverage(pages: DataFrame, selectors: CardSelectors = DEFAULT_SELECTORS) -> DataFrame:
    """Per run date: window pages never fetched with cards, and fetches outside the window."""
    counted = extract.with_card_counts(
        pages.select("scrape_date", "page_number", "status_code", "html"), selectors)
    first = extract.window_first_page(F.col("scrape_date"))
    inside = (F.col("page_number") >= first) & (F.col("page_number") <= first + 9)
    covered = F.when(inside & (F.col("status_code") == 200) & (F.col("cards") > 0), F.col("page_number"))
    per_day = counted.groupBy("scrape_date").agg(
        F.collect_set(covered).alias("covered"),
        F.count_if(~inside).alias("outside_fetches"),
    )
    first_day = extract.window_first_page(F.col("scrape_date"))
    window = F.sequence(first_day, first_day + 9)
    return per_day.select(
        "scrape_date",
        first_day.cast("int").alias("window_first"),
        F.size("covered").cast("int").alias("pages_ok"),
        F.array_sort(F.array_except(window, F.col("covered"))).alias("missing_pages"),
        F.col("outside_fetches").cast("long").alias("outside_fetches"),
    )


# -- queries over a table folder ---------------------------------------------------

def first_run_date(pages: DataFrame) -> dt.date:
    """Earliest run date among the saved pages (read from Parquet statistics)."""
    return pages.agg(F.min("scrape_date")).first()[0]


def page_scan_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    pages = TableFolder(spark, folder).result_pages()
    return pages.select("page_id", "page_number", "scrape_date", "fetched_at", "html")


def page_window_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    pages = TableFolder(spark, folder).result_pages()
    return extract.page_window(pages, first_run_date(pages)).select(
        "page_id", "page_number", "scrape_date", "status_code")


def card_explode_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return extract.card_explode(TableFolder(spark, folder).result_pages())


def _field_query(field: str):
    def query(spark: SparkSession, folder: str) -> DataFrame:
        return extract.extract_field(TableFolder(spark, folder).result_pages(), field)

    query.__name__ = f"extract_{field}_from_tables"
    query.__doc__ = f"The {field} text of every card of every saved page."
    return query


extract_price_from_tables = _field_query("price")
extract_total_price_from_tables = _field_query("total_price")
extract_address_from_tables = _field_query("address")
extract_floor_size_from_tables = _field_query("floor_size")
extract_rooms_from_tables = _field_query("number_of_rooms")
extract_bathrooms_from_tables = _field_query("number_of_bathrooms")


def bronze_rows_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return extract.bronze_rows(TableFolder(spark, folder).result_pages())


def batch_guard_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The earliest run date's extracted batch, or an error if it is empty."""
    pages = TableFolder(spark, folder).result_pages()
    day = first_run_date(pages)
    batch = extract.bronze_rows(extract.page_window(pages, day)).withColumn("scrape_date", F.lit(day))
    return extract.batch_guard(batch, day)


def pages_to_bronze_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the earliest run date into a fresh bronze store and read that date back."""
    pages = TableFolder(spark, folder).result_pages()
    return pages_to_bronze(pages, first_run_date(pages), run_folder(spark, "bronze"))


def page_fetch_report_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return page_fetch_report(TableFolder(spark, folder).result_pages())


def page_window_coverage_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return page_window_coverage(TableFolder(spark, folder).result_pages())
