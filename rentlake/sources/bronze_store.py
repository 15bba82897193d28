"""The bronze store: listing snapshots partitioned by ``scrape_date``.

Each write replaces exactly the dates present in its batch (dynamic partition
overwrite) and leaves every other date as it was, so re-running a day is
idempotent and days can be written in any order.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake import schemas
from rentlake.runtime import list_files, path_exists

# File names of the old per-day bronze exports: the date is only in the name.
LEGACY_FILE_PATTERN = r"^scraped_rent_sp_(\d{4}-\d{2}-\d{2})\.parquet$"


def bronze_write(batch: DataFrame, store: str) -> None:
    """Store a batch of bronze rows, replacing only the dates it holds.

    The rows are rebalanced on the date before writing: adaptive execution
    then gives each date a few evenly sized files (splitting a date that
    holds a large share of the batch) instead of one small file per task
    and date.
    """
    (
        batch.select([F.col(f.name).cast(f.dataType) for f in schemas.BRONZE.fields])
        .hint("rebalance", "scrape_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("scrape_date")
        .parquet(store)
    )


def bronze_append(rows: DataFrame, store: str) -> None:
    """Add bronze rows to their dates; rows stored before stay."""
    rows.select([F.col(f.name).cast(f.dataType) for f in schemas.BRONZE.fields]).write.mode("append") \
        .partitionBy("scrape_date").parquet(store)


def bronze_scan(spark: SparkSession, store: str) -> DataFrame:
    """Every stored bronze date as one table.

    Files are read with the declared schema, so columns are matched by name
    whatever their order in a file; scrape_date comes from the folder name.
    """
    if not path_exists(spark, store):
        return spark.createDataFrame([], schemas.BRONZE)
    df = spark.read.schema(schemas.BRONZE).parquet(store)
    return df.select([f.name for f in schemas.BRONZE.fields])


def clear_dates(spark: SparkSession, store: str, dates: list[dt.date]) -> None:
    """Leave the given dates of the store without rows.

    Uses a static-partition ``INSERT OVERWRITE`` of an empty selection through
    a temporary external table over the store; rows of other dates stay.
    """
    if not dates or not path_exists(spark, store):
        return
    name = f"bronze_store_{uuid.uuid4().hex[:12]}"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schemas.BRONZE_FILE.fields)
    spark.sql(
        f"CREATE TABLE {name} ({cols}, scrape_date DATE) USING parquet "
        f"PARTITIONED BY (scrape_date) LOCATION '{store}'"
    )
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        nothing = ", ".join(
            f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schemas.BRONZE_FILE.fields)
        for day in dates:
            spark.sql(
                f"INSERT OVERWRITE TABLE {name} PARTITION (scrape_date = DATE'{day.isoformat()}') "
                f"SELECT {nothing} WHERE false"
            )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def read_legacy_day_files(spark: SparkSession, folder: str) -> DataFrame:
    """Old per-day bronze files, each named ``scraped_rent_sp_<yyyy-mm-dd>.parquet``.

    Only files named by that pattern are read, with the declared six-string
    schema (a column stored with another type, as in an empty day whose
    columns were inferred as double, is read as NULL instead of failing), and
    scrape_date comes from each file name.
    """
    names = [n for n in list_files(spark, folder) if re.search(LEGACY_FILE_PATTERN, n)]
    if not names:
        return spark.createDataFrame([], "scrape_date date, " + schemas.ddl(schemas.BRONZE_TEXT))
    paths = [f"{folder.rstrip('/')}/{n}" for n in names]
    df = spark.read.schema(schemas.BRONZE_TEXT).parquet(*paths)
    day = F.regexp_extract(F.col("_metadata.file_name"), LEGACY_FILE_PATTERN, 1)
    return df.select(F.to_date(day).alias("scrape_date"), *schemas.CARD_TEXT_COLUMNS)


def legacy_write(batch: DataFrame, store: str) -> None:
    """Write legacy rows (no card identity) into a date-partitioned store, rebalanced by date."""
    (
        batch.hint("rebalance", "scrape_date").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("scrape_date")
        .parquet(store)
    )
