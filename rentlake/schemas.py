"""Declared schemas of every table the library reads or writes.

Reads always use these schemas instead of inferring types from files, so an
empty or mistyped file cannot change the type of a column.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Text fields of a listing card, in bronze column order.
CARD_TEXT_COLUMNS = [
    "price",
    "total_price",
    "address",
    "floor_size",
    "number_of_rooms",
    "number_of_bathrooms",
]

# Silver columns: the five numeric fields plus the address.
SILVER_COLUMNS = list(CARD_TEXT_COLUMNS)
NUMERIC_COLUMNS = ["price", "total_price", "floor_size", "number_of_rooms", "number_of_bathrooms"]
GOLD_COLUMNS = SILVER_COLUMNS + ["latitude", "longitude", "neighborhood"]

# Columns checked by the z-score cascade, in the order they are filtered.
OUTLIER_COLUMNS = ["total_price", "latitude", "longitude", "floor_size"]

RESULT_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("page_number", T.IntegerType()),
        T.StructField("scrape_date", T.DateType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)

BRONZE_TEXT = T.StructType([T.StructField(c, T.StringType()) for c in CARD_TEXT_COLUMNS])

# Bronze row as stored: card identity plus the six raw texts.
BRONZE = T.StructType(
    [
        T.StructField("scrape_date", T.DateType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("card_index", T.IntegerType()),
    ]
    + list(BRONZE_TEXT.fields)
)

# Bronze files on disk hold no scrape_date: it lives in the partition folder.
BRONZE_FILE = T.StructType([f for f in BRONZE.fields if f.name != "scrape_date"])

GAZETTEER = T.StructType(
    [
        T.StructField("address", T.StringType()),
        T.StructField("result_rank", T.IntegerType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("formatted_address", T.StringType()),
        T.StructField("location_type", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

# The site's own listing number behind each bronze card, NULL when its link could not be read.
LISTING_LINKS = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("card_index", T.IntegerType()),
        T.StructField("listing_number", T.LongType()),
    ]
)

SILVER = T.StructType(
    [
        T.StructField("price", T.IntegerType()),
        T.StructField("total_price", T.IntegerType()),
        T.StructField("address", T.StringType()),
        T.StructField("floor_size", T.IntegerType()),
        T.StructField("number_of_rooms", T.IntegerType()),
        T.StructField("number_of_bathrooms", T.IntegerType()),
    ]
)

GOLD = T.StructType(
    list(SILVER.fields)
    + [
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("neighborhood", T.StringType()),
    ]
)

# Serving table: gold with integers widened to 64 bits, every column required.
SERVING = T.StructType(
    [
        T.StructField(f.name, T.LongType() if isinstance(f.dataType, T.IntegerType) else f.dataType)
        for f in GOLD.fields
    ]
)

# Coordinates chosen for one address: the table the geocode lookup joins.
RESOLVED = T.StructType(
    [
        T.StructField("address", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)


def ddl(schema: T.StructType) -> str:
    """Spark DDL string of a schema, for ``mapInPandas`` output types."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
