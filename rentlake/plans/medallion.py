"""Bronze -> silver -> gold -> serving, as stage jobs and table-folder queries.

Stage jobs take storage paths and write their layer; the ``*_from_tables``
functions run a stage (or one of its operators) over a folder holding the
raw tables (``bronze_listings``, ``gazetteer``) and return the result.

The SQL constants state the same results in DuckDB's dialect over views
named after the raw tables; the test suite compares both engines.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake import schemas
from rentlake.operators import clean, enrich, outliers
from rentlake.runtime import materialize, remove_own_folder, run_folder
from rentlake.sources import layers, serving
from rentlake.sources.tables import TableFolder

log = logging.getLogger(__name__)

DEFAULT_DATABASE = "rent_serving"
DEFAULT_TABLE = "listings"

# -- reference SQL (DuckDB) ------------------------------------------------------

DIGITS_SQL_EXPR = "TRY_CAST(NULLIF(regexp_replace({c}, '[^0-9]', '', 'g'), '') AS INTEGER)"
COUNT_SQL_EXPR = (
    "TRY_CAST(NULLIF(regexp_extract({c}, "
    "'^[ \\t\\n\\x0B\\f\\r]*([+-]?[0-9]+)(\\.[0-9]*)?[ \\t\\n\\x0B\\f\\r]*$', 1), '') AS INTEGER)"
)

# Bronze rows with the six fields parsed as silver defines them.
PARSED_BRONZE_SQL = f"""
SELECT scrape_date, page_id, card_index,
       {DIGITS_SQL_EXPR.format(c='price')} AS price,
       {DIGITS_SQL_EXPR.format(c='total_price')} AS total_price,
       address,
       {DIGITS_SQL_EXPR.format(c='floor_size')} AS floor_size,
       {COUNT_SQL_EXPR.format(c='number_of_rooms')} AS number_of_rooms,
       {COUNT_SQL_EXPR.format(c='number_of_bathrooms')} AS number_of_bathrooms
FROM bronze_listings
"""

_SIX = "price, total_price, address, floor_size, number_of_rooms, number_of_bathrooms"
_SIX_NOT_NULL = " AND ".join(f"{c} IS NOT NULL" for c in _SIX.split(", "))
_NINE = _SIX + ", latitude, longitude, neighborhood"

# CTEs: parsed bronze, silver, first geocoder answers, and the enriched input E.
SILVER_CTES_SQL = f"""
parsed AS ({PARSED_BRONZE_SQL}),
silver AS (SELECT DISTINCT {_SIX} FROM parsed WHERE {_SIX_NOT_NULL})
"""

ENRICHED_CTES_SQL = SILVER_CTES_SQL + f""",
best AS (
  SELECT address, latitude, longitude FROM (
    SELECT address, latitude, longitude,
           row_number() OVER (PARTITION BY address ORDER BY result_rank) AS rn
    FROM gazetteer) WHERE rn = 1
),
located AS (
  SELECT s.price, s.total_price, s.address, s.floor_size, s.number_of_rooms,
         s.number_of_bathrooms, b.latitude, b.longitude,
         string_split(s.address, ',')[2] AS neighborhood
  FROM silver s LEFT JOIN best b ON s.address = b.address
),
enriched AS (
  SELECT DISTINCT {_NINE} FROM located
  WHERE {_SIX_NOT_NULL} AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND neighborhood IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
)
"""


def cascade_ctes_sql(source: str, columns: list[str], threshold: float = 3.0,
                     prefix: str = "step") -> str:
    """CTEs applying the z-score filter column by column; the last is ``{prefix}_out``."""
    parts = []
    previous = source
    for i, c in enumerate(columns, start=1):
        stats, kept = f"{prefix}_stats{i}", f"{prefix}{i}"
        parts.append(f"{stats} AS (SELECT avg({c}) AS m, stddev_samp({c}) AS sd FROM {previous})")
        parts.append(
            f"{kept} AS (SELECT p.* FROM {previous} p, {stats} s "
            f"WHERE abs((p.{c} - s.m) / nullif(s.sd, 0)) <= {threshold})"
        )
        previous = kept
    parts.append(f"{prefix}_out AS (SELECT * FROM {previous})")
    return ",\n".join(parts)


GOLD_CTES_SQL = ENRICHED_CTES_SQL + ",\n" + cascade_ctes_sql("enriched", schemas.OUTLIER_COLUMNS) + (
    ",\ngold AS (SELECT * FROM step_out)"
)

SILVER_SQL = f"WITH {SILVER_CTES_SQL} SELECT * FROM silver"
GOLD_SQL = f"WITH {GOLD_CTES_SQL} SELECT * FROM gold"
SERVING_SQL = f"""WITH {GOLD_CTES_SQL}
SELECT CAST(price AS BIGINT) AS price, CAST(total_price AS BIGINT) AS total_price, address,
       CAST(floor_size AS BIGINT) AS floor_size, CAST(number_of_rooms AS BIGINT) AS number_of_rooms,
       CAST(number_of_bathrooms AS BIGINT) AS number_of_bathrooms, latitude, longitude, neighborhood
FROM gold"""
ROW_COUNT_SQL = f"WITH {SILVER_CTES_SQL} SELECT count(*) AS rows FROM silver"
DEDUP_ROWS_SQL = f"WITH parsed AS ({PARSED_BRONZE_SQL}) SELECT DISTINCT {_SIX} FROM parsed"
DROP_INCOMPLETE_SQL = f"WITH parsed AS ({PARSED_BRONZE_SQL}) SELECT {_SIX} FROM parsed WHERE {_SIX_NOT_NULL}"
DIGITS_TO_INT_SQL = f"""
WITH texts AS (
  SELECT price AS value_text FROM bronze_listings UNION
  SELECT total_price FROM bronze_listings UNION
  SELECT floor_size FROM bronze_listings)
SELECT value_text, {DIGITS_SQL_EXPR.format(c='value_text')} AS value_int FROM texts"""
COUNT_TO_INT_SQL = f"""
WITH texts AS (
  SELECT number_of_rooms AS value_text FROM bronze_listings UNION
  SELECT number_of_bathrooms FROM bronze_listings)
SELECT value_text, {COUNT_SQL_EXPR.format(c='value_text')} AS value_int FROM texts"""
ADDRESS_TO_STRING_SQL = "SELECT DISTINCT address, address AS silver_address FROM bronze_listings"
NEIGHBORHOOD_SQL = (
    "SELECT DISTINCT address, string_split(address, ',')[2] AS neighborhood FROM bronze_listings"
)
GEOCODE_LOOKUP_SQL = f"""WITH {ENRICHED_CTES_SQL}
SELECT price, total_price, address, floor_size, number_of_rooms, number_of_bathrooms,
       latitude, longitude FROM located"""
COLUMN_MOMENTS_SQL = f"""WITH {SILVER_CTES_SQL}
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS stddev FROM silver"
    for c in schemas.NUMERIC_COLUMNS
)
ZSCORE_FILTER_SQL = f"WITH {ENRICHED_CTES_SQL}, " + cascade_ctes_sql("enriched", ["total_price"]) + (
    " SELECT * FROM step_out"
)
ZSCORE_CASCADE_SQL = GOLD_SQL


def until_stable_sql(max_passes: int = 40) -> str:
    """Repeated cascade unrolled ``max_passes`` times.

    A pass that removes nothing is a fixed point (the next pass sees the same
    rows and statistics), so extra unrolled passes change nothing; ``passes``
    is the first pass that removed no row or left none.
    """
    ctes = [ENRICHED_CTES_SQL.strip(), "pass0_out AS (SELECT * FROM enriched)"]
    for k in range(1, max_passes + 1):
        ctes.append(cascade_ctes_sql(f"pass{k - 1}_out", schemas.OUTLIER_COLUMNS, prefix=f"pass{k}_s"))
        ctes.append(f"pass{k}_out AS (SELECT * FROM pass{k}_s_out)")
    counts = " UNION ALL ".join(f"SELECT {k} AS k, count(*) AS n FROM pass{k}_out" for k in range(max_passes + 1))
    ctes.append(f"sizes AS ({counts})")
    ctes.append(
        "stop AS (SELECT min(b.k) AS passes FROM sizes a JOIN sizes b ON b.k = a.k + 1 "
        "WHERE b.n = a.n OR b.n = 0)"
    )
    return (f"WITH {', '.join(ctes)} SELECT {_NINE}, CAST(stop.passes AS INTEGER) AS passes "
            f"FROM pass{max_passes}_out, stop")


ZSCORE_UNTIL_STABLE_SQL = until_stable_sql()
OUTLIER_AUDIT_SQL = f"""WITH {GOLD_CTES_SQL}
""" + "\nUNION ALL\n".join(
    f"""SELECT p.*, {i} AS step, '{c}' AS removed_by,
       (p.{c} - s.m) / nullif(s.sd, 0) AS z_score
FROM {src} p, step_stats{i} s
WHERE NOT coalesce(abs((p.{c} - s.m) / nullif(s.sd, 0)) <= 3.0, false)"""
    for i, (c, src) in enumerate(
        zip(schemas.OUTLIER_COLUMNS, ["enriched", "step1", "step2", "step3"]), start=1
    )
)


# -- stage jobs --------------------------------------------------------------------

def bronze_to_silver(bronze: DataFrame, silver_path: str) -> int:
    """Rebuild silver from all bronze rows, overwrite ``silver_path``, return its row count.

    The count is observed while the rows are written, so silver is computed once.
    """
    rows = layers.layer_overwrite(clean.silver(bronze), silver_path)
    log.info("silver rows written: %d", rows)
    return rows


def build_enriched(silver: DataFrame, gazetteer: DataFrame, folder: str) -> DataFrame:
    """Store the cascade's input E (silver located, distinct, complete) and scan it."""
    enriched = enrich.enriched_listings(silver, enrich.first_answers(gazetteer))
    return materialize(enriched, folder)


def silver_to_gold(spark: SparkSession, silver_path: str, gazetteer: DataFrame,
                   gold_path: str, threshold: float = 3.0) -> int:
    """Rebuild gold from the stored silver layer and overwrite ``gold_path``.

    Adds first-answer coordinates and the neighborhood, drops duplicate and
    incomplete rows, then removes z-score outliers of total_price, latitude,
    longitude and floor_size in that order. Returns the gold row count.
    """
    silver = layers.silver_scan(spark, silver_path)
    scratch = run_folder(spark, "gold-input")
    try:
        enriched = build_enriched(silver, gazetteer, scratch)
        cascade = outliers.zscore_cascade(enriched, schemas.OUTLIER_COLUMNS, threshold)
        return layers.layer_overwrite(cascade.kept.select(schemas.GOLD_COLUMNS), gold_path)
    finally:
        remove_own_folder(spark, scratch)


def gold_to_serving(spark: SparkSession, gold_path: str, database: str = DEFAULT_DATABASE,
                    table: str = DEFAULT_TABLE) -> DataFrame:
    """Check the nine-column contract, widen integers and replace the serving table."""
    return serving.table_publish(layers.gold_scan(spark, gold_path), database, table)


# -- queries over a table folder ---------------------------------------------------

def parsed_bronze(spark: SparkSession, folder: str, keep=()) -> DataFrame:
    return clean.parse_listings(TableFolder(spark, folder).bronze_listings(), keep)


def silver_of(spark: SparkSession, folder: str) -> DataFrame:
    """Silver computed from the folder's bronze table (not stored)."""
    return clean.silver(TableFolder(spark, folder).bronze_listings())


def enriched_of(spark: SparkSession, folder: str) -> DataFrame:
    """The stored cascade input E for the folder's tables."""
    tables = TableFolder(spark, folder)
    return build_enriched(silver_of(spark, folder), tables.gazetteer(),
                          run_folder(spark, "enriched"))


def gold_from(bronze: DataFrame, gazetteer: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Gold for any bronze rows, over a stored E in a fresh shared folder (not stored itself)."""
    enriched = build_enriched(clean.silver(bronze), gazetteer, run_folder(bronze.sparkSession, "enriched"))
    return outliers.zscore_cascade(enriched, schemas.OUTLIER_COLUMNS, threshold).kept.select(
        schemas.GOLD_COLUMNS)


def gold_of(spark: SparkSession, folder: str) -> DataFrame:
    """Gold for the folder's tables, over a stored E (the result is not stored)."""
    return outliers.zscore_cascade(enriched_of(spark, folder)).kept.select(schemas.GOLD_COLUMNS)


def digits_to_int_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return clean.digits_value_table(TableFolder(spark, folder).bronze_listings())


def count_to_int_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return clean.count_value_table(TableFolder(spark, folder).bronze_listings())


def address_to_string_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    bronze = TableFolder(spark, folder).bronze_listings()
    return bronze.select("address").distinct().select(
        "address", F.col("address").cast("string").alias("silver_address"))


def neighborhood_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    bronze = TableFolder(spark, folder).bronze_listings()
    return enrich.with_neighborhood(bronze.select("address").distinct())


def drop_incomplete_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    bronze = TableFolder(spark, folder).bronze_listings()
    return clean.drop_incomplete(clean.parse_listings_once(bronze))


def dedup_rows_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return clean.dedup_rows(parsed_bronze(spark, folder))


def bronze_to_silver_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store silver in a fresh folder, then read it back."""
    path = run_folder(spark, "silver")
    bronze_to_silver(TableFolder(spark, folder).bronze_listings(), path)
    return layers.silver_scan(spark, path)


def row_count_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write silver and report the rows written, counted during the write."""
    rows = bronze_to_silver(TableFolder(spark, folder).bronze_listings(), run_folder(spark, "silver"))
    return spark.createDataFrame([(rows,)], "rows bigint")


def geocode_lookup_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    tables = TableFolder(spark, folder)
    return enrich.geocode_lookup(silver_of(spark, folder), enrich.first_answers(tables.gazetteer()))


def column_moments_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return outliers.moments_table(silver_of(spark, folder), schemas.NUMERIC_COLUMNS)


def zscore_filter_from_tables(spark: SparkSession, folder: str, column: str = "total_price",
                              threshold: float = 3.0) -> DataFrame:
    return outliers.zscore_filter(enriched_of(spark, folder), column, threshold)


def zscore_cascade_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return gold_of(spark, folder)


def zscore_until_stable_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    kept, passes = outliers.zscore_until_stable(enriched_of(spark, folder))
    return kept.select(*schemas.GOLD_COLUMNS, F.lit(passes).cast("int").alias("passes"))


def outlier_audit_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    enriched = enriched_of(spark, folder)
    cascade = outliers.zscore_cascade(enriched)
    return outliers.removal_audit(enriched, cascade)


def silver_to_gold_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Store silver, rebuild gold from it into a fresh folder, read gold back."""
    tables = TableFolder(spark, folder)
    silver_path, gold_path = run_folder(spark, "silver"), run_folder(spark, "gold")
    bronze_to_silver(tables.bronze_listings(), silver_path)
    silver_to_gold(spark, silver_path, tables.gazetteer(), gold_path)
    return layers.gold_scan(spark, gold_path)


def schema_contract_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return serving.schema_contract(gold_of(spark, folder))


def table_publish_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    gold = serving.schema_contract(gold_of(spark, folder))
    return serving.table_publish(gold, DEFAULT_DATABASE, "published_listings")


def gold_to_serving_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Store silver and gold, then load gold into the serving table."""
    tables = TableFolder(spark, folder)
    silver_path, gold_path = run_folder(spark, "silver"), run_folder(spark, "gold")
    bronze_to_silver(tables.bronze_listings(), silver_path)
    silver_to_gold(spark, silver_path, tables.gazetteer(), gold_path)
    return gold_to_serving(spark, gold_path)
