"""Data-quality jobs: rejected bronze rows, addresses without coordinates, layer diffs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake import schemas
from rentlake.functions.geo import great_circle_km
from rentlake.functions.parsing import area_of, count_to_int, digits_to_int, parsed_listing_columns, shown_number
from rentlake.operators import clean, enrich, outliers
from rentlake.plans.medallion import (_SIX, _SIX_NOT_NULL, COUNT_SQL_EXPR, DIGITS_SQL_EXPR, GOLD_CTES_SQL, PARSED_BRONZE_SQL, SILVER_CTES_SQL,
                                      silver_of)
from rentlake.runtime import materialize, run_folder
from rentlake.sources import layers
from rentlake.sources.tables import TableFolder


def quarantined_rows(bronze: DataFrame) -> DataFrame:
    """Bronze rows with at least one numeric field that parses to NULL.

    Each keeps its nine original columns and gets ``failed_fields``, the
    names of the failing fields in schema order.
    """
    # The parsed fields come out of a one-row generator so that the filter below
    # stays above the parsing instead of copying every regular expression into it.
    parsed_struct = F.struct(*[c.alias(f"parsed_{name}") for c, name in
                               zip(parsed_listing_columns(), schemas.SILVER_COLUMNS)])
    parsed = bronze.select(*[F.col(f.name) for f in schemas.BRONZE.fields],
                           F.inline(F.array(parsed_struct)))
    with_failures = parsed.withColumn("failed_fields", clean.failed_fields("parsed_"))
    return with_failures.where(F.size("failed_fields") > 0).select(
        *[f.name for f in schemas.BRONZE.fields], "failed_fields")


def silver_quarantine(bronze: DataFrame, quarantine_path: str, silver_path: str) -> tuple[int, int]:
    """Write the rejected bronze rows and silver built from the accepted ones.

    Returns (rejected rows, silver rows). Together they account for every
    bronze row: a row not rejected contributes to silver.
    """
    rejected = layers.layer_overwrite(quarantined_rows(bronze), quarantine_path)
    accepted = clean.distinct_complete(clean.parse_listings(bronze), schemas.SILVER_COLUMNS,
                                       required=schemas.NUMERIC_COLUMNS)
    silver_rows = layers.layer_overwrite(accepted, silver_path)
    return rejected, silver_rows


def ungeocoded_addresses(silver: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Silver addresses the lookup leaves without coordinates, with the rows each costs.

    Silver is reduced to one row per address first (map-side), so the join
    has one row per address on each side and no hot key.
    """
    per_address = silver.groupBy("address").agg(F.count(F.lit(1)).alias("silver_rows"))
    answers = enrich.first_answers(gazetteer).withColumn("answered", F.lit(True))
    joined = per_address.join(answers, "address", "left")
    missing = joined.where(F.col("latitude").isNull() | F.col("longitude").isNull())
    return missing.select(
        "address", "silver_rows",
        F.when(F.col("answered").isNull(), F.lit("no_answer")).otherwise(F.lit("no_geometry")).alias("reason"),
    )


# Mean Earth radius in kilometres, for great-circle distances.
EARTH_RADIUS_KM = 6371.0088


def gazetteer_quality(gazetteer: DataFrame, max_km: float = 20.0, accuracy: int = 10_000) -> DataFrame:
    """Addresses whose first geocoder answer lies far from the centre of their area.

    The area is the comma field before the city (``<street>[, <number>],
    <area>, <city>``), trimmed, so house numbers do not form areas. Its centre
    is the median latitude and median longitude of the first answers of its
    addresses, so a few wrong matches cannot move it. Answers without geometry
    are not judged. ``answers`` counts the address's distinct ranks.
    """
    ranks = gazetteer.groupBy("address").agg(F.count_distinct("result_rank").alias("answers"))
    first = enrich.first_answers(gazetteer).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    located = first.withColumn("area", area_of("address")).where(F.col("area").isNotNull())
    centres = located.groupBy("area").agg(
        F.percentile_approx("latitude", 0.5, accuracy).alias("centre_latitude"),
        F.percentile_approx("longitude", 0.5, accuracy).alias("centre_longitude"),
    )
    judged = enrich.lookup_join(located, centres, "area").withColumn(
        "distance_km", great_circle_km(F.col("latitude"), F.col("longitude"), F.col("centre_latitude"),
                                       F.col("centre_longitude"), EARTH_RADIUS_KM))
    far = judged.where(F.col("distance_km") > F.lit(max_km))
    return far.join(ranks, "address").select(
        "address", "area", "latitude", "longitude", "centre_latitude", "centre_longitude",
        "distance_km", "answers")


def serving_diff(new: DataFrame, published: DataFrame) -> DataFrame:
    """Rows added to and removed from a layer, compared on all gold columns.

    Both row sets are stacked with a side marker and grouped on the nine
    columns: one aggregation (combined map-side, a single shuffle) tells for
    every distinct row on which sides it occurs. Grouping compares NULLs as
    equal and doubles by value.
    """
    cols = schemas.GOLD_COLUMNS
    stacked = new.select(*cols, F.lit(1).alias("in_new"), F.lit(0).alias("in_old")).unionByName(
        published.select(*cols, F.lit(0).alias("in_new"), F.lit(1).alias("in_old")))
    sides = stacked.groupBy(*cols).agg(F.max("in_new").alias("in_new"), F.max("in_old").alias("in_old"))
    return sides.where(F.col("in_new") != F.col("in_old")).select(
        *cols, F.when(F.col("in_new") == 1, F.lit("added")).otherwise(F.lit("removed")).alias("change"))


def field_formats(bronze: DataFrame) -> DataFrame:
    """Every text format of the numeric fields: how often it came, how much parsed to what, and when.

    A format is the text with each run of digits as one 9. Equal texts are counted first,
    so each is masked and parsed once.
    """
    texts = F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("text")) for c in schemas.NUMERIC_COLUMNS]))
    counted = bronze.select("scrape_date", texts.alias("given")).groupBy("given.field", "given.text").agg(
        F.count(F.lit(1)).alias("rows"), F.min("scrape_date").alias("first_seen"), F.max("scrape_date").alias("last_seen"))
    value = F.when(F.col("field").isin(clean.COUNT_FIELDS), count_to_int("text")).otherwise(digits_to_int("text"))
    return counted.withColumn("value", value).groupBy("field", F.regexp_replace("text", "[0-9]+", "9").alias("format")).agg(
        F.sum("rows").alias("rows"), F.sum(F.when(F.col("value").isNotNull(), F.col("rows")).otherwise(0)).alias("parsed"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))


FATES = ["incomplete", "no_neighborhood", "no_coordinates", "outlier", "served"]


def listing_funnel(bronze: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Per snapshot day, how many cards reach the dashboard and where the others are lost.

    Every card, repeats included, has the first fate that applies: a field can't be read, the
    address names no neighborhood, it has no coordinates, gold drops it as an outlier, or it is
    served. Each distinct listing is located and judged once; its cards per day, no more
    entries than there are days, travel along.
    """
    fields = schemas.SILVER_COLUMNS
    daily = clean.parse_listings(bronze, keep=("scrape_date",)).groupBy("scrape_date", *fields).agg(F.count(F.lit(1)).alias("cards"))
    listings = daily.groupBy(*fields).agg(F.collect_list(F.struct("scrape_date", "cards")).alias("days"))
    located = enrich.with_neighborhood(enrich.geocode_lookup(listings, enrich.first_answers(gazetteer)))
    judged = materialize(located, run_folder(bronze.sparkSession, "listing-funnel"))
    cascade = outliers.zscore_cascade(judged.na.drop("any", subset=schemas.GOLD_COLUMNS))
    lost = lambda *columns: F.greatest(*[F.col(c).isNull() for c in columns])
    fate = F.when(lost(*fields), "incomplete").when(F.col("neighborhood").isNull(), "no_neighborhood").when(
        lost("latitude", "longitude") | F.isnan("latitude") | F.isnan("longitude"), "no_coordinates")
    for step in cascade.steps:
        fate = fate.when(~outliers.keep_predicate(step.column, step, 3.0), "outlier")
    days = judged.select(fate.otherwise("served").alias("fate"), F.inline("days"))
    return days.groupBy("scrape_date").agg(
        F.sum("cards").alias("cards"), *[F.sum(F.when(F.col("fate") == f, F.col("cards")).otherwise(0)).alias(f) for f in FATES])


def number_repair(bronze: DataFrame) -> DataFrame:
    """Silver with the amounts and areas that a reader sees, and how often silver misreads them.

    Silver keeps every digit, which makes 702 of '70 m2' and 123400 of 'R$ 1.234,00'.
    ``misreadings`` counts the other complete rows that silver has for the same cards.
    """
    repaired = ["price", "total_price", "floor_size"]
    parsed = clean.parse_listings(bronze, keep=[shown_number(c).alias(f"shown_{c}") for c in repaired])
    read = [f"shown_{c}" if c in repaired else c for c in schemas.SILVER_COLUMNS]
    readings = clean.distinct_complete(parsed, [*read, *repaired], required=read)
    same = F.lit(True)
    for c in repaired:
        same &= F.col(c) == F.col(f"shown_{c}")
    dropped = F.greatest(*[F.col(c).isNull() for c in repaired])  # silver leaves out what it can't read
    counted = readings.groupBy(*read).agg(F.count_if(~dropped & ~same).alias("misreadings"))
    return counted.select(*[F.col(r).alias(c) for r, c in zip(read, schemas.SILVER_COLUMNS)], "misreadings")


# -- queries over a table folder -------------------------------------------------------

def listing_funnel_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    tables = TableFolder(spark, folder)
    return listing_funnel(tables.bronze_listings(), tables.gazetteer())


def number_repair_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return number_repair(TableFolder(spark, folder).bronze_listings())


def field_formats_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return field_formats(TableFolder(spark, folder).bronze_listings())


def silver_quarantine_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write quarantine and silver into fresh folders; return the quarantine."""
    root = run_folder(spark, "quarantine")
    silver_quarantine(TableFolder(spark, folder).bronze_listings(), f"{root}/rejected", f"{root}/silver")
    return spark.read.parquet(f"{root}/rejected").select(
        *[f.name for f in schemas.BRONZE.fields], "failed_fields")


def gazetteer_quality_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return gazetteer_quality(TableFolder(spark, folder).gazetteer())


def ungeocoded_addresses_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return ungeocoded_addresses(silver_of(spark, folder), TableFolder(spark, folder).gazetteer())


# -- reference SQL (DuckDB) -------------------------------------------------------------

SILVER_QUARANTINE_SQL = f"""WITH parsed AS (
  SELECT *, {DIGITS_SQL_EXPR.format(c='price')} AS p_price, {DIGITS_SQL_EXPR.format(c='total_price')} AS p_total_price,
         {DIGITS_SQL_EXPR.format(c='floor_size')} AS p_floor_size, {COUNT_SQL_EXPR.format(c='number_of_rooms')} AS p_rooms,
         {COUNT_SQL_EXPR.format(c='number_of_bathrooms')} AS p_bathrooms
  FROM bronze_listings)
SELECT scrape_date, page_id, card_index, price, total_price, address, floor_size,
       number_of_rooms, number_of_bathrooms,
       list_filter([CASE WHEN p_price IS NULL THEN 'price' END,
                    CASE WHEN p_total_price IS NULL THEN 'total_price' END,
                    CASE WHEN p_floor_size IS NULL THEN 'floor_size' END,
                    CASE WHEN p_rooms IS NULL THEN 'number_of_rooms' END,
                    CASE WHEN p_bathrooms IS NULL THEN 'number_of_bathrooms' END],
                   lambda x: x IS NOT NULL) AS failed_fields
FROM parsed
WHERE p_price IS NULL OR p_total_price IS NULL OR p_floor_size IS NULL
   OR p_rooms IS NULL OR p_bathrooms IS NULL"""

UNGEOCODED_ADDRESSES_SQL = f"""WITH {SILVER_CTES_SQL},
best AS (
  SELECT address, latitude, longitude FROM (
    SELECT address, latitude, longitude,
           row_number() OVER (PARTITION BY address ORDER BY result_rank) AS rn
    FROM gazetteer) WHERE rn = 1)
SELECT s.address, count(*) AS silver_rows,
       CASE WHEN min(b.address) IS NULL THEN 'no_answer' ELSE 'no_geometry' END AS reason
FROM silver s LEFT JOIN best b ON s.address = b.address
WHERE b.latitude IS NULL OR b.longitude IS NULL
GROUP BY s.address"""

GAZETTEER_QUALITY_SQL = """
WITH first AS (
  SELECT address, latitude, longitude FROM (
    SELECT address, latitude, longitude,
           row_number() OVER (PARTITION BY address ORDER BY result_rank) AS rn
    FROM gazetteer) WHERE rn = 1 AND latitude IS NOT NULL AND longitude IS NOT NULL),
located AS (SELECT *, trim(string_split(address, ',')[-2]) AS area FROM first
            WHERE len(string_split(address, ',')) >= 2),
lat_ranked AS (SELECT area, latitude AS v,
                      row_number() OVER (PARTITION BY area ORDER BY latitude) AS pos,
                      count(*) OVER (PARTITION BY area) AS n FROM located),
lon_ranked AS (SELECT area, longitude AS v,
                      row_number() OVER (PARTITION BY area ORDER BY longitude) AS pos,
                      count(*) OVER (PARTITION BY area) AS n FROM located),
centres AS (
  SELECT a.area, a.v AS centre_latitude, b.v AS centre_longitude
  FROM lat_ranked a JOIN lon_ranked b USING (area)
  WHERE a.pos = CAST(ceil(0.5 * a.n) AS BIGINT) AND b.pos = CAST(ceil(0.5 * b.n) AS BIGINT)),
judged AS (
  SELECT l.*, c.centre_latitude, c.centre_longitude,
         2 * 6371.0088 * asin(least(1.0, sqrt(
           pow(sin(radians(c.centre_latitude - l.latitude) / 2), 2)
           + cos(radians(l.latitude)) * cos(radians(c.centre_latitude))
             * pow(sin(radians(c.centre_longitude - l.longitude) / 2), 2)))) AS distance_km
  FROM located l JOIN centres c USING (area)),
ranks AS (SELECT address, count(DISTINCT result_rank) AS answers FROM gazetteer GROUP BY address)
SELECT j.address, j.area, j.latitude, j.longitude, j.centre_latitude, j.centre_longitude,
       j.distance_km, r.answers
FROM judged j JOIN ranks r USING (address) WHERE j.distance_km > 20.0"""

FIELD_FORMATS_SQL = "WITH given AS (" + " UNION ALL ".join(
    f"SELECT '{field}' AS field, {field} AS text, {parse.format(c=field)} AS value, scrape_date FROM bronze_listings"
    for field, parse in [("price", DIGITS_SQL_EXPR), ("total_price", DIGITS_SQL_EXPR), ("floor_size", DIGITS_SQL_EXPR),
                         ("number_of_rooms", COUNT_SQL_EXPR), ("number_of_bathrooms", COUNT_SQL_EXPR)]) + """)
SELECT field, regexp_replace(text, '[0-9]+', '9', 'g') AS format, count(*) AS rows, count(value) AS parsed,
       min(value) AS min_value, max(value) AS max_value, min(scrape_date) AS first_seen, max(scrape_date) AS last_seen
FROM given GROUP BY ALL"""

LISTING_FUNNEL_SQL = f"""WITH {GOLD_CTES_SQL},
kept AS (SELECT DISTINCT {_SIX}, true AS served FROM gold),
fates AS (
  SELECT p.scrape_date,
         CASE WHEN NOT ({" AND ".join(f"p.{c} IS NOT NULL" for c in schemas.SILVER_COLUMNS)}) THEN 'incomplete'
              WHEN string_split(p.address, ',')[2] IS NULL THEN 'no_neighborhood'
              WHEN b.latitude IS NULL OR b.longitude IS NULL OR isnan(b.latitude) OR isnan(b.longitude) THEN 'no_coordinates'
              WHEN k.served THEN 'served' ELSE 'outlier' END AS fate
  FROM parsed p LEFT JOIN best b ON p.address = b.address LEFT JOIN kept k ON ({", ".join(f"p.{c}" for c in schemas.SILVER_COLUMNS)}) = ({", ".join(f"k.{c}" for c in schemas.SILVER_COLUMNS)}))
SELECT scrape_date, count(*) AS cards, {", ".join(f"count(*) FILTER (fate = '{f}') AS {f}" for f in FATES)}
FROM fates GROUP BY scrape_date"""

# All numbers of a text, less those after an m; exactly one must be left, and be well written.
_NUMBERS_SQL = r"list_filter(regexp_extract_all({c}, '[mM]?[0-9](?:[0-9.,]*[0-9])?'), lambda x: NOT lower(x[1]) = 'm')"
_SHOWN_SQL = (f"CASE WHEN len({_NUMBERS_SQL}) = 1 AND regexp_full_match({_NUMBERS_SQL}[1], "
              r"'([0-9]+|[0-9]{{1,3}}([.][0-9]{{3}})+)(,[0-9]+)?') "
              f"THEN TRY_CAST(replace(string_split({_NUMBERS_SQL}[1], ',')[1], '.', '') AS INTEGER) END")
NUMBER_REPAIR_SQL = f"""WITH parsed AS ({PARSED_BRONZE_SQL}),
shown AS (SELECT DISTINCT {", ".join(f"{_SHOWN_SQL.format(c=c)} AS {c}" for c in ("price", "total_price"))}, address,
                 {_SHOWN_SQL.format(c="floor_size")} AS floor_size, {COUNT_SQL_EXPR.format(c="number_of_rooms")} AS number_of_rooms,
                 {COUNT_SQL_EXPR.format(c="number_of_bathrooms")} AS number_of_bathrooms, page_id, card_index FROM bronze_listings),
silver AS (SELECT DISTINCT page_id, card_index, ({_SIX}) AS six FROM parsed WHERE {_SIX_NOT_NULL})
SELECT {_SIX}, count(DISTINCT six) FILTER (six <> ({_SIX})) AS misreadings
FROM shown LEFT JOIN silver USING (page_id, card_index) WHERE {_SIX_NOT_NULL} GROUP BY {_SIX}"""
