"""Where listings are: their real neighborhoods, comparable flats nearby, ambiguous names, map tiles."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake import schemas
from rentlake.functions.parsing import neighborhood_of
from rentlake.functions.text import address_key
from rentlake.operators import enrich
from rentlake.operators.clusters import split_names
from rentlake.operators.nearest import comparable_listings
from rentlake.plans.medallion import GOLD_CTES_SQL, gold_of
from rentlake.runtime import materialize, run_folder
from rentlake.sources.tables import TableFolder, read_gazetteer


def written_neighborhood(address: str = "address") -> F.Column:
    """The neighborhood as an address names it: the field before the city, or the second of two, trimmed."""
    fields = F.split(F.col(address), ",", -1)
    return F.regexp_replace(F.get(fields, F.greatest(F.size(fields) - 2, F.lit(1))), r"(?U)^\s+|\s+$", "")


def neighborhood_repair(gold: DataFrame) -> DataFrame:
    """Gold's six columns with ``raw_neighborhood`` and the real ``neighborhood``.

    Gold takes the second field of the address, which is often a house number. Here the
    field before the city counts. Names that differ only in case, Unicode form or white
    space mean one neighborhood, which gets the spelling that most rows carry, among
    equals the smallest. Names are counted first, so each is normalised once.
    """
    named = materialize(gold.select(*schemas.SILVER_COLUMNS, F.col("neighborhood").alias("raw_neighborhood"), written_neighborhood().alias("written")),
                        run_folder(gold.sparkSession, "written-names"))
    counted = named.groupBy("written").count().withColumn("key", address_key("written"))
    elected = counted.groupBy("key").agg(F.min_by("written", F.struct(-F.col("count"), "written")).alias("neighborhood"))
    spelled = counted.join(elected, "key").select("written", "neighborhood")
    return enrich.lookup_join(named, spelled, "written").select(*schemas.SILVER_COLUMNS, "raw_neighborhood", "neighborhood")


def coordinate_clusters(gazetteers: list[DataFrame], step_km: float = 20.0) -> DataFrame:
    """Neighborhoods whose addresses lie in several clusters, more than ``step_km`` apart: names that two places share.

    Takes the first answer to each address in each of ``gazetteers``. Returns neighborhood,
    cluster (from 1, the largest first), answers, latitude and longitude (means). A lone
    answer is no cluster.
    """
    answers = None
    for gazetteer in gazetteers:
        first = enrich.first_answers(gazetteer).select(neighborhood_of("address").alias("name"), "latitude", "longitude")
        answers = first if answers is None else answers.unionByName(first)
    return split_names(answers, step_km).withColumnRenamed("name", "neighborhood")


def rent_map_tiles(gold: DataFrame, zooms: range = range(10, 17)) -> DataFrame:
    """Listings, mean rent and rent per square metre on web map tiles, for each of ``zooms``.

    Tiles are those of spherical Mercator, which ends at 85 degrees; other rows are left
    out. Rows are summed up on the smallest tiles; larger ones add up their four parts.
    """
    latitude = F.radians("latitude")
    across = (F.col("longitude") + 180) / 360
    down = (1 - F.log(F.tan(latitude) + 1 / F.cos(latitude)) / math.pi) / 2
    finest = max(zooms)
    shown = gold.where("abs(latitude) <= 85 and longitude >= -180 and longitude < 180")
    tiles = shown.groupBy(F.floor(across * 2**finest).cast("int").alias("x"), F.floor(down * 2**finest).cast("int").alias("y")).agg(
        F.count(F.lit(1)).alias("listings"), F.sum("price").alias("price"), F.sum("floor_size").alias("floor_size"))
    larger = tiles.withColumn("zoom", F.explode(F.array(*map(F.lit, zooms))))
    part = lambda c: F.floor(F.col(c) / F.pow(F.lit(2), finest - F.col("zoom"))).cast("int").alias(c)
    price, area = F.sum("price").cast("double"), F.sum("floor_size")
    return larger.groupBy("zoom", part("x"), part("y")).agg(
        F.sum("listings").alias("listings"), (price / F.sum("listings")).alias("avg_price"), F.when(area > 0, price / area).alias("rent_per_m2"))


# -- queries over a table folder ---------------------------------------------------

def neighborhood_repair_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return neighborhood_repair(gold_of(spark, folder))


def comparable_listings_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return comparable_listings(gold_of(spark, folder))


def coordinate_clusters_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    tables = TableFolder(spark, folder)
    return coordinate_clusters([tables.gazetteer(), read_gazetteer(spark, tables.path("region_gazetteer"))])


def rent_map_tiles_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return rent_map_tiles(gold_of(spark, folder))


# -- reference SQL (DuckDB) -------------------------------------------------------------

NEIGHBORHOOD_REPAIR_SQL = f"""WITH {GOLD_CTES_SQL},
named AS (SELECT *, string_split(address, ',') AS f FROM gold),
written AS (SELECT * EXCLUDE (f), regexp_replace(f[greatest(len(f) - 1, 2)], '^\\s+|\\s+$', '', 'g') AS written FROM named),
keyed AS (SELECT *, trim(regexp_replace(lower(nfc_normalize(written)), '\\s+', ' ', 'g')) AS key FROM written),
elected AS (SELECT key, written AS neighborhood FROM keyed GROUP BY key, written
            QUALIFY row_number() OVER (PARTITION BY key ORDER BY count(*) DESC, written) = 1)
SELECT price, total_price, address, floor_size, number_of_rooms, number_of_bathrooms,
       keyed.neighborhood AS raw_neighborhood, elected.neighborhood
FROM keyed JOIN elected USING (key)"""

COMPARABLE_LISTINGS_SQL = f"""WITH {GOLD_CTES_SQL},
listings AS (SELECT row_number() OVER () AS id, * FROM gold),
pairs AS (
  SELECT a.*, abs(a.floor_size - b.floor_size) AS floor_difference,
         2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_km,
         b.price AS comparable_price, b.total_price AS comparable_total_price, b.address AS comparable_address,
         b.floor_size AS comparable_floor_size, b.number_of_bathrooms AS comparable_number_of_bathrooms
  FROM listings a JOIN listings b ON a.number_of_rooms = b.number_of_rooms AND a.id <> b.id),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY id ORDER BY distance_km, floor_difference, comparable_price, comparable_total_price,
                                    comparable_address, comparable_floor_size, comparable_number_of_bathrooms) AS INTEGER) AS rank
  FROM pairs)
SELECT price, total_price, address, floor_size, number_of_rooms, number_of_bathrooms, rank, distance_km, floor_difference,
       comparable_price, comparable_total_price, comparable_address, comparable_floor_size, comparable_number_of_bathrooms
FROM ranked WHERE rank <= 5"""

RENT_MAP_TILES_SQL = f"""WITH {GOLD_CTES_SQL}
SELECT CAST(zoom AS INTEGER) AS zoom, CAST(floor(pow(2, zoom) * (longitude + 180) / 360) AS INTEGER) AS x,
       CAST(floor(pow(2, zoom) * (1 - ln(tan(radians(latitude)) + 1 / cos(radians(latitude))) / pi()) / 2) AS INTEGER) AS y,
       count(*) AS listings, avg(price) AS avg_price, sum(price) / nullif(sum(floor_size), 0) AS rent_per_m2
FROM gold, range(10, 17) t(zoom) WHERE abs(latitude) <= 85 AND longitude >= -180 AND longitude < 180
GROUP BY ALL"""
