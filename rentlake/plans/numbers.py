"""Listings followed by the site's own listing number.

The number behind a card's link names one advertisement. It shows what each said on any
day, and where recognising flats by address, area, rooms and bathrooms goes wrong.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlake import schemas
from rentlake.functions.parsing import count_to_int, shown_number
from rentlake.functions.text import address_key
from rentlake.operators import clean
from rentlake.plans.medallion import _SIX, _SIX_NOT_NULL, PARSED_BRONZE_SQL
from rentlake.plans.reports import FLAT_KEY
from rentlake.sources.tables import TableFolder

CARD = ["page_id", "card_index"]


def card_numbers(links: DataFrame) -> DataFrame:
    """One row per card whose link could be read: page, position and ``listing_number``."""
    return links.where(F.col("listing_number").isNotNull()).groupBy(*CARD).agg(F.max("listing_number").alias("listing_number"))


def numbered_cards(bronze: DataFrame, links: DataFrame) -> DataFrame:
    """Parsed cards with their ``listing_number``; cards without one are dropped.

    Repeated links count once; repeated cards stay. Rows come partitioned by card, so
    that counting each card once needs no further shuffle.
    """
    return clean.parse_listings(bronze, keep=("scrape_date", *CARD)).join(card_numbers(links), CARD)


def identity_audit(bronze: DataFrame, links: DataFrame) -> DataFrame:
    """Flats with several listing numbers and numbers with several flats, one row per pair that shares cards.

    ``numbers_at_once`` is the most numbers a flat has on one day: above 1, several listings
    were merged into one flat or several agents offer it; at 1 it may have been listed anew.
    Cards are reduced to counts per flat, day and number first, so windows hold those only.
    """
    card = [*FLAT_KEY, "scrape_date", *CARD, "listing_number"]
    cards = clean.distinct_complete(numbered_cards(bronze, links), card, required=["price", *FLAT_KEY[1:]])
    daily = cards.groupBy(*FLAT_KEY, "scrape_date", "listing_number").agg(F.count(F.lit(1)).alias("cards"))
    daily = daily.withColumn("at_once", F.count(F.lit(1)).over(Window.partitionBy(*FLAT_KEY, "scrape_date")))
    pairs = daily.groupBy(*FLAT_KEY, "listing_number").agg(F.sum("cards").alias("cards"), F.max("at_once").alias("at_once"))
    of_flat, of_number = Window.partitionBy(*FLAT_KEY), Window.partitionBy("listing_number")
    return pairs.select(
        *FLAT_KEY, "listing_number", "cards",
        F.count(F.lit(1)).over(of_flat).alias("numbers_of_flat"),
        F.count(F.lit(1)).over(of_number).alias("flats_of_number"),
        F.max("at_once").over(of_flat).alias("numbers_at_once"),
    ).where("numbers_of_flat > 1 or flats_of_number > 1")


def listing_versions(bronze: DataFrame, links: DataFrame) -> DataFrame:
    """What each listing said and from when to when: one row per unbroken series of equal states.

    A listing's state on a day is its last complete card (largest page, then position).
    Days on which it wasn't seen don't end a version; values that come back start a new one.
    ``valid_to`` is the day before the next version, NULL for the newest.
    """
    complete = ~F.greatest(*[F.col(c).isNull() for c in schemas.SILVER_COLUMNS])
    # Incomplete cards give a NULL, which max ignores: a filter would parse every text twice.
    last = F.max(F.when(complete, F.struct(*CARD, F.struct(*schemas.SILVER_COLUMNS).alias("state"))))
    states = numbered_cards(bronze, links).groupBy("listing_number", "scrape_date").agg(last.alias("last")).where(
        "last is not null").select("listing_number", "scrape_date", "last.state")
    by_day = Window.partitionBy("listing_number").orderBy("scrape_date")
    begins = ~F.col("state").eqNullSafe(F.lag("state").over(by_day))
    versions = states.withColumn("begins", begins).withColumn("version", F.count_if("begins").over(by_day)).groupBy(
        "listing_number", "version").agg(
        F.min("scrape_date").alias("valid_from"), F.max("scrape_date").alias("last_seen"), F.any_value("state").alias("state"))
    following = F.lead("valid_from").over(Window.partitionBy("listing_number").orderBy("version"))
    return versions.select("listing_number", "valid_from", F.date_sub(following, 1).alias("valid_to"), "last_seen", "state.*")


def same_flat_listings(bronze: DataFrame, links: DataFrame) -> DataFrame:
    """Which listing numbers advertise one flat: ``flat_number`` is the smallest of them.

    Flats of one building often have equal area and rooms, but not equal fees (total cost
    less rent), and fees stay when the rent changes. So numbers belong together if address,
    area, rooms, bathrooms and fees agree and the ranges of rents asked meet. Each number
    counts by its commonest complete reading, so that a mistyped card changes nothing; one
    never read completely stands alone. ``at_once`` tells numbers offered alongside another
    of the flat, as by several agents, from flats listed anew.
    """
    price, total, area = (shown_number(c) for c in ("price", "total_price", "floor_size"))
    flat = [*FLAT_KEY, "fees"]
    cards = bronze.select(
        *CARD, "scrape_date", "address", area.alias("floor_size"), count_to_int("number_of_rooms").alias("number_of_rooms"),
        count_to_int("number_of_bathrooms").alias("number_of_bathrooms"), price.alias("price"), (total.cast("long") - price).alias("fees"))
    readings = cards.join(card_numbers(links), CARD).groupBy("listing_number", *flat).agg(
        F.count(F.lit(1)).alias("cards"), F.min("price").alias("low"), F.max("price").alias("high"),
        F.min("scrape_date").alias("first_seen"), F.max("scrape_date").alias("last_seen"))
    reading = F.struct(*flat, "low", "high")
    complete = ~F.greatest(*[F.col(c).isNull() for c in flat])
    numbers = readings.groupBy("listing_number").agg(
        F.max_by(reading, F.struct(complete, "cards", reading)).alias("reading"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")).select("*", "reading.*").drop("reading")
    alone = F.when(~complete, F.col("listing_number"))
    numbers = numbers.withColumn("alone", alone).withColumn("address", address_key("address"))
    alike = [*flat, "alone"]
    by_rent = Window.partitionBy(*alike).orderBy("low", "listing_number")
    reached = F.max("high").over(by_rent.rowsBetween(Window.unboundedPreceding, -1))
    grouped = numbers.withColumn("apart", F.coalesce(F.col("low") > reached, F.lit(False))).withColumn("group", F.count_if("apart").over(by_rent))
    one_flat = Window.partitionBy(*alike, "group")
    by_start = one_flat.orderBy("first_seen", "listing_number")
    earlier = F.max("last_seen").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    return grouped.select(
        "listing_number", F.min("listing_number").over(one_flat).alias("flat_number"),
        F.count(F.lit(1)).over(one_flat).alias("numbers_of_flat"), "first_seen", "last_seen",
        (F.coalesce(earlier >= F.col("first_seen"), F.lit(False))
         | F.coalesce(F.lead("first_seen").over(by_start) <= F.col("last_seen"), F.lit(False))).alias("at_once"))


# -- queries over a table folder ---------------------------------------------------

def identity_audit_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    tables = TableFolder(spark, folder)
    return identity_audit(tables.bronze_listings(), tables.listing_links())


def listing_versions_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    tables = TableFolder(spark, folder)
    return listing_versions(tables.bronze_listings(), tables.listing_links())


def same_flat_listings_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    tables = TableFolder(spark, folder)
    return same_flat_listings(tables.bronze_listings(), tables.listing_links())


# -- reference SQL (DuckDB) -------------------------------------------------------------

_FLAT = ", ".join(FLAT_KEY)

NUMBERED_CTES_SQL = f"""parsed AS ({PARSED_BRONZE_SQL}),
numbered AS (SELECT DISTINCT parsed.*, listing_number FROM parsed JOIN listing_links USING (page_id, card_index)
             WHERE listing_number IS NOT NULL)"""

IDENTITY_AUDIT_SQL = f"""WITH {NUMBERED_CTES_SQL},
cards AS (SELECT * FROM numbered WHERE price IS NOT NULL AND floor_size IS NOT NULL
          AND number_of_rooms IS NOT NULL AND number_of_bathrooms IS NOT NULL),
flats AS (SELECT {_FLAT}, count(DISTINCT listing_number) AS numbers_of_flat FROM cards GROUP BY ALL),
numbers AS (SELECT listing_number, count(DISTINCT ({_FLAT})) AS flats_of_number FROM cards GROUP BY ALL),
days AS (SELECT {_FLAT}, scrape_date, count(DISTINCT listing_number) AS n FROM cards GROUP BY ALL),
busiest AS (SELECT {_FLAT}, max(n) AS numbers_at_once FROM days GROUP BY ALL)
SELECT {_FLAT}, listing_number, count(*) AS cards, numbers_of_flat, flats_of_number, numbers_at_once
FROM cards JOIN flats USING ({_FLAT}) JOIN numbers USING (listing_number) JOIN busiest USING ({_FLAT})
WHERE numbers_of_flat > 1 OR flats_of_number > 1 GROUP BY ALL"""

# A version begins at a state that differs from the latest earlier one, and lasts until the next begins.
LISTING_VERSIONS_SQL = f"""WITH {NUMBERED_CTES_SQL},
states AS (SELECT listing_number, scrape_date, {_SIX} FROM numbered WHERE {_SIX_NOT_NULL}
           QUALIFY row_number() OVER (PARTITION BY listing_number, scrape_date ORDER BY page_id DESC, card_index DESC) = 1),
begun AS (SELECT * FROM states
          QUALIFY ({_SIX}) IS DISTINCT FROM lag(({_SIX})) OVER (PARTITION BY listing_number ORDER BY scrape_date)),
spans AS (SELECT *, lead(scrape_date) OVER (PARTITION BY listing_number ORDER BY scrape_date) AS next_from FROM begun)
SELECT v.listing_number, v.scrape_date AS valid_from, v.next_from - 1 AS valid_to,
       (SELECT max(s.scrape_date) FROM states s WHERE s.listing_number = v.listing_number
        AND (v.next_from IS NULL OR s.scrape_date < v.next_from)) AS last_seen,
       {", ".join("v." + c for c in schemas.SILVER_COLUMNS)}
FROM spans v"""
