"""The rental market over time: what is on offer now, for how long, and at which rent level."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlake import schemas
from rentlake.functions.parsing import neighborhood_of
from rentlake.operators import clean, enrich, outliers
from rentlake.plans.medallion import _NINE, _SIX, _SIX_NOT_NULL, ENRICHED_CTES_SQL, PARSED_BRONZE_SQL, cascade_ctes_sql
from rentlake.plans.reports import FLAT_KEY, flat_days, neighborhood_profile
from rentlake.runtime import materialize, run_folder
from rentlake.sources.tables import TableFolder

#: Days in which the collection visits every result page once.
CYCLE_DAYS = 7


def latest_offers(bronze: DataFrame, cycle_days: int = CYCLE_DAYS) -> DataFrame:
    """Silver rows of the flats still on offer, as shown on the last day each was seen, with ``last_seen``.

    On offer are flats seen in the last ``cycle_days`` days of ``bronze``. Several offers
    of one flat on its last day all stay.
    """
    parsed = clean.parse_listings(bronze, keep=("scrape_date",))
    missing = F.max(F.greatest(*[F.col(c).isNull() for c in schemas.SILVER_COLUMNS])).alias("missing")
    offers = parsed.groupBy(*schemas.SILVER_COLUMNS).agg(F.max("scrape_date").alias("seen"), missing).where("not missing")
    last = F.max("seen").over(Window.partitionBy(*FLAT_KEY))  # a row for each rent ever asked for the flat
    end = bronze.agg(F.max("scrape_date")).first()[0]
    return offers.withColumn("last_seen", last).where(
        (F.col("seen") == F.col("last_seen")) & (F.col("last_seen") > F.date_sub(F.lit(end), cycle_days))).select(*schemas.SILVER_COLUMNS, "last_seen")


def current_market(bronze: DataFrame, gazetteer: DataFrame, cycle_days: int = CYCLE_DAYS) -> DataFrame:
    """Gold of the flats still on offer, outliers judged among these alone, with ``last_seen``."""
    located = enrich.with_neighborhood(enrich.geocode_lookup(latest_offers(bronze, cycle_days), enrich.first_answers(gazetteer)))
    columns = [*schemas.GOLD_COLUMNS, "last_seen"]
    offers = materialize(located.select(columns).na.drop("any"), run_folder(bronze.sparkSession, "current-market"))
    return outliers.zscore_cascade(offers).kept.select(columns)


def time_on_market(bronze: DataFrame, cycle_days: int = CYCLE_DAYS) -> DataFrame:
    """Per neighborhood how many days half of the flats stay on offer, by the product-limit estimate.

    Flats seen in the first ``cycle_days`` days are left out, as their start is unknown;
    those seen in the last are still listed and count as long as they are known to last.
    ``median_days`` is NULL where more than half outlast every withdrawal. Flats are
    counted per length first, so a window holds no more rows than the history has days.
    """
    first, last = bronze.agg(F.min("scrape_date"), F.max("scrape_date")).first()
    spans = flat_days(bronze).groupBy(*FLAT_KEY).agg(F.min("scrape_date").alias("since"), F.max("scrape_date").alias("until"))
    lengths = spans.withColumn("neighborhood", neighborhood_of("address")).where(
        F.col("neighborhood").isNotNull() & (F.col("since") >= F.date_add(F.lit(first), cycle_days))
    ).groupBy("neighborhood", (F.datediff("until", "since") + 1).alias("days")).agg(
        F.count(F.lit(1)).alias("flats"), F.count_if(F.col("until") <= F.date_sub(F.lit(last), cycle_days)).alias("withdrawn"))
    by_length = Window.partitionBy("neighborhood").orderBy("days")
    at_risk = F.sum("flats").over(by_length.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    lasting = lengths.withColumn("stay", 1 - F.col("withdrawn") / at_risk).withColumn(
        "share", F.product("stay").over(by_length.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return lasting.groupBy("neighborhood").agg(
        F.sum("flats").alias("flats"), F.sum("withdrawn").alias("withdrawn"),
        F.min(F.when(F.col("share") <= 0.5 + 1e-9, F.col("days"))).alias("median_days"))


def neighborhood_rent_index(bronze: DataFrame) -> DataFrame:
    """Per neighborhood and month the rents of the flats also offered in the month before, as a chained index.

    ``change`` is the geometric mean of their rents against that month's; ``rent_index``
    chains the changes from 100, so other flats coming or going don't move it. A flat's
    rent in a month is the mean of its distinct offers per day. Offers without a rent, or
    with one above the total cost that includes it, are left out.
    """
    offers = clean.distinct_complete(clean.parse_listings(bronze, keep=("scrape_date",)), ["scrape_date", *schemas.SILVER_COLUMNS])
    offers = offers.where("price > 0 and price <= total_price")
    monthly = offers.groupBy(*FLAT_KEY, F.trunc("scrape_date", "month").alias("month")).agg(F.avg("price").alias("rent"))
    by_flat = Window.partitionBy(*FLAT_KEY).orderBy("month")
    before = F.when(F.lag("month").over(by_flat) == F.add_months("month", -1), F.lag("rent").over(by_flat))
    matched = monthly.withColumn("before", before).withColumn("neighborhood", neighborhood_of("address")).where(
        "before is not null and neighborhood is not null")
    changes = matched.groupBy("neighborhood", "month").agg(
        F.count(F.lit(1)).alias("matched_flats"), F.exp(F.avg(F.log(F.col("rent") / F.col("before")))).alias("change"))
    so_far = Window.partitionBy("neighborhood").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.withColumn("rent_index", 100 * F.product("change").over(so_far))


def dashboard_history(bronze: DataFrame, gazetteer: DataFrame, threshold: float = 3.0) -> DataFrame:
    """The neighborhood profile as it stood at the end of each month, from what had been collected by then.

    A listing belongs to its first month and all later ones; outliers are judged for each
    month on its own. Listings are located and stored once, with the months that still show
    them, so each outlier step is one pass for all months. Only its statistics, one row per
    month, come to the driver.
    """
    months = sorted(r[0] for r in bronze.select(F.trunc("scrape_date", "month")).distinct().collect())
    parsed = clean.parse_listings(bronze, keep=("scrape_date",))
    missing = F.max(F.greatest(*[F.col(c).isNull() for c in schemas.SILVER_COLUMNS])).alias("missing")
    listings = parsed.groupBy(*schemas.SILVER_COLUMNS).agg(F.trunc(F.min("scrape_date"), "month").alias("since"), missing).where("not missing").drop("missing")
    located = enrich.with_neighborhood(enrich.geocode_lookup(listings, enrich.first_answers(gazetteer)))
    stored = materialize(located.select(*schemas.GOLD_COLUMNS, "since").na.drop("any"), run_folder(bronze.sparkSession, "dashboard-history"))
    shown = _months_where(months, lambda month: F.col("since") <= F.lit(month))
    current = stored.withColumn("months", shown)
    for column in schemas.OUTLIER_COLUMNS:
        rows = current.select(F.explode("months").alias("month"), column).groupBy("month").agg(
            F.count(column).alias("n"), F.avg(column).alias("mean"), outliers.spread_of(column).alias("sd")).collect()
        steps = {r["month"]: outliers.Moments(column, r["n"], r["mean"], r["sd"]) for r in rows}
        kept = _months_where(sorted(steps), lambda month: outliers.keep_predicate(column, steps[month], threshold))
        current = current.withColumn("months", F.array_intersect("months", kept))
    return neighborhood_profile(current.withColumn("month", F.explode("months")), by=("month",))


def _months_where(months: list[dt.date], holds: Callable[[dt.date], Column]) -> Column:
    """The months for which a condition on the row holds, as an array."""
    return F.array_compact(F.array(F.lit(None).cast("date"), *[F.when(holds(month), F.lit(month)) for month in months]))


# -- queries over a table folder ---------------------------------------------------

def dashboard_history_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    tables = TableFolder(spark, folder)
    return dashboard_history(tables.bronze_listings(), tables.gazetteer())


def current_market_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    tables = TableFolder(spark, folder)
    return current_market(tables.bronze_listings(), tables.gazetteer())


def time_on_market_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return time_on_market(TableFolder(spark, folder).bronze_listings())


def neighborhood_rent_index_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return neighborhood_rent_index(TableFolder(spark, folder).bronze_listings())


# -- reference SQL (DuckDB) -------------------------------------------------------------

_FLAT = "address, floor_size, number_of_rooms, number_of_bathrooms"

CURRENT_MARKET_SQL = f"""WITH parsed AS ({PARSED_BRONZE_SQL}),
complete AS (SELECT * FROM parsed WHERE {_SIX_NOT_NULL}),
flats AS (SELECT {_FLAT}, max(scrape_date) AS last_seen FROM complete GROUP BY ALL),
offers AS (SELECT DISTINCT {_SIX}, last_seen FROM complete JOIN flats USING ({_FLAT})
           WHERE scrape_date = last_seen AND last_seen > (SELECT max(scrape_date) FROM bronze_listings) - 7),
best AS (SELECT address, arg_min(struct_pack(a := latitude, b := longitude), result_rank) AS spot FROM gazetteer GROUP BY address),
enriched AS (SELECT {_SIX}, spot.a AS latitude, spot.b AS longitude, string_split(address, ',')[2] AS neighborhood, last_seen
             FROM offers JOIN best USING (address)
             WHERE spot.a IS NOT NULL AND spot.b IS NOT NULL AND NOT isnan(spot.a) AND NOT isnan(spot.b)
               AND len(string_split(address, ',')) > 1),
{cascade_ctes_sql("enriched", schemas.OUTLIER_COLUMNS)}
SELECT {_NINE}, last_seen FROM step_out"""

TIME_ON_MARKET_SQL = f"""WITH parsed AS ({PARSED_BRONZE_SQL}),
days AS (SELECT min(scrape_date) AS first, max(scrape_date) AS last FROM bronze_listings),
flats AS (
  SELECT {_FLAT}, string_split(address, ',')[2] AS neighborhood, min(scrape_date) AS since, max(scrape_date) AS until
  FROM parsed WHERE price IS NOT NULL AND floor_size IS NOT NULL AND number_of_rooms IS NOT NULL AND number_of_bathrooms IS NOT NULL
  GROUP BY ALL),
known AS (SELECT neighborhood, until - since + 1 AS length, until <= last - 7 AS withdrawn
          FROM flats, days WHERE neighborhood IS NOT NULL AND since >= first + 7),
steps AS (SELECT a.neighborhood, a.length,
                 1 - count(*) FILTER (b.length = a.length AND b.withdrawn) / count(*) AS stay
          FROM (SELECT DISTINCT neighborhood, length FROM known) a
          JOIN known b ON a.neighborhood = b.neighborhood AND b.length >= a.length GROUP BY ALL),
shares AS (SELECT a.neighborhood, a.length, product(b.stay) AS share FROM steps a
           JOIN steps b ON a.neighborhood = b.neighborhood AND b.length <= a.length GROUP BY ALL),
medians AS (SELECT neighborhood, min(length) AS median_days FROM shares WHERE share <= 0.5 + 1e-9 GROUP BY neighborhood)
SELECT neighborhood, count(*) AS flats, count(*) FILTER (withdrawn) AS withdrawn, CAST(any_value(median_days) AS INTEGER) AS median_days
FROM known LEFT JOIN medians USING (neighborhood) GROUP BY neighborhood"""

NEIGHBORHOOD_RENT_INDEX_SQL = f"""WITH parsed AS ({PARSED_BRONZE_SQL}),
offers AS (SELECT DISTINCT scrape_date, {_SIX} FROM parsed WHERE {_SIX_NOT_NULL} AND price > 0 AND price <= total_price),
monthly AS (SELECT {_FLAT}, CAST(date_trunc('month', scrape_date) AS DATE) AS month, avg(price) AS rent FROM offers GROUP BY ALL),
changes AS (
  SELECT string_split(address, ',')[2] AS neighborhood, a.month, count(*) AS matched_flats, exp(avg(ln(a.rent / b.rent))) AS change
  FROM monthly a JOIN (SELECT * REPLACE (CAST(month + INTERVAL 1 MONTH AS DATE) AS month) FROM monthly) b USING ({_FLAT}, month)
  WHERE len(string_split(address, ',')) > 1 GROUP BY ALL)
SELECT a.neighborhood, a.month, any_value(a.matched_flats) AS matched_flats, any_value(a.change) AS change,
       100 * product(b.change) AS rent_index
FROM changes a JOIN changes b ON a.neighborhood = b.neighborhood AND b.month <= a.month GROUP BY a.neighborhood, a.month"""

# Each month's listings are marked with it; every outlier step then takes its statistics per month.
DASHBOARD_HISTORY_SQL = f"""WITH {ENRICHED_CTES_SQL},
months AS (SELECT DISTINCT CAST(date_trunc('month', scrape_date) AS DATE) AS month FROM bronze_listings),
known AS (SELECT DISTINCT month, {_SIX} FROM parsed JOIN months ON date_trunc('month', scrape_date) <= month WHERE {_SIX_NOT_NULL}),
kept0 AS (SELECT * FROM known JOIN enriched USING ({_SIX})),
""" + ",\n".join(
    f"kept{i + 1} AS (SELECT * FROM kept{i} WINDOW m AS (PARTITION BY month) "
    f"QUALIFY abs(({c} - avg({c}) OVER m) / nullif(stddev_samp({c}) OVER m, 0)) <= 3)"
    for i, c in enumerate(schemas.OUTLIER_COLUMNS)) + """
SELECT month, neighborhood, count(*) AS listings, avg(price) AS avg_price, avg(total_price) AS avg_total_price,
       avg(floor_size) AS avg_floor_size, avg(number_of_rooms) AS avg_rooms, avg(number_of_bathrooms) AS avg_bathrooms
FROM kept4 GROUP BY month, neighborhood"""
