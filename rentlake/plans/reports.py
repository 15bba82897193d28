"""Reports on gold listings and on the bronze snapshot history.

The reports are grouped aggregations whose aggregates are algebraic (count,
sum, avg, min/max, min_by/max_by, regression sums, quantile sketches), so
Spark combines them map-side before the shuffle: a neighborhood or address
holding a third of all rows still reaches the reducer as one partial row
per input partition. The two windows (ranking, rent changes) run over
already-aggregated rows whose number per window is bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlake import schemas
from rentlake.functions.parsing import neighborhood_of, parsed_listing_columns, week_start
from rentlake.operators import clean
from rentlake.plans.medallion import (
    GOLD_CTES_SQL,
    PARSED_BRONZE_SQL,
    gold_of,
)
from rentlake.runtime import materialize, run_folder
from rentlake.sources.tables import TableFolder

# -- reports on gold -----------------------------------------------------------------


def neighborhood_profile(gold: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The average apartment of each neighborhood (exact neighborhood values), per value of ``by``."""
    return gold.groupBy(*by, "neighborhood").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("price").alias("avg_price"),
        F.avg("total_price").alias("avg_total_price"),
        F.avg("floor_size").alias("avg_floor_size"),
        F.avg("number_of_rooms").alias("avg_rooms"),
        F.avg("number_of_bathrooms").alias("avg_bathrooms"),
    )


def busiest_neighborhood(gold: DataFrame) -> str | None:
    """The neighborhood with the most rows; ties go to the smallest value."""
    top = (
        gold.groupBy("neighborhood").count()
        .orderBy(F.col("count").desc(), F.col("neighborhood").asc()).limit(1).collect()
    )
    return top[0]["neighborhood"] if top else None


def neighborhood_detail(gold: DataFrame, name: str | None = None) -> DataFrame:
    """All gold rows of one neighborhood, matched exactly (default: the busiest)."""
    if name is None:
        name = busiest_neighborhood(gold)
    return gold.where(F.col("neighborhood") == F.lit(name))


def neighborhood_price_per_m2(gold: DataFrame) -> DataFrame:
    """Rent and total cost per square metre: exact sums divided, NULL on zero area."""
    area = F.sum("floor_size")
    return gold.groupBy("neighborhood").agg(
        F.count(F.lit(1)).alias("listings"),
        F.try_divide(F.sum("price").cast("double"), area.cast("double")).alias("rent_per_m2"),
        F.try_divide(F.sum("total_price").cast("double"), area.cast("double")).alias("total_per_m2"),
    )


def neighborhood_rank(gold: DataFrame, k: int = 10, min_listings: int = 30) -> DataFrame:
    """Neighborhoods with at least ``min_listings`` rows ranked by mean rent.

    rent_rank is 1 + the number of considered neighborhoods with a strictly
    higher mean, and every neighborhood with rent_rank <= k is returned, so
    ties at the boundary are all kept. The k-th highest mean is found with a
    distributed top-k; only neighborhoods at or above it are ranked, so the
    final window never holds more than k rows plus ties.
    """
    considered = (
        gold.groupBy("neighborhood")
        .agg(F.count(F.lit(1)).alias("listings"), F.avg("price").alias("avg_price"))
        .where(F.col("listings") >= min_listings)
    )
    top = considered.orderBy(F.col("avg_price").desc()).limit(k).select("avg_price").collect()
    if not top:
        return considered.select(F.lit(None).cast("int").alias("rent_rank"), "neighborhood",
                                 "listings", "avg_price").limit(0)
    cutoff = top[-1]["avg_price"]
    leaders = considered.where(F.col("avg_price") >= F.lit(cutoff))
    ranked = leaders.withColumn(
        "rent_rank", F.rank().over(Window.orderBy(F.col("avg_price").desc())).cast("int"))
    return ranked.select("rent_rank", "neighborhood", "listings", "avg_price")


def room_mix(gold: DataFrame) -> DataFrame:
    """Listings per (neighborhood, rooms) and their share of the neighborhood."""
    pairs = gold.groupBy("neighborhood", "number_of_rooms").agg(F.count(F.lit(1)).alias("listings"))
    totals = pairs.groupBy("neighborhood").agg(F.sum("listings").alias("neighborhood_listings"))
    return pairs.join(totals, "neighborhood").select(
        "neighborhood", "number_of_rooms", "listings",
        (F.col("listings") / F.col("neighborhood_listings")).alias("share"),
    )


def neighborhood_rent_quantiles(gold: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate rent quartiles per neighborhood from mergeable quantile sketches.

    With ``accuracy`` a, each quartile's rank error is at most n / a, and
    groups smaller than a get the exact value at position ceil(q * n).
    """
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    per = gold.groupBy("neighborhood").agg(F.count(F.lit(1)).alias("listings"), q.alias("q"))
    return per.select(
        "neighborhood", "listings",
        F.col("q")[0].cast("int").alias("p25"),
        F.col("q")[1].cast("int").alias("p50"),
        F.col("q")[2].cast("int").alias("p75"),
    )


def rent_floor_regression(gold: DataFrame, min_rows: int = 3) -> DataFrame:
    """Least-squares line price = intercept + slope * floor_size per neighborhood.

    Only neighborhoods with at least ``min_rows`` rows and two distinct floor
    sizes; r2 is NULL when the rent is constant.
    """
    per = gold.groupBy("neighborhood").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("floor_size").alias("min_floor"),
        F.max("floor_size").alias("max_floor"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.regr_slope("price", "floor_size").alias("slope"),
        F.regr_intercept("price", "floor_size").alias("intercept"),
        F.regr_r2("price", "floor_size").alias("r2"),
    )
    return per.where((F.col("n") >= min_rows) & (F.col("min_floor") < F.col("max_floor"))).select(
        "neighborhood", "n", "slope", "intercept",
        F.when(F.col("min_price") < F.col("max_price"), F.col("r2")).alias("r2"),
    )


# -- reports on the bronze history ---------------------------------------------------


def daily_listings(bronze: DataFrame) -> DataFrame:
    """Distinct complete parsed listings per snapshot day (scrape_date + six columns)."""
    parsed = clean.parse_listings(bronze, keep=("scrape_date",))
    return clean.distinct_complete(parsed, ["scrape_date", *schemas.SILVER_COLUMNS])


def rent_trend_by_day(bronze: DataFrame) -> DataFrame:
    """Per day: distinct complete listings seen and their mean rent, total cost and area."""
    return daily_listings(bronze).groupBy("scrape_date").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("price").alias("avg_price"),
        F.avg("total_price").alias("avg_total_price"),
        F.avg("floor_size").alias("avg_floor_size"),
    )


def neighborhood_rent_trend(bronze: DataFrame) -> DataFrame:
    """Weekly mean rent per neighborhood; a flat seen on several days of a week counts once."""
    parsed = clean.parse_listings(bronze, keep=(week_start("scrape_date").alias("week_start"),))
    weekly = (
        clean.distinct_complete(parsed, ["week_start", *schemas.SILVER_COLUMNS])
        .withColumn("neighborhood", neighborhood_of("address"))
        .where(F.col("neighborhood").isNotNull())
    )
    return weekly.groupBy("neighborhood", "week_start").agg(
        F.count(F.lit(1)).alias("listings"), F.avg("price").alias("avg_price"))


FLAT_KEY = ["address", "floor_size", "number_of_rooms", "number_of_bathrooms"]


def listing_history(bronze: DataFrame) -> DataFrame:
    """Per recognisable flat: first and last day seen, days seen and how its rent moved.

    A flat is one (address, floor_size, rooms, bathrooms). The history is
    first reduced to one row per flat and day (largest and smallest rent that
    day), then to one row per flat; last_price is the largest rent on the
    last day, taken with ``max_by`` over the day.
    """
    days = flat_days(bronze)
    per = days.groupBy(*FLAT_KEY).agg(
        F.min("scrape_date").alias("first_seen"),
        F.max("scrape_date").alias("last_seen"),
        F.count(F.lit(1)).cast("int").alias("days_seen"),
        F.min("min_price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.max_by("price", "scrape_date").alias("last_price"),
    )
    return per.select(*FLAT_KEY, "first_seen", "last_seen", "days_seen", "min_price", "max_price",
                      "last_price")


def flat_days(bronze: DataFrame) -> DataFrame:
    """One row per (flat, day): the largest (``price``) and smallest rent shown that day.

    Rows without a rent or with an incomplete flat key do not count. Both
    checks are aggregates (``max``/``min`` skip NULL rents; key completeness
    is the same for the whole group), so the texts are parsed once per row.
    """
    parsed = clean.parse_listings(bronze, keep=("scrape_date",)).drop("total_price")
    key_flags = [F.col(c).isNull() for c in FLAT_KEY[1:]]
    per_day = parsed.groupBy(*FLAT_KEY, "scrape_date").agg(
        F.max("price").alias("price"), F.min("price").alias("min_price"),
        F.max(F.greatest(*key_flags)).alias("_incomplete"))
    return per_day.where(~F.col("_incomplete") & F.col("price").isNotNull()).drop("_incomplete")


def listing_churn(bronze: DataFrame) -> DataFrame:
    """Per snapshot day: flats seen, flats seen for the first time, flats seen for the last time.

    last_seen_flats is NULL on the latest day, whose successors are unknown.
    Flats are those of ``listing_history``. The per-(flat, day) table is stored
    once in the shared folder, so finding the latest day and building the
    report do not both scan the bronze history.
    """
    days = materialize(flat_days(bronze), run_folder(bronze.sparkSession, "flat-days"))
    spans = days.groupBy(*FLAT_KEY).agg(F.min("scrape_date").alias("first_seen"),
                                        F.max("scrape_date").alias("last_seen"))
    seen = days.groupBy("scrape_date").agg(F.count(F.lit(1)).alias("flats"))
    first = spans.groupBy(F.col("first_seen").alias("scrape_date")).agg(F.count(F.lit(1)).alias("new_flats"))
    last = spans.groupBy(F.col("last_seen").alias("scrape_date")).agg(F.count(F.lit(1)).alias("gone"))
    latest = seen.agg(F.max("scrape_date")).first()[0]
    joined = seen.join(first, "scrape_date", "left").join(last, "scrape_date", "left")
    return joined.select(
        "scrape_date", "flats",
        F.coalesce("new_flats", F.lit(0)).alias("new_flats"),
        F.when(F.col("scrape_date") < F.lit(latest), F.coalesce("gone", F.lit(0))).alias("last_seen_flats"),
    )


def rent_change_events(bronze: DataFrame) -> DataFrame:
    """Each day a flat's rent differs from the rent at its previous sighting.

    The rent of a flat on a day is the largest shown that day. The window runs
    per flat over its days only, so its size is bounded by the history length.
    """
    days = flat_days(bronze).drop("min_price")
    by_flat = Window.partitionBy(*FLAT_KEY).orderBy("scrape_date")
    paired = days.select(
        *FLAT_KEY, "scrape_date", "price",
        F.lag("scrape_date").over(by_flat).alias("previous_date"),
        F.lag("price").over(by_flat).alias("previous_price"),
    )
    return paired.where(F.col("previous_price").isNotNull() & (F.col("price") != F.col("previous_price"))) \
        .select(*FLAT_KEY, "scrape_date", "previous_date", "previous_price", "price")


def daily_distinct_addresses_approx(bronze: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows per day and a HyperLogLog++ estimate of distinct non-empty addresses."""
    address = F.when(F.col("address") != "", F.col("address"))
    return bronze.groupBy("scrape_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(address, rsd).alias("approx_addresses"),
    )


# Report column suffixes for the two count fields.
SHORT_NAMES = {"number_of_rooms": "rooms", "number_of_bathrooms": "bathrooms"}


def bronze_quality_report(bronze: DataFrame) -> DataFrame:
    """Per day: rows, exact repeats, parse failures per field, missing address or neighborhood.

    One aggregation over all nine columns counts the copies of each distinct
    row (combined map-side); fields are then parsed once per distinct row and
    every count is weighted by its copies, so bronze is scanned and shuffled
    once and repeats are parsed once.
    """
    columns = [f.name for f in schemas.BRONZE.fields]
    distinct = bronze.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    parsed = distinct.select(
        "scrape_date", "copies",
        *[c.alias(f"parsed_{name}") for c, name in zip(parsed_listing_columns(), schemas.SILVER_COLUMNS)],
    )

    def weighted(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("copies"))), F.lit(0)).cast("long")

    per_day = parsed.groupBy("scrape_date").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        *[weighted(F.col(f"parsed_{c}").isNull()).alias(f"bad_{SHORT_NAMES.get(c, c)}")
          for c in schemas.NUMERIC_COLUMNS],
        weighted(F.col("parsed_address") == "").alias("empty_address"),
        weighted(~F.col("parsed_address").contains(",")).alias("no_neighborhood"),
    )
    return per_day.select(
        "scrape_date", F.col("rows").cast("long").alias("rows"),
        (F.col("rows") - F.col("distinct_rows")).cast("long").alias("repeated_rows"),
        "bad_price", "bad_total_price", "bad_floor_size", "bad_rooms", "bad_bathrooms",
        "empty_address", "no_neighborhood",
    )


def address_variants(bronze: DataFrame) -> DataFrame:
    """Address keys (NFC, lower case, white space collapsed) spelled in several ways.

    Rows are counted per raw address first (a partial aggregation), so the
    Python normalisation runs once per distinct address, not once per row.
    """
    from rentlake.functions.text import address_key

    per_address = bronze.where(F.col("address") != "").groupBy("address").agg(
        F.count(F.lit(1)).alias("rows"))
    keyed = per_address.withColumn("address_key", address_key("address"))
    return (
        keyed.groupBy("address_key")
        .agg(F.count(F.lit(1)).cast("int").alias("variants"), F.sum("rows").alias("rows"))
        .where(F.col("variants") >= 2)
    )


# -- queries over a table folder -------------------------------------------------------


def _gold_report(report):
    def query(spark: SparkSession, folder: str) -> DataFrame:
        return report(gold_of(spark, folder))

    query.__name__ = f"{report.__name__}_from_tables"
    query.__doc__ = f"{report.__doc__.splitlines()[0]} Computed over the folder's gold."
    return query


def _bronze_report(report):
    def query(spark: SparkSession, folder: str) -> DataFrame:
        return report(TableFolder(spark, folder).bronze_listings())

    query.__name__ = f"{report.__name__}_from_tables"
    query.__doc__ = f"{report.__doc__.splitlines()[0]} Computed over the folder's bronze table."
    return query


neighborhood_profile_from_tables = _gold_report(neighborhood_profile)
neighborhood_detail_from_tables = _gold_report(neighborhood_detail)
neighborhood_price_per_m2_from_tables = _gold_report(neighborhood_price_per_m2)
neighborhood_rank_from_tables = _gold_report(neighborhood_rank)
room_mix_from_tables = _gold_report(room_mix)
neighborhood_rent_quantiles_from_tables = _gold_report(neighborhood_rent_quantiles)
rent_floor_regression_from_tables = _gold_report(rent_floor_regression)
rent_trend_by_day_from_tables = _bronze_report(rent_trend_by_day)
neighborhood_rent_trend_from_tables = _bronze_report(neighborhood_rent_trend)
listing_history_from_tables = _bronze_report(listing_history)
daily_distinct_addresses_approx_from_tables = _bronze_report(daily_distinct_addresses_approx)
listing_churn_from_tables = _bronze_report(listing_churn)
rent_change_events_from_tables = _bronze_report(rent_change_events)
bronze_quality_report_from_tables = _bronze_report(bronze_quality_report)
address_variants_from_tables = _bronze_report(address_variants)


# -- reference SQL (DuckDB) -------------------------------------------------------------

NEIGHBORHOOD_PROFILE_SQL = f"""WITH {GOLD_CTES_SQL}
SELECT neighborhood, count(*) AS listings, avg(price) AS avg_price,
       avg(total_price) AS avg_total_price, avg(floor_size) AS avg_floor_size,
       avg(number_of_rooms) AS avg_rooms, avg(number_of_bathrooms) AS avg_bathrooms
FROM gold GROUP BY neighborhood"""

NEIGHBORHOOD_DETAIL_SQL = f"""WITH {GOLD_CTES_SQL},
top AS (SELECT neighborhood FROM gold GROUP BY neighborhood
        ORDER BY count(*) DESC, neighborhood ASC LIMIT 1)
SELECT g.* FROM gold g JOIN top USING (neighborhood)"""

NEIGHBORHOOD_PRICE_PER_M2_SQL = f"""WITH {GOLD_CTES_SQL}
SELECT neighborhood, count(*) AS listings,
       CAST(sum(price) AS DOUBLE) / nullif(CAST(sum(floor_size) AS DOUBLE), 0) AS rent_per_m2,
       CAST(sum(total_price) AS DOUBLE) / nullif(CAST(sum(floor_size) AS DOUBLE), 0) AS total_per_m2
FROM gold GROUP BY neighborhood"""

NEIGHBORHOOD_RANK_SQL = f"""WITH {GOLD_CTES_SQL},
considered AS (SELECT neighborhood, count(*) AS listings, avg(price) AS avg_price
               FROM gold GROUP BY neighborhood HAVING count(*) >= 30),
ranked AS (SELECT CAST(rank() OVER (ORDER BY avg_price DESC) AS INTEGER) AS rent_rank,
                  neighborhood, listings, avg_price FROM considered)
SELECT * FROM ranked WHERE rent_rank <= 10"""

ROOM_MIX_SQL = f"""WITH {GOLD_CTES_SQL}
SELECT neighborhood, number_of_rooms, count(*) AS listings,
       count(*) / sum(count(*)) OVER (PARTITION BY neighborhood) AS share
FROM gold GROUP BY neighborhood, number_of_rooms"""

RENT_FLOOR_REGRESSION_SQL = f"""WITH {GOLD_CTES_SQL}
SELECT neighborhood, count(*) AS n, regr_slope(price, floor_size) AS slope,
       regr_intercept(price, floor_size) AS intercept,
       CASE WHEN min(price) < max(price) THEN regr_r2(price, floor_size) END AS r2
FROM gold GROUP BY neighborhood
HAVING count(*) >= 3 AND min(floor_size) < max(floor_size)"""

_DAILY_CTES_SQL = f"""parsed AS ({PARSED_BRONZE_SQL}),
daily AS (SELECT DISTINCT scrape_date, price, total_price, address, floor_size,
                 number_of_rooms, number_of_bathrooms FROM parsed
          WHERE price IS NOT NULL AND total_price IS NOT NULL AND address IS NOT NULL
            AND floor_size IS NOT NULL AND number_of_rooms IS NOT NULL
            AND number_of_bathrooms IS NOT NULL)"""

RENT_TREND_BY_DAY_SQL = f"""WITH {_DAILY_CTES_SQL}
SELECT scrape_date, count(*) AS listings, avg(price) AS avg_price,
       avg(total_price) AS avg_total_price, avg(floor_size) AS avg_floor_size
FROM daily GROUP BY scrape_date"""

NEIGHBORHOOD_RENT_TREND_SQL = f"""WITH {_DAILY_CTES_SQL},
weekly AS (SELECT DISTINCT CAST(date_trunc('week', scrape_date) AS DATE) AS week_start,
                  price, total_price, address, floor_size, number_of_rooms, number_of_bathrooms
           FROM daily)
SELECT string_split(address, ',')[2] AS neighborhood, week_start, count(*) AS listings,
       avg(price) AS avg_price
FROM weekly WHERE string_split(address, ',')[2] IS NOT NULL
GROUP BY string_split(address, ',')[2], week_start"""

LISTING_HISTORY_SQL = f"""WITH parsed AS ({PARSED_BRONZE_SQL}),
rows AS (SELECT * FROM parsed WHERE price IS NOT NULL AND floor_size IS NOT NULL
         AND number_of_rooms IS NOT NULL AND number_of_bathrooms IS NOT NULL)
SELECT address, floor_size, number_of_rooms, number_of_bathrooms,
       min(scrape_date) AS first_seen, max(scrape_date) AS last_seen,
       CAST(count(DISTINCT scrape_date) AS INTEGER) AS days_seen,
       min(price) AS min_price, max(price) AS max_price,
       max(price) FILTER (WHERE scrape_date = last_day) AS last_price
FROM (SELECT *, max(scrape_date) OVER (PARTITION BY address, floor_size, number_of_rooms,
                                       number_of_bathrooms) AS last_day FROM rows)
GROUP BY address, floor_size, number_of_rooms, number_of_bathrooms"""

BRONZE_QUALITY_REPORT_SQL = f"""WITH parsed AS ({PARSED_BRONZE_SQL}),
counts AS (
  SELECT scrape_date, count(*) AS rows,
         count(*) FILTER (WHERE price IS NULL) AS bad_price,
         count(*) FILTER (WHERE total_price IS NULL) AS bad_total_price,
         count(*) FILTER (WHERE floor_size IS NULL) AS bad_floor_size,
         count(*) FILTER (WHERE number_of_rooms IS NULL) AS bad_rooms,
         count(*) FILTER (WHERE number_of_bathrooms IS NULL) AS bad_bathrooms,
         count(*) FILTER (WHERE address = '') AS empty_address,
         count(*) FILTER (WHERE NOT contains(address, ',')) AS no_neighborhood
  FROM parsed GROUP BY scrape_date),
distinct_rows AS (SELECT scrape_date, count(*) AS distinct_rows
                  FROM (SELECT DISTINCT * FROM bronze_listings) GROUP BY scrape_date)
SELECT c.scrape_date, c.rows, c.rows - d.distinct_rows AS repeated_rows, c.bad_price,
       c.bad_total_price, c.bad_floor_size, c.bad_rooms, c.bad_bathrooms, c.empty_address,
       c.no_neighborhood
FROM counts c JOIN distinct_rows d USING (scrape_date)"""

_FLAT_DAYS_SQL = f"""parsed AS ({PARSED_BRONZE_SQL}),
flat_days AS (
  SELECT address, floor_size, number_of_rooms, number_of_bathrooms, scrape_date, max(price) AS price
  FROM parsed WHERE price IS NOT NULL AND floor_size IS NOT NULL AND number_of_rooms IS NOT NULL
    AND number_of_bathrooms IS NOT NULL
  GROUP BY address, floor_size, number_of_rooms, number_of_bathrooms, scrape_date)"""

LISTING_CHURN_SQL = f"""WITH {_FLAT_DAYS_SQL},
spans AS (SELECT min(scrape_date) AS first_seen, max(scrape_date) AS last_seen FROM flat_days
          GROUP BY address, floor_size, number_of_rooms, number_of_bathrooms),
seen AS (SELECT scrape_date, count(*) AS flats FROM flat_days GROUP BY scrape_date),
first AS (SELECT first_seen AS scrape_date, count(*) AS n FROM spans GROUP BY first_seen),
last AS (SELECT last_seen AS scrape_date, count(*) AS n FROM spans GROUP BY last_seen)
SELECT s.scrape_date, s.flats, coalesce(f.n, 0) AS new_flats,
       CASE WHEN s.scrape_date < (SELECT max(scrape_date) FROM seen) THEN coalesce(l.n, 0) END
         AS last_seen_flats
FROM seen s LEFT JOIN first f USING (scrape_date) LEFT JOIN last l USING (scrape_date)"""

RENT_CHANGE_EVENTS_SQL = f"""WITH {_FLAT_DAYS_SQL},
paired AS (
  SELECT *, lag(scrape_date) OVER w AS previous_date, lag(price) OVER w AS previous_price
  FROM flat_days
  WINDOW w AS (PARTITION BY address, floor_size, number_of_rooms, number_of_bathrooms ORDER BY scrape_date))
SELECT address, floor_size, number_of_rooms, number_of_bathrooms, scrape_date, previous_date,
       previous_price, price
FROM paired WHERE previous_price IS NOT NULL AND price <> previous_price"""

NEIGHBORHOOD_RENT_QUANTILES_SQL = f"""WITH {GOLD_CTES_SQL},
ranked AS (
  SELECT neighborhood, price,
         row_number() OVER (PARTITION BY neighborhood ORDER BY price) AS pos,
         count(*) OVER (PARTITION BY neighborhood) AS n
  FROM gold)
SELECT neighborhood, n AS listings,
       max(price) FILTER (WHERE pos = CAST(ceil(0.25 * n) AS BIGINT)) AS p25,
       max(price) FILTER (WHERE pos = CAST(ceil(0.5 * n) AS BIGINT)) AS p50,
       max(price) FILTER (WHERE pos = CAST(ceil(0.75 * n) AS BIGINT)) AS p75
FROM ranked GROUP BY neighborhood, n"""

ADDRESS_VARIANTS_SQL = """
WITH per_address AS (
  SELECT address, count(*) AS rows FROM bronze_listings WHERE address <> '' GROUP BY address),
keyed AS (
  SELECT trim(regexp_replace(lower(nfc_normalize(address)), '[\\s\\p{Z}\\x{85}\\x{1c}-\\x{1f}]+', ' ', 'g'))
         AS address_key, rows
  FROM per_address)
SELECT address_key, CAST(count(*) AS INTEGER) AS variants, sum(rows) AS rows
FROM keyed GROUP BY address_key HAVING count(*) >= 2"""
