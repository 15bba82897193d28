"""Bronze to silver: typed listing fields, deduplicated and complete.

Parsing is a single projection of built-in expressions. Deduplication is by
value over the six parsed columns, so it collapses repeats within and across
days; Spark runs it as a partial (map-side) aggregation before the shuffle,
which keeps a hot address or a repeated day from concentrating in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake import schemas
from rentlake.functions.parsing import count_to_int, digits_to_int, parsed_listing_columns

# Money and area texts become integers by their digits; counts by their integer part.
DIGIT_FIELDS = ["price", "total_price", "floor_size"]
COUNT_FIELDS = ["number_of_rooms", "number_of_bathrooms"]


def parse_listings(bronze: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """The six silver columns parsed from bronze texts, plus any ``keep`` columns first."""
    return bronze.select(*keep, *parsed_listing_columns())


def parse_listings_once(bronze: DataFrame) -> DataFrame:
    """The six silver columns, each text parsed exactly once per row.

    The columns come out of a one-row generator (``inline`` of a single
    struct); a later filter on them, such as dropping incomplete rows, then
    stays above the parsing instead of being pushed below it with every
    regular expression copied into the filter.
    """
    return bronze.select(F.inline(F.array(F.struct(*parsed_listing_columns()))))


def dedup_rows(parsed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per distinct value of ``columns`` (default: all), NULLs equal."""
    return parsed.dropDuplicates(columns) if columns else parsed.dropDuplicates()


def drop_incomplete(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop rows with a NULL (or NaN) in any of ``columns``; '' is not missing."""
    return df.na.drop("any", subset=columns)


def distinct_complete(parsed: DataFrame, columns: list[str],
                      required: list[str] | None = None) -> DataFrame:
    """One row per distinct value of ``columns`` among rows with no NULL in ``required``.

    ``required`` defaults to all ``columns``. Equal to deduplicating and then
    dropping incomplete rows. The NULL check is an aggregate over each group
    (all rows of a group hold the same values), so the optimizer cannot push
    it below the projection that parses the texts, where it would run every
    regular expression twice.
    """
    flags = [F.col(c).isNull() for c in (required or columns)]
    incomplete = F.max(flags[0] if len(flags) == 1 else F.greatest(*flags))
    grouped = parsed.groupBy(*columns).agg(incomplete.alias("_incomplete"))
    return grouped.where(~F.col("_incomplete")).select(*columns)


def silver(bronze: DataFrame) -> DataFrame:
    """Distinct, complete parsed listings: the silver layer.

    Card identity (scrape_date, page_id, card_index) is dropped before the
    dedup so that the same listing seen on several days is one row.
    """
    return distinct_complete(parse_listings(bronze), schemas.SILVER_COLUMNS)


def digits_value_table(bronze: DataFrame) -> DataFrame:
    """Each distinct money or area text with the integer its digits give."""
    texts = bronze.select(F.explode(F.array(*DIGIT_FIELDS)).alias("value_text")).distinct()
    return texts.select("value_text", digits_to_int("value_text").alias("value_int"))


def count_value_table(bronze: DataFrame) -> DataFrame:
    """Each distinct room or bathroom text with the count it parses to."""
    texts = bronze.select(F.explode(F.array(*COUNT_FIELDS)).alias("value_text")).distinct()
    return texts.select("value_text", count_to_int("value_text").alias("value_int"))


def failed_fields(parsed_prefix: str = "") -> F.Column:
    """Names of the numeric fields that parsed to NULL, in schema order."""
    return F.filter(
        F.array(*[F.when(F.col(f"{parsed_prefix}{c}").isNull(), F.lit(c)) for c in schemas.NUMERIC_COLUMNS]),
        lambda x: x.isNotNull(),
    )
