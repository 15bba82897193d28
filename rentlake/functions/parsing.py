"""Column expressions that turn raw card texts into typed listing fields.

All of them are built-in Spark expressions (JVM side, whole-stage codegen)
and give the same answer whether or not the session runs in ANSI mode:
failed conversions become NULL instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that is not an ASCII digit is deleted from money and area texts,
# a run of them at a time, which takes a third less time than one by one.
NON_DIGITS = "[^0-9]+"

# A count is an optionally signed integer with an optional fraction, padded by
# ASCII white space; group 1 is the integer part that is kept.
COUNT_PATTERN = r"^[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*\z"

# The digits of a unit such as m2, and a text with exactly one number outside units.
UNIT_DIGITS = "[mM][0-9]([0-9.,]*[0-9])?"
ONE_NUMBER = r"^[^0-9]*([0-9]+|[0-9]{1,3}(?:\.[0-9]{3})+)(?:,[0-9]+)?[^0-9]*\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_to_int(c: str | Column) -> Column:
    """Keep only the digits and read them as an int: 'R$ 2.500/mês' -> 2500.

    Signs, separators, letters and white space are dropped, so '50 - 70 m²'
    gives 5070. NULL when no digit remains or the value exceeds 32 bits.
    """
    return F.regexp_replace(_col(c), NON_DIGITS, "").try_cast("int")


def count_to_int(c: str | Column) -> Column:
    """Read a room or bathroom count without deleting characters: '2.5' -> 2.

    The fraction is cut off; texts such as '1 - 2', '2 quartos', '1e2' or ''
    give NULL, as does a value beyond 32 bits.
    """
    return F.regexp_extract(_col(c), COUNT_PATTERN, 1).try_cast("int")


def shown_number(c: str | Column) -> Column:
    """The whole number that a reader sees in a money or area text: 'R$ 1.234,00' -> 1234, '70 m2' -> 70.

    Dots group thousands and a comma starts decimals, which are cut off. Digits directly
    after an 'm' belong to the unit. NULL for a text with no number, several ('50 - 70 m²')
    or one written otherwise ('1.23'), and beyond 32 bits.
    """
    return F.replace(F.regexp_extract(F.regexp_replace(_col(c), UNIT_DIGITS, ""), ONE_NUMBER, 1), F.lit("."), F.lit("")).try_cast("int")


def address_text(c: str | Column) -> Column:
    """The address carried unchanged: no trimming, case or Unicode change."""
    return _col(c).cast("string")


def neighborhood_of(c: str | Column) -> Column:
    """Second comma-separated field of the address, untrimmed.

    'Rua A, Centro, Cidade' gives ' Centro' with its leading space; an
    address without a comma, including '', gives NULL.
    """
    return F.get(F.split(_col(c), ",", -1), 1)


def area_of(c: str | Column) -> Column:
    """The area named just before the city: ``<street>[, <number>], <area>, <city>``.

    Unlike the positional neighborhood, a house number never becomes the
    area. Trimmed; NULL when the address has no comma.
    """
    return F.trim(F.try_element_at(F.split(_col(c), ",", -1), F.lit(-2)))


def parsed_listing_columns() -> list[Column]:
    """The six silver columns computed from the six bronze texts."""
    return [
        digits_to_int("price").alias("price"),
        digits_to_int("total_price").alias("total_price"),
        address_text("address").alias("address"),
        digits_to_int("floor_size").alias("floor_size"),
        count_to_int("number_of_rooms").alias("number_of_rooms"),
        count_to_int("number_of_bathrooms").alias("number_of_bathrooms"),
    ]


def week_start(c: str | Column) -> Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", _col(c)).cast("date")


def weekday_monday0(c: str | Column) -> Column:
    """Day of the week with Monday as 0 and Sunday as 6."""
    return F.weekday(_col(c))
