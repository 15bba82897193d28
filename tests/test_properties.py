"""Property checks: parsing against a plain-Python model, results independent of layout."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, assume, given, settings
from hypothesis import strategies as st

from rentlake import schemas
from rentlake.functions.parsing import count_to_int, digits_to_int, neighborhood_of
from rentlake.operators import clean
from rentlake.plans import medallion
from rentlake.sources.tables import TableFolder

INT_MAX = 2**31 - 1
_COUNT = re.compile(r"[ \t\n\x0b\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0b\f\r]*")


def digits_model(text):
    if text is None:
        return None
    digits = "".join(ch for ch in text if "0" <= ch <= "9")
    return int(digits) if digits and int(digits) <= INT_MAX else None


def count_model(text):
    if text is None:
        return None
    match = _COUNT.fullmatch(text)
    if not match:
        return None
    value = int(match.group(1))
    return value if -(2**31) <= value <= INT_MAX else None


def neighborhood_model(text):
    if text is None:
        return None
    parts = text.split(",")
    return parts[1] if len(parts) > 1 else None


ALPHABET = st.sampled_from(list("0123456789 .,-+R$mé²\t\n\xa0abc") + ["٣", "𝟙"])
TEXTS = st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=14)), min_size=1, max_size=60)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(TEXTS)
def test_parsing_matches_plain_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", digits_to_int("t").alias("d"), count_to_int("t").alias("c"),
                     neighborhood_of("t").alias("n")).collect()
    for row in rows:
        assert row.d == digits_model(row.t), row.t
        assert row.c == count_model(row.t), row.t
        assert row.n == neighborhood_model(row.t), row.t


def test_silver_does_not_depend_on_partitioning_or_ansi(spark, sf_small):
    bronze = TableFolder(spark, sf_small).bronze_listings()
    reference = sorted(map(tuple, clean.silver(bronze).collect()), key=repr)
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            for layout in (bronze.repartition(1), bronze.repartition(13, "address"), bronze.orderBy("price")):
                assert sorted(map(tuple, clean.silver(layout).collect()), key=repr) == reference
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_repeated_snapshots_do_not_change_silver(spark, sf_small):
    bronze = TableFolder(spark, sf_small).bronze_listings()
    doubled = bronze.unionByName(bronze.withColumn("page_id", bronze.page_id + 1))
    assert sorted(map(tuple, clean.silver(doubled).collect()), key=repr) == \
        sorted(map(tuple, clean.silver(bronze).collect()), key=repr)


def test_gold_same_under_ansi(spark, sf_small):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        lenient = sorted(map(tuple, medallion.gold_of(spark, sf_small).collect()), key=repr)
        spark.conf.set("spark.sql.ansi.enabled", "true")
        strict = sorted(map(tuple, medallion.gold_of(spark, sf_small).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert lenient == strict and len(strict) > 0
    assert all(len(r) == len(schemas.GOLD_COLUMNS) for r in strict)


def _zscore_keep(values, threshold=3.0):
    """Plain-Python z-score filter: indices kept; nothing when the deviation is undefined.

    Cases with a z-score within 1e-9 of the bound are skipped: there the last
    bit of rounding, which differs between summation orders, decides.
    """
    n = len(values)
    if n < 2:
        return []
    mean = sum(values) / n
    sd = (sum((v - mean) ** 2 for v in values) / (n - 1)) ** 0.5
    if sd == 0:
        return []
    scores = [abs((v - mean) / sd) for v in values]
    assume(all(abs(z - threshold) > 1e-9 for z in scores))
    return [i for i, z in enumerate(scores) if z <= threshold]


SMALL_ROWS = st.lists(
    st.tuples(st.integers(-5, 5), st.integers(-5, 5)).map(lambda t: (float(t[0]), float(t[1] * 10))),
    max_size=25,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(SMALL_ROWS, st.sampled_from([1.0, 1.5, 3.0]))
def test_cascade_matches_plain_python(spark, rows, threshold):
    from rentlake.operators import outliers

    df = spark.createDataFrame(rows, "a double, b double")
    survivors = list(range(len(rows)))
    for column in (0, 1):
        kept = _zscore_keep([rows[i][column] for i in survivors], threshold)
        survivors = [survivors[i] for i in kept]
    expected = sorted(rows[i] for i in survivors)
    got = sorted(map(tuple, outliers.zscore_cascade(df, ["a", "b"], threshold).kept.collect()))
    assert got == expected
