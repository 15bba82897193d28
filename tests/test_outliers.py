"""Z-score filter and cascade on small hand-built columns."""

from __future__ import annotations

from rentlake.operators import outliers


def _values(spark, values, name="x"):
    return spark.createDataFrame([(v,) for v in values], f"{name} double")


def test_nine_ones_and_one_outlier_are_all_kept(spark):
    # The largest possible z-score of 10 values is 9 / sqrt(10) = 2.846.
    df = _values(spark, [1.0] * 9 + [1000.0])
    assert outliers.zscore_filter(df, "x").count() == 10


def test_ten_ones_and_one_outlier_drop_it(spark):
    df = _values(spark, [1.0] * 10 + [1000.0])
    kept = outliers.zscore_filter(df, "x")
    assert sorted(r.x for r in kept.collect()) == [1.0] * 10


def test_undefined_deviation_removes_everything(spark):
    for values in ([5.0] * 4, [5.0], []):
        assert outliers.zscore_filter(_values(spark, values), "x").count() == 0


def test_bound_is_inclusive(spark):
    # Values 0, 3 and -3: mean 0 and sample deviation exactly 3, so the outer z-scores are exactly 1.
    df = _values(spark, [0.0, 3.0, -3.0])
    m = outliers.column_moments(df, "x")
    assert (m.n, m.mean, m.stddev) == (3, 0.0, 3.0)
    assert df.where(outliers.keep_predicate("x", m, 1.0)).count() == 3
    assert [r.x for r in df.where(outliers.keep_predicate("x", m, 0.999)).collect()] == [0.0]


def test_cascade_order_matters(spark):
    rows = [(10.0, 10.0)] * 10 + [(11.0, 11.0)] * 10 + [(1000.0, 1000.0), (10.0, 20.0)]
    df = spark.createDataFrame(rows, "a double, b double")
    assert outliers.zscore_cascade(df, ["a", "b"]).kept.count() == 20
    assert outliers.zscore_cascade(df, ["b", "a"]).kept.count() == 21


def test_audit_and_gold_partition_the_input(spark):
    rows = [(10.0, 10.0)] * 10 + [(11.0, 11.0)] * 10 + [(1000.0, 1000.0), (10.0, 20.0)]
    df = spark.createDataFrame(rows, "a double, b double")
    cascade = outliers.zscore_cascade(df, ["a", "b"])
    audit = outliers.removal_audit(df, cascade).collect()
    assert sorted((r.a, r.b, r.step, r.removed_by) for r in audit) == [
        (10.0, 20.0, 2, "b"), (1000.0, 1000.0, 1, "a")]
    assert cascade.kept.count() + len(audit) == df.count()


def test_until_stable_reaches_a_fixed_point(spark):
    values = [float(v) for v in range(30)] + [500.0, 900.0, 5000.0]
    df = spark.createDataFrame([(v, v, v, v) for v in values],
                               "total_price double, latitude double, longitude double, floor_size double")
    kept, passes = outliers.zscore_until_stable(df)
    once_more = outliers.zscore_cascade(kept).kept
    assert passes >= 2
    assert once_more.count() == kept.count()
    assert kept.count() <= outliers.zscore_cascade(df).kept.count()


def test_moments_table_matches_single_column_moments(spark):
    df = spark.createDataFrame([(1, 2.0), (2, 4.0), (4, 8.0)], "a int, b double")
    table = {r.column_name: r for r in outliers.moments_table(df, ["a", "b"]).collect()}
    for c in ("a", "b"):
        m = outliers.column_moments(df, c)
        assert table[c].n == m.n and abs(table[c].mean - m.mean) < 1e-12
        assert abs(table[c].stddev - m.stddev) < 1e-12


def test_constant_columns_leave_no_row(spark):
    import random

    rng = random.Random(11)
    for _ in range(12):
        value, rows = round(rng.uniform(-50, 50), 7), rng.randrange(2, 90)
        df = spark.createDataFrame([(value,)] * rows, "a double").repartition(rng.randrange(1, 8))
        assert outliers.column_moments(df, "a").stddev == 0.0
        cascade = outliers.zscore_cascade(df, ["a"])
        assert cascade.kept.count() == 0
        assert {r.z_score for r in outliers.removal_audit(df, cascade).collect()} == {None}
