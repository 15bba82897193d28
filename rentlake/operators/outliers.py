"""Z-score outlier removal, one column after another.

Each step takes the mean and sample standard deviation of a column over the
rows that survived the previous steps, then keeps rows whose z-score lies
within the threshold (inclusive). A constant column or fewer than two rows
leave the z-score undefined and remove every row.

The steps run over a materialized input: each step's statistics are one
global aggregate (a single row comes back to the driver), and the filter is
built from literals. The exact z-score test is paired with the equivalent
value range, slightly widened, so Parquet row groups outside the range are
skipped at the scan.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake import schemas


@dataclass(frozen=True)
class Moments:
    column: str
    n: int
    mean: float | None
    stddev: float | None

    @property
    def defined(self) -> bool:
        return self.stddev is not None and self.stddev != 0.0 and self.mean is not None


def spread_of(column: str) -> Column:
    """Sample standard deviation, exactly 0 for a constant column.

    Merged partial results can leave a constant column a deviation of about 1e-15.
    """
    constant = (F.min(column) == F.max(column)) & (F.count(column) > 1)
    return F.when(constant, F.lit(0.0)).otherwise(F.stddev_samp(column))


def column_moments(df: DataFrame, column: str) -> Moments:
    """Count, mean and sample standard deviation of one column (one small action)."""
    row = df.agg(
        F.count(column).alias("n"), F.avg(column).alias("mean"), spread_of(column).alias("sd")
    ).first()
    return Moments(column, int(row["n"]), row["mean"], row["sd"])


def moments_table(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: column_name, n, mean, stddev, from a single aggregation."""
    aggs = []
    for c in columns:
        aggs += [F.count(c).alias(f"{c}__n"), F.avg(c).alias(f"{c}__mean"),
                 spread_of(c).alias(f"{c}__sd")]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("n"),
                 F.col(f"{c}__mean").cast("double").alias("mean"),
                 F.col(f"{c}__sd").cast("double").alias("stddev"))
        for c in columns
    ])
    return wide.select(F.inline(rows))


def z_score(column: str, m: Moments) -> Column:
    """(x - mean) / sd with the given statistics; NULL when sd is 0 or undefined."""
    if not m.defined:
        return F.lit(None).cast("double")
    return (F.col(column) - F.lit(m.mean)) / F.lit(m.stddev)


def keep_predicate(column: str, m: Moments, threshold: float) -> Column:
    """True for rows whose |z| <= threshold; False everywhere when z is undefined."""
    if not m.defined:
        return F.lit(False)
    low = m.mean - threshold * m.stddev
    high = m.mean + threshold * m.stddev
    slack = 1e-9 * (abs(low) + abs(high) + 1.0)
    x = F.col(column)
    in_range = (x >= F.lit(low - slack)) & (x <= F.lit(high + slack))
    return in_range & (F.abs(z_score(column, m)) <= F.lit(float(threshold)))


def zscore_filter(df: DataFrame, column: str, threshold: float = 3.0) -> DataFrame:
    """Rows of ``df`` whose z-score in ``column`` is within ``threshold``."""
    return df.where(keep_predicate(column, column_moments(df, column), threshold))


@dataclass(frozen=True)
class Cascade:
    """Result of a cascade: the surviving rows and each step's statistics."""

    kept: DataFrame
    steps: list[Moments]


def zscore_cascade(df: DataFrame, columns: list[str] | None = None,
                   threshold: float = 3.0, first: Moments | None = None) -> Cascade:
    """Filter ``columns`` in order, recomputing statistics on the survivors.

    ``df`` should be a stored table (see ``rentlake.runtime.materialize``),
    since every step re-reads it with the previous steps' filters. ``first``
    may carry the first column's statistics over ``df`` when already known.
    """
    columns = list(columns or schemas.OUTLIER_COLUMNS)
    current = df
    steps = []
    for i, c in enumerate(columns):
        m = first if (i == 0 and first is not None) else column_moments(current, c)
        steps.append(m)
        current = current.where(keep_predicate(c, m, threshold))
    return Cascade(current, steps)


def removal_audit(df: DataFrame, cascade: Cascade, threshold: float = 3.0) -> DataFrame:
    """Rows of ``df`` the cascade removed, with step, removed_by and z_score.

    ``step`` is the 1-based position of the column whose filter removed the
    row, judged with that step's statistics.
    """
    step = F.lit(None).cast("int")
    removed_by = F.lit(None).cast("string")
    z = F.lit(None).cast("double")
    for i, m in reversed(list(enumerate(cascade.steps, start=1))):
        fails = ~F.coalesce(keep_predicate(m.column, m, threshold), F.lit(False))
        step = F.when(fails, F.lit(i)).otherwise(step)
        removed_by = F.when(fails, F.lit(m.column)).otherwise(removed_by)
        z = F.when(fails, z_score(m.column, m)).otherwise(z)
    audited = df.select(*df.columns, step.alias("step"), removed_by.alias("removed_by"),
                        z.alias("z_score"))
    return audited.where(F.col("step").isNotNull())


def zscore_until_stable(df: DataFrame, columns: list[str] | None = None,
                        threshold: float = 3.0) -> tuple[DataFrame, int]:
    """Repeat the cascade until a pass removes no row or no row is left.

    Returns the surviving rows and the number of passes run, counting the
    last one, which removed nothing. Every other pass removes a row, so the
    passes end by themselves.

    The passes iterate over a cached projection of the filtered columns
    only, re-cached after every pass so each aggregate plans over a short
    lineage. Every filter keeps an interval of one column, so a row was removed
    exactly if it lies outside the survivors' range of some column: that is how
    the full rows are filtered, once, at the end.
    """
    columns = list(columns or schemas.OUTLIER_COLUMNS)
    current = df.select(columns).persist(StorageLevel.MEMORY_AND_DISK)
    passes = 0
    try:
        leading = column_moments(current, columns[0])
        before = leading.n
        while before:
            passes += 1
            cascade = zscore_cascade(current, columns, threshold, first=leading)
            survivors = cascade.kept.persist(StorageLevel.MEMORY_AND_DISK)
            # The next pass's first statistics count the survivors; one more job only at the end.
            leading = column_moments(survivors, columns[0])
            current.unpersist()
            current = survivors
            if leading.n == before or leading.n == 0:
                break
            before = leading.n
        bounds = current.agg(*[f(c) for c in columns for f in (F.min, F.max)]).first()
    finally:
        current.unpersist()
    if bounds[0] is None:
        return df.where(F.lit(False)), passes
    within = [F.col(c).between(bounds[2 * i], bounds[2 * i + 1]) for i, c in enumerate(columns)]
    return df.where(functools.reduce(Column.__and__, within)), passes
