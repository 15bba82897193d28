"""Versioned layers: whatever stops a replacement, one complete version stays readable."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rentlake import schemas
from rentlake.sources import layers


def listings(spark, *prices):
    return spark.createDataFrame([(p, p, "Rua A, Norte, Cidade", 50, 1, 1) for p in prices], schemas.SILVER)


def prices(spark, path):
    return sorted(r.price for r in layers.silver_scan(spark, path).collect())


def failing(df):
    """The rows of ``df``, but the write stops once the price 13 is reached."""
    return df.repartition(4, "price").withColumn("price", F.when(F.col("price") == 13, F.raise_error(F.lit("stopped")).cast("int")).otherwise(F.col("price")))


def test_failed_write_keeps_the_old_version(spark, tmp_store):
    path = f"{tmp_store}/silver"
    assert layers.layer_safe_replace(listings(spark, 1, 2), path) == 2
    with pytest.raises(Exception, match="stopped"):
        layers.layer_safe_replace(failing(listings(spark, *range(3, 30))), path)
    assert prices(spark, path) == [1, 2]
    assert layers.layer_safe_replace(listings(spark, 3), path) == 1
    assert prices(spark, path) == [3]


def test_stop_at_every_step(spark, tmp_store):
    """A stop after any step leaves the version before; running the job again completes it."""
    path = f"{tmp_store}/silver"
    for round_, old in enumerate([[1], [2], [3]]):
        layers.layer_safe_replace(listings(spark, *old), path)
        spare = layers.next_version(spark, path)
        # The spare version half deleted, as on a store that deletes file by file.
        for name in os.listdir(spare) if os.path.isdir(spare) else []:
            if name.startswith("part-"):
                os.remove(f"{spare}/{name}")
                break
        assert prices(spark, path) == old
        listings(spark, 70, 80).write.mode("overwrite").parquet(spare)  # stored, but not yet made current
        assert prices(spark, path) == old
        assert layers.layer_safe_replace(listings(spark, 9, round_), path) == 2
        assert prices(spark, path) == sorted([9, round_])
    assert sorted(os.listdir(path)) == list(layers.SLOTS)


def test_rows_may_come_from_the_layer_itself(spark, tmp_store):
    path = f"{tmp_store}/silver"
    layers.layer_overwrite(listings(spark, 1, 2, 13), path)  # a layer without versions
    with pytest.raises(Exception, match="stopped"):
        layers.layer_safe_replace(failing(layers.silver_scan(spark, path)), path)
    assert prices(spark, path) == [1, 2, 13]
    for kept in ([2, 13], [13]):
        layers.layer_safe_replace(layers.silver_scan(spark, path).where(F.col("price") >= kept[0]), path)
        assert prices(spark, path) == kept
    older = spark.read.parquet(layers.next_version(spark, path))
    with pytest.raises(ValueError, match="computed from it"):
        layers.layer_safe_replace(older, path)


def test_switch_needs_a_new_version(spark, tmp_store):
    path = f"{tmp_store}/silver"
    with pytest.raises(ValueError, match="no new version"):
        layers.switch_version(spark, path)
    for price in (1, 2):
        layers.layer_safe_replace(listings(spark, price), path)
    with pytest.raises(ValueError, match="no new version"):
        layers.switch_version(spark, path)
    assert prices(spark, path) == [2]
