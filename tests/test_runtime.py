"""Shared folders, input spreading and layer guards."""

from __future__ import annotations

from rentlake import runtime
from rentlake.sources import layers


def test_run_folders_live_under_the_shared_root(spark):
    root = runtime.shared_root(spark)
    first, second = runtime.run_folder(spark, "job"), runtime.run_folder(spark, "job")
    assert first.startswith(root) and second.startswith(root) and first != second


def test_materialize_round_trips_and_cleans_up(spark):
    folder = runtime.run_folder(spark, "materialize-test")
    df = spark.range(100).selectExpr("id", "id % 7 AS k")
    stored = runtime.materialize(df, folder)
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, df.collect()))
    assert runtime.path_exists(spark, folder)
    runtime.remove_own_folder(spark, folder)
    assert not runtime.path_exists(spark, folder)


def test_spread_only_adds_partitions_when_too_few(spark):
    few = spark.range(1000).coalesce(1)
    assert runtime.spread(few, 6).rdd.getNumPartitions() == 6
    many = spark.range(1000).repartition(12)
    assert runtime.spread(many, 6) is many


def test_overwrite_guard_sees_own_input(spark, tmp_store):
    path = f"{tmp_store}/layer"
    assert not layers.reads_path(spark.range(3), path)
    spark.range(3).write.parquet(path)
    assert layers.reads_path(spark.read.parquet(path), path)
    assert layers.reads_path(spark.read.parquet(path), "file://" + path)
    assert not layers.reads_path(spark.read.parquet(path), path + "-other")
