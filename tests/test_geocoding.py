"""Geocoding: the skew-safe lookup join and resolving each address once."""

from __future__ import annotations

import time

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from rentlake import schemas
from rentlake.operators import enrich
from rentlake.plans import geocoding


def _listings(spark):
    # Made-up listings: a hot address holding most rows, a few others, one without answer.
    rows = [(1000 + i, 1200 + i, "Rua Quente, 1, Centro, Cidade", 40 + i % 30, 1 + i % 3, 1) for i in range(400)]
    rows += [(900, 1000, f"Rua {i}, Bairro {i % 3}, Cidade", 50, 2, 1) for i in range(20)]
    rows += [(800, 900, "Rua Sem Resposta, X, Cidade", 30, 1, 1), (700, 800, "", 30, 1, 1)]
    return spark.createDataFrame(rows, schemas.SILVER)


def _gazetteer(spark):
    # Made-up geocoder answers, including a second-ranked one and one without geometry.
    rows = [("Rua Quente, 1, Centro, Cidade", 1, -23.9, -46.9), ("Rua Quente, 1, Centro, Cidade", 0, -23.5, -46.6),
            ("Rua Quente, 1, Centro, Cidade", 0, -23.5, -46.6)]
    rows += [(f"Rua {i}, Bairro {i % 3}, Cidade", 0, -23.0 - i / 100, -46.0) for i in range(20)]
    rows += [("Rua 3, Bairro 0, Cidade", 1, 0.0, 0.0), ("Rua 5, Bairro 2, Cidade", 0, None, None)]
    return spark.createDataFrame(rows, "address string, result_rank int, latitude double, longitude double")


def test_salted_join_equals_broadcast_join(spark):
    listings = _listings(spark)
    answers = enrich.first_answers(_gazetteer(spark))
    broadcast = enrich.geocode_lookup(listings, answers)
    salted = enrich.geocode_lookup(listings, answers, broadcast_rows=0)
    assert broadcast.count() == salted.count() == listings.count()
    assert sorted(map(tuple, broadcast.collect()), key=repr) == sorted(map(tuple, salted.collect()), key=repr)
    hot = salted.where(F.col("address").startswith("Rua Quente")).select("latitude", "longitude").distinct()
    assert [tuple(r) for r in hot.collect()] == [(-23.5, -46.6)]
    assert salted.where(F.col("address") == "Rua 5, Bairro 2, Cidade").first().latitude is None


def _resolver(spark):
    answers = {}
    for row in _gazetteer(spark).orderBy("result_rank").collect():
        answers.setdefault(row.address, []).append(row.asDict())
    calls = spark.sparkContext.accumulator(0)

    def resolve(address):
        calls.add(1)
        return answers.get(address, [])

    return resolve, calls


def test_resolve_calls_once_per_address(spark, tmp_store):
    resolver, calls = _resolver(spark)
    listings = _listings(spark)
    resolved = geocoding.geocode_resolve(listings, resolver, f"{tmp_store}/resolved", partitions=4)
    distinct = listings.where(F.col("address") != "").select("address").distinct().count()
    assert resolved.count() == distinct
    assert calls.value == distinct
    row = resolved.where(F.col("address") == "Rua Sem Resposta, X, Cidade").first()
    assert row.latitude is None and row.longitude is None
    assert resolved.where(F.col("address").startswith("Rua Quente")).first().latitude == -23.5


def test_each_task_asks_for_a_range_of_addresses_in_order(spark):
    """Made-up addresses in no order: a store sorted by address is read once from front to back."""
    addresses = spark.createDataFrame([(f"Rua {i * 7919 % 1000:03}",) for i in range(1000)], "address string").repartition(5)
    asked_at = lambda address: [{"latitude": float(TaskContext.get().partitionId()), "longitude": time.perf_counter()}]
    answers = enrich.resolve_answers(addresses, asked_at, partitions=4).collect()
    order = [r.address for r in sorted(answers, key=lambda r: (r.latitude, r.longitude))]
    assert order == [f"Rua {i:03}" for i in range(1000)]
    assert len({r.latitude for r in answers}) == 4


def test_few_addresses_are_still_asked_by_all_cores(spark):
    """Made-up addresses of a few KB: asking takes long, however small the texts are."""
    addresses = spark.createDataFrame([(f"Rua {i:03}",) for i in range(1000)], "address string")
    task_of = lambda address: [{"latitude": float(TaskContext.get().partitionId()), "longitude": 0.0}]
    tasks = enrich.resolve_answers(addresses, task_of).groupBy("latitude").count().collect()
    cores = spark.sparkContext.defaultParallelism
    assert sum(t["count"] for t in tasks) == 1000
    assert len(tasks) > cores and max(t["count"] for t in tasks) < 1000 / cores


def test_resolver_errors_fail_the_job(spark, tmp_store):
    def broken(address):
        raise RuntimeError("geocoder unavailable")

    with pytest.raises(Exception, match="geocoder unavailable"):
        geocoding.geocode_resolve(_listings(spark), broken, f"{tmp_store}/resolved")


def test_gazetteer_refresh_asks_only_missing_addresses_once(spark, tmp_store):
    store = f"{tmp_store}/gazetteer"
    gazetteer = _gazetteer(spark)
    full = gazetteer.select(*gazetteer.columns, F.lit("x").alias("formatted_address"),
                            F.lit("ROOFTOP").alias("location_type"),
                            F.current_timestamp().alias("requested_at"))
    full.where(F.col("address") < "Rua 5").write.parquet(store)
    resolver, calls = _resolver(spark)
    listings = _listings(spark)
    after = geocoding.gazetteer_refresh(listings, resolver, store)
    stored_before = full.where(F.col("address") < "Rua 5").select("address").distinct().count()
    missing = listings.where(F.col("address") != "").select("address").distinct() \
        .where(F.col("address") >= "Rua 5").count()
    assert calls.value == missing
    keys = after.select("address", "result_rank").distinct().count()
    assert after.count() == keys
    assert after.select("address").distinct().count() == stored_before + missing - 1
    calls_before = calls.value
    again = geocoding.gazetteer_refresh(listings, resolver, store)
    assert calls.value == calls_before
    assert sorted(map(tuple, again.drop("requested_at").collect()), key=repr) == \
        sorted(map(tuple, after.drop("requested_at").collect()), key=repr)


def test_hot_address_is_spread_over_several_join_tasks(spark):
    """One address holding a third of the rows must not land in a single join task."""
    from pyspark.sql import functions as F

    # Small data would otherwise be broadcast or coalesced into one task at run time.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        # Made-up listings: 3,000 rows, 1,000 of them at one building address.
        rows = [(1000 + i, 1200, "Rua Quente, 1, Centro, Cidade" if i % 3 == 0 else f"Rua {i}, B, C",
                 40 + i % 50, 1 + i % 3, 1) for i in range(3000)]
        listings = spark.createDataFrame(rows, schemas.SILVER).repartition(8)
        answers = spark.createDataFrame(
            [("Rua Quente, 1, Centro, Cidade", -23.5, -46.6)] + [(f"Rua {i}, B, C", -23.0, -46.0) for i in range(3000)],
            schemas.RESOLVED)
        joined = enrich.geocode_lookup(listings, answers, broadcast_rows=0)
        hot = joined.where(F.col("address") == "Rua Quente, 1, Centro, Cidade")
        assert hot.count() == 1000 and joined.count() == 3000
        tasks = hot.select(F.spark_partition_id().alias("p")).groupBy("p").count().collect()
        assert len(tasks) > 1
        assert max(r["count"] for r in tasks) < 1000
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
