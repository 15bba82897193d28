"""Helpers for tables of documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ids are sent to all executors only up to this count (16 MB of numbers).
BROADCAST_IDS = 2_000_000


def keep_ids(docs: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose ``key`` is among ``ids(key)``.

    Few ids are broadcast, after counting them, so that texts aren't shuffled.
    """
    ids = ids.distinct()
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return docs.join(ids, key, "left_semi")


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one that no column of ``docs`` has."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def repeat_ids(docs: DataFrame, times: DataFrame, key: str = "doc_id") -> DataFrame:
    """Each row of ``docs`` as often as ``times(key, times)`` says for its ``key``."""
    often, copy = free_name(docs, "times"), free_name(docs, "copy")
    times = times.where("times > 0").groupBy(key).agg(F.max("times").cast("int").alias(often))
    if times.count() <= BROADCAST_IDS:
        times = F.broadcast(times)
    return docs.join(times, key).select(*docs.columns, F.explode(F.array_repeat(F.lit(0), F.col(often))).alias(copy)).drop(copy)


def with_key(docs: DataFrame) -> tuple[DataFrame, str, bool]:
    """``docs`` with a number for each different pair of doc_id and text, that column's name, and whether one repeats.

    The number is the doc_id where that names one row. Only rows that share a doc_id or
    have none get another, a hash below 0.
    """
    key, odd = free_name(docs, "document_key"), free_name(docs, "odd_id")
    own = F.col("doc_id").cast("long")
    again = docs.groupBy(F.col("doc_id").alias(odd)).count().where(f"count > 1 or {odd} is null").select(odd)
    if again.isEmpty():
        return docs.withColumn(key, own), key, False
    if again.count() <= BROADCAST_IDS:
        again = F.broadcast(again)
    is_odd = free_name(docs, "is_odd")
    found = docs.join(again.withColumn(is_odd, F.lit(True)), F.col("doc_id").eqNullSafe(F.col(odd)), "left")
    hashed = -1 - F.xxhash64("doc_id", "text").bitwiseAND((1 << 63) - 1)
    return found.withColumn(key, F.when(F.col(is_odd), hashed).otherwise(own)).drop(odd, is_odd), key, True


def sampled(rows: DataFrame, most: int, *key: str) -> DataFrame:
    """About ``most`` of ``rows``, all if there are fewer, picked by a hash of ``key``, alike in every run.

    Nothing is sorted and no task sees more than its own share, however large the table.
    ``key`` should tell rows apart, as equal ones are picked together.
    """
    n = rows.count()
    if n <= most:
        return rows
    return rows.where(F.xxhash64(*key) < int(most / n * 2**64) - 2**63)
