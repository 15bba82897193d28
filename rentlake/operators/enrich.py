"""Gold enrichment: neighborhood and coordinates for each listing.

Coordinates come from the first (lowest-ranked) geocoder answer of the exact
address. The gazetteer is reduced to one row per address with a partial
aggregation, then joined to the listings by ``lookup_join``, which broadcasts
the answers only when their row count is proven small and otherwise salts
the hot addresses (one building can hold a tenth of all listings) so that no
single task receives a hot key's rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from typing import Any

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake import schemas
from rentlake.functions.parsing import neighborhood_of
from rentlake.runtime import materialize, run_folder

# Lookup tables up to this many rows are broadcast; a row of the address
# table is an address plus two doubles, so this bounds the broadcast to tens of MB.
DEFAULT_BROADCAST_ROWS = 250_000

_SALT = "_lookup_salt"


def with_neighborhood(df: DataFrame, address: str = "address") -> DataFrame:
    """Add ``neighborhood``, the untrimmed second comma field of the address."""
    return df.withColumn("neighborhood", neighborhood_of(address))


def first_answers(gazetteer: DataFrame) -> DataFrame:
    """Latitude and longitude of each address's lowest-ranked answer.

    Exact repeats of an answer count once; both coordinates come from the
    same row and stay NULL when that answer has no geometry.
    """
    best = gazetteer.groupBy("address").agg(
        F.min_by(F.struct("latitude", "longitude"), "result_rank").alias("best")
    )
    return best.select("address", F.col("best.latitude").alias("latitude"),
                       F.col("best.longitude").alias("longitude"))


def lookup_join(
    big: DataFrame,
    lookup: DataFrame,
    key: str,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Left join ``big`` with a table holding at most one row per ``key``.

    Every row of ``big`` is kept exactly once. The lookup side is stored and
    counted first; if it fits ``broadcast_rows`` it is broadcast. Otherwise
    ``big`` is stored too, as it is read twice: keys
    holding more than one shuffle partition's share of ``big`` are spread over
    several salt buckets by a deterministic hash of the row, and only their
    lookup rows are replicated once per bucket.
    """
    spark = big.sparkSession
    lookup = materialize(lookup, run_folder(spark, "lookup"))
    if lookup.count() <= broadcast_rows:
        return big.join(F.broadcast(lookup), key, "left")
    big = materialize(big, run_folder(spark, "lookup-rows"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # One scan of the big side: per-key counts (combined map-side), kept for two small queries.
    counts = big.groupBy(key).count().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        total = counts.agg(F.sum("count")).first()[0] or 0
        share = max(1, total // max(1, partitions))
        # Fewer keys than partitions can each hold more than a partition's share.
        hot = counts.where(F.col("count") > share).orderBy(F.col("count").desc()).collect()
    finally:
        counts.unpersist()
    if not hot:
        return big.join(lookup, key, "left")
    hot_keys = [r[key] for r in hot]
    buckets = min(partitions, max(2, math.ceil(hot[0]["count"] / share)))
    is_hot = F.col(key).isin(hot_keys)
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    salted_big = big.withColumn(_SALT, F.when(is_hot, F.pmod(row_hash, F.lit(buckets))).otherwise(F.lit(0)))
    salted_lookup = lookup.withColumn(
        _SALT,
        F.explode(F.when(is_hot, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))),
    ).withColumn(_SALT, F.col(_SALT).cast("long"))
    salted_big = salted_big.withColumn(_SALT, F.col(_SALT).cast("long"))
    return salted_big.join(salted_lookup, [key, _SALT], "left").drop(_SALT)


def geocode_lookup(listings: DataFrame, answers: DataFrame,
                   broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Add latitude and longitude by exact address; no listing is added or lost."""
    coords = answers.select("address", "latitude", "longitude")
    joined = lookup_join(listings, coords, "address", broadcast_rows)
    return joined.select(*listings.columns, "latitude", "longitude")


def enriched_listings(silver: DataFrame, answers: DataFrame,
                      broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Silver with coordinates and neighborhood, distinct and complete.

    This is the input of the outlier cascade: rows with a NULL or NaN in any
    of the nine columns are dropped.
    """
    located = with_neighborhood(geocode_lookup(silver, answers, broadcast_rows))
    return located.select(schemas.GOLD_COLUMNS).dropDuplicates().na.drop("any")


# -- resolving addresses through an outside geocoder ---------------------------

ANSWER_SCHEMA = schemas.ddl(schemas.GAZETTEER)

# Ranges of addresses for each core, so that one slow range doesn't hold up the rest.
RANGES_PER_CORE = 4


def _call_resolver(resolver: Callable[[str], Iterable[Mapping[str, Any]]]):
    names = [f.name for f in schemas.GAZETTEER.fields]

    def run(batches):
        for pdf in batches:
            out = {name: [] for name in names}
            for address in pdf["address"]:
                answers = list(resolver(address) or [])
                if not answers:
                    out["address"].append(address)
                    for name in out:
                        if name != "address":
                            out[name].append(None)
                    continue
                for position, answer in enumerate(answers):
                    out["address"].append(address)
                    rank = answer.get("result_rank")
                    out["result_rank"].append(position if rank is None else int(rank))
                    for name in ("latitude", "longitude", "formatted_address",
                                 "location_type", "requested_at"):
                        out[name].append(answer.get(name))
            frame = pd.DataFrame(out)
            frame["result_rank"] = frame["result_rank"].astype("Int32")
            frame["latitude"] = frame["latitude"].astype("float64")
            frame["longitude"] = frame["longitude"].astype("float64")
            frame["requested_at"] = pd.to_datetime(frame["requested_at"], utc=True)
            yield frame

    return run


def resolvable_addresses(listings: DataFrame) -> DataFrame:
    """Distinct addresses that are neither empty nor only white space."""
    return (
        listings.select("address").distinct()
        .where(F.col("address").isNotNull() & ~F.col("address").rlike(r"(?U)^\s*$"))
    )


def resolve_answers(addresses: DataFrame, resolver: Callable[[str], Iterable[Mapping[str, Any]]],
                    partitions: int | None = None) -> DataFrame:
    """Every answer of ``resolver`` for each address, one call per address.

    ``addresses`` must hold distinct addresses. An address without answers
    gives one row with NULL result_rank, so the caller can remember that it
    was asked. Resolver errors propagate and fail the job. ``partitions``
    bounds how many resolver calls run at once. Each task asks for a range of
    addresses in order, so a resolver that looks them up in a sorted store, or
    remembers the last street, needn't read the same place again and again.

    By default each core gets several ranges. The number is always given, as
    Spark would otherwise merge ranges by their bytes, and addresses are short
    for the time that asking takes: few tasks would do all the asking.
    """
    ranges = partitions or RANGES_PER_CORE * addresses.sparkSession.sparkContext.defaultParallelism
    ordered = addresses.select("address").repartitionByRange(ranges, "address").sortWithinPartitions("address")
    return ordered.mapInPandas(_call_resolver(resolver), ANSWER_SCHEMA)


def resolved_table(answers: DataFrame) -> DataFrame:
    """One row per asked address: coordinates of its first answer, NULL if none.

    Rows marking an address without answers have a NULL rank, which the
    lowest-rank choice ignores, so such addresses keep NULL coordinates.
    """
    return first_answers(answers)
