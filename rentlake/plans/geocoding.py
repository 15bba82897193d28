"""Resolving listing addresses through an outside geocoder.

The resolver is any picklable callable ``resolver(address) -> answers``
where each answer is a mapping with ``latitude`` and ``longitude`` (and
optionally ``result_rank``, ``formatted_address``, ``location_type``,
``requested_at``), best first. It runs on the executors, once per distinct
address, and its answers are written to storage before any join reads
them, so later stages never call it again. Errors raised by the resolver
fail the job.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.operators import enrich
from rentlake.runtime import materialize, path_exists, remove_own_folder, run_folder
from rentlake.sources.tables import read_gazetteer

Resolver = Callable[[str], Iterable[Mapping[str, Any]]]

# Addresses asked without any answer are remembered in this hidden subfolder
# of the gazetteer store (Spark skips folders starting with "_" when reading).
UNANSWERED_FOLDER = "_unanswered"


def geocode_resolve(silver: DataFrame, resolver: Resolver, folder: str,
                    partitions: int | None = None) -> DataFrame:
    """Resolve each distinct, non-blank silver address once and store the result.

    Writes every answer under ``folder/answers`` and returns the stored
    coordinate table: one row per address with its first answer's latitude
    and longitude, both NULL when the resolver returned nothing.
    """
    answers = materialize(
        enrich.resolve_answers(enrich.resolvable_addresses(silver), resolver, partitions),
        f"{folder}/answers",
    )
    return materialize(enrich.resolved_table(answers), f"{folder}/resolved")


def gazetteer_refresh(silver: DataFrame, resolver: Resolver, store: str,
                      partitions: int | None = None) -> DataFrame:
    """Ask the resolver about silver addresses missing from the stored gazetteer.

    Addresses already stored, or asked before without an answer, are not
    asked again; new answers are appended to the store. Returns the store
    afterwards with exact repeats collapsed, one row per (address, result_rank).
    """
    spark = silver.sparkSession
    unanswered = f"{store.rstrip('/')}/{UNANSWERED_FOLDER}"
    known = read_gazetteer(spark, store).select("address") if path_exists(spark, store) else None
    if path_exists(spark, unanswered):
        asked = spark.read.schema("address string").parquet(unanswered)
        known = asked if known is None else known.unionByName(asked)
    todo = enrich.resolvable_addresses(silver)
    if known is not None:
        todo = todo.join(known.distinct(), "address", "left_anti")
    staging = run_folder(spark, "gazetteer-answers")
    try:
        answers = materialize(enrich.resolve_answers(todo, resolver, partitions), staging)
        answers.where(F.col("result_rank").isNotNull()).write.mode("append").parquet(store)
        answers.where(F.col("result_rank").isNull()).select("address").write.mode("append").parquet(unanswered)
    finally:
        remove_own_folder(spark, staging)
    return read_gazetteer(spark, store).dropDuplicates(["address", "result_rank"])
