"""The serving table: a schema contract and an all-or-nothing table publish.

``table_publish`` writes the new rows into a staging table, counting NULLs
per column in the same pass (``DataFrame.observe``), and swaps the staging
table in only when every count is zero. A failed write or a contract
violation therefore leaves the previous table readable and unchanged.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlake import schemas
from rentlake.runtime import path_exists, remove_own_folder

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


class SchemaContractError(ValueError):
    """The input lacks a serving column, has a wrong type or holds a NULL."""


def _check_columns(df: DataFrame, contract: T.StructType) -> None:
    present = {f.name: f.dataType for f in df.schema.fields}
    for field in contract.fields:
        if field.name not in present:
            raise SchemaContractError(f"column {field.name!r} is missing")
        found = present[field.name]
        if isinstance(field.dataType, T.LongType):
            ok = isinstance(found, _INTEGRAL)
        else:
            ok = isinstance(found, type(field.dataType))
        if not ok:
            raise SchemaContractError(
                f"column {field.name!r} has type {found.simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )


def _null_counts(contract: T.StructType):
    return [F.count_if(F.col(f.name).isNull()).alias(f.name) for f in contract.fields]


def _raise_on_nulls(counts: dict, contract: T.StructType) -> None:
    for field in contract.fields:
        if counts.get(field.name):
            raise SchemaContractError(
                f"column {field.name!r} holds {counts[field.name]} NULL value(s)"
            )


def conform(df: DataFrame, contract: T.StructType = schemas.SERVING) -> DataFrame:
    """Contract columns only, in order, integers widened to 64 bits (no checks)."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in contract.fields])


def schema_contract(df: DataFrame, contract: T.StructType = schemas.SERVING) -> DataFrame:
    """Check names, types and NULLs, then return the widened rows.

    Nullability flags are not trusted: NULLs are counted, all columns in one
    aggregation. Raises ``SchemaContractError`` naming the first bad column.
    """
    _check_columns(df, contract)
    counts = df.agg(*_null_counts(contract)).first().asDict()
    _raise_on_nulls(counts, contract)
    return conform(df, contract)


def _managed_location_blocked(spark: SparkSession, database: str, table: str) -> bool:
    """Whether the table's default folder exists without belonging to the registered table.

    This happens when a catalog that does not outlive the session forgot a
    table whose files are still in the warehouse; a managed table of that
    name can then no longer be created there.
    """
    location = f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/{table}"
    if not path_exists(spark, location):
        return False
    name = f"{database}.{table}"
    return not (spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "MANAGED")


def _swap_in(spark: SparkSession, database: str, table: str, tag: str, put_new: str) -> None:
    """Run ``put_new``, which creates the table, while the old one waits under another name.

    The old table comes back if that fails, and is dropped only afterwards.
    """
    target, backup = f"`{database}`.`{table}`", f"`{database}`.`{table}__before_{tag}`"
    existed = spark.catalog.tableExists(f"{database}.{table}")
    if existed:
        spark.sql(f"ALTER TABLE {target} RENAME TO {backup}")
    try:
        spark.sql(put_new)
    except BaseException:
        if existed:
            spark.sql(f"ALTER TABLE {backup} RENAME TO {target}")
        raise
    if existed:
        spark.sql(f"DROP TABLE {backup}")


def table_publish(df: DataFrame, database: str, table: str,
                  contract: T.StructType = schemas.SERVING) -> DataFrame:
    """Create ``database`` if absent and replace ``database.table`` with ``df``.

    Names and types are checked before anything is written; NULLs are
    counted while the rows are written to a staging table, which replaces
    the old table only if the counts are all zero. When the table's default
    folder is held by files the catalog no longer knows, the rows go to a new
    versioned folder registered under the table's name instead.
    """
    spark: SparkSession = df.sparkSession
    _check_columns(df, contract)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    target = f"`{database}`.`{table}`"
    tag = uuid.uuid4().hex[:12]
    observation = Observation(f"null_counts_{tag}")
    rows = conform(df, contract).observe(observation, *_null_counts(contract))
    if _managed_location_blocked(spark, database, table):
        location = f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/{table}__v{tag}"
        try:
            rows.write.mode("overwrite").parquet(location)
            _raise_on_nulls(observation.get, contract)
        except BaseException:
            remove_own_folder(spark, location)
            raise
        _swap_in(spark, database, table, tag, f"CREATE TABLE {target} USING parquet LOCATION '{location}'")
        return spark.table(target)
    staging = f"`{database}`.`{table}__staging_{tag}`"
    try:
        rows.write.mode("overwrite").format("parquet").saveAsTable(staging)
        _raise_on_nulls(observation.get, contract)
    except BaseException:
        spark.sql(f"DROP TABLE IF EXISTS {staging}")
        raise
    _swap_in(spark, database, table, tag, f"ALTER TABLE {staging} RENAME TO {target}")
    return spark.table(target)
