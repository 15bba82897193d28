"""Structured Streaming jobs over arriving bronze rows and result pages.

Every job reads its source with a declared schema, keeps its progress and
state in a checkpoint folder, and writes through an exactly-once sink (the
file sink's commit log, or an idempotent overwrite per micro-batch), so it
can be stopped at any point and restarted without losing or repeating rows.

Deduplication state (one entry per distinct listing or page id) lives in
the RocksDB state store when the session has not chosen another provider,
so it can grow past executor memory.

A folder written by a streaming file sink holds a commit log that decides
which files any reader sees; such a store must be written by its stream
only, never also by a batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentlake import schemas
from rentlake.functions.parsing import neighborhood_of
from rentlake.operators import clean, extract

STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_DEFAULT_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Use the RocksDB state store unless the session chose a provider itself."""
    current = spark.conf.get(STATE_PROVIDER_KEY, None)
    if current in (None, "", _DEFAULT_PROVIDER):
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)


def read_stream(spark: SparkSession, source: str, schema, base_path: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream with a declared schema; ``source`` may be a folder or a glob."""
    reader = spark.readStream.schema(schema)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _start(spark: SparkSession, writer, state_partitions: int | None) -> StreamingQuery:
    """Start a query; ``state_partitions`` sizes the state of a new checkpoint.

    The stream copies the session's settings when it starts and records the
    number of state partitions in its checkpoint at the first batch, so the
    value only matters for a new checkpoint; restarts keep the recorded one.
    """
    if not state_partitions:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


def _run(query: StreamingQuery, timeout_s: float | None) -> None:
    """Wait for an available-now query; a timeout stops it and raises (a rerun resumes)."""
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    if finished is False:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} stopped after {timeout_s} s; "
                           "run again with the same checkpoint to continue")


def silver_stream(bronze: DataFrame) -> DataFrame:
    """Parsed, complete bronze rows deduplicated across all micro-batches.

    Incomplete rows are dropped before the deduplication state sees them,
    and each text is parsed once per row.
    """
    parsed = clean.parse_listings_once(bronze).na.drop("any")
    return parsed.dropDuplicates(schemas.SILVER_COLUMNS)


def bronze_stream_to_silver(spark: SparkSession, source: str, store: str, checkpoint: str,
                            base_path: str | None = None, max_files_per_trigger: int | None = None,
                            available_now: bool = True, timeout_s: float | None = None,
                            state_partitions: int | None = None) -> StreamingQuery:
    """Maintain silver at ``store`` from bronze files arriving under ``source``.

    With ``available_now`` the query processes everything present and stops;
    otherwise it keeps running and the caller owns the returned query.
    """
    prefer_rocksdb_state(spark)
    stream = read_stream(spark, source, schemas.BRONZE, base_path, max_files_per_trigger)
    writer = (
        silver_stream(stream).writeStream.format("parquet")
        .option("path", store).option("checkpointLocation", checkpoint).outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = _start(spark, writer, state_partitions)
    if available_now:
        _run(query, timeout_s)
    return query


def _overwrite_each_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def neighborhood_profile_stream(spark: SparkSession, source: str, store: str, checkpoint: str,
                                base_path: str | None = None,
                                max_files_per_trigger: int | None = None,
                                available_now: bool = True,
                                timeout_s: float | None = None,
                                state_partitions: int | None = None) -> StreamingQuery:
    """Per-neighborhood silver counts and mean rent and area, kept current as bronze arrives.

    The full result table is rewritten after every micro-batch (complete
    mode), which makes a replayed batch harmless.
    """
    prefer_rocksdb_state(spark)
    stream = read_stream(spark, source, schemas.BRONZE, base_path, max_files_per_trigger)
    located = silver_stream(stream).withColumn("neighborhood", neighborhood_of("address"))
    profile = located.where(F.col("neighborhood").isNotNull()).groupBy("neighborhood").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("price").alias("avg_price"),
        F.avg("floor_size").alias("avg_floor_size"),
    )
    writer = (
        profile.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(store))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = _start(spark, writer, state_partitions)
    if available_now:
        _run(query, timeout_s)
    return query


def pages_stream_to_bronze(spark: SparkSession, source: str, store: str, checkpoint: str,
                           base_path: str | None = None, max_files_per_trigger: int | None = None,
                           available_now: bool = True,
                           timeout_s: float | None = None,
                           state_partitions: int | None = None) -> StreamingQuery:
    """Append the cards of arriving result pages to a date-partitioned bronze store.

    A page id seen before adds nothing (deduplication state keyed by page_id). Pages are
    parsed where they are read, so that only their texts reach the deduplication.
    The file sink's commit log makes every micro-batch land exactly once.
    """
    prefer_rocksdb_state(spark)
    pages = read_stream(spark, source, schemas.RESULT_PAGES, base_path, max_files_per_trigger)
    cards = extract.cards_of(extract.page_cards(pages).dropDuplicates(["page_id"]))
    writer = (
        cards.writeStream.format("parquet").partitionBy("scrape_date")
        .option("path", store).option("checkpointLocation", checkpoint).outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = _start(spark, writer, state_partitions)
    if available_now:
        _run(query, timeout_s)
    return query


def daily_card_counts_stream(spark: SparkSession, source: str, store: str, checkpoint: str,
                             base_path: str | None = None,
                             max_files_per_trigger: int | None = None,
                             late_after_days: int = 2, available_now: bool = True,
                             timeout_s: float | None = None,
                             state_partitions: int | None = None) -> StreamingQuery:
    """Fetches and cards per run date from a page stream, late fetches set aside.

    A fetch is late when fetched at or after midnight UTC ``late_after_days``
    days after its run date; it is counted in late_fetches only. Lateness
    depends on the row, not on arrival, so the result is the same for any
    arrival order.
    """
    pages = read_stream(spark, source, schemas.RESULT_PAGES, base_path, max_files_per_trigger)
    counted = extract.with_card_counts(pages.select("scrape_date", "fetched_at", "html"))
    cutoff = (F.unix_date("scrape_date").cast("long") + late_after_days) * 86400
    late = F.unix_seconds("fetched_at") >= cutoff
    per_day = counted.groupBy("scrape_date").agg(
        F.count_if(~late).alias("fetches"),
        F.coalesce(F.sum(F.when(~late, F.col("cards"))), F.lit(0)).cast("long").alias("cards"),
        F.count_if(late).alias("late_fetches"),
    )
    writer = (
        per_day.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(store))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = _start(spark, writer, state_partitions)
    if available_now:
        _run(query, timeout_s)
    return query


# -- reference SQL (DuckDB) for the final state of the running profile -------------------

def _profile_sql() -> str:
    from rentlake.plans.medallion import SILVER_CTES_SQL

    return f"""WITH {SILVER_CTES_SQL}
SELECT string_split(address, ',')[2] AS neighborhood, count(*) AS listings,
       avg(price) AS avg_price, avg(floor_size) AS avg_floor_size
FROM silver WHERE string_split(address, ',')[2] IS NOT NULL
GROUP BY string_split(address, ',')[2]"""


NEIGHBORHOOD_PROFILE_STREAM_SQL = _profile_sql()


# -- queries over a table folder -------------------------------------------------------

def _table_source(folder: str, name: str) -> tuple[str, str]:
    """A glob naming exactly one table's files, and its base path, for a file stream."""
    base = folder.rstrip("/")
    return f"{base}/{name}.parque[t]", base


def _run_folder_paths(spark: SparkSession, name: str) -> tuple[str, str]:
    from rentlake.runtime import run_folder

    root = run_folder(spark, name)
    return f"{root}/store", f"{root}/checkpoint"


def bronze_stream_to_silver_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    source, base = _table_source(folder, "bronze_listings")
    store, checkpoint = _run_folder_paths(spark, "silver-stream")
    bronze_stream_to_silver(spark, source, store, checkpoint, base_path=base,
                            state_partitions=spark.sparkContext.defaultParallelism)
    return spark.read.schema(schemas.SILVER).parquet(store)


def neighborhood_profile_stream_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    source, base = _table_source(folder, "bronze_listings")
    store, checkpoint = _run_folder_paths(spark, "profile-stream")
    neighborhood_profile_stream(spark, source, store, checkpoint, base_path=base,
                                state_partitions=spark.sparkContext.defaultParallelism)
    return spark.read.parquet(store).select("neighborhood", "listings", "avg_price", "avg_floor_size")


def pages_stream_to_bronze_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    source, base = _table_source(folder, "result_pages")
    store, checkpoint = _run_folder_paths(spark, "pages-stream")
    pages_stream_to_bronze(spark, source, store, checkpoint, base_path=base,
                           state_partitions=spark.sparkContext.defaultParallelism)
    return spark.read.schema(schemas.BRONZE).parquet(store).select(
        [f.name for f in schemas.BRONZE.fields])


def daily_card_counts_stream_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    source, base = _table_source(folder, "result_pages")
    store, checkpoint = _run_folder_paths(spark, "card-count-stream")
    daily_card_counts_stream(spark, source, store, checkpoint, base_path=base,
                             state_partitions=spark.sparkContext.defaultParallelism)
    return spark.read.parquet(store).select("scrape_date", "fetches", "cards", "late_fetches")
