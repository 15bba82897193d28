"""Recommended session settings for the listing jobs.

None of the jobs depends on these for correct results; they bound memory and
let Spark re-plan at run time:

* adaptive execution with skew-join splitting and partition coalescing;
* Arrow batches capped by bytes as well as rows, since a saved page can hold
  hundreds of KB of inline script and the HTML parse runs over Arrow batches;
* the RocksDB state store for streaming deduplication state;
* UTC as the session time zone, so run dates and fetch times compare as stored.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1024",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
}


def with_recommended_conf(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply the recommended settings to a session builder."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder
