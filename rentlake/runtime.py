"""Where jobs keep intermediate and stored data, and how they clean up.

Intermediate tables (the materialized input of the outlier cascade, the
resolved-address table, stream checkpoints) live under the session's shared
checkpoint folder, ``spark.checkpoint.dir``, so every executor and a
restarted driver can read them. A folder is set here only when the session
has none and runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set for local runs if absent."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: give the session a folder that every "
            "executor can read and write"
        )
    root = tempfile.mkdtemp(prefix="rentlake-checkpoints-")
    sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/rentlake/{name}-{uuid.uuid4().hex[:12]}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def create_file(spark: SparkSession, path: str) -> None:
    """Create an empty file, in one step on every file system."""
    fs, jpath = _fs_and_path(spark, path)
    fs.create(jpath, False).close()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run."""
    fs, jpath = _fs_and_path(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder (no recursion)."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath)]


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread ``df`` over at least ``partitions`` tasks (default: the cluster's parallelism).

    A table stored as a few large unsplittable files scans in a few tasks;
    this adds one round-robin shuffle only in that case. A large table
    already has more input splits than cores and is returned unchanged.
    """
    target = partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def materialize(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet to ``folder`` and return a scan of it.

    This cuts the lineage: later actions re-read the stored columns (with
    column pruning and filter pushdown) instead of recomputing the plan, and
    the data survives the loss of any executor.
    """
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
