"""Stored silver and gold layers: whole-layer overwrite, versions, and declared-schema scan.

A versioned layer keeps its last two versions in two subfolders. A new version is written
over the older one; an empty file named for its number, created last, makes it the current
one. That single step either happened or not, so a stop at any moment leaves one complete
version to read, and the next attempt writes over whatever a failed one left behind. Jobs
that began to read the version before can finish.
"""

from __future__ import annotations

from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlake import schemas
from rentlake.runtime import create_file, list_files, path_exists


def _qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of a path, as Spark reports input files."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm.org.apache.hadoop.fs.Path(fs.makeQualified(jpath).toUri()).toString().rstrip("/")


def _uri_key(uri: str) -> tuple[str, str, str]:
    parts = urlparse(uri)
    return parts.scheme, parts.netloc, unquote(parts.path).rstrip("/")


def _input_roots(df: DataFrame) -> list[str]:
    """The files and folders that the plan of ``df`` was told to read, not what they hold."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    roots = []
    for leaf in (leaves.apply(i) for i in range(leaves.size())):
        if leaf.getClass().getSimpleName() == "LogicalRelation" and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation":
            paths = leaf.relation().location().rootPaths()
            roots += [paths.apply(i).toString() for i in range(paths.size())]
    return roots


def reads_path(df: DataFrame, path: str, above: bool = True) -> bool:
    """Whether ``df`` reads ``path``, something in it, or (with ``above``) a folder that holds it.

    Nothing can read a path that does not exist yet. Only the paths named in the plan
    are compared, however many files they hold.
    """
    if not path_exists(df.sparkSession, path):
        return False
    scheme, netloc, target = _uri_key(_qualified(df.sparkSession, path))
    for root in _input_roots(df):
        s, n, source = _uri_key(root)
        if (s, n) == (scheme, netloc) and (f"{source}/".startswith(f"{target}/") or above and f"{target}/".startswith(f"{source}/")):
            return True
    return False


def layer_overwrite(df: DataFrame, path: str) -> int:
    """Replace the whole layer at ``path`` with ``df``; return the rows written.

    Refuses a ``df`` that reads ``path`` itself, since the overwrite would
    delete its own input. The row count is observed during the write, so the
    plan runs once.
    """
    if reads_path(df, path):
        raise ValueError(f"refusing to overwrite {path}: the rows are computed from it")
    return _write_counted(df, path)


def _write_counted(df: DataFrame, path: str) -> int:
    observation = Observation("layer_rows")
    df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return int(observation.get["rows"])


SLOTS = ("version-a", "version-b")
MARKER = "_complete-"


def _versions(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """Number (0 if incomplete) and folder of both places for a version, the current one last."""
    found = []
    for slot in SLOTS:
        names = list_files(spark, f"{path}/{slot}")
        found.append((max([int(n.removeprefix(MARKER)) for n in names if n.startswith(MARKER)], default=0), f"{path}/{slot}"))
    return sorted(found)


def current_version(spark: SparkSession, path: str) -> str:
    """The folder with the rows of a layer: its newest complete version, or ``path`` if it has none."""
    number, folder = _versions(spark, path)[-1]
    return folder if number else path


def next_version(spark: SparkSession, path: str) -> str:
    """The folder to write the next version of a layer to; readers don't look there yet."""
    return _versions(spark, path)[0][1]


def switch_version(spark: SparkSession, path: str) -> None:
    """Make the completely written next version of a layer the current one."""
    (number, written), (newest, _) = _versions(spark, path)
    if number or not path_exists(spark, written):
        raise ValueError(f"no new version of {path} was written")
    create_file(spark, f"{written}/{MARKER}{newest + 1}")


def layer_safe_replace(df: DataFrame, path: str) -> int:
    """Replace the versioned layer at ``path`` with ``df``; return the rows written.

    Until all rows are stored, and after any failure, the layer reads as before. ``df`` may
    read the current version. A layer that was written without versions can be replaced too;
    its old files stay, but are no longer read. One job at a time may replace a layer.
    """
    target = next_version(df.sparkSession, path)
    if reads_path(df, target, above=False):
        raise ValueError(f"refusing to overwrite {target}: the rows are computed from it")
    rows = _write_counted(df, target)
    switch_version(df.sparkSession, path)
    return rows


def layer_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored layer, with or without versions, with its declared schema, columns in schema order."""
    return spark.read.schema(schema).parquet(current_version(spark, path)).select([f.name for f in schema.fields])


def silver_scan(spark: SparkSession, path: str) -> DataFrame:
    return layer_scan(spark, path, schemas.SILVER)


def gold_scan(spark: SparkSession, path: str) -> DataFrame:
    return layer_scan(spark, path, schemas.GOLD)
