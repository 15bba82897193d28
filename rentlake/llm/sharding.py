"""Cut a table of documents into contiguous shards of nearly equal bytes.

The documents are laid out by doc_id over range partitions. Each partition sums up its
own bytes; the totals of the partitions before it are added to the running sum within
it, which gives the byte at which each document starts in the whole table. Equal cuts
of the total then give the shards. Texts aren't shuffled for this, only their sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlake.runtime import materialize, run_folder
from rentlake.sources.tables import table_path

#: Bytes that a document takes beside its text.
OVERHEAD = 16


def text_column() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def balanced_shards(docs: DataFrame, shards: int = 40, overhead: int = OVERHEAD) -> DataFrame:
    """The shard of each row of ``docs(doc_id, text)`` and its place there.

    Returns doc_id, size (UTF-8 bytes of the text and ``overhead``), text_crc32, shard
    (0 to ``shards`` - 1, ascending with doc_id) and slot (from 0 without gaps in each
    shard). A document goes where its middle byte falls, so that a shard's bytes differ
    from an equal share by no more than half a document at each end; a document
    larger than a share can leave the next shard empty. Null texts are empty.
    Repeated rows each get a place; rows without a doc_id come first. Other columns
    are ignored.
    """
    spark = docs.sparkSession
    text = text_column()
    sizes = materialize(
        docs.select("doc_id", (F.octet_length(text) + overhead).cast("long").alias("size"),
                    F.crc32(text.cast("binary")).alias("text_crc32"), F.monotonically_increasing_id().alias("row")),
        run_folder(spark, "document-sizes"))
    laid_out = materialize(
        sizes.repartitionByRange("doc_id", "row").withColumn("part", F.spark_partition_id()), run_folder(spark, "document-order"))
    totals = laid_out.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    starts = totals.select("part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("first_byte"),
                           F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first_row"),
                           F.sum("bytes").over(Window.partitionBy()).alias("total"))
    so_far = Window.partitionBy("part").orderBy("doc_id", "row").rowsBetween(Window.unboundedPreceding, 0)
    middle = 2 * (F.col("first_byte") + F.sum("size").over(so_far)) - F.col("size")  # twice, to stay whole
    placed = materialize(
        laid_out.join(F.broadcast(starts), "part")
        .select("doc_id", "size", "text_crc32", (F.col("first_row") + F.count(F.lit(1)).over(so_far) - 1).alias("place"),
                F.call_function("div", middle.cast("decimal(20,0)") * shards, 2 * F.col("total")).cast("int").alias("shard")),
        run_folder(spark, "document-places"))
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))  # one row for each shard
    return placed.join(F.broadcast(first), "shard").select(
        F.col("doc_id").cast("long"), "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))


def write_shards(docs: DataFrame, folder: str, shards: int = 40, overhead: int = OVERHEAD) -> None:
    """Write ``docs`` with all columns as Parquet to ``folder``, balanced shards in a subfolder ``shard=N`` each.

    Rows are in the order of doc_id; those with an equal doc_id share a shard.
    """
    first = (balanced_shards(docs, shards, overhead).groupBy("shard").agg(F.min("doc_id").alias("first"))
             .where("first is not null").orderBy("shard").collect())  # one row for each shard
    shard = F.lit(first[0]["shard"] if first else 0)
    for row in first[1:]:
        shard = F.when(F.col("doc_id") >= row["first"], row["shard"]).otherwise(shard)
    (docs.withColumn("shard", shard).repartitionByRange("shard", "doc_id").sortWithinPartitions("shard", "doc_id")
     .write.partitionBy("shard").parquet(folder))


def balanced_shards_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The 40 shards of ``documents``.

    ``law`` says what holds for them: near equal bytes. As documents would move if there
    were one more shard, ``grown_shard`` is null.
    """
    return balanced_shards(spark.read.parquet(table_path(folder, "documents"))).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
