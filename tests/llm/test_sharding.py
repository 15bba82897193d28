"""Balanced shards against cutting a sorted list."""

from __future__ import annotations

import random
import zlib

from pyspark.sql import functions as F

from rentlake.llm.sharding import balanced_shards, write_shards


def cut(rows, shards, overhead=16):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    sizes = [len((text or "").encode()) + overhead for _, text in rows]
    total, before, out, filled = sum(sizes), 0, [], {}
    for (doc_id, text), size in zip(rows, sizes):
        shard = (2 * before + size) * shards // (2 * total)
        out.append((doc_id, size, zlib.crc32((text or "").encode()), shard, filled.get(shard, 0)))
        filled[shard] = filled.get(shard, 0) + 1
        before += size
    return sorted(out, key=str)


def test_same_as_cutting_a_list(spark, documents):
    rng = random.Random(5)
    rows = [(i, rng.choice(["", None, "é" * rng.randrange(300), "x"])) for i in rng.sample(range(10**12), 700)]
    rows += [(-3, "y" * 200_000), (None, "z")] + [(7, "same")] * 5
    docs = documents(rows).repartition(5).selectExpr("*", "1 as size", "2 as part")
    got = balanced_shards(docs, 9)
    assert sorted(map(tuple, got.collect()), key=str) == cut(rows, 9)


def test_shards_are_nearly_equal(spark, documents):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("ab"), (F.col("id") % 50).cast("int")).alias("text"))
    shards = balanced_shards(docs, 40).groupBy("shard").agg(F.sum("size").alias("bytes")).collect()
    share = sum(r["bytes"] for r in shards) / 40
    assert len(shards) == 40 and all(abs(r["bytes"] - share) <= 116 for r in shards)


def test_written_shards(spark, documents, tmp_path):
    rows = [(i, "text " * (i % 7)) for i in range(300)] + [(None, "no id")]
    write_shards(documents(rows), str(tmp_path / "shards"), 4)
    stored = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(((r["doc_id"], r["text"]) for r in stored.collect()), key=str) == sorted(rows, key=str)
    expected = {r["doc_id"]: r["shard"] for r in balanced_shards(documents(rows), 4).collect()}
    assert {r["doc_id"]: r["shard"] for r in stored.collect()} == expected


def test_no_documents(spark, documents, tmp_path):
    assert balanced_shards(documents([])).count() == 0
    write_shards(documents([]), str(tmp_path / "none"))
