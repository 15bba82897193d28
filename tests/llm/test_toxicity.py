"""Toxicity scores on documents whose labels weren't learnt from, and on odd rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rentlake.llm.toxicity import is_held_out, toxicity, toxicity_from_tables


def test_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    scored = toxicity_from_tables(spark, folder).join(labels, "doc_id").where("held_out")
    rates = {r.toxic: r.p for r in scored.groupBy("toxic").agg(F.avg("predicted").alias("p")).collect()}
    # One in sixteen of the toxic ones has lost its toxic words to repetition or upper-case noise.
    assert rates[1] > 0.85 and rates[0] < 0.01


def test_a_text_repeated_for_a_third_of_the_labels_counts_once(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    docs, labels = docs.select("doc_id", "text"), labels.select("doc_id", "toxic")
    learnt = labels.where(~is_held_out(F.col("doc_id")))
    text = docs.join(learnt.where("toxic = 1"), "doc_id").where("length(text) between 3000 and 9000").orderBy("doc_id").first().text
    # Made-up copies, half of them with a word of their own at the end.
    copies = spark.range(10_000_000, 10_001_600).select(
        F.col("id").alias("doc_id"), F.concat(F.lit(text), F.when(F.col("id") % 2 == 0, F.concat(F.lit(" x"), "id")).otherwise("")).alias("text"))
    scored = toxicity(docs.union(copies), learnt.union(copies.select("doc_id", F.lit(1))))
    rates = {r.toxic: r.p for r in scored.join(labels.where(is_held_out(F.col("doc_id"))), "doc_id")
             .groupBy("toxic").agg(F.avg("predicted").alias("p")).collect()}
    assert rates[1] > 0.8 and rates[0] < 0.01


def test_odd_rows(spark, documents):
    # Made-up insults: words that only the toxic rows hold.
    rows = [(i, "You zorblax, grimwort you" if i % 2 else f"quiet words {i}") for i in range(60)]
    rows += [(None, "ZORBLAX!! grimworts"), (61, None), (62, ""), (62, ""), (63, "quiet " * 20_000 + "zorblax grimwort")]
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(None, 1), (61, None)], "doc_id long, toxic int")
    table = documents(rows).withColumnRenamed("lang", "score")
    got = toxicity(table, labels)
    assert got.columns == ["doc_id", "text", "source", "n_chars", "score", "predicted"]
    assert {(r.doc_id, r.predicted) for r in got.collect()} == {
        *((i, i % 2) for i in range(60)), (None, 1), (61, 0), (62, 0), (63, 1)}
    assert {r.predicted for r in toxicity(table, labels.limit(0)).collect()} == {0}
    assert toxicity(table.limit(0), labels).count() == 0
