"""From collected documents to token files for training, in five stages.

Each stage is a function of (spark, docs, folder of tables) over what its predecessor
kept. All but the last return rows of ``docs``, with its columns, whatever their names.

A null or empty text is not toxic, a near-duplicate or contaminated, so it stays. Rows
without a doc_id, and different texts with the same one, are judged each for itself. Of
rows repeated with the same doc_id and text, the removal of near-duplicates keeps one;
the other stages treat them alike. An empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.llm.decontamination import contamination
from rentlake.llm.mixing import labelled_domains, mixing_rates
from rentlake.llm.near_dedup import near_duplicates
from rentlake.llm.tables import free_name, keep_ids, repeat_ids, with_key
from rentlake.llm.token_files import write_and_index
from rentlake.llm.toxicity import toxicity
from rentlake.runtime import materialize, run_folder
from rentlake.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    aside = {c: free_name(docs, f"own_{c}") for c in docs.columns if c.lower() in ("score", "predicted")}
    judged = toxicity(docs.withColumnsRenamed(aside), labels).where("predicted = 0")
    return judged.select([F.col(aside.get(c, c)).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose texts share four fifths of their runs of five words."""
    keyed, key, repeated = with_key(docs)
    groups = near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text"))
    kept = keep_ids(keyed, groups.where("kept").select(F.col("doc_id").alias(key)), key)
    return (kept.dropDuplicates([key]) if repeated else kept).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without more than a trace of the benchmark."""
    keyed, key, _ = with_key(docs)
    found = contamination(keyed.select(F.col(key).alias("doc_id"), "text"), spark.read.parquet(table_path(folder, "benchmark")))
    return keep_ids(keyed, found.where("not contaminated").select(F.col("doc_id").alias(key)), key).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents drawn, some repeatedly, so that the languages have their target shares of tokens."""
    keyed, key, _ = with_key(docs)
    labelled = labelled_domains(docs, spark.read.parquet(table_path(folder, "labels")))
    rates = mixing_rates(keyed.select(F.col(key).alias("doc_id"), "text"), labelled)
    return repeat_ids(keyed, rates.select(F.col("doc_id").alias(key), "times"), key).select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of the documents; returns where each of them starts."""
    return write_and_index(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``, each stored before the next begins."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), run_folder(spark, name.replace(" ", "-")))
    return docs
