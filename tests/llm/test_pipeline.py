"""Each stage of the corpus pipeline on a few made-up rows with odd ids and columns of clashing names."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def text(seed, n=60):
    return " ".join(f"w{(seed * 7919 + i * i) % 9973}" for i in range(n))


ROWS = [(1, text(1)), (2, text(2)), (2, text(2)), (3, text(1) + " more"), (None, text(3)), (None, text(4)), (4, None), (5, ""),
        (6, text(5)), (6, text(6)), (None, text(2))]


@pytest.fixture
def docs(documents):
    return documents(ROWS).selectExpr("*", "doc_id as times", "'c' as col", "0.5 as score", "1 as predicted", "9 as copy", "8 as document_key")


@pytest.fixture
def folder(spark, tmp_path):
    """Made-up labels (one toxic text) and a benchmark that holds one of the texts."""
    spark.createDataFrame([(i, 1, 0) for i in range(1, 7)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, text(3, 40))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def rows_of(df, docs):
    assert df.columns == docs.columns
    assert all(r.times == r.doc_id and r.col == "c" and float(r.score) == 0.5 and r.predicted == 1 and r.copy == 9 for r in df.collect())
    return Counter((r.doc_id, r.text) for r in df.collect())


def test_toxicity(spark, docs, folder):
    assert rows_of(corpus_pipeline.drop_toxic(spark, docs, folder), docs) == Counter(ROWS)


def test_near_duplicates(spark, docs, folder):
    kept = rows_of(corpus_pipeline.drop_near_duplicates(spark, docs, folder), docs)
    groups = [{(1, text(1)), (3, text(1) + " more")}, {(2, text(2)), (None, text(2))}]
    assert all(sum(kept[row] for row in group) == 1 for group in groups)
    others = [row for row in ROWS if not any(row in group for group in groups)]
    assert all(kept[row] == 1 for row in others) and sum(kept.values()) == len(others) + 2


def test_decontamination(spark, docs, folder):
    kept = rows_of(corpus_pipeline.drop_contaminated(spark, docs, folder), docs)
    assert kept == Counter(row for row in ROWS if row != (None, text(3)))


def test_mixing(spark, docs, folder):
    """All in one language: nothing needs to change."""
    assert rows_of(corpus_pipeline.mix_sources(spark, docs, folder), docs) == Counter(ROWS)


def test_token_files(spark, docs, folder):
    assert corpus_pipeline.write_tokens(spark, docs, folder).count() == len(ROWS)


def test_no_documents(spark, docs, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where(F.lit(False)), folder).count() == 0
