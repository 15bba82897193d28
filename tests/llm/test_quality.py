"""Quality rules and the quality classifier: counts by another way, verdicts on labelled documents."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentlake.llm.quality_model import ROUNDS, co_train, fit_views, most_certain, quality_scores, quality_scores_from_tables
from rentlake.llm.quality_rules import quality_verdicts, quality_verdicts_from_tables


def counts(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(5)}
    lines = text.split("\n")
    duplicates = sum(bool(re.search("[^\x20\x09-\x0D]", line)) and line in lines[:i] for i, line in enumerate(lines))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), duplicates, len(repeated))


def test_counts(spark, documents):
    rng = random.Random(4)
    parts = ["a", "b", "é", " ", "|", "# ", "\n", " ", "\x0b", "\x1c", "東京 ", "a b c d e ", "\r"]
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randrange(80)))) for i in range(300)]
    rows += [(None, "x"), (1, None), (2, ""), (3, "word " * 5000), (3, "word " * 5000)]
    got = quality_verdicts(documents(rows).withColumnRenamed("lang", "votes")).collect()
    expected = []
    for i, text in rows:
        c = counts(text)
        expected.append((i, *c, c[0] < 10 or 100 * c[4] > 20 * c[0]))
    assert sorted((tuple(r)[:7] for r in got), key=str) == sorted(expected, key=str)
    assert not any(r.kept and r.base_failed for r in got)
    assert quality_verdicts(documents([])).count() == 0


def accuracy(verdicts, labels):
    joined = verdicts.select("doc_id", "kept").join(labels.where("quality is not null"), "doc_id")
    return {r.quality: r.kept for r in joined.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}


@pytest.mark.parametrize("folder_name", ["sf0.001", "sf0.01", "sf0.1"])
def test_rules_on_labelled_documents(spark, data_dir, folder_name):
    folder = os.path.join(data_dir, folder_name)
    kept = accuracy(quality_verdicts_from_tables(spark, folder), spark.read.parquet(os.path.join(folder, "labels.parquet")))
    assert kept[1] > 0.9 and kept[0] < 0.1


def test_rules_count_a_repeated_text_once(spark, sf_medium):
    docs, labels = (spark.read.parquet(os.path.join(sf_medium, f"{t}.parquet")) for t in ("documents", "labels"))
    # A made-up repetitive text, as often as more than a third of all rows.
    text = "one two three four five six seven. " * 40 + "\nbuy this now" * 30
    copies = spark.range(10_000_000, 10_000_600).select(F.col("id").alias("doc_id"), F.lit(text).alias("text"))
    kept = accuracy(quality_verdicts(docs.select("doc_id", "text").union(copies)), labels)
    assert kept[1] > 0.9 and kept[0] < 0.1


def test_classifier_on_held_out_documents(spark, sf_medium):
    documents, labels = (spark.read.parquet(os.path.join(sf_medium, f"{t}.parquet")) for t in ("documents", "labels"))
    kept = accuracy(quality_scores(documents, labels.where("doc_id % 2 = 0")), labels.where("doc_id % 2 = 1"))
    assert kept[1] > 0.95 and kept[0] < 0.3
    assert quality_scores_from_tables(spark, sf_medium).count() == documents.count()


def test_rounds_same_as_on_lists(spark):
    """Two views of made-up numbers: the rounds on a table against the same rounds on lists."""
    rng = np.random.default_rng(1)
    truth = rng.random(600) < 0.5
    views = [np.where(truth, 1, -1)[:, None] * np.array([1.0, 0.5]) + rng.normal(0, 0.8, (600, 2)) for _ in range(2)]
    known, label = tuple(v[:40] for v in views), truth[:40].astype(float)
    pool = spark.createDataFrame([(i, *(v[i].tolist() for v in views)) for i in range(40, 600)], "text_id long, content array<double>, metadata array<double>")
    taught, left = ([], []), np.arange(40, 600)
    for _ in range(ROUNDS):
        odds = [views[v][left] @ b[:-1] + b[-1] for v, b in enumerate(fit_views(known, label, taught))]
        sure = [np.abs(o) > np.log(0.95 / 0.05) for o in odds]
        if not (sure[0] | sure[1]).any():
            break
        for teacher, pupil in ((0, 1), (1, 0)):
            taught[pupil].append((views[pupil][left[sure[teacher]]], (odds[teacher][sure[teacher]] > 0).astype(float)))
        left = left[~(sure[0] | sure[1])]
    assert len(left) < 500 and len(taught[0]) > 1
    for got, expected in zip(co_train(known, label, pool, 10_000), fit_views(known, label, taught)):
        assert np.allclose(got, expected, atol=1e-4)
    few = most_certain(pool, fit_views(known, label, ([], [])), 50)
    assert all(30 < few[c].notna().sum() < 75 for c in ("content_label", "metadata_label"))


def test_classifier_on_odd_rows(spark, documents):
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id long, quality int")
    rows = [(1, "a b"), (1, "a b"), (None, None), (4, "")]
    assert [r.score for r in quality_scores(documents(rows), labels).collect()] == [1.0] * 4
    both = labels.union(spark.createDataFrame([(4, 0)], "doc_id long, quality int"))
    assert quality_scores(documents(rows).selectExpr("*", "1 as text_id", "2 as label", "3 as content"), both).count() == 4
    nulls = documents(rows).withColumns({"lang": F.lit(None), "n_chars": F.lit(None).cast("long")})
    assert all(0 <= r.score <= 1 for r in quality_scores(nulls, both).collect())
    assert quality_scores(documents([]), labels).count() == 0
