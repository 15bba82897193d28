"""Ranked documents against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from rentlake.llm import lexical_search
from rentlake.llm.lexical_search import best_of, search

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def score_all(docs, items, k):
    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)]
    length = sum(sum(own.values()) for _, own in held)
    df = Counter(t for _, own in held for t in own)
    out = []
    for item_id, text in set(items):
        scores = []
        for doc_id, own in held:
            m = 100 - 25 + 25 * sum(own.values()) * len(held) // length
            scores.append((-sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 12 * m))
                                for t in terms(text) if t in own), doc_id is None, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(s for s in scores if s[0])[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("together, block_bytes", [(16_384, 8 << 20), (7, 300)])
def test_same_as_scoring_all(spark, documents, monkeypatch, together, block_bytes):
    rng = random.Random(6)
    common, rare = ["the", "Of", "a"], [f"wort{i}" for i in range(60)] + ["Été", "été", "東京", "x_1", "É"]
    text = lambda n: rng.choice([" ", "-", "\n"]).join(rng.choice(common if rng.random() < 0.7 else rare) for _ in range(n))
    docs = [(i, text(rng.choice([1, 5, 40]))) for i in range(300)]
    docs += [(1000, None), (1001, ""), (1002, "..."), (1003, "the " * 50_000), (None, docs[5][1]), (5, docs[5][1]), (5, docs[5][1])]
    docs += [(2000 + i, docs[7][1]) for i in range(60)]
    items = [(i, text(rng.choice([1, 3, 30]))) for i in range(25)] + [(50, ""), (51, None), (52, "unknown"), (None, "the wort1"), (3, "a b c")]
    items += items[:2]
    monkeypatch.setattr(lexical_search, "SCORED_TOGETHER", together)
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    got = search(documents(docs).withColumnRenamed("lang", "terms"), spark.createDataFrame(items, "item_id long, text string"), 6)
    assert sorted(map(tuple, got.collect()), key=str) == score_all(docs, items, 6)


def test_no_new_accumulators_once_the_rest_is_too_weak():
    """Of the many documents with the common term only those with the rare one are scored."""
    found = {0: (np.arange(2), np.array([900, 800])), 1: (np.arange(1000), np.full(1000, 500))}
    where, scores = best_of(found, 1000, [(0, 100), (1, 1)], 2, 0)
    assert where.tolist() == [0, 1] and scores.tolist() == [90_500, 80_500]


def test_nothing_to_search(spark, documents):
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(documents([]), items).count() == 0
    assert search(documents([(1, "a")]), items.limit(0)).count() == 0
