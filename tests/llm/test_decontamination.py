"""Benchmark passages in documents against a word-by-word search."""

from __future__ import annotations

import hashlib
import random
import re

from rentlake.llm.decontamination import contamination

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def brute_force(docs, items, window=13):
    out = []
    for i, text in docs:
        words, hit, ids = split(text), set(), set()
        for item, passage in items:
            own = split(passage)
            size = min(window, len(own))
            for a in range(len(own) - size + 1) if own else ():
                for b in range(len(words) - size + 1):
                    if words[b : b + size] == own[a : a + size]:
                        hit.update(range(b, b + size))
                        ids |= {str(item)} - {"None"}
        joined = ",".join(sorted(ids)).encode()
        out.append((i, len(words), len(hit), len(ids), hashlib.sha256(joined).hexdigest(),
                    bool(hit) and 20 * len(hit) >= len(words)))
    return sorted(out, key=str)


def test_same_as_search(spark, documents):
    rng = random.Random(1)
    vocabulary = ["the", "of", "a", "Été", "été", "x1", "wort", "東京", "b", "c"]
    text = lambda n: rng.choice([" ", "-", "\n "]).join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(rng.choice([13, 14, 30, 40]))) for i in range(30)]
    items += [(31, "rare short item"), (32, "solo"), (33, ""), (34, None), (35, "..."), (36, items[0][1]), (None, items[1][1])]
    docs = [(0, None), (1, ""), (2, "solo"), (3, "A Rare, SHORT item!"), (4, "--"), (5, items[0][1]), (5, items[0][1]),
            (None, items[1][1] + " more"), (6, " ".join(t for _, t in items[:9]))]
    for i in range(7, 60):
        a, b = rng.choice(items[:30])[1], rng.choice(items[:30])[1]
        docs.append((i, f"{text(rng.randrange(300))} {a} {b[rng.randrange(60):]} {text(20)}"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = contamination(documents(docs).withColumnRenamed("lang", "words"), benchmark)
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(docs, items)


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.contaminated for r in contamination(documents([(1, "a b")]), none).collect()] == [False]
    assert contamination(documents([]), spark.createDataFrame([(1, "a")], "item_id long, text string")).count() == 0
