"""Openings of conversations against a search through all of them."""

from __future__ import annotations

import hashlib
import random

import pytest

from rentlake.llm.prefix_trie import prefix_trie


def brute_force(turns, ids):
    told = {c: [] for c in ids}
    for c, turn, role, text in turns:
        if c is not None:
            told.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    told = {c: tuple(t[2:] for t in sorted(own)) for c, own in told.items()}
    nodes = {}
    for c, own in told.items():
        for depth in range(len(own) + 1):
            nodes.setdefault(own[:depth], []).append(c)
    out = []
    for path, members in nodes.items():
        below = [p for p in nodes if p[: len(path)] == path]
        ends = ",".join(map(str, sorted(c for c in members if told[c] == path)))
        out.append((min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members),
                    sum(len(p) == len(path) + 1 for p in below),
                    sum(not any(len(q) > len(p) and q[: len(p)] == p for q in below) for p in below),
                    sum((len(nodes[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("edge, task_turns", [(8, 100_000), (2, 100_000), (1, 5)])
def test_same_as_search(spark, edge, task_turns):
    """Made-up turns: shared openings, equal conversations far apart in number, long ones, odd values."""
    rng = random.Random(3)
    said = [("user", "é" * 3), ("user", "a"), ("assistant", "a"), ("use", "ra"), (None, None), ("", "x" * 50_000)]
    turns = []
    for c in [*range(60), 10**12, -5]:
        for turn in range(rng.choice([1, 2, 3, 5, 14])):
            turns.append((c, turn if turn else None, *(said[0] if rng.random() < 0.6 else rng.choice(said))))
    turns += [(c, t, "user", "same") for c in (70, 200_000, 71, 3_000_000) for t in range(12)]
    turns += [(None, 1, "user", "nobody"), (80, 1, "user", "twice"), (80, 1, "user", "twice")]
    rng.shuffle(turns)
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as keys", "2 as size")
    ids = spark.createDataFrame([(90,), (3,), (None,)], "conv_id long")
    got = prefix_trie(table, ids, edge, task_turns).collect()
    assert sorted(map(tuple, got), key=str) == brute_force(turns, [90, 3])


def test_without_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(none).count() == 0
    root = prefix_trie(none, spark.createDataFrame([(4,), (2,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in root] == [(2, 0, None, 2, 0, 1, 0)]
    assert root[0].ends_sha256 == hashlib.sha256(b"2,4").hexdigest()
