"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest

from rentlake.llm import near_dedup
from rentlake.llm.near_dedup import near_duplicates, near_duplicates_from_tables

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, k, percent=80):
    sets = {}
    for i, text in rows:
        words = re.findall("[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[i] = {tuple(words[j : j + k]) for j in range(max(1, len(words) - k + 1))} if words else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                shared, union = len(sets[a] & sets[b]), len(sets[a] | sets[b])
                if shared and 100 * shared >= percent * union and group[a] > group[b]:
                    group[a], changed = group[b], True
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def answers(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def edited(words, rng, share):
    return [rng.choice(["x", "y", "zz"]) + w if rng.random() < share else w for w in words]


@pytest.mark.parametrize("k, block_rows", [(2, 2048), (5, 2048), (5, 2)])
def test_same_groups_as_all_pairs(spark, documents, monkeypatch, k, block_rows):
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", block_rows)  # small blocks: buckets span several
    rng = random.Random(k)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = [(0, "One two three"), (1, "one  TWO\nthree"), (2, "ÀB c"), (3, "àb c"), (4, None), (5, ""), (6, " \t"),
            (7, "a"), (8, "A"), (9, "b")]
    for _ in range(12):  # families of copies with more and more edits, so that some links lead over others
        base = [rng.choice(vocabulary) for _ in range(rng.choice([8, 40, 150]))]
        for _ in range(12):
            rows.append((len(rows), " ".join(edited(base, rng, rng.choice([0, 0.01, 0.03, 0.06, 0.1])))))
    rng.shuffle(rows)
    assert answers(near_duplicates(documents(rows), k)) == brute_force(rows, k)


def test_empty_table_and_clashing_columns(spark, documents):
    assert near_duplicates(documents([])).count() == 0
    odd = spark.createDataFrame([(1, "a b", 5, "x"), (1, "a b", 6, "y"), (None, "a b", 7, "z"), (None, "q", 8, "z")],
                                "doc_id int, text string, bucket int, component string")
    assert sorted(near_duplicates(odd).collect(), key=str) == sorted(
        [(1, 1, 1, True), (1, 1, 1, True), (None, 1, 1, False), (None, 1, None, True)], key=str)


def test_finds_every_link_of_stored_documents(spark, sf_medium):
    """All pairs that share a shingle, compared on whole sets."""
    docs = spark.read.parquet(os.path.join(sf_medium, "documents.parquet"))
    sets, holders, group = {}, {}, {}
    for doc_id, text in docs.select("doc_id", "text").collect():
        words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        sets[doc_id] = set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} - {()}
        group[doc_id] = doc_id
        for shingle in sets[doc_id]:
            holders.setdefault(shingle, []).append(doc_id)

    def first(i):
        while group[i] != i:
            i = group[i]
        return i

    for one, own in sets.items():
        for other, shared in Counter(d for shingle in own for d in holders[shingle] if d < one).items():
            if 100 * shared >= 80 * (len(own) + len(sets[other]) - shared):
                a, b = sorted((first(one), first(other)))
                group[b] = a
    got = {r.doc_id: r.component_id for r in near_duplicates_from_tables(spark, sf_medium).collect()}
    assert got == {i: first(i) for i in group} and len(set(got.values())) < len(got)
