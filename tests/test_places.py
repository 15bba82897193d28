"""Comparable flats, clusters of a name and repaired neighborhoods on made-up listings."""

from __future__ import annotations

import math
import os
import random

import pandas as pd

from rentlake import schemas
from rentlake.operators import nearest
from rentlake.operators.clusters import chain_clusters
from rentlake.operators.nearest import comparable_listings
from rentlake.plans import places


def km(a, b):
    (lat1, lon1), (lat2, lon2) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def test_comparables_same_as_search(spark):
    """A building with most flats, a dense and an empty area, the poles, the date line, and few flats with 9 rooms."""
    rng = random.Random(8)
    spots = [(-23.55, -46.63)] * 250 + [(-23.5 - rng.random() / 50, -46.6 - rng.random() / 50) for _ in range(120)]
    spots += [(rng.uniform(-89.99, 89.99), rng.uniform(-180, 180)) for _ in range(60)] + [(10.0, 179.999), (10.0, -179.999), (-89.9, 3.0), (-89.9, -177.0)]
    gold = [(rng.randrange(900, 5000), 6000, f"Rua {i}, Norte, Cidade", rng.choice([30, 40, 41, 55, 70, rng.randrange(20, 300)]),
             9 if i in (3, 260, 400, 401) else 1 + i % 2, 1, *spot, " Norte") for i, spot in enumerate(spots)]
    got = {}
    for r in comparable_listings(spark.createDataFrame(gold, schemas.GOLD)).collect():
        got.setdefault(r.address, []).append((r.rank, round(r.distance_km, 6), r.floor_difference, r.comparable_price))
    for own in gold:
        others = sorted((km(own[6:8], o[6:8]), abs(own[3] - o[3]), o[:4]) for o in gold if o is not own and o[4] == own[4])
        expected = [(rank, round(d, 6), floor, o[0]) for rank, (d, floor, o) in enumerate(others[:5], 1)]
        assert sorted(got[own[2]]) == expected
    assert len(got["Rua 3, Norte, Cidade"]) == 3


def test_comparables_from_several_blocks(spark, monkeypatch):
    """The same flats in blocks so small that many places have their nearest in others."""
    monkeypatch.setattr(nearest, "BLOCK_PLACES", 25)
    test_comparables_same_as_search(spark)


def test_only_the_nearest_pairs_leave_a_block():
    """Made-up places on a plane: about as many pairs as there are nearest places, however many lie around."""
    rng = random.Random(10)
    places = pd.DataFrame([(str(i), 0.0, 0.0, 1, 1, rng.uniform(0, 9), rng.uniform(0, 9), 0.0, 0) for i in range(3000)],
                          columns=["place", "latitude", "longitude", "number_of_rooms", "listings", "x", "y", "z", "block"])
    places["code"] = places["x"].astype(int) * 10 + places["y"].astype(int)
    pairs = nearest._pairs_in_block(5)(places, nearest._with_reach(5)(places))
    assert set(pairs.groupby("place").size()) == {6}


def chains(points, step):
    """Sizes and centres of the groups found by walking from point to point."""
    left, out = [p for p in points if None not in p and not any(v != v for v in p[1:])], []
    while left:
        group = [left.pop()]
        for p in group:
            near = [q for q in left if q[0] == p[0] and km(p[1:], q[1:]) <= step]
            group += near
            left = [q for q in left if q not in near]
        out.append((group[0][0], len(group), *(round(sum(p[i] for p in group) / len(group), 6) for i in (1, 2))))
    return sorted(out)


def rounded(clusters):
    return sorted((r.name, r.answers, round(r.latitude, 6), round(r.longitude, 6)) for r in clusters.collect())


def test_clusters_same_as_walking(spark):
    """Chains much longer than a step, gaps just below and just above it, and blobs that face each other at about a step."""
    rng = random.Random(9)
    degree = math.degrees(1 / 6371.0)  # of latitude, for a km
    points = [("road", -23 + 19.9 * degree * i, -46.0) for i in range(12)]
    points += [("gap", -23 + 20.1 * degree * i, -46.0) for i in range(4)] + [("gap", -23.0, -46.0)]
    for name, apart in (("near", 19.0), ("far", 22.0)):
        for side in (0, apart):
            points += [(name, 5 + degree * (side + rng.uniform(-0.9, 0.9)), 100 + degree * rng.uniform(-0.9, 0.9)) for _ in range(60)]
    points += [(f"n{i % 5}", rng.uniform(-24, -22), rng.uniform(178.5, 180) * rng.choice([1, -1])) for i in range(150)]
    points += [("odd", None, 1.0), ("odd", float("nan"), 1.0), ("odd", 1.0, 2.0), (None, 1.0, 2.0)]
    found = chain_clusters(spark.createDataFrame(points, "name string, latitude double, longitude double"))
    assert rounded(found) == chains(points, 20.0)


def test_clusters_of_stored_answers(spark, sf_medium):
    answers = {}
    for table in ("gazetteer", "region_gazetteer"):
        for r in spark.read.parquet(os.path.join(sf_medium, f"{table}.parquet")).collect():
            best = answers.get((table, r.address))
            if best is None or r.result_rank < best.result_rank:
                answers[table, r.address] = r
    points = [(a.address.split(",")[1], a.latitude, a.longitude) for a in answers.values() if "," in a.address]
    several = [c for c in chains(points, 20.0) if c[1] > 1]
    expected = [c for c in several if sum(d[0] == c[0] for d in several) > 1]
    got = places.coordinate_clusters_from_tables(spark, sf_medium)
    assert rounded(got.withColumnRenamed("neighborhood", "name")) == expected and expected
    by_name = {}
    for r in got.collect():
        by_name.setdefault(r.neighborhood, []).append((r.cluster, -r.answers, r.latitude))
    for clusters in by_name.values():
        assert [c[0] for c in sorted(clusters)] == list(range(1, len(clusters) + 1))
        assert [c[1:] for c in sorted(clusters)] == sorted(c[1:] for c in clusters)


def test_repaired_neighborhoods(spark):
    addresses = ["Rua A, 100, Centro, Cidade", "Rua B, CENTRO , Cidade", "Rua C, 7, Centro, Cidade", "Rua D, São Luis, Cidade",
                 "Rua E, São  Luis, Cidade", "Rua F, Vila", "Rua G, 5, Bloco 2, vila, Cidade"]
    gold = spark.createDataFrame([(1, 1, a, 1, 1, 1, 0.0, 0.0, a.split(",")[1]) for a in addresses], schemas.GOLD)
    got = {r.address: (r.raw_neighborhood, r.neighborhood) for r in places.neighborhood_repair(gold).collect()}
    names = ["Centro", "Centro", "Centro", "São Luis", "São Luis", "Vila", "Vila"]
    assert got == {a: (a.split(",")[1], name) for a, name in zip(addresses, names)}


def test_map_tiles_add_up(spark, sf_medium):
    tiles = {(r.zoom, r.x, r.y): r.listings for r in places.rent_map_tiles_from_tables(spark, sf_medium).collect()}
    for (zoom, x, y), listings in tiles.items():
        if zoom < 16:
            assert listings == sum(tiles.get((zoom + 1, 2 * x + i, 2 * y + j), 0) for i in (0, 1) for j in (0, 1))
