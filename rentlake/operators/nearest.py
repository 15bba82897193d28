"""The nearest comparable flats of every listing, searched in blocks of nearby places.

Listings with the same coordinates, rooms and floor size have the same comparables
(but for themselves), so neighbours are sought once for each such spot and handed to
its listings at the end; no spot needs more than ``k + 1`` listings of another. Where
one building alone holds enough flats, the nearest are the next ones by floor size.
Everywhere else the search looks at places. Spark sorts them so that close ones lie
together and cuts them into blocks of about equal size. A place's neighbours in that
order limit how far its nearest can be, and only blocks within that reach are searched.
So dense and empty areas cost alike, and only the nearest pairs are ever shuffled.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlake import schemas
from rentlake.functions.geo import great_circle_km, space_point, z_order
from rentlake.operators.enrich import lookup_join
from rentlake.runtime import materialize, run_folder

#: Places that a task searches together, and how many it looks up at once.
BLOCK_PLACES, ASKED_AT_ONCE = 20_000, 256
#: Steps to both sides, in order of space, that give a first limit for the search.
FIRST_STEPS = 16

COMPARED = ["price", "total_price", "address", "floor_size", "number_of_bathrooms"]


def _within_building(known: DataFrame, k: int) -> DataFrame:
    """For each spot of places with more than ``k`` listings the nearest ones by floor size."""
    around = Window.partitionBy("place").orderBy("floor_size", "number").rowsBetween(-2 * (k + 1), 3 * k + 2)
    near = known.withColumn("near", F.collect_list("listing").over(around)).where("number = 1")
    ranked = F.transform("near", lambda c: F.struct(
        F.lit(0.0).alias("distance_km"), F.abs(c["floor_size"] - F.col("floor_size")).alias("floor_difference"), c.alias("listing")))
    return near.select("spot", F.slice(F.array_sort(ranked), 1, k + 1).alias("near"))


def _with_reach(k: int):
    """Adds ``reach``: within so many km in space each place has ``k`` others, found among its neighbours in order."""
    steps = FIRST_STEPS

    def run(places: pd.DataFrame) -> pd.DataFrame:
        places = places.sort_values("code", ignore_index=True)
        points, n = places[["x", "y", "z"]].to_numpy(), len(places)
        squares = np.full((n, 2 * steps), np.inf)
        for step in range(1, min(steps, n - 1) + 1):
            apart = ((points[step:] - points[:-step]) ** 2).sum(axis=1)
            squares[:-step, step - 1], squares[step:, steps + step - 1] = apart, apart
        places["reach"] = np.sqrt(np.sort(squares, axis=1)[:, k - 1]) * (1 + 1e-9) + 1e-6 if k <= 2 * steps else np.inf
        return places[places["listings"] <= k].drop(columns=["listings", "block"])

    return run


def _pairs_in_block(k: int):
    """Pairs each asking place with those of a block that are within its reach and may be among its nearest."""
    at_once = ASKED_AT_ONCE

    def run(held: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        asking = asking.sort_values("code", ignore_index=True)
        points, asked, reach = held[["x", "y", "z"]].to_numpy(), asking[["x", "y", "z"]].to_numpy(), asking["reach"].to_numpy()
        left, right = [np.empty(0, int)], [np.empty(0, int)]
        for first in range(0, len(asking), at_once):
            here, limit = asked[first : first + at_once], reach[first : first + at_once, None]
            low, high = (here - limit).min(axis=0), (here + limit).max(axis=0)
            near = np.flatnonzero(((points >= low) & (points <= high)).all(axis=1))
            apart = np.sqrt(sum((here[:, None, axis] - points[None, near, axis]) ** 2 for axis in range(3)))
            if len(near) > k:
                limit = np.minimum(limit, np.partition(apart, k, axis=1)[:, k, None] * (1 + 1e-9) + 1e-6)
            a, b = np.nonzero(apart <= limit)
            left.append(a + first)
            right.append(near[b])
        own = asking[["place", "latitude", "longitude"]].take(np.concatenate(left)).reset_index(drop=True)
        others = held[["place", "latitude", "longitude", "listings"]].take(np.concatenate(right)).reset_index(drop=True)
        return pd.concat([own, others.set_axis(["other", "latitude2", "longitude2", "listings"], axis=1)], axis=1)

    return run


def _near_places(places: DataFrame, k: int) -> DataFrame:
    """``place, other, distance_km``: for each place with at most ``k`` listings the places that hold the nearest."""
    point = [F.col("point")[axis].alias(axis) for axis in "xyz"]
    ordered = places.select("place", "latitude", "longitude", "number_of_rooms", "listings", *point, z_order(F.col("point")).alias("code"))
    ordered = ordered.repartitionByRange(1 + places.count() // BLOCK_PLACES, "number_of_rooms", "code")
    blocks = materialize(ordered.withColumn("block", F.spark_partition_id()), run_folder(places.sparkSession, "place-blocks"))
    group = ["block", "number_of_rooms"]
    columns = "place string, latitude double, longitude double"
    asking = blocks.groupBy(group).applyInPandas(
        _with_reach(k), f"{columns}, number_of_rooms int, x double, y double, z double, code long, reach double")
    boxes = blocks.groupBy(F.col("block").alias("visited"), "number_of_rooms").agg(*[f(axis).alias(f"{name}_{axis}") for axis in "xyz" for name, f in (("low", F.min), ("high", F.max))])
    outside = [F.greatest(F.col(f"low_{axis}") - F.col(axis), F.col(axis) - F.col(f"high_{axis}"), F.lit(0.0)) for axis in "xyz"]
    visits = asking.join(F.broadcast(boxes), "number_of_rooms").where(sum(o * o for o in outside) <= F.col("reach") * F.col("reach"))
    visits = visits.select("visited", "number_of_rooms", "place", "latitude", "longitude", *"xyz", "code", "reach")
    found = blocks.groupBy(group).cogroup(visits.groupBy("visited", "number_of_rooms")).applyInPandas(
        _pairs_in_block(k), f"{columns}, other string, latitude2 double, longitude2 double, listings long").select(
        "place", "other", "listings", great_circle_km(*map(F.col, ("latitude", "longitude", "latitude2", "longitude2"))).alias("distance_km"))
    by_distance = Window.partitionBy("place").orderBy("distance_km")  # counts equal distances together
    reached = F.when(F.sum("listings").over(by_distance) > k, F.col("distance_km"))
    last = F.min("reached").over(Window.partitionBy("place"))
    return (found.withColumn("reached", reached).withColumn("last", last)
            .where(F.col("last").isNull() | (F.col("distance_km") <= F.col("last"))).select("place", "other", "distance_km"))


def comparable_listings(gold: DataFrame, k: int = 5) -> DataFrame:
    """For each listing its ``k`` nearest with as many rooms, a row for each.

    Nearest by great-circle distance, equal distances by floor size, then by the smaller
    price, total price, address, floor size and bathrooms. Returns the six columns of the
    listing, rank, distance_km, floor_difference and the comparable's values. Fewer than
    ``k`` rows only where there are fewer comparables. ``gold`` holds distinct, complete rows.
    """
    spark = gold.sparkSession
    text = lambda *columns: F.concat_ws("|", *[F.col(c).cast("string") for c in columns])
    listings = materialize(
        gold.select(*schemas.SILVER_COLUMNS, "latitude", "longitude", F.struct(*COMPARED).alias("listing"),
                    text("latitude", "longitude", "number_of_rooms").alias("place"),
                    text("latitude", "longitude", "number_of_rooms", "floor_size").alias("spot")), run_folder(spark, "listings"))
    in_spot = Window.partitionBy("spot").orderBy("listing")
    known = materialize(
        listings.withColumn("number", F.row_number().over(in_spot)).where(F.col("number") <= k + 1)
        .select("spot", "place", "latitude", "longitude", "number_of_rooms", "floor_size", "listing", "number"), run_folder(spark, "comparables"))
    places = materialize(
        known.groupBy("place", "latitude", "longitude", "number_of_rooms").agg(F.count(F.lit(1)).alias("listings"))
        .withColumn("point", space_point()), run_folder(spark, "places"))
    sizes = places.select("place", "listings")
    within = _within_building(known.join(sizes.where(F.col("listings") > k), "place"), k)

    spots = known.where("number = 1").select("spot", "place", "floor_size")
    offered = known.select(F.col("place").alias("other"), "listing")
    pairs = _near_places(places, k).join(spots, "place").join(offered, "other").select(
        "spot", F.struct("distance_km", F.abs(F.col("listing.floor_size") - F.col("floor_size")).alias("floor_difference"), "listing").alias("near"))
    best = pairs.withColumn("n", F.row_number().over(Window.partitionBy("spot").orderBy("near"))).where(F.col("n") <= k + 1)
    around = best.groupBy("spot").agg(F.array_sort(F.collect_list("near")).alias("near"))

    found = lookup_join(listings, within.unionByName(around), "spot")
    others = F.slice(F.filter("near", lambda c: c["listing"] != F.col("listing")), 1, k)
    return found.select(*schemas.SILVER_COLUMNS, F.posexplode(others).alias("place_", "near_")).select(
        *schemas.SILVER_COLUMNS, (F.col("place_") + 1).alias("rank"), "near_.distance_km", "near_.floor_difference",
        *[F.col(f"near_.listing.{c}").alias(f"comparable_{c}") for c in COMPARED])
