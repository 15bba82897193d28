"""Groups of points linked by steps of limited length, for each name separately.

Cells of space are so small that all points of one are linked. Only neighbouring cells
are compared, and only until one pair of points within reach is found: first one point
for each box of a cell, then, between boxes at a distance where that can't decide,
smaller boxes, and at last the points themselves. What remains is a small graph of cells.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlake.functions.geo import cell, great_circle_km, shifts, space_point
from rentlake.runtime import materialize, run_folder

#: Each kind of box has this part of the edge of the one before.
FINER = 10


def _linked_cells(points: DataFrame, edge: float, step_km: float) -> DataFrame:
    """``name, one, other``: pairs of cells with points at most ``step_km`` apart."""
    spark = points.sparkSession
    cells = points.select("name", "cell").distinct()
    reach = math.ceil(step_km / edge)
    moved = cells.withColumn("shift", F.explode(shifts(reach))).select(
        "name", F.col("cell").alias("one"), F.struct(*[(F.col("cell")[a] + F.col("shift")[a]).alias(a) for a in "xyz"]).alias("other"))
    pairs = moved.where(F.col("one") < F.col("other")).join(cells.select("name", F.col("cell").alias("other")), ["name", "other"])
    open_ = pairs.select("name", "one", "other", F.col("one").alias("box1"), F.col("other").alias("box2"))
    links, boxes = None, points.withColumn("box", F.col("cell").cast("string"))
    open_ = open_.withColumns({b: F.col(b).cast("string") for b in ("box1", "box2")})
    for size in (edge / FINER, edge / FINER**2, 0.0):
        own = F.concat_ws("/", "box", (cell(F.col("point"), size) if size else F.col("at")).cast("string"))
        boxes = boxes.withColumns({"outer": F.col("box"), "box": own})
        held = boxes.groupBy("name", "outer", "box").agg(F.min("at").alias("at"))
        side = lambda n: held.select("name", F.col("outer").alias(f"box{n}"), F.col("box").alias(f"inner{n}"), F.col("at").alias(f"at{n}"))
        compared = open_.join(side(1), ["name", "box1"]).join(side(2), ["name", "box2"]).withColumn("km", great_circle_km(
            F.col("at1.latitude"), F.col("at1.longitude"), F.col("at2.latitude"), F.col("at2.longitude")))
        compared = materialize(compared.where(F.col("km") <= step_km + 2 * 1.01 * math.sqrt(3) * size), run_folder(spark, "cell-pairs"))
        found = compared.where(F.col("km") <= step_km).select("name", "one", "other").distinct()
        links = found if links is None else links.union(found)
        open_ = compared.join(found, ["name", "one", "other"], "left_anti").select(
            "name", "one", "other", F.col("inner1").alias("box1"), F.col("inner2").alias("box2"))
    return links


def _components(key: tuple, cells: pd.DataFrame, links: pd.DataFrame) -> pd.DataFrame:
    """The cells of one name with the number of their group."""
    group = {c: c for c in cells["cell"]}

    def first(c: str) -> str:
        while group[c] != c:
            group[c] = c = group[group[c]]
        return c

    for one, other in zip(links["one"], links["other"]):
        group[first(one)] = first(other)
    return cells[["name", "cell"]].assign(component=[first(c) for c in cells["cell"]])


def chain_clusters(points: DataFrame, step_km: float = 20.0) -> DataFrame:
    """Clusters of ``points(name, latitude, longitude)``: linked by steps of at most ``step_km``, within a name.

    Returns name, answers (points), latitude and longitude (means) for each cluster, lone
    points included. Rows with a null or NaN are left out; repeated rows count. The cells of
    a name, at most one for each ``step_km`` / 2 on the globe's surface, meet in one task;
    its points don't.
    """
    edge = step_km / 1.75  # the diagonal of a cell is shorter than a step
    placed = points.na.drop("any").groupBy("name", "latitude", "longitude").agg(F.count(F.lit(1)).alias("n"))
    placed = materialize(
        placed.withColumns({"at": F.struct("latitude", "longitude"), "point": space_point()}).withColumn("cell", cell(F.col("point"), edge)),
        run_folder(points.sparkSession, "cluster-points"))
    links = _linked_cells(placed, edge, step_km).select("name", F.col("one").cast("string").alias("one"), F.col("other").cast("string").alias("other"))
    totals = placed.groupBy("name", F.col("cell").cast("string").alias("cell")).agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("latitude")).alias("latitude"), F.sum(F.col("n") * F.col("longitude")).alias("longitude"))
    grouped = totals.select("name", "cell").groupBy("name").cogroup(links.groupBy("name")).applyInPandas(
        _components, "name string, cell string, component string")
    return totals.join(grouped, ["name", "cell"]).groupBy("name", "component").agg(
        F.sum("n").alias("answers"), (F.sum("latitude") / F.sum("n")).alias("latitude"),
        (F.sum("longitude") / F.sum("n")).alias("longitude")).drop("component")


def split_names(points: DataFrame, step_km: float = 20.0) -> DataFrame:
    """Names whose points form at least two clusters of two or more, a row for each cluster.

    ``cluster`` numbers those of a name from 1, the largest first, equal ones by latitude.
    """
    several = chain_clusters(points, step_km).where("answers > 1")
    order = Window.partitionBy("name").orderBy(F.desc("answers"), "latitude", "longitude")
    return several.withColumns({"cluster": F.row_number().over(order), "of": F.count(F.lit(1)).over(Window.partitionBy("name"))}).where(
        "of > 1").select("name", "cluster", "answers", "latitude", "longitude")
