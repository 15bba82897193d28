"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.runtime import materialize, remove_own_folder, run_folder


def components(links: DataFrame) -> DataFrame:
    """``id, component``: the smallest id reachable from each id of ``links(a, b)``.

    Every pass takes the smallest component among a node's neighbours and then
    that of its component's own node, so distances shrink by half or more. Each
    pass is stored in the shared folder, which also cuts the lineage.
    """
    spark = links.sparkSession
    both = materialize(
        links.select("a", "b").union(links.select("b", "a")).distinct(), run_folder(spark, "links"))
    folder = run_folder(spark, "components")
    found = materialize(
        both.groupBy(F.col("a").alias("id")).agg(F.least(F.first("a"), F.min("b")).alias("component")), folder)
    while True:
        near = (both.join(found, F.col("b") == F.col("id"))
                .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near")))
        lower = found.join(near, "id").select(
            "id", F.least("component", "near").alias("component"), F.col("component").alias("was"))
        roots = found.select(F.col("id").alias("component"), F.col("component").alias("root"))
        next_folder = run_folder(spark, "components")
        following = materialize(
            lower.join(roots, "component").select("id", F.col("root").alias("component"), "was"), next_folder)
        changed = following.where("component <> was").limit(1).count()
        remove_own_folder(spark, folder)
        folder, found = next_folder, following.select("id", "component")
        if not changed:
            return found
