"""Connected components of a table of links, computed by Spark joins.

Every round, each linked id points at its neighbour (or itself) with the
smallest random rank; links are then drawn between the ids pointed at, and
links inside one group vanish.  The rank is drawn anew each round, so a
constant share of the groups merges even along a chain, and the number of
rounds grows with the logarithm of the longest chain.  No round gathers a
component in one task: hubs are reduced by partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smokesignal.session import materialize


def components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``(id, component_id)`` of every linked id: the smallest id it can reach.

    Links with a null side are ignored, repeated links and links of an id
    with itself are harmless; an empty table gives no rows.
    """
    edges = materialize(
        links.select(F.col(left).alias("a"), F.col(right).alias("b"))
        .where("a is not null and b is not null and a != b")
        .distinct()
    )
    groups = None
    turn = 0
    while not edges.isEmpty():
        turn += 1
        rank = F.xxhash64(F.lit(turn), "id")
        ends = edges.select(F.col("a").alias("id"), F.col("b").alias("other")).union(
            edges.select(F.col("b"), F.col("a"))
        )
        target = F.struct(F.xxhash64(F.lit(turn), "other").alias("rank"), F.col("other").alias("id"))
        own = F.struct(rank.alias("rank"), F.col("id").alias("id"))
        points = materialize(
            ends.groupBy("id")
            .agg(F.min(target).alias("best"))
            .select("id", F.least("best", own)["id"].alias("root"))
        )
        groups = points if groups is None else materialize(_follow(groups, points))
        edges = materialize(
            edges.join(points.toDF("a", "root_a"), "a")
            .join(points.toDF("b", "root_b"), "b")
            .select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b"))
            .where("a != b")
            .distinct()
        )
    if groups is None:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    smallest = groups.groupBy("root").agg(F.min(F.least("id", "root")).alias("component_id"))
    return groups.join(smallest, "root").select("id", "component_id")


def _follow(groups: DataFrame, points: DataFrame) -> DataFrame:
    """Move each id from its root to the id that the root points at now."""
    moved = points.toDF("root", "next")
    return groups.join(moved, "root", "left").select("id", F.coalesce("next", "root").alias("root"))
