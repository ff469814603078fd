"""Connected groups of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.llm.tables import stored


def _all_stars(edges: DataFrame) -> bool:
    """Whether each node has one link to a smaller one, or only links to larger ones."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("up")).unionAll(edges.select("v", F.lit(0)))
    return ends.groupBy("node").agg(F.sum("up").alias("n"), F.min("up").alias("least")).where("n > 1 or n > least").isEmpty()


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and the smallest node of its group, ``root``, for all nodes in ``links``.

    Alternates two steps until every group is a star: every node's larger neighbours,
    then its smaller ones, are linked to its smallest. Neighbours are never
    gathered in one place, so a node may have any number.
    """
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct()
    edges = stored(edges, "links")
    while not _all_stars(edges):
        both = edges.unionAll(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(least, "u").where("v > u and v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        small = small.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).unionAll(small.select("u", F.col("m").alias("v"))).distinct()
        edges = stored(small, "links")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionAll(edges.select("v", "v").distinct())


def merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (each ``node`` with its ``root``) after ``links`` between nodes a and b joined some of them.

    Only the groups' roots are searched again, so later links cost what they change.
    """
    end = lambda name: groups.select(F.col("node").alias(name), F.col("root").alias(f"root_{name}"))
    between = stored(links.join(end("a"), "a").join(end("b"), "b").where("root_a <> root_b").select("root_a", "root_b").distinct(), "group-links")
    if between.isEmpty():
        return groups
    tops = components(between, "root_a", "root_b").withColumnRenamed("root", "top").withColumnRenamed("node", "root")
    return stored(groups.join(tops, "root", "left").select("node", F.coalesce("top", "root").alias("root")), "groups")
