"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.shared import stored


#: A node with more than this share of all links is a hub; hubs are fewer than its inverse.
HUB = 0.001


def _met(rows: DataFrame, least: DataFrame, total: int) -> DataFrame:
    """Joins `rows` to (u, m, n) by u. The few rows for hubs are broadcast, so no task gets all links of one."""
    hubs = F.broadcast(least.where(F.col("n") > HUB * total).select("u", "m"))
    others = least.where(F.col("n") <= HUB * total).select("u", "m")
    return rows.join(hubs, "u").unionByName(rows.join(hubs.select("u"), "u", "left_anti").join(others, "u"))


def hang_lower(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step on edges (u, v) with u > v.

    Each links nodes to the smallest one they know. Repeated until `state` stays the same,
    they leave every node of a component on its smallest one. No step gathers the
    neighbours of a node, and each result is written, so a lost executor costs one step.
    """
    both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n")).select("u", F.least("u", "m").alias("m"), "n")
    large = _met(both.where("v > u"), least, 2 * edges.count()).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    # Read three times below; written first, it is planned and computed once.
    large = stored(large, "component-links")
    parent = large.groupBy("u").agg(F.min("v").alias("m"))
    small = large.join(parent, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return stored(small.unionAll(parent.select("u", F.col("m").alias("v"))).distinct(), "component-links")


def state(edges: DataFrame) -> tuple:
    """Number and hash of the edges."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
