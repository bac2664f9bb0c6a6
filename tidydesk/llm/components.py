"""Connected components of links between ids, for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidydesk.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Returns id and component (the smallest id reachable) for every id in ``links`` (a, b).

    Alternates two steps until nothing changes: every id hands its larger neighbours to its
    smallest one, then its smaller neighbours and itself. What remains are stars around the
    smallest ids. Each round is written out; the number of rounds grows with the logarithm of a
    component's size. Links of an id to itself and links with a null are ignored.
    """

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before, now = None, state(edges)
    while before != now:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        edges = saved(small.distinct(), "links")
        before, now = now, state(edges)
    members = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return members.unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
