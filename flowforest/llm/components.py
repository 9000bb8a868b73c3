"""Connected components of links between rows, as Spark joins that need no driver memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id that the links reach, for every linked id but that smallest one.

    ``links`` has columns a and b. Large and small stars alternate: each id hands
    its larger, then its smaller neighbours to the least id it knows, until
    nothing changes. The number of rounds grows with the logarithm of the rows.
    """
    edges = _distinct(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v"))
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v") % 1_000_003)).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
        before = state
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
        edges = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = edges.where("u != v").distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        handed = edges.join(least, "u").select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("e"))
        edges = _distinct(handed.select("e.u", F.col("e.m").alias("v")).where("u != v"))


def _distinct(edges: DataFrame) -> DataFrame:
    return edges.distinct().checkpoint()
