"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachlens.session import shared_dir


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def component_roots(edges: DataFrame) -> DataFrame:
    """Smallest vertex that each linked vertex reaches: vertex, root.

    ``edges`` has two columns of one ordered type. Each pass hangs the larger neighbours of every vertex
    under its smallest neighbour, then the smaller ones, until nothing changes; the number of passes grows
    with the logarithm of the longest chain. Vertices without an edge to another one, and edges with a
    null end, are left out. A root has a row of its own.
    """
    shared_dir(edges.sparkSession)
    x, y = edges.columns
    links = (edges.where(F.col(x) != F.col(y))
             .select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).distinct().checkpoint())
    before, now = None, _state(links)
    while before != now:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(low, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
                 .select("e.a", "e.b").where("a != b").distinct())
        links = small.checkpoint()
        before, now = now, _state(links)
    return links.select(F.col("a").alias("vertex"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("vertex"), F.col("b").alias("root")).distinct())
