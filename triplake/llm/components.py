"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) for every node of links (a, b).

    Alternates two steps until no link changes: every node's larger neighbours, then its
    smaller ones, are linked to the smallest node around it. Each pass costs one grouping
    and one join, whatever the shape of the components; links are checkpointed in between.
    """
    links = _smaller_first(links).checkpoint()
    while True:
        around = links.union(links.select("b", "a"))
        least = around.groupBy("a").agg(F.min("b").alias("least"))
        larger = around.join(least, "a").where("b > a").select(F.least("least", "a").alias("a"), "b")
        larger = _smaller_first(larger)
        least = larger.groupBy("b").agg(F.min("a").alias("least"))
        smaller = larger.join(least, "b").select(
            F.explode(F.array(F.struct(F.col("least").alias("a"), F.col("a").alias("b")), F.struct(F.col("least").alias("a"), F.col("b"))))
        )
        following = _smaller_first(smaller.select("col.a", "col.b")).checkpoint()
        if _digest(following) == _digest(links):
            break
        links = following
    return links.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    )


def _smaller_first(links: DataFrame) -> DataFrame:
    return links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
