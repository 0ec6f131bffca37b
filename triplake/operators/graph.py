"""PageRank of the zone flow graph, iterated with DataFrame joins."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Largest counted node count for which the per-step total is taken with a window over
# the whole rank table (one task, one row per node) instead of a separate subquery job.
WINDOW_TOTAL_NODE_LIMIT = 100_000


def flow_edges(silver: DataFrame, nodes: DataFrame) -> DataFrame:
    """Weighted edges u -> v (u != v, both nodes): silver trips per zone pair."""
    ids = nodes.select(F.col("id"))
    pairs = (
        silver.where(
            F.col("pu_location_id").isNotNull()
            & F.col("do_location_id").isNotNull()
            & (F.col("pu_location_id") != F.col("do_location_id"))
        )
        .groupBy(F.col("pu_location_id").alias("src"), F.col("do_location_id").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )
    return pairs.join(ids.withColumnRenamed("id", "src"), "src").join(ids.withColumnRenamed("id", "dst"), "dst")


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_iter: int = 300,
    check_every: int = 3,
) -> DataFrame:
    """Stationary PageRank of a weighted graph with uniform teleport.

    r(v) = (1 - d)/N + d * (sum_u r(u) w(u,v)/W(u) + sum over dangling u of r(u)/N),
    with ranks summing to 1. nodes has column id; edges has src, dst, weight.

    Each step is one join with the transition table and one aggregation that adds the
    teleport term. The mass of the dangling nodes is exactly what the step leaves
    missing from the total of 1, so it is added back evenly through a scalar subquery
    instead of locating the dangling nodes (a window over the rank table when the
    counted node count is at most WINDOW_TOTAL_NODE_LIMIT). Every step is checkpointed to the reliable
    checkpoint folder: the next step reads only materialised ranks, lineage stays one
    step deep, and a lost executor costs at most one step. Every check_every steps the
    largest change of one step is compared with tol; the remaining error is then below
    d/(1-d) * tol. The iteration touches one row per node and per edge, never the trips.
    """
    n = nodes.count()
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_w"))
    transitions = (
        edges.join(out_weight, "src")
        .select("src", "dst", (F.lit(damping) * F.col("weight") / F.col("_w")).alias("_p"))
        .checkpoint()
    )
    teleport = nodes.select("id").distinct().withColumn("_x", F.lit((1.0 - damping) / n)).checkpoint()
    ranks = teleport.select("id", F.lit(1.0 / n).alias("rank")).checkpoint()
    for step in range(1, max_iter + 1):
        flow = ranks.join(transitions, ranks.id == transitions.src).select(
            F.col("dst").alias("id"), (F.col("rank") * F.col("_p")).alias("_x")
        )
        partial = teleport.unionByName(flow).groupBy("id").agg(F.sum("_x").alias("_x"))
        if n <= WINDOW_TOTAL_NODE_LIMIT:
            missing = F.lit(1.0) - F.sum("_x").over(Window.partitionBy())
        else:
            missing = F.lit(1.0) - partial.select(F.sum("_x")).scalar()
        new = partial.select("id", (F.col("_x") + missing / F.lit(float(n))).alias("rank")).checkpoint()
        previous, ranks = ranks, new
        if step % check_every and step < max_iter:
            continue
        change = (
            ranks.join(previous.withColumnRenamed("rank", "_old"), "id")
            .select(F.max(F.abs(F.col("rank") - F.col("_old"))))
            .first()[0]
        )
        if change is None or change < tol:
            break
    log.info("pagerank stopped after %d steps, last change %s", step, change)
    return ranks
