"""Exact-size stratified sampling without gathering a stratum in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplake.functions.draws import hash_bits

BUCKET_BITS = 16


def stratified_sample(
    df: DataFrame,
    stratum: str,
    key: str,
    one_in: int = 100,
    seed: int = 42,
) -> DataFrame:
    """Exactly ceil(n / one_in) rows of every stratum of n rows, uniformly without
    replacement, the same for the same seed.

    Each row gets a 63-bit hash of (seed, key): sorting a stratum by it is a random
    permutation, and the sample is its first ceil(n / one_in) rows. To find that cut
    without sorting a whole stratum in one task, rows are counted per stratum in 2^16
    hash buckets; buckets wholly below the cut are taken as they are, and only the one
    bucket that straddles it is ranked, which holds about 1/65536 of the stratum.
    key must be unique among rows.
    """
    rows = (
        df.where(F.col(stratum).isNotNull())
        .select(key, stratum)
        .withColumn("_h", hash_bits(seed, F.col(key)))
        .withColumn("_b", F.shiftright("_h", 63 - BUCKET_BITS))
    )
    hist = rows.groupBy(stratum, "_b").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(stratum).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy(stratum)
    hist = (
        hist.withColumn("_cum", F.sum("_n").over(running))
        .withColumn("_size", F.sum("_n").over(total))
        .withColumn("_need", F.floor((F.col("_size") + (one_in - 1)) / one_in))
    )
    cut = (
        hist.where(F.col("_cum") >= F.col("_need"))
        .groupBy(stratum)
        .agg(F.min(F.struct("_b", (F.col("_cum") - F.col("_n")).alias("_before"), "_need")).alias("_c"))
        .select(stratum, F.col("_c._b").alias("_cut_b"), (F.col("_c._need") - F.col("_c._before")).alias("_take"))
    )
    placed = rows.join(cut, on=stratum)
    below = placed.where(F.col("_b") < F.col("_cut_b"))
    edge = placed.where(F.col("_b") == F.col("_cut_b"))
    in_edge = Window.partitionBy(stratum).orderBy("_h", key)
    edge_taken = edge.withColumn("_r", F.row_number().over(in_edge)).where(F.col("_r") <= F.col("_take"))
    return below.select(key, stratum).unionByName(edge_taken.select(key, stratum))
