"""Keep stored tables right after a change, without building them anew."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.functions.timestamps import hour_start, utc_date
from triplake.operators.dedup import keep_last
from triplake.operators.diagnostics import RIDE
from triplake.operators.gold import hourly_zone_revenue, with_pickup
from triplake.plans.pipeline import build_gold, merge_into_silver, read_silver
from triplake.sources.tables import overwrite_table, read_table, replace_partitions
from triplake.workspace import Layout

GOLD_PARTITION = "hour_date"
CELL = ["hour_start", "pu_location_id"]
#: Columns of a trip that the revenue table depends on.
COUNTED = ("pickup_ts_parsed", "pu_location_id", "fare_amount", "tip_amount", "total_amount")


def write_revenue(revenue: DataFrame, path: str) -> None:
    """Write the hourly revenue table, partitioned by date."""
    overwrite_table(revenue.withColumn(GOLD_PARTITION, utc_date(F.col("hour_start"))), path, [GOLD_PARTITION])


def changed_cells(silver: DataFrame, updates: DataFrame) -> DataFrame:
    """Hours and zones that gain, lose or change a trip when updates are merged into silver."""
    new, old = (F.struct(*(F.col(f"{side}.{c}") for c in COUNTED)) for side in ("new", "old"))
    pairs = updates.select("trip_id", F.struct(*COUNTED).alias("new")).join(silver.select("trip_id", F.struct(*COUNTED).alias("old")), "trip_id", "left")
    trips = pairs.where(~new.eqNullSafe(old)).select(F.inline(F.filter(F.array("new", "old"), lambda trip: trip.isNotNull())))
    return with_pickup(trips).select(hour_start(F.col("pickup_ts_parsed")).alias("hour_start"), "pu_location_id").distinct()


def merge_with_revenue(spark: SparkSession, layout: Layout, updates: DataFrame) -> DataFrame:
    """Merge updates into silver and bring the stored revenue table up to date; returns the latter.

    The sums of an hour and zone cannot lose a trip again where one amount was NaN, so the
    changed ones are summed anew from silver. All others keep their stored rows, and only
    dates with a change are rewritten; if one loses all its rows, the table goes to a new
    folder, as overwriting partitions cannot clear one.
    """
    updates = updates.checkpoint()
    cells = changed_cells(read_silver(spark, layout.table("silver")), updates).checkpoint()
    silver = read_silver(spark, merge_into_silver(spark, layout.table("silver"), updates))
    gold = read_table(spark, layout.table("revenue"))
    in_cell = with_pickup(silver).withColumn("hour_start", hour_start(F.col("pickup_ts_parsed"))).join(cells, CELL, "left_semi")
    summed = hourly_zone_revenue(in_cell).withColumn(GOLD_PARTITION, utc_date(F.col("hour_start")))
    dates = cells.select(utc_date(F.col("hour_start")).alias(GOLD_PARTITION)).distinct()
    kept = gold.join(F.broadcast(dates), GOLD_PARTITION, "left_semi").join(cells, CELL, "left_anti")
    rebuilt = kept.unionByName(summed).checkpoint()
    path = layout.table("revenue")
    if dates.join(rebuilt, GOLD_PARTITION, "left_anti").isEmpty():
        replace_partitions(rebuilt, path, [GOLD_PARTITION])
    else:
        path = f"{path}_updated_{uuid.uuid4().hex[:12]}"
        others = gold.join(F.broadcast(dates), GOLD_PARTITION, "left_anti")
        overwrite_table(others.unionByName(rebuilt), path, [GOLD_PARTITION])
    return read_table(spark, path).drop(GOLD_PARTITION)


def surplus_trips(silver: DataFrame) -> DataFrame:
    """trip_ids of silver rows that tell of a ride another, later row tells of too.

    Rows that agree in vendor, times and zones, none of them null, are one ride.
    """
    rides = silver.dropna(subset=list(RIDE)).select("trip_id", *RIDE, "event_ts_parsed", "kafka_partition", "kafka_offset")
    return rides.join(keep_last(rides, RIDE).select("trip_id"), "trip_id", "left_anti").select("trip_id")


def repair_silver(spark: SparkSession, layout: Layout) -> DataFrame:
    """Take surplus rows out of the silver table and rebuild hourly demand; returns silver.

    Only event dates that hold a surplus row are rewritten.
    """
    silver = read_silver(spark, layout.table("silver"))
    path = merge_into_silver(spark, layout.table("silver"), silver.limit(0), surplus_trips(silver))
    build_gold(spark, layout, path)
    return read_silver(spark, path)
