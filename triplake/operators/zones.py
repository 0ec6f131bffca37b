"""Operators that combine trips with the zone lookup.

Trips are aggregated before they meet the lookup wherever the result allows, so the
join moves per-zone counts instead of trips. The lookup itself is small and fixed;
Spark broadcasts it only when its measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplake.functions.timestamps import utc_date
from triplake.operators.gold import daily_zone_demand


def borough_daily_demand(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per UTC pickup date and pickup borough, plus a total row per date.

    A zone missing from the lookup is counted under 'Unmatched'. rollup adds the daily
    total, flagged by is_total with a null borough.
    """
    daily = daily_zone_demand(silver)
    lookup = zones.select(F.col("location_id").alias("pu_location_id"), "borough")
    named = daily.join(lookup, on="pu_location_id", how="left").withColumn(
        "borough", F.coalesce(F.col("borough"), F.lit("Unmatched"))
    )
    rolled = named.rollup("pickup_date", "borough").agg(
        F.sum("trips").cast("long").alias("trips"), F.grouping("borough").alias("_g")
    )
    return rolled.where(F.col("pickup_date").isNotNull()).select(
        "pickup_date",
        F.when(F.col("_g") == 0, F.col("borough")).alias("borough"),
        (F.col("_g") == 1).alias("is_total"),
        "trips",
    )


def unknown_zone_trips(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Silver trips whose non-null pickup or dropoff zone is not in the lookup."""
    ids = zones.select("location_id").distinct()
    pu = ids.select(F.col("location_id").alias("pu_location_id"), F.lit(True).alias("_pu_known"))
    do = ids.select(F.col("location_id").alias("do_location_id"), F.lit(True).alias("_do_known"))
    trips = silver.select("trip_id", "pu_location_id", "do_location_id")
    tagged = trips.join(pu, on="pu_location_id", how="left").join(do, on="do_location_id", how="left")
    pu_unknown = F.col("pu_location_id").isNotNull() & F.col("_pu_known").isNull()
    do_unknown = F.col("do_location_id").isNotNull() & F.col("_do_known").isNull()
    side = (
        F.when(pu_unknown & do_unknown, F.lit("both"))
        .when(pu_unknown, F.lit("pickup"))
        .when(do_unknown, F.lit("dropoff"))
    )
    return tagged.withColumn("unknown_side", side).where(F.col("unknown_side").isNotNull()).select(
        "trip_id", "pu_location_id", "do_location_id", "unknown_side"
    )


def zones_without_pickups(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """For each UTC pickup date with trips, the lookup zones with no pickup that date.

    The candidate grid (dates with trips times lookup zones) is built by numbering the
    dates and exploding that range on each zone, then matched to the dates by an equi
    join; the pickups per date and zone are aggregated before the anti join.
    """
    picked = (
        silver.where(F.col("pickup_ts_parsed").isNotNull())
        .select(utc_date(F.col("pickup_ts_parsed")).alias("pickup_date"), "pu_location_id")
    )
    dates = picked.select("pickup_date").distinct()
    numbered = dates.withColumn("_date_no", F.row_number().over(Window.orderBy("pickup_date")) - 1)
    n_dates = dates.select(F.count(F.lit(1))).scalar()
    grid = zones.select("location_id", "zone").withColumn(
        "_date_no", F.explode(F.sequence(F.lit(0), (n_dates - 1).cast("int")))
    )
    candidates = grid.join(numbered, on="_date_no").drop("_date_no")
    present = (
        picked.where(F.col("pu_location_id").isNotNull())
        .groupBy("pickup_date", F.col("pu_location_id").alias("location_id"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .drop("_n")
    )
    return candidates.join(present, on=["pickup_date", "location_id"], how="left_anti").select(
        "pickup_date", "location_id", "zone"
    )
