"""How many trips are under way at once, and how many taxis each zone needs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake.functions.timestamps import MICROS_PER_DAY, hour_start, utc_date


def peak_trips_under_way(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Per UTC date and pickup borough, the most trips under way at one moment, and its first moment.

    A trip is under way from its pickup up to, but not at, its dropoff. Dates on which no
    such trip of the borough was picked up are left out; trips begun earlier still count.

    Every pickup adds one and every dropoff takes one off. The running total is built per
    hour, from the level that the totals of earlier hours give, so that no task has to
    order all trips of a borough.
    """
    lookup = zones.select(F.col("location_id").alias("pu_location_id"), "borough")
    trips = silver.where("pickup_ts_parsed < dropoff_ts_parsed").join(lookup, "pu_location_id", "left")
    micros = F.unix_micros("pickup_ts_parsed")
    moments = F.array(
        F.struct(F.col("pickup_ts_parsed").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("begun")),
        F.struct(F.col("dropoff_ts_parsed").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("begun")),
        # midnight of the pickup's date, when earlier trips may already make the peak
        F.struct(F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_DAY))).alias("at"), F.lit(0).alias("change"), F.lit(0).alias("begun")),
    )
    changes = (
        trips.select(F.coalesce("borough", F.lit("Unmatched")).alias("borough"), F.inline(moments))
        .groupBy("borough", "at")
        .agg(F.sum("change").alias("change"), F.sum("begun").alias("begun"))
        .withColumn("hour", hour_start(F.col("at")))
    )
    earlier_hours = Window.partitionBy("borough").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    levels = (
        changes.groupBy("borough", "hour")
        .agg(F.sum("change").alias("total"))
        .select("borough", "hour", F.coalesce(F.sum("total").over(earlier_hours), F.lit(0)).alias("level"))
    )
    within = Window.partitionBy("borough", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = changes.withColumn("under_way", F.sum("change").over(within)).join(levels, ["borough", "hour"])
    peak = F.max(F.struct((F.col("level") + F.col("under_way")).alias("trips"), (-F.unix_micros("at")).alias("earliest")))
    return (
        running.groupBy(utc_date(F.col("at")).alias("trip_date"), "borough")
        .agg(peak.alias("peak"), F.sum("begun").alias("begun"))
        .where("begun > 0")
        .select(
            "trip_date",
            "borough",
            F.col("peak.trips").alias("peak_trips"),
            F.timestamp_micros(-F.col("peak.earliest")).alias("peak_start"),
        )
    )


def taxis_needed(silver: DataFrame) -> DataFrame:
    """Per UTC date and zone, pickups, dropoffs and the fewest taxis at midnight that serve every pickup.

    A pickup takes a taxi from its zone and a dropoff brings one; at one moment pickups come
    first. Trips lacking a time or a zone are left out. The lowest level of a date is built
    from its hours: each gives its change and its lowest level, so no task has to order all
    trips of a busy zone's day.
    """
    trips = silver.dropna(subset=["pickup_ts_parsed", "dropoff_ts_parsed", "pu_location_id", "do_location_id"])

    def end(at: str, zone: str, pickup: int) -> Column:
        return F.struct(F.col(at).alias("at"), F.col(zone).alias("location_id"), F.lit(pickup).alias("pickup"), F.lit(1 - pickup).alias("dropoff"))

    ends = F.array(end("pickup_ts_parsed", "pu_location_id", 1), end("dropoff_ts_parsed", "do_location_id", 0))
    moments = trips.select(F.inline(ends)).groupBy("location_id", "at").agg(F.sum("pickup").alias("pickups"), F.sum("dropoff").alias("dropoffs"))
    change = F.col("dropoffs") - F.col("pickups")
    within = Window.partitionBy("location_id", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    hours = (
        moments.withColumn("hour", hour_start(F.col("at")))
        .withColumn("low", F.sum(change).over(within) - F.col("dropoffs"))
        .groupBy("location_id", "hour")
        .agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"), F.min("low").alias("low"))
        .withColumn("service_date", utc_date(F.col("hour")))
    )
    earlier = Window.partitionBy("location_id", "service_date").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    lowest = hours.withColumn("low", F.col("low") + F.coalesce(F.sum(change).over(earlier), F.lit(0)))
    return lowest.groupBy("service_date", "location_id").agg(
        F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"), F.greatest(F.lit(0), -F.min("low")).alias("taxis_needed")
    )
