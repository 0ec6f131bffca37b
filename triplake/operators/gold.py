"""Gold aggregates over silver trips: demand by hour, day, zone and borough.

Every aggregate is a grouped count or sum with map-side partial aggregation, so a hot
zone (an airport with a tenth of all trips) is reduced per task before the shuffle.
Time buckets are computed from epoch microseconds, so they are UTC whatever the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplake.functions.timestamps import MICROS_PER_HOUR, hour_start, seconds_between, utc_date, utc_hour_of_day


def with_pickup(silver: DataFrame) -> DataFrame:
    """Silver rows with a pickup time and zone; the others cannot be placed."""
    return silver.where(F.col("pickup_ts_parsed").isNotNull() & F.col("pu_location_id").isNotNull())


def hourly_zone_demand(silver: DataFrame) -> DataFrame:
    """Trips per UTC pickup hour and pickup zone."""
    return (
        with_pickup(silver)
        .groupBy(hour_start(F.col("pickup_ts_parsed")).alias("hour_start"), "pu_location_id")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def hourly_zone_revenue(silver: DataFrame) -> DataFrame:
    """Trips and fare, tip and total sums per UTC pickup hour and zone.

    Sums skip nulls, are null when all values are null, and carry NaN and infinity as
    IEEE addition does.
    """
    return (
        with_pickup(silver)
        .groupBy(hour_start(F.col("pickup_ts_parsed")).alias("hour_start"), "pu_location_id")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("fare_amount").alias("fare_sum"),
            F.sum("tip_amount").alias("tip_sum"),
            F.sum("total_amount").alias("total_sum"),
        )
    )


def zone_pair_flows(silver: DataFrame) -> DataFrame:
    """Daily origin-destination counts: trips per UTC pickup date and zone pair."""
    return (
        with_pickup(silver)
        .where(F.col("do_location_id").isNotNull())
        .groupBy(utc_date(F.col("pickup_ts_parsed")).alias("pickup_date"), "pu_location_id", "do_location_id")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def daily_zone_demand(silver: DataFrame) -> DataFrame:
    return (
        with_pickup(silver)
        .groupBy(utc_date(F.col("pickup_ts_parsed")).alias("pickup_date"), "pu_location_id")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def top_pickup_zones(silver: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest pickup zones of each UTC day, ties to the smaller zone id.

    The window runs over the daily per-zone counts, so each window partition holds at
    most one row per zone of one day.
    """
    daily = daily_zone_demand(silver)
    w = Window.partitionBy("pickup_date").orderBy(F.col("trips").desc(), F.col("pu_location_id").asc())
    return (
        daily.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("pickup_date", F.col("rank").cast("int"), "pu_location_id", "trips")
    )


def peak_hour_by_zone(hourly: DataFrame) -> DataFrame:
    """Per zone, the hour with the most trips, ties to the earliest hour.

    An aggregate (max over a struct of count and negated hour), not a window, so zones
    with long histories do not load one task.
    """
    best = F.max(F.struct(F.col("trips"), (-F.unix_micros("hour_start")).alias("neg_hour"), F.col("hour_start")))
    return hourly.groupBy("pu_location_id").agg(best.alias("b")).select(
        "pu_location_id", F.col("b.hour_start").alias("peak_hour_start"), F.col("b.trips").alias("trips")
    )


def rolling_zone_demand(hourly: DataFrame, hours: int = 24) -> DataFrame:
    """Trailing totals per zone over the hours ending at each hour with trips.

    The window orders by hour number and ranges over the previous hours - 1 hours; a
    window partition holds one zone's hourly rows, bounded by the time span.
    """
    hour_no = F.floor(F.unix_micros("hour_start") / MICROS_PER_HOUR)
    w = Window.partitionBy("pu_location_id").orderBy("_hour_no").rangeBetween(-(hours - 1), 0)
    return (
        hourly.withColumn("_hour_no", hour_no)
        .withColumn("trips_24h", F.sum("trips").over(w))
        .select("hour_start", "pu_location_id", "trips", F.col("trips_24h").cast("long"))
    )


def zone_hour_of_day_profile(silver: DataFrame) -> DataFrame:
    """Trips per pickup zone and UTC hour of day, one column per hour (h00-h23).

    Conditional counts in one aggregate, instead of a pivot, which would need an extra
    pass to find the distinct hours.
    """
    hod = utc_hour_of_day(F.col("pickup_ts_parsed"))
    counts = [F.count_if(F.col("_hod") == h).alias(f"h{h:02d}") for h in range(24)]
    return with_pickup(silver).withColumn("_hod", hod).groupBy("pu_location_id").agg(*counts)


def payment_mix_by_zone(silver: DataFrame) -> DataFrame:
    """Share of each payment type among a zone's trips; null is its own type."""
    counts = (
        silver.where(F.col("pu_location_id").isNotNull())
        .groupBy("pu_location_id", "payment_type")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    zone_total = F.sum("trips").over(Window.partitionBy("pu_location_id"))
    return counts.withColumn("share", F.col("trips") / zone_total)


def _finite(c: str):
    return F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(F.col(c)) != F.lit(float("inf")))


def tip_rate_by_payment(silver: DataFrame) -> DataFrame:
    """Tip over fare per payment type, summed over rows where both are finite."""
    both = _finite("tip_amount") & _finite("fare_amount")
    agg = silver.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(F.when(both, F.col("tip_amount"))).alias("tip_sum"),
        F.sum(F.when(both, F.col("fare_amount"))).alias("fare_sum"),
    )
    rate = F.when(F.col("fare_sum") != 0, F.col("tip_sum") / F.col("fare_sum"))
    return agg.withColumn("tip_rate", rate)


def trip_duration_stats(silver: DataFrame) -> DataFrame:
    """Minimum, mean and maximum dropoff-minus-pickup seconds per pickup zone."""
    rows = silver.where(
        F.col("pu_location_id").isNotNull()
        & F.col("pickup_ts_parsed").isNotNull()
        & F.col("dropoff_ts_parsed").isNotNull()
    ).withColumn("_secs", seconds_between(F.col("pickup_ts_parsed"), F.col("dropoff_ts_parsed")))
    return rows.groupBy("pu_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.min("_secs").alias("min_seconds"),
        F.avg("_secs").alias("avg_seconds"),
        F.max("_secs").alias("max_seconds"),
    )


def daily_vendor_summary(silver: DataFrame) -> DataFrame:
    """Trips and summed totals per UTC pickup date and vendor; null vendor is a group."""
    return (
        silver.where(F.col("pickup_ts_parsed").isNotNull())
        .groupBy(utc_date(F.col("pickup_ts_parsed")).alias("pickup_date"), "vendor_id")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total_sum"))
    )


def hourly_demand_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Hours and zones whose trip count differs between two hourly tables.

    Both inputs are already aggregated, so the full outer join moves at most one row
    per hour and zone.
    """
    b = before.withColumnRenamed("trips", "trips_before")
    a = after.withColumnRenamed("trips", "trips_after")
    joined = b.join(a, on=["hour_start", "pu_location_id"], how="full_outer").select(
        "hour_start",
        "pu_location_id",
        F.coalesce("trips_before", F.lit(0)).cast("long").alias("trips_before"),
        F.coalesce("trips_after", F.lit(0)).cast("long").alias("trips_after"),
    )
    return joined.withColumn("delta", F.col("trips_after") - F.col("trips_before")).where(F.col("delta") != 0)
