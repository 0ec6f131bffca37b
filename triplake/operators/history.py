"""Version history of trips: which values a trip had, and from when to when."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake.functions.timestamps import hour_start
from triplake.operators.dedup import EARLIEST_FIRST

#: Fields that a correction may change without making it another trip.
VERSIONED = ("passenger_count", "trip_distance", "fare_amount", "tip_amount", "payment_type", "ratecode_id")


def _same(a: str, b: str) -> Column:
    return reduce(lambda x, y: x & y, (F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in VERSIONED))


def _hourly_changes(valid: DataFrame) -> DataFrame:
    """Rows whose values differ from the trip's row before them in the same event hour, and the first of each.

    place counts them within trip and hour, and until is the time of the next one there.
    """
    rows = valid.select("trip_id", *EARLIEST_FIRST, F.struct(*VERSIONED).alias("values"))
    rows = rows.withColumn("hour", hour_start(F.col("event_ts_parsed")))
    in_hour = Window.partitionBy("trip_id", "hour").orderBy(*EARLIEST_FIRST)
    changed = rows.withColumn("before", F.lag("values").over(in_hour)).where(F.col("before").isNull() | ~_same("values", "before"))
    return changed.drop("before").withColumns(
        {"place": F.row_number().over(in_hour), "until": F.lead("event_ts_parsed").over(in_hour)}
    )


def _hours_in_order(changes: DataFrame) -> DataFrame:
    """Per trip and hour: what its changes must know of the trip's other hours.

    surplus is 1 if the hour begins with the values that the hour before ended with,
    earlier counts the versions of all hours before, and following is when the next
    version begins in a later hour.
    """
    hours = changes.groupBy("trip_id", "hour").agg(
        F.min_by("values", "place").alias("first"),
        F.max_by("values", "place").alias("last"),
        F.min("event_ts_parsed").alias("begins"),
        F.min(F.when(F.col("place") == 2, F.col("event_ts_parsed"))).alias("goes_on"),
        F.count("place").alias("changes"),
    )
    forward = Window.partitionBy("trip_id").orderBy("hour")
    backward = Window.partitionBy("trip_id").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.withColumn("before", F.lag("last").over(forward))
    hours = hours.withColumn("surplus", (F.col("before").isNotNull() & _same("first", "before")).cast("int"))
    versions = F.sum(F.col("changes") - F.col("surplus")).over(forward.rowsBetween(Window.unboundedPreceding, -1))
    next_version = F.when(F.col("surplus") == 1, F.col("goes_on")).otherwise(F.col("begins"))
    return hours.select(
        "trip_id",
        "hour",
        "surplus",
        F.coalesce(versions, F.lit(0)).alias("earlier"),
        F.last(next_version, ignorenulls=True).over(backward).alias("following"),
    )


def trip_versions(valid: DataFrame) -> DataFrame:
    """One row per trip and version, with the time span [valid_from, valid_to) in which it held.

    valid holds every valid bronze row. Versions are found within each event hour of a trip,
    and hours are put in order by a summary of one row each. So a trip_id that a large share
    of all events carries is spread over many tasks, even if each event changes its values.
    """
    changes = _hourly_changes(valid)
    versions = changes.join(_hours_in_order(changes), ["trip_id", "hour"]).where("place > surplus")
    return versions.select(
        "trip_id",
        (F.col("earlier") + F.col("place") - F.col("surplus")).cast("int").alias("version"),
        F.col("event_ts_parsed").alias("valid_from"),
        F.coalesce("until", "following").alias("valid_to"),
        "values.*",
    )
