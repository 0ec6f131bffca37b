"""Synthetic trip events and messages, generated in parallel from row ids.

Every draw is a hash of (seed, row id, draw number), so the same seed gives the same
rows however the ids are partitioned, in batch (spark.range) or in a stream (the rate
source). The distributions follow the event producer this pipeline ingests:

- pickup 5-45 minutes and 0-59 seconds before the event time; dropoff 3-40 minutes and
  0-59 seconds after pickup;
- passengers 1, 2, 3, 4 with weights 3:2:1:1;
- distance normal with mean 2.5 and deviation 1.8, raised to at least 0.1 mile;
- fare 3 plus distance times uniform(1.8, 3.2); tip the fare times 0, 0.10, 0.15 or
  0.20 with weights 2:1:1:1; total fare plus tip plus uniform(0, 2.5); all rounded to
  cents;
- vendor 1 or 2; pickup and dropoff zones uniform over 1-265 or the zones given; payment type 1, 2, 3
  with weights 3:2:1; rate code 1-5 with weights 3:1:1:1:1.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.functions.keys import zone_message_key
from triplake.functions.draws import uniform
from triplake.functions.schema import PAYLOAD_FIELDS
from triplake.functions.timestamps import MICROS_PER_SECOND, iso_utc_text

TOPIC = "taxi_trips"
ZONES = 265


def _draw(seed: int, row_id: Column, k: int) -> Column:
    return uniform(seed, row_id, F.lit(k))


def _int_between(u: Column, low: int, high: int) -> Column:
    """Uniform integer in [low, high] from a uniform draw in [0, 1)."""
    return (F.lit(low) + F.floor(u * (high - low + 1))).cast("int")


def _weighted(u: Column, values: list, weights: list[int]) -> Column:
    total = sum(weights)
    expr = None
    acc = 0
    for value, w in zip(values[:-1], weights[:-1]):
        acc += w
        cond = u < F.lit(acc / total)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(values[-1]))


def zone_ids(zones: DataFrame) -> Column:
    """The zones of a lookup as one array, from which trip_events can draw by rank."""
    return zones.select(F.array_sort(F.collect_set("location_id"))).scalar()


def trip_events(ids: DataFrame, seed: int, id_col: str = "id", time_col: str = "event_time", zones: Column | None = None) -> DataFrame:
    """One trip event per row of ids (a row id and an event time), between zones of the given array."""

    def zone(u: Column) -> Column:
        return _int_between(u, 1, ZONES) if zones is None else F.get(zones, F.floor(u * F.size(zones)).cast("int"))

    rid = F.col(id_col)
    u = [_draw(seed, rid, k) for k in range(16)]
    event = F.col(time_col)
    pickup_back = (_int_between(u[0], 5, 45) * 60 + _int_between(u[1], 0, 59)).cast("long")
    ride = (_int_between(u[2], 3, 40) * 60 + _int_between(u[3], 0, 59)).cast("long")
    pickup_us = F.unix_micros(event) - pickup_back * MICROS_PER_SECOND
    dropoff_us = pickup_us + ride * MICROS_PER_SECOND
    # Box-Muller: a standard normal from two uniforms (1 - u avoids log(0)).
    normal = F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - u[4])) * F.cos(F.lit(2 * math.pi) * u[5])
    distance = F.round(F.greatest(F.lit(0.1), F.lit(2.5) + F.lit(1.8) * normal), 2)
    fare = F.round(F.lit(3.0) + F.col("trip_distance") * (F.lit(1.8) + F.lit(1.4) * F.col("_u_fare")), 2)
    tip_share = _weighted(F.col("_u_tip"), [0.0, 0.10, 0.15, 0.20], [2, 1, 1, 1])
    tip = F.round(F.col("fare_amount") * tip_share, 2)
    total = F.round(F.col("fare_amount") + F.col("tip_amount") + F.lit(2.5) * F.col("_u_extra"), 2)
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), rid.cast("string")), 256)
    event_id = F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.concat(F.lit("4"), F.substring(digest, 14, 3)),
        F.substring(digest, 17, 4),
        F.substring(digest, 21, 12),
    )
    return (
        ids.select(
            rid.alias("_id"),
            event.alias("_event"),
            event_id.alias("event_id"),
            iso_utc_text(event).alias("event_ts"),
            _int_between(u[9], 1, 2).alias("vendor_id"),
            iso_utc_text(F.timestamp_micros(pickup_us)).alias("pickup_ts"),
            iso_utc_text(F.timestamp_micros(dropoff_us)).alias("dropoff_ts"),
            zone(u[10]).alias("pu_location_id"),
            zone(u[11]).alias("do_location_id"),
            _weighted(u[12], [1, 2, 3, 4], [3, 2, 1, 1]).cast("int").alias("passenger_count"),
            distance.alias("trip_distance"),
            _weighted(u[13], [1, 2, 3], [3, 2, 1]).cast("int").alias("payment_type"),
            _weighted(u[14], [1, 2, 3, 4, 5], [3, 1, 1, 1, 1]).cast("int").alias("ratecode_id"),
            u[15].alias("_u_broker"),
            u[6].alias("_u_fare"),
            u[7].alias("_u_tip"),
            u[8].alias("_u_extra"),
        )
        .withColumn("fare_amount", fare)
        .withColumn("tip_amount", tip)
        .withColumn("total_amount", total)
        .drop("_u_fare", "_u_tip", "_u_extra")
    )


def trip_messages(events: DataFrame, partitions: int = 6, max_broker_delay_ms: int = 2_000) -> DataFrame:
    """Encode events as topic messages: key 'pu:<zone>', JSON value, partition by key.

    The broker time trails the event by up to max_broker_delay_ms; the offset is the row
    id, which rises with broker time within a partition (with gaps, as compaction or
    transactions leave them).
    """
    value = F.to_json(F.struct(*[F.col(f) for f in PAYLOAD_FIELDS]))
    key = zone_message_key(F.col("pu_location_id"))
    broker = F.timestamp_micros(F.unix_micros("_event") + F.floor(F.col("_u_broker") * max_broker_delay_ms * 1000).cast("long"))
    return events.select(
        F.lit(TOPIC).alias("topic"),
        F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int").alias("partition"),
        F.col("_id").cast("long").alias("offset"),
        broker.alias("timestamp"),
        key.cast("binary").alias("key"),
        value.cast("binary").alias("value"),
    )


def generate_trip_messages(
    spark: SparkSession,
    rows: int,
    seed: int = 42,
    start: str = "2025-03-03T00:00:00Z",
    events_per_second: float = 10.0,
    partitions: int = 6,
    slices: int | None = None,
    zones: Column | None = None,
) -> DataFrame:
    """rows synthetic trip messages, event times spaced 1/events_per_second apart.

    zones, as zone_ids gives them, limits trips to the zones of a lookup.
    """
    step_us = int(MICROS_PER_SECOND / events_per_second)
    ids = spark.range(0, rows, numPartitions=slices or spark.sparkContext.defaultParallelism)
    timed = ids.withColumn(
        "event_time", F.timestamp_micros(F.unix_micros(F.to_timestamp(F.lit(start))) + F.col("id") * F.lit(step_us))
    )
    return trip_messages(trip_events(timed, seed, zones=zones), partitions)


def trip_message_stream(spark: SparkSession, seed: int = 42, rows_per_second: int = 10, partitions: int = 6) -> DataFrame:
    """An endless stream of synthetic trip messages from the rate source."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    timed = rate.select(F.col("value").alias("id"), F.col("timestamp").alias("event_time"))
    return trip_messages(trip_events(timed, seed), partitions)
