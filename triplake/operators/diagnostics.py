"""Reports on the raw message log: delivery, keys, schema drift and event time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.functions.json_fields import top_level_fields
from triplake.functions.keys import TRIP_KEY_FIELDS, zone_message_key
from triplake.functions.schema import MESSAGE_ID, PAYLOAD_FIELDS, TIME_FIELDS
from triplake.functions.timestamps import hour_start, seconds_between, utc_date
from triplake.functions.rules import all_hold
from triplake.operators.dedup import EARLIEST_FIRST
from triplake.operators.quality import valid_rows

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def offset_gap_report(messages: DataFrame) -> DataFrame:
    """Per topic partition: offset range, missing offsets and rows read twice."""
    per_offset = messages.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("_rows"))
    agg = per_offset.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("messages"),
        F.sum("_rows").alias("_rows"),
    )
    return agg.select(
        "topic",
        "partition",
        "min_offset",
        "max_offset",
        "messages",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing_offsets"),
        (F.col("_rows") - F.col("messages")).cast("long").alias("repeated_rows"),
    )


def message_key_skew(messages: DataFrame) -> DataFrame:
    """Messages per key (null keys as one row) and each key's share of all rows.

    The total is a scalar subquery evaluated once, not a join or a global window.
    """
    keyed = messages.select(F.col("key").cast("string").alias("kafka_key"))
    total = keyed.select(F.count(F.lit(1))).scalar()
    counts = keyed.groupBy("kafka_key").agg(F.count(F.lit(1)).alias("messages"))
    return counts.withColumn("share", F.col("messages") / total)


def producer_resends(bronze: DataFrame) -> DataFrame:
    """Messages delivered at two or more offsets with identical bytes (producer retries).

    Messages are grouped by event id and the SHA-256 of their text, so the shuffle
    carries a 64-character digest instead of texts of up to tens of kilobytes.
    """
    rows = bronze.where(F.col("parse_ok")).withColumn("value_sha256", F.sha2(F.col("raw_json"), 256))
    per_offset = rows.groupBy("event_id", "value_sha256", "kafka_partition", "kafka_offset").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("kafka_timestamp").alias("_first"),
        F.max("kafka_timestamp").alias("_last"),
    )
    agg = per_offset.groupBy("event_id", "value_sha256").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("_rows").cast("long").alias("rows"),
        F.min("_first").alias("first_kafka_timestamp"),
        F.max("_last").alias("last_kafka_timestamp"),
    )
    return agg.where(F.col("deliveries") >= 2)


def event_id_conflicts(bronze: DataFrame) -> DataFrame:
    """Event ids reused with two or more distinct message texts.

    Texts are compared by SHA-256 digest, which keeps the grouping keys short; the
    trip_id is a function of the text, so any row of a text gives it.
    """
    rows = bronze.where(F.col("parse_ok") & (F.col("event_id") != ""))
    per_value = rows.groupBy("event_id", F.sha2(F.col("raw_json"), 256).alias("_text")).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("trip_id").alias("trip_id")
    )
    agg = per_value.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("distinct_values"),
        F.count_distinct("trip_id").alias("distinct_trip_ids"),
        F.sum("_rows").cast("long").alias("rows"),
    )
    return agg.where(F.col("distinct_values") >= 2)


def keyless_events(bronze: DataFrame) -> DataFrame:
    """Valid events with all six trip-key fields null; they share one trip_id."""
    none_set = F.lit(True)
    for f in TRIP_KEY_FIELDS:
        none_set = none_set & F.col(f).isNull()
    return valid_rows(bronze).where(none_set).select(*MESSAGE_ID, "event_id", "event_ts_parsed", "trip_id")


def key_payload_mismatch(bronze: DataFrame) -> DataFrame:
    """Parsed messages whose key is not 'pu:' plus the payload's pickup zone."""
    expected = zone_message_key(F.col("pu_location_id"))
    return bronze.where(F.col("parse_ok") & ~F.col("kafka_key").eqNullSafe(expected)).select(
        *MESSAGE_ID, "kafka_key", "pu_location_id"
    )


def nonfinite_amounts(silver: DataFrame) -> DataFrame:
    """Silver rows with a NaN or infinite distance or amount."""
    cols = ["trip_distance", "fare_amount", "tip_amount", "total_amount"]
    bad = F.lit(False)
    for c in cols:
        bad = bad | F.coalesce(F.isnan(c) | (F.abs(F.col(c)) == F.lit(float("inf"))), F.lit(False))
    return silver.where(bad).select("trip_id", *cols)


def unknown_fields(messages: DataFrame, known: list[str] | None = None) -> DataFrame:
    """Top-level JSON field names outside the schema, with message counts and sightings."""
    names = F.array(*[F.lit(n) for n in known or PAYLOAD_FIELDS])
    fields = messages.select(
        F.col("timestamp"),
        F.array_distinct(F.map_keys(top_level_fields(F.col("value").cast("string")))).alias("_keys"),
    )
    exploded = fields.select("timestamp", F.explode(F.array_except("_keys", names)).alias("field"))
    return exploded.groupBy("field").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def type_mismatches(bronze: DataFrame) -> DataFrame:
    """Per payload field, messages carrying a non-null value and those losing it in parsing.

    A time field also loses its value when the text does not parse as a timestamp.
    """
    fields = bronze.withColumn("_fields", top_level_fields(F.col("raw_json")))
    exprs = []
    for i, name in enumerate(PAYLOAD_FIELDS, start=1):
        present = F.element_at(F.col("_fields"), F.lit(name)).isNotNull()
        lost_col = TIME_FIELDS.get(name, name)
        lost = present & F.col(lost_col).isNull()
        if name == "event_id":
            lost = F.lit(False)
        exprs.append(F.count_if(present).alias(f"p{i}"))
        exprs.append(F.count_if(lost).alias(f"l{i}"))
    counts = fields.agg(*exprs)
    entries = F.array(
        *[
            F.struct(
                F.lit(i).alias("field_order"),
                F.lit(name).alias("field"),
                F.col(f"p{i}").cast("long").alias("present_rows"),
                F.col(f"l{i}").cast("long").alias("lost_rows"),
            )
            for i, name in enumerate(PAYLOAD_FIELDS, start=1)
        ]
    )
    return counts.select(F.inline(entries))


def _lateness(bronze: DataFrame) -> DataFrame:
    rows = bronze.where(F.col("parse_ok") & F.col("event_ts_parsed").isNotNull())
    return rows.withColumn("_lateness", seconds_between(F.col("event_ts_parsed"), F.col("kafka_timestamp")))


def late_arrival_profile(bronze: DataFrame) -> DataFrame:
    """Per UTC event date: messages, those over an hour and over a day late, max lateness."""
    return (
        _lateness(bronze)
        .groupBy(utc_date(F.col("event_ts_parsed")).alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("_lateness") > SECONDS_PER_HOUR).alias("late_1h"),
            F.count_if(F.col("_lateness") > SECONDS_PER_DAY).alias("late_24h"),
            F.max("_lateness").alias("max_lateness_seconds"),
        )
    )


def far_future_events(bronze: DataFrame, lead_seconds: int = SECONDS_PER_HOUR) -> DataFrame:
    """Parsed messages stamped more than lead_seconds after their broker time."""
    lead = seconds_between(F.col("kafka_timestamp"), F.col("event_ts_parsed"))
    return (
        bronze.where(F.col("parse_ok"))
        .withColumn("lead_seconds", lead)
        .where(F.col("lead_seconds") > lead_seconds)
        .select(*MESSAGE_ID, "event_id", "event_ts_parsed", "kafka_timestamp", "lead_seconds")
    )


def ingest_latency_quantiles(bronze: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC broker hour: message count and approximate p50, p95, p99 of lateness.

    percentile_approx keeps a mergeable sketch per group (rank error about 1/accuracy),
    combined map-side, so a busy hour never gathers its rows in one task.
    """
    q = F.percentile_approx("_lateness", [0.5, 0.95, 0.99], accuracy)
    agg = (
        _lateness(bronze)
        .groupBy(hour_start(F.col("kafka_timestamp")).alias("broker_hour"))
        .agg(F.count(F.lit(1)).alias("messages"), q.alias("_q"))
    )
    return agg.select(
        "broker_hour",
        "messages",
        F.col("_q")[0].alias("p50_seconds"),
        F.col("_q")[1].alias("p95_seconds"),
        F.col("_q")[2].alias("p99_seconds"),
    )


def duplicate_trips(bronze: DataFrame) -> DataFrame:
    """Trips with two or more valid rows: rows, distinct event ids, first and last event time."""
    agg = valid_rows(bronze).groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("valid_rows"),
        F.count_distinct("event_id").alias("distinct_event_ids"),
        F.min("event_ts_parsed").alias("first_event_ts"),
        F.max("event_ts_parsed").alias("last_event_ts"),
    )
    return agg.where(F.col("valid_rows") >= 2)


def approx_distinct_trips_hourly(bronze: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per UTC event hour of valid rows: exact rows and an HLL estimate of distinct trips.

    Uses the DataSketches HLL sketch (relative error about 1.04/sqrt(2^lg_config_k),
    0.8% at 14), mergeable map-side. Small hours stay in its list mode, which keeps
    26-bit coupons instead of registers, so a few dozen trips are counted almost
    exactly, where register-only HyperLogLog would already collide.
    """
    agg = (
        valid_rows(bronze)
        .groupBy(hour_start(F.col("event_ts_parsed")).alias("event_hour"))
        .agg(
            F.count(F.lit(1)).alias("valid_rows"),
            F.hll_sketch_estimate(F.hll_sketch_agg("trip_id", lg_config_k)).alias("_approx"),
        )
    )
    return agg.select("event_hour", "valid_rows", F.least("_approx", "valid_rows").alias("approx_trips"))


def replay_composition(original_bronze: DataFrame, replay_bronze: DataFrame) -> DataFrame:
    """What a replay batch holds, per replayed message: invalid (fails a rule),
    exact_repeat (same text as an original message), known_trip (a valid message of a
    trip_id already valid among the originals, such as a re-send or a fare or tip
    correction) or new_trip. One row per category with its message count.

    The originals are reduced to distinct text digests and valid trip_ids before the
    joins, so the replay is matched against one row per text and per trip.
    """
    digests = original_bronze.select(F.sha2(F.col("raw_json"), 256).alias("_text")).distinct()
    trips = valid_rows(original_bronze).select("trip_id").distinct()
    replay = (
        replay_bronze.withColumn("_text", F.sha2(F.col("raw_json"), 256))
        .withColumn("_valid", all_hold())
        .join(digests.withColumn("_seen_text", F.lit(True)), "_text", "left")
        .join(trips.withColumn("_seen_trip", F.lit(True)), "trip_id", "left")
    )
    category = (
        F.when(~F.col("_valid"), F.lit("invalid"))
        .when(F.col("_seen_text").isNotNull(), F.lit("exact_repeat"))
        .when(F.col("_seen_trip").isNotNull(), F.lit("known_trip"))
        .otherwise(F.lit("new_trip"))
    )
    return replay.groupBy(category.alias("category")).agg(F.count(F.lit(1)).alias("messages"))


def replay_delay_profile(original_bronze: DataFrame, replay_bronze: DataFrame) -> DataFrame:
    """Per trip valid in both the originals and the replay: the first broker time of
    each and the delay between them in hours, to size how far back replays reach.

    Both sides are reduced to one row per trip_id (with map-side partial aggregation)
    before the join.
    """

    def first_seen(df: DataFrame, name: str) -> DataFrame:
        return valid_rows(df).groupBy("trip_id").agg(F.min("kafka_timestamp").alias(name))

    joined = first_seen(original_bronze, "first_original_ts").join(first_seen(replay_bronze, "first_replay_ts"), "trip_id")
    return joined.withColumn(
        "delay_hours", seconds_between(F.col("first_original_ts"), F.col("first_replay_ts")) / F.lit(3600.0)
    )


RIDE = ("vendor_id", "pickup_ts_parsed", "dropoff_ts_parsed", "pu_location_id", "do_location_id")


def double_counted_rides(silver: DataFrame) -> DataFrame:
    """Rides that silver holds more than once, as a corrected total makes another trip_id.

    Rows that agree in vendor, times and zones are one ride. latest_total is that of its
    latest row, excess_total the sum over the others. silver is read twice: once to find
    the rides, once for the rows of those alone.
    """
    rows = silver.select(*RIDE, "trip_id", "total_amount", *EARLIEST_FIRST).dropna(subset=list(RIDE))
    latest = F.max(F.struct(*EARLIEST_FIRST, "trip_id", "total_amount"))
    rides = rows.groupBy(*RIDE).agg(F.count("trip_id").alias("silver_rows"), latest.alias("latest")).where("silver_rows > 1")
    others = rows.join(rides.select(*RIDE, F.col("latest.trip_id").alias("latest_trip_id")), list(RIDE))
    excess = others.where("trip_id != latest_trip_id").groupBy("latest_trip_id").agg(F.sum("total_amount").alias("excess_total"))
    return rides.withColumn("latest_trip_id", F.col("latest.trip_id")).join(excess, "latest_trip_id").select(
        *RIDE, "silver_rows", "latest_trip_id", F.col("latest.total_amount").alias("latest_total"), "excess_total"
    )
