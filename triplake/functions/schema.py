"""Schemas and column lists of the message envelope, the trip payload and the tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Columns of a message read from the topic (or from files holding a copy of it).
ENVELOPE_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
    ]
)

# The 14 top-level fields of a trip event, in schema order. event_id and event_ts
# are required; parse_ok enforces that, since JSON parsing makes every field nullable.
PAYLOAD_SCHEMA = StructType(
    [
        StructField("event_id", StringType()),
        StructField("event_ts", StringType()),
        StructField("vendor_id", IntegerType()),
        StructField("pickup_ts", StringType()),
        StructField("dropoff_ts", StringType()),
        StructField("pu_location_id", IntegerType()),
        StructField("do_location_id", IntegerType()),
        StructField("passenger_count", IntegerType()),
        StructField("trip_distance", DoubleType()),
        StructField("fare_amount", DoubleType()),
        StructField("tip_amount", DoubleType()),
        StructField("total_amount", DoubleType()),
        StructField("payment_type", IntegerType()),
        StructField("ratecode_id", IntegerType()),
    ]
)
PAYLOAD_FIELDS = [f.name for f in PAYLOAD_SCHEMA.fields]

# Fields hashed into trip_id, in hashing order.
TRIP_KEY_FIELDS = [
    "vendor_id",
    "pickup_ts",
    "dropoff_ts",
    "pu_location_id",
    "do_location_id",
    "total_amount",
]

# Raw time strings and the names of their parsed timestamps.
TIME_FIELDS = {
    "event_ts": "event_ts_parsed",
    "pickup_ts": "pickup_ts_parsed",
    "dropoff_ts": "dropoff_ts_parsed",
}

LINEAGE_FIELDS = [
    StructField("kafka_topic", StringType()),
    StructField("kafka_partition", IntegerType()),
    StructField("kafka_offset", LongType()),
    StructField("kafka_timestamp", TimestampType()),
    StructField("kafka_key", StringType()),
    StructField("raw_json", StringType()),
]
MESSAGE_ID = ["kafka_topic", "kafka_partition", "kafka_offset"]

BRONZE_SCHEMA = StructType(
    LINEAGE_FIELDS
    + [StructField("parse_ok", BooleanType())]
    + list(PAYLOAD_SCHEMA.fields)
    + [
        StructField("ingest_ts", TimestampType()),
        StructField("trip_id", StringType()),
        StructField("event_ts_parsed", TimestampType()),
        StructField("pickup_ts_parsed", TimestampType()),
        StructField("dropoff_ts_parsed", TimestampType()),
    ]
)
BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]

SILVER_SCHEMA = StructType(
    list(BRONZE_SCHEMA.fields) + [StructField("silver_ingest_ts", TimestampType())]
)
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]

TAXI_ZONES_SCHEMA = StructType(
    [
        StructField("location_id", IntegerType()),
        StructField("borough", StringType()),
        StructField("zone", StringType()),
        StructField("service_zone", StringType()),
    ]
)
