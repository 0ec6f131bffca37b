"""Bronze ingestion: decode the envelope, parse, flag, key and time-stamp every message.

All steps are stateless projections, so the chain runs unchanged on a batch DataFrame
or a stream, needs no shuffle, and keeps one output row per input message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.functions.json_fields import DAMAGED, parse_payload
from triplake.functions.keys import trip_key
from triplake.functions.schema import BRONZE_COLUMNS, TIME_FIELDS
from triplake.functions.timestamps import parse_iso_timestamp


def decode_envelope(messages: DataFrame) -> DataFrame:
    """Keep lineage under kafka_* names and decode key and value as UTF-8 text.

    Accepts key and value as binary (as a broker delivers them) or as text.
    """
    return messages.select(
        F.col("topic").alias("kafka_topic"),
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("long").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_timestamp"),
        F.col("key").cast("string").alias("kafka_key"),
        F.col("value").cast("string").alias("raw_json"),
    )


def flatten_payload(decoded: DataFrame) -> DataFrame:
    """Parse raw_json once and flatten the 14 payload fields into columns.

    The struct is expanded by inline over a one-element array, a Generate node. A
    filter on a parsed field therefore stays above the parse; through a plain
    projection Catalyst would push it down and rewrite every field reference into its
    own parse of the raw text.
    """
    return decoded.select(*decoded.columns, F.inline(F.array(parse_payload(F.col("raw_json"))))).drop(DAMAGED)


def parse_flag() -> Column:
    """True exactly when the required event_id and event_ts are both present."""
    return F.col("event_id").isNotNull() & F.col("event_ts").isNotNull()


def parsed_times(df: DataFrame) -> DataFrame:
    """Add event_ts_parsed, pickup_ts_parsed and dropoff_ts_parsed, null on failure.

    Computed in a Generate node too, so rules on the parsed times do not repeat the
    parsing in the filter.
    """
    times = F.struct(*[parse_iso_timestamp(F.col(raw)).alias(parsed) for raw, parsed in TIME_FIELDS.items()])
    return df.select(*df.columns, F.inline(F.array(times)))


def to_bronze(messages: DataFrame, clock: Column | None = None) -> DataFrame:
    """The 26 bronze columns for every message, malformed ones included.

    clock stamps ingest_ts; it defaults to processing time (in a stream, the micro-batch
    time). Pass a literal timestamp for reproducible output.
    """
    flat = flatten_payload(decode_envelope(messages))
    bronze = flat.withColumns(
        {
            "parse_ok": parse_flag(),
            "ingest_ts": clock if clock is not None else F.current_timestamp(),
            "trip_id": trip_key(),
        }
    )
    return parsed_times(bronze).select(*BRONZE_COLUMNS)
