"""Streaming layers of the pipeline, each its own checkpointed query.

bronze: message stream -> bronze table (stateless, one row per message).
silver: bronze table as a stream -> validate -> 1-hour watermark on event time ->
        keep the first row per trip_id -> silver table.
gold:   silver table as a stream -> 2-hour watermark on pickup time -> hourly counts
        per zone, each window appended once when it closes.
The layers share only tables, so each can be restarted on its own checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import DateType, StructField, StructType

from triplake.functions.schema import BRONZE_SCHEMA, MESSAGE_ID, SILVER_COLUMNS, SILVER_SCHEMA, TRIP_KEY_FIELDS
from triplake.operators.gold import with_pickup
from triplake.operators.ingest import to_bronze
from triplake.operators.quality import rejected_rows, rule_failure_counts, valid_rows
from triplake.plans.pipeline import BRONZE_PARTITION, SILVER_PARTITION, with_event_date, with_kafka_date
from triplake.sources.tables import PARSED_SCANS, read_table_stream, settings
from triplake.streaming.batches import append_stream, finish
from triplake.workspace import Layout

EVENT_WATERMARK = "1 hour"
PICKUP_WATERMARK = "2 hours"
SILVER_TABLE_SCHEMA = StructType(list(SILVER_SCHEMA.fields) + [StructField(SILVER_PARTITION, DateType())])
BRONZE_TABLE_SCHEMA = StructType(list(BRONZE_SCHEMA.fields) + [StructField(BRONZE_PARTITION, DateType())])
QUALITY_METRICS = "rule_counts"
LATE_SCHEMA = "kafka_topic string, kafka_partition int, kafka_offset long, trip_id string, event_ts_parsed timestamp, watermark timestamp"
#: Tasks that compare rows with the watermark.
LATE_BUCKETS = 64
#: Tasks over which the rows of events without key fields are spread before they meet.
SALT_BUCKETS = 8
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB: off the JVM heap, spilled to local disk and
    checkpointed incrementally. Deduplication state grows with every distinct trip, so
    the default in-memory store would not hold at scale. Applies to queries started
    afterwards on a new checkpoint."""
    spark.conf.set(STATE_STORE_PROVIDER_CONF, ROCKSDB_PROVIDER)


def bronze_stream(message_stream: DataFrame) -> DataFrame:
    """The bronze projection of a message stream; ingest_ts is the micro-batch time."""
    return to_bronze(message_stream)


def _dedup(df: DataFrame, keys: list[str], bounded: bool) -> DataFrame:
    return df.dropDuplicatesWithinWatermark(keys) if bounded else df.dropDuplicates(keys)


def silver_stream(
    bronze: DataFrame, watermark: str = EVENT_WATERMARK, bounded: bool = False, salt_buckets: int | None = SALT_BUCKETS
) -> DataFrame:
    """Validated, watermarked, deduplicated bronze stream.

    Valid rows at or behind the watermark (largest event time of earlier batches minus
    the delay) are dropped as late. With bounded=False a trip_id is remembered forever,
    since event time is not part of the key; bounded=True forgets it once the
    watermark passes, so state stays bounded and a much later repeat is emitted again.

    Streaming deduplication has no map-side combine, so every row of one trip_id in a
    micro-batch goes to one task. The trip_id that all events without key fields share
    grows with the log. salt_buckets splits its work: such rows are first deduplicated on
    (trip_id, salt), the salt hashed from the message position, so at most one row per
    bucket goes on. Other trips take one step only, which halves the state.
    """
    marked = valid_rows(bronze).withWatermark("event_ts_parsed", watermark)
    if salt_buckets:
        keyless = F.coalesce(*(F.col(c).cast("string") for c in TRIP_KEY_FIELDS)).isNull()
        salt = F.pmod(F.xxhash64("kafka_partition", "kafka_offset"), F.lit(salt_buckets))
        spread = _dedup(marked.where(keyless).withColumn("_salt", salt), ["trip_id", "_salt"], bounded).drop("_salt")
        marked = marked.where(~keyless).unionByName(spread)
    deduped = _dedup(marked, ["trip_id"], bounded)
    return with_event_date(deduped.withColumn("silver_ingest_ts", F.current_timestamp()).select(*SILVER_COLUMNS))


def read_bronze_stream(spark: SparkSession, layout: Layout) -> DataFrame:
    return read_table_stream(spark, layout.table("bronze"), BRONZE_TABLE_SCHEMA).select(*BRONZE_SCHEMA.fieldNames())


def read_silver_stream(spark: SparkSession, layout: Layout) -> DataFrame:
    return read_table_stream(spark, layout.table("silver"), SILVER_TABLE_SCHEMA).select(*SILVER_COLUMNS)


def start_bronze(message_stream: DataFrame, layout: Layout, every: str | None = None) -> StreamingQuery:
    """Append messages to the bronze table; each batch reports how many rows fail each rule.

    The counts are observed metrics, made by the tasks that write bronze.
    """
    bronze = with_kafka_date(bronze_stream(message_stream)).observe(QUALITY_METRICS, *rule_failure_counts())
    return append_stream(bronze, layout, "bronze", BRONZE_PARTITION, every)


def run_bronze(message_stream: DataFrame, layout: Layout, reports: str | None = None) -> StreamingQuery:
    """Append what messages there are to the bronze table, in tasks that can sort their parsed rows in memory.

    Each batch's report is appended to the folder `reports`, if given.
    """
    spark = message_stream.sparkSession
    with settings(spark, PARSED_SCANS):
        return finish(start_bronze(message_stream, layout), spark, reports)


def start_silver(
    spark: SparkSession,
    layout: Layout,
    bounded: bool = False,
    salt_buckets: int | None = SALT_BUCKETS,
    every: str | None = None,
) -> StreamingQuery:
    """Refine the bronze table, which may still be empty, into the silver table."""
    use_rocksdb_state(spark)
    silver = silver_stream(read_bronze_stream(spark, layout), bounded=bounded, salt_buckets=salt_buckets)
    return append_stream(silver, layout, "silver", SILVER_PARTITION, every)


def run_silver(
    spark: SparkSession, layout: Layout, bounded: bool = False, salt_buckets: int | None = SALT_BUCKETS
) -> StreamingQuery:
    return finish(start_silver(spark, layout, bounded, salt_buckets))


def late_stream(bronze: DataFrame, watermark: str = EVENT_WATERMARK) -> DataFrame:
    """Valid rows of a bronze stream at or behind the watermark, with that watermark.

    These are the rows that silver_stream drops when it takes the same rows in the same
    batches. Spark's own operators drop late rows unseen, so a stateful function without
    timeout, which gets all rows, compares them with the watermark. It stores no state, and
    rows are dealt by message position, so no key makes one task larger.
    """

    def late(bucket: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        limit = pd.Timestamp(max(state.getCurrentWatermarkMs(), 0), unit="ms")
        for rows in batches:
            behind = rows[rows["event_ts_parsed"] <= limit] if limit.value else rows[:0]
            yield behind.drop(columns="bucket").assign(watermark=limit)

    marked = valid_rows(bronze).select(*MESSAGE_ID, "trip_id", "event_ts_parsed").withWatermark("event_ts_parsed", watermark)
    dealt = marked.withColumn("bucket", F.pmod(F.xxhash64("kafka_partition", "kafka_offset"), F.lit(LATE_BUCKETS)))
    return dealt.groupBy("bucket").applyInPandasWithState(late, LATE_SCHEMA, "unused int", "append", GroupStateTimeout.NoTimeout)


def start_late_rows(spark: SparkSession, layout: Layout, every: str | None = None) -> StreamingQuery:
    """Append late rows of the bronze table to a table of their own, beside the silver query."""
    use_rocksdb_state(spark)
    return append_stream(late_stream(read_bronze_stream(spark, layout)), layout, "late_rows", every=every)


def windowed_demand(silver: DataFrame, length: str = "1 hour", slide: str | None = None) -> DataFrame:
    """Trips per pickup-time window and pickup zone, with a 2-hour pickup watermark.

    Tumbling when slide is None. In append mode a window is written once, when the
    watermark passes its end.
    """
    rows = with_pickup(silver).withWatermark("pickup_ts_parsed", PICKUP_WATERMARK)
    win = F.window("pickup_ts_parsed", length, slide) if slide else F.window("pickup_ts_parsed", length)
    return rows.groupBy(win.alias("w"), "pu_location_id").agg(F.count(F.lit(1)).alias("trips"))


def start_hourly_demand(spark: SparkSession, layout: Layout, every: str | None = None) -> StreamingQuery:
    """Append closed hours of the silver table to the gold table."""
    use_rocksdb_state(spark)
    demand = windowed_demand(read_silver_stream(spark, layout)).select(
        F.col("w.start").alias("hour_start"), "pu_location_id", "trips"
    )
    return append_stream(demand, layout, "gold", every=every)


def run_sliding_demand(spark: SparkSession, layout: Layout, slide: str = "15 minutes") -> StreamingQuery:
    use_rocksdb_state(spark)
    demand = windowed_demand(read_silver_stream(spark, layout), "1 hour", slide).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "pu_location_id", "trips"
    )
    return finish(append_stream(demand, layout, "gold_sliding"))


def run_rejects(message_stream: DataFrame, layout: Layout) -> StreamingQuery:
    """Append bronze rows failing a rule, with the first failed rule, to a reject table."""
    return finish(append_stream(rejected_rows(bronze_stream(message_stream)), layout, "rejects"))


def start_update_log(message_stream: DataFrame, layout: Layout, every: str | None = None) -> StreamingQuery:
    """Append the valid rows of a replay stream to the silver update log.

    Each row carries its micro-batch time (merge_batch_ts), by which streaming.merging
    takes the log into silver batch by batch. The append is exactly-once per batch.
    """
    rows = valid_rows(bronze_stream(message_stream)).withColumn("merge_batch_ts", F.current_timestamp())
    return append_stream(rows, layout, "silver_updates", every=every)


def run_pair_log(spark: SparkSession, layout: Layout) -> StreamingQuery:
    """Append the pickup and dropoff zones of every silver trip to a narrow table."""
    pairs = read_silver_stream(spark, layout).select("pu_location_id", "do_location_id").dropna()
    return finish(append_stream(pairs, layout, "zone_pairs"))
