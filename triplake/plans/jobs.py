"""Runnable jobs over a folder of source tables, one function per query.

Each function takes a SparkSession and the folder holding the source tables
(<folder>/trip_messages.parquet, replay_messages, stream_progress, taxi_zones) and
returns a DataFrame. Jobs that write tables do so in a fresh run folder under the
work root (spark.checkpoint.dir) and return the rows read back from what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.functions.schema import BRONZE_COLUMNS, MESSAGE_ID, PAYLOAD_FIELDS, TIME_FIELDS
from triplake.functions.timestamps import on_utc_date, utc_date
from triplake.operators import diagnostics, gold, models, progress, quality, sketches, zones
from triplake.operators.dedup import EARLIEST_FIRST, keep_first, upsert
from triplake.operators.encode import encode_messages
from triplake.operators.fleet import peak_trips_under_way as fleet_peaks, taxis_needed
from triplake.operators.graph import flow_edges, pagerank
from triplake.operators.history import trip_versions
from triplake.operators.ingest import decode_envelope, flatten_payload, parse_flag, parsed_times, to_bronze
from triplake.operators.quality import valid_rows
from triplake.operators.refine import silver_columns, to_silver, update_columns
from triplake.operators.sampling import stratified_sample
from triplake.operators.synth import generate_trip_messages, zone_ids
from triplake.operators.upgrade import with_added_fields
from triplake.plans import pipeline, upkeep
from triplake.plans.events import APP_EVENTS, refresh_layers
from triplake.sources.messages import (
    publish_by_key,
    publish_messages,
    read_message_stream,
    stream_parse_partitions,
    read_messages,
    read_table_file,
)
from triplake.sources.tables import PARSED_SCANS, overwrite_table, read_table, settings, table_format
from triplake.streaming import jobs as streams
from triplake.streaming.batches import finish, progress_records, read_reports
from triplake.streaming.merging import merge_while_running, merged_silver
from triplake.streaming.metrics import observed_rule_counts
from triplake.streaming.recovery import bronze_of_runs, run_bronze_anew
from triplake.streaming.replay import broker_time_slices, late_rows_live, late_rows_of_restart, silver_in_runs
from triplake.workspace import new_run, work_root

MESSAGES = "trip_messages"
REPLAY = "replay_messages"
PROGRESS = "stream_progress"
ZONES = "taxi_zones"
EVENTS = "events"

# Broker time at which the restart scenarios stop the first run.
RESTART_SPLIT = "2025-03-10T00:00:00Z"
# Event day rebuilt by the backfill job.
BACKFILL_DAY = "2025-03-10"
# Columns that place a trip in time and space, all most gold jobs need.
PICKUP = ("pickup_ts_parsed", "pu_location_id")


def messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The trip message log."""
    return read_messages(spark, source_dir, MESSAGES)


def bronze(spark: SparkSession, source_dir: str, name: str = MESSAGES) -> DataFrame:
    """Bronze rows of a message log (the trip messages unless name says otherwise)."""
    return to_bronze(read_messages(spark, source_dir, name))


def silver(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    """Silver rows of the message log; with columns, only those columns are carried."""
    if columns:
        return silver_columns(bronze(spark, source_dir), columns)
    return to_silver(bronze(spark, source_dir))


def taxi_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """The zone lookup."""
    return read_table_file(spark, source_dir, ZONES)


# Bronze steps ---------------------------------------------------------------


def envelope_decode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lineage columns and the key and value as UTF-8 text, one row per message."""
    return decode_envelope(messages(spark, source_dir))


def payload_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 14 payload fields of every message, parsed against the trip schema."""
    flat = flatten_payload(decode_envelope(messages(spark, source_dir)))
    return flat.select(*MESSAGE_ID, *PAYLOAD_FIELDS)


def parse_flag_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """parse_ok per message: true when event_id and event_ts are both present."""
    flat = flatten_payload(decode_envelope(messages(spark, source_dir)))
    return flat.select(*MESSAGE_ID, parse_flag().alias("parse_ok"))


def trip_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """The deterministic trip_id hash of every message."""
    return bronze(spark, source_dir).select(*MESSAGE_ID, "trip_id")


def timestamp_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three raw time strings of every message and their lenient UTC parses."""
    flat = flatten_payload(decode_envelope(messages(spark, source_dir)))
    return parsed_times(flat).select(*MESSAGE_ID, *TIME_FIELDS.keys(), *TIME_FIELDS.values())


def bronze_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the message log into the bronze table (one available-now run)."""
    layout = new_run(spark, "bronze_ingest")
    streams.run_bronze(_message_stream(spark, source_dir), layout)
    return pipeline.read_bronze(spark, layout.table("bronze"))


def table_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overwrite a table path with the bronze rows twice and read it back."""
    layout = new_run(spark, "table_round_trip")
    rows = bronze(spark, source_dir)
    path = layout.table("bronze")
    overwrite_table(rows, path)
    overwrite_table(rows, path)
    return read_table(spark, path).select(*BRONZE_COLUMNS)


# Validation and silver ------------------------------------------------------


def rule_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eight validity rules, each judged alone, for every bronze row."""
    return quality.rule_flags(bronze(spark, source_dir))


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per rule, bronze rows failing it and rows failing it first."""
    return quality.quality_report(bronze(spark, source_dir))


def daily_quality_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per broker date, messages, valid rows and first-failed counts per rule."""
    return quality.daily_quality_trend(bronze(spark, source_dir))


def quality_shift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per rule, the date on which its failure rate changed most, and how strong the evidence is."""
    return quality.quality_shift(bronze(spark, source_dir))


def replay_composition(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many replayed messages are invalid, exact repeats, known trips or new trips."""
    return diagnostics.replay_composition(bronze(spark, source_dir), bronze(spark, source_dir, REPLAY))


def replay_delay_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per trip valid in both logs, the first original and replay broker times and the delay."""
    return diagnostics.replay_delay_profile(bronze(spark, source_dir), bronze(spark, source_dir, REPLAY))


def rejected_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze rows failing a rule, tagged with the first failed rule, written to a quarantine table."""
    layout = new_run(spark, "rejected_rows")
    return pipeline.quarantine(spark, bronze(spark, source_dir), layout.table("rejects"))


def silver_refine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write bronze, then refine the bronze table into the silver table."""
    layout = new_run(spark, "silver_refine")
    pipeline.write_bronze(messages(spark, source_dir), layout.table("bronze"))
    return pipeline.refine_silver(spark, layout)


def dedup_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """One bronze row per trip_id, the earliest, without validating first."""
    return keep_first(bronze(spark, source_dir), nulls_last=True)


def hourly_zone_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold table of trips per UTC pickup hour and pickup zone."""
    layout = new_run(spark, "hourly_zone_demand")
    overwrite_table(gold.hourly_zone_demand(silver(spark, source_dir, *PICKUP)), layout.table("gold"))
    return read_table(spark, layout.table("gold"))


def medallion_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze, silver and gold rebuilt in one batch; returns gold."""
    layout = new_run(spark, "medallion_refresh")
    return pipeline.medallion_refresh(spark, messages(spark, source_dir), layout)


def medallion_in_orc(spark: SparkSession, source_dir: str) -> DataFrame:
    """The same three tables stored as ORC; returns the gold table."""
    with table_format(spark, "orc"):
        return medallion_refresh(spark, source_dir)


def _silver_table(spark: SparkSession, source_dir: str, job: str):
    """A fresh run folder holding the silver table of the message log."""
    layout = new_run(spark, job)
    pipeline.write_refined(bronze(spark, source_dir), layout.table("silver"), mode="overwrite")
    return layout


def upsert_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """The replay batch's valid trips merged into silver by trip_id, the incoming row winning."""
    layout = _silver_table(spark, source_dir, "upsert_replay")
    updates = pipeline.replay_updates(read_messages(spark, source_dir, REPLAY))
    return pipeline.merge_updates(spark, layout, updates)


def silver_with_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver over the original and replay messages together, re-sent messages adding nothing."""
    layout = _silver_table(spark, source_dir, "silver_with_replay")
    return pipeline.append_replay(spark, layout, bronze(spark, source_dir, REPLAY))


def silver_day_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """One event day of silver rebuilt from the message log, replacing only that day."""
    layout = _silver_table(spark, source_dir, "silver_day_backfill")
    return pipeline.backfill_day(spark, layout, bronze(spark, source_dir), BACKFILL_DAY)


def republish_clean_trips(spark: SparkSession, source_dir: str, partitions: int = 6) -> DataFrame:
    """Encode silver trips as keyed messages and write them to an outbound topic folder,
    one sub-folder per topic partition chosen from the key."""
    layout = new_run(spark, "republish_clean_trips")
    path = layout.table("outbound_messages")
    publish_by_key(encode_messages(silver(spark, source_dir)), path, partitions)
    return read_table(spark, path).select("trip_id", "key", "value")


def produce_trips(spark: SparkSession, source_dir: str, rows: int = 1_000_000, partitions: int = 6) -> DataFrame:
    """Write synthetic trip messages between the zones of the lookup to a topic folder, for load tests."""
    path = new_run(spark, "produce_trips").landing()
    trips = generate_trip_messages(spark, rows, zones=zone_ids(taxi_zones(spark, source_dir)))
    publish_by_key(trips.select(F.col("key").cast("string"), F.col("value").cast("string")), path, partitions)
    return spark.read.parquet(path).select(F.get_json_object("value", "$.event_id").alias("event_id"), "key", "value")


# Merges and change tracking ------------------------------------------------


def hourly_demand_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours and zones whose trip counts change when the replay is merged into silver."""
    before = silver(spark, source_dir, "trip_id", *PICKUP)
    after = upsert(before, update_columns(bronze(spark, source_dir, REPLAY), PICKUP))
    return gold.hourly_demand_changes(gold.hourly_zone_demand(before), gold.hourly_zone_demand(after))


def silver_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips inserted or changed by merging the replay batch into silver.

    Only trip_ids with an update can change, so the updates are joined to the current
    rows instead of comparing the whole table.
    """
    updates = update_columns(bronze(spark, source_dir, REPLAY), PAYLOAD_FIELDS)
    before = silver(spark, source_dir, "trip_id", *PAYLOAD_FIELDS)
    old = before.select("trip_id", F.struct(*PAYLOAD_FIELDS).alias("_old"))
    joined = updates.join(old, "trip_id", "left")
    same = F.lit(True)
    for f in PAYLOAD_FIELDS:
        same = same & F.col(f).eqNullSafe(F.col(f"_old.{f}"))
    change = F.when(F.col("_old").isNull(), F.lit("insert")).when(~same, F.lit("update"))
    changed = joined.withColumn("change", change).where(F.col("change").isNotNull())
    return changed.select("trip_id", "change", "event_id")


def gold_upkeep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the replay into silver and change only the affected hours and zones of stored revenue."""
    layout = _silver_table(spark, source_dir, "gold_upkeep")
    upkeep.write_revenue(gold.hourly_zone_revenue(pipeline.read_silver(spark, layout.table("silver"))), layout.table("revenue"))
    return upkeep.merge_with_revenue(spark, layout, pipeline.replay_updates(read_messages(spark, source_dir, REPLAY)))


def repair_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver with one row per ride, the latest, where corrected totals had given it several trip_ids."""
    return upkeep.repair_silver(spark, _silver_table(spark, source_dir, "repair_silver"))


def trip_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the history table: every version of every trip in the log and the replay."""
    layout = new_run(spark, "trip_history")
    both = bronze(spark, source_dir).unionByName(bronze(spark, source_dir, REPLAY))
    overwrite_table(trip_versions(valid_rows(both)), layout.table("history"))
    return read_table(spark, layout.table("history"))


def schema_upgrade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze and silver with three newer payload fields, read from the raw text they store.

    The upgraded tables are written beside the old ones; returns the new silver.
    """
    layout = new_run(spark, "schema_upgrade")
    pipeline.write_bronze(messages(spark, source_dir), layout.table("bronze"))
    old = {"bronze": pipeline.read_bronze(spark, layout.table("bronze")), "silver": pipeline.refine_silver(spark, layout)}
    pipeline.append_bronze(with_added_fields(old["bronze"]), layout.table("bronze_upgraded"), mode="overwrite")
    pipeline.write_silver(with_added_fields(old["silver"]), layout.table("silver_upgraded"), mode="overwrite")
    return read_table(spark, layout.table("silver_upgraded")).drop(pipeline.SILVER_PARTITION)


# Other datasets ------------------------------------------------------------


def event_medallion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Application events through bronze, silver and gold; returns events per hour and type."""
    layout = new_run(spark, "event_medallion", dataset=EVENTS)
    return refresh_layers(spark, read_table_file(spark, source_dir, EVENTS), APP_EVENTS, layout)


# Message log diagnostics ---------------------------------------------------


def offset_gap_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per topic partition, the offset range, missing offsets and rows read twice."""
    return diagnostics.offset_gap_report(messages(spark, source_dir))


def message_key_skew(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages per message key and each key's share of all messages."""
    return diagnostics.message_key_skew(messages(spark, source_dir))


def producer_resend_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages delivered at two or more offsets with identical bytes."""
    return diagnostics.producer_resends(bronze(spark, source_dir))


def event_id_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event ids reused with different message texts."""
    return diagnostics.event_id_conflicts(bronze(spark, source_dir))


def keyless_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid events lacking all six trip-key fields."""
    return diagnostics.keyless_events(bronze(spark, source_dir))


def unknown_field_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top-level JSON field names outside the trip schema, with counts and sightings."""
    return diagnostics.unknown_fields(messages(spark, source_dir))


def type_mismatch_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per payload field, messages carrying a value and those losing it in parsing."""
    return diagnostics.type_mismatches(bronze(spark, source_dir))


def key_payload_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parsed messages whose key disagrees with the payload's pickup zone."""
    return diagnostics.key_payload_mismatch(bronze(spark, source_dir))


def nonfinite_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver trips with a NaN or infinite distance or amount."""
    return diagnostics.nonfinite_amounts(
        silver(spark, source_dir, "trip_id", "trip_distance", "fare_amount", "tip_amount", "total_amount")
    )


def duplicate_trip_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips with two or more valid rows, with row and event-id counts."""
    return diagnostics.duplicate_trips(bronze(spark, source_dir))


def late_arrival_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per event date, messages arriving over an hour and over a day late."""
    return diagnostics.late_arrival_profile(bronze(spark, source_dir))


def far_future_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages stamped more than an hour after their broker time."""
    return diagnostics.far_future_events(bronze(spark, source_dir))


def ingest_latency_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per broker hour, approximate median, 95th and 99th percentile lateness."""
    return diagnostics.ingest_latency_quantiles(bronze(spark, source_dir))


def approx_distinct_trips_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per event hour, valid rows and an approximate distinct trip count."""
    return diagnostics.approx_distinct_trips_hourly(bronze(spark, source_dir))


def message_trace(spark: SparkSession, source_dir: str) -> DataFrame:
    """What became of every message in silver, and which message stands for it there."""
    work_root(spark)
    return quality.message_fates(bronze(spark, source_dir))


def double_counted_rides(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rides that silver counts more than once, and the total that adds."""
    work_root(spark)
    cols = (*diagnostics.RIDE, "trip_id", "total_amount", *EARLIEST_FIRST)
    return diagnostics.double_counted_rides(silver(spark, source_dir, *cols).checkpoint())


# Gold analytics ------------------------------------------------------------


def hourly_zone_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and fare, tip and total sums per UTC pickup hour and zone."""
    return gold.hourly_zone_revenue(
        silver(spark, source_dir, "pickup_ts_parsed", "pu_location_id", "fare_amount", "tip_amount", "total_amount")
    )


def zone_pair_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per UTC pickup date, pickup zone and dropoff zone."""
    return gold.zone_pair_flows(silver(spark, source_dir, "pickup_ts_parsed", "pu_location_id", "do_location_id"))


def daily_zone_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per UTC pickup date and pickup zone."""
    return gold.daily_zone_demand(silver(spark, source_dir, *PICKUP))


def top_pickup_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten busiest pickup zones of each UTC day."""
    return gold.top_pickup_zones(silver(spark, source_dir, *PICKUP))


def peak_hour_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pickup zone, the hour with the most trips."""
    return gold.peak_hour_by_zone(gold.hourly_zone_demand(silver(spark, source_dir, *PICKUP)))


def rolling_zone_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing 24-hour trip totals per zone at every hour with trips."""
    return gold.rolling_zone_demand(gold.hourly_zone_demand(silver(spark, source_dir, *PICKUP)))


def borough_daily_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily trips per pickup borough, with a daily total row."""
    return zones.borough_daily_demand(silver(spark, source_dir, *PICKUP), taxi_zones(spark, source_dir))


def zone_hour_of_day_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per pickup zone and UTC hour of day, one column per hour."""
    return gold.zone_hour_of_day_profile(silver(spark, source_dir, *PICKUP))


def payment_mix_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each payment type among a zone's trips."""
    return gold.payment_mix_by_zone(silver(spark, source_dir, "pu_location_id", "payment_type"))


def tip_rate_by_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tip as a fraction of fare per payment type."""
    return gold.tip_rate_by_payment(silver(spark, source_dir, "payment_type", "tip_amount", "fare_amount"))


def trip_duration_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minimum, mean and maximum trip duration per pickup zone."""
    return gold.trip_duration_stats(
        silver(spark, source_dir, "pu_location_id", "pickup_ts_parsed", "dropoff_ts_parsed")
    )


def daily_vendor_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and summed totals per UTC pickup date and vendor."""
    return gold.daily_vendor_summary(silver(spark, source_dir, "pickup_ts_parsed", "vendor_id", "total_amount"))


def unknown_zone_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver trips whose pickup or dropoff zone is missing from the lookup."""
    trips = silver(spark, source_dir, "trip_id", "pu_location_id", "do_location_id")
    return zones.unknown_zone_trips(trips, taxi_zones(spark, source_dir))


def zones_without_pickups(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each day with trips, the lookup zones without a pickup that day."""
    return zones.zones_without_pickups(silver(spark, source_dir, *PICKUP), taxi_zones(spark, source_dir))


def approx_fare_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pickup zone, approximate 10th, 50th and 90th percentile fares."""
    return sketches.approx_fare_quantiles(silver(spark, source_dir, "pu_location_id", "fare_amount"))


def stratified_trip_sample(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    """A repeatable 1% sample of silver trips from every pickup zone."""
    trips = silver(spark, source_dir, "trip_id", "pu_location_id")
    return stratified_sample(trips, "pu_location_id", "trip_id", one_in=100, seed=seed)


def zone_flow_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """PageRank of the zones in the weighted trip flow graph."""
    nodes = taxi_zones(spark, source_dir).select(F.col("location_id").alias("id"))
    trips = silver(spark, source_dir, "pu_location_id", "do_location_id")
    ranks = pagerank(nodes, flow_edges(trips, nodes))
    return ranks.select(F.col("id").alias("location_id"), "rank")


def peak_trips_under_way(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per date and pickup borough, the most trips under way at once, to size the fleet."""
    return fleet_peaks(silver(spark, source_dir, *PICKUP, "dropoff_ts_parsed"), taxi_zones(spark, source_dir))


def taxi_rebalancing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per date and zone, how many taxis must stand there at midnight so that every pickup finds one."""
    return taxis_needed(silver(spark, source_dir, *PICKUP, "dropoff_ts_parsed", "do_location_id"))


def fare_model_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares fare = intercept + slope * distance per rate code."""
    return models.fare_model_fit(silver(spark, source_dir, "ratecode_id", "trip_distance", "fare_amount"))


def tip_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out predictions of a logistic-regression model of whether a trip is tipped."""
    cols = ("trip_id", *PICKUP, "payment_type", "trip_distance", "fare_amount", "tip_amount")
    return models.tip_predictions(silver(spark, source_dir, *cols))


def demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next-day hourly trips per pickup zone from the recent hourly history."""
    return models.demand_forecast(silver(spark, source_dir, "pickup_ts_parsed", "pu_location_id", "kafka_timestamp"))


# Streaming progress --------------------------------------------------------


def stream_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """One record per streaming micro-batch from the polled progress reports."""
    return progress.batch_records(read_table_file(spark, source_dir, PROGRESS))


def stream_progress_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run of each streaming query, batches, rows, times and longest trigger."""
    return progress.run_summary(read_table_file(spark, source_dir, PROGRESS))


# Streaming jobs ------------------------------------------------------------


def _message_stream(spark: SparkSession, source_dir: str, name: str = MESSAGES) -> DataFrame:
    # a pattern, since the file source takes a folder or a pattern but no single file
    path = f"{source_dir}/{name}.parque[t]"
    return read_message_stream(spark, path, parse_partitions=stream_parse_partitions(spark, path))


def stream_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze as a stream, stopped after the first half of the log and restarted.

    The log is published to a landing folder in two slices; the second run resumes
    from the checkpoint of the first.
    """
    layout = new_run(spark, "stream_bronze")
    landing = layout.landing()
    for part in broker_time_slices(messages(spark, source_dir), [RESTART_SPLIT]):
        publish_messages(part, landing)
        streams.run_bronze(read_message_stream(spark, landing), layout)
    return pipeline.read_bronze(spark, layout.table("bronze"))


def stream_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze and silver as streams over the whole log; returns the silver table."""
    layout = new_run(spark, "stream_silver")
    streams.run_bronze(_message_stream(spark, source_dir), layout)
    streams.run_silver(spark, layout)
    return pipeline.read_silver(spark, layout.table("silver"))


def stream_late_live(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows that reach the stream behind its watermark, written by the stream itself as they come.

    The watermark is Spark's own, in whole milliseconds.
    """
    layout = new_run(spark, "stream_late_live")
    return late_rows_live(spark, messages(spark, source_dir), [RESTART_SPLIT], layout)


def stream_dedup_bounded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streaming silver with watermark-bounded dedup state, over the two-run restart."""
    layout = new_run(spark, "stream_dedup_bounded")
    silver_in_runs(spark, messages(spark, source_dir), [RESTART_SPLIT], layout, bounded=True)
    return pipeline.read_silver(spark, layout.table("silver"))


def stream_restart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streaming silver stopped after the first half of the log and restarted; trip ids per run."""
    layout = new_run(spark, "stream_restart")
    return silver_in_runs(spark, messages(spark, source_dir), [RESTART_SPLIT], layout).select(
        "trip_id", F.col("run").cast("int")
    )


def stream_late_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid rows of the second run behind the watermark left by the first."""
    layout = new_run(spark, "stream_late_data")
    return late_rows_of_restart(spark, messages(spark, source_dir), RESTART_SPLIT, layout)


def stream_hourly_zone_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly trips per zone from the silver stream, each window written once closed."""
    layout = _silver_table(spark, source_dir, "stream_hourly_zone_demand")
    finish(streams.start_hourly_demand(spark, layout))
    return read_table(spark, layout.table("gold"))


def stream_sliding_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per zone over 1-hour windows sliding every 15 minutes, from the silver stream."""
    layout = _silver_table(spark, source_dir, "stream_sliding_demand")
    streams.run_sliding_demand(spark, layout)
    return read_table(spark, layout.table("gold_sliding"))


def stream_heavy_od_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zone pairs carrying at least 0.1% of silver trips, found by a sketch over what a stream collects."""
    layout = _silver_table(spark, source_dir, "stream_heavy_od_pairs")
    streams.run_pair_log(spark, layout)
    return sketches.heavy_pairs(read_table(spark, layout.table("zone_pairs")))


def stream_quality_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule failure counts observed on every bronze micro-batch, summed over batches."""
    layout = new_run(spark, "stream_quality_metrics")
    reports = layout.table("bronze_reports")
    streams.run_bronze(_message_stream(spark, source_dir), layout, reports)
    return (
        observed_rule_counts(read_reports(spark, reports))
        .groupBy("rule_order", "rule")
        .agg(F.sum("failed_rows").alias("failed_rows"), F.sum("first_failed_rows").alias("first_failed_rows"))
    )


def stream_live_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, rates and duration of every bronze micro-batch, recorded while the stream runs.

    The messages arrive day by day of broker time, and each day is one batch.
    """
    layout = new_run(spark, "stream_live_progress")
    log, reports = messages(spark, source_dir), layout.table("bronze_reports")
    day = utc_date(F.col("timestamp"))
    for row in log.select(day.alias("day")).distinct().orderBy("day").toLocalIterator():
        publish_messages(log.where(on_utc_date(F.col("timestamp"), row.day)), layout.landing())
        streams.run_bronze(read_message_stream(spark, layout.landing()), layout, reports)
    return progress_records(read_reports(spark, reports)).select(
        "batch_id",
        "num_input_rows",
        "input_rows_per_second",
        "processed_rows_per_second",
        F.col("duration_ms.trigger_execution").alias("trigger_execution_ms"),
    )


def stream_rejected_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streaming quarantine of bronze rows failing a rule."""
    layout = new_run(spark, "stream_rejected_rows")
    streams.run_rejects(_message_stream(spark, source_dir), layout)
    return read_table(spark, layout.table("rejects"))


def stream_upsert_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the replay and merge each micro-batch into silver, incoming rows winning."""
    layout = _silver_table(spark, source_dir, "stream_upsert_replay")
    merge_while_running(spark, streams.start_update_log(_message_stream(spark, source_dir, REPLAY), layout), layout)
    return merged_silver(spark, layout)


def stream_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze read anew from the topic's start after its checkpoint was lost; which run wrote each message.

    The first run ends half-way through the log. The second has a new checkpoint, reads
    everything, and adds only what the table lacks.
    """
    layout = new_run(spark, "stream_recovery")
    for run, part in enumerate(broker_time_slices(messages(spark, source_dir), [RESTART_SPLIT]), start=1):
        publish_messages(part, layout.landing())
        run_bronze_anew(spark, read_message_stream(spark, layout.landing()), layout, run)
    return bronze_of_runs(spark, layout, 2).select(*MESSAGE_ID, "trip_id", "run")


def stream_medallion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze and silver running at once as two queries sharing only the bronze table."""
    layout = new_run(spark, "stream_medallion")
    pipeline.write_bronze(messages(spark, source_dir).limit(0), layout.table("bronze"))
    with settings(spark, PARSED_SCANS):
        bronze_query = streams.start_bronze(_message_stream(spark, source_dir), layout, every="1 second")
        try:
            silver_query = streams.start_silver(spark, layout, every="1 second")
            try:
                bronze_query.processAllAvailable()
                silver_query.processAllAvailable()
            finally:
                silver_query.stop()
        finally:
            bronze_query.stop()
    return pipeline.read_silver(spark, layout.table("silver"))
