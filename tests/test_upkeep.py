"""Tables kept up to date, quality shifts, traces and taxi needs against plain Python."""

from __future__ import annotations

import collections
import datetime as dt
import json
import math

import brute
import pyarrow.parquet as pq
from conftest import read_messages_py
from pyspark.sql import functions as F

from triplake.functions.rules import TRIP_RULES
from triplake.functions.schema import SILVER_SCHEMA
from triplake.operators.fleet import taxis_needed
from triplake.operators.gold import hourly_zone_revenue
from triplake.plans import jobs, pipeline, upkeep
from triplake.sources.messages import publish_messages, read_message_stream
from triplake.streaming.jobs import start_update_log
from triplake.streaming.merging import merge_new_batches, merge_while_running, merged_silver
from triplake.streaming.recovery import bronze_of_runs, run_bronze_anew
from triplake.workspace import new_run

UTC = dt.timezone.utc


def revenue(rows) -> dict:
    """Rows by hour and zone, sums rounded and NaN as text so that they compare."""
    def plain(x):
        return x if x is None or math.isinf(x) else "NaN" if math.isnan(x) else round(x, 6)

    return {(r.hour_start, r.pu_location_id): (r.trips, *map(plain, (r.fare_sum, r.tip_sum, r.total_sum))) for r in rows}


def silver_rows(spark, rows: list[dict]):
    """Made-up silver rows; what is not given is null."""
    return spark.createDataFrame([{f.name: None for f in SILVER_SCHEMA.fields} | row for row in rows], SILVER_SCHEMA)


def test_revenue_after_a_replay_equals_a_full_rebuild(spark, any_dir):
    kept = jobs.gold_upkeep(spark, any_dir).collect()
    rebuilt = revenue(hourly_zone_revenue(jobs.upsert_replay(spark, any_dir)).collect())
    assert revenue(kept) == rebuilt and len(kept) == len(rebuilt)


def test_revenue_of_changed_hours_alone_is_rewritten(spark):
    layout = new_run(spark, "revenue")

    def trip(name: str, day: int, fare: float | None) -> dict:
        at = dt.datetime(2025, 3, day, 8, tzinfo=UTC)
        return {"trip_id": name, "event_ts_parsed": at, "pickup_ts_parsed": at, "pu_location_id": 7, "fare_amount": fare}

    old = silver_rows(spark, [trip("a", 1, float("nan")), trip("b", 1, 2.0), trip("c", 2, 5.0), trip("moves", 3, 1.0)])
    pipeline.write_silver(old, layout.table("silver"))
    # a stored sum that no rebuild would give, to see whether it is left alone
    stored = hourly_zone_revenue(old).withColumn("fare_sum", F.when(F.col("fare_sum") == 5.0, 99.0).otherwise(F.col("fare_sum")))
    upkeep.write_revenue(stored, layout.table("revenue"))
    updates = silver_rows(spark, [trip("a", 1, 3.0), trip("c", 2, 5.0), trip("moves", 4, 1.0)])
    got = {r.hour_start.day: r.fare_sum for r in upkeep.merge_with_revenue(spark, layout, updates).collect()}
    assert got == {1: 5.0, 2: 99.0, 4: 1.0}


def test_repaired_silver_has_one_row_per_ride(spark, any_dir):
    rides = collections.defaultdict(list)
    for i, r in enumerate(jobs.silver(spark, any_dir).collect()):
        ride = (r.vendor_id, r.pickup_ts_parsed, r.dropoff_ts_parsed, r.pu_location_id, r.do_location_id)
        rides[ride if None not in ride else i].append((r.event_ts_parsed, r.kafka_partition, r.kafka_offset, r.trip_id))
    got = [r.trip_id for r in jobs.repair_silver(spark, any_dir).collect()]
    assert sorted(got) == sorted(max(rows)[-1] for rows in rides.values())


def test_quality_shift(spark, any_dir):
    rows = [brute.bronze_row(m) for m in read_messages_py(any_dir)]
    days = sorted({r["kafka_timestamp"].date() for r in rows})

    def likelihood(flags: list[bool]) -> float:
        return sum(n * math.log(n / len(flags)) for n in (flags.count(True), flags.count(False)) if n)

    want = {}
    for number, rule in enumerate(TRIP_RULES):
        holds = [(r["kafka_timestamp"].date(), brute.rules(r)[number]) for r in rows]
        if len({ok for _, ok in holds}) == 2:
            every = likelihood([ok for _, ok in holds])
            scores = {d: 2 * (likelihood([ok for x, ok in holds if x < d]) + likelihood([ok for x, ok in holds if x >= d]) - every) for d in days[1:]}
            want[rule.name] = max(scores.values()), scores
    got = {r.rule: r for r in jobs.quality_shift(spark, any_dir).collect()}
    assert set(got) == set(want)
    for name, (best, scores) in want.items():
        assert math.isclose(got[name].score, best, abs_tol=1e-6) and math.isclose(scores[got[name].shift_date], best, abs_tol=1e-6)


def test_message_trace(spark, any_dir):
    rows = {(r["kafka_partition"], r["kafka_offset"]): r for r in (brute.bronze_row(m) for m in read_messages_py(any_dir))}
    kept = {t: (r["kafka_partition"], r["kafka_offset"]) for t, r in brute.silver_rows(list(rows.values())).items()}
    got = jobs.message_trace(spark, any_dir).collect()
    assert len(got) == len(rows)
    for r in got:
        message = (r.kafka_partition, r.kafka_offset)
        holds = brute.rules(rows[message])
        by = kept[r.trip_id] if all(holds) else (None, None)
        fate = "rejected" if not all(holds) else "kept" if by == message else "repeat"
        failed = None if all(holds) else TRIP_RULES[list(holds).index(False)].name
        assert (r.fate, r.failed_rule, (r.kept_partition, r.kept_offset)) == (fate, failed, by)


def test_taxis_needed(spark, any_dir):
    moves = collections.defaultdict(list)
    for r in jobs.silver(spark, any_dir).collect():
        if None not in (r.pickup_ts_parsed, r.dropoff_ts_parsed, r.pu_location_id, r.do_location_id):
            moves[r.pickup_ts_parsed.date(), r.pu_location_id].append((r.pickup_ts_parsed, 0))
            moves[r.dropoff_ts_parsed.date(), r.do_location_id].append((r.dropoff_ts_parsed, 1))
    want = {}
    for cell, own in moves.items():
        level = lowest = 0
        for _, arrives in sorted(own):
            level += 1 if arrives else -1
            lowest = min(lowest, level)
        arrivals = sum(arrives for _, arrives in own)
        want[cell] = (len(own) - arrivals, arrivals, -lowest)
    got = {(r.service_date, r.location_id): (r.pickups, r.dropoffs, r.taxis_needed) for r in jobs.taxi_rebalancing(spark, any_dir).collect()}
    assert got == want


def test_pickups_come_before_dropoffs_of_the_same_moment(spark):
    nine, ten = (dt.datetime(2025, 3, 3, hour, tzinfo=UTC) for hour in (9, 10))
    trips = silver_rows(spark, [{"pickup_ts_parsed": a, "dropoff_ts_parsed": b, "pu_location_id": 1, "do_location_id": 1} for a, b in ((nine, ten), (ten, ten))])
    assert taxis_needed(trips).first().taxis_needed == 2


def test_produced_trips_stay_between_zones_of_the_lookup(spark, small_dir):
    zones = {r["location_id"] for r in pq.read_table(f"{small_dir}/taxi_zones.parquet").to_pylist()}
    rows = jobs.produce_trips(spark, small_dir, rows=5_000).collect()
    trips = [json.loads(r.value) for r in rows]
    assert len({r.event_id for r in rows}) == 5_000 and all(r.event_id == t["event_id"] and r.key == f"pu:{t['pu_location_id']}" for r, t in zip(rows, trips))
    assert {t["do_location_id"] for t in trips} <= zones and len({t["pu_location_id"] for t in trips} & zones) > 0.9 * len(zones)


def message(offset: int, event: str, fare: float) -> tuple:
    """A made-up message of one trip."""
    value = {"event_id": f"e{offset}", "event_ts": event, "vendor_id": 1, "fare_amount": fare}
    return ("t", 0, offset, dt.datetime(2025, 3, 5, tzinfo=UTC), None, bytearray(json.dumps(value).encode()))


def test_each_batch_of_updates_is_merged_once_and_in_order(spark, tmp_path):
    from triplake.functions.schema import ENVELOPE_SCHEMA

    layout, landing = new_run(spark, "batches"), str(tmp_path / "updates")
    pipeline.write_silver(silver_rows(spark, [{"trip_id": "other", "event_ts_parsed": dt.datetime(2025, 3, 1, tzinfo=UTC)}]), layout.table("silver"))
    # the second batch holds an older event of the same trip, and still replaces the first one's
    for number, rows in enumerate(([message(1, "2025-03-05T10:00:00Z", 1.0), message(2, "2025-03-05T11:00:00Z", 2.0)], [message(3, "2025-03-04T09:00:00Z", 3.0)])):
        publish_messages(spark.createDataFrame(rows, ENVELOPE_SCHEMA), landing)
        merge_while_running(spark, start_update_log(read_message_stream(spark, landing), layout), layout)
        fares = sorted(r.fare_amount or 0 for r in merged_silver(spark, layout).collect())
        assert fares == [0, 2.0 + number]
    assert merge_new_batches(spark, layout) == 0
    merge_while_running(spark, start_update_log(read_message_stream(spark, landing), layout), layout)
    assert sorted(r.fare_amount or 0 for r in merged_silver(spark, layout).collect()) == [0, 3.0]


def test_streamed_upserts_equal_the_batch_merge(spark, small_dir):
    def ids(df):
        return sorted((r.trip_id, r.kafka_partition, r.kafka_offset) for r in df.collect())

    assert ids(jobs.stream_upsert_replay(spark, small_dir)) == ids(jobs.upsert_replay(spark, small_dir))


def test_bronze_recovers_from_a_lost_checkpoint(spark, any_dir):
    messages = read_messages_py(any_dir)
    split = dt.datetime(2025, 3, 10, tzinfo=UTC)
    want = collections.Counter((m["partition"], m["offset"], 1 if m["timestamp"].replace(tzinfo=UTC) < split else 2) for m in messages)
    got = jobs.stream_recovery(spark, any_dir).collect()
    assert collections.Counter((r.kafka_partition, r.kafka_offset, r.run) for r in got) == want


def test_a_third_run_over_the_same_topic_adds_nothing(spark, tmp_path):
    from triplake.functions.schema import ENVELOPE_SCHEMA

    layout, landing = new_run(spark, "recovery"), str(tmp_path / "topic")
    rows = [message(1, "2025-03-05T10:00:00Z", 1.0), message(1, "2025-03-05T10:00:00Z", 1.0), message(2, "x", 2.0)]
    publish_messages(spark.createDataFrame(rows, ENVELOPE_SCHEMA), landing)
    for run in (1, 2, 3):
        run_bronze_anew(spark, read_message_stream(spark, landing), layout, run)
    assert sorted((r.kafka_offset, r.run) for r in bronze_of_runs(spark, layout, 3).collect()) == [(1, 1), (1, 1), (2, 1)]
