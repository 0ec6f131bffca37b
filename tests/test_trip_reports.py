"""History, fleet and ride reports, schema upgrades and events against plain Python."""

from __future__ import annotations

import collections
import datetime as dt
import json
import math

import brute
import pyarrow.parquet as pq
from conftest import read_messages_py
from pyspark.sql import functions as F

from triplake.operators.fleet import peak_trips_under_way
from triplake.operators.history import VERSIONED
from triplake.operators.upgrade import ADDED_FIELDS, with_added_fields
from triplake.plans import jobs

UTC = dt.timezone.utc


def plain(values):
    """Values that compare equal where SQL calls them the same, NaN included."""
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in values)


def at(ts):
    return ts.astimezone(UTC) if ts is not None else None


def test_trip_history(spark, any_dir):
    rows = [brute.bronze_row(m) for name in ("trip_messages", "replay_messages") for m in read_messages_py(any_dir, name)]
    trips = collections.defaultdict(list)
    for r in rows:
        if all(brute.rules(r)):
            trips[r["trip_id"]].append(r)
    want = set()
    for trip, held in trips.items():
        held.sort(key=lambda r: (r["event_ts_parsed"], r["kafka_partition"], r["kafka_offset"]))
        versions = [r for i, r in enumerate(held) if not i or plain(r[c] for c in VERSIONED) != plain(held[i - 1][c] for c in VERSIONED)]
        for i, r in enumerate(versions):
            until = at(versions[i + 1]["event_ts_parsed"]) if i + 1 < len(versions) else None
            want.add((trip, i + 1, at(r["event_ts_parsed"]), until, *plain(r[c] for c in VERSIONED)))
    got = [
        (r.trip_id, r.version, at(r.valid_from), at(r.valid_to), *plain(r[c] for c in VERSIONED))
        for r in jobs.trip_history(spark, any_dir).collect()
    ]
    assert len(got) == len(want) and set(got) == want


def test_peak_trips_under_way(spark, any_dir):
    boroughs = {z["location_id"]: z["borough"] for z in pq.read_table(f"{any_dir}/taxi_zones.parquet").to_pylist()}
    trips = collections.defaultdict(list)
    for r in jobs.silver(spark, any_dir).collect():
        if r.pickup_ts_parsed and r.dropoff_ts_parsed and r.pickup_ts_parsed < r.dropoff_ts_parsed:
            trips[boroughs.get(r.pu_location_id, "Unmatched")].append((at(r.pickup_ts_parsed), at(r.dropoff_ts_parsed)))
    want = {}
    for borough, spans in trips.items():
        for day in {start.date() for start, _ in spans}:
            midnight = dt.datetime.combine(day, dt.time(), UTC)
            moments = {midnight, *(start for start, _ in spans if start.date() == day)}
            count, first = max((sum(s <= m < e for s, e in spans), -m.timestamp()) for m in moments)
            want[(day, borough)] = (count, -first)
    got = {(r.trip_date, r.borough): (r.peak_trips, at(r.peak_start).timestamp()) for r in jobs.peak_trips_under_way(spark, any_dir).collect()}
    assert got == want


def test_peak_at_midnight_counts_earlier_trips(spark):
    times = [("2025-03-03 23:50", "2025-03-04 00:10"), ("2025-03-03 23:55", "2025-03-04 00:05"), ("2025-03-04 09:00", "2025-03-04 09:30"), ("2025-03-05 09:00", "2025-03-05 09:00")]
    trips = spark.createDataFrame([(a, b, 7) for a, b in times], "a string, b string, pu_location_id int").select(
        F.to_timestamp("a").alias("pickup_ts_parsed"), F.to_timestamp("b").alias("dropoff_ts_parsed"), "pu_location_id"
    )
    peaks = peak_trips_under_way(trips, spark.createDataFrame([], "location_id int, borough string")).orderBy("trip_date").collect()
    assert [(str(r.trip_date), r.peak_trips, f"{at(r.peak_start):%d %H:%M}") for r in peaks] == [("2025-03-03", 2, "03 23:55"), ("2025-03-04", 2, "04 00:00")]


def test_double_counted_rides(spark, any_dir):
    rides = collections.defaultdict(list)
    keys = ("vendor_id", "pickup_ts_parsed", "dropoff_ts_parsed", "pu_location_id", "do_location_id")
    for r in jobs.silver(spark, any_dir).collect():
        if all(r[k] is not None for k in keys):
            rides[tuple(r[k] for k in keys)].append(r)
    want = {}
    for ride, held in rides.items():
        *others, last = sorted(held, key=lambda r: (r.event_ts_parsed, r.kafka_partition, r.kafka_offset))
        if others:
            totals = [r.total_amount for r in others if r.total_amount is not None]
            want[ride] = plain((len(held), last.trip_id, last.total_amount, round(sum(totals), 6) if totals else None))
    got = {
        tuple(r[k] for k in keys): plain((r.silver_rows, r.latest_trip_id, r.latest_total, r.excess_total if r.excess_total is None else round(r.excess_total, 6)))
        for r in jobs.double_counted_rides(spark, any_dir).collect()
    }
    assert got == want


def test_schema_upgrade_keeps_rows_and_adds_fields(spark, any_dir):
    upgraded = jobs.schema_upgrade(spark, any_dir)
    old = {r.trip_id: (r.kafka_partition, r.kafka_offset) for r in jobs.silver(spark, any_dir).collect()}
    rows = upgraded.collect()
    assert {r.trip_id: (r.kafka_partition, r.kafka_offset) for r in rows} == old and len(rows) == len(old)
    for r in rows:
        sent = json.loads(r.raw_json)
        for name, kind in ADDED_FIELDS.items():
            if name not in sent or isinstance(sent[name], (int, float) if kind == "double" else str):
                assert r[name] == sent.get(name)
    again = with_added_fields(upgraded)
    assert again.columns == upgraded.columns and again.exceptAll(upgraded).isEmpty()


def test_event_medallion(spark, any_dir):
    first = {}
    for r in pq.read_table(f"{any_dir}/events.parquet").to_pylist():
        if r["event_id"] is not None and r["ts"] is not None:
            rank = (r["ts"], r["event_type"] is None, r["event_type"] or "")
            first[r["event_id"]] = min(first.get(r["event_id"], rank), rank)
    want = collections.Counter((ts.replace(minute=0, second=0, microsecond=0, tzinfo=UTC), None if none else kind) for ts, none, kind in first.values())
    got = {(at(r.hour_start), r.event_type): r.events for r in jobs.event_medallion(spark, any_dir).collect()}
    assert got == want
