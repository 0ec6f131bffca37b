"""Streaming jobs: equal to their batch forms, and the laws of stop and restart."""

from __future__ import annotations

import collections
import datetime as dt
import os

import brute
import pytest
from conftest import data_dir, read_messages_py

from triplake.functions.schema import BRONZE_SCHEMA
from triplake.plans import jobs
from triplake.plans.pipeline import append_bronze, read_silver
from triplake.streaming.jobs import run_silver
from triplake.workspace import new_run

UTC = dt.timezone.utc
SPLIT = dt.datetime(2025, 3, 10, tzinfo=UTC)


def rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(scope="module")
def small_model():
    folder = os.path.join(data_dir(), "sf0.001")
    bronze = [brute.bronze_row(m) for m in read_messages_py(folder)]
    return folder, bronze


def test_stream_bronze_equals_batch(spark, small_model):
    folder, bronze = small_model
    got = collections.Counter((r["kafka_partition"], r["kafka_offset"], r["trip_id"]) for r in rows(jobs.stream_bronze(spark, folder)))
    assert got == collections.Counter((b["kafka_partition"], b["kafka_offset"], b["trip_id"]) for b in bronze)
    got = collections.Counter((r["kafka_partition"], r["kafka_offset"], r["parse_ok"]) for r in rows(jobs.bronze_ingest(spark, folder)))
    assert got == collections.Counter((b["kafka_partition"], b["kafka_offset"], b["parse_ok"]) for b in bronze)


def test_stream_silver_one_batch(spark, small_model):
    folder, bronze = small_model
    silver = brute.silver_rows(bronze)
    got = rows(jobs.stream_silver(spark, folder))
    assert sorted(r["trip_id"] for r in got) == sorted(silver)
    valid_keys = {(b["trip_id"], b["kafka_partition"], b["kafka_offset"]) for b in bronze if all(brute.rules(b))}
    assert all((r["trip_id"], r["kafka_partition"], r["kafka_offset"]) in valid_keys for r in got)
    got = rows(jobs.stream_medallion(spark, folder))
    # bronze arrives in one batch, so nothing is late
    assert sorted(r["trip_id"] for r in got) == sorted(silver)


def _runs(bronze):
    valid = [b for b in bronze if all(brute.rules(b))]
    run1 = [b for b in valid if b["kafka_timestamp"] < SPLIT]
    run2 = [b for b in valid if b["kafka_timestamp"] >= SPLIT]
    peak = max(b["event_ts_parsed"] for b in run1)
    watermark = peak - dt.timedelta(hours=1)
    return run1, run2, watermark


def test_stream_restart_and_late_rows(spark, small_model):
    folder, bronze = small_model
    run1, run2, watermark = _runs(bronze)
    first = {b["trip_id"] for b in run1}
    late = [b for b in run2 if b["event_ts_parsed"] <= watermark]
    second = {b["trip_id"] for b in run2 if b["event_ts_parsed"] > watermark} - first
    got = {r["trip_id"]: r["run"] for r in rows(jobs.stream_restart(spark, folder))}
    assert got == {**{t: 1 for t in first}, **{t: 2 for t in second}}
    got_late = rows(jobs.stream_late_data(spark, folder))
    assert collections.Counter((r["kafka_partition"], r["kafka_offset"]) for r in got_late) == collections.Counter(
        (b["kafka_partition"], b["kafka_offset"]) for b in late
    )
    assert {r["watermark"] for r in got_late} <= {watermark.replace(tzinfo=None)}
    live = rows(jobs.stream_late_live(spark, folder))
    assert {r["watermark"] for r in live} == {watermark.replace(tzinfo=None, microsecond=watermark.microsecond // 1000 * 1000)}
    assert sorted((r["kafka_partition"], r["kafka_offset"], r["trip_id"], r["event_ts_parsed"]) for r in live) == sorted(
        (r["kafka_partition"], r["kafka_offset"], r["trip_id"], r["event_ts_parsed"]) for r in got_late
    )


def _placed(bronze):
    return [r for r in brute.silver_rows(bronze).values() if r["pickup_ts_parsed"] is not None and r["pu_location_id"] is not None]


def test_stream_hourly_and_sliding(spark, small_model):
    folder, bronze = small_model
    placed = _placed(bronze)
    w = max(r["pickup_ts_parsed"] for r in placed) - dt.timedelta(hours=2)
    hourly = collections.Counter()
    for r in placed:
        h = r["pickup_ts_parsed"].replace(minute=0, second=0, microsecond=0)
        if h + dt.timedelta(hours=1) <= w:
            hourly[(h.replace(tzinfo=None), r["pu_location_id"])] += 1
    got = {(r["hour_start"], r["pu_location_id"]): r["trips"] for r in rows(jobs.stream_hourly_zone_demand(spark, folder))}
    assert got == dict(hourly)
    sliding = collections.Counter()
    for r in placed:
        t = r["pickup_ts_parsed"]
        base = t.replace(minute=(t.minute // 15) * 15, second=0, microsecond=0)
        for k in range(4):
            start = base - dt.timedelta(minutes=15 * k)
            if start + dt.timedelta(hours=1) <= w:
                sliding[(start.replace(tzinfo=None), r["pu_location_id"])] += 1
    got = {(r["window_start"], r["pu_location_id"]): r["trips"] for r in rows(jobs.stream_sliding_demand(spark, folder))}
    assert got == dict(sliding)


def test_stream_quality_and_rejects_equal_batch(spark, small_model):
    folder, _ = small_model
    batch = sorted(tuple(r) for r in jobs.quality_report(spark, folder).collect())
    streamed = sorted(tuple(r) for r in jobs.stream_quality_metrics(spark, folder).select("rule_order", "rule", "failed_rows", "first_failed_rows").collect())
    assert streamed == batch
    b = collections.Counter((r["kafka_partition"], r["kafka_offset"], r["failed_rule"]) for r in rows(jobs.rejected_rows(spark, folder)))
    s = collections.Counter((r["kafka_partition"], r["kafka_offset"], r["failed_rule"]) for r in rows(jobs.stream_rejected_rows(spark, folder)))
    assert b == s


def test_stream_heavy_pairs(spark, small_model):
    folder, bronze = small_model
    silver = [r for r in brute.silver_rows(bronze).values() if r["pu_location_id"] is not None and r["do_location_id"] is not None]
    n = len(silver)
    pairs = collections.Counter((r["pu_location_id"], r["do_location_id"]) for r in silver)
    got = {(r["pu_location_id"], r["do_location_id"]): r["approx_trips"] for r in rows(jobs.stream_heavy_od_pairs(spark, folder))}
    for p, c in pairs.items():
        if c >= 0.001 * n:
            assert p in got and abs(got[p] - c) <= 0.0001 * n
        if c < 0.0008 * n:
            assert p not in got


def _bronze_rows(spark, items):
    # Made-up bronze rows for the test: only the key, event time and flags are set.
    base = {f.name: None for f in BRONZE_SCHEMA.fields}
    out = []
    for i, (key, hh, mm) in enumerate(items):
        t = dt.datetime(2024, 1, 1, hh, mm, tzinfo=UTC)
        out.append({**base, "kafka_topic": "t", "kafka_partition": 0, "kafka_offset": i, "parse_ok": True,
                    "event_id": key, "event_ts": t.isoformat(), "trip_id": key, "event_ts_parsed": t})
    return spark.createDataFrame(out, BRONZE_SCHEMA)


@pytest.mark.parametrize("bounded, salt_buckets", [(False, None), (True, None), (False, 4), (True, 4)])
def test_watermark_and_dedup_state_across_restarts(spark, bounded, salt_buckets):
    layout = new_run(spark, "watermark_scenario")
    runs = [
        [("a", 10, 0), ("b", 12, 0)],
        [("late", 10, 59), ("edge", 11, 0), ("ok", 11, 1), ("c", 20, 0)],
        [("a", 20, 30)],
    ]
    emitted = []
    seen: set[str] = set()
    for items in runs:
        append_bronze(_bronze_rows(spark, items), layout.table("bronze"))
        run_silver(spark, layout, bounded=bounded, salt_buckets=salt_buckets)
        ids = [r.trip_id for r in read_silver(spark, layout.table("silver")).collect()]
        counts = collections.Counter(ids)
        new = sorted(t for t in counts if counts[t] > (1 if t in seen else 0))
        emitted.append(new)
        seen |= set(counts)
    third = ["a"] if bounded else []
    assert emitted == [["a", "b"], ["c", "ok"], third]


def test_every_batch_is_recorded_beyond_what_spark_remembers(spark, small_model, tmp_path):
    from triplake.operators.progress import batch_records, run_summary
    from triplake.sources.messages import read_message_stream
    from triplake.streaming.batches import finish, progress_records, read_reports
    from triplake.streaming.jobs import start_bronze
    from triplake.streaming.metrics import observed_rule_counts

    folder, bronze = small_model
    landing, retention = str(tmp_path / "landing"), "spark.sql.streaming.numRecentProgressUpdates"
    layout = new_run(spark, "live_progress")
    reports = layout.table("reports")
    log = spark.read.parquet(f"{folder}/trip_messages.parquet")
    spark.conf.set(retention, 4)
    try:
        for _ in range(2):
            log.repartition(6).write.mode("append").parquet(landing)
            finish(start_bronze(read_message_stream(spark, landing, max_files_per_trigger=1), layout), spark, reports)
    finally:
        spark.conf.unset(retention)
    records = progress_records(read_reports(spark, reports))
    assert [r.batch_id for r in records.orderBy("batch_id").collect()] == list(range(12))
    assert sum(r["input_rows"] for r in run_summary(records).collect()) == 2 * len(bronze)
    assert batch_records(records).count() == 12
    failed = observed_rule_counts(read_reports(spark, reports)).groupBy("rule_order", "rule").sum("failed_rows", "first_failed_rows")
    once = [tuple(r) for r in jobs.quality_report(spark, folder).collect()]
    assert sorted(tuple(r) for r in failed.collect()) == sorted((o, n, 2 * f, 2 * g) for o, n, f, g in once)


def test_live_progress_has_a_batch_per_day(spark, small_model):
    folder, bronze = small_model
    days = collections.Counter(b["kafka_timestamp"].date() for b in bronze)
    got = jobs.stream_live_progress(spark, folder).orderBy("batch_id").collect()
    assert [(r.batch_id, r.num_input_rows) for r in got] == [(i, days[d]) for i, d in enumerate(sorted(days))]


def test_salted_stream_dedup_keeps_one_row_per_trip(spark, small_model):
    from triplake.operators.ingest import to_bronze
    from triplake.sources.messages import read_messages

    folder, bronze = small_model
    layout = new_run(spark, "salted_dedup")
    append_bronze(to_bronze(read_messages(spark, folder)), layout.table("bronze"))
    run_silver(spark, layout, salt_buckets=8)
    got = [r.trip_id for r in read_silver(spark, layout.table("silver")).collect()]
    assert sorted(got) == sorted(brute.silver_rows(bronze))
