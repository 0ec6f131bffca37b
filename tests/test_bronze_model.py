"""Bronze and silver jobs compared row by row with an independent Python model."""

from __future__ import annotations

import collections
import datetime as dt
import math

import brute
from conftest import read_messages_py

from triplake.plans import jobs


def _naive_utc(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _same(a, b) -> bool:
    a, b = _naive_utc(a), _naive_utc(b)
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


def _spark_bronze(spark, folder):
    return [r.asDict() for r in jobs.bronze(spark, folder).collect()]


def _ident(r):
    return (r["kafka_topic"], r["kafka_partition"], r["kafka_offset"])


def test_bronze_matches_model(spark, any_dir):
    spark_rows = _spark_bronze(spark, any_dir)
    model_rows = [brute.bronze_row(m) for m in read_messages_py(any_dir)]
    assert len(spark_rows) == len(model_rows)
    by_id = collections.defaultdict(list)
    for r in model_rows:
        by_id[_ident(r)].append(r)
    cols = [c for c in spark_rows[0] if c != "ingest_ts"]
    mismatches = []
    for r in spark_rows:
        candidates = by_id[_ident(r)]
        if not any(all(_same(r[c], m[c]) for c in cols) for m in candidates):
            m = candidates[0] if candidates else {}
            diff = {c: (r[c], m.get(c)) for c in cols if not _same(r[c], m.get(c))}
            mismatches.append(diff)
    assert not mismatches, mismatches[:5]


def test_trip_key_vectors(spark):
    keyed = {
        "vendor_id": 1, "pickup_ts": "2024-01-01 00:10:00", "dropoff_ts": "2024-01-01 00:20:00",
        "pu_location_id": 100, "do_location_id": 200, "total_amount": 12.5,
    }
    assert brute.trip_id(keyed) == "fec164e52ec3fb6b67a423c7be89bafd37e444705623da804e4f28ecbc076709"
    df = spark.createDataFrame(
        [(1, "2024-01-01 00:10:00", "2024-01-01 00:20:00", 100, 200, 12.5),
         (1, "2024-01-01 00:10:00", "2024-01-01 00:20:00", 100, 200, 99.9),
         (None, None, None, None, None, None)],
        "vendor_id int, pickup_ts string, dropoff_ts string, pu_location_id int, do_location_id int, total_amount double",
    )
    from triplake.functions.keys import trip_key

    got = [r[0] for r in df.select(trip_key()).collect()]
    assert got == [
        "fec164e52ec3fb6b67a423c7be89bafd37e444705623da804e4f28ecbc076709",
        "32ce74816ee064fc1660b376fc9c2452a318aa0e9425ac49f70ecf244b73d2e8",
        "756514a3231dbf6ab3d5dbc1c15ae68bb074afd83ec41118ca7adfa02a8c57c9",
    ]


def test_silver_matches_model(spark, any_dir):
    model = brute.silver_rows([brute.bronze_row(m) for m in read_messages_py(any_dir)])
    got = {r["trip_id"]: r for r in (x.asDict() for x in jobs.silver(spark, any_dir).collect())}
    assert set(got) == set(model)
    for tid, r in got.items():
        assert _ident(r) == _ident(model[tid])


def test_quality_report_matches_model(spark, any_dir):
    rows = [brute.bronze_row(m) for m in read_messages_py(any_dir)]
    failed = [0] * 8
    first = [0] * 8
    for r in rows:
        flags = brute.rules(r)
        for i, ok in enumerate(flags):
            failed[i] += not ok
        if not all(flags):
            first[flags.index(False)] += 1
    got = sorted((r.rule_order, r.failed_rows, r.first_failed_rows) for r in jobs.quality_report(spark, any_dir).collect())
    assert got == [(i + 1, failed[i], first[i]) for i in range(8)]
