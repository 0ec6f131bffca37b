"""Merges, backfills, encodings, samples and models checked against brute force and laws."""

from __future__ import annotations

import collections
import datetime as dt
import json
import math
import os

import brute
import numpy as np
import pytest
from conftest import data_dir, read_messages_py

from triplake.plans import jobs

UTC = dt.timezone.utc
PAYLOAD = brute.FIELDS


def rows(df):
    return [r.asDict() for r in df.collect()]


class Replay:
    def __init__(self, folder: str):
        self.folder = folder
        self.bronze = [brute.bronze_row(m) for m in read_messages_py(folder)]
        self.replay = [brute.bronze_row(m) for m in read_messages_py(folder, "replay_messages")]
        self.silver = brute.silver_rows(self.bronze)
        latest = {}
        for r in self.replay:
            if not all(brute.rules(r)):
                continue
            k = (r["event_ts_parsed"], r["kafka_partition"], r["kafka_offset"])
            if r["trip_id"] not in latest or k > latest[r["trip_id"]][0]:
                latest[r["trip_id"]] = (k, r)
        self.updates = {t: v[1] for t, v in latest.items()}
        self.merged = {**self.silver, **self.updates}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def replay(request) -> Replay:
    folder = os.path.join(data_dir(), request.param)
    if not os.path.exists(os.path.join(folder, "replay_messages.parquet")):
        pytest.skip("no replay table")
    return Replay(folder)


def ident(r):
    return (r["kafka_partition"], r["kafka_offset"])


def test_upsert_replay(spark, replay):
    got = {r["trip_id"]: ident(r) for r in rows(jobs.upsert_replay(spark, replay.folder))}
    assert got == {t: ident(r) for t, r in replay.merged.items()}


def test_stream_upsert_replay_equals_batch(spark, replay):
    got = {r["trip_id"]: ident(r) for r in rows(jobs.stream_upsert_replay(spark, replay.folder))}
    assert got == {t: ident(r) for t, r in replay.merged.items()}


def test_silver_with_replay(spark, replay):
    together = brute.silver_rows(replay.bronze + replay.replay)
    got = {r["trip_id"]: ident(r) for r in rows(jobs.silver_with_replay(spark, replay.folder))}
    assert got == {t: ident(r) for t, r in together.items()}


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def test_change_feed_and_restatement(spark, replay):
    want = {}
    for t, u in replay.updates.items():
        old = replay.silver.get(t)
        if old is None:
            want[t] = ("insert", u["event_id"])
        elif not all(_same(u[f], old[f]) for f in PAYLOAD):
            want[t] = ("update", u["event_id"])
    got = {r["trip_id"]: (r["change"], r["event_id"]) for r in rows(jobs.silver_change_feed(spark, replay.folder))}
    assert got == want

    def hourly(rs):
        c = collections.Counter()
        for r in rs:
            if r["pickup_ts_parsed"] is not None and r["pu_location_id"] is not None:
                h = r["pickup_ts_parsed"].astimezone(UTC).replace(tzinfo=None, minute=0, second=0, microsecond=0)
                c[(h, r["pu_location_id"])] += 1
        return c

    before, after = hourly(replay.silver.values()), hourly(replay.merged.values())
    want = {k: (before[k], after[k], after[k] - before[k]) for k in set(before) | set(after) if before[k] != after[k]}
    got = {(r["hour_start"], r["pu_location_id"]): (r["trips_before"], r["trips_after"], r["delta"]) for r in rows(jobs.hourly_demand_restatement(spark, replay.folder))}
    assert got == want


def test_day_backfill(spark, replay):
    day = dt.date(2025, 3, 10)
    want = {t for t, r in replay.silver.items() if r["event_ts_parsed"].astimezone(UTC).date() == day}
    got = [r["trip_id"] for r in rows(jobs.silver_day_backfill(spark, replay.folder))]
    assert len(got) == len(set(got)) and set(got) == want


def test_republish_round_trip(spark, replay):
    got = rows(jobs.republish_clean_trips(spark, replay.folder))
    assert {r["trip_id"] for r in got} == set(replay.silver)
    for r in got:
        s = replay.silver[r["trip_id"]]
        assert r["key"] == (None if s["pu_location_id"] is None else f"pu:{s['pu_location_id']}")
        parsed = brute.parse_value(r["value"].encode())
        assert all(_same(parsed[f], s[f]) for f in PAYLOAD), (parsed, s)
        assert brute.trip_id(parsed) == r["trip_id"]


def test_table_round_trip(spark, small_dir):
    got = jobs.table_round_trip(spark, small_dir)
    want = jobs.bronze(spark, small_dir)
    assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in want.schema]
    assert got.count() == want.count()
    cols = [c for c in want.columns if c != "ingest_ts"]
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0


def test_stratified_sample(spark, small_dir):
    silver = jobs.silver(spark, small_dir).select("trip_id", "pu_location_id").collect()
    sizes = collections.Counter(r.pu_location_id for r in silver if r.pu_location_id is not None)
    zone_of = {r.trip_id: r.pu_location_id for r in silver}
    a = rows(jobs.stratified_trip_sample(spark, small_dir))
    b = rows(jobs.stratified_trip_sample(spark, small_dir))
    assert sorted(r["trip_id"] for r in a) == sorted(r["trip_id"] for r in b)
    got = collections.Counter(r["pu_location_id"] for r in a)
    assert got == {z: math.ceil(n / 100) for z, n in sizes.items()}
    assert len({r["trip_id"] for r in a}) == len(a)
    assert all(zone_of[r["trip_id"]] == r["pu_location_id"] for r in a)


def test_fare_model_fit(spark, small_dir):
    silver = rows(jobs.silver(spark, small_dir))
    groups = collections.defaultdict(list)
    for r in silver:
        x, y = r["trip_distance"], r["fare_amount"]
        if r["ratecode_id"] is not None and x is not None and y is not None and math.isfinite(x) and math.isfinite(y):
            groups[r["ratecode_id"]].append((x, y))
    got = {r["ratecode_id"]: r for r in rows(jobs.fare_model_fit(spark, small_dir))}
    assert set(got) == set(groups)
    for k, pts in groups.items():
        x, y = np.array(pts).T
        g = got[k]
        assert g["rows"] == len(pts)
        if len(pts) >= 2 and x.var() > 0:
            slope, intercept = np.polyfit(x, y, 1)
            assert math.isclose(g["slope"], slope, rel_tol=1e-6) and math.isclose(g["intercept"], intercept, rel_tol=1e-6, abs_tol=1e-9)
            if y.var() > 0:
                sse = ((y - (intercept + slope * x)) ** 2).sum()
                assert math.isclose(g["r2"], 1 - sse / ((y - y.mean()) ** 2).sum(), rel_tol=1e-6, abs_tol=1e-9)
        else:
            assert g["slope"] is None and g["intercept"] is None


def test_zone_flow_rank(spark, small_dir):
    zones = sorted(r.location_id for r in spark.read.parquet(os.path.join(small_dir, "taxi_zones.parquet")).collect())
    ix = {z: i for i, z in enumerate(zones)}
    n = len(zones)
    w = np.zeros((n, n))
    for r in rows(jobs.silver(spark, small_dir)):
        u, v = r["pu_location_id"], r["do_location_id"]
        if u in ix and v in ix and u != v:
            w[ix[u], ix[v]] += 1
    out = w.sum(axis=1)
    p = np.where(out[:, None] > 0, w / np.where(out[:, None] > 0, out[:, None], 1), 1.0 / n)
    g = 0.85 * p + 0.15 / n
    vals, vecs = np.linalg.eig(g.T)
    stat = np.real(vecs[:, np.argmin(abs(vals - 1))])
    stat = stat / stat.sum()
    got = {x["location_id"]: x["rank"] for x in rows(jobs.zone_flow_rank(spark, small_dir))}
    assert set(got) == set(zones)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    for z in zones:
        assert math.isclose(got[z], stat[ix[z]], rel_tol=1e-6)


def test_approx_fare_quantiles(spark, small_dir):
    fares = collections.defaultdict(list)
    for r in rows(jobs.silver(spark, small_dir)):
        if r["pu_location_id"] is not None and r["fare_amount"] is not None and math.isfinite(r["fare_amount"]):
            fares[r["pu_location_id"]].append(r["fare_amount"])
    got = {r["pu_location_id"]: r for r in rows(jobs.approx_fare_quantiles(spark, small_dir))}
    assert set(got) == set(fares)
    for z, fs in fares.items():
        fs.sort()
        g = got[z]
        assert g["rows"] == len(fs)
        for q, c in ((0.1, "p10_fare"), (0.5, "p50_fare"), (0.9, "p90_fare")):
            ranks = [i + 1 for i, f in enumerate(fs) if f == g[c]]
            assert ranks and min(abs(k - q * len(fs)) for k in ranks) <= 0.01 * len(fs) + 1


def test_demand_forecast(spark, small_dir):
    silver = rows(jobs.silver(spark, small_dir))
    obs = [r for r in silver if r["pickup_ts_parsed"] is not None and r["pu_location_id"] is not None and r["pickup_ts_parsed"] <= r["kafka_timestamp"]]
    last = max(r["pickup_ts_parsed"].astimezone(UTC).date() for r in obs)
    target = last + dt.timedelta(days=1)
    days = min(7, (target - min(r["pickup_ts_parsed"].astimezone(UTC).date() for r in obs)).days)
    counts = collections.Counter()
    zones = set()
    for r in obs:
        t = r["pickup_ts_parsed"].astimezone(UTC)
        if target - dt.timedelta(days=7) <= t.date() < target:
            counts[(r["pu_location_id"], t.hour)] += 1
            zones.add(r["pu_location_id"])
    got = {(r["pu_location_id"], r["hour_start"]): r["forecast_trips"] for r in rows(jobs.demand_forecast(spark, small_dir))}
    want = {
        (z, dt.datetime.combine(target, dt.time(h))): counts[(z, h)] / days for z in zones for h in range(24)
    }
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k]) for k in want)


def test_tip_prediction_beats_majority(spark, medium_dir):
    preds = rows(jobs.tip_prediction(spark, medium_dir))
    assert preds
    acc = sum(r["tipped"] == r["predicted"] for r in preds) / len(preds)
    share = sum(r["tipped"] for r in preds) / len(preds)
    assert acc > max(share, 1 - share) + 0.02
    assert all(0.0 <= r["probability"] <= 1.0 for r in preds)


def test_encoded_value_is_json(spark, small_dir):
    for r in rows(jobs.republish_clean_trips(spark, small_dir))[:50]:
        assert isinstance(json.loads(r["value"]), dict)


def test_replay_composition(spark, replay):
    texts = {b["raw_json"] for b in replay.bronze if b["raw_json"] is not None}
    trips = {b["trip_id"] for b in replay.bronze if all(brute.rules(b))}
    want = collections.Counter()
    for r in replay.replay:
        if not all(brute.rules(r)):
            want["invalid"] += 1
        elif r["raw_json"] in texts:
            want["exact_repeat"] += 1
        elif r["trip_id"] in trips:
            want["known_trip"] += 1
        else:
            want["new_trip"] += 1
    got = {r["category"]: r["messages"] for r in rows(jobs.replay_composition(spark, replay.folder))}
    assert got == dict(want)


def test_daily_quality_trend(spark, replay):
    names = ["parse_ok", "event_ts_parsed", "pickup_before_dropoff", "fare_nonnegative",
             "tip_nonnegative", "total_nonnegative", "distance_nonnegative", "passengers_positive"]
    want = collections.defaultdict(lambda: [0, 0] + [0] * 8)
    for b in replay.bronze:
        w = want[b["kafka_timestamp"].astimezone(UTC).date()]
        w[0] += 1
        flags = brute.rules(b)
        if all(flags):
            w[1] += 1
        else:
            w[2 + flags.index(False)] += 1
    got = {r["broker_date"]: [r["messages"], r["valid_rows"]] + [r[f"first_{n}"] for n in names]
           for r in rows(jobs.daily_quality_trend(spark, replay.folder))}
    assert got == dict(want)


def test_reruns_add_nothing(spark, small_dir):
    from triplake.plans import pipeline
    from triplake.sources.messages import read_messages
    from triplake.workspace import new_run

    layout = new_run(spark, "rerun_test")
    pipeline.write_bronze(read_messages(spark, small_dir), layout.table("bronze"))
    first = sorted(r.trip_id for r in pipeline.refine_silver(spark, layout).collect())
    again = sorted(r.trip_id for r in pipeline.refine_silver(spark, layout).collect())
    assert first == again and len(first) == len(set(first))
    gold_layout = new_run(spark, "rerun_test")
    runs = [sorted(tuple(r) for r in pipeline.medallion_refresh(spark, read_messages(spark, small_dir), gold_layout).collect())
            for _ in range(2)]
    assert runs[0] == runs[1]
    assert pipeline.read_bronze(spark, gold_layout.table("bronze")).count() == read_messages(spark, small_dir).count()
