"""Each query compared with a brute-force Python computation over the model rows."""

from __future__ import annotations

import collections
import datetime as dt
import hashlib
import json
import math
import os

import brute
import pyarrow.parquet as pq
import pytest
from conftest import data_dir, read_messages_py

from triplake.plans import jobs

UTC = dt.timezone.utc


def naive(t):
    if isinstance(t, dt.datetime) and t.tzinfo is not None:
        return t.astimezone(UTC).replace(tzinfo=None)
    return t


def hour_of(t):
    return naive(t).replace(minute=0, second=0, microsecond=0)


def same_float(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    if math.isinf(a) or math.isinf(b):
        return a == b
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)


class Model:
    def __init__(self, folder: str):
        self.folder = folder
        self.messages = read_messages_py(folder)
        self.bronze = [brute.bronze_row(m) for m in self.messages]
        self.valid = [r for r in self.bronze if all(brute.rules(r))]
        self.silver = list(brute.silver_rows(self.bronze).values())
        zones_path = os.path.join(folder, "taxi_zones.parquet")
        self.zones = pq.read_table(zones_path).to_pylist()

    def placed(self):
        return [r for r in self.silver if r["pickup_ts_parsed"] is not None and r["pu_location_id"] is not None]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def model(request) -> Model:
    folder = os.path.join(data_dir(), request.param)
    if not os.path.exists(os.path.join(folder, "trip_messages.parquet")):
        pytest.skip("no trip tables")
    return Model(folder)


def rows(df):
    return [r.asDict() for r in df.collect()]


def test_envelope_decode(spark, model):
    got = collections.Counter(
        (r["kafka_partition"], r["kafka_offset"], r["kafka_key"], r["raw_json"])
        for r in rows(jobs.envelope_decode(spark, model.folder))
    )
    want = collections.Counter((b["kafka_partition"], b["kafka_offset"], b["kafka_key"], b["raw_json"]) for b in model.bronze)
    assert got == want


def test_rule_flags(spark, model):
    got = collections.Counter(
        tuple([r["kafka_partition"], r["kafka_offset"]] + [v for k, v in r.items() if k.startswith("rule_")])
        for r in rows(jobs.rule_flags(spark, model.folder))
    )
    want = collections.Counter(tuple([b["kafka_partition"], b["kafka_offset"]] + brute.rules(b)) for b in model.bronze)
    assert got == want


RULE_NAMES = [
    "parse_ok", "event_ts_parsed", "pickup_before_dropoff", "fare_nonnegative",
    "tip_nonnegative", "total_nonnegative", "distance_nonnegative", "passengers_positive",
]


def test_rejected_rows(spark, model):
    got = collections.Counter(
        (r["kafka_partition"], r["kafka_offset"], r["failed_rule"]) for r in rows(jobs.rejected_rows(spark, model.folder))
    )
    want = collections.Counter()
    for b in model.bronze:
        flags = brute.rules(b)
        if not all(flags):
            want[(b["kafka_partition"], b["kafka_offset"], RULE_NAMES[flags.index(False)])] += 1
    assert got == want


def test_dedup_by_key(spark, model):
    best = {}
    for b in model.bronze:
        t = b["event_ts_parsed"]
        k = (t is None, t or dt.datetime.min.replace(tzinfo=UTC), b["kafka_partition"], b["kafka_offset"])
        if b["trip_id"] not in best or k < best[b["trip_id"]][0]:
            best[b["trip_id"]] = (k, b)
    got = {r["trip_id"]: (r["kafka_partition"], r["kafka_offset"]) for r in rows(jobs.dedup_by_key(spark, model.folder))}
    assert got == {k: (v[1]["kafka_partition"], v[1]["kafka_offset"]) for k, v in best.items()}


def test_silver_refine_written(spark, model):
    got = rows(jobs.silver_refine(spark, model.folder))
    assert sorted(r["trip_id"] for r in got) == sorted(r["trip_id"] for r in model.silver)
    assert all(r["silver_ingest_ts"] is not None for r in got)


def test_hourly_zone_demand_and_revenue(spark, model):
    want = collections.Counter((hour_of(r["pickup_ts_parsed"]), r["pu_location_id"]) for r in model.placed())
    got = {(r["hour_start"], r["pu_location_id"]): r["trips"] for r in rows(jobs.hourly_zone_demand(spark, model.folder))}
    assert got == dict(want)
    rev = {(r["hour_start"], r["pu_location_id"]): r for r in rows(jobs.hourly_zone_revenue(spark, model.folder))}
    sums = collections.defaultdict(lambda: [None, None, None])
    for r in model.placed():
        s = sums[(hour_of(r["pickup_ts_parsed"]), r["pu_location_id"])]
        for i, c in enumerate(["fare_amount", "tip_amount", "total_amount"]):
            if r[c] is not None:
                s[i] = r[c] if s[i] is None else s[i] + r[c]
    for k, s in sums.items():
        assert rev[k]["trips"] == want[k]
        assert same_float(rev[k]["fare_sum"], s[0]) and same_float(rev[k]["tip_sum"], s[1]) and same_float(rev[k]["total_sum"], s[2])
    gold = {(r["hour_start"], r["pu_location_id"]): r["trips"] for r in rows(jobs.medallion_refresh(spark, model.folder))}
    assert gold == dict(want)


def test_zone_pair_flows_and_top_zones(spark, model):
    pairs = collections.Counter(
        (naive(r["pickup_ts_parsed"]).date(), r["pu_location_id"], r["do_location_id"])
        for r in model.placed() if r["do_location_id"] is not None
    )
    got = {
        (r["pickup_date"], r["pu_location_id"], r["do_location_id"]): r["trips"]
        for r in rows(jobs.zone_pair_flows(spark, model.folder))
    }
    assert got == dict(pairs)
    daily = collections.Counter((naive(r["pickup_ts_parsed"]).date(), r["pu_location_id"]) for r in model.placed())
    by_date = collections.defaultdict(list)
    for (d, z), n in daily.items():
        by_date[d].append((-n, z))
    want = {}
    for d, items in by_date.items():
        for rank, (neg, z) in enumerate(sorted(items)[:10], start=1):
            want[(d, rank)] = (z, -neg)
    got = {(r["pickup_date"], r["rank"]): (r["pu_location_id"], r["trips"]) for r in rows(jobs.top_pickup_zones(spark, model.folder))}
    assert got == want


def test_peak_and_rolling(spark, model):
    hourly = collections.Counter((hour_of(r["pickup_ts_parsed"]), r["pu_location_id"]) for r in model.placed())
    peak = {}
    for (h, z), n in hourly.items():
        if z not in peak or (n, -h.timestamp()) > (peak[z][1], -peak[z][0].timestamp()):
            peak[z] = (h, n)
    got = {r["pu_location_id"]: (r["peak_hour_start"], r["trips"]) for r in rows(jobs.peak_hour_by_zone(spark, model.folder))}
    assert got == peak
    got = {
        (r["hour_start"], r["pu_location_id"]): (r["trips"], r["trips_24h"])
        for r in rows(jobs.rolling_zone_demand(spark, model.folder))
    }
    for (h, z), n in hourly.items():
        total = sum(m for (h2, z2), m in hourly.items() if z2 == z and h - dt.timedelta(hours=23) <= h2 <= h)
        assert got[(h, z)] == (n, total)
    assert len(got) == len(hourly)


def test_borough_daily_demand(spark, model):
    borough = {z["location_id"]: z["borough"] for z in model.zones}
    want = collections.Counter()
    for r in model.placed():
        d = naive(r["pickup_ts_parsed"]).date()
        want[(d, borough.get(r["pu_location_id"], "Unmatched"), False)] += 1
        want[(d, None, True)] += 1
    got = {(r["pickup_date"], r["borough"], r["is_total"]): r["trips"] for r in rows(jobs.borough_daily_demand(spark, model.folder))}
    assert got == dict(want)


def test_hour_of_day_profile(spark, model):
    want = collections.defaultdict(lambda: [0] * 24)
    for r in model.placed():
        want[r["pu_location_id"]][naive(r["pickup_ts_parsed"]).hour] += 1
    got = {r["pu_location_id"]: [r[f"h{h:02d}"] for h in range(24)] for r in rows(jobs.zone_hour_of_day_profile(spark, model.folder))}
    assert got == dict(want)


def test_payment_mix_and_tip_rate(spark, model):
    zone_rows = [r for r in model.silver if r["pu_location_id"] is not None]
    counts = collections.Counter((r["pu_location_id"], r["payment_type"]) for r in zone_rows)
    totals = collections.Counter(r["pu_location_id"] for r in zone_rows)
    got = {(r["pu_location_id"], r["payment_type"]): (r["trips"], r["share"]) for r in rows(jobs.payment_mix_by_zone(spark, model.folder))}
    assert set(got) == set(counts)
    for k, n in counts.items():
        assert got[k][0] == n and math.isclose(got[k][1], n / totals[k[0]])
    def fin(v):
        return v is not None and math.isfinite(v)

    agg = collections.defaultdict(lambda: [0, None, None])
    for r in model.silver:
        a = agg[r["payment_type"]]
        a[0] += 1
        if fin(r["tip_amount"]) and fin(r["fare_amount"]):
            a[1] = (a[1] or 0) + r["tip_amount"]
            a[2] = (a[2] or 0) + r["fare_amount"]
    got = {r["payment_type"]: r for r in rows(jobs.tip_rate_by_payment(spark, model.folder))}
    assert set(got) == set(agg)
    for k, (n, tip, fare) in agg.items():
        g = got[k]
        assert g["trips"] == n and same_float(g["tip_sum"], tip) and same_float(g["fare_sum"], fare)
        rate = tip / fare if fare else None
        assert same_float(g["tip_rate"], rate)


def test_trip_duration_and_vendor(spark, model):
    durs = collections.defaultdict(list)
    for r in model.silver:
        if r["pu_location_id"] is not None and r["pickup_ts_parsed"] and r["dropoff_ts_parsed"]:
            durs[r["pu_location_id"]].append((r["dropoff_ts_parsed"] - r["pickup_ts_parsed"]).total_seconds())
    got = {r["pu_location_id"]: r for r in rows(jobs.trip_duration_stats(spark, model.folder))}
    assert set(got) == set(durs)
    for z, d in durs.items():
        g = got[z]
        assert g["trips"] == len(d) and same_float(g["min_seconds"], min(d)) and same_float(g["max_seconds"], max(d))
        assert same_float(g["avg_seconds"], sum(d) / len(d))
    vend = collections.defaultdict(lambda: [0, None])
    for r in model.silver:
        if r["pickup_ts_parsed"] is None:
            continue
        v = vend[(naive(r["pickup_ts_parsed"]).date(), r["vendor_id"])]
        v[0] += 1
        if r["total_amount"] is not None:
            v[1] = (v[1] or 0) + r["total_amount"]
    got = {(r["pickup_date"], r["vendor_id"]): r for r in rows(jobs.daily_vendor_summary(spark, model.folder))}
    assert set(got) == set(vend)
    for k, (n, s) in vend.items():
        assert got[k]["trips"] == n and same_float(got[k]["total_sum"], s)


def test_zone_lookups(spark, model):
    ids = {z["location_id"] for z in model.zones}
    want = {}
    for r in model.silver:
        pu = r["pu_location_id"] is not None and r["pu_location_id"] not in ids
        do = r["do_location_id"] is not None and r["do_location_id"] not in ids
        if pu or do:
            want[r["trip_id"]] = "both" if pu and do else ("pickup" if pu else "dropoff")
    got = {r["trip_id"]: r["unknown_side"] for r in rows(jobs.unknown_zone_trips(spark, model.folder))}
    assert got == want
    picked = collections.defaultdict(set)
    for r in model.silver:
        if r["pickup_ts_parsed"] is not None:
            picked[naive(r["pickup_ts_parsed"]).date()].add(r["pu_location_id"])
    want = {(d, z["location_id"]): z["zone"] for d, zs in picked.items() for z in model.zones if z["location_id"] not in zs}
    got = {(r["pickup_date"], r["location_id"]): r["zone"] for r in rows(jobs.zones_without_pickups(spark, model.folder))}
    assert got == want


def test_message_reports(spark, model):
    parts = collections.defaultdict(list)
    for m in model.messages:
        parts[(m["topic"], m["partition"])].append(m["offset"])
    got = {(r["topic"], r["partition"]): r for r in rows(jobs.offset_gap_report(spark, model.folder))}
    for k, offs in parts.items():
        g, distinct = got[k], set(offs)
        assert (g["min_offset"], g["max_offset"], g["messages"]) == (min(offs), max(offs), len(distinct))
        assert g["missing_offsets"] == max(offs) - min(offs) + 1 - len(distinct)
        assert g["repeated_rows"] == len(offs) - len(distinct)
    keys = collections.Counter(None if m["key"] is None else m["key"].decode("utf-8", "replace") for m in model.messages)
    got = {r["kafka_key"]: (r["messages"], r["share"]) for r in rows(jobs.message_key_skew(spark, model.folder))}
    assert {k: v[0] for k, v in got.items()} == dict(keys)
    assert math.isclose(sum(v[1] for v in got.values()), 1.0)


def test_resends_conflicts_keyless_mismatch(spark, model):
    ok = [b for b in model.bronze if b["parse_ok"]]
    groups = collections.defaultdict(list)
    for b in ok:
        groups[(b["event_id"], b["raw_json"])].append(b)
    want = {}
    for (eid, raw), bs in groups.items():
        deliveries = len({(b["kafka_partition"], b["kafka_offset"]) for b in bs})
        if deliveries >= 2:
            want[(eid, hashlib.sha256(raw.encode()).hexdigest())] = (deliveries, len(bs), min(naive(b["kafka_timestamp"]) for b in bs))
    got = {
        (r["event_id"], r["value_sha256"]): (r["deliveries"], r["rows"], r["first_kafka_timestamp"])
        for r in rows(jobs.producer_resend_report(spark, model.folder))
    }
    assert got == want
    by_eid = collections.defaultdict(list)
    for b in ok:
        if b["event_id"] != "":
            by_eid[b["event_id"]].append(b)
    want = {
        e: (len({b["raw_json"] for b in bs}), len({b["trip_id"] for b in bs}), len(bs))
        for e, bs in by_eid.items()
        if len({b["raw_json"] for b in bs}) >= 2
    }
    got = {
        r["event_id"]: (r["distinct_values"], r["distinct_trip_ids"], r["rows"])
        for r in rows(jobs.event_id_conflicts(spark, model.folder))
    }
    assert got == want
    keyless = collections.Counter(
        (b["kafka_partition"], b["kafka_offset"]) for b in model.valid if all(b[f] is None for f in brute.KEY_FIELDS)
    )
    got_rows = rows(jobs.keyless_events(spark, model.folder))
    assert collections.Counter((r["kafka_partition"], r["kafka_offset"]) for r in got_rows) == keyless
    assert {r["trip_id"] for r in got_rows} <= {"756514a3231dbf6ab3d5dbc1c15ae68bb074afd83ec41118ca7adfa02a8c57c9"}
    mism = collections.Counter(
        (b["kafka_partition"], b["kafka_offset"]) for b in ok
        if b["kafka_key"] != (None if b["pu_location_id"] is None else f"pu:{b['pu_location_id']}")
    )
    got = collections.Counter((r["kafka_partition"], r["kafka_offset"]) for r in rows(jobs.key_payload_mismatch(spark, model.folder)))
    assert got == mism


def test_nonfinite_and_duplicates(spark, model):
    cols = ["trip_distance", "fare_amount", "tip_amount", "total_amount"]
    want = {r["trip_id"] for r in model.silver if any(r[c] is not None and not math.isfinite(r[c]) for c in cols)}
    assert {r["trip_id"] for r in rows(jobs.nonfinite_amounts(spark, model.folder))} == want
    groups = collections.defaultdict(list)
    for b in model.valid:
        groups[b["trip_id"]].append(b)
    want = {
        t: (len(bs), len({b["event_id"] for b in bs if b["event_id"] is not None}))
        for t, bs in groups.items() if len(bs) >= 2
    }
    got = {r["trip_id"]: (r["valid_rows"], r["distinct_event_ids"]) for r in rows(jobs.duplicate_trip_report(spark, model.folder))}
    assert got == want


def test_lateness_reports(spark, model):
    rows_ = [b for b in model.bronze if b["parse_ok"] and b["event_ts_parsed"] is not None]
    prof = collections.defaultdict(lambda: [0, 0, 0, None])
    for b in rows_:
        late = (b["kafka_timestamp"] - b["event_ts_parsed"]).total_seconds()
        p = prof[naive(b["event_ts_parsed"]).date()]
        p[0] += 1
        p[1] += late > 3600
        p[2] += late > 86400
        p[3] = late if p[3] is None else max(p[3], late)
    got = {
        r["event_date"]: [r["messages"], r["late_1h"], r["late_24h"], r["max_lateness_seconds"]]
        for r in rows(jobs.late_arrival_profile(spark, model.folder))
    }
    assert set(got) == set(prof)
    for k, v in prof.items():
        assert got[k][:3] == v[:3] and same_float(got[k][3], v[3])
    far = collections.Counter(
        (b["kafka_partition"], b["kafka_offset"]) for b in model.bronze
        if b["parse_ok"] and b["event_ts_parsed"] is not None and (b["event_ts_parsed"] - b["kafka_timestamp"]).total_seconds() > 3600
    )
    got = collections.Counter((r["kafka_partition"], r["kafka_offset"]) for r in rows(jobs.far_future_events(spark, model.folder)))
    assert got == far


def test_approximate_reports(spark, model):
    lat = collections.defaultdict(list)
    for b in model.bronze:
        if b["parse_ok"] and b["event_ts_parsed"] is not None:
            lat[hour_of(b["kafka_timestamp"])].append((b["kafka_timestamp"] - b["event_ts_parsed"]).total_seconds())
    for r in rows(jobs.ingest_latency_quantiles(spark, model.folder)):
        vals = sorted(lat[r["broker_hour"]])
        assert r["messages"] == len(vals)
        for q, col in ((0.5, "p50_seconds"), (0.95, "p95_seconds"), (0.99, "p99_seconds")):
            v = r[col]
            ranks = [i + 1 for i, x in enumerate(vals) if math.isclose(x, v, abs_tol=1e-6)]
            assert ranks and min(abs(k - q * len(vals)) for k in ranks) <= max(1, 0.01 * len(vals)) + 1
    hourly = collections.defaultdict(list)
    for b in model.valid:
        hourly[hour_of(b["event_ts_parsed"])].append(b["trip_id"])
    got = {r["event_hour"]: (r["valid_rows"], r["approx_trips"]) for r in rows(jobs.approx_distinct_trips_hourly(spark, model.folder))}
    assert set(got) == set(hourly)
    for h, ids in hourly.items():
        n, approx = got[h]
        assert n == len(ids) and approx <= n and abs(approx - len(set(ids))) <= 0.05 * len(set(ids))


def test_unknown_fields_and_type_mismatch(spark, model):
    names = set(brute.FIELDS)
    want = collections.defaultdict(lambda: [0, None, None])
    present = collections.Counter()
    lost = collections.Counter()
    for m, b in zip(model.messages, model.bronze):
        if m["value"] is None:
            continue
        try:
            obj = json.loads(m["value"].decode("utf-8", "replace"))
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        for k in obj:
            if k not in names:
                w = want[k]
                w[0] += 1
                t = naive(m["timestamp"])
                w[1] = t if w[1] is None else min(w[1], t)
                w[2] = t if w[2] is None else max(w[2], t)
        for f in brute.FIELDS:
            if obj.get(f) is not None:
                present[f] += 1
                col = f + "_parsed" if f in ("event_ts", "pickup_ts", "dropoff_ts") else f
                if f != "event_id" and b[col] is None:
                    lost[f] += 1
    got = {r["field"]: [r["messages"], r["first_seen"], r["last_seen"]] for r in rows(jobs.unknown_field_report(spark, model.folder))}
    assert got == {k: v for k, v in want.items()}
    got = {r["field"]: (r["field_order"], r["present_rows"], r["lost_rows"]) for r in rows(jobs.type_mismatch_report(spark, model.folder))}
    assert got == {f: (i + 1, present[f], lost[f]) for i, f in enumerate(brute.FIELDS)}


def test_progress_records(spark, model):
    prog = pq.read_table(os.path.join(model.folder, "stream_progress.parquet")).to_pylist()
    uniq = {(p["run_id"], p["batch_id"]): p for p in prog}
    got = rows(jobs.stream_metrics(spark, model.folder))
    assert len(got) == len(uniq)
    for r in got:
        p = uniq[(r["run_id"], r["batch_id"])]
        assert r["num_input_rows"] == p["num_input_rows"]
        assert r["trigger_execution_ms"] == (p["duration_ms"] or {}).get("trigger_execution")
    runs = collections.defaultdict(list)
    for p in uniq.values():
        runs[(p["query_name"], p["query_id"], p["run_id"])].append(p)
    got = {(r["query_name"], r["query_id"], r["run_id"]): r for r in rows(jobs.stream_progress_summary(spark, model.folder))}
    assert set(got) == set(runs)
    for k, ps in runs.items():
        g = got[k]
        assert g["batches"] == len(ps) and g["data_batches"] == sum(p["num_input_rows"] > 0 for p in ps)
        assert g["input_rows"] == sum(p["num_input_rows"] for p in ps)
