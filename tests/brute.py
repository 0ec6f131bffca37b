"""A row-by-row Python model of bronze parsing and silver selection, used to check the
Spark jobs on small tables. It shares no code with the library."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math
import re
from decimal import Decimal

STRING_FIELDS = ["event_id", "event_ts", "pickup_ts", "dropoff_ts"]
INT_FIELDS = ["vendor_id", "pu_location_id", "do_location_id", "passenger_count", "payment_type", "ratecode_id"]
DOUBLE_FIELDS = ["trip_distance", "fare_amount", "tip_amount", "total_amount"]
FIELDS = [
    "event_id", "event_ts", "vendor_id", "pickup_ts", "dropoff_ts", "pu_location_id", "do_location_id",
    "passenger_count", "trip_distance", "fare_amount", "tip_amount", "total_amount", "payment_type", "ratecode_id",
]
KEY_FIELDS = ["vendor_id", "pickup_ts", "dropoff_ts", "pu_location_id", "do_location_id", "total_amount"]
SPECIAL_DOUBLES = {"NaN": math.nan, "Infinity": math.inf, "+Infinity": math.inf, "-Infinity": -math.inf,
                   "INF": math.inf, "+INF": math.inf, "-INF": -math.inf}

TS = re.compile(
    r"^(\d{4})(?:-(\d{2})(?:-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?(Z|[+-]\d{2}:\d{2})?)?)?)?$"
)


def parse_value(value: bytes | None) -> dict:
    out = dict.fromkeys(FIELDS)
    if value is None:
        return out
    text = value.decode("utf-8", errors="replace")
    if text.strip() == "":
        return out
    try:
        obj = json.loads(text)
    except ValueError:
        return out
    if not isinstance(obj, dict):
        return out
    for f in STRING_FIELDS:
        v = obj.get(f)
        if isinstance(v, str) or v is None:
            out[f] = v
        else:
            out[f] = json.dumps(v, separators=(",", ":"))
    for f in INT_FIELDS:
        v = obj.get(f)
        if isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31:
            out[f] = v
    for f in DOUBLE_FIELDS:
        v = obj.get(f)
        if isinstance(v, bool):
            continue
        if isinstance(v, (int, float)):
            out[f] = float(v)
        elif isinstance(v, str) and v in SPECIAL_DOUBLES:
            out[f] = SPECIAL_DOUBLES[v]
    return out


def java_double(x: float) -> str:
    """Java's Double.toString for the values that occur in trip amounts."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    a = abs(x)
    if 1e-3 <= a < 1e7:
        r = repr(x)
        if "e" in r or "E" in r:
            r = format(x, "f")
        return r if "." in r else r + ".0"
    digits_tuple = Decimal(repr(a)).normalize().as_tuple()
    digits = "".join(map(str, digits_tuple.digits))
    exponent = digits_tuple.exponent + len(digits) - 1
    mantissa = digits[0] + "." + (digits[1:] or "0")
    return f"{'-' if x < 0 else ''}{mantissa}E{exponent}"


def text(v) -> str:
    if v is None:
        return ""
    if isinstance(v, float):
        return java_double(v)
    return str(v)


def trip_id(row: dict) -> str:
    return hashlib.sha256("||".join(text(row[f]) for f in KEY_FIELDS).encode("utf-8")).hexdigest()


def parse_ts(s: str | None):
    if s is None:
        return None
    m = TS.match(s)
    if not m:
        return None
    y, mo, d, hh, mi, ss, frac, off = m.groups()
    try:
        t = dt.datetime(
            int(y), int(mo or 1), int(d or 1), int(hh or 0), int(mi or 0), int(ss or 0),
            int((frac or "").ljust(6, "0") or 0), tzinfo=dt.timezone.utc,
        )
    except ValueError:
        return None
    if off and off != "Z":
        sign = 1 if off[0] == "+" else -1
        oh, om = int(off[1:3]), int(off[4:6])
        if oh > 18:
            return None
        t = t - sign * dt.timedelta(hours=oh, minutes=om)
    return t


def bronze_row(msg: dict) -> dict:
    p = parse_value(msg["value"])
    row = {
        "kafka_topic": msg["topic"],
        "kafka_partition": msg["partition"],
        "kafka_offset": msg["offset"],
        "kafka_timestamp": msg["timestamp"],
        "kafka_key": None if msg["key"] is None else msg["key"].decode("utf-8", errors="replace"),
        "raw_json": None if msg["value"] is None else msg["value"].decode("utf-8", errors="replace"),
        **p,
    }
    row["parse_ok"] = p["event_id"] is not None and p["event_ts"] is not None
    row["trip_id"] = trip_id(p)
    row["event_ts_parsed"] = parse_ts(p["event_ts"])
    row["pickup_ts_parsed"] = parse_ts(p["pickup_ts"])
    row["dropoff_ts_parsed"] = parse_ts(p["dropoff_ts"])
    return row


def _nonneg(v) -> bool:
    return v is None or math.isnan(v) or v >= 0


def rules(row: dict) -> list[bool]:
    p, d = row["pickup_ts_parsed"], row["dropoff_ts_parsed"]
    return [
        bool(row["parse_ok"]),
        row["event_ts_parsed"] is not None,
        p is None or d is None or p <= d,
        _nonneg(row["fare_amount"]),
        _nonneg(row["tip_amount"]),
        _nonneg(row["total_amount"]),
        _nonneg(row["trip_distance"]),
        row["passenger_count"] is None or row["passenger_count"] > 0,
    ]


def silver_rows(bronze: list[dict]) -> dict[str, dict]:
    best: dict[str, dict] = {}
    for r in bronze:
        if not all(rules(r)):
            continue
        k = (r["event_ts_parsed"], r["kafka_partition"], r["kafka_offset"])
        cur = best.get(r["trip_id"])
        if cur is None or k < (cur["event_ts_parsed"], cur["kafka_partition"], cur["kafka_offset"]):
            best[r["trip_id"]] = r
    return best
