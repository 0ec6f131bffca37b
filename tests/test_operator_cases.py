"""Operator-level cases: bronze flags, keys and times, each validity rule on its own,
deduplication, and parser edge cases."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from triplake.functions.rules import TRIP_RULES, rule_by_name
from triplake.functions.schema import BRONZE_COLUMNS
from triplake.functions.timestamps import parse_iso_timestamp
from triplake.operators.dedup import keep_first, keep_last, upsert
from triplake.operators.ingest import to_bronze
from triplake.operators.quality import valid_rows

# Made-up trip events for the tests; some messages below are deliberately malformed.
MINIMAL = {"event_id": "e1", "event_ts": "2024-01-01 00:00:00"}
KEYED = {
    **MINIMAL,
    "vendor_id": 1,
    "pickup_ts": "2024-01-01 00:10:00",
    "dropoff_ts": "2024-01-01 00:20:00",
    "pu_location_id": 100,
    "do_location_id": 200,
    "total_amount": 12.5,
}


def messages(spark, values, keys=None):
    rows = [("taxi_trips", 0, i, None, (keys or [None] * len(values))[i], v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, key string, value string")


def bronze(spark, payloads):
    values = [p if isinstance(p, str) or p is None else json.dumps(p) for p in payloads]
    return to_bronze(messages(spark, values)).orderBy("kafka_offset").collect()


def test_parse_ok_flags(spark):
    got = [r.parse_ok for r in bronze(spark, [{**MINIMAL, "vendor_id": 1}, "not json", {"vendor_id": 1}])]
    assert got == [True, False, False]


def test_bronze_columns_and_minimal_event(spark):
    (row,) = bronze(spark, [MINIMAL])
    assert list(row.asDict()) == BRONZE_COLUMNS
    assert row.parse_ok and row.event_id == "e1" and row.event_ts == "2024-01-01 00:00:00"
    assert row.trip_id == "756514a3231dbf6ab3d5dbc1c15ae68bb074afd83ec41118ca7adfa02a8c57c9"
    assert row.vendor_id is None and row.total_amount is None and row.kafka_topic == "taxi_trips"


def test_trip_id_stable_and_sensitive_to_total(spark):
    a, b, c = bronze(spark, [KEYED, KEYED, {**KEYED, "total_amount": 99.9}])
    assert a.trip_id == b.trip_id == "fec164e52ec3fb6b67a423c7be89bafd37e444705623da804e4f28ecbc076709"
    assert c.trip_id == "32ce74816ee064fc1660b376fc9c2452a318aa0e9425ac49f70ecf244b73d2e8"
    d, e = bronze(spark, [{**KEYED, "fare_amount": 1.0, "event_id": "x"}, {**KEYED, "pickup_ts": "2024-01-01T00:10:00Z"}])
    assert d.trip_id == a.trip_id and e.trip_id != a.trip_id


def test_times_parse_and_bad_time_is_null(spark):
    good, bad = bronze(spark, [KEYED, {**MINIMAL, "event_ts": "not-a-date"}])
    assert good.event_ts_parsed == dt.datetime(2024, 1, 1, 0, 0)
    assert good.pickup_ts_parsed == dt.datetime(2024, 1, 1, 0, 10)
    assert good.dropoff_ts_parsed == dt.datetime(2024, 1, 1, 0, 20)
    assert bad.parse_ok and bad.event_ts_parsed is None


def test_json_edge_cases(spark):
    rows = bronze(
        spark,
        [
            None,
            "",
            "   ",
            "[]",
            "{}",
            '{"event_id":"a","event_ts":"t"',
            '{"event_id":"a","event_ts":"t","vendor_id":"7","passenger_count":1.5,"fare_amount":"1.5","pu_location_id":3000000000}',
            '{"event_id":5,"event_ts":{"z":1}}',
            '{"Event_Id":"a","event_ts":"t"}',
            '{"event_id":"a","event_id":"b","event_ts":"t","unknown":1}',
            '{"event_id":"a","event_ts":"t","trip_distance":NaN,"tip_amount":Infinity,"fare_amount":"NaN"}',
        ],
    )
    assert [r.parse_ok for r in rows[:6]] == [False] * 6
    typed = rows[6]
    assert typed.parse_ok and typed.vendor_id is None and typed.passenger_count is None
    assert typed.fare_amount is None and typed.pu_location_id is None
    assert rows[7].event_id == "5" and rows[7].event_ts == '{"z":1}'
    assert rows[8].event_id is None and not rows[8].parse_ok
    assert rows[9].event_id == "b"
    nonfinite = rows[10]
    assert nonfinite.trip_distance != nonfinite.trip_distance and nonfinite.tip_amount == float("inf")
    assert nonfinite.fare_amount != nonfinite.fare_amount


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-03-01T01:02:03.123456+00:00", dt.datetime(2024, 3, 1, 1, 2, 3, 123456)),
        ("2024-03-01T01:02:03+02:00", dt.datetime(2024, 2, 29, 23, 2, 3)),
        ("2025-03-04T11:15:30+01:00", dt.datetime(2025, 3, 4, 10, 15, 30)),
        ("2025-03-04 10:15:30", dt.datetime(2025, 3, 4, 10, 15, 30)),
        ("2025-03-04T10:15Z", dt.datetime(2025, 3, 4, 10, 15)),
        ("2024-03-01", dt.datetime(2024, 3, 1)),
        ("2024-03", dt.datetime(2024, 3, 1)),
        ("2024", dt.datetime(2024, 1, 1)),
        ("2025-03-04T10:15:30.5-05:00", dt.datetime(2025, 3, 4, 15, 15, 30, 500000)),
        ("", None),
        ("now", None),
        ("epoch", None),
        ("12:30:00", None),
        ("2024-02-30 00:00:00", None),
        ("1709254923", None),
        ("1741083330000", None),
        ("03/01/2024", None),
        ("2025-3-4", None),
        (" 2025-03-04", None),
        ("2025-03-04T10:15:30.1234567Z", None),
        ("2025-03-04T25:00:00", None),
        (None, None),
    ],
)
def test_timestamp_text(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_iso_timestamp(F.col("s"))).first()[0] == expected


def test_timestamps_ignore_session_zone(spark):
    df = spark.createDataFrame([("2025-03-04 10:15:30",)], "s string").select(parse_iso_timestamp(F.col("s")).alias("t"))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        micros = df.select(F.unix_micros("t")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert micros == int(dt.datetime(2025, 3, 4, 10, 15, 30, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


NOON = dt.datetime(2025, 3, 5, 12)
HALF_PAST = NOON + dt.timedelta(minutes=30)
NAN, INFINITE = float("nan"), float("inf")


@pytest.mark.parametrize(
    "rule, column_types, passing, failing",
    [
        ("parse_ok", "boolean", [(True,)], [(False,), (None,)]),
        ("event_ts_parsed", "timestamp", [(NOON,)], [(None,)]),
        (
            "pickup_before_dropoff",
            "timestamp, timestamp",
            [(NOON, HALF_PAST), (NOON, NOON), (None, NOON), (HALF_PAST, None), (None, None)],
            [(HALF_PAST, NOON)],
        ),
        ("fare_nonnegative", "double", [(0.0,), (-0.0,), (7.25,), (NAN,), (INFINITE,), (None,)], [(-0.01,), (-INFINITE,)]),
        ("tip_nonnegative", "double", [(0.0,), (1.5,), (NAN,), (None,)], [(-3.0,)]),
        ("total_nonnegative", "double", [(0.0,), (1e9,), (None,)], [(-0.01,)]),
        ("distance_nonnegative", "double", [(0.0,), (0.1,), (None,)], [(-0.1,)]),
        ("passengers_positive", "int", [(1,), (9,), (None,)], [(0,), (-2,)]),
    ],
)
def test_each_rule_alone(spark, rule, column_types, passing, failing):
    checked = rule_by_name(rule)
    schema = ", ".join(f"{c} {t}" for c, t in zip(checked.columns, column_types.split(", "), strict=True))
    rows = [(i < len(passing), *values) for i, values in enumerate(passing + failing)]
    left = valid_rows(spark.createDataFrame(rows, f"expected boolean, {schema}"), (checked,))
    assert [r.expected for r in left.collect()] == [True] * len(passing)


def test_all_rules_are_eight_in_order():
    assert [r.order for r in TRIP_RULES] == list(range(1, 9))


def test_earliest_and_latest_row_of_a_trip(spark):
    # ties in time fall to the partition, then the offset; a row without a time comes after all others
    rows = [
        ("tied", NOON, 3, 10), ("tied", NOON, 2, 99), ("tied", NOON, 2, 98),
        ("spread", HALF_PAST, 0, 1), ("spread", NOON, 5, 7), ("spread", None, 0, 0),
        ("single", None, 1, 4),
    ]
    df = spark.createDataFrame(rows, "trip_id string, event_ts_parsed timestamp, kafka_partition int, kafka_offset bigint")
    first = keep_first(df)
    assert {r.trip_id: r.kafka_offset for r in first.collect()} == {"tied": 98, "spread": 7, "single": 4}
    assert sorted(keep_first(first.union(df)).collect()) == sorted(first.collect())
    assert {r.trip_id: r.kafka_offset for r in keep_last(df).collect()} == {"tied": 10, "spread": 1, "single": 4}


def test_upsert_is_idempotent(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "trip_id string, v int")
    updates = spark.createDataFrame([("b", 20), ("c", 30)], "trip_id string, v int")
    once = upsert(target, updates)
    twice = upsert(once, updates)
    assert sorted(once.collect()) == sorted(twice.collect()) == [("a", 1), ("b", 20), ("c", 30)]
