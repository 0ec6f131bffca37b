"""Property checks with generated payloads: encoding round trip and row accounting."""

from __future__ import annotations

import json
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from triplake.functions.schema import PAYLOAD_FIELDS
from triplake.operators.encode import encode_messages
from triplake.operators.ingest import to_bronze
from triplake.operators.quality import rejected_rows, valid_rows

# Generated payloads are made up for the test and include invalid values on purpose.
ints = st.one_of(st.none(), st.integers(min_value=-5, max_value=300))
money = st.one_of(
    st.none(),
    st.floats(min_value=-50, max_value=5000, allow_nan=False).map(lambda x: round(x, 2)),
    st.sampled_from([float("nan"), float("inf")]),
)
times = st.one_of(
    st.none(),
    st.sampled_from(["2025-03-04T10:15:30.123456+00:00", "2025-03-04 10:15:30", "2025-03-04T10:15Z", "bad", "2024", ""]),
)
payload = st.fixed_dictionaries(
    {
        "event_id": st.one_of(st.none(), st.text(min_size=0, max_size=8)),
        "event_ts": times,
        "vendor_id": ints,
        "pickup_ts": times,
        "dropoff_ts": times,
        "pu_location_id": ints,
        "do_location_id": ints,
        "passenger_count": ints,
        "trip_distance": money,
        "fare_amount": money,
        "tip_amount": money,
        "total_amount": money,
        "payment_type": ints,
        "ratecode_id": ints,
    }
)


def _messages(spark, payloads):
    rows = [("taxi_trips", i % 3, i, None, None, json.dumps(p)) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, key string, value string")


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(payload, min_size=20, max_size=40))
def test_encode_then_parse_gives_back_the_payload(spark, payloads):
    bronze = to_bronze(_messages(spark, payloads))
    encoded = encode_messages(bronze, keep=("kafka_offset", "trip_id"))
    reparsed = to_bronze(
        encoded.selectExpr(
            "'taxi_trips' AS topic", "0 AS partition", "kafka_offset AS offset", "CAST(NULL AS timestamp) AS timestamp",
            "key", "value",
        )
    )
    before = {r.kafka_offset: r for r in bronze.collect()}
    after = {r.kafka_offset: r for r in reparsed.collect()}
    assert before.keys() == after.keys()
    for k, r in before.items():
        assert all(_same(r[f], after[k][f]) for f in PAYLOAD_FIELDS)
        assert r.trip_id == after[k].trip_id


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(payload, min_size=20, max_size=40))
def test_rows_are_kept_and_split_into_valid_and_rejected(spark, payloads):
    bronze = to_bronze(_messages(spark, payloads))
    assert bronze.count() == len(payloads)
    valid = {r.kafka_offset for r in valid_rows(bronze).collect()}
    rejected = {r.kafka_offset for r in rejected_rows(bronze).collect()}
    assert not valid & rejected and len(valid) + len(rejected) == len(payloads)
