"""Generated trips: repeatable, independent of partitioning, in range, and all valid."""

from __future__ import annotations

from pyspark.sql import functions as F

from triplake.operators.ingest import to_bronze
from triplake.operators.quality import quality_report
from triplake.operators.synth import generate_trip_messages


def test_generated_messages_are_repeatable_and_valid(spark):
    a = generate_trip_messages(spark, 3000, seed=5, slices=3)
    b = generate_trip_messages(spark, 3000, seed=5, slices=7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    bronze = to_bronze(a)
    report = {r.rule: r.failed_rows for r in quality_report(bronze).collect()}
    assert set(report.values()) == {0}
    stats = bronze.agg(
        F.min("passenger_count"), F.max("passenger_count"), F.min("trip_distance"),
        F.min("pu_location_id"), F.max("pu_location_id"), F.min("payment_type"), F.max("payment_type"),
        F.min("ratecode_id"), F.max("ratecode_id"), F.avg("trip_distance"),
        F.min((F.unix_seconds("event_ts_parsed") - F.unix_seconds("pickup_ts_parsed")) / 60),
        F.max((F.unix_seconds("event_ts_parsed") - F.unix_seconds("pickup_ts_parsed")) / 60),
        F.count_if(F.col("tip_amount") > F.col("fare_amount") * 0.2 + 0.006),
        F.count_if(~F.col("event_ts").endswith("+00:00")),
        F.count_distinct("event_id"),
    ).first()
    assert stats[0] == 1 and stats[1] == 4 and stats[2] >= 0.1
    assert stats[3] >= 1 and stats[4] <= 265 and stats[5] == 1 and stats[6] == 3 and stats[7] == 1 and stats[8] == 5
    assert 2.3 < stats[9] < 2.9
    assert stats[10] >= 5 and stats[11] < 46
    assert stats[12] == 0 and stats[13] == 0 and stats[14] == 3000


def test_generated_message_stream_parses(spark):
    import time

    from triplake.operators.synth import trip_message_stream

    stream = to_bronze(trip_message_stream(spark, seed=3, rows_per_second=50))
    assert stream.isStreaming
    query = stream.writeStream.format("memory").queryName("generated_stream_test").outputMode("append").start()
    try:
        deadline = time.time() + 60
        while time.time() < deadline and spark.table("generated_stream_test").count() < 20:
            query.processAllAvailable()
            time.sleep(1)
    finally:
        query.stop()
    rows = spark.table("generated_stream_test")
    assert rows.count() >= 20
    assert rows.where(~F.col("parse_ok") | F.col("event_ts_parsed").isNull()).count() == 0
