"""Partition-level merge into the silver table."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from triplake.functions.schema import SILVER_SCHEMA
from triplake.plans.pipeline import merge_into_silver, read_silver, write_silver
from triplake.workspace import new_run


def silver_rows(spark, items):
    # Made-up silver rows for the test: trip id, event day and total only.
    base = {f.name: None for f in SILVER_SCHEMA.fields}
    rows = []
    for i, (trip, day, total) in enumerate(items):
        t = dt.datetime(2025, 3, day, 12, 0)
        rows.append({**base, "kafka_topic": "taxi_trips", "kafka_partition": 0, "kafka_offset": i, "parse_ok": True,
                     "event_id": trip, "trip_id": trip, "event_ts_parsed": t, "total_amount": total})
    return spark.createDataFrame(rows, SILVER_SCHEMA)


def files(path, day):
    return sorted(glob.glob(os.path.join(path, f"event_date=2025-03-{day:02d}", "*.parquet")))


def test_merge_rewrites_only_touched_days(spark):
    layout = new_run(spark, "merge_test")
    path = layout.table("silver")
    write_silver(silver_rows(spark, [("a", 1, 1.0), ("b", 2, 2.0), ("c", 2, 3.0), ("d", 3, 4.0)]), path, mode="overwrite")
    day1, day3 = files(path, 1), files(path, 3)
    out = merge_into_silver(spark, path, silver_rows(spark, [("b", 2, 20.0), ("e", 3, 5.0)]))
    assert out == path
    got = {r.trip_id: r.total_amount for r in read_silver(spark, out).collect()}
    assert got == {"a": 1.0, "b": 20.0, "c": 3.0, "d": 4.0, "e": 5.0}
    assert files(path, 1) == day1 and files(path, 3) != day3


def test_merge_that_empties_a_day_writes_a_snapshot(spark):
    layout = new_run(spark, "merge_test")
    path = layout.table("silver")
    write_silver(silver_rows(spark, [("a", 1, 1.0), ("b", 2, 2.0)]), path, mode="overwrite")
    out = merge_into_silver(spark, path, silver_rows(spark, [("a", 2, 10.0)]))
    assert out != path
    got = {r.trip_id: (r.total_amount, r.event_ts_parsed.day) for r in read_silver(spark, out).collect()}
    assert got == {"a": (10.0, 2), "b": (2.0, 2)}


def test_append_replay_replaces_a_trip_seen_earlier_in_the_replay(spark):
    from triplake.functions.schema import BRONZE_COLUMNS
    from triplake.plans.pipeline import append_replay

    layout = new_run(spark, "append_replay_test")
    write_silver(silver_rows(spark, [("a", 2, 1.0), ("c", 2, 3.0)]), layout.table("silver"), mode="overwrite")
    replay = silver_rows(spark, [("a", 1, 9.0), ("b", 3, 2.0), ("c", 4, 7.0)]).select(*BRONZE_COLUMNS)
    got = {r.trip_id: (r.total_amount, r.event_ts_parsed.day) for r in append_replay(spark, layout, replay).collect()}
    assert got == {"a": (9.0, 1), "b": (2.0, 3), "c": (3.0, 2)}


def test_applying_the_same_updates_again_changes_nothing(spark):
    layout = new_run(spark, "merge_test")
    path = layout.table("silver")
    write_silver(silver_rows(spark, [("a", 1, 1.0), ("b", 2, 2.0)]), path, mode="overwrite")
    updates = silver_rows(spark, [("b", 2, 20.0), ("c", 1, 3.0)])
    once = sorted((r.trip_id, r.total_amount) for r in read_silver(spark, merge_into_silver(spark, path, updates)).collect())
    twice = sorted((r.trip_id, r.total_amount) for r in read_silver(spark, merge_into_silver(spark, path, updates)).collect())
    assert once == twice == [("a", 1.0), ("b", 20.0), ("c", 3.0)]


def test_backfill_of_a_day_that_becomes_empty(spark):
    from triplake.functions.schema import BRONZE_COLUMNS
    from triplake.plans.pipeline import backfill_day

    layout = new_run(spark, "backfill_test")
    write_silver(silver_rows(spark, [("a", 1, 1.0), ("b", 2, 2.0)]), layout.table("silver"), mode="overwrite")
    bronze = silver_rows(spark, [("b", 2, 2.0)]).select(*BRONZE_COLUMNS)
    assert backfill_day(spark, layout, bronze, "2025-03-01").count() == 0
    got = [r.trip_id for r in backfill_day(spark, layout, bronze, "2025-03-02").collect()]
    assert got == ["b"]


def test_taking_keys_out_leaves_other_rows_where_they_are(spark):
    from triplake.operators.dedup import rows_with_keys, rows_without_keys

    layout = new_run(spark, "keys_test")
    write_silver(silver_rows(spark, [("a", 1, 1.0), ("a", 2, 1.5), ("b", 2, 2.0), (None, 2, 3.0)]), layout.table("silver"))
    table = read_silver(spark, layout.table("silver"))
    keys = spark.createDataFrame([("a",), ("a",), ("z",), (None,)], "trip_id string")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as if there were many keys
    try:
        others = rows_without_keys(table, keys)
        plan = others._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.total_amount for r in others.collect()) == [2.0, 3.0]
        assert sorted(r.total_amount for r in rows_with_keys(table, keys).collect()) == [1.0, 1.5]
        assert others.columns == table.columns
    finally:
        spark.conf.set(limit, before)
    assert "LeftAnti, BuildRight" in plan and "LeftSemi, BuildRight" in plan


def test_a_merge_shuffles_no_whole_rows_of_the_table(spark, monkeypatch):
    from pyspark.sql.classic.dataframe import DataFrame

    plans, real = [], DataFrame.checkpoint

    def checkpoint(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return real(df, *args)

    path = new_run(spark, "merge_test").table("silver")
    write_silver(silver_rows(spark, [("a", 1, 1.0), ("b", 2, 2.0), ("c", 2, 3.0)]), path, mode="overwrite")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint)
    spark.conf.set(limit, "-1")  # as if there were many updates
    try:
        merged = merge_into_silver(spark, path, silver_rows(spark, [("b", 2, 20.0)]))
    finally:
        spark.conf.set(limit, before)
    assert "LeftAnti, BuildRight" in plans[-1]
    assert {r.trip_id: r.total_amount for r in read_silver(spark, merged).collect()} == {"a": 1.0, "b": 20.0, "c": 3.0}


def test_a_merge_stores_whole_rows_of_the_table_once(spark, monkeypatch):
    from pyspark.sql.classic.dataframe import DataFrame

    from triplake.plans import pipeline

    stored, plans, checkpoint, replace = [], [], DataFrame.checkpoint, pipeline.replace_partitions

    def store(df, *args):
        if "raw_json" in df.columns:
            stored.extend(r.trip_id for r in df.collect())
        return checkpoint(df, *args)

    def write(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        replace(df, *args)

    path = new_run(spark, "merge_test").table("silver")
    write_silver(silver_rows(spark, [("a", 1, 1.0), ("b", 2, 2.0), ("c", 2, 3.0)]), path, mode="overwrite")
    monkeypatch.setattr(DataFrame, "checkpoint", store)
    monkeypatch.setattr(pipeline, "replace_partitions", write)
    merged = merge_into_silver(spark, path, silver_rows(spark, [("b", 2, 20.0)]))
    assert stored == ["b"] and "LeftAnti, BuildRight" in plans[0]
    assert {r.trip_id: r.total_amount for r in read_silver(spark, merged).collect()} == {"a": 1.0, "b": 20.0, "c": 3.0}


def test_a_day_is_rebuilt_from_whole_rows_of_that_day_only(spark):
    from triplake.functions.schema import BRONZE_COLUMNS
    from triplake.plans.pipeline import silver_for_day

    items = [("a", 1, 1.0), ("a", 2, 2.0), ("b", 2, 3.0), ("b", 3, 4.0), ("c", 3, 5.0), ("d", 2, 6.0), ("d", 2, 7.0)]
    bronze = silver_rows(spark, items).withColumn("event_ts", F.lit("2025")).withColumn("parse_ok", F.lit(True))
    day = silver_for_day(bronze.select(*BRONZE_COLUMNS), "2025-03-02")
    assert {r.trip_id: r.total_amount for r in day.collect()} == {"b": 3.0, "d": 6.0}
    assert "CASE WHEN" in day._jdf.queryExecution().optimizedPlan().toString()
