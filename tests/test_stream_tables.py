"""Tables stored as folders, tables written by streams, and odd payloads and times."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from triplake.functions.json_fields import parse_payload
from triplake.functions.timestamps import hour_start, parse_iso_timestamp, utc_date
from triplake.plans import jobs, pipeline
from triplake.sources.tables import append_table
from triplake.operators.ingest import to_bronze
from triplake.sources.messages import read_messages
from triplake.workspace import new_run


def test_streams_read_tables_stored_as_folders(spark, small_dir, tmp_path):
    whole = spark.read.parquet(f"{small_dir}/trip_messages.parquet")
    whole.repartition(4).write.parquet(f"{tmp_path}/trip_messages.parquet")
    assert jobs.bronze_ingest(spark, str(tmp_path)).count() == whole.count()


def test_replay_into_silver_written_by_a_stream(spark, small_dir):
    layout = new_run(spark, "stream-silver")
    pipeline.write_silver(jobs.silver_refine(spark, small_dir), layout.table("batch"))
    source = spark.read.parquet(layout.table("batch"))
    stream = spark.readStream.schema(source.schema).parquet(layout.table("batch"))
    (
        stream.writeStream.format("parquet").partitionBy("event_date").option("checkpointLocation", layout.checkpoint("silver"))
        .trigger(availableNow=True).start(layout.table("silver")).awaitTermination()
    )
    with pytest.raises(ValueError, match="written by a stream"):
        append_table(source, layout.table("silver"))
    replay = to_bronze(read_messages(spark, small_dir, "replay_messages"))
    merged = pipeline.append_replay(spark, layout, replay)
    assert merged.count() == jobs.silver_with_replay(spark, small_dir).count() > source.count()


def test_text_after_an_object_spoils_the_payload(spark):
    texts = ['{"event_id":"a"} junk', '{"event_id":"a"},{"event_id":"b"}', '{"event_id":"a"}']
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_payload(F.col("t"))["event_id"]).collect()
    assert [r[0] for r in rows] == [None, None, "a"]


def test_far_times_stay_in_their_hour_and_a_final_newline_is_no_time(spark):
    texts = ["2400-01-01T23:59:59.999999Z", "2025-03-04T10:00:00Z\n"]
    at = parse_iso_timestamp(F.col("t"))
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(hour_start(at).cast("string"), utc_date(at)).collect()
    assert [tuple(r) for r in rows] == [("2400-01-01 23:00:00", dt.date(2400, 1, 1)), (None, None)]


def test_medallion_in_another_format(spark, small_dir):
    from triplake.sources.tables import table_format

    def rows(df):
        return sorted(map(tuple, df.collect()))

    assert rows(jobs.medallion_in_orc(spark, small_dir)) == rows(jobs.hourly_zone_demand(spark, small_dir))
    assert spark.conf.get("spark.sql.sources.default") == "parquet"
    with pytest.raises(ValueError, match="no_such_format"), table_format(spark, "no_such_format"):
        raise AssertionError("the block must not run")
