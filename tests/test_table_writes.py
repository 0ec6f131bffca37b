"""How table writes move and store rows: whole rows are shuffled no more often than needed."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from triplake.functions.timestamps import on_utc_date, utc_date
from triplake.plans import jobs, pipeline
from triplake.sources.tables import PARSED_READ
from triplake.streaming import jobs as streams
from triplake.workspace import new_run


@pytest.fixture
def written_plans(monkeypatch):
    """Optimized plans of the rows that the pipeline writes."""
    plans = []
    for name in ("overwrite_table", "append_table", "replace_partitions"):
        real = getattr(pipeline, name)

        def write(df, path, partition_by=None, real=real):
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
            real(df, path, partition_by)

        monkeypatch.setattr(pipeline, name, write)
    return plans


def test_messages_are_gathered_by_date_before_parsing(spark, small_dir, written_plans):
    jobs.silver_refine(spark, small_dir)
    bronze, silver = written_plans
    assert "RebalancePartitions" in bronze[bronze.rindex("Generate") :]
    assert bronze.count("RebalancePartitions") == 1 and "RebalancePartitions" not in silver


def test_merged_rows_are_written_where_they_are(spark, small_dir, written_plans):
    jobs.upsert_replay(spark, small_dir)
    assert len(written_plans) == 2 and not any("RebalancePartitions" in plan for plan in written_plans)


def _codecs(folder: str) -> set[str]:
    files = glob.glob(f"{folder}/**/*.parquet", recursive=True)
    return {pq.ParquetFile(file).metadata.row_group(0).column(0).compression for file in files}


def test_tables_are_compressed_well(spark, small_dir):
    batch, stream = new_run(spark, "codec-batch"), new_run(spark, "codec-stream")
    pipeline.write_bronze(jobs.messages(spark, small_dir), batch.table("bronze"))
    streams.run_bronze(jobs._message_stream(spark, small_dir), stream)
    assert _codecs(batch.table("bronze")) == _codecs(stream.table("bronze")) == {"ZSTD"}


def test_tasks_that_sort_whole_rows_read_less(spark, small_dir, monkeypatch):
    limit, seen, write = "spark.sql.files.maxPartitionBytes", [], pipeline.overwrite_table

    def noted(df, path, partition_by=None):
        seen.append(spark.conf.get(limit))
        write(df, path, partition_by)

    monkeypatch.setattr(pipeline, "overwrite_table", noted)
    before = spark.conf.get(limit)
    path = new_run(spark, "scans").table("silver")
    pipeline.write_refined(jobs.bronze(spark, small_dir), path, mode="overwrite")
    assert spark.conf.get(limit) == before
    spark.conf.set(limit, "64m")
    try:
        pipeline.write_refined(jobs.bronze(spark, small_dir), path, mode="overwrite")
        assert spark.conf.get(limit) == "64m"
    finally:
        spark.conf.unset(limit)
    assert seen == ["32m", "64m"]


def test_large_logs_are_parsed_where_they_are(spark, small_dir, written_plans, monkeypatch):
    monkeypatch.setattr(pipeline, "PARSED_READ", 1)
    trips = jobs.silver_refine(spark, small_dir)
    assert len(written_plans) == 2 and not any("RebalancePartitions" in plan for plan in written_plans)
    assert trips.count() == jobs.silver(spark, small_dir, "trip_id").count()


@pytest.fixture
def stream_reads(spark, monkeypatch):
    """How many bytes tasks may read while bronze is streamed, noted when it starts and when it is awaited."""
    seen = []
    for name in ("start_bronze", "finish", "start_silver"):

        def noted(*args, real=getattr(streams, name), **options):
            seen.append(spark.conf.get("spark.sql.files.maxPartitionBytes"))
            return real(*args, **options)

        monkeypatch.setattr(streams, name, noted)
    return seen


def test_bronze_stream_tasks_read_what_they_can_sort(spark, small_dir, stream_reads):
    jobs.bronze_ingest(spark, small_dir)
    assert stream_reads == [str(PARSED_READ)] * 2


def test_concurrent_stream_tasks_read_what_they_can_sort(spark, small_dir, stream_reads):
    jobs.stream_medallion(spark, small_dir)
    assert stream_reads == [str(PARSED_READ)] * 2


def test_a_day_of_messages_is_found_by_its_bounds(spark, tmp_path):
    times = ["2025-03-09T23:59:59.999999Z", "2025-03-10T00:00:00Z", "2025-03-10T23:59:59.999999Z", "2025-03-11T00:00:00Z"]
    log = spark.createDataFrame([(t,) for t in times], "text string").select(F.to_timestamp("text").alias("timestamp"))
    log.write.parquet(str(tmp_path / "log"))
    log = spark.read.parquet(str(tmp_path / "log"))
    days = [r.day for r in log.select(utc_date(F.col("timestamp")).alias("day")).distinct().orderBy("day").collect()]
    found = [log.where(on_utc_date(F.col("timestamp"), day)) for day in days]
    assert [rows.count() for rows in found] == [1, 2, 1]
    assert "GreaterThanOrEqual(timestamp" in found[0]._jdf.queryExecution().executedPlan().toString()
