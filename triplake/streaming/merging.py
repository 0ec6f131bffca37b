"""Merge a stream of updates into the silver table, one micro-batch after the other.

The stream appends its updates to a log. After each micro-batch the batches of the log that
are not merged yet are merged in order, and each is then marked as done in a small table. A
run that stops in between merges its batch again, which changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from triplake.functions.schema import SILVER_COLUMNS
from triplake.operators.dedup import keep_last
from triplake.plans.pipeline import merge_into_silver, read_silver, table_exists
from triplake.sources.tables import append_table, read_table
from triplake.streaming.batches import batch_reports
from triplake.workspace import Layout

MARKS_SCHEMA = "merge_batch_ts timestamp, silver_path string"


def _last_mark(spark: SparkSession, layout: Layout) -> tuple:
    """Time of the last merged batch (null before the first) and the path of silver after it."""
    if not table_exists(spark, layout.table("merged_batches")):
        return None, layout.table("silver")
    last = F.max(F.struct("merge_batch_ts", "silver_path"))
    return tuple(read_table(spark, layout.table("merged_batches")).agg(last.alias("last")).first()["last"])


def merged_silver(spark: SparkSession, layout: Layout) -> DataFrame:
    """The silver table with all merged batches."""
    return read_silver(spark, _last_mark(spark, layout)[1])


def merge_new_batches(spark: SparkSession, layout: Layout) -> int:
    """Merge the log's new batches into silver, the earliest first; returns how many there were.

    Within a batch the latest row of a trip counts, by event time, partition and offset. It
    replaces the trip's row, whatever that row's event time, or is inserted.
    """
    if not table_exists(spark, layout.table("silver_updates")):
        return 0
    last, path = _last_mark(spark, layout)
    log = read_table(spark, layout.table("silver_updates"))
    new = log.where(F.col("merge_batch_ts") > F.lit(last)) if last else log
    batches = [row[0] for row in new.select("merge_batch_ts").distinct().orderBy("merge_batch_ts").collect()]
    for batch in batches:
        rows = log.where(F.col("merge_batch_ts") == F.lit(batch))
        updates = keep_last(rows).withColumn("silver_ingest_ts", F.col("merge_batch_ts")).select(*SILVER_COLUMNS)
        path = merge_into_silver(spark, path, updates)
        append_table(spark.createDataFrame([(batch, path)], MARKS_SCHEMA).coalesce(1), layout.table("merged_batches"))
    return len(batches)


def merge_while_running(spark: SparkSession, query: StreamingQuery, layout: Layout) -> None:
    """Merge each micro-batch of the update log's query soon after it ends, until the query ends."""
    merge_new_batches(spark, layout)
    for _ in batch_reports(query):
        merge_new_batches(spark, layout)
    merge_new_batches(spark, layout)
