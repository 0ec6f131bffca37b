"""Append streams to a layout's tables and follow their micro-batches.

A layer's table path, checkpoint and query name all come from the layout, so a query
started again for the same layer goes on where the last one ended.
"""

from __future__ import annotations

import time
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from triplake.sources.tables import COMPRESSION, append_text
from triplake.workspace import Layout

REPORT_SCHEMA = (
    "id string, runId string, name string, batchId bigint, timestamp string, numInputRows bigint, "
    "inputRowsPerSecond double, processedRowsPerSecond double, durationMs struct<addBatch:bigint, getBatch:bigint, "
    "latestOffset:bigint, queryPlanning:bigint, triggerExecution:bigint, walCommit:bigint>, "
    "eventTime struct<watermark:string>, stateOperators array<struct<numRowsTotal:bigint>>, "
    "observedMetrics map<string, map<string, bigint>>"
)


def append_stream(rows: DataFrame, layout: Layout, layer: str, by: str | None = None, every: str | None = None) -> StreamingQuery:
    """Start appending a stream to the table of a layer, in partitions of column `by`.

    With `every`, such as "10 seconds", the query looks for new rows at that interval until
    it is stopped; without, it ends once it has taken what is there now.
    """
    schedule = {"processingTime": every} if every else {"availableNow": True}
    return rows.writeStream.trigger(**schedule).option("compression", COMPRESSION).start(
        layout.table(layer),
        partitionBy=by,
        queryName=f"{layer}_{layout.dataset}",
        checkpointLocation=layout.checkpoint(layer),
    )


def batch_reports(query: StreamingQuery, pause: float = 0.1) -> Iterator[list[str]]:
    """The query's reports as JSON texts, one per micro-batch, soon after each has completed.

    Ends with the query, and raises its error if it failed. Spark forgets all but the last
    reports (spark.sql.streaming.numRecentProgressUpdates); an error tells if any were missed.
    """
    last = None
    active = True
    while active:
        active = query.isActive
        new = [p for p in query.recentProgress if "addBatch" in p.durationMs and (last is None or p.batchId > last)]
        if new:
            if last is not None and new[0].batchId > last + 1:
                raise RuntimeError(f"reports of batches {last + 1} to {new[0].batchId - 1} of {query.name} were missed")
            last = new[-1].batchId
            yield [p.json for p in new]
        elif active:
            time.sleep(pause)
    query.awaitTermination()


def finish(query: StreamingQuery, spark: SparkSession | None = None, reports: str | None = None) -> StreamingQuery:
    """Wait for the query's end, appending each batch's report to the folder `reports`, if given."""
    if reports:
        for texts in batch_reports(query):
            append_text(spark, texts, reports)
    query.awaitTermination()
    return query


def read_reports(spark: SparkSession, reports: str) -> DataFrame:
    """Stored reports, one row per batch: of a batch run again after a stop, the later report."""
    parsed = spark.read.text(reports).select(F.from_json("value", REPORT_SCHEMA).alias("report"))
    latest = parsed.groupBy("report.id", "report.batchId").agg(F.max_by("report", "report.timestamp").alias("report"))
    return latest.select("report.*")


def progress_records(reports: DataFrame) -> DataFrame:
    """Reports in the shape of a polled progress table, as the progress operators take them."""
    phases = {
        "add_batch": "addBatch", "get_batch": "getBatch", "latest_offset": "latestOffset",
        "query_planning": "queryPlanning", "trigger_execution": "triggerExecution", "wal_commit": "walCommit",
    }
    return reports.select(
        F.col("id").alias("query_id"),
        F.col("runId").alias("run_id"),
        F.col("name").alias("query_name"),
        F.col("batchId").alias("batch_id"),
        F.to_timestamp("timestamp").alias("progress_ts"),
        F.col("numInputRows").alias("num_input_rows"),
        F.col("inputRowsPerSecond").alias("input_rows_per_second"),
        F.col("processedRowsPerSecond").alias("processed_rows_per_second"),
        F.struct(*(F.col(f"durationMs.{theirs}").alias(ours) for ours, theirs in phases.items())).alias("duration_ms"),
        F.to_timestamp("eventTime.watermark").alias("watermark"),
        F.aggregate("stateOperators.numRowsTotal", F.lit(0).cast("long"), lambda n, rows: n + rows).alias("num_state_rows"),
    )
