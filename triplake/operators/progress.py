"""Clean records of streaming progress reports polled by a supervisor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def batch_records(progress: DataFrame) -> DataFrame:
    """One row per run_id and batch_id; a report polled twice appears once.

    Copies of a report are identical rows, so any one of them stands for all.
    """
    return progress.dropDuplicates(["run_id", "batch_id"]).select(
        "query_name",
        "query_id",
        "run_id",
        "batch_id",
        "progress_ts",
        "num_input_rows",
        "input_rows_per_second",
        "processed_rows_per_second",
        F.col("duration_ms.trigger_execution").alias("trigger_execution_ms"),
    )


def run_summary(progress: DataFrame) -> DataFrame:
    """Per query run: batches, batches with data, rows read, first and last report time
    and the longest trigger."""
    return (
        batch_records(progress)
        .groupBy("query_name", "query_id", "run_id")
        .agg(
            F.count(F.lit(1)).alias("batches"),
            F.count_if(F.col("num_input_rows") > 0).alias("data_batches"),
            F.sum("num_input_rows").alias("input_rows"),
            F.min("progress_ts").alias("first_progress_ts"),
            F.max("progress_ts").alias("last_progress_ts"),
            F.max("trigger_execution_ms").alias("max_trigger_ms"),
        )
    )
