"""Recover the bronze table after the checkpoint of its stream is lost.

A new checkpoint counts its batches from 0 again, and a file table skips the batches it has
already, so every checkpoint writes a folder of its own. The bronze table is all of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.functions.schema import BRONZE_COLUMNS, MESSAGE_ID
from triplake.plans.pipeline import BRONZE_PARTITION, table_exists, with_kafka_date
from triplake.sources.tables import read_table
from triplake.streaming.batches import append_stream, finish
from triplake.streaming.jobs import bronze_stream
from triplake.workspace import Layout


def run_layout(layout: Layout, run: int) -> Layout:
    """Tables and checkpoints of one life of the checkpoint."""
    return Layout(f"{layout.root}/run-{run}", layout.dataset)


def bronze_of_runs(spark: SparkSession, layout: Layout, runs: int) -> DataFrame | None:
    """Bronze rows with run, the number of the run that wrote them; None if there is no table yet."""
    paths = {run: run_layout(layout, run).table("bronze") for run in range(1, runs + 1)}
    written = [read_table(spark, path).select(*BRONZE_COLUMNS, F.lit(run).alias("run")) for run, path in paths.items() if table_exists(spark, path)]
    return reduce(DataFrame.unionByName, written) if written else None


def run_bronze_anew(spark: SparkSession, message_stream: DataFrame, layout: Layout, run: int) -> None:
    """Read a topic from its start on a new checkpoint; append only messages that earlier runs lack.

    A message is known by topic, partition and offset. The ids of earlier runs do not change
    while the stream runs, so it may be stopped and resumed like any other.
    """
    rows = bronze_stream(message_stream)
    earlier = bronze_of_runs(spark, layout, run - 1)
    if earlier is not None:
        rows = rows.join(earlier.select(*MESSAGE_ID).distinct(), MESSAGE_ID, "left_anti")
    finish(append_stream(with_kafka_date(rows.select(*BRONZE_COLUMNS)), run_layout(layout, run), "bronze", BRONZE_PARTITION))
