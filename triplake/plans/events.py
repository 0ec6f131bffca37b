"""Application events through the same three layers as trips."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.functions.timestamps import hour_start, utc_instants
from triplake.operators.dedup import keep_first
from triplake.sources.tables import overwrite_table, read_table
from triplake.workspace import Layout


@dataclass(frozen=True)
class Dataset:
    """What sets a dataset apart: how its rows are read, which are valid, and what names one."""

    to_bronze: Callable[[DataFrame], DataFrame]
    valid: Callable[[], Column]
    key: tuple[str, ...]
    order: tuple[str, ...]
    to_gold: Callable[[DataFrame], DataFrame]


def hourly_events(silver: DataFrame) -> DataFrame:
    """Events per UTC hour and type; events without a type are a group of their own."""
    return silver.groupBy(hour_start(F.col("ts")).alias("hour_start"), "event_type").agg(F.count("event_id").alias("events"))


APP_EVENTS = Dataset(
    to_bronze=lambda events: utc_instants(events, "ts"),
    valid=lambda: F.col("event_id").isNotNull() & F.col("ts").isNotNull(),
    key=("event_id",),
    order=("ts", "event_type"),
    to_gold=hourly_events,
)


def refresh_layers(spark: SparkSession, source: DataFrame, dataset: Dataset, layout: Layout) -> DataFrame:
    """Rebuild bronze (every row), silver (valid, the first row per key) and gold; returns gold."""
    overwrite_table(dataset.to_bronze(source), layout.table("bronze"))
    valid = read_table(spark, layout.table("bronze")).where(dataset.valid())
    overwrite_table(keep_first(valid, dataset.key, dataset.order), layout.table("silver"))
    overwrite_table(dataset.to_gold(read_table(spark, layout.table("silver"))), layout.table("gold"))
    return read_table(spark, layout.table("gold"))
