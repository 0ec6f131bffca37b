"""Silver refinement: validate bronze rows and keep one row per trip_id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.functions.schema import BRONZE_COLUMNS, SILVER_COLUMNS
from triplake.operators.dedup import EARLIEST_FIRST, keep_first, keep_last
from triplake.operators.quality import valid_rows


def stamp(df: DataFrame, name: str, clock: Column | None = None) -> DataFrame:
    """Add a processing-time column (or the given clock) called name."""
    return df.withColumn(name, clock if clock is not None else F.current_timestamp())


def to_silver(bronze: DataFrame, clock: Column | None = None) -> DataFrame:
    """Batch silver: valid rows only, the earliest row per trip_id, plus silver_ingest_ts.

    Invalid rows are dropped before deduplication, so they never claim a trip_id. In a
    batch nothing is late; the streaming form applies the watermark.
    """
    first = keep_first(valid_rows(bronze.select(*BRONZE_COLUMNS)), nulls_last=False)
    return stamp(first, "silver_ingest_ts", clock).select(*SILVER_COLUMNS)


def silver_columns(bronze: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """The given columns of the silver rows, carrying only those through the shuffle.

    The survivor of a trip does not depend on which columns travel with it (rows that
    tie on the order columns are copies of one message), so a reader that needs a few
    columns need not move the raw JSON of every trip. Catalyst cannot prune inside the
    struct the survivor is chosen from, hence the explicit projection.
    """
    keep = list(dict.fromkeys(["trip_id", *EARLIEST_FIRST, *columns]))
    first = keep_first(valid_rows(bronze.select(*BRONZE_COLUMNS)).select(*keep), nulls_last=False)
    return first.select(*columns)


def update_columns(bronze: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """trip_id and the given columns of a replay batch's updates, carrying only those."""
    keep = list(dict.fromkeys(["trip_id", *EARLIEST_FIRST, *columns]))
    last = keep_last(valid_rows(bronze.select(*BRONZE_COLUMNS)).select(*keep))
    return last.select(*dict.fromkeys(["trip_id", *columns]))


def latest_valid_per_trip(bronze: DataFrame, clock: Column | None = None) -> DataFrame:
    """Updates of a replay batch: valid rows, the latest row per trip_id, stamped."""
    last = keep_last(valid_rows(bronze.select(*BRONZE_COLUMNS)))
    return stamp(last, "silver_ingest_ts", clock).select(*SILVER_COLUMNS)
