"""Batch medallion jobs that write and read tables: bronze, silver, gold and merges.

The silver table is partitioned by the UTC date of event_ts_parsed (event_date), so a
day can be rebuilt by overwriting one partition and date-bounded readers prune the
rest.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.functions.schema import BRONZE_COLUMNS, SILVER_COLUMNS
from triplake.functions.timestamps import utc_date
from triplake.operators.dedup import EARLIEST_FIRST, keep_first, rows_with_keys, rows_without_keys
from triplake.operators.gold import hourly_zone_demand
from triplake.operators.ingest import to_bronze
from triplake.operators.quality import rejected_rows, valid_rows
from triplake.operators.refine import latest_valid_per_trip, stamp, to_silver
from triplake.sources.tables import (
    PARSED_READ,
    PARSED_SCANS,
    SORTED_SCANS,
    append_table,
    overwrite_table,
    read_table,
    replace_partitions,
    settings,
    written_by_stream,
)
from triplake.workspace import Layout

SILVER_PARTITION = "event_date"
BRONZE_PARTITION = "kafka_date"


def with_event_date(silver: DataFrame) -> DataFrame:
    return silver.withColumn(SILVER_PARTITION, utc_date(F.col("event_ts_parsed")))


def with_kafka_date(bronze: DataFrame) -> DataFrame:
    """Bronze rows with their UTC broker date, the bronze table's partition column."""
    return bronze.withColumn(BRONZE_PARTITION, utc_date(F.col("kafka_timestamp")))


def rebalanced(df: DataFrame, column: str) -> DataFrame:
    """Cluster rows by a partition column before a partitioned write.

    Without it every task writes one file per date it holds. The rebalance shuffle lets
    adaptive execution split a large date into several advisory-size partitions and
    merge small ones, so a date becomes a few well-sized files without one task
    writing a whole day. It moves every row, so it is kept for narrow or few rows.
    """
    return df.hint("rebalance", column)


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path).select(*BRONZE_COLUMNS)


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path).select(*SILVER_COLUMNS)


def write_bronze(messages: DataFrame, path: str, clock: Column | None = None, mode: str = "append") -> None:
    """Write the bronze rows of messages, partitioned by broker date.

    A log that the cores read at once is shuffled by date before it is parsed, when it is
    half as wide, since its tasks would write many small files. A larger log stays where it
    is: it is stored about in order of broker time, so a task holds few dates. Tasks sort
    their parsed rows by date, so they read few enough to sort them in memory.
    """
    if read_at_once(messages):
        messages = rebalanced(messages.withColumn(BRONZE_PARTITION, utc_date(F.col("timestamp"))), BRONZE_PARTITION)
    with settings(messages.sparkSession, PARSED_SCANS):
        append_bronze(to_bronze(messages, clock), path, mode)


def read_at_once(messages: DataFrame) -> bool:
    """Whether messages take no more than one read of each core, by the size of their files."""
    size = messages._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size)) <= PARSED_READ * messages.sparkSession.sparkContext.defaultParallelism


def append_bronze(bronze: DataFrame, path: str, mode: str = "append") -> None:
    """Write bronze rows, each task one file per broker date it holds."""
    if mode == "overwrite":
        overwrite_table(with_kafka_date(bronze), path, partition_by=[BRONZE_PARTITION])
    else:
        append_table(with_kafka_date(bronze), path, partition_by=[BRONZE_PARTITION])


def write_silver(silver: DataFrame, path: str, mode: str = "append") -> None:
    """Write silver rows partitioned by event date.

    Choosing one row per trip has just shuffled whole rows; they are not moved again to
    gather dates. A date has at most one file per shuffle partition, however large it grows.
    """
    if mode == "overwrite":
        overwrite_table(with_event_date(silver), path, partition_by=[SILVER_PARTITION])
    else:
        append_table(with_event_date(silver), path, partition_by=[SILVER_PARTITION])


def write_refined(bronze: DataFrame, path: str, clock: Column | None = None, mode: str = "append") -> None:
    """Refine bronze rows and write them as a silver table.

    Choosing one row per trip sorts whole rows before it shuffles them, so tasks read less at a time.
    """
    with settings(bronze.sparkSession, SORTED_SCANS):
        write_silver(to_silver(bronze, clock), path, mode)


#: What Spark reports where there is no table: no folder, or one without files, or with only a stream's log.
NO_TABLE = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA", "_LEGACY_ERROR_TEMP_1134")


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        read_table(spark, path).schema
    except AnalysisException as error:
        if error.getCondition() in NO_TABLE:
            return False
        raise
    return True


def settled_silver(spark: SparkSession, path: str) -> str:
    """path, or a copy of the table there if a stream writes it.

    Batch readers see only the files that a stream's log lists, so batch changes go to a
    snapshot and leave the stream's table as it is.
    """
    if not written_by_stream(spark, path):
        return path
    snapshot = f"{path.rstrip('/')}_settled_{uuid.uuid4().hex[:12]}"
    write_silver(read_silver(spark, path), snapshot)
    return snapshot


def refine_silver(spark: SparkSession, layout: Layout, clock: Column | None = None, mode: str = "append") -> DataFrame:
    """Read the bronze table, drop invalid rows without writing them, write silver.

    In append mode onto an existing silver table the refinement is incremental and
    idempotent: only trips not yet in silver are appended (and a bronze row earlier
    than a trip's kept row replaces it), so running again on the same bronze adds
    nothing. overwrite rebuilds the table.
    """
    bronze = read_bronze(spark, layout.table("bronze"))
    if mode == "append" and table_exists(spark, layout.table("silver")):
        return append_replay(spark, layout, bronze)
    write_refined(bronze, layout.table("silver"), clock, mode)
    return read_silver(spark, layout.table("silver"))


def build_gold(spark: SparkSession, layout: Layout, silver_path: str | None = None) -> DataFrame:
    """Rewrite the hourly demand table from the silver table, or from its copy at silver_path."""
    overwrite_table(hourly_zone_demand(read_silver(spark, silver_path or layout.table("silver"))), layout.table("gold"))
    return read_table(spark, layout.table("gold"))


def medallion_refresh(spark: SparkSession, messages: DataFrame, layout: Layout) -> DataFrame:
    """Rebuild bronze, then silver from the written bronze, then gold from the written
    silver. Each table is overwritten, so a rerun on the same input leaves the same rows."""
    write_bronze(messages, layout.table("bronze"), mode="overwrite")
    refine_silver(spark, layout, mode="overwrite")
    return build_gold(spark, layout)


def quarantine(spark: SparkSession, bronze: DataFrame, path: str) -> DataFrame:
    """Append rows failing a rule, tagged with the first failed rule, to a reject table."""
    append_table(rejected_rows(bronze), path)
    return read_table(spark, path)


def merge_into_silver(spark: SparkSession, silver_path: str, updates: DataFrame, removed: DataFrame | None = None) -> str:
    """Merge updates (one silver row per trip_id) into the silver table at silver_path.

    Trips in removed, a table with a trip_id column, are taken out.

    Only the event-date partitions that gain an update or lose a row are rebuilt: their
    current rows minus the replaced and removed trip_ids, plus the updates. Finding the
    dates of those rows reads just the trip_id and event_date columns, and a join with the
    dates, few enough to be broadcast, prunes the partitions that rebuilding reads. The rebuilt
    rows overwrite just those partitions, which Spark replaces only once all new files are
    written, so they can be read meanwhile. Every other partition is untouched, so a small
    replay costs a few days of rewriting, not the whole table. When a rebuilt date would end
    up empty, dynamic overwrite could not clear it, so the merged table is written to a new
    snapshot folder instead. Returns the path now holding the merged table.
    """
    silver_path = settled_silver(spark, silver_path)
    current = read_table(spark, silver_path)
    incoming = with_event_date(updates.select(*SILVER_COLUMNS)).checkpoint()
    ids = incoming.select("trip_id")
    if removed is not None:
        ids = ids.unionByName(removed.select("trip_id")).distinct().checkpoint()
    gone_days = rows_with_keys(current.select("trip_id", SILVER_PARTITION), ids).select(SILVER_PARTITION)
    days = incoming.select(SILVER_PARTITION).unionByName(gone_days).distinct().checkpoint()
    touched = current.join(F.broadcast(days), SILVER_PARTITION, "left_semi")
    kept_days = rows_without_keys(touched.select("trip_id", SILVER_PARTITION), ids).select(SILVER_PARTITION)
    filled = kept_days.unionByName(incoming.select(SILVER_PARTITION)).distinct().checkpoint()
    if not days.join(filled, SILVER_PARTITION, "left_anti").isEmpty():
        snapshot = f"{silver_path.rstrip('/')}_merged_{uuid.uuid4().hex[:12]}"
        others = rows_without_keys(read_silver(spark, silver_path), ids)
        write_silver(others.unionByName(incoming.select(*SILVER_COLUMNS)), snapshot)
        return snapshot
    kept = rows_without_keys(touched, ids).select(*SILVER_COLUMNS, SILVER_PARTITION)
    replace_partitions(kept.unionByName(incoming), silver_path, [SILVER_PARTITION])
    return silver_path


def merge_updates(spark: SparkSession, layout: Layout, updates: DataFrame) -> DataFrame:
    """Merge updates (one row per trip_id) into the silver table, the update winning."""
    path = merge_into_silver(spark, layout.table("silver"), updates)
    return read_silver(spark, path)


def replay_updates(replay_messages: DataFrame, clock: Column | None = None) -> DataFrame:
    """Valid rows of a replay batch, the latest per trip_id."""
    return latest_valid_per_trip(to_bronze(replay_messages, clock), clock)


def append_replay(spark: SparkSession, layout: Layout, replay_bronze: DataFrame) -> DataFrame:
    """Add a replay batch to the silver table so that re-sent messages never add rows.

    The result equals silver over the original and replay messages together: the
    earliest valid row per trip_id. New trips are appended. A replay row that is earlier
    than the kept row of its trip (rare) replaces it through merge_into_silver, which
    rewrites only the event-date partitions involved. Those rows are materialised
    before the append, since they are found by reading the table being appended to.
    """
    silver_path = settled_silver(spark, layout.table("silver"))
    current = read_silver(spark, silver_path)
    incoming = keep_first(valid_rows(replay_bronze.select(*BRONZE_COLUMNS)), nulls_last=False)
    existing = current.select("trip_id", F.struct("event_ts_parsed", "kafka_partition", "kafka_offset").alias("_kept"))
    compared = incoming.join(existing, "trip_id", "left")
    new_trips = compared.where(F.col("_kept").isNull()).select(*BRONZE_COLUMNS)
    earlier = compared.where(
        F.col("_kept").isNotNull()
        & (F.struct("event_ts_parsed", "kafka_partition", "kafka_offset") < F.col("_kept"))
    ).select(*BRONZE_COLUMNS).checkpoint()
    write_silver(stamp(new_trips, "silver_ingest_ts"), silver_path)
    if not earlier.isEmpty():
        silver_path = merge_into_silver(spark, silver_path, stamp(earlier, "silver_ingest_ts").select(*SILVER_COLUMNS))
    return read_silver(spark, silver_path)


def silver_for_day(bronze: DataFrame, day: str, clock: Column | None = None) -> DataFrame:
    """Silver rows whose event_ts_parsed falls on UTC date day.

    A trip's surviving row is its earliest, so rows of later days cannot take its place and
    are left out. Rows of earlier days can, but then the trip has no row on this day: they
    take part with their order columns only, and whole rows are shuffled for this day alone.
    The choice combines map-side, which reduces a hot trip_id such as the one all keyless
    events share before the shuffle.
    """
    event_day, the_day = utc_date(F.col("event_ts_parsed")), F.to_date(F.lit(day))
    rows = valid_rows(bronze.select(*BRONZE_COLUMNS)).where(event_day <= the_day)
    whole = F.when(event_day == the_day, F.struct(*BRONZE_COLUMNS)).alias("_whole")
    first = keep_first(rows.select("trip_id", *EARLIEST_FIRST, whole), nulls_last=False)
    on_day = first.where(F.col("_whole").isNotNull()).select("_whole.*")
    return stamp(on_day, "silver_ingest_ts", clock).select(*SILVER_COLUMNS)


def backfill_day(spark: SparkSession, layout: Layout, bronze: DataFrame, day: str) -> DataFrame:
    """Rebuild one event day of the silver table, replacing only that partition.

    The recomputed rows are materialised first (the table is read while being
    rewritten). If the day comes out empty while the table still holds rows for it,
    dynamic overwrite could not clear them, so the table without that day is written to
    a new snapshot folder and read from there.
    """
    path = settled_silver(spark, layout.table("silver"))
    the_day = F.col(SILVER_PARTITION) == F.to_date(F.lit(day))
    rows = with_event_date(silver_for_day(bronze, day)).checkpoint()
    if rows.isEmpty():
        current = read_table(spark, path)
        if current.where(the_day).isEmpty():
            return read_silver(spark, path)
        snapshot = f"{path.rstrip('/')}_backfill_{uuid.uuid4().hex[:12]}"
        write_silver(current.where(~the_day).select(*SILVER_COLUMNS), snapshot)
        return read_table(spark, snapshot).where(the_day).select(*SILVER_COLUMNS)
    replace_partitions(rebalanced(rows, SILVER_PARTITION), path, [SILVER_PARTITION])
    return read_table(spark, path).where(the_day).select(*SILVER_COLUMNS)
