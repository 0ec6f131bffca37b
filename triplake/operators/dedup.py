"""Keyed deduplication and merging: one row per key, chosen by an explicit order.

Choosing the survivor with min/max over a struct (order columns first, then the whole
row) is an aggregate, so Spark combines map-side before the shuffle. A key held by a
third of all rows (every keyless event shares one trip_id) is reduced to one row per
task before it moves, unlike a row_number window that would send all of them to one
task. Ties on the order columns fall to the full row, which makes the choice
deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Survivor order among rows of one trip: event time, then partition, then offset.
EARLIEST_FIRST = ("event_ts_parsed", "kafka_partition", "kafka_offset")


def _order_struct(df: DataFrame, order: tuple[str, ...], nulls_last: bool) -> Column:
    fields = []
    for i, name in enumerate(order):
        if nulls_last:
            fields.append(F.col(name).isNull().alias(f"_n{i}"))
        fields.append(F.col(name).alias(f"_o{i}"))
    fields.append(F.struct(*[F.col(c) for c in df.columns]).alias("_row"))
    return F.struct(*fields)


def keep_first(
    df: DataFrame,
    keys: list[str] | tuple[str, ...] = ("trip_id",),
    order: tuple[str, ...] = EARLIEST_FIRST,
    nulls_last: bool = True,
) -> DataFrame:
    """One whole row per key: the smallest by order, nulls in an order column last."""
    best = F.min(_order_struct(df, order, nulls_last)).alias("_best")
    return df.groupBy(*keys).agg(best).select("_best._row.*")


def keep_last(
    df: DataFrame,
    keys: list[str] | tuple[str, ...] = ("trip_id",),
    order: tuple[str, ...] = EARLIEST_FIRST,
) -> DataFrame:
    """One whole row per key: the largest by order (nulls sort below values)."""
    best = F.max(_order_struct(df, order, nulls_last=False)).alias("_best")
    return df.groupBy(*keys).agg(best).select("_best._row.*")


def upsert(target: DataFrame, updates: DataFrame, key: str = "trip_id") -> DataFrame:
    """Merge updates into target by key, the update row winning.

    updates must hold at most one row per key. Target rows without an update are kept
    untouched. The anti join reads only the update keys; when they are small, adaptive
    execution turns it into a broadcast join after measuring them, so the large target
    is not shuffled.
    """
    kept = target.join(updates.select(key), on=key, how="left_anti")
    return kept.unionByName(updates.select(*target.columns))


def rows_with_keys(df: DataFrame, keys: DataFrame, key: str = "trip_id") -> DataFrame:
    """Rows of df whose key occurs in keys, a table much smaller than df."""
    return _alike(df, keys, key, "left_semi").join(keys.select(key), key, "left_semi").select(*df.columns)


def rows_without_keys(df: DataFrame, keys: DataFrame, key: str = "trip_id") -> DataFrame:
    """Rows of df whose key does not occur in keys, a table much smaller than df.

    A plain anti join shuffles all of df once keys outgrow Spark's limit for broadcasts.
    Here only 8-byte hashes of the keys are broadcast; rows with another hash stay where
    they are, and the few others are compared by the key itself. df is read twice for it.
    """
    others = _alike(df, keys, key, "left_anti")
    return others.unionByName(_alike(df, keys, key, "left_semi").join(keys.select(key), key, "left_anti")).select(*df.columns)


def _alike(df: DataFrame, keys: DataFrame, key: str, how: str) -> DataFrame:
    hashes = keys.select(F.xxhash64(key).alias("_hash")).distinct()
    return df.withColumn("_hash", F.xxhash64(key)).join(F.broadcast(hashes), "_hash", how).drop("_hash")
