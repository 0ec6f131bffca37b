"""Validity rules applied to bronze rows: flags, the silver filter, rejects and reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake.functions.rules import TRIP_RULES, Rule, all_hold, first_failed
from triplake.functions.schema import MESSAGE_ID
from triplake.functions.timestamps import utc_date
from triplake.operators.dedup import EARLIEST_FIRST, keep_first


def rule_flags(bronze: DataFrame, rules: tuple[Rule, ...] = TRIP_RULES) -> DataFrame:
    """One never-null boolean per rule, true when it holds, with the message identity."""
    return bronze.select(*MESSAGE_ID, *[r.holds().alias(r.flag_name) for r in rules])


def valid_rows(bronze: DataFrame, rules: tuple[Rule, ...] = TRIP_RULES) -> DataFrame:
    """Rows passing every rule; the rest are dropped. Rules are plain column predicates,
    so Catalyst can push them towards the scan."""
    return bronze.where(all_hold(rules))


def rejected_rows(bronze: DataFrame, rules: tuple[Rule, ...] = TRIP_RULES) -> DataFrame:
    """Rows failing at least one rule, tagged with failed_rule, the first one in order."""
    return bronze.withColumn("failed_rule", first_failed(rules)).where(F.col("failed_rule").isNotNull())


def rule_failure_counts(rules: tuple[Rule, ...] = TRIP_RULES) -> list[Column]:
    """Aggregate expressions: per rule, rows failing it alone and rows failing it first."""
    first = first_failed(rules)
    exprs = []
    for r in rules:
        exprs.append(F.count_if(~r.holds()).alias(f"failed_{r.order}"))
        exprs.append(F.count_if(first == F.lit(r.name)).alias(f"first_{r.order}"))
    return exprs


def counts_to_report(counts: DataFrame, rules: tuple[Rule, ...] = TRIP_RULES) -> DataFrame:
    """Turn the one-row output of rule_failure_counts into one row per rule."""
    entries = F.array(
        *[
            F.struct(
                F.lit(r.order).alias("rule_order"),
                F.lit(r.name).alias("rule"),
                F.coalesce(F.col(f"failed_{r.order}"), F.lit(0)).cast("long").alias("failed_rows"),
                F.coalesce(F.col(f"first_{r.order}"), F.lit(0)).cast("long").alias("first_failed_rows"),
            )
            for r in rules
        ]
    )
    return counts.select(F.inline(entries))


def quality_report(bronze: DataFrame, rules: tuple[Rule, ...] = TRIP_RULES) -> DataFrame:
    """Per rule, how many rows fail it and how many fail it first, in one pass.

    A global aggregate: every task reduces its rows to 16 counters before the single
    small exchange, so it scales with the input and never skews.
    """
    return counts_to_report(bronze.agg(*rule_failure_counts(rules)), rules)


def daily_quality_trend(bronze: DataFrame, rules: tuple[Rule, ...] = TRIP_RULES) -> DataFrame:
    """Per UTC broker date: messages, valid rows, and rows whose first failing rule is
    each rule (one column per rule, first_<rule>), to watch data quality drift.

    One grouped aggregate of conditional counts; a busy day is reduced map-side.
    """
    first = first_failed(rules)
    counts = [F.count_if(first == F.lit(r.name)).alias(f"first_{r.name}") for r in rules]
    return bronze.groupBy(utc_date(F.col("kafka_timestamp")).alias("broker_date")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(first.isNull()).alias("valid_rows"), *counts
    )


def _log_likelihood(rows: Column, failed: Column) -> Column:
    """Log likelihood of this many failures at the rate they show."""

    def part(n: Column) -> Column:
        return F.when(n > 0, n * F.ln(n / rows)).otherwise(0.0)

    return part(failed) + part(rows - failed)


def quality_shift(bronze: DataFrame, rules: tuple[Rule, ...] = TRIP_RULES) -> DataFrame:
    """Per rule, the broker date from which its failure rate differs most from the dates before.

    score is the likelihood-ratio statistic of two rates against one: near 0 for a steady
    rate, large for a lasting shift. The earliest date wins a tie. Rules that all rows pass
    or all rows fail are left out. The log is read once and reduced to a row per date.
    """
    failed = F.array(*(F.struct(F.lit(r.name).alias("rule"), F.count_if(~r.holds()).alias("failed")) for r in rules))
    daily = bronze.groupBy(utc_date(F.col("kafka_timestamp")).alias("shift_date")).agg(F.count(F.lit(1)).alias("rows"), failed.alias("rules"))
    by_rule = Window.partitionBy("rule")
    earlier = by_rule.orderBy("shift_date").rowsBetween(Window.unboundedPreceding, -1)
    counts = daily.select("shift_date", "rows", F.inline("rules")).select(
        "rule",
        "shift_date",
        *(F.sum(c).over(earlier).alias(f"{c}_before") for c in ("rows", "failed")),
        *(F.sum(c).over(by_rule).alias(f"{c}_all") for c in ("rows", "failed")),
    )
    split = counts.where("rows_before > 0 and failed_all between 1 and rows_all - 1")
    rows_after, failed_after = (F.col(f"{c}_all") - F.col(f"{c}_before") for c in ("rows", "failed"))
    two = _log_likelihood(F.col("rows_before"), F.col("failed_before")) + _log_likelihood(rows_after, failed_after)
    found = F.struct(
        (2 * (two - _log_likelihood(F.col("rows_all"), F.col("failed_all")))).alias("score"),
        (-F.unix_date("shift_date")).alias("earliest"),
        "shift_date",
        (F.col("failed_before") / F.col("rows_before")).alias("rate_before"),
        (failed_after / rows_after).alias("rate_after"),
    )
    best = split.groupBy("rule").agg(F.max(found).alias("best"))
    return best.select("rule", *(F.col(f"best.{c}") for c in ("shift_date", "rate_before", "rate_after", "score")))


def message_fates(bronze: DataFrame, rules: tuple[Rule, ...] = TRIP_RULES) -> DataFrame:
    """What became of every message in silver: kept, a repeat of which kept message, or rejected by which rule.

    Copies of a message are one. Only the columns that decide are carried, and they are
    stored once, as the rows meet the kept one of their trip.
    """
    rows = bronze.select(*MESSAGE_ID, "trip_id", "event_ts_parsed", first_failed(rules).alias("failed_rule")).distinct().checkpoint()
    kept = keep_first(rows.where("failed_rule is null").select("trip_id", *EARLIEST_FIRST), nulls_last=False)
    kept = kept.select(F.col("trip_id").alias("kept_trip"), F.col("kafka_partition").alias("kept_partition"), F.col("kafka_offset").alias("kept_offset"))
    traced = rows.join(kept, F.col("failed_rule").isNull() & (F.col("trip_id") == F.col("kept_trip")), "left")
    itself = (F.col("kafka_partition") == F.col("kept_partition")) & (F.col("kafka_offset") == F.col("kept_offset"))
    fate = F.when(F.col("failed_rule").isNotNull(), "rejected").when(itself, "kept").otherwise("repeat")
    return traced.select(*MESSAGE_ID, "trip_id", fate.alias("fate"), "failed_rule", "kept_partition", "kept_offset")
