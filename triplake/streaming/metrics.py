"""Metrics that streaming queries observe beside writing their sink."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.functions.rules import TRIP_RULES
from triplake.streaming.jobs import QUALITY_METRICS


def observed_rule_counts(reports: DataFrame) -> DataFrame:
    """Per micro-batch and rule: rows failing the rule and rows failing it first.

    Takes the stored reports of the bronze query, whose batches carry 16 counters each.
    """
    counts = F.col("observedMetrics")[QUALITY_METRICS]
    rules = F.array(
        *(
            F.struct(
                F.lit(r.order).alias("rule_order"),
                F.lit(r.name).alias("rule"),
                counts[f"failed_{r.order}"].alias("failed_rows"),
                counts[f"first_{r.order}"].alias("first_failed_rows"),
            )
            for r in TRIP_RULES
        )
    )
    return reports.where(counts.isNotNull()).select(F.col("batchId").alias("batch_id"), F.inline(rules))
