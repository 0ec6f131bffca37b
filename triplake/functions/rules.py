"""The eight validity rules of a silver trip, as named never-null boolean columns.

A row reaches silver only when every rule holds. Each rule reads only its own columns,
so rules can be applied one at a time to partial schemas. NaN and +Infinity count as
at least 0, because Spark orders NaN above every number.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    order: int
    name: str
    columns: tuple[str, ...]

    @property
    def flag_name(self) -> str:
        return f"rule_{self.name}"

    def holds(self) -> Column:
        """True when the rule holds; never null."""
        return _PREDICATES[self.name]()


def _null_or_at_least_zero(name: str) -> Column:
    return F.coalesce(F.col(name).isNull() | (F.col(name) >= 0), F.lit(True))


_PREDICATES = {
    "parse_ok": lambda: F.coalesce(F.col("parse_ok"), F.lit(False)),
    "event_ts_parsed": lambda: F.col("event_ts_parsed").isNotNull(),
    "pickup_before_dropoff": lambda: F.coalesce(
        F.col("pickup_ts_parsed").isNull()
        | F.col("dropoff_ts_parsed").isNull()
        | (F.col("pickup_ts_parsed") <= F.col("dropoff_ts_parsed")),
        F.lit(True),
    ),
    "fare_nonnegative": lambda: _null_or_at_least_zero("fare_amount"),
    "tip_nonnegative": lambda: _null_or_at_least_zero("tip_amount"),
    "total_nonnegative": lambda: _null_or_at_least_zero("total_amount"),
    "distance_nonnegative": lambda: _null_or_at_least_zero("trip_distance"),
    "passengers_positive": lambda: F.coalesce(
        F.col("passenger_count").isNull() | (F.col("passenger_count") > 0), F.lit(True)
    ),
}

# The rules in the order they are checked; the first failing one names a rejected row.
TRIP_RULES: tuple[Rule, ...] = (
    Rule(1, "parse_ok", ("parse_ok",)),
    Rule(2, "event_ts_parsed", ("event_ts_parsed",)),
    Rule(3, "pickup_before_dropoff", ("pickup_ts_parsed", "dropoff_ts_parsed")),
    Rule(4, "fare_nonnegative", ("fare_amount",)),
    Rule(5, "tip_nonnegative", ("tip_amount",)),
    Rule(6, "total_nonnegative", ("total_amount",)),
    Rule(7, "distance_nonnegative", ("trip_distance",)),
    Rule(8, "passengers_positive", ("passenger_count",)),
)


def rule_by_name(name: str) -> Rule:
    for rule in TRIP_RULES:
        if rule.name == name:
            return rule
    raise KeyError(name)


def all_hold(rules: tuple[Rule, ...] = TRIP_RULES) -> Column:
    """True when every rule holds."""
    return reduce(lambda a, b: a & b, [r.holds() for r in rules])


def first_failed(rules: tuple[Rule, ...] = TRIP_RULES) -> Column:
    """Name of the first failing rule, or null when all hold."""
    expr = None
    for rule in rules:
        cond = ~rule.holds()
        expr = F.when(cond, F.lit(rule.name)) if expr is None else expr.when(cond, F.lit(rule.name))
    return expr
