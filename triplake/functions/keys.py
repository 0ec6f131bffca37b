"""Deterministic keys: the trip id hash and the message key of a pickup zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from triplake.functions.schema import TRIP_KEY_FIELDS

TRIP_KEY_SEPARATOR = "||"


def trip_key(fields: list[str] | None = None) -> Column:
    """Lower-case hex SHA-256 of the key fields as text, joined by '||'.

    Each field is cast to text (doubles in Java's shortest round-trip form), and a null
    field becomes empty text; concat_ws alone would skip nulls and shift fields.
    """
    parts = [F.coalesce(F.col(f).cast("string"), F.lit("")) for f in fields or TRIP_KEY_FIELDS]
    return F.sha2(F.concat_ws(TRIP_KEY_SEPARATOR, *parts), 256)


def zone_message_key(zone: Column) -> Column:
    """Message key of a pickup zone, 'pu:<zone>'; null when the zone is null."""
    return F.concat(F.lit("pu:"), zone.cast("string"))
