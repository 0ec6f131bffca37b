"""Encode trips as keyed JSON messages, the inverse of bronze parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.functions.keys import zone_message_key
from triplake.functions.schema import PAYLOAD_FIELDS


def encode_messages(trips: DataFrame, keep: tuple[str, ...] = ("trip_id",)) -> DataFrame:
    """key 'pu:<pickup zone>' and value, a JSON object of the 14 payload fields.

    Null fields are left out; NaN and Infinity are written as such, which the bronze
    parser reads back as the same doubles.
    """
    value = F.to_json(F.struct(*[F.col(f) for f in PAYLOAD_FIELDS]))
    return trips.select(*keep, zone_message_key(F.col("pu_location_id")).alias("key"), value.alias("value"))
