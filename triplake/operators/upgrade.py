"""Add payload fields that a newer producer sends to tables made before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from triplake.functions.json_fields import parse_payload

#: Fields of newer messages and their types.
ADDED_FIELDS = {"congestion_surcharge": "double", "airport_fee": "double", "store_and_fwd_flag": "string"}


def with_added_fields(rows: DataFrame, fields: dict[str, str] = ADDED_FIELDS) -> DataFrame:
    """rows of bronze or silver with the fields read from their own raw_json, null where it lacks them.

    Everything else stays as it is. Fields already there are read again, so a second
    upgrade changes nothing, and new bronze rows take the same step before they are stored.
    """
    schema = StructType().add("event_id", "string")
    for name, kind in fields.items():
        schema = schema.add(name, kind)
    parsed = F.transform(
        F.array(parse_payload(F.col("raw_json"), schema)),
        lambda found: F.struct(*(found[name].alias(name) for name in fields)),
    )
    old = [name for name in rows.columns if name not in fields]
    return rows.select(*old, F.inline(parsed))
