"""JSON payload parsing against the trip schema, and discovery of top-level field names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StructType

from triplake.functions.schema import PAYLOAD_SCHEMA

#: Texts that stand for numbers JSON cannot write.
NON_FINITE = ("NaN", "+NaN", "-NaN", "Infinity", "+Infinity", "-Infinity", "INF", "+INF", "-INF")
#: Field added to a parsed struct: the text, if it needed care, else null.
DAMAGED = "damaged_text"
#: A text field that every parsed schema has.
_MARKED = "event_id"


def parse_payload(text: Column, schema: StructType = PAYLOAD_SCHEMA) -> Column:
    """Parse JSON text into the trip payload struct, or another with an event_id, without ever failing.

    Null or blank text gives a null struct; text that is not one JSON object gives a
    struct of nulls. A field of the wrong JSON type is null while the others survive, and of
    a repeated name the last value counts.

    Nearly all texts are plain: no value is lost in parsing, and the first closing brace is
    the last character, so nothing can follow the object. Only the others are parsed again,
    with care; they are also returned, as the struct's last field DAMAGED, which is null else.
    """
    parsed = F.from_json(text, f"{schema.simpleString()[:-1]},{DAMAGED}:string>", {"columnNameOfCorruptRecord": DAMAGED})
    ends_once = F.instr(text, "}") == F.length(text)

    def checked(row: Column) -> Column:
        return F.when(ends_once & row[DAMAGED].isNull(), row).otherwise(_careful_parse(text, schema))

    return F.when(F.trim(text) != "", F.transform(F.array(parsed), checked)[0])


def _careful_parse(text: Column, schema: StructType) -> Column:
    """text as one JSON object; a field is null unless the last value of its name has the right type.

    The parser keeps an earlier value if the last one does not fit, so the last is also read
    as a variant, which takes any type.
    """
    numbers = [f for f in schema.fields if isinstance(f.dataType, NumericType)]
    any_type = "".join(f",{f.name}:variant" for f in numbers)
    both = F.struct(
        _whole_object(text, schema.simpleString()).alias("typed"),
        _whole_object(text, f"struct<{_MARKED}:string{any_type}>").alias("last"),
    )

    def masked(pair: Column) -> Column:
        fields = {f.name: pair["typed"][f.name] for f in schema.fields}
        fields |= {f.name: F.when(_fits(pair["last"][f.name], f.dataType), fields[f.name]) for f in numbers}
        return F.struct(*(value.alias(name) for name, value in fields.items()), text.alias(DAMAGED))

    return F.transform(F.array(both), masked)[0]


def _fits(value: Column, kind: DataType) -> Column:
    """Whether a number column of this type takes the variant value."""
    found = F.schema_of_variant(value)
    if isinstance(kind, (DoubleType, FloatType)):
        special = (found == "STRING") & F.try_variant_get(value, "$", "string").isin(*NON_FINITE)
        return found.isin("BIGINT", "DOUBLE", "FLOAT") | found.startswith("DECIMAL") | special
    return (found == "BIGINT") & F.try_variant_get(value, "$", kind.simpleString()).isNotNull()


def top_level_fields(text: Column) -> Column:
    """Map of top-level field name to its last value's JSON text (null for JSON null).

    Null when the text is not one complete JSON object. NaN and Infinity are accepted,
    as in parse_payload.
    """

    def last_values(fields: Column) -> Column:
        names = F.map_keys(fields)
        last = F.filter(F.map_entries(fields), lambda e, i: F.array_position(F.slice(names, i + 2, F.size(names)), e["key"]) == 0)
        return F.when(F.size(F.array_distinct(names)) == F.size(names), fields).otherwise(F.map_from_entries(last))

    return F.transform(F.array(_whole_object(text, "map<string,string>")), last_values)[0]


def _whole_object(text: Column, kind: str) -> Column:
    """text as one JSON object; nulls if anything follows it.

    The parser stops at the end of the first value, so the text is read as the first of
    two array elements, and the second, a marker, must be found in its place.
    """
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_MARKED}":"end"}}]')), f"array<{kind}>")

    def first(found: Column) -> Column:
        return F.when((F.size(found) == 2) & (found[1][_MARKED] == "end"), found[0])

    return F.when(F.trim(text) != "", F.coalesce(F.transform(F.array(pair), first)[0], F.from_json(F.lit("?"), kind)))
