"""Lenient ISO-8601 time parsing and time bucketing that do not depend on the session zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

# ISO-8601 date, optionally T or space and hh:mm[:ss[.f{1,6}]] with an optional Z or
# +hh:mm / -hh:mm offset; a year alone or year-month is also accepted. Groups: year,
# month, day, hour, minute, second, fraction, offset.
ISO_TIMESTAMP_PATTERN = (
    r"^(\d{4})(?:-(\d{2})(?:-(\d{2})"
    r"(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?(Z|[+-]\d{2}:\d{2})?)?)?)?\z"
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


# A complete date-time with seconds and an explicit offset: parsed as it is.
COMPLETE_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?(?:Z|[+-]\d{2}:\d{2})\z"

# Rewrites that complete a matching string to date, T, hh:mm:ss[.f] and an offset.
_COMPLETIONS = (
    (r"^(\d{4})$", "$1-01"),
    (r"^(\d{4}-\d{2})$", "$1-01"),
    (r"^(\d{4}-\d{2}-\d{2})$", "$1T00:00"),
    (r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$", "$1T$2:00$3"),
    (r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)$", "$1Z"),
)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse ISO-8601 text to a timestamp; null for anything else.

    Matching text is first completed to a full date-time with an explicit offset (UTC
    when none is given), so the result is the same instant whatever the session time
    zone. Text that is already complete, the usual case, skips the rewriting.
    Impossible dates and times (30 February, hour 25) give null.
    """
    complete = text
    for pattern, replacement in _COMPLETIONS:
        complete = F.regexp_replace(complete, pattern, replacement)
    return F.when(text.rlike(COMPLETE_TIMESTAMP_PATTERN), F.try_to_timestamp(text)).when(
        text.rlike(ISO_TIMESTAMP_PATTERN), F.try_to_timestamp(complete)
    )


def utc_instants(df: DataFrame, name: str) -> DataFrame:
    """df with a time column that has no zone read as UTC; other times stay as they are."""
    if df.schema[name].dataType != TimestampNTZType():
        return df
    return df.withColumn(name, F.to_timestamp(F.concat(F.col(name).cast("string"), F.lit("Z"))))


def hour_start(ts: Column) -> Column:
    """The UTC hour containing ts, as a timestamp."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def _whole(micros: Column, unit: int) -> Column:
    """How many whole units lie in micros, rounded down; exact for any timestamp."""
    return ((micros - F.pmod(micros, F.lit(unit))) / unit).cast("long")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of ts."""
    return F.date_from_unix_date(_whole(F.unix_micros(ts), MICROS_PER_DAY).cast("int"))


def on_utc_date(ts: Column, day: date) -> Column:
    """Whether ts falls on the UTC date day, as bounds by which Spark skips parts of files."""
    start = F.to_timestamp(F.lit(f"{day}T00:00:00Z"))
    return (ts >= start) & (ts < start + F.expr("INTERVAL 24 HOURS"))


def utc_hour_of_day(ts: Column) -> Column:
    """The UTC hour of day of ts, 0 to 23."""
    return F.pmod(_whole(F.unix_micros(ts), MICROS_PER_HOUR), F.lit(24)).cast("int")


def seconds_between(start: Column, end: Column) -> Column:
    """end minus start in seconds, fractions kept."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS_PER_SECOND))


def iso_utc_text(ts: Column) -> Column:
    """ts as ISO-8601 text in UTC with microseconds and a +00:00 offset.

    Built from epoch microseconds, so it does not depend on the session time zone.
    """
    micros = F.unix_micros(ts)
    day = _whole(micros, MICROS_PER_DAY)
    in_day = micros - day * MICROS_PER_DAY

    def part(value: Column, width: int) -> Column:
        return F.lpad(value.cast("long").cast("string"), width, "0")

    return F.concat(
        F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd"),
        F.lit("T"),
        part(F.floor(in_day / MICROS_PER_HOUR), 2),
        F.lit(":"),
        part(F.floor(in_day / 60_000_000) % 60, 2),
        F.lit(":"),
        part(F.floor(in_day / MICROS_PER_SECOND) % 60, 2),
        F.lit("."),
        part(in_day % MICROS_PER_SECOND, 6),
        F.lit("+00:00"),
    )
