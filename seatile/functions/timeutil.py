"""UTC time expressions that do not depend on the session time zone.

Instants are handled as microseconds since the epoch, so the UTC day of a timestamp, the UTC midnight
of a date and parsed time text come out the same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

DATE_ONLY_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})$"
# Date, 'T' or space, hh:mm[:ss[.fraction]], then an optional offset.
DATE_TIME_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}):([0-9]{2})(:([0-9]{2})([.]([0-9]+))?)?"
    r"(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
)
ZERO_OFFSET_PATTERN = r"^(Z|z|[+-]00(:?00)?)$"


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight(day: Column) -> Column:
    """Midnight UTC at the start of a date, as a timestamp."""
    return F.timestamp_micros(F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY))


def utc_period(ts: Column) -> Column:
    """The UTC month of a timestamp as 'yyyy-MM'."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def parse_utc_text(text: Column) -> Column:
    """Typed time text to a UTC timestamp, or NULL when it is junk or carries a non-zero offset.

    ``yyyy-MM-dd`` alone is midnight UTC. Otherwise an ISO date-time with 'T' or a space and optional
    seconds and fraction; naive text is read as UTC, as are ``Z``, ``z`` and zero offsets.
    """
    t = F.trim(text)
    date_only = t.rlike(DATE_ONLY_PATTERN)
    date_time = t.rlike(DATE_TIME_PATTERN)

    def part(k: int) -> Column:
        return F.regexp_extract(t, DATE_TIME_PATTERN, k)

    offset = part(8)
    day_text = F.when(date_only, t).when(date_time, part(1))
    day = F.try_to_date(day_text, "yyyy-MM-dd")
    hour = F.when(date_time, part(2).cast("int")).otherwise(F.lit(0))
    minute = F.when(date_time, part(3).cast("int")).otherwise(F.lit(0))
    second = F.when(date_time & (part(5) != ""), part(5).cast("int")).otherwise(F.lit(0))
    fraction = F.when(
        date_time & (part(7) != ""), F.substring(F.rpad(part(7), 6, "0"), 1, 6).cast("long")
    ).otherwise(F.lit(0).cast("long"))
    clock_ok = (hour <= 23) & (minute <= 59) & (second <= 59)
    offset_ok = (offset == "") | offset.rlike(ZERO_OFFSET_PATTERN)
    micros = (
        F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY)
        + hour.cast("long") * F.lit(3600 * MICROS_PER_SECOND)
        + minute.cast("long") * F.lit(60 * MICROS_PER_SECOND)
        + second.cast("long") * F.lit(MICROS_PER_SECOND)
        + fraction
    )
    valid = (date_only | (date_time & clock_ok & offset_ok)) & day.isNotNull()
    return F.when(valid, F.timestamp_micros(micros))
