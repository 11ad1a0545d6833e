"""Time conversions on epoch microseconds that do not depend on the
session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def utc_day_number(micros: Column) -> Column:
    """Days since 1970-01-01 of an instant, in UTC."""
    return F.floor(micros / F.lit(MICROS_PER_DAY))


def utc_date(micros: Column) -> Column:
    """UTC calendar date of an instant given in epoch microseconds."""
    return F.date_from_unix_date(utc_day_number(micros).cast("int"))


def local_date(micros: Column, offset_hours: int) -> Column:
    """Calendar date at a fixed UTC offset, e.g. -5 for the property's day."""
    shifted = micros + F.lit(offset_hours * MICROS_PER_HOUR)
    return utc_date(shifted)


def utc_civil(micros: Column) -> Column:
    """UTC wall-clock time of an instant, as ``timestamp_ntz``."""
    return F.timestamp_add(
        "MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    )


def whole_hours(later: Column, earlier: Column) -> Column:
    """Whole hours elapsed between two epoch-microsecond instants (floor)."""
    return F.floor((later - earlier) / F.lit(MICROS_PER_HOUR)).cast("long")
