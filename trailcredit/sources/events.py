"""Reading the event export.

The export is one table of nested event rows with a ``yyyyMMdd`` shard
suffix in ``event_date``. It can be stored as one or more Parquet files, as a
folder partitioned by ``event_date``, or as one folder per day named
``<prefix>YYYYMMDD`` (the layout of a date-sharded warehouse export).

Window filters compare the raw ``event_date`` string with string bounds: for
eight-digit suffixes the string order is the date order, and a string range is
what Parquet row-group statistics and partition pruning can use. The parsed
date is checked as well, so malformed suffixes never slip into a window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcredit.schema import EVENTS


def to_date(value) -> dt.date:
    """Accept a ``date`` or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read the event export with the declared nested schema.

    Declaring the schema keeps every reader on the same types and avoids
    schema inference over thousands of files on a cluster. A declared column
    that the export lacks raises an error instead of reading as NULL.
    """
    require_columns(spark, path, EVENTS.fieldNames())
    return spark.read.schema(EVENTS).parquet(path)


def require_columns(spark: SparkSession, path: str, names: list[str]) -> None:
    """Raise ``ValueError`` when the export at ``path`` lacks one of ``names``; reads one footer."""
    missing = sorted(set(names) - set(spark.read.parquet(path).columns))
    if missing:
        raise ValueError(f"{path} lacks the event columns {', '.join(missing)}")


def read_sharded_events(
    spark: SparkSession,
    root: str,
    prefix: str = "events_",
    first: dt.date | str | None = None,
    last: dt.date | str | None = None,
) -> DataFrame:
    """Read ``<root>/<prefix>YYYYMMDD`` day folders as one table.

    The shard suffix is taken from each file's path into ``event_date``. When
    ``first`` and ``last`` are given only those days are listed, so no other
    shard is even opened.
    """
    if first is not None and last is not None:
        lo, hi = to_date(first), to_date(last)
        days = [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]
        if not days:
            raise ValueError("empty shard range")
        pattern = "{" + ",".join(d.strftime("%Y%m%d") for d in days) + "}"
        path = f"{root.rstrip('/')}/{prefix}{pattern}"
    else:
        path = f"{root.rstrip('/')}/{prefix}*"
    schema_wo_date = EVENTS.fieldNames()[1:]
    require_columns(spark, path, schema_wo_date)
    df = spark.read.schema(EVENTS).parquet(path)
    suffix = F.regexp_extract(F.col("_metadata.file_path"), prefix + r"(\d{8})", 1)
    return df.select(suffix.alias("event_date"), *schema_wo_date)


def with_shard_date(events: DataFrame) -> DataFrame:
    """Expose the shard suffix as a ``shard_date`` date column."""
    return events.withColumn("shard_date", shard_date_col())


def shard_date_col() -> Column:
    return F.try_to_date(F.col("event_date"), "yyyyMMdd")


def window_bounds(as_of, days: int) -> tuple[dt.date, dt.date]:
    """First and last shard day of a trailing window that excludes ``as_of``."""
    end = to_date(as_of)
    return end - dt.timedelta(days=days), end - dt.timedelta(days=1)


def date_window(events: DataFrame, as_of, days: int) -> DataFrame:
    """Keep shards from ``as_of - days`` to ``as_of - 1``, both inclusive.

    Selection is by shard suffix only, never by event time.
    """
    lo, hi = window_bounds(as_of, days)
    lo_s, hi_s = lo.strftime("%Y%m%d"), hi.strftime("%Y%m%d")
    return events.where(
        F.col("event_date").between(F.lit(lo_s), F.lit(hi_s))
        & shard_date_col().between(F.lit(lo), F.lit(hi))
    )


def shards_before(events: DataFrame, as_of) -> DataFrame:
    """Keep every shard of a day before ``as_of``."""
    end = to_date(as_of)
    return events.where((F.col("event_date") < F.lit(end.strftime("%Y%m%d"))) & (shard_date_col() < F.lit(end)))
