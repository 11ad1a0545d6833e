"""Keeping the event export as one stored shard per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcredit.plans.web import AS_OF, DAYS
from trailcredit.sources.events import window_bounds
from trailcredit.sources.sinks import run_target, write_partitioned
from trailcredit.sources.tables import table_path

PREFIX = "events_"


def store_day_shards(events: DataFrame, target: str) -> None:
    """Write every row, unchanged, to the folder of its day.

    Only the days in ``events`` are replaced. Rows are dealt out by day, and adaptive
    execution splits a day that is too large for one task.
    """
    named = events.withColumn("shard", F.concat(F.lit(PREFIX), "event_date"))
    write_partitioned(named.hint("rebalance", "shard"), target, "shard")


def read_day_shards(spark: SparkSession, target: str, as_of, days: int) -> DataFrame:
    """The shards of the ``days`` days before ``as_of``; files of other days are not opened."""
    lo, hi = window_bounds(as_of, days)
    day = F.try_to_date(F.substring("shard", len(PREFIX) + 1, 2**31 - 1), "yyyyMMdd")
    return spark.read.parquet(target).withColumn("shard_date", day).where(
        F.col("shard").between(f"{PREFIX}{lo:%Y%m%d}", f"{PREFIX}{hi:%Y%m%d}") & day.between(F.lit(lo), F.lit(hi))
    )


def event_day_shards(spark: SparkSession, root: str, as_of=AS_OF, days: int = DAYS, target: str | None = None) -> DataFrame:
    """Store the event export by day and report the rows and times of the shards in a trailing window."""
    target = target or run_target(spark, "trailcredit/event_day_shards", root)
    store_day_shards(spark.read.parquet(table_path(root, "web_events")), target)
    return read_day_shards(spark, target, as_of, days).groupBy("shard", "shard_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.timestamp_micros(F.min("event_timestamp")).alias("first_event"),
        F.timestamp_micros(F.max("event_timestamp")).alias("last_event"),
    )
