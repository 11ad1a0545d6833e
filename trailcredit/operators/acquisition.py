"""Traffic acquisition and channel reports.

Both reports group sessions by their first eligible touch. The session
summary already holds one row per session key, and a session id is unique
to its key, so counting non-NULL ids equals counting distinct ids without a
distinct aggregation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailcredit.functions.timecols import utc_date

Classifier = Callable[[Column, Column, Column], Column]


def _measures() -> list[Column]:
    return [
        F.count("session_id").alias("sessions"),
        F.sum("conversions").alias("conversions"),
        F.coalesce(F.sum("conversion_value"), F.lit(0.0)).alias("conversion_value"),
    ]


def traffic_acquisition(summary: DataFrame) -> DataFrame:
    """Sessions, conversions and revenue per first-touch source, medium,
    campaign and name. NULL is a value of its own."""
    return summary.groupBy("source", "medium", "campaign", "name").agg(*_measures())


def with_channel(df: DataFrame, classify: Classifier, use_campaign: bool = True) -> DataFrame:
    campaign = F.col("campaign") if use_campaign else F.lit(None).cast("string")
    return df.withColumn("channel", classify(F.col("source"), F.col("medium"), campaign))


def channel_report(acquisition: DataFrame, classify: Classifier) -> DataFrame:
    """Roll acquisition rows up to channels; classification runs once per
    acquisition row, not per session."""
    return (
        with_channel(acquisition, classify)
        .groupBy("channel")
        .agg(
            F.sum("sessions").alias("sessions"),
            F.sum("conversions").alias("conversions"),
            F.sum("conversion_value").alias("conversion_value"),
        )
    )


def channel_report_by_day(summary: DataFrame, classify: Classifier) -> DataFrame:
    """Channel report per UTC start date of the session."""
    return (
        with_channel(summary, classify)
        .groupBy(utc_date(F.col("start_us")).alias("session_date"), "channel")
        .agg(*_measures())
    )


def top_sources_per_channel(acquisition: DataFrame, classify: Classifier, k: int = 5) -> DataFrame:
    """The ``k`` source / medium pairs with most sessions in every channel."""
    pairs = (
        with_channel(acquisition, classify)
        .groupBy("channel", "source", "medium")
        .agg(
            F.sum("sessions").alias("sessions"),
            F.sum("conversions").alias("conversions"),
            F.sum("conversion_value").alias("conversion_value"),
        )
    )
    w = Window.partitionBy("channel").orderBy(
        F.col("sessions").desc(),
        F.col("conversions").desc(),
        F.col("source").asc_nulls_first(),
        F.col("medium").asc_nulls_first(),
    )
    return (
        pairs.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("channel", "rank", "source", "medium", "sessions", "conversions", "conversion_value")
    )
