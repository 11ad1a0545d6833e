"""Conversion paths: the sessions a visitor had before each conversion.

A journey is a session with a conversion. Its steps are the same visitor's
sessions that start from ``lookback`` days before it up to it, both ends
inclusive, the journey itself included. A later conversion does not reset
the path, so one session can be a step of several journeys.

The lookback is a range join. Joining on the visitor alone would send all of
a heavy visitor's sessions to one task and compare them with each of its
conversions there. Instead each session is keyed by its UTC day, and each
journey is repeated once for every day its lookback touches (31 days for a
30-day lookback). The equi-join then runs on ``(visitor, day)``, which
spreads a heavy visitor over as many tasks as it has active days, and the
exact time bounds are a residual filter. Journeys are few next to sessions,
so the repetition costs little; adaptive skew handling can split any hot
``(visitor, day)`` further since the join is inner.

Visitors with a NULL id match nobody: their journeys have only themselves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailcredit.functions.timecols import (
    MICROS_PER_DAY,
    utc_civil,
    utc_date,
    utc_day_number,
    whole_hours,
)
from trailcredit.operators.acquisition import Classifier
from trailcredit.sources.events import to_date

SEPARATOR = " > "


def source_medium_state(source: Column, medium: Column, campaign: Column) -> Column:
    """``source / medium`` of a first touch, ``(none)`` for a NULL part."""
    del campaign
    return F.concat(
        F.coalesce(source, F.lit("(none)")), F.lit(" / "), F.coalesce(medium, F.lit("(none)"))
    )


def session_channels(summary: DataFrame, classify: Classifier, use_campaign: bool = False) -> DataFrame:
    """Every session with the channel of its first eligible touch.

    Paths classify with the campaign left NULL unless ``use_campaign``.
    ``classify`` can be any labelling of ``(source, medium, campaign)``,
    e.g. ``source_medium_state`` for a fine-grained chain.
    """
    campaign = F.col("campaign") if use_campaign else F.lit(None).cast("string")
    return summary.select(
        "ga_client_id",
        "session_id",
        "start_us",
        "session_start",
        classify(F.col("source"), F.col("medium"), campaign).alias("channel"),
        "conversions",
        "conversion_value",
    )


def journeys(channels: DataFrame, as_of, period: int | None) -> DataFrame:
    """Converting sessions whose UTC start date is within ``period`` days;
    every converting session when ``period`` is None."""
    if period is None:
        return channels.where(F.col("conversions") > 0)
    lo = to_date(as_of) - dt.timedelta(days=period)
    return channels.where(
        (F.col("conversions") > 0) & (utc_date(F.col("start_us")) >= F.lit(lo))
    )


def journey_step_pairs(channels: DataFrame, journey_rows: DataFrame, lookback: int) -> DataFrame:
    """One row per (journey, step) pair inside the lookback."""
    window_us = lookback * MICROS_PER_DAY
    j = journey_rows.select(
        F.col("ga_client_id"),
        F.col("session_id").alias("journey_id"),
        F.col("start_us").alias("j_start_us"),
        F.col("conversions").alias("conversions_in_session"),
        F.col("conversion_value"),
    )
    known = j.where(F.col("ga_client_id").isNotNull()).withColumn(
        "day",
        F.explode(
            F.sequence(
                utc_day_number(F.col("j_start_us") - F.lit(window_us)),
                utc_day_number(F.col("j_start_us")),
            )
        ),
    )
    steps = channels.where(F.col("ga_client_id").isNotNull()).select(
        "ga_client_id",
        F.col("session_id").alias("step_session_id"),
        F.col("start_us").alias("step_start_us"),
        F.col("channel"),
        utc_day_number(F.col("start_us")).alias("day"),
    )
    pairs = known.join(steps, on=["ga_client_id", "day"], how="inner").where(
        F.col("step_start_us").between(
            F.col("j_start_us") - F.lit(window_us), F.col("j_start_us")
        )
    )
    anonymous = (
        journey_rows.where(F.col("ga_client_id").isNull())
        .select(
            F.col("ga_client_id"),
            F.col("session_id").alias("journey_id"),
            F.col("start_us").alias("j_start_us"),
            F.col("conversions").alias("conversions_in_session"),
            F.col("conversion_value"),
            F.col("session_id").alias("step_session_id"),
            F.col("start_us").alias("step_start_us"),
            F.col("channel"),
        )
    )
    cols = [
        "ga_client_id",
        "journey_id",
        "j_start_us",
        "conversions_in_session",
        "conversion_value",
        "step_session_id",
        "step_start_us",
        "channel",
    ]
    return pairs.select(*cols).unionByName(anonymous.select(*cols)).withColumn(
        "is_journey", F.col("step_session_id").eqNullSafe(F.col("journey_id"))
    ).withColumn("hours", whole_hours(F.col("j_start_us"), F.col("step_start_us")))


def last_session_pairs(channels: DataFrame, lookback: int) -> DataFrame:
    """The (journey, step) pairs of visitors who never converted.

    Their journey is the last session, however old, with the sessions in the
    lookback before it. One journey a visitor makes this a join on the visitor, without the days.
    Events without a visitor id belong to nobody in particular and are left out.
    """
    last = F.max(F.struct("start_us", "session_id", "conversion_value"))
    journey = (
        channels.where(F.col("ga_client_id").isNotNull())
        .groupBy("ga_client_id")
        .agg(last.alias("last"), F.max("conversions").alias("conversions_in_session"))
        .where("conversions_in_session = 0")
        .select(
            "ga_client_id",
            F.col("last.session_id").alias("journey_id"),
            F.col("last.start_us").alias("j_start_us"),
            "conversions_in_session",
            F.col("last.conversion_value").alias("conversion_value"),
        )
    )
    steps = channels.select(
        "ga_client_id", F.col("session_id").alias("step_session_id"), F.col("start_us").alias("step_start_us"), "channel"
    )
    return (
        journey.join(steps, "ga_client_id")
        .where(F.col("step_start_us") >= F.col("j_start_us") - F.lit(lookback * MICROS_PER_DAY))
        .withColumn("is_journey", F.col("step_session_id").eqNullSafe(F.col("journey_id")))
        .withColumn("hours", whole_hours(F.col("j_start_us"), F.col("step_start_us")))
    )


def _step_struct() -> Column:
    # Field order is the path order: start, then the journey last, then id.
    return F.struct(
        F.col("step_start_us").alias("start_us"),
        F.col("is_journey").alias("is_journey"),
        F.col("step_session_id").alias("session_id"),
        F.col("channel").alias("channel"),
        F.col("hours").alias("hours"),
    )


def ordered_paths(pairs: DataFrame) -> DataFrame:
    """Group the pairs by journey into one sorted array of steps."""
    return pairs.groupBy("ga_client_id", "journey_id").agg(
        F.max("j_start_us").alias("j_start_us"),
        F.max("conversions_in_session").alias("conversions_in_session"),
        F.max("conversion_value").alias("conversion_value"),
        F.sort_array(F.collect_list(_step_struct())).alias("steps"),
    )


def path_table(paths: DataFrame, with_starts: bool = False) -> DataFrame:
    """Render the path table: channels and hours joined by `` > ``."""
    cols = [
        "ga_client_id",
        "journey_id",
        utc_date(F.col("j_start_us")).alias("conversion_date"),
        F.timestamp_micros("j_start_us").alias("conversion_timestamp"),
        F.array_join(F.transform("steps", lambda s: s["channel"]), SEPARATOR).alias("path_channels"),
        F.array_join(
            F.transform("steps", lambda s: s["hours"].cast("string")), SEPARATOR
        ).alias("path_timestamps"),
        F.lit(True).alias("conversion"),
        "conversions_in_session",
        "conversion_value",
    ]
    if with_starts:
        cols.append(
            F.array_join(
                F.transform(
                    "steps",
                    lambda s: F.date_format(utc_civil(s["start_us"]), "yyyy-MM-dd HH:mm:ss.SSSSSS"),
                ),
                SEPARATOR,
            ).alias("path_starts")
        )
    return paths.select(*cols)


def path_arrays(paths: DataFrame) -> DataFrame:
    """Journeys with aligned ``path_channels`` and ``path_hours`` arrays."""
    return paths.select(
        "ga_client_id",
        "journey_id",
        utc_date(F.col("j_start_us")).alias("conversion_date"),
        F.timestamp_micros("j_start_us").alias("conversion_timestamp"),
        F.transform("steps", lambda s: s["channel"]).alias("path_channels"),
        F.transform("steps", lambda s: s["hours"]).alias("path_hours"),
        F.lit(True).alias("conversion"),
        "conversions_in_session",
        "conversion_value",
    )


def split_paths(table: DataFrame) -> DataFrame:
    """The path table with its joined steps as arrays again."""
    return table.withColumns({
        "path_channels": F.split("path_channels", SEPARATOR),
        "path_hours": F.split("path_timestamps", SEPARATOR).cast("array<bigint>"),
    }).drop("path_timestamps")


def step_rows(paths: DataFrame) -> DataFrame:
    """One row per (journey, step) with its 1-based index in the path."""
    return paths.select(
        "ga_client_id", "journey_id", F.posexplode("steps").alias("pos", "s")
    ).select(
        "ga_client_id",
        "journey_id",
        (F.col("pos") + 1).cast("int").alias("step_index"),
        F.col("s.session_id").alias("step_session_id"),
        F.timestamp_micros(F.col("s.start_us")).alias("step_start"),
        F.col("s.channel").alias("channel"),
        F.col("s.hours").alias("hours"),
    )


def conversion_paths(channels: DataFrame, as_of, period: int | None = 90, lookback: int = 30) -> DataFrame:
    """Sorted step arrays per journey (input to rendering and attribution)."""
    return ordered_paths(journey_step_pairs(channels, journeys(channels, as_of, period), lookback))
