"""Measures that start with a visitor's first session."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailcredit.functions.timecols import MICROS_PER_DAY, utc_date, whole_hours


def first_session(*ids: str) -> Column:
    """The earliest session's start and channel; ``ids`` in order break ties, NULL last."""
    order = [x for name in ids for x in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))]
    return F.min(F.struct("start_us", *order, "channel"))


def value_by_cohort(sessions: DataFrame, as_of: dt.date, windows: tuple[int, ...] = (30, 90)) -> DataFrame:
    """Persons, buyers and revenue within ``windows`` days per month and channel of the first session.

    Needs ``person_id, start_us, ga_client_id, session_id, channel, conversions, value``.
    """
    first = sessions.groupBy("person_id").agg(first_session("ga_client_id", "session_id").alias("first"), F.max("conversions").alias("most"))
    people = first.select(
        "person_id",
        F.trunc(utc_date(F.col("first.start_us")), "month").alias("cohort_month"),
        F.col("first.channel").alias("channel"),
        F.col("first.start_us").alias("first_us"),
        (F.col("most") > 0).cast("long").alias("buyers"),
    )
    columns = {f"revenue_{days}": days for days in windows}
    spent = sessions.select("person_id", "start_us", "value").join(people.drop("buyers"), "person_id").select(
        "cohort_month", "channel", F.lit(0).cast("long").alias("persons"), F.lit(0).cast("long").alias("buyers"),
        *[F.when(F.col("start_us") - F.col("first_us") < days * MICROS_PER_DAY, F.col("value")).otherwise(0.0).alias(name) for name, days in columns.items()],
    )
    counted = people.select("cohort_month", "channel", F.lit(1).cast("long").alias("persons"), "buyers", *[F.lit(0.0).alias(name) for name in columns])
    complete = {name: F.date_add(F.add_months("cohort_month", 1), days) <= F.lit(as_of) for name, days in columns.items()}
    return counted.unionByName(spent).groupBy("cohort_month", "channel").agg(*[F.sum(c).alias(c) for c in ("persons", "buyers", *columns)]).withColumns(
        {name: F.when(over, F.col(name)) for name, over in complete.items()})


def time_to_first_conversion(sessions: DataFrame, end_us: int) -> DataFrame:
    """The share of each channel's visitors that converted within so many hours of their first session.

    Visitors who have not converted by ``end_us`` may still do so: they count as at risk up to the
    hours they were watched (Kaplan-Meier estimate). Needs ``ga_client_id, session_id, start_us, channel, conversions``.
    """
    visitors = sessions.groupBy("ga_client_id").agg(
        first_session("session_id").alias("first"), F.min(F.when(F.col("conversions") > 0, F.col("start_us"))).alias("converted_us"))
    stops = visitors.select(
        F.col("first.channel").alias("channel"),
        whole_hours(F.coalesce("converted_us", F.lit(end_us)), F.col("first.start_us")).alias("hours"),
        F.col("converted_us").isNotNull().cast("long").alias("converted"),
    ).groupBy("channel", "hours").agg(F.sum("converted").alias("converted"), F.count(F.lit(1)).alias("stopped"))
    # from here on a row per channel and hour, whatever the number of visitors
    up_to, from_here = Window.partitionBy("channel").orderBy("hours"), Window.partitionBy("channel").orderBy(F.desc("hours"))
    at_risk = stops.withColumn("at_risk", F.sum("stopped").over(from_here)).where("converted > 0")
    return at_risk.select("channel", "hours", "at_risk", "converted", (1 - F.product(1 - F.col("converted") / F.col("at_risk")).over(up_to)).alias("share_converted"))


def weekly_returns(sessions: DataFrame, as_of: dt.date) -> DataFrame:
    """How many visitors of each first week and channel came back in each later week that is over by ``as_of``.

    Needs ``ga_client_id, session_id, start_us, channel``.
    """
    week = F.trunc(utc_date(F.col("start_us")), "week")
    first = sessions.groupBy("ga_client_id").agg(first_session("session_id").alias("first")).select(
        "ga_client_id", F.trunc(utc_date(F.col("first.start_us")), "week").alias("cohort_week"), F.col("first.channel").alias("channel"))
    visits = sessions.select("ga_client_id", week.alias("week")).distinct().join(first, "ga_client_id")
    later = (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    returned = visits.groupBy("cohort_week", "channel", later).agg(F.count(F.lit(1)).alias("returned"))
    cohorts = returned.where("weeks_later = 0").select("cohort_week", "channel", F.col("returned").alias("visitors"))
    last = F.floor(F.datediff(F.lit(as_of), F.col("cohort_week")) / 7).cast("int") - 1
    weeks = cohorts.where(last >= 0).select("*", F.explode(F.sequence(F.lit(0), last)).alias("weeks_later"))
    back = F.coalesce("returned", F.lit(0).cast("long"))
    return weeks.join(returned, ["cohort_week", "channel", "weeks_later"], "left").select(
        "cohort_week", "channel", "weeks_later", "visitors", back.alias("returned"), (back / F.col("visitors")).alias("share"))


def steps_reached(events: DataFrame, steps: tuple[str, ...], lookback: int) -> DataFrame:
    """``user_pseudo_id, reached``: how many of ``steps`` each visitor took in order within ``lookback`` days.

    For every event the latest start of a run of steps that it can end is known from the events before
    it, so one ordered pass finds the shortest run. Steps at the same instant count as in order.
    ``steps`` are different event names; visitors who never took the first are left out.
    """
    step = F.array_position(F.lit(list(steps)), F.col("event_name")).cast("int")
    taken = events.where(F.col("event_name").isin(*steps) & F.col("user_pseudo_id").isNotNull())
    taken = taken.select("user_pseudo_id", F.col("event_timestamp").alias("at"), step.alias("step")).distinct()
    so_far = Window.partitionBy("user_pseudo_id").orderBy("at", "step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.col("at")
    for number in range(1, len(steps) + 1):
        taken = taken.withColumn(f"start_{number}", F.max(F.when(F.col("step") == number, start)).over(so_far))
        start = F.col(f"start_{number}")
    own = F.array(*[F.col(f"start_{number}") for number in range(1, len(steps) + 1)])[F.col("step") - 1]
    in_time = F.col("at") - own <= lookback * MICROS_PER_DAY
    return taken.where(in_time).groupBy("user_pseudo_id").agg(F.max("step").alias("reached"))


def funnel(reached: DataFrame, sessions: DataFrame, steps: tuple[str, ...]) -> DataFrame:
    """Visitors at each step per channel of their first session, and their share of the step before."""
    first = sessions.groupBy("ga_client_id").agg(first_session("session_id")["channel"].alias("channel"))
    visitors = reached.join(first, reached["user_pseudo_id"] == first["ga_client_id"])
    counts = visitors.groupBy("channel").agg(*[F.count_if(F.col("reached") >= k).alias(f"n{k}") for k in range(1, len(steps) + 1)])
    rows = []
    for k, name in enumerate(steps, 1):
        share = F.lit(1.0) if k == 1 else F.try_divide(F.col(f"n{k}"), F.col(f"n{k - 1}"))
        rows.append(F.struct(F.lit(k).alias("step"), F.lit(name).alias("event_name"), F.col(f"n{k}").alias("visitors"), share.alias("share_of_previous")))
    return counts.select("channel", F.inline(F.array(*rows)))
