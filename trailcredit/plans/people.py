"""Jobs that follow people over time: who they are, what first brought them,
when they buy, whether they come back and what they are worth.

Every job takes ``(spark, root)`` where ``root`` holds ``web_events`` and
``channel_rules``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcredit.functions.rules import classifier
from trailcredit.operators import acquisition as acq
from trailcredit.operators import identities as I
from trailcredit.operators import sessions as S
from trailcredit.operators import visitors as V
from trailcredit.plans.web import AS_OF, events, rules, window_fields
from trailcredit.sources.events import shards_before, to_date
from trailcredit.sources.sinks import stored_step


def person_identities(spark: SparkSession, root: str) -> DataFrame:
    """Every device and customer id of all events with the person it belongs to.

    Ids on one row belong together, and so do ids joined by a chain of such rows.
    """
    return I.persons(stored_step(I.seen_together(events(spark, root))))


def sessions_before(spark: SparkSession, root: str, as_of, rule_set: str, use_campaign: bool) -> DataFrame:
    """Sessions of all shards before ``as_of`` with their channel."""
    summary = S.session_summary(S.event_fields(shards_before(events(spark, root), as_of)))
    return acq.with_channel(summary, classifier(rules(spark, root), rule_set), use_campaign)


def customer_value_by_first_channel(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Persons, buyers and revenue by month and channel of a person's first session.

    Revenue is that of the first 30 and 90 days after the first session, on all
    of the person's devices. It stays NULL until these days are over for the whole month.
    """
    people = person_identities(spark, root).where("kind = 'device'").select(F.col("identifier").alias("ga_client_id"), "person_id")
    sessions = stored_step(sessions_before(spark, root, as_of, "default", True).join(people, "ga_client_id").select(
        "person_id", "start_us", "ga_client_id", "session_id", "channel", "conversions", F.coalesce("conversion_value", F.lit(0.0)).alias("value")))
    return V.value_by_cohort(sessions, to_date(as_of))


def visitor_sessions(spark: SparkSession, root: str, as_of) -> tuple[DataFrame, int]:
    """Sessions of known visitors that start before ``as_of``, 00:00 UTC, and that instant in microseconds."""
    end = int(dt.datetime.combine(to_date(as_of), dt.time(), dt.timezone.utc).timestamp()) * 1_000_000
    rows = sessions_before(spark, root, as_of, "with_direct", False).where(F.col("ga_client_id").isNotNull() & (F.col("start_us") < end))
    return rows.select("ga_client_id", "session_id", "start_us", "channel", "conversions"), end


def conversion_time_curve(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """What share of each channel's visitors has bought within so many hours of their first session."""
    return V.time_to_first_conversion(*visitor_sessions(spark, root, as_of))


def visitor_retention(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """How many visitors won by each channel in each week come back in the weeks after."""
    return V.weekly_returns(stored_step(visitor_sessions(spark, root, as_of)[0]), to_date(as_of))


def purchase_funnel(spark: SparkSession, root: str, steps: tuple[str, ...] = ("view_item", "add_to_cart", "begin_checkout", "purchase"), lookback: int = 30) -> DataFrame:
    """How many visitors get from viewing an item to a purchase, and where each channel loses them."""
    rows = events(spark, root)
    summary = S.session_summary(S.event_fields(rows.where("user_pseudo_id is not null")))
    sessions = acq.with_channel(summary, classifier(rules(spark, root), "with_direct"), False)
    return V.funnel(V.steps_reached(rows, steps, lookback), sessions, steps)
