"""From raw events to sessions.

A session is every event of one visitor that carries the same
``ga_session_id``; sessions come from the id, not from an inactivity gap.
Its start is the earliest event of any type, its touches are the traffic
data of its page views, engagement and scroll events, its conversions count
the conversion events and its value sums purchase revenue over all events.

Everything here is one ``groupBy`` on the session key. Counts, minima and
sums are combined map-side before the shuffle, so even a session holding a
large share of all rows sends one partial row per map task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailcredit.functions.params import (
    param_int,
    param_keys,
    param_string,
    session_key,
)
from trailcredit.functions.timecols import utc_date
from trailcredit.sources.events import to_date

TOUCH_EVENTS = ("page_view", "user_engagement", "scroll")


def event_fields(
    events: DataFrame,
    visitor_col: str = "user_pseudo_id",
    conversion_event: str = "purchase",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One row per event with the session key and the lower-cased touch.

    ``visitor_col`` is the device id by default; ``user_id`` follows the
    logged-in customer across devices. ``touch`` is NULL for events that
    carry no traffic data. ``keep`` names input columns to pass through.
    """
    with_keys = events.select(
        *keep,
        F.col(visitor_col).alias("ga_client_id"),
        "event_timestamp",
        "event_name",
        "event_params",
        F.col("ecommerce.purchase_revenue").alias("revenue"),
        param_keys(F.col("event_params")).alias("_keys"),
    )
    p, k = F.col("event_params"), F.col("_keys")
    gsid = param_int(p, k, "ga_session_id")
    touch = F.struct(
        F.col("event_timestamp").alias("event_timestamp"),
        F.lower(param_string(p, k, "source")).alias("source"),
        F.lower(param_string(p, k, "medium")).alias("medium"),
        F.lower(param_string(p, k, "campaign")).alias("campaign"),
        F.lower(param_string(p, k, "name")).alias("name"),
        param_int(p, k, "entrances").alias("is_entrance"),
        param_int(p, k, "ignore_referrer").alias("ignore_referrer"),
    )
    return with_keys.select(
        *keep,
        "ga_client_id",
        session_key(F.col("ga_client_id"), gsid).alias("session_id"),
        "event_timestamp",
        F.when(F.col("event_name").isin(*TOUCH_EVENTS), touch).alias("touch"),
        (F.col("event_name") == F.lit(conversion_event)).alias("is_conversion"),
        "revenue",
    )


def _conversions() -> Column:
    return F.count_if(F.coalesce(F.col("is_conversion"), F.lit(False))).alias("conversions")


def build_sessions(fields: DataFrame) -> DataFrame:
    """Full session rows with their sorted touch list.

    Touches sort by all their fields in order, NULLs first, which is the
    natural order of the touch struct.
    """
    return fields.groupBy("ga_client_id", "session_id").agg(
        F.timestamp_micros(F.min("event_timestamp")).alias("session_start"),
        F.sort_array(F.collect_list("touch")).alias("touches"),
        _conversions(),
        F.sum("revenue").alias("conversion_value"),
    )


def first_touch_col(touch: Column) -> Column:
    """The smallest eligible touch: ``ignore_referrer`` must be NULL.

    Any integer, 0 included, makes a touch ineligible. The first eligible
    touch wins even when its source is NULL.
    """
    eligible = F.when(touch["ignore_referrer"].isNull(), touch)
    return F.min(eligible)


def session_summary(fields: DataFrame) -> DataFrame:
    """Narrow session rows: start, first eligible touch, conversions, value.

    This is what reports and paths need. It keeps constant-size state per
    session instead of collecting every touch.
    """
    return fields.groupBy("ga_client_id", "session_id").agg(
        F.min("event_timestamp").alias("start_us"),
        first_touch_col(F.col("touch")).alias("first_touch"),
        _conversions(),
        F.sum("revenue").alias("conversion_value"),
    ).select(
        "ga_client_id",
        "session_id",
        "start_us",
        F.timestamp_micros("start_us").alias("session_start"),
        F.col("first_touch.event_timestamp").alias("touch_timestamp"),
        F.col("first_touch.source").alias("source"),
        F.col("first_touch.medium").alias("medium"),
        F.col("first_touch.campaign").alias("campaign"),
        F.col("first_touch.name").alias("name"),
        "conversions",
        "conversion_value",
    )


def first_touches(summary: DataFrame) -> DataFrame:
    """Each session's first eligible touch."""
    return summary.select(
        "ga_client_id",
        "session_id",
        F.col("touch_timestamp").alias("event_timestamp"),
        "source",
        "medium",
        "campaign",
        "name",
    )


def session_touches(fields: DataFrame) -> DataFrame:
    """Every traffic touch of every session as its own row."""
    return fields.where(F.col("touch").isNotNull()).select(
        "ga_client_id", "session_id", "touch.*"
    )


def converting_sessions(sessions: DataFrame, as_of, period: int) -> DataFrame:
    """Sessions with a conversion whose UTC start date is inside the period."""
    lo = to_date(as_of) - dt.timedelta(days=period)
    start_date = utc_date(F.unix_micros("session_start"))
    return sessions.where((F.col("conversions") > 0) & (start_date >= F.lit(lo)))
