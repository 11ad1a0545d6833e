"""One row per order from purchase events that are sent or exported repeatedly.

All measures of an order are minima, maxima and counts, so its rows combine before the
shuffle however often a purchase was sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailcredit.functions.params import param_int, param_keys, session_key

UNSET = "(not set)"


def purchases(events: DataFrame) -> DataFrame:
    """Purchase events with their session; ``transaction_id`` is NULL where it names no order."""
    order = F.col("ecommerce.transaction_id")
    rows = events.where(F.col("event_name") == F.lit("purchase")).select(
        "event_date", "event_timestamp", F.col("user_pseudo_id").alias("ga_client_id"), "event_params",
        F.when(order.rlike(r"(?U)\S") & (order != F.lit(UNSET)), order).alias("transaction_id"),
        order.alias("sent_id"), F.col("ecommerce.purchase_revenue").alias("purchase_revenue"),
    )
    gsid = param_int(F.col("event_params"), param_keys(F.col("event_params")), "ga_session_id")
    return rows.withColumn("session_id", session_key(F.col("ga_client_id"), gsid)).drop("event_params")


def _nulls_last(name: str) -> Column:
    return F.struct(F.col(name).isNull(), F.col(name))


def orders(rows: DataFrame) -> DataFrame:
    """The first row of every order, its first revenue, and how many rows it has.

    Rows sort by time, visitor, session and revenue, NULLs last. ``conflict`` tells whether rows differ in one of
    the last three, NULL being a value.
    """
    facts = ("ga_client_id", "session_id", "purchase_revenue")
    place = F.struct("event_timestamp", *[_nulls_last(name) for name in facts], *facts)
    differ = [F.min(_nulls_last(name)) != F.max(_nulls_last(name)) for name in facts]
    return rows.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(
        F.min(place).alias("first"),
        F.min(F.when(F.col("purchase_revenue").isNotNull(), place))["purchase_revenue"].alias("revenue"),
        F.count(F.lit(1)).alias("copies"),
        (differ[0] | differ[1] | differ[2]).alias("conflict"),
    ).select(
        "transaction_id",
        F.timestamp_micros("first.event_timestamp").alias("ordered_at"),
        F.col("first.ga_client_id").alias("ga_client_id"),
        F.col("first.session_id").alias("session_id"),
        "revenue", "copies", "conflict",
    )
