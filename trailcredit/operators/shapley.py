"""Shapley attribution over small channel coalitions.

A journey's coalition is the set of its last ``size`` distinct channels,
taken by last occurrence. The worth of a set of channels is the number of
converting journeys whose coalition it contains, so a channel's Shapley
value is the sum over coalitions ``S`` holding it of ``N(S) / |S|``. No
subsets are enumerated: journeys are first counted per coalition (combined
map-side), then each coalition shares its count among its members.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ordered_coalition(channels: Column, size: int = 4) -> Column:
    """Last ``size`` distinct channels, ordered by last occurrence, earliest
    first (``a > b > c > d > e`` gives ``[b, c, d, e]``)."""
    latest_first = F.array_distinct(F.reverse(channels))
    return F.reverse(F.slice(latest_first, 1, size))


def shapley_values(journeys: DataFrame, channels_col: str = "path_channels", size: int = 4) -> DataFrame:
    """``(channel, shapley_value)``; values sum to the journey count."""
    counted = journeys.groupBy(
        F.array_sort(ordered_coalition(F.col(channels_col), size)).alias("coalition")
    ).agg(F.count(F.lit(1)).alias("n"))
    return (
        counted.select(
            F.explode("coalition").alias("channel"),
            (F.col("n") / F.size("coalition")).alias("credit"),
        )
        .groupBy("channel")
        .agg(F.sum("credit").alias("shapley_value"))
    )


def shapley_by_position(journeys: DataFrame, channels_col: str = "path_channels", size: int = 4) -> DataFrame:
    """``(channel, position, credit)``: Shapley credit by position in the
    ordered coalition; summing positions gives the Shapley value."""
    counted = journeys.groupBy(ordered_coalition(F.col(channels_col), size).alias("coalition")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        counted.select(
            F.posexplode("coalition").alias("pos", "channel"),
            (F.col("n") / F.size("coalition")).alias("credit"),
        )
        .groupBy("channel", (F.col("pos") + 1).cast("int").alias("position"))
        .agg(F.sum("credit").alias("credit"))
    )
