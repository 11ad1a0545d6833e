"""Reports over journeys with aligned step arrays.

All of these are single aggregations over journey rows. Where a report
expands a journey into several rows (steps, channel pairs), journeys are
first grouped by what the expansion depends on, so the expansion runs on the
aggregated table and the shuffle carries partial sums only.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailcredit.sources.sinks import ensure_checkpoint_dir

SEPARATOR = " > "


def _value() -> Column:
    return F.coalesce(F.col("conversion_value"), F.lit(0.0))


def _first_channel() -> Column:
    return F.element_at(F.col("path_channels"), 1)


def _lag() -> Column:
    return F.element_at(F.col("path_hours"), 1)


def top_conversion_paths(journeys: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent paths by journeys, ties by path text."""
    grouped = journeys.groupBy(F.array_join("path_channels", SEPARATOR).alias("path")).agg(
        F.count(F.lit(1)).alias("journeys"),
        F.sum("conversions_in_session").alias("conversions"),
        F.sum(_value()).alias("conversion_value"),
        F.max(F.size("path_channels")).cast("int").alias("steps"),
    )
    order = [F.col("journeys").desc(), F.col("path").asc()]
    top = grouped.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "path",
        "journeys",
        "conversions",
        "conversion_value",
        "steps",
    )


def path_length_distribution(journeys: DataFrame) -> DataFrame:
    return journeys.groupBy("conversion", F.size("path_channels").cast("int").alias("steps")).agg(
        F.count(F.lit(1)).alias("journeys"), F.sum(_value()).alias("conversion_value")
    )


LAG_BUCKETS = ((0, 0, "0"), (1, 23, "1-23"), (24, 71, "24-71"), (72, 167, "72-167"),
               (168, 335, "168-335"), (336, 719, "336-719"))


def lag_bucket(lag: Column) -> Column:
    expr = None
    for lo, hi, label in LAG_BUCKETS:
        cond = lag.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit("720+"))


def time_to_conversion_distribution(journeys: DataFrame) -> DataFrame:
    return journeys.groupBy(lag_bucket(_lag()).alias("bucket")).agg(
        F.count(F.lit(1)).alias("journeys"),
        F.sum(_value()).alias("conversion_value"),
        F.avg(F.size("path_channels")).alias("mean_steps"),
    )


def conversion_lag_by_channel(journeys: DataFrame) -> DataFrame:
    return journeys.groupBy(_first_channel().alias("first_channel")).agg(
        F.count(F.lit(1)).alias("journeys"),
        F.avg(_lag()).alias("mean_lag_hours"),
        F.max(_lag()).alias("max_lag_hours"),
        F.avg(F.size("path_channels")).alias("mean_steps"),
    )


def approx_path_hours_quantiles(journeys: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of the first step's hours per first
    channel, from a mergeable quantile sketch (rank error 1/accuracy)."""
    q = F.percentile_approx(_lag(), [0.5, 0.9, 0.99], accuracy)
    return journeys.groupBy(_first_channel().alias("first_channel")).agg(
        F.count(F.lit(1)).alias("journeys"), q.alias("q")
    ).select(
        "first_channel",
        "journeys",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def channel_cooccurrence(journeys: DataFrame) -> DataFrame:
    """Journeys and value per unordered pair of different channels that
    occur in the same journey, ``channel_a < channel_b``."""
    sets = journeys.groupBy(F.array_sort(F.array_distinct("path_channels")).alias("chs")).agg(
        F.count(F.lit(1)).alias("journeys"), F.sum(_value()).alias("conversion_value")
    )
    n = F.size("chs")
    pairs = F.flatten(
        F.transform(
            F.col("chs"),
            lambda a, i: F.transform(
                F.slice(F.col("chs"), i + 2, F.greatest(n - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("channel_a"), b.alias("channel_b")),
            ),
        )
    )
    return (
        sets.select(F.inline(pairs), "journeys", "conversion_value")
        .groupBy("channel_a", "channel_b")
        .agg(F.sum("journeys").alias("journeys"), F.sum("conversion_value").alias("conversion_value"))
    )


def assisted_conversions(journeys: DataFrame) -> DataFrame:
    """Per channel: journeys it closed and journeys it assisted earlier."""
    ch = F.col("path_channels")
    last = F.element_at(ch, -1)
    earlier = F.slice(ch, 1, F.size(ch) - 1)
    marks = F.transform(
        F.array_distinct(ch),
        lambda c: F.struct(
            c.alias("channel"),
            (c == last).cast("long").alias("is_last"),
            F.array_contains(earlier, c).cast("long").alias("is_assist"),
        ),
    )
    return journeys.select(F.inline(marks), _value().alias("v")).groupBy("channel").agg(
        F.sum("is_last").alias("last_click"),
        F.sum("is_assist").alias("assisted"),
        F.sum(F.col("v") * F.col("is_last")).alias("last_click_value"),
        F.sum(F.col("v") * F.col("is_assist")).alias("assisted_value"),
    )


_SUMMARY = T.StructType([T.StructField("path", T.StringType()), T.StructField("n", T.LongType())])


def _misra_gries(capacity: int):
    """Per-partition frequent-item summary with at most ``capacity`` counters.

    Each batch is counted exactly and merged into the counters; when there
    are more than ``capacity``, the (capacity+1)-th largest count is taken
    off every counter. Any count is then low by at most n/(capacity+1).
    A row with a NULL path carries the partition's item count.
    """

    def run(batches):
        counters = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            seen += len(batch)
            counters = counters.add(batch["path"].value_counts(), fill_value=0).astype("int64")
            if len(counters) > capacity:
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters - cut
                counters = counters[counters > 0]
        yield pd.DataFrame({"path": [None, *counters.index.tolist()], "n": [seen, *counters.tolist()]})

    return run


def approx_top_paths(journeys: DataFrame, min_share: float = 0.01, slack: float = 0.001,
                     capacity: int | None = None) -> DataFrame:
    """Paths whose share of journeys is at least ``min_share``, in one pass.

    Every partition keeps a bounded Misra-Gries summary; summaries are
    merged by summing. Counts are underestimates by at most
    ``N / (capacity + 1)``, which the default capacity keeps at half of
    ``slack``: every path at ``min_share`` or more is returned, none below
    ``min_share - slack``, and each estimate is within ``slack * N``.
    """
    if capacity is None:
        capacity = int(2 / slack)
    ensure_checkpoint_dir(journeys.sparkSession)
    paths = journeys.select(F.array_join("path_channels", SEPARATOR).alias("path"))
    merged = paths.mapInPandas(_misra_gries(capacity), _SUMMARY).groupBy("path").agg(
        F.sum("n").alias("n")
    ).checkpoint()
    total = merged.where(F.col("path").isNull()).select(F.sum("n")).scalar()
    cut = F.lit(min_share - slack / 2) * total
    return merged.where(F.col("path").isNotNull() & (F.col("n") >= cut)).select(
        "path", F.col("n").cast("double").alias("journeys_estimate")
    )
