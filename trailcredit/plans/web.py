"""Jobs over the event export: sessions, reports and conversion paths.

Every job takes ``(spark, root)`` where ``root`` holds ``web_events`` and
``channel_rules``, plus keyword parameters with the defaults below.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcredit.functions.rules import classifier
from trailcredit.operators import acquisition as acq
from trailcredit.operators import paths as P
from trailcredit.operators import sessions as S
from trailcredit.sources.events import date_window, read_events
from trailcredit.sources.sinks import ensure_checkpoint_dir, run_target, write_table
from trailcredit.sources.tables import read_channel_rules, table_path

AS_OF = "2026-12-01"
DAYS = 30
PERIOD = 90
LOOKBACK = 30


def events(spark: SparkSession, root: str) -> DataFrame:
    return read_events(spark, table_path(root, "web_events"))


def rules(spark: SparkSession, root: str) -> DataFrame:
    return read_channel_rules(spark, table_path(root, "channel_rules"))


def window_fields(
    spark: SparkSession,
    root: str,
    as_of=AS_OF,
    days: int | None = DAYS,
    visitor_col: str = "user_pseudo_id",
    conversion_event: str = "purchase",
) -> DataFrame:
    ev = events(spark, root)
    if days is not None:
        ev = date_window(ev, as_of, days)
    return S.event_fields(ev, visitor_col=visitor_col, conversion_event=conversion_event)


def sessions(spark: SparkSession, root: str, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """One row per visitor session of a trailing window of shards."""
    return S.build_sessions(window_fields(spark, root, as_of, days))


def sessions_all(spark: SparkSession, root: str) -> DataFrame:
    """Sessions over every shard, with no date window."""
    return S.build_sessions(window_fields(spark, root, days=None))


def sessions_by_customer(spark: SparkSession, root: str, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """Sessions keyed by the logged-in customer id instead of the device."""
    return S.build_sessions(window_fields(spark, root, as_of, days, visitor_col="user_id"))


def sessions_custom_conversion(
    spark: SparkSession, root: str, as_of=AS_OF, days: int = DAYS, conversion_event: str = "add_to_cart"
) -> DataFrame:
    """Sessions that count another event as the conversion."""
    return S.build_sessions(window_fields(spark, root, as_of, days, conversion_event=conversion_event))


def session_summary(spark: SparkSession, root: str, as_of=AS_OF, days: int | None = DAYS, **kw) -> DataFrame:
    return S.session_summary(window_fields(spark, root, as_of, days, **kw))


def session_touches(spark: SparkSession, root: str, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """Every traffic touch of every session in the window, one per row."""
    return S.session_touches(window_fields(spark, root, as_of, days))


def session_first_touch(spark: SparkSession, root: str, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """Each session's first eligible touch."""
    return S.first_touches(session_summary(spark, root, as_of, days))


def converting_sessions(spark: SparkSession, root: str, as_of=AS_OF, period: int = PERIOD) -> DataFrame:
    """Sessions with a purchase that start inside the conversion period."""
    return S.converting_sessions(sessions(spark, root, as_of, period), as_of, period)


def traffic_acquisition(spark: SparkSession, root: str, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """Sessions, purchases and revenue by first-touch source, medium,
    campaign and name."""
    return acq.traffic_acquisition(session_summary(spark, root, as_of, days))


def channel_report(
    spark: SparkSession, root: str, as_of=AS_OF, days: int = DAYS, rule_set: str = "default"
) -> DataFrame:
    """Sessions, purchases and revenue per channel of the first touch."""
    classify = classifier(rules(spark, root), rule_set)
    return acq.channel_report(traffic_acquisition(spark, root, as_of, days), classify)


def channel_report_custom_rules(spark: SparkSession, root: str, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """The channel report under the user-defined ``custom`` rule set."""
    return channel_report(spark, root, as_of, days, rule_set="custom")


def channel_report_by_day(
    spark: SparkSession, root: str, as_of=AS_OF, days: int = DAYS, rule_set: str = "default"
) -> DataFrame:
    """The channel report per UTC start date of the sessions."""
    classify = classifier(rules(spark, root), rule_set)
    return acq.channel_report_by_day(session_summary(spark, root, as_of, days), classify)


def top_sources_per_channel(
    spark: SparkSession, root: str, as_of=AS_OF, days: int = DAYS, k: int = 5
) -> DataFrame:
    """The five source / medium pairs with most sessions in each channel."""
    classify = classifier(rules(spark, root), "default")
    return acq.top_sources_per_channel(traffic_acquisition(spark, root, as_of, days), classify, k)


def session_channels(
    spark: SparkSession,
    root: str,
    as_of=AS_OF,
    scan_days: int | None = PERIOD,
    use_campaign: bool = False,
    visitor_col: str = "user_pseudo_id",
    conversion_event: str = "purchase",
    label=None,
) -> DataFrame:
    """Every session of the conversion scan (``scan_days`` shards before
    ``as_of``, all shards when None) with its ``with_direct`` channel, or
    another ``label`` of its first touch."""
    classify = label or classifier(rules(spark, root), "with_direct")
    summary = session_summary(
        spark,
        root,
        as_of,
        scan_days,
        visitor_col=visitor_col,
        conversion_event=conversion_event,
    )
    return P.session_channels(summary, classify, use_campaign)


def session_channel_rows(spark: SparkSession, root: str, as_of=AS_OF, period: int = PERIOD) -> DataFrame:
    """Session key, start and channel for every session of the scan."""
    return session_channels(spark, root, as_of, period).select(
        "ga_client_id", "session_id", "session_start", "channel"
    )


def paths(
    spark: SparkSession,
    root: str,
    as_of=AS_OF,
    period: int = PERIOD,
    lookback: int = LOOKBACK,
    widen_scan: bool = False,
    **kw,
) -> DataFrame:
    """Sorted step arrays per journey, before rendering.

    The session table feeds the journeys, the steps and the anonymous
    journeys; it is checkpointed once so the events are scanned and
    shuffled a single time.
    """
    scan_days = period + lookback if widen_scan else period
    ensure_checkpoint_dir(spark)
    chans = session_channels(spark, root, as_of, scan_days, **kw).checkpoint()
    return P.conversion_paths(chans, as_of, period, lookback)


def conversion_paths(
    spark: SparkSession, root: str, as_of=AS_OF, period: int = PERIOD, lookback: int = LOOKBACK,
    target: str | None = None,
) -> DataFrame:
    """One row per converting session with its path of channels and hours.

    Stores the path table that the attribution jobs read, and returns it. The
    default target gets a new folder per call, so tables read earlier stay whole.
    """
    target = target or f"{run_target(spark, 'trailcredit/conversion_paths', root, as_of, period, lookback)}/{uuid.uuid4().hex}"
    table = P.path_table(paths(spark, root, as_of, period, lookback))
    write_table(table, target)
    return spark.read.schema(table.schema).parquet(target)


def conversion_paths_check(
    spark: SparkSession, root: str, as_of=AS_OF, period: int = PERIOD, lookback: int = LOOKBACK
) -> DataFrame:
    """Conversion paths with the raw step start times alongside."""
    return P.path_table(paths(spark, root, as_of, period, lookback), with_starts=True)


def conversion_paths_with_lookback(
    spark: SparkSession, root: str, as_of=AS_OF, period: int = PERIOD, lookback: int = LOOKBACK
) -> DataFrame:
    """Conversion paths whose scan is widened by the lookback, so early
    conversions keep their whole history."""
    return P.path_table(paths(spark, root, as_of, period, lookback, widen_scan=True))


def conversion_paths_by_customer(
    spark: SparkSession, root: str, as_of=AS_OF, period: int = PERIOD, lookback: int = LOOKBACK
) -> DataFrame:
    """Conversion paths that follow the logged-in customer across devices."""
    return P.path_table(paths(spark, root, as_of, period, lookback, visitor_col="user_id"))


def conversion_paths_custom_conversion(
    spark: SparkSession,
    root: str,
    as_of=AS_OF,
    period: int = PERIOD,
    lookback: int = LOOKBACK,
    conversion_event: str = "add_to_cart",
) -> DataFrame:
    """Conversion paths for another conversion event."""
    return P.path_table(paths(spark, root, as_of, period, lookback, conversion_event=conversion_event))


def conversion_paths_with_campaign(
    spark: SparkSession, root: str, as_of=AS_OF, period: int = PERIOD, lookback: int = LOOKBACK
) -> DataFrame:
    """Conversion paths whose step channels use the campaign too."""
    return P.path_table(paths(spark, root, as_of, period, lookback, use_campaign=True))


def journey_steps(
    spark: SparkSession, root: str, as_of=AS_OF, period: int = PERIOD, lookback: int = LOOKBACK
) -> DataFrame:
    """One row per (journey, step) pair inside the lookback."""
    return P.step_rows(paths(spark, root, as_of, period, lookback))


def report_reconciliation(spark: SparkSession, root: str, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """One row that checks sessions, acquisition and channel report agree.

    The three reports and the raw purchase flags are stacked into one long
    table of (part, conversions, value) and totalled by a single global
    aggregation, so no join is needed to put the totals side by side.
    """
    fields = window_fields(spark, root, as_of, days)
    summary = S.session_summary(fields)
    acquisition = acq.traffic_acquisition(summary)
    channels = acq.channel_report(acquisition, classifier(rules(spark, root), "default"))

    def part(df: DataFrame, name: str, conversions, value) -> DataFrame:
        return df.select(
            F.lit(name).alias("part"),
            conversions.cast("long").alias("conversions"),
            value.cast("double").alias("value"),
        )

    raw = date_window(events(spark, root), as_of, days)
    stacked = (
        part(summary, "sessions", F.col("conversions"), F.col("conversion_value"))
        .unionByName(part(acquisition, "acquisition", F.col("conversions"), F.col("conversion_value")))
        .unionByName(part(channels, "channel", F.col("conversions"), F.col("conversion_value")))
        .unionByName(part(raw, "raw", (F.col("event_name") == F.lit("purchase")).cast("int"), F.lit(None)))
    )

    def total(name: str, column: str, zero):
        return F.coalesce(F.sum(F.when(F.col("part") == F.lit(name), F.col(column))), zero)

    row = stacked.agg(
        total("sessions", "conversions", F.lit(0).cast("long")).alias("sessions_conversions"),
        total("acquisition", "conversions", F.lit(0).cast("long")).alias("acquisition_conversions"),
        total("channel", "conversions", F.lit(0).cast("long")).alias("channel_conversions"),
        total("raw", "conversions", F.lit(0).cast("long")).alias("raw_purchases"),
        total("sessions", "value", F.lit(0.0)).alias("sessions_value"),
        total("acquisition", "value", F.lit(0.0)).alias("acquisition_value"),
        total("channel", "value", F.lit(0.0)).alias("channel_value"),
    )
    values = ["sessions_value", "acquisition_value", "channel_value"]

    def close(a: str, b: str):
        return F.abs(F.col(a) - F.col(b)) <= F.lit(1e-6) * F.greatest(F.abs(F.col(a)), F.abs(F.col(b)))

    agree = (
        (F.col("sessions_conversions") == F.col("raw_purchases"))
        & (F.col("acquisition_conversions") == F.col("raw_purchases"))
        & (F.col("channel_conversions") == F.col("raw_purchases"))
        & close(values[0], values[1])
        & close(values[0], values[2])
        & close(values[1], values[2])
    )
    return row.select(
        "sessions_conversions",
        "acquisition_conversions",
        "channel_conversions",
        "raw_purchases",
        *values,
        agree.alias("agree"),
    )


def classify_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct first-seen traffic combination of all touches, over
    every shard, labelled under the three rule sets."""
    rule_table = rules(spark, root)
    sets = {name: classifier(rule_table, name) for name in ("default", "with_direct", "custom")}
    combos = (
        S.session_touches(window_fields(spark, root, days=None))
        .select("source", "medium", "campaign")
        .distinct()
    )
    s, m, c = F.col("source"), F.col("medium"), F.col("campaign")
    return combos.select(
        "source",
        "medium",
        "campaign",
        sets["default"](s, m, c).alias("channel_default"),
        sets["with_direct"](s, m, c).alias("channel_with_direct"),
        sets["custom"](s, m, c).alias("channel_custom"),
    )


def approx_visitors_by_channel(
    spark: SparkSession, root: str, as_of=AS_OF, days: int = DAYS, rsd: float = 0.01
) -> DataFrame:
    """Estimated distinct visitors per channel, from a HyperLogLog++ sketch
    of fixed size per channel (relative standard deviation ``rsd``)."""
    classify = classifier(rules(spark, root), "default")
    summary = acq.with_channel(session_summary(spark, root, as_of, days), classify)
    return (
        summary.where(F.col("ga_client_id").isNotNull())
        .groupBy("channel")
        .agg(F.approx_count_distinct("ga_client_id", rsd).cast("double").alias("visitors_estimate"))
    )


def approx_sessions_by_source(
    spark: SparkSession, root: str, as_of=AS_OF, days: int = DAYS, rsd: float = 0.01
) -> DataFrame:
    """Estimated distinct sessions per first-touch source and medium; the
    conversions stay exact."""
    return session_summary(spark, root, as_of, days).groupBy("source", "medium").agg(
        F.approx_count_distinct("session_id", rsd).cast("double").alias("sessions_estimate"),
        F.sum("conversions").alias("conversions"),
    )
