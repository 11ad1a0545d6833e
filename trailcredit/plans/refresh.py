"""Scheduled, restartable jobs that keep stored tables current.

``daily_channel_report_refresh`` runs the channel report for every anchor
date of a range and stores each run as its own partition. Events are first
reduced once to partial session rows per (session, shard); a window's
sessions are then a combination of the partials of its shards, so the raw
events are scanned once however many anchors there are. A finished anchor's
partition is never recomputed: after a stop the job resumes with the first
anchor that has no partition yet.

``sessions_incremental_upsert`` merges each shard, in shard order, into a
stored session table instead of recomputing it. The table is partitioned by
the day of the session id (the session's start in epoch seconds), so a shard
rewrites only the days its sessions belong to, late rows included. Every
partition records the last shard merged into it (see ``sources.upsert``); a shard is merged only into
partitions that have not seen it, which makes a rerun after a stop exact, with
no double counting, even if the stop came in the middle of a write.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcredit.functions.rules import classifier
from trailcredit.operators import acquisition as acq
from trailcredit.operators import sessions as S
from trailcredit.plans.web import DAYS, events, rules
from trailcredit.schema import SESSIONS
from trailcredit.sources.events import date_window, to_date
from trailcredit.sources.sinks import ensure_checkpoint_dir, run_target, shared_dir, write_partitioned, write_table
from trailcredit.sources.upsert import read_or_none, upsert_partitions

SESSION_COLS = ("ga_client_id", "session_id", "session_start", "touches", "conversions", "conversion_value")


def _target(spark: SparkSession, name: str, *run: object) -> str:
    return run_target(spark, f"trailcredit/{name}", *run)


def _partials(fields: DataFrame) -> DataFrame:
    """Session measures per (session, shard); they combine by min and sum."""
    return fields.groupBy("ga_client_id", "session_id", "event_date").agg(
        F.min("event_timestamp").alias("start_us"),
        S.first_touch_col(F.col("touch")).alias("first_touch"),
        F.count_if(F.coalesce(F.col("is_conversion"), F.lit(False))).alias("conversions"),
        F.sum("revenue").alias("conversion_value"),
    )


def _window_summary(partials: DataFrame, as_of, days: int) -> DataFrame:
    lo = (to_date(as_of) - dt.timedelta(days=days)).strftime("%Y%m%d")
    hi = (to_date(as_of) - dt.timedelta(days=1)).strftime("%Y%m%d")
    return (
        partials.where(F.col("event_date").between(lo, hi))
        .groupBy("ga_client_id", "session_id")
        .agg(
            F.min("first_touch").alias("first_touch"),
            F.sum("conversions").alias("conversions"),
            F.sum("conversion_value").alias("conversion_value"),
        )
        .select(
            "ga_client_id",
            "session_id",
            F.col("first_touch.source").alias("source"),
            F.col("first_touch.medium").alias("medium"),
            F.col("first_touch.campaign").alias("campaign"),
            F.col("first_touch.name").alias("name"),
            "conversions",
            "conversion_value",
        )
    )


def daily_channel_report_refresh(
    spark: SparkSession,
    root: str,
    first="2026-11-01",
    last="2026-12-01",
    days: int = DAYS,
    rule_set: str = "default",
    target: str | None = None,
) -> DataFrame:
    """Channel report per anchor date from ``first`` to ``last``, stored as
    one partition per ``as_of``; returns the stored rows of the range.

    A run over the same range that was interrupted goes on after its last anchor date;
    a finished one, or one over another range, starts anew, so late events and changed
    rules reach every report."""
    lo, hi = to_date(first), to_date(last)
    anchors = [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]
    target = target or _target(spark, "daily_channel_report", root, days, rule_set)
    progress = f"{target}_progress/{lo}_{hi}"
    noted = read_or_none(spark, progress)
    done = set() if noted is None else {r[0] for r in noted.collect()}
    if done >= set(anchors):
        done = set()
    todo = [a for a in anchors if a not in done]
    if todo:
        classify = classifier(rules(spark, root), rule_set)
        scan = date_window(events(spark, root), max(todo), (max(todo) - min(todo)).days + days)
        ensure_checkpoint_dir(spark)
        partials = _partials(S.event_fields(scan, keep=("event_date",))).checkpoint()
        for as_of in todo:
            report = acq.channel_report(acq.traffic_acquisition(_window_summary(partials, as_of, days)), classify)
            write_partitioned(report.withColumn("as_of", F.lit(as_of)), target, "as_of")
            done.add(as_of)
            write_table(spark.createDataFrame([(d,) for d in sorted(done)], "as_of date"), progress)
    return (
        spark.read.parquet(target)
        .where(F.col("as_of").between(F.lit(lo), F.lit(hi)))
        .select("as_of", "channel", "sessions", "conversions", "conversion_value")
    )


def session_day(session_id: Column) -> Column:
    """Day number of the session id's start (its last dotted part)."""
    gsid = F.substring_index(session_id, ".", -1).try_cast("long")
    return F.floor(gsid / F.lit(86_400))


def session_merge() -> list[Column]:
    """How two partial rows of one session combine."""
    return [
        F.min("session_start").alias("session_start"),
        F.sort_array(F.flatten(F.collect_list("touches"))).alias("touches"),
        F.sum("conversions").alias("conversions"),
        F.sum("conversion_value").alias("conversion_value"),
    ]


def merge_sessions(spark: SparkSession, rows: DataFrame, version: str, target: str) -> None:
    """Merge the sessions of some new event rows into the stored table."""
    new = S.build_sessions(S.event_fields(rows)).withColumn("session_day", session_day(F.col("session_id")))
    upsert_partitions(
        spark,
        new,
        version,
        target,
        ["ga_client_id", "session_id"],
        session_merge(),
        ["session_start", "touches", "conversions", "conversion_value"],
    )


def events_by_shard(spark: SparkSession, ev: DataFrame, shards: list[str]) -> DataFrame:
    """What sessions need of the events of ``shards``, stored by ``place``, the shard's place in the list from 1.

    A shard is then read alone, however many there are.
    """
    place = F.array_position(F.lit(shards), F.col("event_date")).alias("place")
    rows = ev.select("user_pseudo_id", "event_timestamp", "event_name", "event_params", "ecommerce", place).where("place > 0")
    folder = f"{shared_dir(spark)}/trailcredit/steps/{uuid.uuid4().hex}"
    rows.hint("rebalance", "place").write.partitionBy("place").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def sessions_incremental_upsert(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Apply every shard in order to the stored session table; resumes
    after the last merged shard. Returns the stored sessions."""
    target = target or _target(spark, "sessions_incremental", root)
    progress = f"{target}_progress"
    ev = events(spark, root)
    shards = sorted(r[0] for r in ev.select("event_date").distinct().collect() if r[0] is not None)
    done = read_or_none(spark, progress)
    last = done.first()[0] if done is not None else None
    todo = [shard for shard in shards if last is None or shard > last]
    stored_events = events_by_shard(spark, ev, todo) if todo else None
    for place, shard in enumerate(todo, 1):
        merge_sessions(spark, stored_events.where(F.col("place") == place), shard, target)
        write_table(spark.createDataFrame([(shard,)], "last_shard string"), progress)
    stored = read_or_none(spark, target)
    if stored is None:
        return spark.createDataFrame([], SESSIONS)
    return stored.select(*SESSION_COLS)
