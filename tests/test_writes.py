"""Stored tables: reruns, resumes and idempotence."""

import os

from pyspark.sql import functions as F

from trailcredit.plans import exports, refresh, web


def rows(df):
    return sorted(tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in df.collect())


def test_partitioned_credit_rerun_leaves_the_same_rows(spark, sf01, scratch_dir):
    target = os.path.join(scratch_dir, "credit")
    first = rows(exports.channel_attribution_by_date_exports(spark, sf01, target))
    second = rows(exports.channel_attribution_by_date_exports(spark, sf01, target))
    assert first == second
    dates = {r.conversion_date for r in spark.read.parquet(target).select("conversion_date").distinct().collect()}
    assert len(dates) > 1


def test_quarantine_holds_every_invalid_row(spark, sf01, scratch_dir):
    target = os.path.join(scratch_dir, "quarantine")
    parsed = exports.journeys_from_path_exports(spark, sf01, quarantine=target)
    stored = spark.read.parquet(target)
    assert stored.count() == parsed.where(~F.col("valid")).count() > 0
    assert stored.where(F.col("reason").isNull()).count() == 0


def test_daily_refresh_resumes_and_matches_single_runs(spark, sf001, scratch_dir):
    target = os.path.join(scratch_dir, "daily")
    refresh.daily_channel_report_refresh(spark, sf001, first="2026-11-20", last="2026-11-22", target=target)
    stored = refresh.daily_channel_report_refresh(spark, sf001, first="2026-11-20", last="2026-11-25", target=target)
    assert {r.as_of.isoformat() for r in stored.select("as_of").distinct().collect()} == {
        f"2026-11-{d}" for d in range(20, 26)
    }
    one = stored.where(F.col("as_of") == F.lit("2026-11-24").cast("date")).drop("as_of")
    assert rows(one) == rows(web.channel_report(spark, sf001, as_of="2026-11-24"))


def test_incremental_upsert_replay_does_not_double_count(spark, sf001, scratch_dir):
    target = os.path.join(scratch_dir, "sessions")
    ev = web.events(spark, sf001)
    shards = sorted(r[0] for r in ev.select("event_date").distinct().collect())
    first, second = shards[0], shards[1]
    refresh.merge_sessions(spark, ev.where(F.col("event_date") == first), first, target)
    refresh.merge_sessions(spark, ev.where(F.col("event_date") == second), second, target)
    refresh.merge_sessions(spark, ev.where(F.col("event_date") == second), second, target)
    stored = spark.read.parquet(target).select(*refresh.SESSION_COLS)
    expected = web.S.build_sessions(web.S.event_fields(ev.where(F.col("event_date").isin(first, second))))
    assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0


def test_conversion_paths_store_the_table_they_return(spark, sf01, scratch_dir):
    target = os.path.join(scratch_dir, "paths")
    got = web.conversion_paths(spark, sf01, target=target)
    assert sorted(map(str, got.collect())) == sorted(map(str, spark.read.parquet(target).collect())) != []
