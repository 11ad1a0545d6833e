"""Approximate queries against exact answers computed from the same rows."""

import math

from pyspark.sql import functions as F

from trailcredit.functions.rules import classifier
from trailcredit.operators import acquisition as acq
from trailcredit.plans import exports, web


def test_visitor_estimates_within_five_percent(spark, sf01):
    classify = classifier(web.rules(spark, sf01), "default")
    exact = {
        r.channel: r.n
        for r in acq.with_channel(web.session_summary(spark, sf01), classify)
        .where(F.col("ga_client_id").isNotNull())
        .groupBy("channel").agg(F.count_distinct("ga_client_id").alias("n")).collect()
    }
    got = {r.channel: r.visitors_estimate for r in web.approx_visitors_by_channel(spark, sf01).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[c] - exact[c]) <= 0.05 * exact[c] for c in exact)


def test_session_estimates_within_five_percent(spark, sf01):
    exact = {
        (r.source, r.medium): (r.s, r.c)
        for r in web.traffic_acquisition(spark, sf01).groupBy("source", "medium")
        .agg(F.sum("sessions").alias("s"), F.sum("conversions").alias("c")).collect()
    }
    for r in web.approx_sessions_by_source(spark, sf01).collect():
        s, c = exact[(r.source, r.medium)]
        assert abs(r.sessions_estimate - s) <= 0.05 * s and r.conversions == c


def exact_quantile(values, q):
    values = sorted(values)
    need = math.ceil(q * len(values) - 1e-12)
    return values[max(need, 1) - 1]


def test_quantiles_within_rank_tolerance(spark, sf01):
    lags = {}
    for r in exports.valid(spark, sf01).select(F.element_at("path_channels", 1).alias("c"), F.element_at("path_hours", 1).alias("h")).collect():
        lags.setdefault(r.c, []).append(r.h)
    for r in exports.approx_path_hours_quantiles(spark, sf01).collect():
        values = lags[r.first_channel]
        assert r.journeys == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = exact_quantile(values, max(q - 0.01, 0.0) or 1e-12)
            hi = exact_quantile(values, min(q + 0.01, 1.0))
            assert lo <= got <= hi


def test_frequent_paths(spark, sf01):
    paths = exports.valid(spark, sf01).select(F.array_join("path_channels", " > ").alias("p"))
    n = paths.count()
    exact = {r.p: r.n for r in paths.groupBy("p").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.path: r.journeys_estimate for r in exports.approx_top_paths(spark, sf01).collect()}
    assert {p for p, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[p] >= 0.009 * n for p in got)
    assert all(abs(got[p] - exact[p]) <= 0.001 * n for p in got)


def test_misra_gries_bound_on_a_skewed_stream(spark):
    # A made-up stream: one path with a third of the rows, many rare ones.
    rows = [(["hot"],)] * 3000 + [([f"r{i}"],) for i in range(6000)] + [(["warm"],)] * 150
    df = spark.createDataFrame(rows, "path_channels array<string>").repartition(5)
    got = {r.path: r.journeys_estimate for r in exports.R.approx_top_paths(df, capacity=50).collect()}
    n = len(rows)
    assert abs(got["hot"] - 3000) <= n / 51 and "warm" in got
