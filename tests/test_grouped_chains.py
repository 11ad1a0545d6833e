"""Reports that split a model by month or by date: each group must equal the
model run on that group's journeys alone."""

import datetime as dt

from pyspark.sql import functions as F

from helpers import close, exports_df
from trailcredit.operators import attribution as A
from trailcredit.operators import markov as M
from trailcredit.plans import exports


def effects(df, keys=()):
    return {tuple(r[k] for k in keys) + (r.channel,): r for r in df.collect()}


def test_monthly_effects_equal_one_chain_per_month(spark, sf01):
    got = effects(exports.markov_removal_effects_by_month(spark, sf01), ("conversion_month",))
    parsed = exports.parsed(spark, sf01).withColumn("m", F.trunc("conversion_date", "month"))
    months = [r.m for r in parsed.where(F.col("valid")).select("m").distinct().collect()]
    assert len(months) > 1
    expected = {}
    for m in months:
        one = exports.markov_removal_effects(spark, sf01, journeys=parsed.where(F.col("m").eqNullSafe(F.lit(m))))
        expected.update({(m, r.channel): r for r in one.collect()})
    assert set(got) == set(expected)
    for key, row in expected.items():
        assert close(got[key].removal_effect, row.removal_effect)
        assert close(got[key].share, row.share)


def test_grouped_solve_keeps_groups_apart(spark):
    # Two made-up chains under one key column: a converts always, b never.
    rows = [("x", ["a"], True), ("x", ["a", "c"], True), ("y", ["b"], False), ("y", ["b", "c"], True)]
    df = spark.createDataFrame(rows, "g string, path_channels array<string>, conversion boolean")
    got = effects(M.removal_effects(M.transitions(df, keys=("g",)), keys=("g",)), ("g",))
    for g in ("x", "y"):
        alone = effects(M.removal_effects(M.transitions(df.where(F.col("g") == g))))
        assert {k[1:] for k in got if k[0] == g} == set(alone)
        for (ch,), row in alone.items():
            assert close(got[(g, ch)].removal_effect, row.removal_effect)
    assert close(sum(r.share for k, r in got.items() if k[0] == "x"), 1.0)


def test_value_weighted_dates_sum_to_the_whole_period(spark, sf01):
    by_date = exports.attribution_by_date_value_weighted(spark, sf01)
    assert by_date.columns == ["conversion_date", "channel", *A.STEP_MODELS]
    summed = by_date.groupBy("channel").agg(*[F.sum(m).alias(m) for m in A.STEP_MODELS])
    whole = {r.channel: r for r in exports.attribution_value_weighted(spark, sf01).collect()}
    for r in summed.collect():
        for m in A.STEP_MODELS:
            assert close(r[m], whole[r.channel][m], 1e-7)
    revenue = {
        r.conversion_date: r.v
        for r in exports.valid(spark, sf01).groupBy("conversion_date")
        .agg(F.coalesce(F.sum("conversion_value"), F.lit(0.0)).alias("v")).collect()
    }
    per_date = by_date.groupBy("conversion_date").agg(*[F.sum(m).alias(m) for m in A.STEP_MODELS]).collect()
    assert {r.conversion_date for r in per_date} == set(revenue)
    for r in per_date:
        for m in A.STEP_MODELS:
            assert close(r[m], revenue[r.conversion_date], 1e-7)


def test_value_weighted_by_date_counts_null_value_as_nothing(spark, tmp_path):
    # Made-up exported journeys: one without a value, one with 10.
    df = exports_df(spark, [
        ("j1", "a > b", "2 > 0", True, 1, None),
        ("j2", "b", "0", True, 1, 10.0),
    ])
    root = str(tmp_path)
    df.write.parquet(f"{root}/path_exports.parquet")
    rows = {r.channel: r for r in exports.attribution_by_date_value_weighted(spark, root).collect()}
    assert set(rows) == {"a", "b"}
    assert all(r.conversion_date == dt.date(2026, 11, 1) for r in rows.values())
    assert close(rows["a"].attr_linear, 0.0) and close(rows["b"].attr_linear, 10.0)
