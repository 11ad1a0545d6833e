"""Laws that hold on the sf0.01 tables whatever the exact numbers."""

import pytest
from pyspark.sql import functions as F

from trailcredit.operators import attribution as A
from trailcredit.operators import markov as M
from trailcredit.operators import paths as P
from trailcredit.plans import attribution as attribution_jobs
from trailcredit.plans import exports, web


@pytest.fixture(scope="module")
def export_weights(spark, sf01):
    return exports.attributed(spark, sf01).cache()


@pytest.fixture(scope="module")
def event_weights(spark, sf01):
    return attribution_jobs.attributed(attribution_jobs.journey_arrays(spark, sf01)).cache()


def check_weights(df):
    for model in A.STEP_MODELS:
        bad = df.where(
            (F.size(model) != F.size("path_channels"))
            | F.exists(model, lambda w: w < 0)
            | (F.abs(F.aggregate(model, F.lit(0.0), lambda a, w: a + w) - 1) > 1e-9)
        ).count()
        assert bad == 0, model


def test_weights_are_aligned_non_negative_and_sum_to_one(export_weights, event_weights):
    check_weights(export_weights)
    check_weights(event_weights)


def test_credit_is_conserved(export_weights, event_weights):
    for df in (export_weights, event_weights):
        n = df.count()
        totals = A.credit_by_channel(df).agg(*[F.sum(m).alias(m) for m in A.STEP_MODELS]).first()
        for model in A.STEP_MODELS:
            assert abs(totals[model] - n) < 1e-6, model


def test_shapley_and_positions_add_up(spark, sf01):
    n = exports.valid(spark, sf01).count()
    values = {r.channel: r.shapley_value for r in exports.attr_shapley(spark, sf01).collect()}
    assert abs(sum(values.values()) - n) < 1e-6
    by_pos = {}
    for r in exports.attr_shapley_by_position(spark, sf01).collect():
        by_pos[r.channel] = by_pos.get(r.channel, 0.0) + r.credit
    assert all(abs(by_pos[c] - v) < 1e-9 for c, v in values.items())


def test_value_weighted_credit_sums_to_revenue(spark, sf01):
    total = exports.valid(spark, sf01).agg(F.sum(F.coalesce("conversion_value", F.lit(0.0)))).first()[0]
    sums = exports.attribution_value_weighted(spark, sf01).agg(*[F.sum(m) for m in A.STEP_MODELS]).first()
    assert all(abs(s - total) < 1e-6 * max(1.0, total) for s in sums)


def test_transition_probabilities_sum_to_one(spark, sf01):
    for self_loops in (False, True):
        edges = exports.markov_transitions(spark, sf01, self_loops=self_loops)
        sums = edges.groupBy("from_state").agg(F.sum("probability").alias("p")).collect()
        assert all(abs(r.p - 1) < 1e-9 for r in sums)


def test_removal_shares_sum_to_one_and_self_loops_do_not_move_them(spark, sf01):
    journeys = exports.valid(spark, sf01, converting_only=False)
    plain = {r.channel: r.removal_effect for r in M.removal_effects(M.transitions(journeys)).collect()}
    shares = exports.markov_removal_effects(spark, sf01).agg(F.sum("share")).first()[0]
    assert abs(shares - 1) < 1e-9
    loops = {r.channel: r.removal_effect for r in M.removal_effects(M.transitions(journeys, self_loops=True)).collect()}
    assert all(abs(plain[c] - loops[c]) < 1e-9 for c in plain)


def test_reports_reconcile(spark, sf01):
    row = web.report_reconciliation(spark, sf01).first()
    assert row.agree
    default = web.channel_report(spark, sf01).agg(F.sum("sessions"), F.sum("conversions")).first()
    custom = web.channel_report_custom_rules(spark, sf01).agg(F.sum("sessions"), F.sum("conversions")).first()
    assert tuple(default) == tuple(custom)
    by_day = web.channel_report_by_day(spark, sf01).groupBy("channel").agg(F.sum("sessions").alias("s"))
    assert sorted((r.channel, r.s) for r in by_day.collect()) == sorted(
        (r.channel, r.sessions) for r in web.channel_report(spark, sf01).collect()
    )


def test_steps_run_towards_the_conversion(spark, sf01):
    steps = web.journey_steps(spark, sf01)
    paths = steps.groupBy("ga_client_id", "journey_id").agg(
        F.sort_array(F.collect_list(F.struct("step_index", "hours", "step_session_id"))).alias("s")
    )
    bad = paths.where(
        F.exists(
            F.zip_with(F.slice("s", 1, F.size("s") - 1), F.slice("s", 2, F.size("s") - 1), lambda a, b: b.hours > a.hours),
            lambda x: x,
        )
        | (F.element_at("s", -1).hours != 0)
        | ~F.element_at("s", -1).step_session_id.eqNullSafe(F.col("journey_id"))
    )
    assert bad.count() == 0


def test_partitioning_does_not_change_paths(spark, sf01):
    chans = web.session_channels(spark, sf01)
    a = P.path_table(P.conversion_paths(chans, web.AS_OF))
    b = P.path_table(P.conversion_paths(chans.repartition(3).orderBy(F.rand(7)), web.AS_OF))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
