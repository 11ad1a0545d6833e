"""Stored results belong to the run that made them."""

from datetime import date

from trailcredit.plans import attribution, refresh, web
from trailcredit.sources import run_target, shared_dir


def test_targets_differ_by_input_and_parameters(spark):
    targets = {run_target(spark, "t", root, as_of) for root in ("/a", "/b") for as_of in ("2026-10-01", "2026-12-01")}
    assert len(targets) == 4
    before = shared_dir(spark)
    spark.range(3).count()
    assert shared_dir(spark) == before


def test_credit_by_date_holds_only_the_dates_of_its_run(spark, sf001):
    attribution.channel_attribution_by_date(spark, sf001)
    early = attribution.channel_attribution_by_date(spark, sf001, as_of="2026-10-01").collect()
    assert early and max(r["conversion_date"] for r in early) < date(2026, 10, 1)


def test_finished_refresh_runs_again_and_inputs_stay_apart(spark, sf001, sf01):
    span = {"first": "2026-11-30", "last": "2026-12-01"}
    for root in (sf001, sf01, sf001):
        rows = refresh.daily_channel_report_refresh(spark, root, **span).where("as_of = '2026-12-01'").drop("as_of")
        report = web.channel_report(spark, root, as_of="2026-12-01").select(*rows.columns)
        assert {(r["channel"], r["sessions"]) for r in rows.collect()} == {(r["channel"], r["sessions"]) for r in report.collect()}
