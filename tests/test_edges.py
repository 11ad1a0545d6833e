"""Edge cases of windows, parameters, first touch and the lookback join.

Every event here is made up for the test.
"""


from helpers import event, events_df
from trailcredit.functions.rules import classifier
from trailcredit.operators import paths as P
from trailcredit.operators import sessions as S
from trailcredit.sources.events import date_window
from trailcredit.sources.tables import read_channel_rules, table_path


def summary(spark, rows, as_of="2021-01-31", days=30):
    return S.session_summary(S.event_fields(date_window(events_df(spark, rows), as_of, days)))


def test_window_reads_from_days_back_to_the_day_before(spark):
    rows = [
        event("u", 1, "2020-12-31T12:00:00", "page_view"),  # 31 days back
        event("u", 2, "2021-01-01T12:00:00", "page_view"),  # 30 days back
        event("u", 3, "2021-01-30T12:00:00", "page_view"),  # 1 day back
        event("u", 4, "2021-01-31T12:00:00", "page_view"),  # the anchor day
    ]
    got = sorted(r.session_id for r in summary(spark, rows).collect())
    assert got == ["u.2", "u.3"]


def test_window_uses_the_shard_not_the_event_time(spark):
    rows = [event("u", 1, "2020-12-20T12:00:00", "page_view", shard="20210105")]
    assert summary(spark, rows).count() == 1


def test_parameter_lookup(spark):
    dup = [("source", ("second", None, None, None))]
    text_flag = [("ignore_referrer", ("true", None, None, None))]
    rows = [
        event("a", 1, "2021-01-10T00:00:00", "page_view", "first", extra_params=dup),
        event("b", 1, "2021-01-10T00:00:00", "page_view", "x", ignore_referrer=0),
        event("b", 1, "2021-01-10T00:01:00", "page_view", "y"),
        event("c", 1, "2021-01-10T00:00:00", "page_view", "z", extra_params=text_flag),
    ]
    got = {r.ga_client_id: r.source for r in summary(spark, rows).collect()}
    assert got == {"a": "first", "b": "y", "c": "z"}


def test_first_touch_can_have_no_source_and_ties_pick_one_touch(spark):
    rows = [
        event("a", 1, "2021-01-10T00:00:00", "page_view", None, None),
        event("a", 1, "2021-01-10T00:01:00", "page_view", "later", "m"),
        event("b", 1, "2021-01-10T00:00:00", "page_view", "b-src", "m2"),
        event("b", 1, "2021-01-10T00:00:00", "page_view", "a-src", "m1"),
    ]
    got = {r.ga_client_id: (r.source, r.medium) for r in summary(spark, rows).collect()}
    assert got == {"a": (None, None), "b": ("a-src", "m1")}


def test_midnight_session_and_revenue_outside_purchases(spark):
    rows = [
        event("a", 1, "2021-01-10T23:59:00", "page_view", "s"),
        event("a", 1, "2021-01-11T00:01:00", "view_item", revenue=5.0),
        event("a", 1, "2021-01-11T00:02:00", "Purchase", revenue=7.0),
        event("a", 1, "2021-01-11T00:03:00", "purchase ", revenue=1.0),
    ]
    [row] = summary(spark, rows).collect()
    assert (row.conversions, row.conversion_value) == (0, 13.0)


def paths_of(spark, sf001, rows, as_of="2021-02-28"):
    rules = read_channel_rules(spark, table_path(sf001, "channel_rules"))
    chans = P.session_channels(summary(spark, rows, as_of, 90), classifier(rules, "with_direct"))
    return {r.journey_id: (r.path_channels, r.path_timestamps) for r in P.path_table(P.conversion_paths(chans, as_of)).collect()}


def test_lookback_bounds_are_inclusive(spark, sf001):
    rows = [
        event("v", 1, "2021-01-10T00:00:00", "page_view", "google", "organic"),
        event("w", 1, "2021-01-09T23:59:59.999999", "page_view", "google", "organic"),
        event("v", 2, "2021-02-09T00:00:00", "purchase"),
        event("w", 2, "2021-02-08T23:59:59.999999", "page_view", "google", "organic"),
        event("w", 3, "2021-02-09T00:00:00", "purchase"),
    ]
    # w.1 is one microsecond too early for w.3; w.2 is inside.
    got = paths_of(spark, sf001, rows)
    assert got["v.2"] == ("search_organic > direct", "720 > 0")
    assert got["w.3"] == ("search_organic > direct", "0 > 0")


def test_same_start_puts_the_journey_last_and_anonymous_purchase(spark, sf001):
    rows = [
        event("v", 9, "2021-02-01T10:00:00", "purchase"),
        event("v", 1, "2021-02-01T10:00:00", "page_view", "google", "organic"),
        event(None, 5, "2021-02-02T10:00:00", "purchase", revenue=3.0),
    ]
    got = paths_of(spark, sf001, rows)
    assert got["v.9"] == ("search_organic > direct", "0 > 0")
    assert got[None] == ("direct", "0")


def test_later_conversions_do_not_reset_the_path(spark, sf001):
    rows = [
        event("v", 1, "2021-02-01T00:00:00", "page_view", "google", "cpc"),
        event("v", 2, "2021-02-02T00:00:00", "purchase"),
        event("v", 3, "2021-02-03T00:00:00", "purchase"),
    ]
    got = paths_of(spark, sf001, rows)
    assert got["v.3"] == ("search_paid > direct > direct", "48 > 24 > 0")
