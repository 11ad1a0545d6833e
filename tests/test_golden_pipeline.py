"""A fourteen-event pipeline with hand-computed results for every stage.

The events are made up for the test; times are UTC.
"""

import datetime as dt

import pytest

from helpers import close, event, events_df
from trailcredit.functions.rules import classifier
from trailcredit.operators import acquisition as acq
from trailcredit.operators import attribution as A
from trailcredit.operators import markov as M
from trailcredit.operators import paths as P
from trailcredit.operators import sessions as S
from trailcredit.operators import shapley as SH
from trailcredit.sources.events import date_window
from trailcredit.sources.tables import read_channel_rules, table_path

AS_OF = "2021-01-31"

ROWS = [
    event("u1", 1, "2020-12-01T10:00:00", "page_view", "bing", "organic"),
    event("u1", 2, "2021-01-10T00:00:00", "page_view", "Google", "CPC", "Brand"),
    event("u1", 3, "2021-01-10T07:00:00", "page_view", "pay.example", "referral", ignore_referrer=1),
    event("u1", 3, "2021-01-10T07:01:00", "scroll", "newsletter", "email"),
    event("u1", 4, "2021-01-10T14:00:00", "page_view", "(direct)", "(none)"),
    event("u1", 4, "2021-01-10T14:05:00", "purchase", revenue=100.0),
    event("u2", 1, "2021-01-15T10:59:00", "page_view", "google", "cpc", "winter_shop"),
    event("u2", 1, "2021-01-15T11:05:00", "purchase", revenue=20.0),
    event("u2", 1, "2021-01-15T11:10:00", "purchase", revenue=30.0),
    event("u2", 2, "2021-01-15T12:01:00", "user_engagement", "newsletter", "email"),
    event("u2", 2, "2021-01-15T12:02:00", "purchase"),
    event("u3", 1, "2021-01-20T09:00:00", "purchase", revenue=10.0),
    event("u4", None, "2021-01-21T09:00:00", "page_view", "google", "organic"),
    event("u5", 1, "2021-01-31T00:00:00", "purchase", revenue=999.0),
]


@pytest.fixture(scope="module")
def rules(spark, sf001):
    return read_channel_rules(spark, table_path(sf001, "channel_rules"))


@pytest.fixture(scope="module")
def fields(spark):
    return S.event_fields(date_window(events_df(spark, ROWS), AS_OF, 90))


@pytest.fixture(scope="module")
def window30(spark):
    return S.event_fields(date_window(events_df(spark, ROWS), AS_OF, 30))


def test_sessions(window30):
    got = {
        (r.ga_client_id, r.session_id): (r.session_start, len(r.touches), r.conversions, r.conversion_value)
        for r in S.build_sessions(window30).collect()
    }
    t = lambda s: dt.datetime.fromisoformat(s)
    assert got == {
        ("u1", "u1.2"): (t("2021-01-10 00:00"), 1, 0, None),
        ("u1", "u1.3"): (t("2021-01-10 07:00"), 2, 0, None),
        ("u1", "u1.4"): (t("2021-01-10 14:00"), 1, 1, 100.0),
        ("u2", "u2.1"): (t("2021-01-15 10:59"), 1, 2, 50.0),
        ("u2", "u2.2"): (t("2021-01-15 12:01"), 1, 1, None),
        ("u3", "u3.1"): (t("2021-01-20 09:00"), 0, 1, 10.0),
        ("u4", None): (t("2021-01-21 09:00"), 1, 0, None),
    }


def test_touches_are_lower_cased_and_sorted(window30):
    row = S.build_sessions(window30).where("session_id = 'u1.3'").first()
    assert [(x.source, x.ignore_referrer) for x in row.touches] == [("pay.example", 1), ("newsletter", None)]


def test_traffic_acquisition(window30):
    got = {
        (r.source, r.medium, r.campaign): (r.sessions, r.conversions, r.conversion_value)
        for r in acq.traffic_acquisition(S.session_summary(window30)).collect()
    }
    assert got == {
        ("google", "cpc", "brand"): (1, 0, 0.0),
        ("newsletter", "email", None): (2, 1, 0.0),
        ("(direct)", "(none)", None): (1, 1, 100.0),
        ("google", "cpc", "winter_shop"): (1, 2, 50.0),
        (None, None, None): (1, 1, 10.0),
        ("google", "organic", None): (0, 0, 0.0),
    }


def test_channel_report(window30, rules):
    report = acq.channel_report(acq.traffic_acquisition(S.session_summary(window30)), classifier(rules))
    got = {r.channel: (r.sessions, r.conversions, r.conversion_value) for r in report.collect()}
    assert got == {
        "search_paid": (1, 0, 0.0),
        "email": (2, 1, 0.0),
        "(other)": (2, 2, 110.0),
        "shopping_paid": (1, 2, 50.0),
        "search_organic": (0, 0, 0.0),
    }


@pytest.fixture(scope="module")
def journeys(fields, rules):
    chans = P.session_channels(S.session_summary(fields), classifier(rules, "with_direct"))
    return P.conversion_paths(chans, AS_OF, 90, 30)


def test_conversion_paths(journeys):
    got = {
        r.journey_id: (r.path_channels, r.path_timestamps, r.conversions_in_session, r.conversion_value)
        for r in P.path_table(journeys).collect()
    }
    assert got == {
        "u1.4": ("search_paid > email > direct", "14 > 7 > 0", 1, 100.0),
        "u2.1": ("search_paid", "0", 2, 50.0),
        "u2.2": ("search_paid > email", "1 > 0", 1, None),
        "u3.1": ("direct", "0", 1, 10.0),
    }


EXPECTED_CREDIT = {
    "attr_first_click": {"search_paid": 3, "email": 0, "direct": 1},
    "attr_last_click": {"search_paid": 1, "email": 1, "direct": 2},
    "attr_last_non_direct_click": {"search_paid": 1, "email": 2, "direct": 1},
    "attr_position": {"search_paid": 1.75, "email": 0.85, "direct": 1.4},
    "attr_time_decay": {"search_paid": 1.683673, "email": 0.806122, "direct": 1.510204},
    "attr_linear": {"search_paid": 1.833333, "email": 0.833333, "direct": 1.333333},
    "attr_markov": {"search_paid": 2.028571, "email": 0.685714, "direct": 1.285714},
}


def test_credit_per_channel(journeys):
    arrays = P.path_arrays(journeys)
    effects = A.markov_effect_map(arrays, conversion_col=None)
    credit = A.credit_by_channel(A.with_model_weights(arrays, effects)).collect()
    for model, expected in EXPECTED_CREDIT.items():
        got = {r.channel: r[model] for r in credit}
        for channel, value in expected.items():
            assert abs(got[channel] - value) < 1e-6, (model, channel, got[channel])


def test_removal_effects_and_shapley(journeys):
    arrays = P.path_arrays(journeys)
    effects = {r.channel: r for r in M.removal_effects(M.transitions(arrays, conversion_col=None)).collect()}
    for channel, effect in {"search_paid": 0.75, "email": 0.5, "direct": 0.5}.items():
        assert close(effects[channel].removal_effect, effect)
    assert close(effects["search_paid"].share * 4, 1.714286, 1e-6)
    shapley = {r.channel: r.shapley_value for r in SH.shapley_values(arrays).collect()}
    assert close(shapley["search_paid"], 1.833333, 1e-6)
    assert close(shapley["email"], 0.833333, 1e-6)
    assert close(shapley["direct"], 1.333333, 1e-6)


def test_no_events_give_no_rows_with_the_same_schema(spark, rules):
    empty = S.event_fields(events_df(spark, []))
    sessions = S.build_sessions(empty)
    assert sessions.count() == 0
    assert [f.name for f in sessions.schema] == [
        "ga_client_id", "session_id", "session_start", "touches", "conversions", "conversion_value"
    ]
    paths = P.path_table(P.conversion_paths(P.session_channels(S.session_summary(empty), classifier(rules, "with_direct")), AS_OF))
    assert paths.count() == 0
