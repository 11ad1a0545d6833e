"""What journeys without a conversion tell, on small made-up tables."""

import numpy as np

from helpers import close, event, events_df, exports_df
from trailcredit.operators import attribution as A
from trailcredit.operators import conversion_model as C
from trailcredit.operators import journeys as J
from trailcredit.operators import markov as M
from trailcredit.operators import paths as P
from trailcredit.operators import sessions as S


def channel_of_source(source, medium, campaign):
    return source


def journeys_of(spark, rows):
    channels = P.session_channels(S.session_summary(S.event_fields(events_df(spark, rows))), channel_of_source)
    pairs = P.journey_step_pairs(channels, P.journeys(channels, "2026-12-01", 90), 30).unionByName(P.last_session_pairs(channels, 30))
    return P.split_paths(P.path_table(P.ordered_paths(pairs)).withColumn("conversion", S.F.col("conversions_in_session") > 0))


def test_each_nonbuyer_has_one_journey(spark):
    view = lambda who, gsid, time, source: event(who, gsid, time, "page_view", source=source)
    rows = [
        view("buyer", 1, "2026-11-01 10:00:00", "ads"), view("buyer", 2, "2026-11-02 10:00:00", "mail"),
        event("buyer", 2, "2026-11-02 11:00:00", "purchase", revenue=5.0), view("buyer", 3, "2026-11-05 10:00:00", "late"),
        view("guest", 1, "2026-06-01 10:00:00", "old"), view("guest", 2, "2026-10-01 10:00:00", "ads"), view("guest", 3, "2026-10-31 10:00:00", "news"),
        view("two", 8, "2026-10-01 10:00:00", "x"), view("two", 9, "2026-10-01 10:00:00", "y"),
        view(None, 5, "2026-11-03 10:00:00", "nobody"), view("lost", None, "2026-11-03 10:00:00", "ads"),
    ]
    journeys = journeys_of(spark, rows)
    found = {(r["ga_client_id"], r["journey_id"]): (r["conversion"], r["path_channels"], r["path_hours"]) for r in journeys.collect()}
    assert found == {
        ("buyer", "buyer.2"): (True, ["ads", "mail"], [24, 0]), ("guest", "guest.3"): (False, ["ads", "news"], [720, 0]),
        ("two", "two.9"): (False, ["x", "y"], [0, 0]), ("lost", None): (False, ["ads"], [0]),
    }
    result = {r["channel"]: r for r in A.credit_with_reach(journeys, M.removal_effects(M.transitions(journeys))).collect()}
    assert (result["ads"]["converting_journeys"], result["ads"]["other_journeys"]) == (1, 2)
    assert close(sum(r["attr_markov"] for r in result.values()), 1.0) and close(sum(r["share"] for r in result.values()), 1.0)
    assert result["news"]["removal_effect"] == result["news"]["attr_markov"] == 0 and all(0 <= r["removal_effect"] <= 1 for r in result.values())


def made_up_journeys(spark, chance):
    rng = np.random.default_rng(2)
    rows = []
    for k in range(400):
        path = [str(c) for c in rng.choice(list("abcd"), rng.integers(1, 6), p=[0.5, 0.3, 0.15, 0.05])]
        rows.append((str(k), " > ".join(path), " > ".join("0" for _ in path), bool(rng.random() < chance(path)), 0, None))
    return J.valid_journeys(J.parse_path_exports(exports_df(spark, rows)), False), rows


def test_model_is_at_its_minimum(spark):
    journeys, rows = made_up_journeys(spark, lambda path: 0.1 + 0.5 * ("b" in path) - 0.05 * ("a" in path))
    found = {r["channel"]: r for r in C.channel_model(journeys).collect()}
    x = np.array([[c in r[1].split(" > ") for c in "abcd"] for r in rows], float)
    y, b = np.array([r[3] for r in rows], float), np.array([found[c]["coefficient"] for c in "abcd"])
    lo, hi = -30.0, 30.0  # the intercept is where predicted and true conversions are equal
    for _ in range(200):
        a = (lo + hi) / 2
        lo, hi = (a, hi) if (1 / (1 + np.exp(-(a + x @ b)))).sum() < y.sum() else (lo, a)
    p = 1 / (1 + np.exp(-(a + x @ b)))
    assert np.abs(x.T @ (p - y) / len(y) + 0.001 * b).max() < 1e-9
    for k, c in enumerate("abcd"):
        lost = (x[:, k] * (p - 1 / (1 + np.exp(-(a + x @ b - b[k]))))).sum()
        assert close(found[c]["lost_conversions"], lost, 1e-7) and found[c]["journeys"] == x[:, k].sum() and lost * b[k] > 0


def test_model_of_one_outcome_and_of_no_journeys(spark):
    for outcome in (0, 1):
        journeys, _ = made_up_journeys(spark, lambda path: outcome)
        assert {(r["coefficient"], r["lost_conversions"]) for r in C.channel_model(journeys).collect()} == {(0.0, 0.0)}
    assert C.channel_model(journeys.where("false")).collect() == []
    separable, _ = made_up_journeys(spark, lambda path: "b" in path)
    assert {r["channel"]: r["coefficient"] > 1 for r in C.channel_model(separable).collect()}["b"]
