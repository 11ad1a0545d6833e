"""End-to-end jobs checked against brute force in plain Python or against
the laws their results must obey."""

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from helpers import close
from trailcredit.operators import attribution as A
from trailcredit.operators import markov as M
from trailcredit.plans import attribution, exports, refresh, web

TOUCH_EVENTS = {"page_view", "user_engagement", "scroll"}


def param(bag, key, slot):
    for entry in bag or []:
        if entry["key"] == key:
            return (entry["value"] or {}).get(slot)
    return None


def lower(v):
    return v.lower() if v is not None else None


def brute_sessions(root, visitor="user_pseudo_id", conversion="purchase", lo="20261101", hi="20261130"):
    """Sessions of a window computed row by row in Python."""
    rows = pq.read_table(f"{root}/web_events.parquet").to_pylist()
    out = defaultdict(lambda: {"start": None, "touches": [], "conversions": 0, "value": None})
    for r in rows:
        if r["event_date"] is None or not (lo <= r["event_date"] <= hi):
            continue
        bag = r["event_params"]
        client = r[visitor]
        gsid = param(bag, "ga_session_id", "int_value")
        sid = None if client is None or gsid is None else f"{client}.{gsid}"
        s = out[(client, sid)]
        ts = r["event_timestamp"]
        if ts is not None and (s["start"] is None or ts < s["start"]):
            s["start"] = ts
        if r["event_name"] in TOUCH_EVENTS:
            s["touches"].append((
                ts,
                lower(param(bag, "source", "string_value")),
                lower(param(bag, "medium", "string_value")),
                lower(param(bag, "campaign", "string_value")),
                lower(param(bag, "name", "string_value")),
                param(bag, "entrances", "int_value"),
                param(bag, "ignore_referrer", "int_value"),
            ))
        if r["event_name"] == conversion:
            s["conversions"] += 1
        rev = (r["ecommerce"] or {}).get("purchase_revenue")
        if rev is not None:
            s["value"] = rev if s["value"] is None else s["value"] + rev
    return out


def nulls_first(t):
    return tuple((v is not None, v if v is not None else 0) for v in t)


def micros(ts):
    return int((ts.replace(tzinfo=dt.timezone.utc) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc))
               / dt.timedelta(microseconds=1))


def same_sessions(df, expected):
    got = {(r.ga_client_id, r.session_id): r for r in df.collect()}
    assert set(got) == set(expected)
    for key, s in expected.items():
        r = got[key]
        assert micros(r.session_start) == s["start"]
        assert r.conversions == s["conversions"]
        assert close(r.conversion_value, s["value"], 1e-9)
        touches = [tuple(t) for t in r.touches]
        assert touches == sorted(s["touches"], key=nulls_first)


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_sessions_by_customer_match_brute_force(spark, name):
    root = data_dir(name)
    same_sessions(web.sessions_by_customer(spark, root), brute_sessions(root, visitor="user_id"))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_sessions_with_another_conversion_match_brute_force(spark, name):
    root = data_dir(name)
    same_sessions(web.sessions_custom_conversion(spark, root), brute_sessions(root, conversion="add_to_cart"))


def test_converting_sessions_are_the_converting_sessions_of_the_period(spark, odd):
    expected = {
        k: s for k, s in brute_sessions(odd, lo="20260902", hi="20261130").items()
        if s["conversions"] > 0 and s["start"] is not None
        and dt.datetime.fromtimestamp(s["start"] / 1e6, dt.timezone.utc).date() >= dt.date(2026, 9, 2)
    }
    same_sessions(web.converting_sessions(spark, odd), expected)


def test_event_journey_credit_is_conserved_and_stored_per_date(spark, sf01, scratch_dir):
    by_channel = {r.channel: r for r in attribution.attribution_by_channel(spark, sf01).collect()}
    journeys = web.conversion_paths(spark, sf01).count()
    for m in A.STEP_MODELS:
        assert close(sum(r[m] for r in by_channel.values()), journeys, 1e-7)
    stored = attribution.channel_attribution_by_date(spark, sf01, target=f"{scratch_dir}/by_date")
    summed = stored.groupBy("channel").agg(*[F.sum(m).alias(m) for m in A.STEP_MODELS]).collect()
    assert {r.channel for r in summed} == set(by_channel)
    for r in summed:
        for m in A.STEP_MODELS:
            assert close(r[m], by_channel[r.channel][m], 1e-7)
    run = {r.channel: r for r in attribution.attribution_run(
        spark, sf01, journeys_target=f"{scratch_dir}/run_j", by_date_target=f"{scratch_dir}/run_d", echo=False
    ).collect()}
    assert set(run) == set(by_channel)
    for ch, r in run.items():
        for m in A.STEP_MODELS:
            assert close(r[m], by_channel[ch][m], 1e-7)


def test_stored_journey_weights_line_up_with_paths(spark, sf01, scratch_dir):
    stored = attribution.attributed_journeys(spark, sf01, target=f"{scratch_dir}/journeys")
    paths = {(r.ga_client_id, r.journey_id): r.path_channels for r in web.conversion_paths(spark, sf01).collect()}
    rows = stored.collect()
    assert len(rows) == len(paths)
    for r in rows:
        assert " > ".join(r.path_channels) == paths[(r.ga_client_id, r.journey_id)]
        for m in A.STEP_MODELS:
            assert len(r[m]) == len(r.path_channels) and close(sum(r[m]), 1.0, 1e-9)


def test_event_chain_effects_equal_the_chain_of_the_stored_paths(spark, sf01):
    got = {r.channel: r for r in attribution.markov_removal_effects_events(spark, sf01).collect()}
    arrays = web.conversion_paths(spark, sf01).select(
        F.split("path_channels", " > ").alias("path_channels")
    )
    want = {r.channel: r for r in M.removal_effects(M.transitions(arrays, conversion_col=None)).collect()}
    assert set(got) == set(want)
    for ch in want:
        assert close(got[ch].removal_effect, want[ch].removal_effect)
    assert close(sum(r.share for r in got.values()), 1.0)


def test_source_medium_chain_has_pair_states_and_whole_shares(spark, sf01):
    rows = attribution.markov_removal_effects_source_medium(spark, sf01).collect()
    assert len(rows) > 20
    assert all(" / " in r.state for r in rows)
    assert close(sum(r.share for r in rows), 1.0)
    assert all(0.0 <= r.removal_effect <= 1.0 for r in rows)


def test_self_loop_transitions_match_a_python_count(spark, sf01):
    journeys = exports.valid(spark, sf01, converting_only=False).select("path_channels", "conversion").collect()
    counts = Counter()
    for j in journeys:
        seq = ["(start)", *j.path_channels, "(conversion)" if j.conversion else "(null)"]
        counts.update(zip(seq, seq[1:]))
    leaving = Counter()
    for (a, _), n in counts.items():
        leaving[a] += n
    got = {(r.from_state, r.to_state): r for r in exports.markov_transitions_self_loops(spark, sf01).collect()}
    assert set(got) == set(counts)
    for key, n in counts.items():
        assert got[key].transitions == n
        assert close(got[key].probability, n / leaving[key[0]])


def test_conversion_probabilities_solve_the_chain(spark, sf01):
    edges = exports.markov_transitions(spark, sf01).collect()
    states = sorted({e.from_state for e in edges} - {"(conversion)", "(null)"})
    index = {s: i for i, s in enumerate(states)}
    q = np.zeros((len(states), len(states)))
    r = np.zeros(len(states))
    for e in edges:
        if e.from_state not in index:
            continue
        if e.to_state == "(conversion)":
            r[index[e.from_state]] += e.probability
        elif e.to_state in index:
            q[index[e.from_state], index[e.to_state]] += e.probability
    h = np.linalg.solve(np.eye(len(states)) - q, r)
    got = {row.state: row.conversion_probability for row in exports.channel_conversion_probability(spark, sf01).collect()}
    assert set(got) == set(states)
    for s, i in index.items():
        assert close(got[s], float(h[i]), 1e-9)


def test_time_decay_in_days_uses_whole_day_buckets(spark, sf01):
    hours = {r.journey_id: r.path_hours for r in exports.valid(spark, sf01).collect()}
    for r in exports.attr_time_decay_days(spark, sf01).collect():
        h = hours[r.journey_id]
        raw = [0.6 ** (x // 168 - min(y // 168 for y in h)) for x in h]
        assert all(close(a, b / sum(raw), 1e-9) for a, b in zip(r.weights, raw))


def test_model_comparison_shares_and_differences(spark, sf01):
    rows = exports.model_comparison(spark, sf01).collect()
    by_model = defaultdict(list)
    for r in rows:
        by_model[r.model].append(r)
    assert len(by_model) == 8
    for model, rs in by_model.items():
        assert close(sum(r.share for r in rs), 1.0, 1e-9)
    last = {r.channel: r.credit for r in by_model["attr_last_click"]}
    assert all(close(r.delta_vs_last_click, 0.0) for r in by_model["attr_last_click"])
    for r in by_model["attr_linear"]:
        assert close(r.delta_vs_last_click, r.credit - last[r.channel], 1e-9)


def test_stored_export_weights_equal_the_in_memory_models(spark, sf01, scratch_dir):
    stored = exports.path_exports_attribution(
        spark, sf01, target=f"{scratch_dir}/weights", quarantine=f"{scratch_dir}/quarantine"
    )
    fresh = {r.journey_id: r for r in exports.attributed(spark, sf01).collect()}
    rows = stored.collect()
    assert len(rows) == len(fresh)
    for r in rows:
        for m in A.STEP_MODELS:
            assert all(close(a, b) for a, b in zip(r[m], fresh[r.journey_id][m]))


def test_incremental_upsert_equals_sessions_over_every_shard(spark, sf001, scratch_dir):
    stored = refresh.sessions_incremental_upsert(spark, sf001, target=f"{scratch_dir}/sessions")
    whole = web.sessions_all(spark, sf001)
    assert stored.exceptAll(whole).count() == 0 and whole.exceptAll(stored).count() == 0
