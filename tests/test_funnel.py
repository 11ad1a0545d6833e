"""The purchase funnel against every combination of events. All events here are made up for the tests."""

from itertools import product

import numpy as np

from trailcredit.functions.timecols import MICROS_PER_DAY
from trailcredit.operators import visitors as V
from trailcredit.plans import people

STEPS = ("view", "cart", "pay")


def furthest(events, lookback):
    """The longest run of steps, by trying one event for each."""
    times = [[at for at, name in events if name == step] for step in STEPS]
    for k in range(len(STEPS), 0, -1):
        if any(list(run) == sorted(run) and run[-1] - run[0] <= lookback * MICROS_PER_DAY for run in product(*times[:k])):
            return k
    return None


def test_steps_match_every_combination(spark):
    rng = np.random.default_rng(8)
    rows = [(f"v{rng.integers(60)}", int(rng.integers(8)) * MICROS_PER_DAY, str(rng.choice([*STEPS, "View", "scroll"]))) for _ in range(400)]
    rows += [*rows[:50], (None, 0, "view"), ("only cart", 0, "cart"), ("no name", 0, None)]
    found = V.steps_reached(spark.createDataFrame(rows, "user_pseudo_id string, event_timestamp long, event_name string"), STEPS, 2)
    visitors = {v for v, _, _ in rows if v}
    expected = {v: furthest([r[1:] for r in rows if r[0] == v], 2) for v in visitors}
    assert {r["user_pseudo_id"]: r["reached"] for r in found.collect()} == {v: k for v, k in expected.items() if k}


def test_first_session_names_the_channel(spark):
    reached = spark.createDataFrame([("a", 3), ("b", 1), ("c", 1)], "user_pseudo_id string, reached int")
    sessions = [("a", 2, 5, "email"), ("a", 1, 5, "direct"), ("b", None, 1, "email"), ("b", 7, 1, "direct"), ("c", 1, 1, "email")]
    found = V.funnel(reached, spark.createDataFrame(sessions, "ga_client_id string, session_id long, start_us long, channel string"), STEPS)
    assert {tuple(r) for r in found.collect()} == {
        ("direct", 1, "view", 2, 1.0), ("direct", 2, "cart", 1, 0.5), ("direct", 3, "pay", 1, 1.0),
        ("email", 1, "view", 1, 1.0), ("email", 2, "cart", 0, 0.0), ("email", 3, "pay", 0, None),
    }


def test_funnel_never_widens(spark, sf001):
    rows = people.purchase_funnel(spark, sf001).collect()
    counts = {(r["channel"], r["step"]): r["visitors"] for r in rows}
    assert rows and all(n <= counts[channel, step - 1] for (channel, step), n in counts.items() if step > 1)
