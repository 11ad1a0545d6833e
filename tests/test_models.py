"""Per-journey models, the Markov solve and Shapley on small made-up paths."""

import itertools
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from helpers import close
from trailcredit.functions import weights as W
from trailcredit.operators import markov as M
from trailcredit.operators import shapley as SH


def weights(spark, fn, channels, hours=None):
    hours = hours or [0] * len(channels)
    df = spark.createDataFrame([(channels, hours)], "c array<string>, h array<bigint>")
    return df.select(fn(F.col("c"), F.col("h")).alias("w")).first().w


def test_last_non_direct_falls_back_to_the_last_step(spark):
    assert weights(spark, lambda c, h: W.last_non_direct_click(c), ["direct", "direct"]) == [0.0, 1.0]
    assert weights(spark, lambda c, h: W.last_non_direct_click(c), ["a", "direct"]) == [1.0, 0.0]


def test_position_shares(spark):
    got = weights(spark, lambda c, h: W.position(c), list("abcde"))
    assert all(close(a, b) for a, b in zip(got, [0.3, 0.1, 0.1, 0.1, 0.4]))
    assert weights(spark, lambda c, h: W.position(c), ["a"]) == [1.0]
    got = weights(spark, lambda c, h: W.position(c), ["a", "b"])
    assert close(got[0], 0.45) and close(got[1], 0.55)


def test_time_decay_buckets_and_no_underflow(spark):
    got = weights(spark, lambda c, h: W.time_decay(h), ["a", "b", "c"], [7, 6, 0])
    assert all(close(a, b) for a, b in zip(got, [3 / 13, 5 / 13, 5 / 13]))
    got = weights(spark, lambda c, h: W.time_decay(h), ["a", "b"], [10_000_000, 9_999_999])
    assert close(sum(got), 1.0) and all(w >= 0 for w in got)


def test_linear_and_shapley_on_repeats(spark):
    got = weights(spark, lambda c, h: W.linear(c), ["a", "a", "b"])
    assert close(got[0] + got[1], 2 / 3)
    df = spark.createDataFrame([(["a", "a", "b"],)], "path_channels array<string>")
    values = {r.channel: r.shapley_value for r in SH.shapley_values(df).collect()}
    assert close(values["a"], 0.5) and close(values["b"], 0.5)


def test_shapley_keeps_the_last_four_distinct(spark):
    df = spark.createDataFrame([(list("abcde"),)], "path_channels array<string>")
    values = {r.channel: r.shapley_value for r in SH.shapley_values(df).collect()}
    assert "a" not in values and all(close(values[c], 0.25) for c in "bcde")
    pos = {(r.channel, r.position): r.credit for r in SH.shapley_by_position(df).collect()}
    assert sorted(pos) == [("b", 1), ("c", 2), ("d", 3), ("e", 4)]


def test_transitions_drop_self_loops(spark):
    df = spark.createDataFrame([(["a", "a", "b"], True)], "path_channels array<string>, conversion boolean")
    edges = {(r.from_state, r.to_state) for r in M.transitions(df).collect()}
    assert edges == {("(start)", "a"), ("a", "b"), ("b", "(conversion)")}
    loops = {(r.from_state, r.to_state) for r in M.transitions(df, self_loops=True).collect()}
    assert ("a", "a") in loops


def test_cycle_removal_effects(spark):
    df = spark.createDataFrame(
        [(["a", "b", "a"], True), (["b"], True)], "path_channels array<string>, conversion boolean"
    )
    effects = {r.channel: r.removal_effect for r in M.removal_effects(M.transitions(df)).collect()}
    assert close(effects["a"], 0.75) and close(effects["b"], 0.75)


def brute_force_effects(edges: pd.DataFrame) -> dict[str, float]:
    """One linear solve per removed state, with its incoming edges sent to
    (null) -- the definition, without the shortcut."""
    states = sorted(set(edges.from_state) - {M.CONVERSION, M.NULL})
    idx = {s: i for i, s in enumerate(states)}
    total = edges.groupby("from_state").transitions.sum()

    def p_convert(removed):
        n = len(states)
        a = np.eye(n)
        b = np.zeros(n)
        for f, t, c in edges[["from_state", "to_state", "transitions"]].itertuples(index=False):
            if f == removed:
                continue
            p = c / total[f]
            if t == M.CONVERSION:
                b[idx[f]] += p
            elif t in idx and t != removed:
                a[idx[f], idx[t]] -= p
        if removed is not None:
            a[idx[removed]] = 0
            a[idx[removed], idx[removed]] = 1
            b[idx[removed]] = 0
        return np.linalg.solve(a, b)[idx[M.START]]

    p = p_convert(None)
    return {s: 1 - p_convert(s) / p for s in states if s != M.START}


@pytest.mark.parametrize("seed", range(5))
def test_solve_matches_brute_force_on_random_chains(seed):
    rnd = random.Random(seed)
    channels = [f"c{i}" for i in range(rnd.randint(2, 7))]
    rows = {}
    for _ in range(60):
        path = [rnd.choice(channels) for _ in range(rnd.randint(1, 6))]
        seq = [M.START, *path, M.CONVERSION if rnd.random() < 0.6 else M.NULL]
        for a, b in itertools.pairwise(seq):
            if a != b:
                rows[(a, b)] = rows.get((a, b), 0) + 1
    edges = pd.DataFrame([(a, b, c) for (a, b), c in rows.items()], columns=["from_state", "to_state", "transitions"])
    solved = M.solve_chain(edges).set_index("state")
    expected = brute_force_effects(edges)
    for state, effect in expected.items():
        assert abs(solved.loc[state, "removal_effect"] - effect) < 1e-9
    assert abs(solved["share"].sum() - 1) < 1e-9
