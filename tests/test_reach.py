"""Chains with many states, solved in blocks, against one dense solve."""

import random

from helpers import close
from trailcredit.operators import markov as M
from trailcredit.operators.reach import reach_effects


def made_up_edges(spark, states, journeys, seed=5):
    """Transitions of random journeys made up for the test; all convert."""
    r = random.Random(seed)
    rows = [([f"s{min(int(r.expovariate(4 / states)), states - 1)}" for _ in range(r.randint(1, 9))],) for _ in range(journeys)]
    return M.transitions(spark.createDataFrame(rows, "path_channels array<string>"), conversion_col=None)


def test_blocks_agree_with_one_dense_solve(spark):
    edges = made_up_edges(spark, 40, 300)
    want = {r.state: r for r in M.removal_effects(edges, "state").collect()}
    for block in (7, 512):
        got = {r.state: r for r in reach_effects(edges, block=block).collect()}
        assert set(got) == set(want)
        for state, row in want.items():
            assert close(got[state].removal_effect, row.removal_effect, 1e-9)
            assert close(got[state].share, row.share, 1e-9)


def test_no_journeys_give_no_states(spark):
    empty = spark.createDataFrame([], "path_channels array<string>")
    assert reach_effects(M.transitions(empty, conversion_col=None)).count() == 0
