"""First-order Markov chain attribution.

Each journey is the state sequence ``(start)``, its channels, then
``(conversion)`` or ``(null)``. Counting adjacent pairs reduces any number of
journeys to one row per observed transition; that is the heavy, distributed
part, and it is combined map-side before the shuffle.

The removal effect of a state ``c`` is ``1 - p_c / p``, where ``p`` is the
probability that a walk from ``(start)`` is absorbed in ``(conversion)`` and
``p_c`` the same with every transition into ``c`` sent to ``(null)``. A walk
that never visits ``c`` is unaffected by its removal, and one that does
converts afterwards with ``c``'s own absorption probability ``h_c``, so
``p - p_c = f_c * h_c`` where ``f_c`` is the chance of ever reaching ``c``.
With the fundamental matrix ``N = (I - Q)^-1`` of the transient states,
``h = N r`` and ``f_c = N[start, c] / N[c, c]``: one factorisation gives
every state's effect exactly, cycles included, instead of one solve per
removed state.

The solve runs in one Python task on the aggregated transition table, whose
size is bounded by the square of the number of states, not by the data. That
suits channels, which are few; ``operators.reach`` solves chains whose states
come from the data across tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

START = "(start)"
CONVERSION = "(conversion)"
NULL = "(null)"


SOLUTION = T.StructType([
    T.StructField("state", T.StringType()),
    T.StructField("transient", T.BooleanType()),
    T.StructField("conversion_probability", T.DoubleType()),
    T.StructField("removal_effect", T.DoubleType()),
    T.StructField("share", T.DoubleType()),
])


def state_sequence(states: Column, conversion: Column) -> Column:
    end = F.when(conversion, F.lit(CONVERSION)).otherwise(F.lit(NULL))
    return F.concat(F.array(F.lit(START)), states, F.array(end))


def transitions(
    journeys: DataFrame,
    states_col: str = "path_channels",
    conversion_col: str | None = "conversion",
    self_loops: bool = False,
    keys: tuple[str, ...] = (),
) -> DataFrame:
    """``(*keys, from_state, to_state, transitions, probability)`` of the
    chain, or of one chain per value of ``keys``.

    ``conversion_col=None`` treats every journey as converting.
    """
    conversion = F.lit(True) if conversion_col is None else F.coalesce(F.col(conversion_col), F.lit(False))
    seq = state_sequence(F.col(states_col), conversion)
    m = F.size(seq) - 1
    pairs = F.zip_with(
        F.slice(seq, 1, m),
        F.slice(seq, 2, m),
        lambda a, b: F.struct(a.alias("from_state"), b.alias("to_state")),
    )
    edges = journeys.select(*keys, F.inline(pairs))
    if not self_loops:
        edges = edges.where(F.col("from_state") != F.col("to_state"))
    counted = edges.groupBy(*keys, "from_state", "to_state").agg(F.count(F.lit(1)).alias("transitions"))
    leaving = F.sum("transitions").over(Window.partitionBy(*keys, "from_state"))
    return counted.withColumn("probability", F.col("transitions") / leaving)


def solve_chain(edges: pd.DataFrame) -> pd.DataFrame:
    """Absorption probabilities and removal effects of a transition table.

    ``edges`` holds ``from_state, to_state, transitions``. Pure NumPy so it
    can be tested against brute force on its own.
    """
    absorbing = {CONVERSION, NULL}
    edges = edges[~edges["from_state"].isin(absorbing)]
    transient = sorted(set(edges["from_state"]))
    seen = set(transient) | set(edges["to_state"])
    n = len(transient)
    index = {s: i for i, s in enumerate(transient)}
    out_total = edges.groupby("from_state")["transitions"].sum()
    q = np.zeros((n, n))
    r = np.zeros(n)
    for f, t, c in edges[["from_state", "to_state", "transitions"]].itertuples(index=False):
        p = c / out_total[f]
        if t == CONVERSION:
            r[index[f]] += p
        elif t in index:
            q[index[f], index[t]] += p
        # transitions into (null) or into a state without way out are lost
    rows = []
    if n:
        fundamental = np.linalg.inv(np.eye(n) - q)
        h = fundamental @ r
    else:
        fundamental = np.zeros((0, 0))
        h = np.zeros(0)
    s = index.get(START)
    p_start = h[s] if s is not None else 0.0
    for state in sorted(seen - absorbing):
        i = index.get(state)
        prob = float(h[i]) if i is not None else 0.0
        effect = None
        if state != START:
            if p_start > 0 and i is not None and s is not None:
                reach = fundamental[s, i] / fundamental[i, i]
                effect = float(min(max(reach * h[i] / p_start, 0.0), 1.0))
            else:
                effect = 0.0
        rows.append((state, i is not None, prob, effect))
    out = pd.DataFrame(rows, columns=["state", "transient", "conversion_probability", "removal_effect"])
    total = out["removal_effect"].sum(skipna=True)
    out["share"] = out["removal_effect"] / total if total > 0 else np.where(out["removal_effect"].isna(), np.nan, 0.0)
    return out


def chain_solution(edges: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Solve the chain on an executor; one row per non-absorbing state.

    With ``keys`` every chain (one per key value) is solved in its own
    group, so independent chains run in parallel tasks. A group holds at most
    the square of its chain's states in edges, whatever the number of journeys.
    """
    schema = SOLUTION
    if keys:
        key_fields = [edges.schema[k] for k in keys]
        schema = T.StructType([*key_fields, *SOLUTION.fields])

    def solve(key: tuple, batch: pd.DataFrame) -> pd.DataFrame:
        out = solve_chain(batch)
        for name, value in zip(keys, key):
            out.insert(list(keys).index(name), name, value)
        return out

    grouping = list(keys) or [F.lit(0).alias("_chain")]
    return (
        edges.select(*keys, "from_state", "to_state", "transitions")
        .groupBy(*grouping)
        .applyInPandas(solve, schema)
    )


def removal_effects(edges: DataFrame, state_name: str = "channel", keys: tuple[str, ...] = ()) -> DataFrame:
    """``(*keys, state, removal_effect, share)``; shares sum to 1 per chain."""
    return chain_solution(edges, keys).where(F.col("state") != F.lit(START)).select(
        *keys, F.col("state").alias(state_name), "removal_effect", "share"
    )


def conversion_probabilities(edges: DataFrame) -> DataFrame:
    """Chance that a walk from each state with a way out ends converted."""
    return chain_solution(edges).where(F.col("transient")).select(
        "state", "conversion_probability"
    )


def score_map(scores: DataFrame, key: str, value: str) -> Column:
    """Inline a small ``key -> value`` table as a map literal.

    The table has one row per channel, so every task gets the lookup inside
    its plan with no join or shuffle.
    """
    rows = scores.select(key, value).collect()
    keys = [r[0] for r in rows if r[0] is not None]
    vals = [float(r[1] or 0.0) for r in rows if r[0] is not None]
    if not keys:
        return F.create_map().cast("map<string,double>")
    return F.map_from_arrays(
        F.array(*[F.lit(k) for k in keys]), F.array(*[F.lit(v) for v in vals])
    )
