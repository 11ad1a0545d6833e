"""Per-journey attribution weights as array expressions.

Each function maps a journey's aligned step arrays (channels oldest first,
hours until conversion) to an array of weights, one per step, that are
non-negative and sum to 1. They are built from Spark's higher-order array
functions, so they run inside the JVM on each row with no Python.

A lambda body is evaluated once per element, so a per-row quantity such as a
path's total or its last non-direct position must not be written inside the
lambda, or it is recomputed for every step. ``bind`` evaluates it once and
hands it to the body as a lambda variable.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and return ``body(value)``."""
    return F.aggregate(F.array(F.lit(0)), value, lambda acc, _: acc, body)


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def normalise(raw: Column) -> Column:
    """Divide every entry by the array's sum."""
    return bind(_sum(raw), lambda total: F.transform(raw, lambda x: x / total))


def first_click(channels: Column) -> Column:
    """All credit to the first step."""
    return F.transform(channels, lambda c, i: F.when(i == 0, F.lit(1.0)).otherwise(F.lit(0.0)))


def last_click(channels: Column) -> Column:
    """All credit to the last step."""
    n = F.size(channels)
    return F.transform(channels, lambda c, i: F.when(i == n - 1, F.lit(1.0)).otherwise(F.lit(0.0)))


def last_non_direct_click(channels: Column, skip: str = "direct") -> Column:
    """All credit to the last step whose channel is not ``skip``; to the
    last step when every step is ``skip``."""
    n = F.size(channels)
    last_other = F.array_max(
        F.transform(channels, lambda c, i: F.when(~c.eqNullSafe(F.lit(skip)), i).otherwise(F.lit(-1)))
    )
    target = F.when(last_other >= 0, last_other).otherwise(n - 1)
    return bind(
        target,
        lambda t: F.transform(channels, lambda c, i: F.when(i == t, F.lit(1.0)).otherwise(F.lit(0.0))),
    )


def position(channels: Column, first: float = 0.3, middle: float = 0.3, last: float = 0.4) -> Column:
    """Position-based credit. One step gets 1; two steps split the middle
    share evenly; otherwise the ends get ``first`` and ``last`` and the
    inner steps share ``middle``."""
    n = F.size(channels)
    return F.transform(
        channels,
        lambda c, i: F.when(n == 1, F.lit(1.0))
        .when((n == 2) & (i == 0), F.lit(first + middle / 2))
        .when(n == 2, F.lit(last + middle / 2))
        .when(i == 0, F.lit(first))
        .when(i == n - 1, F.lit(last))
        .otherwise(F.lit(middle) / (n - 2)),
    )


def time_decay(hours: Column, decay: float = 0.6, frequency: int = 7) -> Column:
    """``w_i`` proportional to ``decay ** floor(h_i / frequency)``.

    Exponents are shifted by their minimum first, so the newest bucket has
    weight 1 and long paths never underflow to all zeros.
    """
    buckets = F.transform(hours, lambda h: F.floor(h / F.lit(frequency)))
    return bind(
        F.array_min(buckets),
        lambda low: normalise(F.transform(buckets, lambda b: F.pow(F.lit(decay), b - low))),
    )


def linear(channels: Column) -> Column:
    """Equal credit for every step."""
    n = F.size(channels)
    return F.transform(channels, lambda c: F.lit(1.0) / n)


def proportional(channels: Column, score: Column) -> Column:
    """``w_i`` proportional to ``score[c_i]`` (a map column); equal weights
    when every score is 0 or missing."""
    n = F.size(channels)
    raw = F.transform(channels, lambda c: F.coalesce(F.try_element_at(score, c), F.lit(0.0)))
    return bind(
        _sum(raw),
        lambda total: F.when(total > 0, F.transform(raw, lambda x: x / total)).otherwise(
            F.transform(channels, lambda c: F.lit(1.0) / n)
        ),
    )
