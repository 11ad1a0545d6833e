"""How each channel changes the chance that a journey converts.

A logistic regression on which channels a journey contains. Journeys are
counted per set of channels first; the fit then reads only these counts. Every Newton
step is one pass over them: each task adds up the gradient and curvature of its
part, a square of the number of channels, and the sums decide the next step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailcredit.sources.sinks import stored_step

MODEL = "channel string, journeys long, coefficient double, lost_conversions double"
#: (whether each set holds each channel, journeys, converting journeys) -> numbers that add up over sets
Sums = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def chance(score: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(score / 2))


def added_up(sets: DataFrame, channels: list[str], sums: Sums) -> np.ndarray:
    """``sums`` over all channel sets, added up task by task."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            held = batch["channels"]
            rows = np.repeat(np.arange(len(batch)), held.value_lengths().to_numpy())
            has = np.zeros((len(batch), len(channels)))
            has[rows, pc.index_in(held.flatten(), pa.array(channels, pa.string())).to_numpy()] = 1
            total = total + sums(has, batch["journeys"].to_numpy(), batch["converting"].to_numpy())
        if isinstance(total, np.ndarray):
            yield pa.record_batch([pa.array([total.tolist()])], names=["sums"])

    return np.sum([r["sums"] for r in sets.mapInArrow(part, "sums array<double>").collect()], axis=0)


def fit(sets: DataFrame, channels: list[str], penalty: float, tolerance: float = 1e-12) -> np.ndarray:
    """The intercept and one coefficient per channel at the minimum of the mean
    negative log-likelihood plus half the ``penalty`` times the squared coefficients."""
    size = len(channels) + 1
    ridge = np.append(0.0, np.full(len(channels), penalty))

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        def sums(has: np.ndarray, n: np.ndarray, converting: np.ndarray) -> np.ndarray:
            x = np.column_stack([np.ones(len(has)), has])
            score = x @ weights
            p = chance(score)
            value = n @ np.logaddexp(0, score) - converting @ score
            return np.concatenate([[n.sum(), value], x.T @ (n * p - converting), ((x.T * (n * p * (1 - p))) @ x).ravel()])

        total = added_up(sets, channels, sums)
        total = total[1:] / total[0]
        return total[0] + ridge @ weights**2 / 2, total[1 : size + 1] + ridge * weights, total[size + 1 :].reshape(size, size) + np.diag(ridge)

    weights = np.zeros(size)
    value, slope, bend = loss(weights)
    while np.abs(slope).max() > tolerance:
        step = np.linalg.solve(bend, slope)
        better = loss(weights - step)
        while better[0] > value + 1e-15 * abs(value) and np.abs(step).max() > 1e-12:
            step /= 2
            better = loss(weights - step)
        if np.abs(better[1]).max() >= np.abs(slope).max() and better[0] >= value:
            break  # as exact as the numbers allow
        weights, (value, slope, bend) = weights - step, better
    return weights


def channel_model(journeys: DataFrame, penalty: float = 0.001) -> DataFrame:
    """Per channel, the journeys with it, its coefficient and the conversions lost without it.

    Needs ``path_channels`` and ``conversion`` (NULL counts as false). If all journeys or none convert, nothing can be
    learnt and both figures are 0. No journeys give no rows.
    """
    held = F.array_sort(F.array_distinct("path_channels")).alias("channels")
    sets = stored_step(journeys.groupBy(held).agg(F.count(F.lit(1)).alias("journeys"), F.count_if(F.coalesce("conversion", F.lit(False))).alias("converting")))
    seen = dict(sets.select(F.explode("channels").alias("channel"), "journeys").groupBy("channel").agg(F.sum("journeys")).orderBy("channel").collect())
    channels = list(seen)
    coefficients = lost = np.zeros(len(channels))
    total = sets.agg(F.sum("journeys").alias("all"), F.sum("converting").alias("converting")).first()
    if channels and 0 < total["converting"] < total["all"]:
        weights = fit(sets, channels, penalty)
        coefficients = weights[1:]

        def without(has: np.ndarray, n: np.ndarray, _: np.ndarray) -> np.ndarray:
            score = weights[0] + has @ coefficients
            return (n[:, None] * has * (chance(score)[:, None] - chance(score[:, None] - coefficients))).sum(axis=0)

        lost = added_up(sets, channels, without)
    rows = [(c, seen[c], float(b), float(x)) for c, b, x in zip(channels, coefficients, lost)]
    return journeys.sparkSession.createDataFrame(rows, MODEL)
