"""Per-journey attribution models and credit totals.

Journeys carry aligned ``path_channels`` (array<string>) and ``path_hours``
(array<bigint>) arrays, oldest step first. Seven models add one weight array
each; totals explode the steps once and sum every model per channel, with
partial sums combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailcredit.functions import weights as W
from trailcredit.operators import markov as M

STEP_MODELS = (
    "attr_first_click",
    "attr_last_click",
    "attr_last_non_direct_click",
    "attr_position",
    "attr_time_decay",
    "attr_linear",
    "attr_markov",
)


def markov_effect_map(journeys: DataFrame, channels_col: str = "path_channels", conversion_col: str | None = "conversion") -> Column:
    """Removal effects of the chain fitted on ``journeys``, as a map column."""
    edges = M.transitions(journeys, channels_col, conversion_col)
    return M.score_map(M.removal_effects(edges), "channel", "removal_effect")


def with_model_weights(
    journeys: DataFrame,
    effects: Column,
    channels_col: str = "path_channels",
    hours_col: str = "path_hours",
    skip: str = "direct",
    first: float = 0.3,
    middle: float = 0.3,
    last: float = 0.4,
    decay: float = 0.6,
    frequency: int = 7,
) -> DataFrame:
    """Add the seven weight arrays, each aligned with the steps."""
    ch, hr = F.col(channels_col), F.col(hours_col)
    return journeys.withColumns({
        "attr_first_click": W.first_click(ch),
        "attr_last_click": W.last_click(ch),
        "attr_last_non_direct_click": W.last_non_direct_click(ch, skip),
        "attr_position": W.position(ch, first, middle, last),
        "attr_time_decay": W.time_decay(hr, decay, frequency),
        "attr_linear": W.linear(ch),
        "attr_markov": W.proportional(ch, effects),
    })


def step_credit(attributed: DataFrame, keys: tuple[str, ...] = (), value_col: str | None = None,
                models: tuple[str, ...] = STEP_MODELS, channels_col: str = "path_channels") -> DataFrame:
    """One row per step with each model's weight, scaled by the journey's
    worth (1, or ``value_col`` with NULL as 0)."""
    worth = F.lit(1.0) if value_col is None else F.coalesce(F.col(value_col).cast("double"), F.lit(0.0))
    zipped = F.arrays_zip(F.col(channels_col).alias("channel"), *[F.col(m).alias(m) for m in models])
    steps = attributed.select(*keys, worth.alias("_worth"), F.inline(zipped))
    return steps.select(*keys, "channel", *[(F.col(m) * F.col("_worth")).alias(m) for m in models])


def credit_by_channel(attributed: DataFrame, keys: tuple[str, ...] = (), value_col: str | None = None,
                      models: tuple[str, ...] = STEP_MODELS) -> DataFrame:
    """Total credit per ``(*keys, channel)`` for every model."""
    steps = step_credit(attributed, keys, value_col, models)
    return steps.groupBy(*keys, "channel").agg(*[F.sum(m).alias(m) for m in models])


def credit_with_reach(journeys: DataFrame, effects: DataFrame) -> DataFrame:
    """Per channel, the journeys of both kinds that contain it, its removal effect and
    share, and the credit of converting journeys in proportion to ``effects``.

    ``effects`` has a row per channel; ``journeys`` mark the converting ones in ``conversion``.
    """
    weights = W.proportional(F.col("path_channels"), M.score_map(effects, "channel", "removal_effect"))
    zero = F.lit(0).cast("long")
    reached = journeys.select(
        F.explode(F.array_distinct("path_channels")).alias("channel"),
        F.col("conversion").cast("long").alias("converting_journeys"),
        (~F.col("conversion")).cast("long").alias("other_journeys"),
        F.lit(0.0).alias("attr_markov"),
    )
    credited = journeys.where("conversion").select(F.inline(F.arrays_zip(F.col("path_channels").alias("channel"), weights.alias("attr_markov")))).select(
        "channel", zero.alias("converting_journeys"), zero.alias("other_journeys"), "attr_markov"
    )
    sums = ("converting_journeys", "other_journeys", "attr_markov")
    totals = reached.unionByName(credited).groupBy("channel").agg(*[F.sum(c).alias(c) for c in sums])
    return totals.join(effects, "channel").select("channel", *sums[:2], "removal_effect", "share", "attr_markov")


def model_comparison(by_channel: DataFrame, models: tuple[str, ...]) -> DataFrame:
    """Long table: credit, share of the model's total and difference from
    last click, per ``(model, channel)``.

    The per-model totals come from the small per-channel table itself.
    """
    totals = by_channel.agg(*[F.sum(m).alias(m) for m in models]).first()
    stacked = [
        F.struct(
            F.lit(m).alias("model"),
            F.col(m).alias("credit"),
            (F.col(m) / F.lit(totals[m]) if totals[m] else F.lit(None).cast("double")).alias("share"),
            (F.col(m) - F.col("attr_last_click")).alias("delta_vs_last_click"),
        )
        for m in models
    ]
    return by_channel.select("channel", F.inline(F.array(*stacked))).select(
        "model", "channel", "credit", "share", "delta_vs_last_click"
    )
