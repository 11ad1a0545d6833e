"""Attribution jobs on journeys built from the event export.

Journeys are the conversion paths of ``plans.web`` (every journey converts);
each is worth 1. The Markov chain is fitted on the same journeys. The stored path
table feeds both the chain and the weights, so the events are read once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcredit.operators import attribution as A
from trailcredit.operators import markov as M
from trailcredit.operators import paths as P
from trailcredit.operators.reach import reach_effects
from trailcredit.plans import web
from trailcredit.plans.web import AS_OF, LOOKBACK, PERIOD
from trailcredit.sources.sinks import ensure_checkpoint_dir, run_target, stored_step, write_partitioned, write_table

JOURNEY_COLS = (
    "ga_client_id",
    "journey_id",
    "conversion_date",
    "conversion_timestamp",
    "path_channels",
    "path_hours",
    "conversions_in_session",
    "conversion_value",
)


def default_target(spark: SparkSession, name: str, *run: object) -> str:
    return run_target(spark, f"trailcredit/{name}", *run)


def produced(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """The stored rows of the conversion dates in ``rows``; other runs may have stored more."""
    dates = [r[0] for r in rows.select("conversion_date").distinct().collect()]
    return stored.where(F.col("conversion_date").isin(dates))


def journey_arrays(spark: SparkSession, root: str, as_of=AS_OF, period: int = PERIOD,
                   lookback: int = LOOKBACK, paths: DataFrame | None = None) -> DataFrame:
    """Journeys with aligned channel and hour arrays: the stored path table,
    or ``paths`` cut from their lineage."""
    if paths is None:
        return P.split_paths(web.conversion_paths(spark, root, as_of, period, lookback)).select(*JOURNEY_COLS)
    ensure_checkpoint_dir(spark)
    return P.path_arrays(paths).select(*JOURNEY_COLS).checkpoint()


def attributed(journeys: DataFrame) -> DataFrame:
    effects = A.markov_effect_map(journeys, conversion_col=None)
    return A.with_model_weights(journeys, effects).select(*JOURNEY_COLS, *A.STEP_MODELS)


def attributed_journeys(spark: SparkSession, root: str, as_of=AS_OF, period: int = PERIOD,
                        lookback: int = LOOKBACK, target: str | None = None) -> DataFrame:
    """Store one row per journey with a weight array per model, partitioned
    by conversion date; a rerun replaces only the dates it covers."""
    journeys = journey_arrays(spark, root, as_of, period, lookback)
    target = target or default_target(spark, "attributed_journeys", root, as_of, period, lookback)
    write_partitioned(attributed(journeys), target, "conversion_date")
    return produced(spark.read.parquet(target), journeys).select(*JOURNEY_COLS, *A.STEP_MODELS)


def attribution_by_channel(spark: SparkSession, root: str, as_of=AS_OF, period: int = PERIOD,
                           lookback: int = LOOKBACK) -> DataFrame:
    """Total credit per channel under the seven models."""
    rows = attributed(journey_arrays(spark, root, as_of, period, lookback))
    return A.credit_by_channel(rows)


def channel_attribution_by_date(spark: SparkSession, root: str, as_of=AS_OF, period: int = PERIOD,
                                lookback: int = LOOKBACK, target: str | None = None) -> DataFrame:
    """Store credit per (conversion date, channel), overwriting only the
    dates produced; returns the stored rows."""
    journeys = journey_arrays(spark, root, as_of, period, lookback)
    rows = A.credit_by_channel(attributed(journeys), keys=("conversion_date",))
    target = target or default_target(spark, "channel_attribution_by_date", root, as_of, period, lookback)
    write_partitioned(rows, target, "conversion_date")
    return produced(spark.read.parquet(target), journeys).select("conversion_date", "channel", *A.STEP_MODELS)


def attribution_run(spark: SparkSession, root: str, as_of=AS_OF, period: int = PERIOD,
                    lookback: int = LOOKBACK, journeys_target: str | None = None,
                    by_date_target: str | None = None, echo: bool = True) -> DataFrame:
    """The scheduled job: events to stored per-journey weights and per-date
    channel credit. Returns (and prints) the credit per channel."""
    rows = attributed(journey_arrays(spark, root, as_of, period, lookback))
    ensure_checkpoint_dir(spark)
    rows = rows.checkpoint()
    journeys_target = journeys_target or default_target(spark, "attribution_run/attributed_journeys", root, as_of, period, lookback)
    by_date_target = by_date_target or default_target(spark, "attribution_run/channel_attribution_by_date", root, as_of, period, lookback)
    write_partitioned(rows, journeys_target, "conversion_date")
    by_date = A.credit_by_channel(rows, keys=("conversion_date",))
    write_partitioned(by_date, by_date_target, "conversion_date")
    stored = spark.read.parquet(by_date_target).where(
        F.col("conversion_date").isin([r[0] for r in rows.select("conversion_date").distinct().collect()])
    )
    totals = stored.groupBy("channel").agg(*[F.sum(m).alias(m) for m in A.STEP_MODELS])
    if echo:
        totals.orderBy("channel").show(truncate=False)
    return totals


def markov_removal_effects_events(spark: SparkSession, root: str, as_of=AS_OF, period: int = PERIOD,
                                  lookback: int = LOOKBACK) -> DataFrame:
    """Removal effects of the channel chain of the event journeys."""
    journeys = journey_arrays(spark, root, as_of, period, lookback)
    return M.removal_effects(M.transitions(journeys, conversion_col=None))


def attribution_with_nonbuyers(spark: SparkSession, root: str, as_of=AS_OF, period: int = PERIOD,
                               lookback: int = LOOKBACK, target: str | None = None) -> DataFrame:
    """Markov credit per channel from the journeys of buyers and of visitors who never bought.

    With buyers alone every walk through the chain ends in a conversion, so an effect only shows how many
    journeys a channel reaches. Here it also shows whether they convert. Both kinds of
    journey are stored in one path table, the latter with ``conversion`` false.
    """
    channels = stored_step(web.session_channels(spark, root, as_of, period))
    pairs = P.journey_step_pairs(channels, P.journeys(channels, as_of, period), lookback)
    paths = P.ordered_paths(pairs.unionByName(P.last_session_pairs(channels, lookback)))
    table = P.path_table(paths).withColumn("conversion", F.col("conversions_in_session") > 0)
    target = target or f"{default_target(spark, 'paths_with_nonbuyers', root, as_of, period, lookback)}/{uuid.uuid4().hex}"
    write_table(table, target)
    journeys = P.split_paths(spark.read.schema(table.schema).parquet(target))
    return A.credit_with_reach(journeys, stored_step(M.removal_effects(M.transitions(journeys))))


def markov_removal_effects_source_medium(spark: SparkSession, root: str, as_of=AS_OF,
                                         period: int = PERIOD, lookback: int = LOOKBACK) -> DataFrame:
    """Removal effects of a chain whose states are ``source / medium``."""
    paths = web.paths(spark, root, as_of, period, lookback, label=P.source_medium_state)
    journeys = journey_arrays(spark, root, paths=paths)
    return reach_effects(M.transitions(journeys, conversion_col=None))
