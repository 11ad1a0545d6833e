"""Jobs over exported journeys (``path_exports``).

Exported rows are parsed and checked first; malformed rows are set aside
with a reason and can be stored in a quarantine table. Models and reports
then run on the valid journeys only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcredit.operators import attribution as A
from trailcredit.operators import journeys as J
from trailcredit.operators import markov as M
from trailcredit.operators import path_reports as R
from trailcredit.operators import shapley as SH
from trailcredit.operators.conversion_model import channel_model
from trailcredit.operators.sequences import frequent_sequences
from trailcredit.functions import weights as W
from trailcredit.plans.attribution import produced
from trailcredit.sources.sinks import ensure_checkpoint_dir, run_target, write_partitioned, write_table
from trailcredit.sources.tables import read_path_exports, table_path


def exports(spark: SparkSession, root: str) -> DataFrame:
    return read_path_exports(spark, table_path(root, "path_exports"))


def parsed(spark: SparkSession, root: str) -> DataFrame:
    return J.parse_path_exports(exports(spark, root))


def parsed_once(spark: SparkSession, root: str) -> DataFrame:
    """Parsed journeys cut from their lineage, for jobs that read them
    several times (chain fit, weights, Shapley)."""
    ensure_checkpoint_dir(spark)
    return parsed(spark, root).checkpoint()


def valid(spark: SparkSession, root: str, converting_only: bool = True,
          journeys: DataFrame | None = None) -> DataFrame:
    return J.valid_journeys(parsed(spark, root) if journeys is None else journeys, converting_only)


def default_target(spark: SparkSession, name: str, root: str) -> str:
    return run_target(spark, f"trailcredit/{name}", root)


def journeys_from_path_exports(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Parse exported paths; store invalid rows with their reason in the
    quarantine table and return every distinct row with ``valid``/``reason``."""
    result = parsed_once(spark, root)
    target = quarantine or default_target(spark, "path_exports_quarantine", root)
    write_table(result.where(~F.col("valid")), target)
    return result


def path_exports_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Usable and set-aside exported journeys per reason."""
    return J.validation_report(exports(spark, root), parsed(spark, root))


def _weights(spark: SparkSession, root: str, column) -> DataFrame:
    return valid(spark, root).select("journey_id", column.alias("weights"))


def attr_first_click(spark: SparkSession, root: str) -> DataFrame:
    return _weights(spark, root, W.first_click(F.col("path_channels")))


def attr_last_click(spark: SparkSession, root: str) -> DataFrame:
    return _weights(spark, root, W.last_click(F.col("path_channels")))


def attr_last_non_direct_click(spark: SparkSession, root: str, skip: str = "direct") -> DataFrame:
    return _weights(spark, root, W.last_non_direct_click(F.col("path_channels"), skip))


def attr_position(spark: SparkSession, root: str, first: float = 0.3, middle: float = 0.3,
                  last: float = 0.4) -> DataFrame:
    return _weights(spark, root, W.position(F.col("path_channels"), first, middle, last))


def attr_time_decay(spark: SparkSession, root: str, decay: float = 0.6, frequency: int = 7) -> DataFrame:
    return _weights(spark, root, W.time_decay(F.col("path_hours"), decay, frequency))


def attr_time_decay_days(spark: SparkSession, root: str) -> DataFrame:
    """Time decay with buckets of whole days (168 hours)."""
    return attr_time_decay(spark, root, 0.6, 168)


def attr_linear(spark: SparkSession, root: str) -> DataFrame:
    return _weights(spark, root, W.linear(F.col("path_channels")))


def markov_transitions(spark: SparkSession, root: str, self_loops: bool = False,
                       journeys: DataFrame | None = None) -> DataFrame:
    """Transition chain of all valid journeys, converting or not."""
    return M.transitions(valid(spark, root, False, journeys), self_loops=self_loops)


def markov_transitions_self_loops(spark: SparkSession, root: str) -> DataFrame:
    return markov_transitions(spark, root, self_loops=True)


def markov_removal_effects(spark: SparkSession, root: str, journeys: DataFrame | None = None) -> DataFrame:
    return M.removal_effects(markov_transitions(spark, root, journeys=journeys))


def channel_conversion_probability(spark: SparkSession, root: str) -> DataFrame:
    return M.conversion_probabilities(markov_transitions(spark, root))


def channel_conversion_model(spark: SparkSession, root: str, penalty: float = 0.001) -> DataFrame:
    """How each channel changes the chance of conversion, learnt from all valid journeys,
    and how many conversions would be lost without it."""
    return channel_model(valid(spark, root, converting_only=False), penalty)


def frequent_step_sequences(spark: SparkSession, root: str, min_share: float = 0.01, min_journeys: int = 10) -> DataFrame:
    """Channel sequences, with gaps, that many valid journeys contain, and whether such journeys convert more often."""
    return frequent_sequences(valid(spark, root, converting_only=False), min_share, min_journeys)


def effect_map(spark: SparkSession, root: str, journeys: DataFrame | None = None):
    return M.score_map(markov_removal_effects(spark, root, journeys), "channel", "removal_effect")


def attr_markov(spark: SparkSession, root: str) -> DataFrame:
    journeys = parsed_once(spark, root)
    weights = W.proportional(F.col("path_channels"), effect_map(spark, root, journeys))
    return valid(spark, root, journeys=journeys).select("journey_id", weights.alias("weights"))


def attr_shapley(spark: SparkSession, root: str, size: int = 4) -> DataFrame:
    return SH.shapley_values(valid(spark, root), size=size)


def attr_shapley_by_position(spark: SparkSession, root: str, size: int = 4) -> DataFrame:
    return SH.shapley_by_position(valid(spark, root), size=size)


def attributed(spark: SparkSession, root: str, journeys: DataFrame | None = None) -> DataFrame:
    """Valid converting journeys with the seven weight arrays."""
    journeys = parsed_once(spark, root) if journeys is None else journeys
    return A.with_model_weights(valid(spark, root, journeys=journeys), effect_map(spark, root, journeys))


def path_exports_attribution(spark: SparkSession, root: str, target: str | None = None,
                             quarantine: str | None = None) -> DataFrame:
    """Store per-journey weights partitioned by conversion date, after
    setting malformed rows aside; returns the stored rows."""
    everything = parsed_once(spark, root)
    write_table(everything.where(~F.col("valid")),
                quarantine or default_target(spark, "path_exports_quarantine", root))
    rows = attributed(spark, root, everything).select(
        "journey_id", "conversion_date", "path_channels", "path_hours", *A.STEP_MODELS
    )
    target = target or default_target(spark, "path_exports_attribution", root)
    write_partitioned(rows, target, "conversion_date")
    return produced(spark.read.parquet(target), everything.where("valid")).select(
        "journey_id", "conversion_date", "path_channels", "path_hours", *A.STEP_MODELS
    )


def attribution_by_channel_exports(spark: SparkSession, root: str) -> DataFrame:
    """Total credit per channel under all eight models."""
    journeys = parsed_once(spark, root)
    by_channel = A.credit_by_channel(attributed(spark, root, journeys))
    shapley = SH.shapley_values(valid(spark, root, journeys=journeys)).withColumnRenamed(
        "shapley_value", "attr_shapley"
    )
    return by_channel.join(shapley, "channel", "left").select(
        "channel", *A.STEP_MODELS, F.coalesce(F.col("attr_shapley"), F.lit(0.0)).alias("attr_shapley")
    )


def channel_attribution_by_date_exports(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store credit per conversion date and channel; a rerun overwrites only
    the dates it produces. Returns the stored rows."""
    journeys = parsed_once(spark, root)
    rows = A.credit_by_channel(attributed(spark, root, journeys), keys=("conversion_date",))
    target = target or default_target(spark, "channel_attribution_by_date_exports", root)
    write_partitioned(rows, target, "conversion_date")
    return produced(spark.read.parquet(target), journeys.where("valid")).select("conversion_date", "channel", *A.STEP_MODELS)


def attribution_value_weighted(spark: SparkSession, root: str) -> DataFrame:
    """Revenue instead of journey counts, under the seven per-journey models."""
    return A.credit_by_channel(attributed(spark, root), value_col="conversion_value")


def attribution_by_date_value_weighted(spark: SparkSession, root: str) -> DataFrame:
    """Revenue credit per conversion date and channel under the seven
    per-journey models; summing the dates gives ``attribution_value_weighted``."""
    return A.credit_by_channel(attributed(spark, root), keys=("conversion_date",), value_col="conversion_value")


def markov_removal_effects_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Removal effects of a chain fitted on each conversion month's valid
    journeys alone, to follow how channel effects drift. The months' chains
    are solved in parallel, one task each."""
    journeys = valid(spark, root, False).withColumn("conversion_month", F.trunc("conversion_date", "month"))
    edges = M.transitions(journeys, keys=("conversion_month",))
    return M.removal_effects(edges, keys=("conversion_month",))


def model_comparison(spark: SparkSession, root: str) -> DataFrame:
    models = (*A.STEP_MODELS, "attr_shapley")
    return A.model_comparison(attribution_by_channel_exports(spark, root), models)


def assisted_conversions(spark: SparkSession, root: str) -> DataFrame:
    return R.assisted_conversions(valid(spark, root))


def top_conversion_paths(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return R.top_conversion_paths(valid(spark, root), k)


def path_length_distribution(spark: SparkSession, root: str) -> DataFrame:
    return R.path_length_distribution(valid(spark, root, converting_only=False))


def time_to_conversion_distribution(spark: SparkSession, root: str) -> DataFrame:
    return R.time_to_conversion_distribution(valid(spark, root))


def conversion_lag_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return R.conversion_lag_by_channel(valid(spark, root))


def channel_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return R.channel_cooccurrence(valid(spark, root))


def approx_path_hours_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return R.approx_path_hours_quantiles(valid(spark, root))


def approx_top_paths(spark: SparkSession, root: str) -> DataFrame:
    return R.approx_top_paths(valid(spark, root))
