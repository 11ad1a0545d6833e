"""Streaming jobs; see the package docstring for the design."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcredit.functions.rules import classifier
from trailcredit.functions.timecols import MICROS_PER_DAY
from trailcredit.operators import acquisition as acq
from trailcredit.operators import attribution as A
from trailcredit.operators import paths as P
from trailcredit.operators import sessions as S
from trailcredit.operators.quality import lag_days
from trailcredit.plans.refresh import SESSION_COLS, merge_sessions, session_day
from trailcredit.schema import EVENTS
from trailcredit.sources.sinks import write_partitioned
from trailcredit.sources.upsert import in_values, read_or_none, replace_rows, upsert_partitions

KEYS = ["ga_client_id", "session_id"]
SUMMARY_COLS = ["start_us", "first_touch", "conversions", "conversion_value"]


def summary_merge() -> list:
    """How two partial summary rows of one session combine."""
    return [
        F.min("start_us").alias("start_us"),
        F.min("first_touch").alias("first_touch"),
        F.sum("conversions").alias("conversions"),
        F.sum("conversion_value").alias("conversion_value"),
    ]


PATH_COLS = [
    "ga_client_id",
    "journey_id",
    "conversion_date",
    "conversion_timestamp",
    "path_channels",
    "path_timestamps",
    "conversion",
    "conversions_in_session",
    "conversion_value",
]


def event_stream(spark: SparkSession, shard_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """New shard files under ``shard_dir`` as a stream, oldest first."""
    return (
        spark.readStream.schema(EVENTS)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(shard_dir)
    )


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything that has arrived, batch by batch, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def version(batch_id: int) -> str:
    return f"{batch_id:012d}"


def sessions_stream(
    spark: SparkSession,
    shard_dir: str,
    target: str,
    checkpoint: str,
    files_per_trigger: int = 1,
    late_target: str | None = None,
    max_lag_days: int | None = None,
) -> DataFrame:
    """Keep the session table current as shards arrive.

    With ``max_lag_days``, rows whose shard day is more than that many days
    after their local event day are left out of sessions and written,
    unchanged, to ``late_target`` (one partition per batch).
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch
        if max_lag_days is not None:
            late = F.coalesce(lag_days() > F.lit(max_lag_days), F.lit(False))
            write_partitioned(batch.where(late).withColumn("batch", F.lit(batch_id)), late_target, "batch")
            rows = batch.where(~late)
        merge_sessions(spark, rows, version(batch_id), target)

    run_batches(event_stream(spark, shard_dir, files_per_trigger), handle, checkpoint)
    stored = read_or_none(spark, target)
    if stored is None:
        return spark.createDataFrame([], S.build_sessions(S.event_fields(spark.createDataFrame([], EVENTS))).schema)
    return stored.select(*SESSION_COLS)


def _summary_rows(rows: DataFrame) -> DataFrame:
    fields = S.event_fields(rows)
    return fields.groupBy(*KEYS).agg(
        F.min("event_timestamp").alias("start_us"),
        S.first_touch_col(F.col("touch")).alias("first_touch"),
        F.count_if(F.coalesce(F.col("is_conversion"), F.lit(False))).alias("conversions"),
        F.sum("revenue").alias("conversion_value"),
    ).withColumn("session_day", session_day(F.col("session_id")))


def _merge_summary(spark: SparkSession, batch: DataFrame, batch_id: int, target: str) -> DataFrame:
    """Merge the batch into the session summary table; returns the batch's
    session keys and days."""
    new = _summary_rows(batch).checkpoint()
    upsert_partitions(spark, new, version(batch_id), target, KEYS, summary_merge(), SUMMARY_COLS)
    return new.select(*KEYS, "session_day")


def _flat(summary: DataFrame) -> DataFrame:
    return summary.select(
        *KEYS,
        "session_day",
        "start_us",
        F.timestamp_micros("start_us").alias("session_start"),
        F.col("first_touch.source").alias("source"),
        F.col("first_touch.medium").alias("medium"),
        F.col("first_touch.campaign").alias("campaign"),
        F.col("first_touch.name").alias("name"),
        "conversions",
        "conversion_value",
    )


def channel_report_stream(
    spark: SparkSession,
    shard_dir: str,
    rules: DataFrame,
    target: str,
    checkpoint: str,
    files_per_trigger: int = 1,
    rule_set: str = "default",
) -> DataFrame:
    """Keep the channel report current. Sessions are kept in a summary
    table; the report is kept per session day, and a batch recomputes only
    the days whose sessions it changed."""
    classify = classifier(rules, rule_set)
    summary_target, parts_target = f"{target}/summary", f"{target}/report_by_day"

    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = _merge_summary(spark, batch, batch_id, summary_target)
        days = [r[0] for r in changed.select("session_day").distinct().collect()]
        if not days:
            return
        stored = spark.read.parquet(summary_target).where(in_values("session_day", days))
        report = (
            acq.with_channel(_flat(stored), classify)
            .groupBy("session_day", "channel")
            .agg(
                F.count("session_id").alias("sessions"),
                F.sum("conversions").alias("conversions"),
                F.coalesce(F.sum("conversion_value"), F.lit(0.0)).alias("conversion_value"),
            )
        )
        write_partitioned(report, parts_target, "session_day")

    run_batches(event_stream(spark, shard_dir, files_per_trigger), handle, checkpoint)
    return spark.read.parquet(parts_target).groupBy("channel").agg(
        F.sum("sessions").alias("sessions"),
        F.sum("conversions").alias("conversions"),
        F.sum("conversion_value").alias("conversion_value"),
    )


def _update_paths(spark: SparkSession, changed: DataFrame, summary_target: str, paths_target: str,
                  classify, lookback: int) -> None:
    """Recompute every journey a batch can have changed and replace it.

    A changed session can only alter journeys of its visitor that start at
    or after its (new, earliest) start, so those journeys are rebuilt from
    the sessions since one ``lookback`` before it; anonymous journeys are their
    own single step, so only changed ones are rebuilt. Older sessions are
    skipped by the bounds that the stored files keep of their start.
    """
    stored, window = spark.read.parquet(summary_target), lookback * MICROS_PER_DAY
    days = [r[0] for r in changed.select("session_day").distinct().collect()]
    same = F.expr(" and ".join(f"c.{k} <=> s.{k}" for k in KEYS))
    now = _flat(stored.where(in_values("session_day", days))).alias("s").join(changed.alias("c"), same, "left_semi").checkpoint()
    known = now.where(F.col("ga_client_id").isNotNull()).groupBy("ga_client_id").agg(F.min("start_us").alias("from_us"))
    earliest = known.agg(F.min("from_us") - F.lit(window)).first()[0]
    recent = _flat(stored.where(F.col("start_us") >= F.lit(earliest)))
    mine = recent.join(known, "ga_client_id").where(F.col("start_us") >= F.col("from_us") - F.lit(window)).checkpoint()
    channels = P.session_channels(mine, classify)
    cut = mine.where(F.col("start_us") >= F.col("from_us")).drop("from_us")
    cut = cut.unionByName(now.where(F.col("ga_client_id").isNull()))
    journeys = P.session_channels(cut, classify).where(F.col("conversions") > 0)
    pairs = P.journey_step_pairs(channels, journeys, lookback)
    rebuilt = P.path_table(P.ordered_paths(pairs)).withColumn("session_day", session_day(F.col("journey_id")))
    replace_rows(spark, rebuilt, paths_target, ["ga_client_id", "journey_id"], "session_day")


def conversion_paths_stream(
    spark: SparkSession,
    shard_dir: str,
    rules: DataFrame,
    target: str,
    checkpoint: str,
    files_per_trigger: int = 1,
    lookback: int = 30,
    after_batch: Callable[[DataFrame, int], None] | None = None,
) -> DataFrame:
    """Emit and revise conversion paths as sessions arrive. Every session
    with a conversion is a journey; there is no period limit."""
    classify = classifier(rules, "with_direct")
    summary_target, paths_target = f"{target}/summary", f"{target}/paths"

    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = _merge_summary(spark, batch, batch_id, summary_target)
        _update_paths(spark, changed, summary_target, paths_target, classify, lookback)
        if after_batch is not None:
            after_batch(spark.read.parquet(paths_target), batch_id)

    run_batches(event_stream(spark, shard_dir, files_per_trigger), handle, checkpoint)
    return spark.read.parquet(paths_target).select(*PATH_COLS)


def _journeys_from_paths(paths: DataFrame) -> DataFrame:
    return paths.select(
        "ga_client_id",
        "journey_id",
        "conversion_date",
        F.split("path_channels", " > ", -1).alias("path_channels"),
        F.transform(F.split("path_timestamps", " > ", -1), lambda h: h.cast("long")).alias("path_hours"),
    )


def channel_attribution_stream(
    spark: SparkSession,
    shard_dir: str,
    rules: DataFrame,
    target: str,
    checkpoint: str,
    files_per_trigger: int = 1,
    lookback: int = 30,
) -> DataFrame:
    """Keep daily credit per channel current. After every batch the Markov
    chain is refitted on all journeys, since its effects move every weight,
    and the credit table is replaced."""
    credit_target = f"{target}/credit_by_date"

    def refresh_credit(paths: DataFrame, batch_id: int) -> None:
        journeys = _journeys_from_paths(paths).checkpoint()
        effects = A.markov_effect_map(journeys, conversion_col=None)
        credit = A.credit_by_channel(A.with_model_weights(journeys, effects), keys=("conversion_date",)).checkpoint()
        # One row per date and channel: replacing them all also clears dates that lost their journeys.
        credit.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("conversion_date").parquet(credit_target)

    conversion_paths_stream(
        spark, shard_dir, rules, f"{target}/journeys", checkpoint, files_per_trigger, lookback, refresh_credit
    )
    return spark.read.parquet(credit_target).select("conversion_date", "channel", *A.STEP_MODELS)
