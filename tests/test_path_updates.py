"""What a batch of the path stream rebuilds."""

from pyspark.sql import functions as F

from trailcredit.plans.refresh import session_day
from trailcredit.streaming import jobs

DAY = 86_400
TOUCH = "struct<source:string,medium:string,campaign:string,name:string>"


def test_only_journeys_that_changed_are_rebuilt(spark, scratch_dir, monkeypatch):
    """Old journeys, anonymous or not, stay as they are; steps reach back one lookback."""
    rows = [(None, f"x.{d * DAY}", d, 1) for d in (100, 150)]
    rows += [("a", f"a.{d * DAY}", d, n) for d, n in ((100, 1), (149, 0), (170, 0), (180, 1))]
    summary = spark.createDataFrame(rows, "ga_client_id string, session_id string, day long, conversions long").select(
        "ga_client_id", "session_id", (F.col("day") * DAY * 1_000_000).alias("start_us"), F.lit(None).cast(TOUCH).alias("first_touch"),
        "conversions", F.lit(1.0).alias("conversion_value"), session_day(F.col("session_id")).alias("session_day"),
    )
    summary.write.partitionBy("session_day").parquet(f"{scratch_dir}/summary")
    changed = summary.where("session_day in (150, 180)").select("ga_client_id", "session_id", "session_day")
    rebuilt = []
    monkeypatch.setattr(jobs, "replace_rows", lambda spark, rows, *rest: rebuilt.extend(rows.collect()))
    spark.sparkContext.setCheckpointDir(f"{scratch_dir}/checkpoints")
    jobs._update_paths(spark, changed, f"{scratch_dir}/summary", f"{scratch_dir}/paths", lambda s, m, c: F.lit("Direct"), 30)
    assert sorted((r["session_day"], r["path_timestamps"]) for r in rebuilt) == [(150, "0"), (180, "240 > 0")]
