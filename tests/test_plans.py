"""Shapes of the physical plans that matter at scale."""

from trailcredit.operators import paths as P
from trailcredit.plans import exports, web


def plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_shard_window_reaches_the_scan(spark, sf01):
    text = plan(web.channel_report(spark, sf01))
    assert "GreaterThanOrEqual(event_date,20261101)" in text
    assert "LessThanOrEqual(event_date,20261130)" in text


def test_scan_reads_only_needed_columns(spark, sf01):
    text = plan(web.traffic_acquisition(spark, sf01))
    assert "ReadSchema" in text
    read = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "device" not in read and "geo" not in read and "transaction_id" not in read


def test_no_cartesian_products_or_row_python(spark, sf01):
    for df in (P.path_table(web.paths(spark, sf01)), exports.attribution_by_channel_exports(spark, sf01),
               web.channel_report(spark, sf01), exports.channel_cooccurrence(spark, sf01)):
        text = plan(df)
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_lookback_join_is_an_equi_join_on_visitor_and_day(spark, sf01):
    text = plan(P.path_table(web.paths(spark, sf01)))
    assert ("SortMergeJoin" in text or "BroadcastHashJoin" in text or "ShuffledHashJoin" in text)
    assert "day" in text
