"""What keeping the stored session table current reads and writes."""

import os

from pyspark.sql import functions as F

from trailcredit.plans import refresh, web
from trailcredit.sources.upsert import replace_rows


def test_each_merge_reads_its_own_shard_only(spark, sf001, scratch_dir, monkeypatch):
    merged = []
    monkeypatch.setattr(refresh, "merge_sessions", lambda _, rows, shard, target: merged.append((shard, rows)))
    refresh.sessions_incremental_upsert(spark, sf001, target=os.path.join(scratch_dir, "sessions"))
    sizes = dict(web.events(spark, sf001).groupBy("event_date").count().collect())
    assert [shard for shard, _ in merged] == sorted(sizes)
    for shard, rows in merged[:3]:
        assert "PartitionFilters: [isnotnull(place" in rows._jdf.queryExecution().executedPlan().toString()
        assert rows.count() == sizes[shard]


def test_a_merge_stores_its_rows_once(spark, sf001, scratch_dir):
    def files():
        return sum(len(names) for _, _, names in os.walk(spark.conf.get("spark.checkpoint.dir")))

    ev, target, before = web.events(spark, sf001), os.path.join(scratch_dir, "sessions"), files()
    for shard in sorted(r[0] for r in ev.select("event_date").distinct().collect())[:2]:
        refresh.merge_sessions(spark, ev.where(F.col("event_date") == shard), shard, target)
    assert files() == before and spark.read.parquet(target).count() > 0


def test_replaced_rows_leave_the_others_of_their_partition(spark, scratch_dir):
    target = os.path.join(scratch_dir, "rows")
    for rows in (
        [("a", 1, 1), ("b", 1, 1), (None, 1, None), ("c", 1, 2)],
        [("b", 2, 1), (None, 2, None), ("d", 2, 1)],
    ):
        replace_rows(spark, spark.createDataFrame(rows, "visitor string, value long, day long"), target, ["visitor"], "day")
    stored = [tuple(r) for r in spark.read.parquet(target).collect()]
    assert len(stored) == 5 and set(stored) == {("a", 1, 1), ("b", 2, 1), ("d", 2, 1), (None, 2, None), ("c", 1, 2)}
