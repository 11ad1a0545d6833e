"""Order rows, day shards and moved report ranges on small made-up tables."""

import datetime as dt
import os
import shutil

from helpers import event, events_df
from trailcredit.operators import orders as O
from trailcredit.plans import orders, refresh, shards, web
from trailcredit.schema import EVENTS

UTC = dt.timezone.utc


def purchase(order, who, gsid, time, revenue):
    row = list(event(who, gsid, time, "purchase", source="google", medium="cpc"))
    row[EVENTS.fieldNames().index("ecommerce")] = (revenue, order, None)
    return tuple(row)


def folder_with(spark, scratch_dir, sf001, rows):
    """A data folder of these events and the usual channel rules."""
    root = f"{scratch_dir}/tables"
    os.makedirs(root, exist_ok=True)
    events_df(spark, rows).write.mode("overwrite").parquet(f"{root}/web_events.parquet")
    if not os.path.exists(f"{root}/channel_rules.parquet"):
        shutil.copyfile(f"{sf001}/channel_rules.parquet", f"{root}/channel_rules.parquet")
    return root


def test_order_ledger(spark, scratch_dir, sf001):
    first = purchase("A1", "v", 1, "2026-11-01 10:00:00", None)
    rows = [
        first, first, purchase("A1", "v", 1, "2026-11-01 10:05:00", 7.0), purchase("A1", "v", 1, "2026-11-01 10:05:00", 6.0),
        purchase("B2", None, None, "2026-11-02 10:00:00", 3.0), purchase("B2", None, None, "2026-11-02 10:00:00", 3.0),
        purchase("C3", "w", 2, "2026-11-03 10:00:00", 1.0), purchase("C3", "u", 2, "2026-11-03 10:00:00", 1.0),
        *[purchase(name, "x", 1, "2026-11-04 10:00:00", 9.0) for name in (None, "", " \t", "(not set)", " (not set)")],
        event("v", 1, "2026-11-01 09:00:00", "page_view", source="mail", medium="email"),
    ]
    root, unnamed = folder_with(spark, scratch_dir, sf001, rows), f"{scratch_dir}/unnamed"
    found = {r["transaction_id"]: tuple(r)[1:] for r in orders.order_ledger(spark, root, unnamed).collect()}
    at = lambda day: dt.datetime(2026, 11, day, 10)
    assert found["A1"] == (at(1), "v", "v.1", "email", 6.0, 4, True)
    assert found["B2"] == (at(2), None, None, None, 3.0, 2, False)
    assert found["C3"][1:3] == ("u", "u.2") and found["C3"][5:] == (2, True)
    assert set(found) == {"A1", "B2", "C3", " (not set)"} and spark.read.parquet(unnamed).count() == 4


def test_repeats_change_only_copies(spark, sf001):
    rows = O.purchases(web.events(spark, sf001))
    once, twice = ({r["transaction_id"]: r for r in O.orders(df).collect()} for df in (rows, rows.unionByName(rows)))
    assert once and all(twice[k].asDict() == {**r.asDict(), "copies": 2 * r["copies"]} for k, r in once.items())


def test_day_shards(spark, scratch_dir, sf001):
    rows = [event("a", k, f"2026-11-{day:02} 10:00:00", "page_view", shard=f"202611{day + k:02}") for day in range(1, 9) for k in (0, 1, 1)]
    rows.append(event("a", 1, "2026-11-02 10:00:00", "page_view", shard="unknown"))
    root, target = folder_with(spark, scratch_dir, sf001, rows), f"{scratch_dir}/shards"
    found = [sorted(map(tuple, shards.event_day_shards(spark, root, "2026-11-04", 2, target).collect())) for _ in range(2)]
    assert found[0] == found[1] == [
        (f"events_202611{day:02}", dt.date(2026, 11, day), 3, dt.datetime(2026, 11, day - 1, 10), dt.datetime(2026, 11, day, 10)) for day in (2, 3)]
    stored = spark.read.parquet(target).select(*EVENTS.fieldNames())
    assert stored.exceptAll(events_df(spark, rows)).isEmpty() and stored.count() == len(rows)
    opened = {r[0] for r in shards.read_day_shards(spark, target, "2026-11-04", 2).select("_metadata.file_path").distinct().collect()}
    assert opened and all("events_20261102" in f or "events_20261103" in f for f in opened)
    new = events_df(spark, [event("b", 1, "2026-11-05 10:00:00", "scroll")])
    shards.store_day_shards(new, target)
    assert spark.read.parquet(target).where("shard = 'events_20261105'").count() == 1 and spark.read.parquet(target).count() == len(rows) - 2


def test_a_moved_range_sees_new_events(spark, scratch_dir, sf001):
    view = lambda who, day: event(who, 1, f"2026-11-{day} 10:00:00", "page_view", source="mail", medium="email")
    root, target = folder_with(spark, scratch_dir, sf001, [view("a", 10)]), f"{scratch_dir}/reports"
    refresh.daily_channel_report_refresh(spark, root, "2026-11-11", "2026-11-12", target=target)
    folder_with(spark, scratch_dir, sf001, [view("a", 10), view("late", 10), view("b", 12)])
    found = refresh.daily_channel_report_refresh(spark, root, "2026-11-11", "2026-11-13", target=target)
    assert {r["as_of"].day: r["sessions"] for r in found.collect()} == {11: 2, 12: 2, 13: 3}
