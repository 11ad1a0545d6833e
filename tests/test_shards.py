"""The event export's layout: declared columns and one folder per day."""

import pytest

from helpers import event, events_df
from trailcredit.sources.events import read_events, read_sharded_events


def test_missing_column_is_an_error(spark, scratch_dir):
    path = f"{scratch_dir}/events"
    events_df(spark, [event("v", 1, "2026-11-01T10:00:00", "page_view")]).drop("event_params").write.parquet(path)
    with pytest.raises(ValueError, match="event_params"):
        read_events(spark, path)


def test_day_folders_outside_the_range_are_not_read(spark, scratch_dir):
    for day in ("20261101", "20261102", "20261103"):
        time = f"{day[:4]}-{day[4:6]}-{day[6:]}T10:00:00"
        events_df(spark, [event(day, 1, time, "page_view")]).drop("event_date").write.parquet(f"{scratch_dir}/events_{day}")
    some = read_sharded_events(spark, scratch_dir, first="2026-11-02", last="2026-11-03")
    assert {(r.event_date, r.user_pseudo_id) for r in some.collect()} == {("20261102", "20261102"), ("20261103", "20261103")}
    assert not any("20261101" in f for f in some.inputFiles())
    assert read_sharded_events(spark, scratch_dir).count() == 3
