"""Readers for the inputs and writers for the stored results."""

from trailcredit.sources.events import (
    read_events,
    read_sharded_events,
    with_shard_date,
    date_window,
)
from trailcredit.sources.tables import read_path_exports, read_channel_rules, table_path
from trailcredit.sources.sinks import (
    run_target,
    shared_dir,
    stored_step,
    write_partitioned,
    write_table,
    ensure_checkpoint_dir,
)

__all__ = [
    "read_events",
    "read_sharded_events",
    "with_shard_date",
    "date_window",
    "read_path_exports",
    "read_channel_rules",
    "table_path",
    "run_target",
    "shared_dir",
    "stored_step",
    "write_partitioned",
    "write_table",
    "ensure_checkpoint_dir",
]
