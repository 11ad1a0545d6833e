"""Key-based upserts into a day-partitioned Parquet table.

Plain Parquet has no MERGE, so an upsert rewrites whole partitions: the
partitions that the new rows fall into are read, combined with the new rows
by key and written back with dynamic partition overwrite. That replaces
folders only after all new files are written, so the old rows can be read by
the same job and nothing is stored in between. Only the touched partitions are
rewritten.

Every row carries the version (a zero-padded shard or batch number) that
last rewrote its partition. New rows of version ``v`` are combined only into
partitions whose version is below ``v``; a replay of ``v`` after a stop, even
one in the middle of a write, therefore never counts a row twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcredit.sources.sinks import ensure_checkpoint_dir, write_partitioned

VERSION_COL = "merged_through"


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def in_values(col: str, values: list) -> Column:
    known = [v for v in values if v is not None]
    cond = F.col(col).isin(known) if known else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(col).isNull()
    return cond


def upsert_partitions(
    spark: SparkSession,
    new: DataFrame,
    version: str,
    target: str,
    keys: list[str],
    combine: list[Column],
    columns: list[str],
    part_col: str = "session_day",
) -> None:
    """Merge ``new`` into the partitions of ``target`` that have not seen ``version``."""
    parts = [r[0] for r in new.select(part_col).distinct().collect()]
    if not parts:
        return
    stored, pending = read_or_none(spark, target), parts
    rows = new.select(*keys, *columns, part_col)
    if stored is not None:
        marks = stored.where(in_values(part_col, parts)).select(part_col, VERSION_COL).distinct().collect()
        seen = {r[0] for r in marks if r[1] >= version}
        pending = [p for p in parts if p not in seen]
        if not pending:
            return
        rows = stored.select(*rows.columns).unionByName(rows).where(in_values(part_col, pending))
    merged = rows.groupBy(*keys, part_col).agg(*combine).withColumn(VERSION_COL, F.lit(version))
    write_partitioned(merged.select(*keys, *columns, VERSION_COL, part_col), target, part_col)


def replace_rows(
    spark: SparkSession,
    rows: DataFrame,
    target: str,
    keys: list[str],
    part_col: str,
) -> None:
    """Replace the rows with the keys of ``rows`` (NULL equal to NULL) in
    the partitions ``rows`` fall into; other rows stay as they are.

    The result depends only on ``rows`` and the stored table, so repeating a
    replacement is harmless.
    """
    ensure_checkpoint_dir(spark)
    rows = rows.checkpoint()
    parts = [r[0] for r in rows.select(part_col).distinct().collect()]
    if not parts:
        return
    stored = read_or_none(spark, target)
    if stored is not None:
        old = stored.where(in_values(part_col, parts)).select(*rows.columns)
        cond = [old[k].eqNullSafe(rows[k]) for k in keys]
        kept = old.join(rows.select(*keys), cond, "left_anti")
        rows = kept.unionByName(rows)
    write_partitioned(rows, target, part_col)
