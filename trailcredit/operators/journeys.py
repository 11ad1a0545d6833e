"""Parsing exported journeys into aligned step arrays.

A row is usable when it has an id; its channel and hour strings, split on
the exact separator `` > ``, have the same number of parts; every channel
part is non-empty, has no upper-case letter and no surrounding white space;
every hour part is a non-negative decimal integer; hours never rise along
the path and the last one is 0. Rows equal in every column count once; an
id that still has several differing rows is a conflict, and all its rows are
set aside. The first failing check names the reason.

Duplicate removal is an aggregation on whole rows, so copies of one row
combine map-side before any shuffle. The conflict check counts the distinct
rows of every id with another aggregation that also combines map-side, and
keeps only the ids with more than one version; that list is joined back to
the rows. Conflicts are rare, so adaptive execution usually broadcasts the
list and the rows are never shuffled by id; when it is large, the join is a
sort-merge join whose skewed ids (say a placeholder id carried by a third of
all rows) adaptive execution splits over several tasks. No step gathers all
rows of one id in one task. Rows without an id are set aside on their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATOR = " > "
SEPARATOR_PATTERN = " > "  # no regex metacharacters in the separator
REASONS = ("null_id", "count_mismatch", "bad_channel", "bad_hours", "conflict")

_INPUT_COLS = [
    "journey_id",
    "conversion_date",
    "conversion_timestamp",
    "path_channels",
    "path_timestamps",
    "conversion",
    "conversions_in_session",
    "conversion_value",
]


def _bad_channel(parts: Column) -> Column:
    return F.exists(
        parts,
        lambda c: (c == F.lit(""))
        | c.rlike(r"\p{Lu}")
        | c.rlike(r"(?U)^\s|\s\z"),
    )


def _bad_hours(parts: Column, hours: Column) -> Column:
    not_number = F.exists(parts, lambda h: ~h.rlike(r"^[0-9]+\z"))
    overflow = F.exists(hours, lambda h: h.isNull())
    n = F.size(hours)
    rising = F.exists(
        F.zip_with(
            F.slice(hours, 1, n - 1),
            F.slice(hours, 2, n - 1),
            lambda a, b: b > a,
        ),
        lambda x: x,
    )
    last_not_zero = F.element_at(hours, -1) != F.lit(0)
    return not_number | overflow | rising | last_not_zero


def _checked(df: DataFrame, conflict: Column) -> DataFrame:
    channels = F.split(F.col("path_channels"), SEPARATOR_PATTERN, -1)
    hour_parts = F.split(F.col("path_timestamps"), SEPARATOR_PATTERN, -1)
    hours = F.transform(hour_parts, lambda h: h.try_cast("long"))
    reason = (
        F.when(F.col("journey_id").isNull(), F.lit("null_id"))
        .when(
            F.col("path_channels").isNull()
            | F.col("path_timestamps").isNull()
            | (F.size(channels) != F.size(hour_parts)),
            F.lit("count_mismatch"),
        )
        .when(_bad_channel(channels), F.lit("bad_channel"))
        .when(_bad_hours(hour_parts, hours), F.lit("bad_hours"))
        .when(conflict, F.lit("conflict"))
    )
    return df.select(
        "journey_id",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        "conversion_date",
        F.when(reason.isNull(), channels).alias("path_channels"),
        F.when(reason.isNull(), hours).alias("path_hours"),
        "conversion",
        "conversions_in_session",
        "conversion_value",
    )


def parse_path_exports(exports: DataFrame) -> DataFrame:
    """One row per distinct input row with ``valid`` and ``reason``."""
    distinct = exports.select(*_INPUT_COLS).dropDuplicates()
    with_id = distinct.where(F.col("journey_id").isNotNull())
    conflicting = (
        with_id.groupBy("journey_id")
        .agg(F.count(F.lit(1)).alias("_versions"))
        .where(F.col("_versions") > F.lit(1))
        .select("journey_id", F.lit(True).alias("_conflict"))
    )
    flagged = with_id.join(conflicting, "journey_id", "left")
    keyed = _checked(flagged, F.coalesce(F.col("_conflict"), F.lit(False)))
    no_id = _checked(distinct.where(F.col("journey_id").isNull()), F.lit(False))
    return keyed.unionByName(no_id)


def valid_journeys(parsed: DataFrame, converting_only: bool = True) -> DataFrame:
    """Usable journeys; by default only the converting ones."""
    cond = F.col("valid")
    if converting_only:
        cond = cond & F.col("conversion")
    return parsed.where(cond)


def validation_report(exports: DataFrame, parsed: DataFrame) -> DataFrame:
    """Rows, converting rows and value per reason ('ok' when valid), with the
    input and repeated row counts of the whole table on every row."""
    per_reason = parsed.groupBy(F.coalesce(F.col("reason"), F.lit("ok")).alias("reason")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(F.col("conversion"), F.lit(False))).alias("converting"),
        F.coalesce(F.sum("conversion_value"), F.lit(0.0)).alias("value"),
    )
    input_rows = exports.select(F.count(F.lit(1))).scalar()
    distinct_rows = parsed.select(F.count(F.lit(1))).scalar()
    return per_reason.select(
        "reason",
        "rows",
        "converting",
        "value",
        input_rows.alias("input_rows"),
        (input_rows - distinct_rows).alias("repeated_rows"),
    )
