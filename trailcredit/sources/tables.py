"""Readers for the exported journeys and the channel rule table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailcredit.schema import CHANNEL_RULES, PATH_EXPORTS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one Parquet table each."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_path_exports(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PATH_EXPORTS).parquet(path)


def read_channel_rules(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CHANNEL_RULES).parquet(path)
