"""What the document operators share: reading tables, cutting lineage, words
and a global rank."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailcredit.sources import ensure_checkpoint_dir, shared_dir, table_path

SPACES = " \t\n\x0b\f\r"
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, root: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read from there,
    so that later steps neither repeat its work nor depend on one executor."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """``df`` as a Parquet table in the shared folder, for loops over joins and
    for wide rows of which later steps may need few columns.

    A checkpoint keeps the size estimates of the plan it came from, which
    multiply with each join until planning stalls; a table has its real size.
    """
    path = f"{shared_dir(df.sparkSession)}/steps/{uuid.uuid4().hex}"
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries that end in this block leave no shuffle files behind; the caller's setting returns after it."""
    before = spark.conf.get(REMOVE_SHUFFLES, None)
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(REMOVE_SHUFFLES)
        else:
            spark.conf.set(REMOVE_SHUFFLES, before)


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; NULL text has none."""
    body = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(body == "", F.array().cast("array<string>")).otherwise(
        F.split(body, r"[ \t\n\x0b\f\r]+")
    )


def training_row(doc_id: Column, parts: int, held_out: int) -> Column:
    """True for documents whose hashed id does not fall in the held-out part."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % parts != held_out


def ranked(df: DataFrame, *order: Column, name: str = "rank") -> DataFrame:
    """Add each row's place (from 0) in the whole table's order.

    Rows are dealt out by range, counted within their range, and shifted by
    the rows of earlier ranges; only one count per partition is gathered.
    """
    ranged = saved(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    before = ranged.groupBy("_range").count().select(
        "_range", (F.sum("count").over(Window.orderBy("_range")) - F.col("count")).alias("_before")
    )
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return (
        ranged.withColumn("_place", place)
        .join(F.broadcast(before), "_range")
        .select(*df.columns, (F.col("_before") + F.col("_place") - 1).alias(name))
    )
