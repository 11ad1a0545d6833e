"""From raw documents to packed training sequences.

Each stage takes the documents its predecessor kept, is stored, and is read
again by the next: low-quality documents go, one document of each group of near
duplicates stays, passages that stood earlier are cut, sources are repeated
towards their target weights, and what is left is packed into sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcredit.llm.mixing import mix_sources
from trailcredit.llm.near_duplicates import near_duplicates
from trailcredit.llm.packing import pack_documents
from trailcredit.llm.quality import judge_documents
from trailcredit.llm.repeats import without_repeats
from trailcredit.llm.tables import read, stored, words
from trailcredit.sources import shared_dir


def numbered(docs: DataFrame) -> DataFrame:
    """``number, row``: every row of ``docs`` with a number that tells them apart and rises with ``doc_id``.

    Ids that tell them apart already are the numbers. Otherwise the rows are
    sorted, those without an id last, and stored with their places.
    """
    ids = docs.groupBy("doc_id").count()
    if ids.where("doc_id is null or count > 1").isEmpty():
        return docs.select(F.col("doc_id").alias("number"), F.struct("*").alias("row"))
    order = (F.col("row.doc_id").asc_nulls_last(), F.xxhash64("row.text"), F.col("place"))
    rows = docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("place"))
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(ranged.select(F.monotonically_increasing_id().alias("number"), "row"))


def whole_characters(kept: Column) -> Column:
    """``kept`` bytes as text, without the characters that were cut in half.

    Those become replacement characters; ones that stood in the text before are escaped meanwhile.
    """
    text = kept.cast("string")
    for old, new in (("\x01", "\x01a"), ("\ufffd", "\x01b")):
        text = F.replace(text, F.lit(old), F.lit(new))
    text = F.replace(F.make_valid_utf8(text), F.lit("\ufffd"), F.lit(""))
    for old, new in (("\x01b", "\ufffd"), ("\x01a", "\x01")):
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return judge_documents(docs, read(spark, root, "labels")).where("kept").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row with the smallest id stays; documents alike in nothing stay too."""
    rows = numbered(docs)
    found = near_duplicates(rows.select(F.col("number").alias("doc_id"), "row.text"))
    gone = found.where("doc_id <> component_id").select(F.col("doc_id").alias("number"))
    return rows.join(gone, "number", "left_anti").select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Texts lose repeated passages; a character cut in half goes with them."""
    rows = numbered(docs)
    left = without_repeats(rows.select(F.col("number").alias("doc_id"), "row.text"))
    cut = left.where("n_removed > 0").select(F.col("doc_id").alias("of"), whole_characters(F.col("kept")).alias("left_text"))
    new = F.when(F.col("of").isNotNull(), F.col("left_text")).otherwise(F.col("row.text"))
    changed = {"text": new, "n_chars": F.length(new).cast("long")}
    row = [changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns]
    return rows.join(cut, F.col("number") == F.col("of"), "left").select(*row)


def repeat_towards_targets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document as many times as the mix takes it, which may be never."""
    mix = mix_sources(docs, F.size(words(F.col("text")))).where("repeats > 0")
    return mix.select("row", F.explode(F.sequence(F.lit(1), F.col("repeats")))).select("row.*")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("source mix", repeat_towards_targets),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``root``."""
    docs, folder = read(spark, root), f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, root).write.parquet(f"{folder}/stage={number}")
        docs = spark.read.parquet(f"{folder}/stage={number}")
    return docs
