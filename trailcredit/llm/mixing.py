"""Mixing sources to target weights.

Every source has a weight. Targets share the size of the whole corpus by
weight, but no source is repeated more than ``max_epochs`` times: sources above
that are clamped, and what they cannot take is shared again by weight among the
others until none is above its clamp. A document then enters the mix in whole
repetitions, and the fraction left over goes to a seeded random part of the
source's documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailcredit.llm.tables import ranked, read, saved, stored, words

BUCKET_BITS = 12


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_epochs: int) -> DataFrame:
    """``source, source_size, target`` from rows of ``source, size``.

    Sources in code point order, NULL last, take ``weights`` in turn. The level
    up to which unclamped sources are filled rises until it stays; each step is
    one aggregation that returns two numbers.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = ranked(sources, F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int"))
    sources = saved(sources.select("source", "source_size", weight.alias("weight")))
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level, total = 0.0, sources.agg(F.sum("source_size")).first()[0] or 0
    while True:
        clamped = cap <= F.col("weight") * F.lit(level)
        taken, open_weight = sources.agg(
            F.coalesce(F.sum(F.when(clamped, cap)), F.lit(0.0)), F.sum(F.when(~clamped, F.col("weight")))
        ).first()
        risen = (total - taken) / open_weight if open_weight else level
        if risen <= level * (1 + 1e-12):
            break
        level = risen
    return sources.select("source", "source_size", F.least(cap, F.col("weight") * F.lit(level)).alias("target"))


def mix_sources(
    docs: DataFrame, size: Column, weights: tuple[float, ...] = (1, 2, 3), max_epochs: int = 3, seed: int = 17
) -> DataFrame:
    """``row, doc_id, source, size, source_size, target, repeats`` for every row
    of ``docs``, with the whole input row in ``row``.

    Which documents get the extra repetition follows a seeded order within the
    source: documents are taken until their sizes reach the fraction that is
    due. Running totals are kept per hash range of a source, so a source with
    most of the rows is spread over thousands of groups. Reruns agree; repeated
    rows are documents of their own; NULL is a source like any other.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    sizes = stored(docs.select(
        row.alias("row"), "doc_id", F.col("source").cast("string").alias("source"), size.cast("long").alias("size"),
        F.xxhash64(F.lit(seed), row).alias("draw"),
    ))
    dealt = sizes.withColumn("bucket", F.shiftrightunsigned("draw", 64 - BUCKET_BITS).cast("int"))
    targets = source_targets(sizes, weights, max_epochs)
    by_bucket = dealt.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    before = F.sum("bucket_size").over(Window.partitionBy("source").orderBy("bucket")) - F.col("bucket_size")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    plan = by_bucket.withColumn("before", before).alias("b").join(
        targets.alias("t"), F.expr("b.source <=> t.source")
    ).select(
        F.col("b.source").alias("of_source"), F.col("bucket").alias("of_bucket"), "before", "source_size", "target",
        F.floor(ratio).alias("whole"), ((ratio - F.floor(ratio)) * F.col("source_size")).alias("due"),
    )
    within = Window.partitionBy("source", "bucket").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    running = dealt.withColumn("running", F.sum("size").over(within))
    joined = running.join(plan, F.expr("source <=> of_source and bucket = of_bucket"))
    middle = F.col("before") + F.col("running") - F.col("size") / 2
    return joined.select(
        "row", "doc_id", "source", "size", "source_size", "target",
        (F.col("whole") + F.when(middle < F.col("due"), 1).otherwise(0)).cast("long").alias("repeats"),
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    sizes = read(spark, root).select("doc_id", "source", F.size(words(F.col("text"))).alias("size"))
    mixed = mix_sources(sizes, F.col("size"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "source", "repeats"
    )
