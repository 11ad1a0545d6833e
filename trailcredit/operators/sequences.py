"""Channel sequences, with gaps, that many journeys contain.

Sequences grow by one channel a turn. A journey that contains a sequence keeps only the
steps after its earliest fit, and every channel among these extends it. A sequence can't be more
frequent than the one it grew from, so rare ones are dropped on the way. Equal paths are
counted once at the start, and each turn counts before the shuffle.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailcredit.sources.sinks import stored_step

SEPARATOR = " > "


def frequent_sequences(journeys: DataFrame, min_share: float = 0.01, min_journeys: int = 10) -> DataFrame:
    """Sequences of two or more channels in at least ``min_journeys`` and ``min_share`` of the journeys.

    A journey counts once however often the sequence fits; NULL in ``conversion`` counts as false. ``lift`` compares
    the share of these journeys that convert with that of all; it is NULL if none converts at all.
    """
    counts = (F.sum("journeys").alias("journeys"), F.sum("converting").alias("converting"))
    fits = stored_step(journeys.groupBy(F.col("path_channels").alias("rest")).agg(
        F.count(F.lit(1)).alias("journeys"), F.count_if(F.coalesce("conversion", F.lit(False))).alias("converting")
    ).withColumn("sequence", F.array().cast("array<string>")))
    total, converting = fits.agg(*counts).first()
    least = max(min_journeys, math.ceil(Fraction(str(min_share)) * (total or 0)))
    found = []
    while True:
        grown = fits.select("*", F.explode(F.array_distinct("rest")).alias("channel")).select(
            F.concat("sequence", F.array("channel")).alias("sequence"),
            F.slice("rest", F.array_position("rest", F.col("channel")).cast("int") + 1, F.size("rest")).alias("rest"), "journeys", "converting",
        )
        frequent = stored_step(grown.groupBy("sequence").agg(*counts).where(F.col("journeys") >= least))
        found.append(frequent)
        if frequent.isEmpty():
            break
        open_ends = grown.where(F.size("rest") > 0).join(frequent.select("sequence"), "sequence", "left_semi")
        fits = stored_step(open_ends.groupBy("sequence", "rest").agg(*counts))
    share = F.lit(converting / total if converting else None).cast("double")
    return reduce(DataFrame.unionByName, found).where(F.size("sequence") > 1).select(
        F.array_join("sequence", SEPARATOR).alias("sequence"),
        F.size("sequence").alias("length"),
        "journeys", "converting",
        (F.col("converting") / F.col("journeys") / share).alias("lift"),
    )
