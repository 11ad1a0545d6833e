"""Removal effects of chains with very many states, solved across tasks.

When every journey converts, a walk that misses a state converts anyway and one
that meets it converts only through it. The state's removal effect is then the
chance that a walk from ``(start)`` ever meets it: ``N[start, c] / N[c, c]``
with ``N = (I - Q)^-1``.

``I - Q`` is cut into blocks of about ``BLOCK`` states a side, and inverted by
Gauss-Jordan elimination on blocks: each round takes one diagonal block as
pivot and updates all others, one task per block. A task never holds more than
four blocks. Rows of ``Q`` sum to at most 1, so no pivoting is needed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailcredit.operators.markov import START
from trailcredit.sources.sinks import ensure_checkpoint_dir

#: States per side of a block; 512 x 512 doubles take 2 MB.
BLOCK = 512

_CELLS = "i int, j int, width int, cells binary"


def _number_states(edges: DataFrame, block: int) -> tuple[DataFrame, int]:
    """``(state, block, place, size)``: each state's block, its place there and the block's size."""
    states = edges.select(F.col("from_state").alias("state")).distinct()
    count = -(-states.count() // block)
    placed = states.withColumn("block", F.pmod(F.xxhash64("state"), F.lit(max(count, 1))).cast("int"))
    peers = Window.partitionBy("block")
    return placed.select(
        "state", "block",
        (F.row_number().over(peers.orderBy("state")) - 1).alias("place"),
        F.count(F.lit(1)).over(peers).cast("int").alias("size"),
    ).checkpoint(), count


def _fill(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
    height, width = int(cells["height"].iloc[0]), int(cells["width"].iloc[0])
    matrix = np.zeros((height, width))
    np.add.at(matrix, (cells["row"], cells["col"]), cells["value"])
    return pd.DataFrame({"i": [key[0]], "j": [key[1]], "width": [width], "cells": [matrix.tobytes()]})


def _blocks(edges: DataFrame, states: DataFrame) -> DataFrame:
    """The non-empty blocks of ``I - Q``."""
    def side(of: str, index: str, place: str, size: str) -> DataFrame:
        return states.select(F.col("state").alias(of), F.col("block").alias(index), F.col("place").alias(place), F.col("size").alias(size))

    minus_q = edges.select("from_state", "to_state", (-F.col("probability")).alias("value"))
    ones = states.select(F.col("state").alias("from_state"), F.col("state").alias("to_state"), F.lit(1.0).alias("value"))
    cells = (
        minus_q.unionByName(ones)
        .join(side("from_state", "i", "row", "height"), "from_state")
        .join(side("to_state", "j", "col", "width"), "to_state")
    )
    return cells.groupBy("i", "j").applyInPandas(_fill, _CELLS)


def _eliminate(blocks: DataFrame, k: int, count: int) -> DataFrame:
    """One round with diagonal block ``k`` as pivot."""
    everywhere = F.sequence(F.lit(0), F.lit(count - 1))

    def to(role: str, i, j):
        return F.struct(i.alias("to_i"), j.alias("to_j"), F.lit(role).alias("role"))

    i, j, none = F.col("i"), F.col("j"), F.array().cast("array<struct<to_i:int,to_j:int,role:string>>")
    goes = F.concat(
        F.array(to("own", i, j)),
        F.when(j == k, F.transform(everywhere, lambda b: to("left", i, b))).otherwise(none),
        F.when(i == k, F.transform(everywhere, lambda b: to("above", b, j))).otherwise(none),
        F.when((i == k) & (j == k), F.flatten(F.transform(everywhere, lambda a: F.transform(everywhere, lambda b: to("pivot", a, b))))).otherwise(none),
    )

    def update(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        a, b = key
        m = {r.role: np.frombuffer(r.cells).reshape(-1, r.width) for r in rows.itertuples()}
        out = m.get("own")
        if a == k and b == k:
            out = np.linalg.inv(m["pivot"])
        elif out is not None and a == k:
            out = np.linalg.solve(m["pivot"], out)
        elif out is not None and b == k:
            out = -out @ np.linalg.inv(m["pivot"])
        elif "left" in m and "above" in m:
            change = m["left"] @ np.linalg.solve(m["pivot"], m["above"])
            out = -change if out is None else out - change
        if out is None:
            return pd.DataFrame({"i": [], "j": [], "width": [], "cells": []})
        return pd.DataFrame({"i": [a], "j": [b], "width": [out.shape[1]], "cells": [out.tobytes()]})

    sent = blocks.select("width", "cells", F.explode(goes).alias("to")).select("to.*", "width", "cells")
    return sent.groupBy("to_i", "to_j").applyInPandas(update, _CELLS)


def reach_effects(edges: DataFrame, state_name: str = "state", block: int = BLOCK) -> DataFrame:
    """``(state, removal_effect, share)`` of a chain in which every journey converts.

    ``edges`` are the chain's ``transitions``. An empty chain gives no rows.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.checkpoint()
    states, count = _number_states(edges, block)
    inverse = _blocks(edges, states)
    for k in range(count):
        inverse = _eliminate(inverse, k, count).checkpoint()
    start = states.where(F.col("state") == START).select(F.col("block").alias("i"), F.col("place").alias("start"))

    def meet(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        m = {r.role: np.frombuffer(r.cells).reshape(-1, r.width) for r in rows.itertuples()}
        visits = m["start"][int(rows["start"].max())] if "start" in m else np.zeros(len(m["own"]))
        reach = np.clip(visits / np.diag(m["own"]), 0.0, 1.0)
        return pd.DataFrame({"block": key[0], "place": np.arange(len(reach)), "removal_effect": reach})

    from_start = inverse.join(start, "i").select("j", "width", "cells", "start", F.lit("start").alias("role"))
    own = inverse.where("i = j").select("j", "width", "cells", F.lit(None).cast("int").alias("start"), F.lit("own").alias("role"))
    met = from_start.unionByName(own).groupBy("j").applyInPandas(meet, "block int, place int, removal_effect double")
    effects = states.join(met, ["block", "place"]).where(F.col("state") != START).select(
        F.col("state").alias(state_name), "removal_effect"
    ).checkpoint()
    total = effects.select(F.sum("removal_effect")).scalar()
    return effects.withColumn("share", F.col("removal_effect") / total)
