"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. The vectors of three letters in
a row are permuted by place and multiplied into one trigram vector; a text's
profile is the sum over its trigrams. The profiles of labelled documents add up
to a prototype per language, and a document gets the language whose prototype
has the largest cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailcredit.llm.tables import read, training_row

DIMENSIONS = 512
PARTS, HELD_OUT = 3, 1


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


@lru_cache(50_000)
def _letter_vector(code: int) -> np.ndarray:
    return np.random.default_rng([7, code]).integers(0, 2, DIMENSIONS).astype(np.int8) * 2 - 1


def _trigram_vectors(trigrams: np.ndarray) -> np.ndarray:
    """Bind three permuted letter vectors per packed trigram."""
    out = np.ones((len(trigrams), DIMENSIONS), np.int8)
    for place in range(3):
        codes, index = np.unique(trigrams >> (21 * place) & 0x1FFFFF, return_inverse=True)
        out *= np.roll(np.stack([_letter_vector(int(c)) for c in codes]), place, axis=1)[index]
    return out.astype(np.float32)


def profiles(texts: list[str | None]) -> np.ndarray:
    """One profile per whole text; all zero without letters.

    Text is lower-cased; whatever stands between letters counts as one blank.
    """
    found = []
    for text in texts:
        codes = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "replace"), "<u4").astype(np.int64)
        codes = np.where(_letters()[codes], codes, 32)
        codes = codes[np.r_[True, (codes[1:] != 32) | (codes[:-1] != 32)]]
        packed = codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:]
        found.append(np.unique(packed, return_counts=True))
    trigrams = np.unique(np.concatenate([g for g, _ in found])) if found else np.zeros(0, np.int64)
    vectors = _trigram_vectors(trigrams) if len(trigrams) else np.zeros((0, DIMENSIONS), np.float32)
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for row, (grams, counts) in enumerate(found):
        if len(grams):
            out[row] = counts.astype(np.float32) @ vectors[np.searchsorted(trigrams, grams)]
    return out


def _in_parts(texts: pd.Series, most_chars: int = 1_000_000) -> Iterator[slice]:
    """Slices whose texts have about ``most_chars`` characters together."""
    ends = np.cumsum(texts.str.len().fillna(0).to_numpy()) // most_chars
    cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1), len(texts)]
    yield from (slice(a, b) for a, b in zip(cuts, cuts[1:]) if b > a)


def language_prototypes(docs: DataFrame, per_language: int = 1_000) -> dict[str, np.ndarray]:
    """Unit prototypes from at most ``per_language`` labelled documents each, chosen by hashed id."""
    known = docs.where("lang is not null and text is not null").select(F.col("doc_id").alias("id"), F.col("lang").alias("of"))
    place = F.row_number().over(Window.partitionBy("of").orderBy(F.xxhash64("id"), "id"))
    chosen = known.withColumn("place", place).where(F.col("place") <= per_language).drop("place")

    def bundle(batches):
        for rows in batches:
            for part in _in_parts(rows["text"]):
                vectors = profiles(rows["text"].iloc[part].tolist())
                sums = pd.DataFrame(vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)).groupby(rows["lang"].iloc[part].to_numpy()).sum()
                yield pd.DataFrame({"lang": sums.index, "vector": list(sums.to_numpy(float))})

    texts = docs.select("doc_id", "text", "lang").join(F.broadcast(chosen), F.expr("doc_id <=> id and lang = of"))
    out: dict[str, np.ndarray] = {}
    for row in texts.select("text", "lang").mapInPandas(bundle, "lang string, vector array<double>").collect():
        out[row["lang"]] = out.get(row["lang"], 0) + np.array(row["vector"])
    return {k: v / max(np.linalg.norm(v), 1e-9) for k, v in sorted(out.items())}


def identify_languages(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id, lang_pred, score`` for every whole text.

    The score is the cosine, at least 0. Text that is NULL or has no letter, and
    every text when there are no prototypes, gets ``und`` and 0. Every row gets its
    result, repeated rows and rows without an id too.
    """
    names = np.array([*prototypes, "und"], object)
    matrix = np.stack([*prototypes.values(), np.zeros(DIMENSIONS)]).astype(np.float32)

    def predict(batches):
        for rows in batches:
            for part in _in_parts(rows["text"]):
                vectors = profiles(rows["text"].iloc[part].tolist())
                norms = np.linalg.norm(vectors, axis=1)
                cosines = (vectors / np.maximum(norms, 1e-9)[:, None]) @ matrix.T
                best = np.where(norms > 0, cosines[:, : max(len(names) - 1, 1)].argmax(1), len(names) - 1)
                yield pd.DataFrame({
                    "doc_id": rows["doc_id"].iloc[part],
                    "lang_pred": names[best],
                    "score": np.clip(cosines[np.arange(len(best)), best], 0, 1).astype(float),
                })

    # pandas would turn whole numbers beside a NULL into floats, so ids travel as text.
    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInPandas(predict, "doc_id string, lang_pred string, score double").withColumn("doc_id", F.col("doc_id").cast("long"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    docs = read(spark, root)
    training = training_row(F.col("doc_id"), PARTS, HELD_OUT)
    found = identify_languages(docs, language_prototypes(docs.where(training)))
    return found.select("doc_id", (~training).alias("held_out"), "lang_pred", "score")
