"""Phrases whose words keep company, from an FM-index over the words of each shard.

A shard's suffixes are sorted by their first words, so all places of a phrase
are one interval, and one step back in the text (the LF mapping) leads from the
interval of a phrase to those of all phrases with one more word on its left.
The interval around the place reached names the words without the last one, which
is the extension to the right. Only phrases whose both shorter parts are frequent in the
whole corpus are followed; counts of shards add up to those of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailcredit.llm.hashing import encoded, in_parts
from trailcredit.llm.tables import read, stored

SHARD_BYTES = 16_000_000
BLOCK = 250_000  # places followed at once
STOPS = b".,;:!?\n\x0b\x0c\r"  # where a piece ends
INDEXES = "shard long, lang string, back binary, words array<string>, starts array<int>, counts array<int>"
LONGER = "shard long, head long, tail long, start int, n int"


def coded_words(texts: list[bytes]) -> pa.DictionaryArray:
    """All words of ``texts`` in order, with a stop for each end of a piece, coded by a dictionary.

    Words stay in one byte array, which takes a fraction of the memory of an object for each.
    """
    stop = STOPS[:1]
    flat = stop.join([*texts, b""]).lower().translate(bytes.maketrans(STOPS + b"\t", stop * len(STOPS) + b" ")).replace(stop, b" " + stop + b" ")
    data = np.frombuffer(flat, np.uint8)
    inside = data != ord(" ")
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    values, starts = data[inside], np.flatnonzero(first[inside]).astype(np.int32)
    offsets = np.append(starts, np.int32(len(values)))
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(values)]).dictionary_encode()


def index_words(texts: list[bytes], longest: int) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """The LF mapping of the words of ``texts``, and each word with its interval's start and size.

    Suffixes are sorted by their first ``longest`` words only, which is as far as phrases go.
    """
    coded = coded_words(texts)
    ids = np.concatenate([coded.indices.to_numpy(), np.zeros(longest, np.int32)])
    n, order = len(coded), np.arange(len(coded), dtype=np.int32)
    for depth in reversed(range(0, longest, 2)):  # two words at once, the last ones first
        pair = ids[order + depth].astype(np.int64) << 32
        if depth + 1 < longest:
            pair |= ids[order + (depth + 1)]
        order = order[np.argsort(pair, kind="stable")]
        del pair
    rank = np.empty(n, np.int32)
    rank[order] = np.arange(n, dtype=np.int32)
    counts = np.bincount(ids[:n], minlength=len(coded.dictionary))
    words = np.flatnonzero(pc.not_equal(coded.dictionary, STOPS[:1]).to_numpy(zero_copy_only=False))
    starts = np.cumsum(counts) - counts
    return rank[order - 1], coded.dictionary.take(pa.array(words)).cast(pa.string()), starts[words], counts[words]


def extend_left(back: np.ndarray, phrases: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """All phrases that are one word longer and have both shorter parts among ``phrases``.

    Intervals come sorted and don't overlap. Yields the shorter parts without the last and without
    the first word, and the new intervals' starts and sizes, for about ``BLOCK`` places at a time.
    """
    ends = np.cumsum(counts, dtype=np.int64)
    cuts = np.unique(np.searchsorted(ends, np.arange(0, ends[-1] if len(ends) else 0, BLOCK), "right"))
    for low, high in zip(cuts, np.append(cuts[1:], len(starts))):
        many = counts[low:high]
        of = np.repeat(np.arange(low, high), many)
        to = back[np.arange(len(of)) + np.repeat(starts[low:high] - (np.cumsum(many) - many), many)]
        head = np.searchsorted(starts, to, "right") - 1
        inside = (head >= 0) & (to < starts[head] + counts[head])
        key, to = head[inside] * np.int64(len(starts)) + of[inside], to[inside]
        order = np.argsort(key, kind="stable")
        key, to = key[order], to[order]
        first = np.flatnonzero(np.diff(key, prepend=-1))
        if len(first):
            sizes = np.diff(np.append(first, len(key)))
            yield phrases[key[first] // len(starts)], phrases[key[first] % len(starts)], np.minimum.reduceat(to, first), sizes


def index_shards(docs: DataFrame, longest: int) -> DataFrame:
    """One row per shard and language with its index, as 32-bit numbers end to end, and words.

    Shards are numbered by the words before them in their partition, so a shard's
    number plus a place in its index is found nowhere else.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 40
        for part in in_parts(batches, SHARD_BYTES):
            langs, texts = part["lang"].to_pylist(), encoded(part["text"])
            for lang in dict.fromkeys(langs):
                back, *words = index_words([t for t, of in zip(texts, langs) if of == lang], longest)
                lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x if isinstance(x, pa.Array) else pa.array(x.astype(np.int32))) for x in words]
                yield pa.record_batch([pa.array([shard]), pa.array([lang]), pa.array([back.tobytes()]), *lists], names=["shard", "lang", "back", "words", "starts", "counts"])
                shard += len(back)
                del back, words, lists
                pa.default_memory_pool().release_unused()

    return docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text")).mapInArrow(run, INDEXES)


def _longer(index: pa.Table, known: pa.Table) -> pa.Table:
    known = known.sort_by("start")
    back = np.frombuffer(index["back"][0].as_buffer(), np.int32)
    schema = pa.schema([("shard", pa.int64()), ("head", pa.int64()), ("tail", pa.int64()), ("start", pa.int32()), ("n", pa.int32())])
    found = []
    for block in extend_left(back, *(known[name].to_numpy() for name in ("id", "start", "n"))):
        shard = np.full(len(block[0]), index["shard"][0].as_py())
        found.append(pa.record_batch([pa.array(x, f.type) for x, f in zip((shard, *block), schema)], schema=schema))
    pa.default_memory_pool().release_unused()
    return pa.Table.from_batches(found, schema)


def _frequent(places: DataFrame, least: int, *key: str) -> tuple[DataFrame, DataFrame]:
    """Phrases with at least ``least`` places in all shards together, and their intervals in each.

    A phrase is known by the number of its first interval. It has one row per shard, so no group is
    larger than the number of shards.
    """
    number, same = F.col("shard") + F.col("start"), Window.partitionBy(*key)
    kept = stored(places.withColumns({"f": F.sum("n").over(same), "id": F.min(number).over(same)}).where(F.col("f") >= least))
    return kept.where(number == F.col("id")).select("id", *key, "f"), kept.select(F.col("shard").alias("of_shard"), "id", "start", "n")


def _whole(part: Column) -> Column:
    return part.cast("decimal(20,0)")


def count_phrases(docs: DataFrame, longest: int = 4, least: int = 30) -> tuple[DataFrame, DataFrame]:
    """Frequent phrases of 1 to ``longest`` words per language, and the languages' sizes.

    ``heads`` and ``tails`` hold the counts of the phrase's first and last 1, 2, ... words,
    up to its own; ``longer`` is the highest count of a frequent phrase with one more word
    at either end, NULL without one. A phrase's every place within a piece counts. Pieces end at ``.,;:!?`` and line
    ends, words at spaces and tabs; A-Z are lower-cased. NULL text has no words and a NULL ``lang`` is
    ``und``. Repeated rows count each; no other columns are read.
    """
    indexes = stored(index_shards(docs, longest))
    places = indexes.select("shard", "lang", F.inline(F.arrays_zip(F.col("words").alias("word"), F.col("starts").alias("start"), F.col("counts").alias("n"))))
    sizes = places.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent, known = _frequent(places, least, "lang", "word")
    one = F.array("f")
    levels = [frequent.select("id", "lang", F.array("word").alias("words"), "f", one.alias("heads"), one.alias("tails"))]
    links = []
    for _ in range(longest - 1):
        places = indexes.select("shard", "back").groupBy("shard").cogroup(known.groupBy("of_shard")).applyInArrow(_longer, LONGER)
        frequent, known = _frequent(places, least, "head", "tail")
        head = levels[-1].select(F.col("id").alias("head"), "lang", F.col("words").alias("first_words"), "heads")
        tail = levels[-1].select(F.col("id").alias("tail"), F.col("words").alias("last_words"), "tails")
        levels.append(stored(frequent.join(head, "head").join(tail, "tail").select(
            "id", "lang", F.concat("first_words", F.slice("last_words", -1, 1)).alias("words"), "f", F.concat("heads", one).alias("heads"), F.concat("tails", one).alias("tails"))))
        links.append(frequent.select(F.explode(F.array("head", "tail")).alias("id"), "f").groupBy("id").agg(F.max("f").alias("longer")))
    out = levels[-1].withColumn("longer", F.lit(None).cast("long"))
    for level, longer in zip(levels, links):
        out = out.unionByName(level.join(longer, "id", "left"))
    return out.drop("id"), sizes


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, top: int = 2000, within: int = 80) -> DataFrame:
    """The ``top`` phrases of each language by how much their parts keep to each other.

    A phrase of 2 to ``longest`` words with ``a >= least`` places is cut in two where that gives the lowest
    score ``2000000 * a / (l + r)``, rounded down, with ``l`` and ``r`` the places of its parts (the
    first such cut counts). Phrases that ``within`` percent of the time stand inside
    a longer one are left out. Ties go to the more frequent phrase, then by its UTF-8 bytes.
    ``count_phrases`` states how odd rows are treated.
    """
    phrases, sizes = count_phrases(docs, longest, least)

    def cut(k: Column) -> Column:
        left, right = F.get("heads", k - 1), F.get("tails", F.size("words") - k - 1)
        places, parts = _whole(F.col("f")) * 2_000_000, _whole(left + right)
        return F.struct(((places - places % parts) / parts).cast("long").alias("score"), k.alias("k"), left.alias("l"), right.alias("r"))

    scored = (
        phrases.where((F.size("words") > 1) & (F.coalesce(100 * F.col("longer") < within * F.col("f"), F.lit(True))))
        .withColumn("cut", F.array_min(F.transform(F.sequence(F.lit(1), F.size("words") - 1), cut)))
        .select("lang", F.array_join("words", " ").alias("phrase"), F.col("f").alias("a"), "cut.l", "cut.r", "cut.score")
    )
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = scored.withColumn("rank", place.cast("long")).where(F.col("rank") <= top)
    return best.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    return collocations(read(spark, root))
