"""Document fingerprints by consistent weighted sampling.

A document is the set of its words, weighted by their counts. Each slot of the
signature draws, per word, gamma and uniform numbers that depend on the word
and the slot alone, quantises the logarithm of the weight with them, and keeps
the word with the smallest sample. Two documents agree in a slot with a
probability equal to their generalised Jaccard similarity, the sum of the
smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcredit.llm.tables import ranked, read, saved, words

SLOTS = 32
#: Slots computed from one row; more would outgrow what the JVM compiles as one method.
BLOCK = 8
#: Hexadecimal digits of one slot in a fingerprint.
DIGITS = 6
#: Stands for a missing id while documents are put in order.
NO_ID = -(2**63)


def weighted_terms(text: Column, rows: DataFrame, *keep: str) -> DataFrame:
    """One row ``term, weight`` per distinct word of ``text``; one row of NULLs without words."""
    hashed = rows.select(*keep, F.sort_array(F.transform(words(text), lambda w: F.xxhash64(w))).alias("terms"))
    firsts = F.filter(
        F.transform("terms", lambda x, i: F.struct(x.alias("term"), i.alias("at"))),
        lambda p: ~p["term"].eqNullSafe(F.get("terms", p["at"] - 1)),
    )
    firsts = hashed.select(*keep, F.size("terms").alias("n"), firsts.alias("firsts"))
    weights = F.transform(
        "firsts",
        lambda p, i: F.struct(
            p["term"].alias("term"), (F.coalesce(F.get("firsts", i + 1)["at"], F.col("n")) - p["at"]).alias("weight")
        ),
    )
    return firsts.select(*keep, F.inline_outer(weights))


def _uniform(bits: Column, shift: int, width: int) -> Column:
    part = F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit((1 << width) - 1))
    return (part + F.lit(0.5)) / F.lit(float(1 << width))


def signatures(terms: DataFrame, *by: str) -> DataFrame:
    """``by``, ``block`` and ``s0 .. s7``: the winning sample of each slot of a block.

    The sample's size fills the upper bits of a long and a hash of the winning
    word and its quantised weight the lower ones, so one ``min`` per slot
    combines before any shuffle.
    """
    slots, by = range(BLOCK), (*by, "block")
    blocks = terms.select("*", F.ln("weight").alias("lnw"), F.explode(F.array(*map(F.lit, range(SLOTS // BLOCK)))).alias("block"))
    rows = blocks.select(
        *by, "term", "lnw",
        *[F.xxhash64(F.col("block") * BLOCK + k, F.lit("a"), "term").alias(f"a{k}") for k in slots],
        *[F.xxhash64(F.col("block") * BLOCK + k, F.lit("b"), "term").alias(f"b{k}") for k in slots],
    )
    rows = rows.select(
        *by, "term", "lnw",
        *[(-F.ln(_uniform(F.col(f"a{k}"), 0, 21) * _uniform(F.col(f"a{k}"), 21, 21))).alias(f"r{k}") for k in slots],
        *[_uniform(F.col(f"a{k}"), 42, 22).alias(f"u{k}") for k in slots],
        *[F.ln(-F.ln(_uniform(F.col(f"b{k}"), 0, 32) * _uniform(F.col(f"b{k}"), 32, 32))).alias(f"c{k}") for k in slots],
    )
    rows = rows.select(
        *by, "term", *[f"r{k}" for k in slots], *[f"u{k}" for k in slots], *[f"c{k}" for k in slots],
        *[F.floor(F.col("lnw") / F.col(f"r{k}") + F.col(f"u{k}")).alias(f"t{k}") for k in slots],
    )

    def sample(k: int) -> Column:
        r, t = F.col(f"r{k}"), F.col(f"t{k}")
        size = F.col(f"c{k}") - r * (t - F.col(f"u{k}") + 1)
        mark = F.xxhash64("term", t).bitwiseAND(F.lit((1 << 4 * DIGITS) - 1))
        return F.shiftleft(((size + 128) * F.lit(float(1 << 31))).cast("long"), 4 * DIGITS).bitwiseOR(mark)

    return rows.groupBy(*by).agg(*[F.min(F.when(F.col("term").isNotNull(), sample(k))).alias(f"s{k}") for k in slots])


def block_print() -> Column:
    """The slots of one block of :func:`signatures` as text; without words, all ``f``."""
    low = F.lit((1 << 4 * DIGITS) - 1)
    return F.concat(*[
        F.lpad(F.lower(F.hex(F.coalesce(F.col(f"s{k}"), F.lit(-1)).bitwiseAND(low))), DIGITS, "0") for k in range(BLOCK)
    ])


def likeness(a: str, b: str) -> Column:
    """Share of slots in which two fingerprints agree."""
    same = [(F.substring(a, k * DIGITS + 1, DIGITS) == F.substring(b, k * DIGITS + 1, DIGITS)).cast("int") for k in range(SLOTS)]
    return reduce(lambda x, y: x + y, same) / SLOTS


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every whole text and its edited text.

    The edited text keeps the first half of a document and continues with the
    start of the next one, in descending ``doc_id`` (after the last comes the
    first). NULL text is empty. Rows that repeat both id and text count once; a
    missing id sorts as the smallest.
    """
    # Both joins below read the same three columns, so that the texts are shuffled once.
    texts = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("k1"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.select("k1", F.xxhash64("text").alias("k2"), "text")
    order = ranked(texts.select("k1", "k2", F.length("text").alias("n")).distinct(), F.col("k1").desc(), F.col("k2"))
    order = saved(order)
    total = order.count()
    follows = order.select(F.col("k1").alias("to1"), F.col("k2").alias("to2"), F.floor(F.col("n") / 2).cast("int").alias("half"),
                           ((F.col("rank") + 1) % max(total, 1)).alias("rank"))
    links = saved(order.select("k1", "k2", "rank").join(follows, "rank").drop("rank"))
    starts = texts.join(links, ["k1", "k2"]).select("to1", "to2", "half", F.substring("text", F.lit(1), F.col("half")).alias("start"))
    n = F.length("text")
    both = texts.join(starts, (F.col("k1") == F.col("to1")) & (F.col("k2") == F.col("to2"))).select(
        "k1", "k2", F.nullif("k1", F.lit(NO_ID)).alias("doc_id"), "text", n.alias("n_chars"),
        F.concat(F.substring("text", F.lit(1), n - F.col("half")), "start").alias("edited"),
    )
    sides = both.select(
        "k1", "k2", "doc_id", F.col("n_chars").cast("long").alias("n_chars"),
        F.inline(F.array(
            F.struct(F.lit(0).alias("side"), F.col("text").alias("body")), F.struct(F.lit(1).alias("side"), F.col("edited").alias("body"))
        )),
    )
    keep = ["k1", "k2", "doc_id", "n_chars", "side"]
    sides = sides.withColumn("sha256", F.when(F.col("side") == 1, F.sha2("body", 256)))
    signed = signatures(weighted_terms(F.col("body"), sides, *keep, "sha256"), *keep, "sha256")
    prints = signed.select(*keep, "sha256", F.struct("block", block_print().alias("print")).alias("part"))

    def joined(side: int) -> Column:
        parts = F.array_sort(F.collect_list(F.when(F.col("side") == side, F.col("part"))))
        return F.array_join(F.transform(parts, lambda p: p["print"]), "")

    pairs = saved(prints.groupBy("k1", "k2", "doc_id", "n_chars").agg(
        F.max("sha256").alias("edited_sha256"),
        joined(0).alias("fingerprint"),
        joined(1).alias("edited_fingerprint"),
    ))
    following = links.join(pairs.select("k1", "k2", F.col("fingerprint").alias("next_fingerprint")), ["k1", "k2"]).select(
        F.col("to1").alias("k1"), F.col("to2").alias("k2"), "next_fingerprint"
    )
    return pairs.join(following, ["k1", "k2"]).select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    return fingerprint_documents(read(spark, root))
