"""Quality rules: an ordered list of threshold conjunctions, learned from
labelled documents and applied as one Spark ``CASE WHEN``.

Learning is sequential covering. Each rule is grown test by test on two thirds
of the labelled sample by information gain, pruned on the other third, and
kept only while it stays precise there; the documents it covers are then set
aside and the next rule is learned. Documents that no rule rejects are kept.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcredit.llm.tables import read, words

WINDOW = 5
SHARES = ("symbols", "capitals", "marks", "digits", "repeats", "duplicate_lines", "word_length")
#: One test is (share, ">=" or "<", threshold); a rule is a list of tests.
Rule = list[tuple[str, str, float]]


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts over every whole text, with the input row in ``row``.

    NULL text counts as empty. Words found in five-word windows that occur
    more than once are counted from the sorted window hashes of the text, so
    long texts stay near linear.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), text.alias("text"))
    rows = rows.withColumn("words", words(F.col("text"))).withColumn("n_words", F.size("words").cast("long"))
    windows = F.transform(
        F.sequence(F.lit(0), (F.col("n_words") - WINDOW).cast("int")),
        lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)]),
    )
    rows = rows.withColumn(
        "windows", F.when(F.col("n_words") >= WINDOW, windows).otherwise(F.array().cast("array<bigint>"))
    )
    pairs = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    rows = rows.withColumn(
        "pairs", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), pairs)
    )
    again = F.filter(
        "pairs",
        lambda p, i: F.coalesce(p["hash"] == F.get("pairs", i - 1)["hash"], F.lit(False))
        | F.coalesce(p["hash"] == F.get("pairs", i + 1)["hash"], F.lit(False)),
    )
    rows = rows.withColumn("starts", F.sort_array(F.transform(again, lambda p: p["at"])))
    covered = F.transform(
        "starts",
        lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", i + 1) - s, F.lit(WINDOW))),
    )
    lines = F.filter(F.split("text", "\n", -1), lambda x: F.btrim(x, F.lit(" \t\x0b\f\r")) != "")
    rows = rows.withColumn("lines", lines)

    def found(characters: str) -> Column:
        return (F.length("text") - F.length(F.regexp_replace("text", characters, ""))).cast("long")

    counts = F.struct(
        F.col("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        found(r"[#*$%&|<>]+").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(covered, F.lit(0), lambda a, x: a + x), F.lit(0)).cast("long").alias("n_repeat_words"),
        found("[A-Z]+").alias("n_capitals"),
        found("[!?]+").alias("n_marks"),
        found("[0-9]+").alias("n_digits"),
        F.size("lines").cast("long").alias("n_lines"),
    )
    # A generated row keeps later filters from being pushed below, where they would repeat the counting.
    return rows.select("row", F.inline(F.array(counts)))


def with_shares(stats: DataFrame) -> DataFrame:
    """Length-free forms of the counts, which the rules test."""

    def share(part: str, whole: str) -> Column:
        return F.col(part) / F.greatest(F.col(whole), F.lit(1))

    return stats.withColumn(
        "shares",
        F.struct(
            share("n_symbols", "word_chars").alias("symbols"),
            share("n_capitals", "word_chars").alias("capitals"),
            share("n_marks", "word_chars").alias("marks"),
            share("n_digits", "word_chars").alias("digits"),
            share("n_repeat_words", "n_words").alias("repeats"),
            share("n_dup_lines", "n_lines").alias("duplicate_lines"),
            share("word_chars", "n_words").alias("word_length"),
        ),
    )


def base_failed() -> Column:
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _covers(x: np.ndarray, rule: Rule) -> np.ndarray:
    hit = np.ones(len(x), bool)
    for name, op, at in rule:
        column = x[:, SHARES.index(name)]
        hit &= column >= at if op == ">=" else column < at
    return hit


def _grow(x: np.ndarray, bad: np.ndarray, max_tests: int) -> Rule:
    """Add the test with the most information gain until no good row is covered."""
    rule: Rule = []
    while len(rule) < max_tests:
        hit = _covers(x, rule)
        p, n = (hit & bad).sum(), (hit & ~bad).sum()
        if not n or not p:
            break
        best, gain = None, 1e-9
        for j, name in enumerate(SHARES):
            order = np.argsort(x[hit, j], kind="stable")
            values, marks = x[hit, j][order], bad[hit][order]
            cut = np.flatnonzero(np.diff(values)) + 1
            if not len(cut):
                continue
            below = np.cumsum(marks)[cut - 1]
            for op, tp, all_in in ((">=", p - below, len(values) - cut), ("<", below, cut)):
                gains = tp * (np.log2(np.maximum(tp, 1e-9) / all_in) - math.log2(p / (p + n)))
                k = int(gains.argmax())
                if gains[k] > gain:
                    best, gain = (name, op, float((values[cut[k] - 1] + values[cut[k]]) / 2)), gains[k]
        if best is None:
            break
        rule.append(best)
    return rule


def _precision(x: np.ndarray, bad: np.ndarray, rule: Rule) -> tuple[float, int]:
    hit = _covers(x, rule)
    return (float((bad & hit).sum() / hit.sum()) if hit.any() else 0.0), int((bad & hit).sum())


def learn_rules(
    x: np.ndarray, bad: np.ndarray, min_precision: float = 0.95, min_cover: int = 3, max_rules: int = 20, max_tests: int = 4
) -> list[Rule]:
    """Ordered rules whose conjunctions cover the ``bad`` rows of ``x`` (one column per share)."""
    prune = np.arange(len(x)) % 3 == 2
    left, rules = np.ones(len(x), bool), []
    while len(rules) < max_rules and (left & bad & ~prune).sum() >= min_cover:
        rule = _grow(x[left & ~prune], bad[left & ~prune], max_tests)
        test = left & prune
        worth = lambda r: (round(_precision(x[test], bad[test], r)[0], 3), _precision(x[test], bad[test], r)[1])
        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        precision, cover = worth(rule) if rule else (0, 0)
        if precision < min_precision or cover < min_cover:
            break
        rules.append(rule)
        left &= ~_covers(x, rule)
    return rules


def learned_from(docs: DataFrame, labels: DataFrame, sample: int = 10_000) -> list[Rule]:
    """Rules fitted on at most ``sample`` labelled documents, chosen by hashed id.

    Labels that are NULL or belong to no document are ignored; without both
    classes there is nothing to learn and the list is empty.
    """
    known = labels.where("quality is not null and doc_id is not null").select(F.col("doc_id").alias("id"), "quality")
    known = known.orderBy(F.xxhash64("id"), "id", "quality").limit(sample)
    chosen = docs.join(F.broadcast(known), docs["doc_id"] == known["id"]).select(docs["doc_id"], docs["text"], known["quality"])
    rows = with_shares(text_statistics(chosen)).select("row.doc_id", "row.quality", "shares.*").collect()
    rows.sort()
    if not rows:
        return []
    return learn_rules(np.array([[r[c] for c in SHARES] for r in rows], float), np.array([r["quality"] == 0 for r in rows]))


def rejected_by(rules: list[Rule]) -> Column:
    """Number (from 1) of the first rule that rejects a row, NULL for kept rows."""
    verdict = F.when(F.lit(False), F.lit(0))
    for number, rule in enumerate(rules, 1):
        tests = [F.col(f"shares.{name}") >= at if op == ">=" else F.col(f"shares.{name}") < at for name, op, at in rule]
        verdict = verdict.when(reduce(lambda a, b: a & b, tests), F.lit(number))
    return verdict


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict of every document, in one pass over the texts.

    The input row is kept in ``row``, so its columns never clash with the new
    ones. Repeated rows are judged alike; an empty table gives an empty result.
    """
    stats = with_shares(text_statistics(docs))
    judged = stats.withColumn("rule", rejected_by(learned_from(docs, labels))).withColumn("base_failed", base_failed())
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    judged = judge_documents(read(spark, root), read(spark, root, "labels"))
    return judged.select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"
    )
