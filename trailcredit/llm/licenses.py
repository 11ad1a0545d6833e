"""License scans by diagonal voting.

All rolling three-word grams of the texts are joined with the grams of the
license templates. A hit votes for its diagonal: the text position minus the
template position. Hits of one notice share a diagonal, or lie on close ones
where words were inserted or left out; such diagonals are merged, and a merged
span counts when it covers enough of its template in little more than the
template's length, and holds the words that tell the license and its version.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailcredit.llm.tables import read, saved

GRAM = 3
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that count wherever their words stand consecutively, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Common notices: label, up to three words in a row that a span must hold ("" for none), and text.
NOTICES = [
    ("apache-2.0", "version 2 0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "license 2 0", "under the Apache License 2.0"),
    ("bsd", "", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc-by-nc-4.0", "nc 4 0", "under CC BY-NC 4.0"),
    ("cc-by-nc-4.0", "noncommercial 4 0", "Creative Commons Attribution-NonCommercial 4.0"),
    ("cc-by-sa-4.0", "sa 4 0", "under CC BY-SA 4.0"),
    ("cc-by-sa-4.0", "sharealike 4 0", "Creative Commons Attribution-ShareAlike 4.0"),
    ("gpl-2.0", "version 2", "under the GNU General Public License, version 2"),
    ("gpl-2.0", "version 2", "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("gpl-3.0", "version 3", "under the GNU General Public License, version 3"),
    ("gpl-3.0", "version 3", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("gpl-notice", "", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("mit", "mit license", "under the MIT License"),
    ("mit-notice", "", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mpl-2.0", "v 2 0", "subject to the terms of the Mozilla Public License, v. 2.0"),
]


def known_templates() -> list[tuple[str, str, str]]:
    """The notices, and the whole texts of ``license_texts``, which their wording tells apart."""
    texts = sorted((f for f in files("trailcredit.llm").joinpath("license_texts").iterdir()), key=lambda f: f.name)
    return NOTICES + [(f.name.removesuffix(".txt"), "", f.read_text("utf-8")) for f in texts]


def plain_words(text: Column) -> Column:
    """Lower-case runs of letters, digits and non-ASCII characters; NULL text has none."""
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS)
    return F.array_remove(parts, "")


def grams(rows: DataFrame, *keep: str) -> DataFrame:
    """One row ``at, w1, w2, w3`` per word of ``words``; the last ones lack later words."""
    following = [F.slice("words", F.lit(k + 1), F.greatest(F.size("words"), F.lit(1))).alias(f"w{k + 1}") for k in range(GRAM)]
    zipped = rows.select(*keep, F.posexplode(F.arrays_zip(*following)).alias("at", "gram"))
    return zipped.select(*keep, "at", "gram.*")


def template_grams(spark: SparkSession, templates: list[tuple[str, str, str]]) -> DataFrame:
    """``template, label, n_grams, telling, template_at, w1, w2, w3``: the grams
    that stand once in their template, so that a word of a text votes once."""
    listed = F.array(*[
        F.struct(F.lit(k).alias("template"), F.lit(label).alias("label"), F.lit(tell).alias("tell"), F.lit(text).alias("text"))
        for k, (label, tell, text) in enumerate(templates)
    ])
    rows = spark.range(1).select(F.inline(listed)).withColumn("words", plain_words(F.col("text")))
    once = grams(rows, "template", "label", "tell").where("w3 is not null").groupBy("template", "label", "tell", "w1", "w2", "w3").agg(
        F.min("at").alias("template_at"), F.count("*").alias("n")
    ).where("n = 1")
    telling = F.concat_ws(" ", F.lit(""), "w1", "w2", "w3", F.lit("")).contains(F.concat(F.lit(" "), "tell", F.lit(" "))) | (F.col("tell") == "")
    n_grams = F.count("*").over(Window.partitionBy("template")).cast("int")
    return once.select("template", "label", n_grams.alias("n_grams"), telling.alias("telling"), "template_at", "w1", "w2", "w3")


def template_spans(hits: DataFrame, slack: int = 3, min_cover: float = 0.8) -> DataFrame:
    """Verified spans ``key, label, first, last, cover`` from template hits.

    Votes are counted per diagonal; diagonals at most ``slack`` words apart are
    merged when their hits also lie close together in the text.
    """
    diagonals = hits.groupBy("key", "template", "label", "n_grams", (F.col("at") - F.col("template_at")).alias("diagonal")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.collect_set("template_at").alias("covered"),
        F.max("telling").alias("telling"),
    )
    order = Window.partitionBy("key", "template").orderBy("diagonal")
    far = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > slack, F.lit(True))
    merged = diagonals.withColumn("span", F.sum(far.cast("int")).over(order)).groupBy("key", "template", "label", "n_grams", "span").agg(
        F.min("first").alias("first"), F.max("last").alias("last"),
        F.size(F.array_distinct(F.flatten(F.collect_list("covered")))).alias("votes"),
        F.max("telling").alias("telling"),
    )
    spans = merged.withColumn("cover", F.col("votes") / F.col("n_grams"))
    return spans.where(F.col("telling") & (F.col("cover") >= min_cover) & (F.col("last") - F.col("first") < F.col("n_grams") * (1 + slack)))


def scan_licenses(
    docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: list[tuple[str, str, str]] | None = None
) -> DataFrame:
    """Phrase places and license labels of every document.

    Columns: ``doc_id, n_words, n_base, first_word, last_word, base_labels,
    labels, score``; the score is the best share of a template that one span
    covers, and 1 where a phrase stands. Repeated rows get equal results.
    """
    key = F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    rows = docs.select("doc_id", key.alias("key"), plain_words(F.col("text")).alias("words"))
    placed = grams(rows, "key")
    split = {phrase: phrase.split(" ") for phrase in phrases}
    stands = {
        phrase: F.coalesce(F.expr(" and ".join(f"w{k} = '{w}'" for k, w in enumerate(ws, 1))), F.lit(False))
        for phrase, ws in split.items()
    }
    phrase_label = F.coalesce(*[F.when(stands[p], F.lit(label)) for p, label in phrases.items()])
    by_template = F.broadcast(template_grams(docs.sparkSession, templates or known_templates()))
    hits = placed.join(by_template, ["w1", "w2", "w3"], "left").select(
        "key", "at", phrase_label.alias("phrase"), "template", "label", "n_grams", "telling", "template_at"
    )
    hits = saved(hits.where("phrase is not null or label is not null"))
    found = template_spans(hits.where("label is not null")).select("key", F.lit(None).cast("int").alias("at"), "label", "cover")
    base = hits.where("phrase is not null").select("key", "at", F.col("phrase").alias("label"), F.lit(1.0).alias("cover"))
    by_document = base.unionByName(found).distinct().groupBy("key").agg(
        F.count("at").alias("n_base"), F.min("at").cast("long").alias("first_word"), F.max("at").cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("at").isNotNull(), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"), F.max("cover").alias("score"),
    )
    found_key = by_document.select(F.col("key").alias("found_key"), *[c for c in by_document.columns if c != "key"])
    counted = rows.select("doc_id", "key", F.size("words").cast("long").alias("n_words"))
    return counted.join(found_key, F.expr("key.text = found_key.text and key.id <=> found_key.id"), "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.least(F.coalesce("score", F.lit(0.0)), F.lit(1.0)).alias("score"),
    )


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    return scan_licenses(read(spark, root))
