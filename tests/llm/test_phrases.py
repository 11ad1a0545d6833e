"""Phrase counts and collocations against brute force. All texts are made up for the tests."""

import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from trailcredit.llm import phrases


def made_up_documents(n: int):
    rng = np.random.default_rng(8)
    words, ends = ["the", "The", "new", "york", "city", "of", "a", "über", "x\x1cy", "rare1", "rare2"], [" ", " ", " ", "\t", "  ", ", ", ".", "\n", "\r\n"]
    rows = []
    for k in range(n):
        text = "".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.integers(0, 40)))
        text += "New York City" * int(rng.random() < 0.5) + " a a a a a a" * int(rng.random() < 0.2)
        rows.append((k % 50, text if k % 17 else None, [None, "en", "en", "fr", "und"][k % 5], "clash"))
    return rows


def brute_force(rows, longest, least, top, within=80):
    out = []
    for lang in {r[2] or "und" for r in rows}:
        f = Counter()
        for _, text, of, _ in rows:
            if (of or "und") == lang:
                lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
                for piece in re.split("[.,;:!?\n-\r]", lower):
                    ws = re.findall("[^ \t]+", piece)
                    f.update(tuple(ws[i : i + k]) for k in range(1, longest + 1) for i in range(len(ws) - k + 1))
        kept = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        found = []
        for p, a in kept.items():
            if any(100 * b >= within * a and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1)) for q, b in kept.items() if len(q) > len(p)):
                continue
            score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), left, right))
        n = sum(c for p, c in f.items() if len(p) == 1)
        out += [(lang, k, p.decode(), -a, l, r, n, -s) for k, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("longest, least, top, shard", [(4, 5, 2000, 16_000_000), (4, 5, 7, 300), (3, 2, 2000, 1_000), (2, 3, 50, 16_000_000)])
def test_collocations_match_brute_force(spark, monkeypatch, longest, least, top, shard):
    rows = made_up_documents(300)
    monkeypatch.setattr(phrases, "SHARD_BYTES", shard)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, f string").repartition(3)
    found = sorted(map(tuple, phrases.collocations(docs, longest, least, top).collect()))
    assert found == brute_force(rows, longest, least, top) and found


def test_tables_without_phrases(spark):
    for rows in ([], [(None, "fr")], [("one two", None)]):
        assert phrases.collocations(spark.createDataFrame(rows, "text string, lang string")).collect() == []


def test_scores_stay_exact_beyond_64_bits(spark, monkeypatch):
    many = 4 * 10**13
    one = spark.createDataFrame([("en", ["a", "b"], many + 1, [many + 2, many + 1], [many + 3, many + 1], None)],
                                "lang string, words array<string>, f long, heads array<long>, tails array<long>, longer long")
    monkeypatch.setattr(phrases, "count_phrases", lambda *_: (one, spark.createDataFrame([("en", 9)], "lang string, n long")))
    assert phrases.collocations(one).first()["score"] == 2_000_000 * (many + 1) // (2 * many + 5)


def test_indexing_takes_little_memory_for_each_word():
    many = 500_000
    text = " ".join(map(str, np.random.default_rng(1).integers(0, 1000, many))).encode()
    tracemalloc.start()
    phrases.index_words([text], 4)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 35 * many


def test_blocks_do_not_change_the_phrases_found(monkeypatch):
    text = " ".join(map(str, np.random.default_rng(2).integers(0, 20, 5_000))).encode()
    back, words, starts, counts = phrases.index_words([text], 4)
    found = []
    for block in (250_000, 1_000, 1):
        monkeypatch.setattr(phrases, "BLOCK", block)
        rows = phrases.extend_left(back, np.arange(len(words)), starts, counts)
        found.append(sorted(row for columns in rows for row in zip(*(c.tolist() for c in columns))))
    assert found[0] == found[1] == found[2] and len(found[0]) == 400
