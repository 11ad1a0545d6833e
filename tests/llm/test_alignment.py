"""Aligned tokens against whole texts encoded at once. All texts are made up for the tests."""

import hashlib
from collections import Counter

import numpy as np
import pytest

from trailcredit.llm import alignment

TEXTS = [
    "Plain words, twice plain words.", "Plain words, twice plain words.", "hé€😀 漢字 x  y ", "  spaces \t\n and\r\nlines\n\n  end \n", None, "", " ", "\n",
    "a literal ▁ sign", "<s> <0x41> <|endoftext|> [UNK]", "x" * 5_000, "Ünïcödé naïve café   wide\x1cunit ", "tab\tand;\r mixed);\r\n{\r", "नमस्ते दुनिया مرحبا", "a\x00b ends",
]


def random_texts(n: int) -> list[str]:
    rng = np.random.default_rng(3)
    letters = list("aabcdeghinorst TE  \n\t\r\x85;(){.'漢éß😀€ﬁ½")
    return ["".join(rng.choice(letters, rng.integers(1, 60))) for _ in range(n)]


def brute_force(texts):
    """Per text: token ids with their first and last byte, from the bytes alone."""
    tool = alignment.Aligner(*alignment.tokenizer_files(None, None))
    found = []
    for text in texts:
        data, sides = (" " + (text or "")).encode(), []
        if text:
            for ids, tokens in ((tool.a.encode(" " + text, add_special_tokens=False).ids, tool.a_tokens), (tool.b.encode(text), tool.b_tokens)):
                ends = np.cumsum([len(tokens[k]) for k in ids]).tolist()
                sides.append((list(zip(ids, [0, *ends], ends)), b"".join(tokens[k] for k in ids)))
        found.append((sides[0][0], sides[1][0]) if text and all(joined == data for _, joined in sides) else ([], []))
    return found


def groups_of(a, b):
    cuts = sorted({end for _, _, end in a} & {end for _, _, end in b})
    side = lambda tokens, lo, hi: ",".join(str(k) for k, first, last in tokens if lo <= first and last <= hi)
    return [f"{side(a, lo, hi)}|{side(b, lo, hi)}" for lo, hi in zip([0, *cuts], cuts)]


@pytest.mark.parametrize("block", [8_000_000, 60])
def test_links_and_groups_match_brute_force(spark, monkeypatch, block):
    texts = TEXTS + random_texts(150)
    rows = [(None if k == 1 else 2**60 + k, t, "clash") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pair string").repartition(3)
    monkeypatch.setattr(alignment, "BLOCK_BYTES", block)
    tokens = brute_force(texts)
    links = [[(y[0], x[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]] if len(a) < 2_000 else None for a, b in tokens]
    links = [[(b[0][0], a[0][0])] if x is None else x for x, (a, b) in zip(links, tokens)]
    counts = Counter(pair for pairs in links for pair in pairs)
    highest = {b: max(n for (other, _), n in counts.items() if other == b) for b, _ in counts}
    found = {r["doc_id"]: r for r in alignment.link_strengths(docs).collect()}
    assert len(found) == len(texts)
    for k, (a, b) in enumerate(tokens):
        row, groups = found[None if k == 1 else 2**60 + k], groups_of(a, b)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        assert (row["n_a"], row["n_b"], row["n_groups"], row["groups_sha256"]) == (len(a), len(b), len(groups), digest), texts[k]
        assert row["n_links"] == len(links[k]) and row["count_sum"] == sum(counts[p] for p in links[k])
        assert row["n_best"] == sum(counts[p] == highest[p[0]] for p in links[k])


def test_groups_are_returned(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, None)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in alignment.align_tokens(docs).collect()}
    (a, b), = brute_force(["one two"])
    assert found[1]["groups"] == ";".join(groups_of(a, b)) and found[1]["n_links"] >= 2
    assert (found[2]["groups"], found[2]["n_a"]) == ("", 0)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.link_strengths(empty).collect() == alignment.align_tokens(empty).collect() == []
