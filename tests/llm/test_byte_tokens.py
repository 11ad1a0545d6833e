"""Byte-level BPE against the tiktoken library. All texts are made up for the tests."""

import os

import numpy as np
import pytest
import tiktoken

from trailcredit.llm import byte_tokens


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("own", pat_str=byte_tokens.PATTERN, mergeable_ranks=byte_tokens.token_ranks(byte_tokens.ranks_file()), special_tokens={})


def random_texts(n: int) -> list[str]:
    rng = np.random.default_rng(5)
    letters = list("aaabcdehinorst ETÜßéñ漢字カ  \n\t\x1c\x85 '.,!?0129€😀")
    return ["".join(rng.choice(letters, rng.integers(1, 80))) for _ in range(n)]


def test_ids_equal_the_library_and_decode_to_the_text(spark, library):
    rng = np.random.default_rng(6)
    texts = [*random_texts(400), None, "", " ", "\n \n", "x" * 20_000, "ab" * 3_001, "".join(rng.choice(list("abcdefghijklmnop"), 4_000)), "<|endoftext|> it's WE'RE", "same", "same"]
    rows = [(None if k % 50 == 3 else k, t, "clash") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    found = byte_tokens.decode_tokens(byte_tokens.encode_texts(docs)).collect()
    assert len(found) == len(texts)
    for row in found:
        if row["doc_id"] is not None:
            text = texts[row["doc_id"]] or ""
            assert row["ids"] == library.encode_ordinary(text) and row["decoded"] == text.encode()


def test_pieces_carry_over_several_queries(library, monkeypatch):
    monkeypatch.setattr(byte_tokens, "MOST_ROWS", 20_000)
    text = "".join(np.random.default_rng(7).choice(list("etaoinshrdlu"), 3_000))
    ids = byte_tokens.Codec(byte_tokens.ranks_file()).encode([text, "short words", None])
    assert [np.frombuffer(x, "<i4").tolist() for x in ids] == [library.encode_ordinary(t) for t in (text, "short words", "")]


def test_old_pieces_are_forgotten_without_harm(library):
    codec = byte_tokens.Codec(byte_tokens.ranks_file(), most_pieces=20)
    for text in random_texts(60) * 2:
        assert np.frombuffer(codec.encode([text])[0], "<i4").tolist() == library.encode_ordinary(text)


def test_empty_table_and_ids_that_end_within_a_character(spark):
    assert byte_tokens.decode_tokens(byte_tokens.encode_texts(spark.createDataFrame([], "doc_id long, text string"))).collect() == []
    first = byte_tokens.token_ranks(byte_tokens.ranks_file())["é".encode()[:1]]
    rows = spark.createDataFrame([(2**60 + 1, [first]), (None, None)], "doc_id long, ids array<int>")
    assert {r["doc_id"]: r["decoded"] for r in byte_tokens.decode_tokens(rows).collect()} == {2**60 + 1: b"\xc3", None: None}
