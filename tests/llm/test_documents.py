"""Document operators against brute force, exact round trips and odd rows.

All texts here are made up for the tests.
"""

import hashlib
import os
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from trailcredit.llm import fingerprints, hashing, languages, licenses, mixing, near_duplicates, packing, quality, repeats, tables, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"
PASSAGE = " ".join(f"shared{i} passage{i}" for i in range(12))


def prose(seed: int, n: int = 60) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdeimnorst"), 5)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Prose, an exact copy, a near copy, a shared passage, and rows with NULL, empty, blank and non-ASCII text."""
    base = prose(1)
    texts = [base, base, base + " more", prose(2) + " " + PASSAGE, PASSAGE + " " + prose(3), None, "", " \n\t", "Ünïcödé ß 漢字 word", "x" * 50_000]
    rows = [(i, t, "en", None if i % 4 == 3 else f"s{i % 4}", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def texts_of(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def test_packing_is_gapless_and_exact(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = sorted(packing.pack_documents(docs, size=64).collect(), key=lambda r: (r["sequence_id"], r["offset"]))
    ids = {k: tokenizer.encode(t, add_special_tokens=False).ids + [1] for k, t in texts_of(docs).items()}
    for row in rows:
        part = ids[row["doc_id"]][row["start"] : row["start"] + row["length"]]
        assert row["ids"] == part and zlib.crc32(np.array(part, "<u4").tobytes()) == row["ids_crc32"]
    assert sum(r["length"] for r in rows) == sum(map(len, ids.values()))
    for a, b in zip(rows, rows[1:]):
        assert b["offset"] == (a["offset"] + a["length"] if a["sequence_id"] == b["sequence_id"] else 0)


def test_encoder_agrees_with_the_tokenizer_and_encodes_a_word_once():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, asked = packing.WordEncoder(path), []
    encode_words = encoder._encode_words
    encoder._encode_words = lambda words: asked.extend(words) or encode_words(words)
    texts = ["zorblat, Zorblat! ZORBLAT zorblat's", "<|ENDOFTEXT|> a<|endoftext|>b", "İ.É. a\x1cb\x85c", None, ""]
    ids, ends = encoder.encode(pa.array(texts))
    for text, part in zip(texts, np.split(ids, ends[:-1])):
        assert part.tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
    assert [word for word in asked if "zorblat" in word] == ["zorblat"]


def test_words_are_hashed_in_bounded_memory():
    texts = [f"word{i} and some more ".encode() * 500 for i in range(400)]
    hashing.word_hashes(texts[:1])
    tracemalloc.start()
    hashes, _, counts = hashing.word_hashes(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 25 * sum(map(len, texts))
    alone = [hashing.word_hashes([text])[0] for text in texts]
    assert counts.tolist() == list(map(len, alone)) and (hashes == np.concatenate(alone)).all()


def test_plan_fills_sequences():
    plan = packing.plan_slots({7: 10, 3: 10, 2: 5}, 10)
    assert plan[:, 3].max() + 1 == 11


def test_mix_reaches_targets(spark):
    rows = [(i, "a" if i < 900 else "b" if i < 950 else None, 1 + i % 7) for i in range(1_000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long"), tables.F.col("size")).collect()
    total = sum(r[2] for r in rows)
    by_source = {}
    for r in mixed:
        assert 0 <= r["repeats"] <= 3
        entry = by_source.setdefault(r["source"], [r["target"], r["source_size"], 0])
        entry[2] += r["size"] * r["repeats"]
    assert abs(sum(t for t, _, _ in by_source.values()) - total) < 1e-6
    assert all(t <= 3 * size + 1e-6 and abs(taken - t) <= 7 for t, size, taken in by_source.values())


def test_quality_counts_and_rules(spark, docs):
    text = "one two three four five six\none two three four five six\nend"
    row = quality.text_statistics(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row["n_words"], row["n_dup_lines"], row["n_repeat_words"]) == (13, 1, 12)
    rng = np.random.default_rng(0)
    x = rng.random((600, len(quality.SHARES)))
    bad = (x[:, 0] > 0.7) & (x[:, 1] < 0.5)
    found = quality.learn_rules(x, bad)
    assert found and (quality._covers(x, found[0]) & ~bad).sum() <= 6
    labels = spark.createDataFrame([], "doc_id long, quality int")
    judged = quality.judge_documents(docs, labels).where("kept").select("row.*")
    assert judged.columns == docs.columns and 0 in {r["doc_id"] for r in judged.collect()}


def test_toxic_spans(spark):
    clean, toxic = [prose(i) for i in range(40)], [prose(100 + i, 20) + " grumblefoo " + prose(200 + i, 20) for i in range(40)]
    chain = toxicity.learn_chain(clean + toxic, [False] * 40 + [True] * 40)
    rows = [(1, prose(900) + " Grumblefoo."), (2, prose(901)), (3, None), (4, "")]
    found = {r["doc_id"]: r for r in toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), chain).collect()}
    assert found[1]["score"] > 0.7 > found[2]["score"] and found[3]["score"] == found[4]["score"] == 0
    assert rows[0][1][found[1]["spans"][0]["first"] : found[1]["spans"][0]["last"]] == "Grumblefoo."


def test_marginals_match_enumeration():
    scores, jump = np.array([0.5, -1.0, 2.0]), np.array([[0.3, -0.2], [0.1, 0.7]])
    total, toxic = 0.0, np.zeros(3)
    for tags in np.ndindex(2, 2, 2):
        weight = np.exp(sum(s * t for s, t in zip(scores, tags)) + jump[tags[0], tags[1]] + jump[tags[1], tags[2]])
        total, toxic = total + weight, toxic + weight * np.array(tags)
    assert np.allclose(toxicity.marginals(scores, np.array([True, False, False]), jump), toxic / total)


def test_pair_chances_match_enumeration():
    scores, jump = np.array([0.5, -1.0, 2.0]), np.array([[0.3, -0.2], [0.1, 0.7]])
    total, pairs = 0.0, np.zeros((2, 2, 2))
    for tags in np.ndindex(2, 2, 2):
        weight = np.exp(sum(s * t for s, t in zip(scores, tags)) + jump[tags[0], tags[1]] + jump[tags[1], tags[2]])
        total += weight
        pairs[0, tags[0], tags[1]] += weight
        pairs[1, tags[1], tags[2]] += weight
    assert np.allclose(toxicity.pair_chances(scores, np.array([True, False, False]), jump), pairs / total)


def test_toxicity_learns_from_texts_of_nothing_else():
    chain = toxicity.learn_chain(["grumblefoo grumblefoo"] * 40 + [""] * 40, [True] * 40 + [False] * 40)
    assert np.isfinite(chain.bias) and chain.word_score("grumblefoo") > 0


def test_large_ids_beside_missing_ones_stay_whole(spark):
    rows = spark.createDataFrame([(2**60 + 1, "baba"), (None, "baba"), (5, None)], "doc_id long, text string").coalesce(1)
    prototypes = {"x": languages.profiles(["abab baba abba"])[0]}
    for found in (languages.identify_languages(rows, prototypes), toxicity.score_toxicity(rows, toxicity.Chain({}, -8.0, np.zeros((2, 2))))):
        assert {r["doc_id"] for r in found.collect()} == {2**60 + 1, None, 5}


def test_removal_of_repeats_matches_brute_force(docs):
    seen, expected = set(), {}
    for doc_id, text in sorted(texts_of(docs).items()):
        data = text.encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = True
            seen.add(data[k : k + 100])
        expected[doc_id] = (int(gone.sum()), hashlib.sha256(np.frombuffer(data, np.uint8)[~gone].tobytes()).hexdigest())
    found = {r["doc_id"]: (r["n_removed"], hashlib.sha256(r["kept"]).hexdigest()) for r in repeats.without_repeats(docs).collect()}
    assert found == expected


def test_languages(spark):
    prototypes = {"x": languages.profiles(["abab baba abba"])[0], "y": languages.profiles(["zuzu wuzu zuwu"])[0]}
    rows = spark.createDataFrame([(1, "baba"), (2, "Wuzu!"), (3, "12 34"), (4, None)], "doc_id long, text string")
    assert {r["doc_id"]: r["lang_pred"] for r in languages.identify_languages(rows, prototypes).collect()} == {1: "x", 2: "y", 3: "und", 4: "und"}


def test_fingerprints_estimate_overlap(docs):
    found = {r["doc_id"]: r for r in fingerprints.fingerprint_documents(docs).collect()}
    assert len(found) == 10 and found[0]["fingerprint"] == found[1]["fingerprint"]
    assert found[1]["near_next"] == 1 and found[2]["near_next"] > 0.7 > found[3]["near_next"]


def test_licenses(spark):
    rows = [(1, "Text. Licensed under CC-BY NC 4.0, all rights reserved"), (2, "no license"), (3, None)]
    found = {r["doc_id"]: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1]["n_base"], found[1]["first_word"], found[1]["last_word"], found[1]["base_labels"]) == (2, 3, 8, "cc-by,reserved")
    assert "cc-by-nc-4.0" in found[1]["labels"] and found[2]["labels"] == found[3]["labels"] == "" and found[3]["n_words"] == 0


def test_license_variants_versions_and_bodies(spark):
    gpl = "This work is licensed under the GNU General Public License, version "
    texts = {label: text for label, _, text in licenses.known_templates()}
    body = " ".join(texts["mit"].split()[20:])
    rows = list(enumerate(["Licensed under the MIT License", gpl + "3", gpl + "2", body, texts["gpl-3.0"], texts["apache-2.0"][1500:]]))
    found = {r["doc_id"]: set(r["labels"].split(",")) for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[0] == found[3] == {"mit"} and "apache-2.0" in found[5]
    assert all("gpl-3.0" in found[k] and "gpl-2.0" not in found[k] for k in (1, 4)) and found[2] == {"gpl", "gpl-2.0"}


def test_near_duplicates(docs):
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {0: 0, 1: 0, 2: 0} | {i: i for i in range(3, 10)}


def test_pipeline_stages_keep_columns(spark, sf001):
    docs = tables.read(spark, sf001)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = tables.saved(stage(spark, docs, sf001))
        assert docs.columns == tables.read(spark, sf001).columns and docs.count(), name


def test_pipeline_tells_rows_without_own_ids_apart(spark):
    """Copies keep one row, and other rows with the same or no id are neither lost nor multiplied."""
    copies = [(i, prose(1)) for i in (5, 5, 5, None, None)]
    others = [(i, prose(10 + k)) for k, i in enumerate([5, 7, 7, None, None, None])]
    passages = [(i, prose(20 + k) + " " + PASSAGE + " " + prose(30 + k)) for k, i in enumerate([9, 9, None])]
    rows = [(i, t, "en", "s", "clash") for i, t in copies + others + passages]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    one = tables.saved(corpus_pipeline.keep_one_of_each_group(spark, docs, ""))
    assert sorted((r["doc_id"] or 0, r["text"]) for r in one.collect()) == sorted((i or 0, t) for i, t in [copies[0], *others, *passages])
    cut = tables.saved(corpus_pipeline.cut_repeated_passages(spark, one, ""))
    texts = [r["text"] for r in cut.collect()]
    assert len(texts) == 10 and sum(PASSAGE in t for t in texts) == 1
    mixed = corpus_pipeline.repeat_towards_targets(spark, cut, "")
    assert mixed.columns == docs.columns and sorted(r["text"] for r in mixed.collect()) == sorted(texts)


def test_pipeline_keeps_columns_of_any_name(spark):
    """Extra columns named like those of the stages keep their values; only characters cut in half go."""
    rows = [(1, prose(1) + PASSAGE, "a", "b", 7, 8), (2, "\ufffd\x01b x" + PASSAGE + "\ufffd", "c", "d", 9, 10), (2, "z", "e", "f", 11, 12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, of string, left_text string, _row long, number long")
    one = tables.saved(corpus_pipeline.keep_one_of_each_group(spark, docs, ""))
    cut = corpus_pipeline.cut_repeated_passages(spark, one, "")
    assert cut.columns == docs.columns
    found = {r["_row"]: tuple(r) for r in cut.collect()}
    assert {k: r[2:] for k, r in found.items()} == {r[4]: r[2:] for r in rows}
    assert found[9][1] == "\ufffd\x01b x\ufffd" and found[7][1] == rows[0][1]


def test_near_duplicates_match_brute_force(spark):
    """Edited copies on both sides of the limit, some exactly on it."""
    rng = np.random.default_rng(12)
    texts = []
    for group in range(12):
        base = prose(500 + group, 44 + 10 * group).split()
        for _ in range(6):
            cut = int(rng.integers(0, len(base) // 4))
            texts.append(" ".join(base[cut:] + prose(int(rng.integers(10_000)), int(rng.integers(0, 5))).split()))
    sets = [{tuple(t.lower().split()[k : k + 5]) for k in range(len(t.split()) - 4)} for t in texts]
    smallest = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                if 100 * len(x & y) >= 80 * len(x | y):
                    smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {k: (len(s), top) for k, (s, top) in enumerate(zip(sets, smallest))} and 12 < len(set(smallest)) < 72


def test_edited_copies_of_one_text_leave_few_pairs(spark, monkeypatch):
    """Made-up copies with up to three changed words: the pairs left to search do not grow with the square of their number."""
    rng = np.random.default_rng(5)
    base, texts = prose(900, 150).split(), []
    for k in range(120):
        words = list(base)
        for at in rng.choice(150, k % 4, replace=False):
            words[at] = f"edit{k}x{at}"
        texts.append(" ".join(words))
    searched, still_possible = [], near_duplicates.still_possible

    def counted(pairs, *rest):
        searched.append(pairs.count())
        return still_possible(pairs, *rest)

    monkeypatch.setattr(near_duplicates, "still_possible", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["component_id"] for r in near_duplicates.near_duplicates(docs).collect()} == {0}
    assert searched[0] <= len(texts)
