"""Toxicity scores from a linear-chain conditional random field.

The chain tags every word as clean or toxic. Documents carry labels, words do
not, so the words of toxic training documents are labelled by the features
(the word, its beginnings and its ending) that occur in toxic documents and
practically never in clean ones. The chain is fitted on windows of labelled
words; forward-backward marginals of whole texts give toxic spans, and the
spans give the document's score.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcredit.llm.languages import _in_parts
from trailcredit.llm.tables import read, training_row

PARTS, HELD_OUT, THRESHOLD = 3, 1, 0.7
WINDOW = 24
EDGES = ".,;:!?\"'()[]{}<>|*#$%&-_"


def word_features(word: str) -> list[str]:
    """The bare word, its first three to five letters and its last three."""
    bare = word.strip(EDGES)
    return [f"={bare}", *(f"^{bare[:n]}" for n in (3, 4, 5) if len(bare) > n), *([f"${bare[-3:]}"] if len(bare) > 3 else [])]


@dataclass
class Chain:
    """``weights``: log odds of toxic per feature; ``transition[i, j]``: log weight of tag j after i."""

    weights: dict[str, float]
    bias: float
    transition: np.ndarray

    def word_score(self, word: str) -> float:
        return self.bias + sum(self.weights.get(f, 0.0) for f in word_features(word))


def _states(steps: np.ndarray, width: int = 256) -> np.ndarray:
    """Normalised row vectors ``v[t] = v[t-1] @ steps[t]`` for 2 x 2 steps.

    The sequence is cut into runs that are advanced side by side: first each
    run's product, then the vector at each run's start, then all vectors.
    """
    n = len(steps)
    runs = max(1, -(-n // width))
    padded = np.broadcast_to(np.eye(2), (runs * width, 2, 2)).copy()
    padded[:n] = steps
    a, b, c, d = (np.ascontiguousarray(padded[:, i, j].reshape(runs, width).T) for i in (0, 1) for j in (0, 1))
    p = [np.ones(runs), np.zeros(runs), np.zeros(runs), np.ones(runs)]
    for t in range(width):
        p = [p[0] * a[t] + p[1] * c[t], p[0] * b[t] + p[1] * d[t], p[2] * a[t] + p[3] * c[t], p[2] * b[t] + p[3] * d[t]]
        total = p[0] + p[1] + p[2] + p[3]
        p = [x / total for x in p]
    x, y, starts = 0.5, 0.5, np.empty((2, runs))
    for k, (p0, p1, p2, p3) in enumerate(zip(*(v.tolist() for v in p))):
        starts[:, k] = x, y
        x, y = x * p0 + y * p2, x * p1 + y * p3
        x, y = x / (x + y), y / (x + y)
    x, y, out = starts[0], starts[1], np.empty((width, runs, 2))
    for t in range(width):
        x, y = x * a[t] + y * c[t], x * b[t] + y * d[t]
        total = x + y
        x, y = x / total, y / total
        out[t, :, 0], out[t, :, 1] = x, y
    return out.transpose(1, 0, 2).reshape(-1, 2)[:n]


def _chances(scores: np.ndarray, first: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward vectors at each word of texts laid end to end."""
    odds = np.exp(np.clip(scores, -30, 30))
    step = np.exp(transition)
    forward = step[None] * np.stack([np.ones_like(odds), odds], 1)[:, None, :]
    forward[first] = np.stack([np.ones_like(odds), odds], 1)[first][:, None, :]
    after = np.append(odds[1:], 1.0)
    backward = np.stack([np.ones_like(after), after], 1)[:, :, None] * step.T[None]
    backward[np.append(first[1:], True)] = 1.0
    return _states(forward), _states(backward[::-1])[::-1]


def marginals(scores: np.ndarray, first: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """Probability of the toxic tag at each word of texts laid end to end.

    ``first`` marks where texts begin; nothing passes from one text to the next.
    """
    if not len(scores):
        return np.zeros(0)
    forward, backward = _chances(scores, first, transition)
    v = forward * backward
    return v[:, 1] / v.sum(1)


def pair_chances(scores: np.ndarray, first: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """Probability of each pair of tags at each word and the one before it in its text."""
    forward, backward = _chances(scores, first, transition)
    at, odds = np.flatnonzero(~first), np.exp(np.clip(scores, -30, 30))
    here = np.stack([np.ones_like(odds), odds], 1)[at] * backward[at]
    joint = forward[at - 1][:, :, None] * np.exp(transition)[None] * here[:, None, :]
    return joint / joint.sum((1, 2), keepdims=True)


def fit_chain(tagged: list[tuple[list[str], list[int]]], rounds: int = 60, rate: float = 0.3) -> Chain:
    """Maximum likelihood by gradient steps over windows of labelled words."""
    names: dict[str, int] = {}
    features, owner, tags, first = [], [], [], []
    for window, marks in tagged:
        for k, (word, mark) in enumerate(zip(window, marks)):
            for f in word_features(word):
                features.append(names.setdefault(f, len(names)))
                owner.append(len(tags))
            tags.append(mark)
            first.append(k == 0)
    features, owner, tags, first = np.array(features), np.array(owner), np.array(tags), np.array(first)
    w, bias, jump = np.zeros(len(names)), 0.0, np.zeros((2, 2))
    speed_w, speed_b, speed_j = np.zeros(len(names)), 0.0, np.zeros((2, 2))
    for _ in range(rounds):
        scores = bias + np.bincount(owner, w[features], len(tags))
        p = marginals(scores, first, jump)
        miss = tags - p
        slope = np.bincount(features, miss[owner], len(names)) - 0.01 * w
        pairs = np.flatnonzero(~first)
        seen = np.array([[((tags[pairs - 1] == i) & (tags[pairs] == j)).sum() for j in (0, 1)] for i in (0, 1)])
        turn = (seen - pair_chances(scores, first, jump).sum(0)) - 0.1 * jump
        speed_w, speed_b, speed_j = speed_w + slope**2, speed_b + miss.sum() ** 2, speed_j + turn**2
        w += rate * slope / np.sqrt(speed_w + 1e-9)
        bias += rate * miss.sum() / np.sqrt(speed_b + 1e-9)
        jump += rate / 3 * turn / np.sqrt(speed_j + 1e-9)
    return Chain({f: float(w[i]) for f, i in names.items() if abs(w[i]) > 1e-3}, float(bias), jump)


def learn_chain(texts: list[str], toxic: list[bool], min_documents: int = 4, purity: float = 0.97) -> Chain:
    """Label the words of whole training texts, then fit the chain on windows.

    The windows hold every toxic word, and one place of each clean text.

    Without toxic or without clean documents, every word stays clean.
    """
    seen: dict[bool, Counter] = {True: Counter(), False: Counter()}
    split = [t.lower().split() for t in texts]
    for words, label in zip(split, toxic):
        seen[label].update({f for w in set(words) for f in word_features(w)})
    n_toxic, n_clean = max(sum(toxic), 1), max(len(toxic) - sum(toxic), 1)
    marks = set()
    if any(toxic) and not all(toxic):
        for f, n in seen[True].items():
            in_toxic, in_clean = n / n_toxic, (seen[False][f] + 0.5) / n_clean
            if n >= min_documents and in_toxic / (in_toxic + in_clean) >= purity:
                marks.add(f)
    tagged, all_toxic = [], 0
    for number, (words, label) in enumerate(zip(split, toxic)):
        tags = [int(label and any(f in marks for f in word_features(w))) for w in words]
        all_toxic += sum(tags)
        hits = [i for i, t in enumerate(tags) if t]
        if not label and words:
            hits = [(number * 7919) % len(words)]
        done = 0
        for at in hits:
            low = max(done, at - WINDOW // 2)
            if at >= done:
                done = low + WINDOW
                tagged.append((words[low:done], tags[low:done]))
    if not marks:
        return Chain({}, -8.0, np.zeros((2, 2)))
    # The windows lie around toxic words; the bias must hold for words of whole texts.
    chain, in_windows = fit_chain(tagged), np.concatenate([t for _, t in tagged])
    rates = [(toxic_words + 0.5) / (n + 1) for toxic_words, n in ((all_toxic, sum(map(len, split))), (in_windows.sum(), len(in_windows)))]
    odds = [rate / (1 - rate) for rate in rates]
    chain.bias += float(np.log(odds[0]) - np.log(odds[1]))
    return chain


def learned_from(docs: DataFrame, labels: DataFrame, per_class: int = 2_500) -> Chain:
    """A chain from at most ``per_class`` toxic and as many clean documents, chosen by hashed id."""
    known = labels.where("toxic is not null and doc_id is not null").select(F.col("doc_id").alias("id"), (F.col("toxic") == 1).alias("is_toxic"))
    known = known.join(docs.select(F.col("doc_id").alias("id")), "id", "left_semi")
    order = (F.xxhash64("id"), F.col("id"))
    chosen = known.where("is_toxic").orderBy(*order).limit(per_class).union(known.where("not is_toxic").orderBy(*order).limit(per_class))
    rows = docs.where("text is not null").join(F.broadcast(chosen), F.col("doc_id") == F.col("id")).select("doc_id", "text", "is_toxic").collect()
    rows.sort()
    return learn_chain([r["text"] for r in rows], [r["is_toxic"] for r in rows])


def score_toxicity(docs: DataFrame, chain: Chain, span_at: float = 0.5) -> DataFrame:
    """``doc_id, score, spans`` for every whole text.

    Words whose marginal is ``span_at`` or more form spans, given as character
    offsets ``first, last`` (exclusive). The score is the chance that at least
    one span is toxic, taking each at its strongest word; without spans it is
    the strongest word's marginal. Texts that are NULL or have no word score 0.
    Every row gets its result, repeated rows and rows without an id too.
    """

    def score(batches):
        import re

        known: dict[str, float] = {}
        for rows in batches:
            for part in _in_parts(rows["text"]):
                texts = [t or "" for t in rows["text"].iloc[part]]
                split = [t.lower().split() for t in texts]
                if len(known) > 300_000:
                    known.clear()
                for word in {w for ws in split for w in ws if w not in known}:
                    known[word] = chain.word_score(word)
                sizes = np.array([len(ws) for ws in split])
                scores = np.array([known[w] for ws in split for w in ws], float)
                first = np.zeros(len(scores), bool)
                ends = np.cumsum(sizes)
                first[(ends - sizes)[sizes > 0]] = True
                p = marginals(scores, first, chain.transition)
                out, spans = np.zeros(len(texts)), []
                for k, (end, size) in enumerate(zip(ends, sizes)):
                    own = p[end - size : end]
                    hot = np.flatnonzero(own >= span_at)
                    out[k] = own.max(initial=0.0)
                    if not len(hot):
                        spans.append([])
                        continue
                    runs = np.split(hot, np.flatnonzero(np.diff(hot) > 1) + 1)
                    out[k] = 1 - np.prod([1 - own[r].max() for r in runs])
                    places = [m.span() for m in re.finditer(r"(?:(?![\x1c-\x1f])\S)+", texts[k])]
                    spans.append([{"first": places[r[0]][0], "last": places[r[-1]][1]} for r in runs if r[-1] < len(places)])
                yield pd.DataFrame({"doc_id": rows["doc_id"].iloc[part], "score": np.clip(out, 0, 1), "spans": spans})

    # pandas would turn whole numbers beside a NULL into floats, so ids travel as text.
    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.col("text").cast("string").alias("text"))
    scored = rows.mapInPandas(score, "doc_id string, score double, spans array<struct<first: int, last: int>>")
    return scored.withColumn("doc_id", F.col("doc_id").cast("long"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    docs, training = read(spark, root), training_row(F.col("doc_id"), PARTS, HELD_OUT)
    scored = score_toxicity(docs, learned_from(docs.where(training), read(spark, root, "labels")))
    return scored.select(
        "doc_id", (~training).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "spans"
    )
