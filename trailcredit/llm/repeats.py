"""Repeated passages across documents, found with suffix arrays.

Comparing all suffixes of a corpus would take many times its size. Every
100-byte string therefore names one anchor inside itself, the 32-byte string
with the smallest hash, and neighbouring strings with the same anchor form a
run. Runs that are equal as a whole are settled by comparing hashes; copies
within a task never leave it. Only runs that share an anchor but differ go on
as text: their suffix array, with common prefix lengths, is scanned with a
stack for its intervals, and each interval whose occurrences differ in the byte
before them is a maximal repeat with all its occurrences.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcredit.llm.hashing import encoded, in_parts, running, stretches
from trailcredit.llm.tables import read, stored

LENGTH, ANCHOR = 100, 32
#: Positions within a part; the other bits of a long hold the hash that is compared.
PLACE = 28
FOUND = "doc_id long, start long, length int, anchor long, run long, settled boolean"


def runs_of(texts: list[bytes], length: int = LENGTH, anchor: int = ANCHOR) -> tuple[np.ndarray, ...]:
    """``text, start, bytes, anchor hash, run hash`` of all runs of strings with one anchor."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    n, width = len(data) - length + 1, length - anchor + 1
    if n <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    sums = running(data)
    at = np.arange(n + width - 1)
    keys = stretches(sums, at, at + anchor) >> np.uint64(PLACE) << np.uint64(PLACE) | at.astype(np.uint64)
    blocks = np.concatenate([keys, np.full(-len(keys) % width, 2**64 - 1, np.uint64)]).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    chosen = (np.minimum(behind[:n], ahead[width - 1 : width - 1 + n]) & np.uint64(2**PLACE - 1)).astype(np.int64)
    text = np.searchsorted(ends, np.arange(n), "right")
    inside = np.arange(n) + length <= ends[text]
    new = np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])])
    first = np.flatnonzero(new)
    last = np.append(first[1:], n) - 1 + length
    first, last = first[inside[first]], last[inside[first]]
    begins = np.concatenate([[0], ends[:-1]])
    spots = chosen[first]
    return text[first], first - begins[text[first]], last - first, stretches(sums, spots, spots + anchor), stretches(sums, first, last)


def _later(run: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by run and place, and which rows in it repeat an earlier row's run."""
    order = np.lexsort((start, doc, run))
    return order, np.concatenate([[False], run[order][1:] == run[order][:-1]])


def _rows(doc, start, length, anchor, run, settled) -> pa.RecordBatch:
    return pa.record_batch(
        [doc.astype(np.int64), start.astype(np.int64), length.astype(np.int32), anchor.view(np.int64), run.view(np.int64), settled],
        names=["doc_id", "start", "length", "anchor", "run", "settled"],
    )


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Runs that occur earlier (``settled``), and first runs that share their anchor with other runs.

    Each task sends one row per different run, so a passage in a third of all
    documents puts no more rows in one place than there are tasks.
    """

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for part in in_parts(batches, 500_000):
            text, *rest = runs_of(encoded(part["text"]))
            parts.append((part["doc_id"].to_numpy(zero_copy_only=False)[text], *rest))
        if parts:
            doc, start, length, anchor, run = (np.concatenate(c) for c in zip(*parts))
            order, again = _later(run, doc, start)
            yield _rows(doc[order], start[order], length[order], anchor[order], run[order], again)

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (held := list(batches)):
            return
        table = pa.Table.from_batches(held)
        yield from table.filter(table["settled"]).to_batches()
        table = table.filter(pa.compute.invert(table["settled"]))
        doc, start, length, anchor, run = (table[c].to_numpy() for c in ("doc_id", "start", "length", "anchor", "run"))
        order, again = _later(run, doc, start)
        doc, start, length, anchor, run = (c[order] for c in (doc, start, length, anchor, run))
        _, of, kinds = np.unique(anchor[~again], return_inverse=True, return_counts=True)
        open_ = np.zeros(len(run), bool)
        open_[np.flatnonzero(~again)[kinds[of] > 1]] = True
        keep = again | open_
        yield _rows(doc[keep], start[keep], length[keep], anchor[keep], run[keep], again[keep])

    local = docs.mapInArrow(within, FOUND).withColumn("key", F.when(F.col("settled"), F.xxhash64("doc_id", "start")).otherwise(F.col("anchor")))
    return local.repartition("key").drop("key").mapInArrow(across, FOUND)


def suffix_array(codes: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order of their first ``longest`` codes, and each one's common prefix with the one before."""
    ranks, step = [np.unique(codes, return_inverse=True)[1].astype(np.int32)], 1
    while step < longest:
        after = np.append(ranks[-1][step:], np.full(min(step, len(codes)), -1)) + 1
        ranks.append(np.unique(ranks[-1].astype(np.int64) * (len(codes) + 1) + after, return_inverse=True)[1].astype(np.int32))
        step *= 2
    order = np.argsort(ranks[-1], kind="stable")
    a, b, common = order[:-1].copy(), order[1:].copy(), np.zeros(len(codes), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        ok = (a < len(codes)) & (b < len(codes))
        same = np.zeros(len(a), bool)
        same[ok] = ranks[level][a[ok]] == ranks[level][b[ok]]
        a, b = a + (same << level), b + (same << level)
    common[1:] = a - order[:-1]
    return order, common


def maximal_repeats(codes: np.ndarray, order: np.ndarray, common: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray]]:
    """``length, starts`` of every repeat of at least ``least`` codes that no common code precedes or follows.

    The stack holds the open intervals of the common prefix tree; the code
    before an interval's occurrences is -1 once they differ.
    """
    before = np.where(order > 0, codes[order - 1], -1)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], common >= least, [False]]).astype(np.int8)))
    for low, high in zip(edges[::2], edges[1::2]):
        stack: list[list[int]] = []
        left = before[low - 1 : high].tolist()
        for at, depth in enumerate([*common[low:high].tolist(), 0], low):
            first, prior = at - 1, left[at - low]
            while stack and stack[-1][0] > depth:
                length, first, seen = stack.pop()
                seen = seen if seen == prior else -1
                if seen == -1:
                    yield length, order[first:at]
                prior = seen
            if stack and stack[-1][0] == depth:
                stack[-1][2] = stack[-1][2] if stack[-1][2] == prior else -1
            elif depth:
                stack.append([depth, first, prior])


def repeats_in(doc: np.ndarray, start: np.ndarray, texts: list[bytes], least: int = LENGTH) -> tuple[np.ndarray, ...]:
    """``doc, start, length`` of the maximal repeats in ``texts``, without each one's earliest occurrence.

    Where several start at one place the longest stands for all, so the result
    never has more rows than the texts have bytes.
    """
    sizes = np.array([len(t) + 1 for t in texts])
    codes = np.frombuffer(b"\0".join([*texts, b""]), np.uint8).astype(np.int64)
    codes[np.cumsum(sizes) - 1] = 256 + np.arange(len(texts))
    owner = np.repeat(np.arange(len(texts)), sizes)
    place = start[owner] + np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    longest = np.zeros(len(codes), np.int64)
    for length, found in maximal_repeats(codes, *suffix_array(codes, int(sizes.max())), least):
        d, p = doc[owner[found]], place[found]
        first = np.lexsort((p, d))[0]
        later = found[(d != d[first]) | (p != p[first])]
        longest[later] = np.maximum(longest[later], length)
    at = np.flatnonzero(longest)
    return doc[owner[at]], place[at], longest[at]


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, start, length`` of byte stretches that also start earlier; they may overlap."""
    found = stored(repeated_runs(docs))
    wanted = found.where("not settled").groupBy(F.col("doc_id").alias("of")).agg(F.collect_list(F.struct("start", "length", "anchor")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_parts(batches):
            rows = [
                (doc, r["start"], r["anchor"], text[r["start"] : r["start"] + r["length"]])
                for doc, text, runs in zip(part["doc_id"].to_pylist(), encoded(part["text"]), part["runs"].to_pylist()) for r in runs
            ]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))], names=["doc_id", "start", "anchor", "bytes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(rows: pa.Table) -> pa.RecordBatch:
            spans = repeats_in(rows["doc_id"].to_numpy(), rows["start"].to_numpy(), rows["bytes"].to_pylist())
            spans = np.unique(np.stack(spans, 1).astype(np.int64), axis=0)
            return pa.record_batch([spans[:, 0], spans[:, 1], spans[:, 2]], names=["doc_id", "start", "length"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            anchors = batch["anchor"].to_numpy()
            held.append(batch)
            if sum(b.num_rows for b in held) >= 4_000 and anchors[0] != anchors[-1]:
                at = int(np.searchsorted(anchors, anchors[-1]))
                held[-1] = batch.slice(0, at)
                yield flush(pa.Table.from_batches(held))
                held = [batch.slice(at)]
        if held:
            yield flush(pa.Table.from_batches(held))

    texts = docs.join(wanted, F.col("doc_id") == F.col("of")).select("doc_id", "text", "runs")
    pieces = texts.mapInArrow(cut, "doc_id long, start long, anchor long, bytes binary")
    differing = pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "doc_id long, start long, length long")
    return found.where("settled").select("doc_id", "start", F.col("length").cast("long").alias("length")).unionAll(differing)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every document.

    ``kept`` are the UTF-8 bytes left when every byte covered by a 100-byte
    string that also starts earlier (by ``doc_id``, then place) is removed. NULL
    text is empty. ``doc_id`` must tell documents apart: rows that repeat it
    are seen as one place and do not remove each other.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"), F.col("text").cast("string").alias("text"))
    spans = stored(repeated_spans(docs)).groupBy(F.col("doc_id").alias("of")).agg(F.collect_list(F.struct("start", "length")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_parts(batches):
            rows = []
            for doc, text, spans in zip(part["doc_id"].to_pylist(), encoded(part["text"]), part["spans"]):
                change = np.zeros(len(text) + 1, np.int64)
                if spans.is_valid and len(spans.values):
                    start, length = spans.values.field("start").to_numpy(), spans.values.field("length").to_numpy()
                    np.add.at(change, start, 1)
                    np.add.at(change, start + length, -1)
                gone = np.cumsum(change)[:-1] > 0
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                rows.append((doc, len(text), int(gone.sum()), int((np.diff(np.concatenate([[0], gone.astype(np.int8)])) == 1).sum()), kept))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = docs.join(spans, F.col("doc_id") == F.col("of"), "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    left = without_repeats(read(spark, root))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
