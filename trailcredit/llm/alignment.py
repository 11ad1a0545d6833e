"""Which tokens of two tokenizers cover the same text, and how often they meet.

Both tokenizers report which stretch of the text each token covers. Those spans
cut the text where both have a token end. Within characters of several
bytes, which tokens may split, and for single-byte tokens, the spans are too
coarse, so the tokens' own bytes set the cuts. Neither vocabulary has tokens that
run on into the next word, so every different word is aligned once and
texts are put together from aligned words.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcredit.llm.hashing import in_parts
from trailcredit.llm.recent import Recent
from trailcredit.llm.tables import read, stored

#: Words with the white space before them, and marks after a letter. No token of either kind crosses these cuts.
WORDS = re.compile(r"(?:\s*(?:[^\s.,;:!?]*[A-Za-z](?=[.,;:!?])|\S+(?:\r\s*\S*)*)|\s+)(?:\s+\Z)?")
CROSSING = re.compile(r"[^\s▁](?:[^\S\r]|▁)|[A-Za-z][.,;:!?]")
BLOCK_BYTES = 4_000_000
ALIGNED = "doc_id long, groups string, n_a long, n_b long, n_groups long, n_links long"
BLOCKS = """block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, words array<int>,
    sizes array<int>, links array<int>, pairs array<long>, times array<long>"""
STRENGTHS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


class Word(NamedTuple):
    """One aligned word. A link is the second token's id times 2**32 plus the first's."""

    groups: str  # each followed by ";"
    n_a: int
    n_b: int
    n_groups: int
    links: bytes  # 64-bit integers


class Side(NamedTuple):
    """One tokenizer's tokens of many words: how many each word has, their ids, and the byte where each ends."""

    counts: np.ndarray
    ids: np.ndarray
    ends: np.ndarray


def join_spans(a: Side, b: Side) -> Iterator[Word]:
    """Align the tokens of words that stand one after another, where both sides end at each word's end."""
    starts = np.concatenate([[0], a.ends[:-1]])
    first, last = np.searchsorted(b.ends, starts, "right"), np.searchsorted(b.ends, a.ends)
    reach = last - first + 1  # tokens of b that overlap each of a
    link_ends = np.cumsum(reach)
    links = b.ids[np.arange(link_ends[-1]) + np.repeat(first - link_ends + reach, reach)] << 32 | np.repeat(a.ids, reach)
    cuts = np.intersect1d(a.ends, b.ends, assume_unique=True)
    of_a, of_b = np.searchsorted(cuts, a.ends), np.searchsorted(cuts, b.ends)
    # written in order of group, first the tokens of a; what follows an id depends on where its group's side ends
    order = np.argsort(np.concatenate([2 * of_a, 2 * of_b + 1]), kind="stable")
    ending = np.concatenate([np.append(np.diff(of_a) > 0, True) * 1, np.append(np.diff(of_b) > 0, True) * 2])
    written = [f"{k}{',|;'[end]}" for k, end in zip(np.concatenate([a.ids, b.ids])[order].tolist(), ending[order].tolist())]
    a_to, b_to = np.cumsum(a.counts), np.cumsum(b.counts)
    groups_to, links_to, links = (of_a[a_to - 1] + 1).tolist(), (8 * link_ends[a_to - 1]).tolist(), links.tobytes()
    at = group = link = 0
    for n_a, n_b, to, next_group, next_link in zip(a.counts.tolist(), b.counts.tolist(), (a_to + b_to).tolist(), groups_to, links_to):
        yield Word("".join(written[at:to]), n_a, n_b, next_group - group, links[link:next_link])
        at, group, link = to, next_group, next_link


def _whole(token: bytes) -> bool:
    try:
        return bool(token.decode().strip())  # spans leave out white space at the edges
    except UnicodeDecodeError:
        return False


class Aligner:
    """Aligns words and remembers those seen lately."""

    def __init__(self, byte_level: str, pieces: str, most_words: int = 200_000):
        import sentencepiece
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a, self.b = Tokenizer.from_file(byte_level), sentencepiece.SentencePieceProcessor(model_file=pieces)
        self.a.encode_special_tokens = True
        # byte-level entries write every byte as one printable character: itself, or the next free one from 256 on
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
        chars = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
        assert set(chars) == set(pre_tokenizers.ByteLevel.alphabet())
        self.a_tokens = [bytes(chars[c] for c in entry) if chars.keys() >= set(entry) else entry.encode() for entry in map(self.a.id_to_token, range(self.a.get_vocab_size()))]
        entries = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        if any(map(CROSSING.search, entries)):
            raise ValueError(f"{pieces} has pieces that run on into the next word")
        self.b_tokens = [bytes([int(e[3:5], 16)]) if self.b.is_byte(k) else e.replace("▁", " ").encode() for k, e in enumerate(entries)]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in tokens]) for tokens in (self.a_tokens, self.b_tokens))
        self.a_coarse, self.b_coarse = np.array([not _whole(t) for t in self.a_tokens]), np.array([self.b.is_byte(k) for k in range(len(entries))])
        self.words = Recent(most_words)

    def _side(self, ids: list[list[int]], spans: Iterable[int], sizes: np.ndarray, coarse: np.ndarray, word_ends: np.ndarray) -> Side:
        """Tokens end where their spans do, coarse ones as many bytes on as they have."""
        flat = np.fromiter(chain.from_iterable(ids), np.int64, sum(map(len, ids)))
        ends = np.where(coarse[flat], np.cumsum(sizes[flat]), np.fromiter(spans, np.int64, len(flat)))
        return Side(np.diff(np.searchsorted(ends, word_ends, "right"), prepend=0), flat, ends)

    def _align_runs(self, runs: list[list[str]]) -> Iterator[list[Word | None]]:
        """The aligned words of each run; a run that does not come back byte for byte is tried word by word."""
        texts = ["".join(run) for run in runs]
        # The piece model puts a space before every text. Runs get it instead of their own; what
        # follows a letter or mark gets a letter in front, whose token is then left out.
        spans = self.b.encode([t[1:] if t[0] == " " else "a" + t for t in texts], return_type="proto", num_threads=1)
        rows, same, start = [], [], 0
        for text, a, b in zip(texts, self.a.encode_batch(texts, add_special_tokens=False), spans):
            data, a_ids, pieces = text.encode(), a.ids, [(p.id, p.end) for p in b.pieces][text[0] != " " :]
            b_ids, shift = [k for k, _ in pieces], start + (1 if text[0] == " " else -1)
            same.append(b"".join([self.a_tokens[k] for k in a_ids]) == data == b"".join([self.b_tokens[k] for k in b_ids]))
            if same[-1]:
                ends = np.append(np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80), len(data)) + start  # of characters
                rows.append((a_ids, ends[[last for _, last in a.offsets]], b_ids, [end + shift for _, end in pieces]))
                start += len(data)
        if rows:
            ends = np.cumsum([len(w.encode()) for run, kept in zip(runs, same) if kept for w in run])
            a_ids, a_spans, b_ids, b_spans = zip(*rows)
            found = join_spans(self._side(a_ids, np.concatenate(a_spans), self.a_sizes, self.a_coarse, ends),
                               self._side(b_ids, chain.from_iterable(b_spans), self.b_sizes, self.b_coarse, ends))
        for run, kept in zip(runs, same):
            if kept:
                yield list(islice(found, len(run)))
            else:
                yield [None] if len(run) == 1 else list(chain.from_iterable(self._align_runs([[w] for w in run])))

    def _align(self, words: list[str]) -> list[Word | None]:
        # words with a space before and none behind stand in a row as they would in a text
        rows = [w for w in words if w[0] == " " and not w[-1].isspace()]
        runs = [rows[at : at + 500] for at in range(0, len(rows), 500)] + [[w] for w in words if w[0] != " " or w[-1].isspace()]
        found = dict(zip(chain.from_iterable(runs), chain.from_iterable(self._align_runs(runs))))
        return [found[w] for w in words]

    def align(self, words: list[str]) -> list[Word | None]:
        """The alignment of each word; None where a tokenizer does not give back its bytes."""
        found = self.words.look_up(words, self._align)
        return [found[w] for w in words]


@lru_cache(maxsize=2)
def aligner(byte_level: str, pieces: str) -> Aligner:
    """One per Python worker, so what it remembers outlives a task."""
    return Aligner(byte_level, pieces)


def tokenizer_files(byte_level: str | None, pieces: str | None) -> tuple[str, str]:
    folder = os.environ.get("TOKENIZER_DIR", "")
    return byte_level or os.path.join(folder, "byte_bpe_50k.json"), pieces or os.path.join(folder, "piece_bpe_32k.model")


def aligned_parts(batches: Iterator[pa.RecordBatch], files: tuple[str, str]) -> Iterator[tuple[pa.RecordBatch, list[Word | None], list[list[int]]]]:
    """Blocks of documents, their different words, and each document's words as numbers.

    A document with a word that a tokenizer changes has no words here.
    """
    for part in in_parts(batches, BLOCK_BYTES):
        number: dict[str, int] = {}
        texts = [[number.setdefault(w, len(number)) for w in WORDS.findall(" " + t)] if t else [] for t in part["text"].to_pylist()]
        words = aligner(*files).align(list(number))
        changed = {k for k, w in enumerate(words) if w is None}
        yield part, words, [[] if changed and not changed.isdisjoint(t) else t for t in texts]


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def align_tokens(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """Groups of tokens that cover the same bytes of each whole text.

    The text gets a space in front. ``groups`` reads ``a1,a2|b1;a3|b2,b3``: ids
    of the byte-level tokenizer, then those of the piece model. NULL and empty
    texts, and texts that one of the two does not give back byte for byte, have an
    empty string and zeros. Rows with a repeated or NULL ``doc_id`` are aligned each. The tokenizers'
    files default to those in ``TOKENIZER_DIR``; every Python process must be able to open them.
    """
    files = tokenizer_files(byte_level, pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words, texts in aligned_parts(batches, files):
            found = [[words[k] for k in text] for text in texts]
            sums = [[sum(w[k] for w in ws) for ws in found] for k in (1, 2, 3)]
            links = [sum(len(w.links) // 8 for w in ws) for ws in found]
            yield pa.record_batch([part["doc_id"], pa.array(["".join(w.groups for w in ws)[:-1] for ws in found], pa.string()), *map(pa.array, sums), pa.array(links, pa.int64())],
                                  names=["doc_id", "groups", "n_a", "n_b", "n_groups", "n_links"])

    return _texts(docs).mapInArrow(run, ALIGNED)


def _blocks(docs: DataFrame, files: tuple[str, str]) -> DataFrame:
    """A row per document. The first of each block also has the block's words with
    their links, as places among its different pairs of ids, and how often each pair occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block = TaskContext.get().partitionId() << 32
        for block, (part, words, texts) in enumerate(aligned_parts(batches, files), first_block):
            words = [w or Word("", 0, 0, 0, b"") for w in words]
            ends = np.cumsum([0, *map(len, texts)])
            flat = np.fromiter(chain.from_iterable(texts), np.int32, ends[-1])
            sizes = np.array([len(w.links) // 8 for w in words], np.int32)
            pairs, links = np.unique(np.frombuffer(b"".join([w.links for w in words]), np.int64), return_inverse=True)
            times = np.bincount(links, np.repeat(np.bincount(flat, minlength=len(words)), sizes), len(pairs)).astype(np.int64)

            def total(of_words: list[int]) -> np.ndarray:
                sums = np.concatenate([[0], np.cumsum(np.array(of_words, np.int64)[flat])])
                return sums[ends[1:]] - sums[ends[:-1]]

            sums = [total([w[k] for w in words]) for k in (1, 2, 3)]
            digests = [hashlib.sha256("".join([words[k].groups for k in text])[:-1].encode()).hexdigest() if text else "" for text in texts]
            once = [[x] + [None] * (len(part) - 1) for x in (sizes, links.astype(np.int32), pairs, times)]
            kinds = (pa.int32(), pa.int32(), pa.int64(), pa.int64())
            yield pa.record_batch(
                [pa.array(np.full(len(part), block)), part["doc_id"], *map(pa.array, sums), pa.array(total(sizes)), pa.array(digests, pa.string()),
                 pa.ListArray.from_arrays(ends.astype(np.int32), flat), *(pa.array(x, pa.list_(k)) for x, k in zip(once, kinds))],
                names=["block", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "words", "sizes", "links", "pairs", "times"])

    return _texts(docs).mapInArrow(run, BLOCKS)


def _strengths(documents: pa.Table, pairs: pa.Table) -> pa.Table:
    """Add up one block's corpus-wide counts per document."""
    head = documents.filter(documents["sizes"].is_valid()).slice(0, 1)
    sizes, links = (head[name].combine_chunks().flatten().to_numpy() for name in ("sizes", "links"))
    pairs = pairs.sort_by("pair")
    word_ends = np.concatenate([[0], np.cumsum(sizes)])
    words = documents["words"].combine_chunks()
    ends = np.concatenate([[0], np.cumsum(words.value_lengths().to_numpy())])
    flat, out = words.flatten().to_numpy(), []
    for name in ("best", "count"):
        by_link = np.concatenate([[0], np.cumsum(pairs[name].to_numpy()[links])])
        by_word = by_link[word_ends[1:]] - by_link[word_ends[:-1]]
        sums = np.concatenate([[0], np.cumsum(by_word[flat])]).astype(np.int64)
        out.append(pa.array(sums[ends[1:]] - sums[ends[:-1]]))
    facts = [documents[name] for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links")]
    return pa.table([*facts, *out, documents["groups_sha256"]], names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])


def link_strengths(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """Per document, how well its aligned tokens agree with the whole corpus.

    A link is a pair of overlapping tokens, one of each tokenizer; its count is
    how often its two ids are linked anywhere. ``count_sum`` adds up the counts of a document's links, and
    ``n_best`` tells how many have the highest count of their piece. ``groups_sha256`` is the checksum of the
    ``groups`` of ``align_tokens``, which states how odd rows are treated.

    Counts go back to blocks of documents, each pair once per block, so neither all
    links nor the table of all pairs meet in one place.
    """
    blocks = stored(_blocks(docs, tokenizer_files(byte_level, pieces)))
    seen = blocks.where("pairs is not null").select(F.col("block").alias("of_block"), F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("times"))))
    counts = stored(seen.groupBy("pair").agg(F.sum("times").alias("count")).withColumn("piece", F.shiftright("pair", 32)))
    highest = counts.groupBy("piece").agg(F.max("count").alias("highest"))  # a row per entry of the piece model
    scored = counts.join(F.broadcast(highest), "piece").select("pair", "count", (F.col("count") == F.col("highest")).cast("long").alias("best"))
    back = seen.select("of_block", "pair").join(scored, "pair")
    return blocks.drop("pairs", "times").groupBy("block").cogroup(back.groupBy("of_block")).applyInArrow(_strengths, STRENGTHS)


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    return link_strengths(read(spark, root))
