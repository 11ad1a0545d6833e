"""Best-fit packing of tokenised documents into sequences of fixed length.

The plan is made over the histogram of piece lengths, not over the pieces: best
fit, longest first, places thousands of equal pieces in one step. Pieces then
take the planned slots by their rank among pieces of the same length.
"""

from __future__ import annotations

import bisect
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailcredit.llm.hashing import in_parts
from trailcredit.llm.recent import Recent
from trailcredit.llm.tables import read, saved, stored

#: Hash groups per length, within which pieces are counted; their totals give ranks.
GROUPS = 256
#: A letter and a mark behind it, between which the tokenizer always cuts. Capital I with a dot turns into two
#: characters, of which the second would go with the mark; a bar can belong to a special token.
LETTER_AND_MARK = r"([a-zA-ZÀ-ÖØ-öø-įı-ɏ])([!-/:-@\[-`{}~])"
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"


class WordEncoder:
    """Token ids of texts, remembering the ids of words seen before.

    The tokenizer never joins characters across white space, so a text's ids are
    those of its words in a row. It ends each run of letters with a token that ends a
    word, so the ids of many new words can be told apart after encoding them as one text.
    """

    def __init__(self, path: str, most_words: int = 200_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.words = Tokenizer.from_file(path), Recent(most_words)
        self.ending = np.array([self.tokenizer.id_to_token(k).endswith("</w>") for k in range(self.tokenizer.get_vocab_size())])

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(found.ids, "<u4") for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_run(self, run: list[str], ids: np.ndarray) -> Iterator[bytes]:
        """Cut the ids of some words of letters that were encoded together."""
        ends = np.flatnonzero(self.ending[ids]) + 1
        if len(ends) != len(run):  # lower case can turn a letter into several parts
            yield from (found.tobytes() for found in self._ids(run))
            return
        data, at = ids.tobytes(), 0
        for to in (4 * ends).tolist():
            yield data[at:to]
            at = to

    def _encode_words(self, words: list[str]) -> list[bytes]:
        plain, other = [], []
        for word in words:
            (plain if word.isalpha() else other).append(word)
        runs = [plain[at : at + 500] for at in range(0, len(plain), 500)]
        found = dict(zip(other, (ids.tobytes() for ids in self._ids(other))))
        for run, ids in zip(runs, self._ids([" ".join(run) for run in runs])):
            found.update(zip(run, self._encode_run(run, ids)))
        return [found[word] for word in words]

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Unsigned 32-bit ids of all texts, laid end to end, and where each text's ids end; NULL counts as empty."""
        texts = pc.replace_substring_regex(texts.fill_null(""), LETTER_AND_MARK, r"\1 \2")
        if pc.any(pc.match_substring_regex(texts, "[\x1c-\x1f]")).as_py():
            # these four separators are white space to Arrow, but not to the tokenizer
            split = pa.array([re.findall(r"(?:\S|[\x1c-\x1f])+", text) for text in texts.to_pylist()], pa.list_(pa.string()))
        else:
            split = pc.utf8_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        kinds = words.dictionary
        # The tokenizer lower-cases too, but looks for its special tokens before that.
        plain = pc.and_(pc.string_is_ascii(kinds), pc.invert(pc.match_substring(kinds, "<|")))
        kinds = pc.if_else(plain, pc.ascii_lower(kinds), kinds).to_numpy(zero_copy_only=False).tolist()
        known = self.words.look_up(kinds, self._encode_words)
        ids = [known[word] for word in kinds]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int64)
        found = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends), pa.py_buffer(b"".join(ids))]).take(words.indices)
        at = np.frombuffer(found.buffers()[1], np.int64, len(found) + 1) // 4
        return np.frombuffer(found.buffers()[2], "<u4", at[-1]), at[np.cumsum(pc.list_value_length(split).to_numpy())]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One per Python worker, so what it remembers outlives a task."""
    return WordEncoder(path)


def tokenised_pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int) -> DataFrame:
    """Cut every document's ids, ended by ``end_id``, into pieces of at most ``size``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for part in in_parts(batches, 4_000_000):
            ids, ends = encoder.encode(part["text"])
            ids, ends = np.insert(ids, ends, end_id), ends + np.arange(1, len(ends) + 1)
            sizes = np.diff(ends, prepend=0)
            pieces = -(-sizes // size)
            of = np.repeat(np.arange(len(part)), pieces)
            piece = np.arange(len(of)) - (np.cumsum(pieces) - pieces)[of]
            length = np.minimum(size, sizes[of] - piece * size)
            cuts = np.concatenate([[0], np.cumsum(length)])
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(cuts, cuts[1:])]
            columns = [part["doc_id"].take(pa.array(of)), piece.astype(np.int32), piece * size, length, pa.array(sums, pa.int64())]
            lists = pa.ListArray.from_arrays(cuts.astype(np.int32), ids.view("<i4"))
            rows = pa.record_batch([*columns, lists], names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])
            yield from (rows.slice(at, 500) for at in range(0, len(rows), 500))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(cut, PIECES)


def plan_slots(counts: dict[int, int], size: int) -> np.ndarray:
    """Best fit, longest first, over ``{length: pieces}``.

    Returns rows ``length, first, per_sequence, sequence_id, offset``: pieces of
    that length from rank ``first`` on fill sequences from ``sequence_id`` on,
    ``per_sequence`` to each, from ``offset`` on.
    """
    free: dict[int, list[tuple[int, int]]] = {}  # room left: runs of sequences (first id, how many)
    rooms: list[int] = []
    plan, opened = [], 0

    def give_back(room: int, first: int, n: int) -> None:
        if room and n:
            if room not in free:
                bisect.insort(rooms, room)
                free[room] = []
            free[room].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            k = bisect.bisect_left(rooms, length)
            if k < len(rooms):
                room = rooms[k]
                first, n = free[room].pop()
                if not free[room]:
                    del free[room], rooms[k]
            else:
                room, first, n = size, opened, -(-left // (size // length))
                opened += n
            each = room // length
            full, rest = min(n, left // each), 0
            if full:
                plan.append((length, rank, each, first, size - room))
                give_back(room - each * length, first, full)
            if full < n and left > full * each:
                rest = left - full * each
                plan.append((length, rank + full * each, rest, first + full, size - room))
                give_back(room - rest * length, first + full, 1)
            give_back(room, first + full + bool(rest), n - full - bool(rest))
            rank, left = rank + full * each + rest, left - full * each - rest
    return np.array(plan, np.int64).reshape(-1, 5)


def place_pieces(pieces: DataFrame, size: int) -> DataFrame:
    """Give every piece its sequence and offset. The plan has at most a few rows per length."""
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(GROUPS)))
    groups = saved(dealt.groupBy("length", "part").count())
    counts = {r["length"]: r["n"] for r in groups.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    before = groups.select("length", "part", (F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")).alias("before"))
    place = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32"))
    ranks = dealt.withColumn("place", place).join(before, ["length", "part"]).withColumn("rank", F.col("before") + F.col("place") - 1)
    plan = plan_slots(counts, size)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    keys = plan[:, 0] * 2**48 + plan[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def slot(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(), rank.to_numpy()
        at = np.searchsorted(keys, length * 2**48 + rank, "right") - 1
        into = rank - plan[at, 1]
        return pd.DataFrame({"sequence_id": plan[at, 3] + into // plan[at, 2], "offset": plan[at, 4] + into % plan[at, 2] * length})

    return ranks.select(*pieces.columns, slot("length", "rank").alias("slot")).select(*pieces.columns, "slot.*")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, size: int = 4096, end_id: int = 1) -> DataFrame:
    """Pack all documents into as few sequences of ``size`` tokens as best fit finds.

    Each row is a piece of a document with its token ``ids`` and their place: a
    sequence is the ``ids`` of its rows in the order of ``offset``.
    NULL text is an empty document, which still takes its end token. Repeated
    rows are packed each; only documents longer than ``size`` are cut. The
    tokenizer's file defaults to the word-level one in ``TOKENIZER_DIR``, which
    every Python process must be able to open.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return place_pieces(stored(tokenised_pieces(docs, tokenizer, size, end_id)), size)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece lies, with a checksum in place of its ids."""
    return pack_documents(read(spark, root)).drop("ids")
