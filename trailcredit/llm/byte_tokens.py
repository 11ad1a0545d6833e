"""Byte-level BPE: texts to token ids and back, with SQL on positions of tokens.

A text is split into pieces by a pattern. Within each piece the pair of
neighbouring tokens with the lowest rank, the leftmost of equals, is joined until
no pair is left to join. A recursive query does this for all new pieces of a
task at once: its rows are tokens with their place, joined with the table of merges.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcredit.llm.hashing import in_parts
from trailcredit.llm.recent import Recent
from trailcredit.llm.tables import read

#: How the vocabulary's texts are split before anything is joined.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Rows that one recursive query may keep; long pieces go on in the next query.
MOST_ROWS = 8_000_000

# Tokens lie at bytes first to last; the upper half of both is the number of the
# piece. All places of the lowest pair are joined in one step, of a run like
# "aaaa" every other one. Only where the joined token could at once join into
# one of lower rank (hasty), the leftmost place goes alone.
CONTRACT = """
create or replace temp table reached as
with recursive tokens as (
    select first, last, id, 0 as step from waiting
    union all (
    with pairs as (
        select a.first, b.first as middle, b.last, m.merged, m.hasty, a.id = b.id as twins
        from tokens a join tokens b on b.first = a.last join merges m on m.pair = (a.id << 32) | b.id
        where a.step < $steps
    ), lowest as (
        select first >> 32 as piece, min((merged << 32) | (first & 4294967295)) as pair from pairs group by all
    ), places as (
        select p.first, middle, p.last, merged, twins from pairs p join lowest l on p.first >> 32 = l.piece
        where merged = l.pair >> 32 and (not hasty or first & 4294967295 = l.pair & 4294967295)
    ), runs as (
        select *, first - (middle - first) * row_number() over (partition by first >> 32 order by first) as run
        from places where twins
    ), joined as (
        select first, middle, last, merged from places where not twins
        union all
        select first, middle, last, merged from runs
        qualify (first - min(first) over (partition by first >> 32, run)) // (middle - first) % 2 = 0
    )
    select t.first, coalesce(j.last, t.last), coalesce(j.merged, t.id), t.step + 1
    from tokens t semi join lowest l on t.first >> 32 = l.piece
    left join joined j on j.first = t.first
    anti join joined gone on gone.middle = t.first)
)
select * from (select first >> 32 as piece, * from tokens)
semi join (select first >> 32 as piece, max(step) as step from tokens group by all) using (piece, step)
"""
DECODE = """
select doc, string_agg(bytes, '' order by place) as text
from tokens join vocabulary using (id) group by doc
"""


def token_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ids from a file of base64 tokens and ranks, one a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


class Codec:
    """Encodes and decodes with one vocabulary, and remembers pieces seen lately."""

    def __init__(self, path: str, pattern: str = PATTERN, most_pieces: int = 300_000):
        self.ranks, self.split = token_ranks(path), regex.compile(pattern).findall
        self.pieces = Recent(most_pieces)
        self.db = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        ranks = self.ranks
        pairs = [(ranks[t[:k]], ranks[t[k:]], r) for t, r in ranks.items() for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks]
        hasty = {part for a, b, r in pairs for part in (a, b) if r < part}
        self._table("merges", pair=[a << 32 | b for a, b, _ in pairs], merged=[r for _, _, r in pairs], hasty=[r in hasty for _, _, r in pairs])
        # one character a byte, as text can be joined in a given order
        self._table("vocabulary", id=list(ranks.values()), bytes=[t.decode("latin-1") for t in ranks])
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)

    def _table(self, name: str, **columns) -> None:
        given = pa.table(columns)
        self.db.register("given", given)
        self.db.execute(f"create or replace temp table {name} as select * from given")
        self.db.unregister("given")

    def contract(self, pieces: list[bytes]) -> dict[int, bytes]:
        """Token ids, as 32-bit integers, of every piece by its number."""
        sizes = np.array([len(p) for p in pieces], np.int64)
        first = (np.repeat(np.arange(len(pieces)) << 32, sizes)) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self._table("waiting", first=first, last=first + 1, id=self.single[np.frombuffer(b"".join(pieces), np.uint8)])
        found, left = {}, len(first)
        while left:
            steps = max(1, min(200, MOST_ROWS // left))
            self.db.execute(CONTRACT, {"steps": steps})
            done = self.db.sql(f"select piece, id from reached where step < {steps} order by first").fetchnumpy()
            starts = np.flatnonzero(np.diff(done["piece"], prepend=-1))
            ids = done["id"].astype("<i4")
            for piece, a, b in zip(done["piece"][starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(ids)]):
                found[piece] = ids[a:b].tobytes()
            self.db.execute(f"create or replace temp table waiting as select first, last, id from reached where step = {steps}")
            left = self.db.sql("select count(*) from waiting").fetchall()[0][0]
        return found

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        data = [p.encode() for p in pieces]
        # a piece that is a token stays whole, whatever its pairs give
        ids = [self.ranks[p].to_bytes(4, "little") if p in self.ranks else None for p in data]
        split = [k for k, found in enumerate(ids) if found is None]
        for k, found in self.contract([data[k] for k in split]).items():
            ids[split[k]] = found
        return ids

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as 32-bit integers; None counts as empty."""
        split = [self.split(t or "") for t in texts]
        ids = self.pieces.look_up(chain.from_iterable(split), self._encode_pieces)
        return [b"".join(map(ids.__getitem__, pieces)) for pieces in split]

    def decode(self, ids: pa.ListArray) -> list[bytes | None]:
        """The bytes of each list's tokens, in order; NULL stays NULL."""
        counts = ids.value_lengths().fill_null(0).to_numpy()
        flat = ids.flatten()
        tokens = pa.table({"doc": np.repeat(np.arange(len(ids)), counts), "place": np.arange(len(flat)), "id": flat})
        self.db.register("tokens", tokens)
        found = self.db.sql(DECODE).fetchnumpy()
        self.db.unregister("tokens")
        out = [b"" if valid else None for valid in ids.is_valid().to_pylist()]
        for doc, text in zip(found["doc"].tolist(), found["text"].tolist()):
            out[doc] = text.encode("latin-1")
        return out


@lru_cache(maxsize=2)
def codec(path: str, pattern: str) -> Codec:
    """One per Python worker, so what it remembers outlives a task."""
    return Codec(path, pattern)


def encode_texts(docs: DataFrame, ranks: str | None = None, pattern: str = PATTERN) -> DataFrame:
    """``doc_id`` and the token ``ids`` of every whole text, without special tokens.

    NULL and empty texts have an empty list. Rows with a repeated or NULL
    ``doc_id`` are encoded each; other columns are not read. ``ranks`` is a file
    of tokens and ranks that every Python process can open, by default the one for many
    languages in ``TOKENIZER_DIR``. A single piece of very many different
    letters, such as a megabyte without a break, takes many steps.
    """
    ranks = ranks or ranks_file()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = codec(ranks, pattern).encode
        for part in in_parts(batches):
            ids = encode(part["text"].to_pylist())
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), "<i4"))
            yield pa.record_batch([part["doc_id"], lists], names=["doc_id", "ids"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, ids array<int>")


def decode_tokens(tokens: DataFrame, ranks: str | None = None) -> DataFrame:
    """The rows of ``encode_texts`` with the bytes that their ``ids`` stand for as ``decoded``.

    An empty list gives no bytes, NULL gives NULL. Bytes need not be valid
    UTF-8, as ids may end within a character.
    """
    ranks = ranks or ranks_file()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = codec(ranks, PATTERN).decode
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                yield pa.record_batch([*part.columns, pa.array(decode(part["ids"]), pa.binary())], names=[*part.schema.names, "decoded"])

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Number and checksum of every document's tokens, and a checksum of the text they decode to."""
    return decode_tokens(encode_texts(read(spark, root))).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
