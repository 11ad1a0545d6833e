"""Hashes of words and of byte windows for many texts at once, with numpy.

Texts are laid end to end in one byte array. A running sum of every byte's
random number times a power of an odd base gives the hash of any stretch with
one subtraction, modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
_BYTES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones((2, 1), np.uint64)


def powers(n: int) -> np.ndarray:
    """Rows: the base to the powers 0 to n, and its inverse to the same powers."""
    global _powers
    if _powers.shape[1] <= n:
        steps = np.ones((2, max(n + 1, 1 << 20)), np.uint64)
        steps[0, 1:], steps[1, 1:] = _BASE, pow(_BASE, -1, 2**64)
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def running(data: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES.take(data) * powers(len(data))[0, : len(data)], dtype=np.uint64)])


def stretches(sums: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of the bytes from ``first`` up to but not including ``last``."""
    return mixed((sums[last] - sums[first]) * powers(len(sums))[1][first])


def encoded(texts: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; NULL is empty."""
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]


def in_parts(batches: Iterator[pa.RecordBatch], most_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches into parts whose ``text`` has about ``most_bytes``; a longer text stands alone."""
    for batch in batches:
        sizes = np.diff(np.frombuffer(batch["text"].buffers()[1], np.int32)[batch["text"].offset :][: len(batch) + 1]) if len(batch) else []
        start, total = 0, 0
        for at, size in enumerate(sizes):
            if total and total + size > most_bytes:
                yield batch.slice(start, at - start)
                start, total = at, 0
            total += int(size)
        if start < len(batch):
            yield batch.slice(start)


def _word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    space = np.concatenate([[True], SPACE.take(data), [True]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    first, last = edges[::2], edges[1::2]
    ends = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(first, np.concatenate([[0], ends])))
    return stretches(running(data), first, last), last - first, counts


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and bytes of all words (runs without ASCII white space), and the number of words of each text.

    Running sums take many times the bytes they are made from, so about a megabyte of texts is hashed at once.
    """
    ends = np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(ends >> 20)) + 1), len(texts)]
    return tuple(np.concatenate(c) for c in zip(*(_word_hashes(texts[a:b]) for a, b in zip(cuts, cuts[1:]))))
