"""Words, lines and shingles of whole texts as numpy arrays.

Texts arrive from Spark as Arrow batches.  :func:`text_blocks` cuts them into
blocks of a few megabytes, and :class:`Tokens` finds the tokens of a block
with a handful of array operations, without a Python object per word.  Every
token has a 64-bit hash of its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


def _byte_values(seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def splitter(separators: bytes, ignore_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Byte tables for :class:`Tokens`: which bytes separate tokens, and the value of each byte in a hash."""
    cut = np.zeros(256, bool)
    cut[list(separators)] = True
    values = _byte_values(7)
    if ignore_case:
        values[65:91] = values[97:123]
    return cut, values


SPACES = b" \t\n\x0b\x0c\r"
WORDS = splitter(SPACES)
WORDS_ANY_CASE = splitter(SPACES, ignore_case=True)
#: ASCII punctuation separates words too, so "(The end)" and "the end." hold the same two words.
PLAIN_WORDS = splitter(bytes(range(33)) + bytes(b for b in range(33, 128) if not chr(b).isalnum()), ignore_case=True)
LINES = splitter(b"\n")


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    if not _powers or len(_powers["up"]) < n:
        size = max(n, BLOCK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            out = np.ones(size, np.uint64)
            done = 1
            while done < size:
                step = min(done, size - done)
                out[done:done + step] = out[:step] * np.uint64(pow(base, done, 1 << 64))
                done += step
            _powers[name] = out
    return _powers["up"], _powers["down"]


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
                size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``size`` text bytes; a longer text comes alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, before + size, "right")))
            yield batch.slice(start, end - start)
            start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column (null counts as empty), and the offsets where each row starts."""
    raw = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset:raw.offset + len(raw) + 1]
    data = raw.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


class Tokens:
    """Tokens of a text column.

    ``starts`` and ``ends`` are byte positions in ``data``; row ``r`` has the
    tokens ``first[r]`` up to ``first[r + 1]``; ``hashes`` has their bytes'
    hashes.
    """

    def __init__(self, texts: pa.Array, tables: tuple[np.ndarray, np.ndarray] = WORDS):
        cut, values = tables
        self.data, self.offsets = text_bytes(texts)
        n = len(self.data)
        inside = np.zeros(n + 2, bool)
        inside[1:-1] = ~cut[self.data]
        rows = self.offsets[(self.offsets > 0) & (self.offsets < n)]
        begins = inside[1:-1] & ~inside[:-2]
        begins[rows] = inside[1:-1][rows]
        stops = inside[1:-1] & ~inside[2:]
        stops[rows - 1] = inside[1:-1][rows - 1]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, self.offsets)
        up, down = power_tables(n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values[self.data] * up[:n], out=sums[1:])
        self.hashes = mix((sums[self.ends] - sums[self.starts]) * down[self.starts]
                          + (self.ends - self.starts).astype(np.uint64))

    @property
    def counts(self) -> np.ndarray:
        """Tokens of each row."""
        return np.diff(self.first)

    @property
    def rows(self) -> np.ndarray:
        """The row of each token."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def runs(hashes: np.ndarray, k: int) -> np.ndarray:
    """A hash of each ``k`` neighbouring values: item ``i`` covers ``i`` up to ``i + k``.

    Runs may cross from one row into the next; see :func:`full_runs`.
    """
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for j in range(1, k):
        out *= np.uint64(_BASE)
        out += hashes[j:j + n]
    return mix(out)


def full_runs(first: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the runs of ``k`` tokens that lie inside one row, and the number of them in each row."""
    counts = np.maximum(np.diff(first) - k + 1, 0)
    return ranges(first[:-1], counts), counts


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...`` with ``counts[i]`` items each, one after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)
