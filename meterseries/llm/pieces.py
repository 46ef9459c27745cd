"""Distinct words of many texts at once, as Arrow dictionaries."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from meterseries.llm.words import ranges, text_bytes

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def separators(cut: bytes) -> np.ndarray:
    """A table of the bytes that separate words, for :func:`word_codes`."""
    table = np.zeros(256, bool)
    table[list(cut)] = True
    return table


def word_codes(texts: pa.Array, cut: np.ndarray, lower: bool = False,
               kinds: np.ndarray | None = None) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words of a text column: distinct ones (binary), the number of each occurrence's word, and words per row.

    ``cut`` tells which bytes separate words; ``lower`` lower-cases A-Z.
    With ``kinds``, a word also ends where a byte of one kind above 0 meets a
    byte of another kind above 0.  Null counts as empty.
    """
    data, offsets = text_bytes(texts)
    inside = ~cut[data]
    begins = inside.copy()
    begins[1:] &= cut[data[:-1]]
    if kinds is not None:
        kind = kinds[data]
        begins[1:] |= (kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0)
    rows = offsets[offsets < len(data)]
    begins[rows] |= inside[rows]
    starts = np.flatnonzero(begins)
    kept = data[inside]
    places = np.append(np.cumsum(inside)[starts] - 1, len(kept)).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(starts),
                                  [None, pa.py_buffer(places), pa.py_buffer(_LOWER[kept] if lower else kept)])
    found = words.dictionary_encode()
    return found.dictionary, found.indices.to_numpy(zero_copy_only=False), np.diff(np.searchsorted(starts, offsets))


def byte_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> pa.Array:
    """The given ranges of ``data`` as a text column."""
    lengths = ends - starts
    offsets = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    taken = data[ranges(starts, lengths)]
    return pa.Array.from_buffers(pa.large_string(), len(starts),
                                 [None, pa.py_buffer(offsets), pa.py_buffer(_LOWER[taken] if lower else taken)]).cast(pa.string())
