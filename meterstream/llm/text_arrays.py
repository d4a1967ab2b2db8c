"""Splitting and hashing the words of many texts at once with NumPy.

Functions take a slice of an Arrow string column as one run of bytes and work
on all of its texts together, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; one longer text is handled alone.
SLICE_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Bytes that belong to words when words are divided by white space only (tab to carriage return, and the space).
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: Bytes that belong to words made of letters: ASCII letters and every byte of a longer character.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True

_KEEP_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)


def slices(texts: pa.Array | pa.ChunkedArray, most: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """The column in runs of whole texts of about ``most`` bytes, with each run's first row; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "")
    if not len(texts):
        return
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield first, texts.slice(first, last - first)
        first = last


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in one array with eight spare bytes behind, and where each text begins, and the end."""
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    out = np.zeros(at[-1] - at[0] + 8, dtype=np.uint8)
    if data is not None:
        out[:-8] = np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]]
    return out, at - at[0]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits, in place."""
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; ``data`` has eight spare bytes behind the last span."""
    lanes = np.ndarray((len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))
    h = lengths.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    rows, at, left = slice(None), starts, lengths
    while len(at):
        h[rows] = mixed(h[rows] ^ (lanes[at] & _KEEP_BYTES[np.minimum(left, 8)]))
        more = np.flatnonzero(left > 8)
        rows = more if isinstance(rows, slice) else rows[more]
        at, left = at[more] + 8, left[more] - 8
    return h


def word_hashes(texts: pa.Array, belongs: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with A-Z lower-cased, in order, and the number of words of each text.

    ``belongs`` says which bytes are part of a word; all others divide words.
    """
    data, begins = _bytes(texts)
    data = _LOWER[data]
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[1:-8] = belongs[data[:-8]]
    opens, closes = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    edges = begins[1:-1]
    joined = edges[inside[edges] & inside[edges + 1]]  # a word ends one text and another begins the next
    opens[joined] = closes[joined] = True
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    counts = np.diff(np.searchsorted(starts, begins))
    return hash_spans(data, starts, ends - starts), counts
