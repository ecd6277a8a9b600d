"""Words of many texts at once, as flat numpy arrays.

A batch of texts is one byte buffer with offsets. Words are maximal runs of word bytes inside
one text; a table of 256 flags says which bytes those are. UTF-8 never uses ASCII bytes inside
longer characters, so classes defined on ASCII can be decided byte by byte.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Lower-cases A-Z and leaves every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Word bytes of ``[^\x20\x09-\x0D]+``: all but the six ASCII white-space characters.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: Word bytes of ``[^\x00-\x2F\x3A-\x60\x7B-\x7F]+`` after lower-casing: digits, a-z, non-ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


class Texts(NamedTuple):
    """Texts as one buffer; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a batch of texts.

    ``start``/``end`` are byte positions in the batch's buffer; words of text i are
    ``first[i]:first[i + 1]``.
    """

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text",
           max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each piece holds about ``max_bytes`` of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(byte_lengths(batch.column(column)))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop
    release_memory()


def release_memory() -> None:
    """Workers outlive their tasks; what a task no longer needs goes back to the machine."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux":
        # The C library keeps freed memory below its last block in use, unless told to return it.
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)


def byte_lengths(column: pa.Array) -> np.ndarray:
    return np.diff(texts_of(column).offsets)


def texts_of(column: pa.Array) -> Texts:
    """The texts of an Arrow string column as bytes; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    column = column.cast(pa.large_binary())
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return Texts(data[offsets[0]:offsets[-1]], offsets - offsets[0])


def words_of(texts: Texts, word_bytes: np.ndarray) -> Words:
    """Maximal runs of word bytes; a run never crosses from one text into the next."""
    inside = word_bytes[texts.data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = texts.offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(inside))]
    begins[cuts] |= inside[cuts]
    ends[cuts - 1] |= inside[cuts - 1]
    start = np.flatnonzero(begins)
    return Words(start, np.flatnonzero(ends) + 1, np.searchsorted(start, texts.offsets))


def word_values(texts: Texts, words: Words, lower: bool = True) -> pa.Array:
    """The words themselves as an Arrow binary array, without copying them one by one."""
    lengths = words.end - words.start
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    steps = np.zeros(len(texts.data) + 1, np.int8)
    steps[words.start] += 1
    steps[words.end] -= 1
    data = texts.data[np.cumsum(steps[:-1], dtype=np.int8).astype(bool)]
    if lower:
        data = LOWER[data]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths),
                                 [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def sums_within(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values[first[i]:first[i + 1]]`` for each i; an empty range sums to zero."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[first[1:]] - total[first[:-1]]
