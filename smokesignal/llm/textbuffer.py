"""Vectorised word handling over Arrow text columns.

An Arrow string column is one byte buffer with offsets.  These helpers find
the words of all its texts at once with numpy, so tasks never loop over words
in Python.  A word is a run of bytes other than space and the control
characters tab to carriage return; bytes of multi-byte characters are never
separators, so words are the same as on decoded text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Text bytes handled at once by a task; one longer text makes its own slice.
SLICE_BYTES = 4 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x5851F42D4C957F2D
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)


class Words(NamedTuple):
    """Words of several texts: byte spans, and each text's first word number."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def owner(self) -> np.ndarray:
        """The text number of every word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of at most ``max_bytes`` of text, or one row."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        _, offsets = text_bytes(batch.column(column))
        row = 0
        while row < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
            end = min(max(end, row + 1), batch.num_rows)
            yield batch.slice(row, end - row)
            row = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and its row offsets; null is empty."""
    binary = pa.types.is_binary(texts.type)
    if texts.null_count:
        texts = texts.fill_null(b"" if binary else "")
    texts = texts.cast(pa.large_binary() if binary else pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    low, high = int(offsets[0]), int(offsets[-1])
    data = np.frombuffer(data_buffer, np.uint8)[low:high] if high > low else np.empty(0, np.uint8)
    return data, offsets - low


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lower-case the letters A to Z and leave every other byte."""
    upper = (data >= 65) & (data <= 90)
    return data + (upper.view(np.uint8) << 5)


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Spans of the words of every text."""
    if not len(data):
        empty = np.empty(0, np.int64)
        return Words(empty, empty, np.zeros(len(offsets), np.int64))
    inside = np.empty(len(data) + 2, bool)
    inside[0] = inside[-1] = False
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | border[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | border[1:])) + 1
    return Words(start, end, np.searchsorted(start, offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_A
    values = (values ^ (values >> np.uint64(27))) * _MIX_B
    return values ^ (values >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(kind: str, size: int) -> np.ndarray:
    """Powers of the hash base (or of its inverse) modulo 2**64."""
    if len(_powers[kind]) < size:
        factor = np.uint64(_BASE) if kind == "up" else _INVERSE
        steps = np.full(size, factor, np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:size]


def hash_words(data: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit hash of every word that depends on its bytes alone.

    A prefix sum of byte codes times powers of an odd base gives the
    polynomial hash of any span by one subtraction.
    """
    if not len(words.start):
        return np.empty(0, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power_table("up", len(data)), out=sums[1:])
    spans = sums[words.end] - sums[words.start]
    length = (words.end - words.start).astype(np.uint64)
    return mix(spans * _power_table("down", len(data))[words.start] + length * _ODD)


def hash_runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, over text borders too."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    runs = np.zeros(count, np.uint64)
    for place in range(size):
        runs = runs * _ODD + hashes[place : place + count]
    return mix(runs)


def hash_spans(hashes: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Hash of the words from ``low`` to ``high`` of each span, the same wherever they stand."""
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _power_table("up", len(hashes)), out=sums[1:])
    return mix((sums[high] - sums[low]) * _power_table("down", len(sums))[low])


def ragged_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the concatenated ranges ``starts[i] .. starts[i] + lengths[i]``."""
    total = int(lengths.sum())
    shift = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - shift, lengths)
