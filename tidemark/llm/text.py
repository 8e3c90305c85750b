"""Whole texts as numpy arrays: helpers for operators that read every byte of a text column inside a task.

An Arrow batch of texts is handled in slices of about a megabyte, so memory follows the longest single
text rather than the batch. Nothing here keeps state between batches.
"""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS: dict[int, np.ndarray] = {}

#: The bytes that separate words: space and the control characters tab to carriage return.
SPACES = [0x20, *range(0x09, 0x0E)]


def release_memory() -> None:
    """Hand freed memory back to the machine. Python workers live on from stage to stage, and what their allocators
    keep would otherwise count against the executor while later stages run."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim is not None:
        trim(0)


def releasing(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``run`` for use in ``mapInArrow``, releasing memory at the end of each task."""
    @functools.wraps(run)
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        release_memory()
    return whole


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    held = _POWERS.get(base)
    if held is None or len(held) < n:
        steps = np.full(max(n, SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        held = np.cumprod(steps, dtype=np.uint64)
        if n <= 4 * SLICE_BYTES:
            _POWERS[base] = held
    return held[:n]


def byte_values(lower_ascii: bool) -> np.ndarray:
    """One 64-bit value per byte; A-Z share the values of a-z when ``lower_ascii`` is set."""
    values = mix(np.arange(1, 257, dtype=np.uint64))
    if lower_ascii:
        values[65:91] = values[97:123]
    return values


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES,
                most_rows: int = 4096) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets) for runs of rows of a string column; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    n = len(column)
    if n == 0:
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)[column.offset:column.offset + n + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = int(np.searchsorted(offsets, offsets[first] + slice_bytes, side="right")) - 1
        end = min(max(end, first + 1), first + most_rows, n)
        yield first, end, raw[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def run_hashes(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray,
               values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every maximal run of bytes of one class; class 0 separates runs and is skipped.

    Returns the runs' hashes, their starts, and for each text the index of its first run (one more at the end).
    """
    if len(data) == 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    kind = classes[data]
    first = kind != 0
    first[1:] &= kind[1:] != kind[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    first[heads] = kind[heads] != 0
    starts = np.flatnonzero(first)
    if len(starts) == 0:
        return np.zeros(0, np.uint64), starts, np.zeros(len(offsets), np.int64)
    terms = values[data]
    terms[kind == 0] = 0
    terms *= _powers(_BASE, len(data))
    hashes = np.add.reduceat(terms, starts) * _powers(_INVERSE, len(data))[starts]
    return mix(hashes), starts, np.searchsorted(starts, offsets)


def word_classes() -> np.ndarray:
    """Byte classes for words between white space."""
    classes = np.ones(256, np.uint8)
    classes[SPACES] = 0
    return classes


def as_binary(rows: np.ndarray) -> pa.Array:
    """The rows of a 2-d array as binary values."""
    flat = np.ascontiguousarray(rows)
    width = flat.shape[1] * flat.itemsize
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(flat), [None, pa.py_buffer(flat.tobytes())]).cast(pa.binary())


def as_lists(rows: np.ndarray) -> pa.Array:
    """The rows of a 2-d array as list values."""
    return pa.ListArray.from_arrays(pa.array(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)),
                                    pa.array(np.ascontiguousarray(rows).ravel()))
