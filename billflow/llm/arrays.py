"""Vectorised text helpers for tasks that receive Arrow batches.

Words are runs of bytes other than the blank and the control characters 9 to 13,
and are represented by 64-bit hashes, so a task handles millions of words with a
few array operations and never builds a Python object per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Bytes of text that are hashed at once; bounds a task's memory.
SLICE_BYTES = 1 << 21

_BASE = np.uint64(0x9E3779B97F4A7C13)
#: Byte classes: 0 separates words, and a word ends where the class changes.
BLANK_SEPARATED = np.ones(256, dtype=np.uint8)
BLANK_SEPARATED[[9, 10, 11, 12, 13, 32]] = 0
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _release_memory() -> None:
    global _powers, _inverse_powers
    _powers = _inverse_powers = np.ones(1, dtype=np.uint64)
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def frees_memory(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Let a task over batches return its memory to the system when it ends.

    Python workers outlive their tasks, and what they hold is missing to the next ones.
    """
    @wraps(task)
    def run(batches):
        yield from task(batches)
        _release_memory()
    return run


def arrow_column(values: np.ndarray | list[bytes]) -> pa.Array:
    """An Arrow column of numbers or of byte strings.

    Unlike ``pa.array`` it does not load pandas, which would stay in every Python worker
    and take some 45 MB of each.
    """
    if isinstance(values, np.ndarray):
        values = np.ascontiguousarray(values)
        return pa.Array.from_buffers(pa.from_numpy_dtype(values.dtype), len(values), [None, pa.py_buffer(values)])
    bounds = _bounds(values)
    return pa.Array.from_buffers(pa.large_binary(), len(values), [None, bounds, pa.py_buffer(b"".join(values))]).cast(pa.binary())


def list_column(lists: list[np.ndarray | None]) -> pa.Array:
    """An Arrow column of lists of 64-bit numbers, some of them null; see ``arrow_column``."""
    known = np.packbits([x is not None for x in lists], bitorder="little") if lists else np.zeros(0, dtype=np.uint8)
    lists = [np.zeros(0, dtype=np.int64) if x is None else x for x in lists]
    numbers = arrow_column(np.concatenate([np.zeros(0, dtype=np.int64), *lists]))
    return pa.Array.from_buffers(pa.large_list(pa.int64()), len(lists), [pa.py_buffer(known), _bounds(lists)],
                                 children=[numbers]).cast(pa.list_(pa.int64()))


def int64_values(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The numbers of an Arrow column of 64-bit integers without nulls.

    Unlike ``to_numpy`` it does not load pandas; see ``arrow_column``.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros(0, dtype=np.int64)
    return np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column)]


def _bounds(values: list) -> pa.Buffer:
    """Where each value starts and the last one ends once they are joined."""
    return pa.py_buffer(np.cumsum([0, *map(len, values)], dtype=np.int64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_powers = np.ones(1, dtype=np.uint64)
_inverse_powers = np.ones(1, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = max(n, SLICE_BYTES // 2)
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        _powers = np.cumprod(np.r_[np.uint64(1), np.full(size, _BASE)])
        _inverse_powers = np.cumprod(np.r_[np.uint64(1), np.full(size, inverse)])
    return _powers, _inverse_powers


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and where each row starts in them; null is empty."""
    empty = arrow_column([b""]).cast(pa.large_string())[0]
    column = pc.fill_null(column.cast(pa.large_string()), empty)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, dtype=np.uint8), bounds - bounds[0]
    return np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def row_slices(bounds: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes each, or of a single longer row."""
    low, n = 0, len(bounds) - 1
    while low < n:
        high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + limit, side="right")) - 1)
        yield low, min(high, n)
        low = min(high, n)


class Words:
    """The words of consecutive rows: ``hashes``, byte ``starts`` and ``ends``, and
    ``first``, the index of each row's first word (one entry more than rows)."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, fold_case: bool = False,
                 classes: np.ndarray = BLANK_SEPARATED):
        bounds = bounds - bounds[0]
        kind = classes[data]
        before, after = np.zeros(len(data) + 1, dtype=np.uint8), np.zeros(len(data) + 1, dtype=np.uint8)
        before[1:], after[:-1] = kind, kind
        before[bounds] = after[bounds] = 0
        starts = np.flatnonzero((kind > 0) & (kind != before[:-1]))
        ends = np.flatnonzero((kind > 0) & (kind != after[1:])) + 1
        self.data, self.starts, self.ends = data, starts, ends
        self.first = np.searchsorted(starts, bounds)
        self.hashes = np.empty(len(starts), dtype=np.uint64)
        values = _BYTE_VALUES[_LOWER] if fold_case else _BYTE_VALUES
        low = 0
        while low < len(starts):
            begin = starts[low]
            high = max(low + 1, int(np.searchsorted(ends, begin + SLICE_BYTES // 4, side="right")))
            stop = ends[high - 1]
            powers, inverse = _power_tables(int(stop - begin) + 1)
            sums = np.zeros(stop - begin + 1, dtype=np.uint64)
            np.cumsum(values[data[begin:stop]] * powers[:stop - begin], out=sums[1:])
            s, e = starts[low:high] - begin, ends[low:high] - begin
            self.hashes[low:high] = mix((sums[e] - sums[s]) * inverse[s] + (e - s).astype(np.uint64))
            low = high

    def counts(self) -> np.ndarray:
        """Words of each row."""
        return np.diff(self.first)

    def runs(self, length: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every ``length`` consecutive words of a row, and the row bounds in
        them. With ``short``, a row with fewer words, but not none, gives one hash of all."""
        counts = self.counts()
        n_runs = np.maximum(counts - length + 1, (counts > 0).astype(np.int64) if short else 0)
        bounds = np.r_[0, np.cumsum(n_runs)]
        index = np.arange(bounds[-1]) + np.repeat(self.first[:-1] - bounds[:-1], n_runs)
        stop = np.repeat(self.first[1:], n_runs)
        out, factor = np.zeros(bounds[-1], dtype=np.uint64), np.uint64(1)
        padded = np.r_[self.hashes, np.zeros(length, dtype=np.uint64)]
        for j in range(length):
            word = padded[index + j]
            if short:
                word = np.where(index + j < stop, word, np.uint64(0))
            out += word * factor
            factor = factor * _BASE
        return mix(out), bounds


def words_of(column: pa.Array, fold_case: bool = False,
             classes: np.ndarray = BLANK_SEPARATED) -> Iterator[tuple[int, int, Words]]:
    """The column's words in slices of bounded size: (first row, end row, words)."""
    data, bounds = text_buffer(column)
    for low, high in row_slices(bounds):
        yield low, high, Words(data[bounds[low]:bounds[high]], bounds[low:high + 1], fold_case, classes)


def summed_vectors(frame: DataFrame, vector_of: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
                   size: int) -> np.ndarray:
    """Add up one fixed-size vector of whole numbers per task, combining on the executors."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([arrow_column([vector_of(batches).astype(np.int64).tobytes()])], ["vector"])

    parts = frame.mapInArrow(frees_memory(task), "vector binary").rdd.map(lambda r: np.frombuffer(bytes(r.vector), dtype=np.int64))
    return parts.treeAggregate(np.zeros(size, dtype=np.int64), np.add, np.add, depth=4)
