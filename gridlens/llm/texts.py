"""Whole texts as flat numpy arrays: Arrow batches in, word boundaries and 64-bit word hashes out."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F, types as T

#: Text bytes handled at once, so that temporary arrays stay within the processor's caches.
SLICE_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: 0 for the white space that separates words (space, and tab to carriage return), else 1.
WORD = np.ones(256, dtype=np.uint8)
WORD[[32, *range(9, 14)]] = 0

_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def held_out(key: Column, folds: int, fold: int) -> Column:
    """Whether a row belongs to the held-out fold: CRC-32 of its key as text, modulo the folds."""
    return F.crc32(key.cast("string").cast("binary")) % folds == fold


def string_column(values) -> pa.Array:
    return pa.array(values, pa.string())


def slices(batch: pa.RecordBatch, text: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows of about SLICE_BYTES: rows, UTF-8 bytes, and row bounds in them.

    A null text counts as an empty one. A text is never cut.
    """
    column = pc.fill_null(batch.column(text).cast(pa.large_string()), "").cast(pa.large_binary())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    start = 0
    while start < len(column):
        stop = int(np.searchsorted(bounds, bounds[start] + SLICE_BYTES, "right")) - 1
        stop = min(max(stop, start + 1), len(column))
        part = bounds[start : stop + 1]
        yield batch.slice(start, stop - start), data[part[0] : part[-1]], part - part[0]
        start = stop


def runs(data: np.ndarray, bounds: np.ndarray, kinds: np.ndarray = WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words in a slice, and the bounds of each row's words among them.

    A word is a longest run of bytes of one kind other than 0; it never crosses rows.
    """
    kind = kinds[data]
    edge = np.empty(len(data), bool)
    if len(data):
        edge[0] = True
        np.not_equal(kind[1:], kind[:-1], out=edge[1:])
        edge[bounds[:-1][bounds[:-1] < len(data)]] = True
    edges = np.flatnonzero(edge)
    kept = kind[edges] > 0
    starts, ends = edges[kept], np.append(edges[1:], len(data))[kept]
    return starts, ends, np.searchsorted(starts, bounds)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (an invertible finaliser)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _power_tables(size: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse; tables for texts longer than a slice are not kept."""
    if len(_powers[0]) >= size:
        return _powers
    tables = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        table = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        tables.append(np.multiply.accumulate(table))
    if size <= SLICE_BYTES + 1:
        _powers[:] = tables
    return tables


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word: one running polynomial over the slice, read off at the words' ends."""
    power, inverse = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` neighbouring words (``len(hashes) - size + 1`` of them)."""
    count = max(len(hashes) - size + 1, 0)
    total = np.full(count, size, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + hashes[k : k + count]
    return mix(total)


def free_memory() -> None:
    """Give back what a finished task held, as Python workers wait for the next task or job with it."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only glibc has it, and needs it
        trim(0)


def add_columns(
    df: DataFrame, text: str, made: str, function: Callable[[np.ndarray, np.ndarray], list], done: Callable[[], None] = free_memory,
    keep_text: bool = False,
) -> DataFrame:
    """Add columns computed from whole texts, task by task.

    ``function`` gets a slice's bytes and row bounds and returns one sequence for
    each column of the schema ``made``. A column of the input that has the name of a
    new one is replaced. The text column itself is dropped unless ``keep_text`` is set.
    ``done`` is called at the end of each task.
    """
    new = T.StructType.fromDDL(made)
    names = {f.name.lower() for f in new} | (set() if keep_text else {text.lower()})
    kept = [f for f in df.schema if f.name.lower() not in names]
    types = [_arrow_type(f.dataType) for f in new]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in slices(batch, text):
                columns = [pa.array(x, t) for x, t in zip(function(data, bounds), types, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(f.name) for f in kept] + columns, [f.name for f in kept] + new.names
                )
        done()

    columns = [F.col(f"`{f.name}`") for f in kept] + ([] if keep_text else [F.col(f"`{text}`")])
    return df.select(*columns).mapInArrow(work, T.StructType(kept + list(new)))


def _arrow_type(kind: T.DataType) -> pa.DataType:
    return pa.list_(_arrow_type(kind.elementType)) if isinstance(kind, T.ArrayType) else _ARROW[type(kind)]


_ARROW = {
    T.StringType: pa.string(),
    T.LongType: pa.int64(),
    T.IntegerType: pa.int32(),
    T.DoubleType: pa.float64(),
    T.BinaryType: pa.binary(),
    T.BooleanType: pa.bool_(),
}
