"""Batching utilities that keep task memory bounded regardless of partition size."""

import re
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa

Batches = Iterator[pa.RecordBatch]

CHUNK_BYTES = 1 << 20

_WHITE_SPACE = re.compile(rb"\s")

TOTALS_SCHEMA = pa.schema({"cell": pa.int64(), "value": pa.float64()})


def values_of(column: pa.Array) -> Iterator[Any]:
    """Lazily convert an Arrow column to Python values."""
    return (value.as_py() for value in column)


def iter_rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*map(values_of, batch.columns))


def iter_text_chunks(text: bytes) -> Iterator[bytes]:
    """Split text into chunks of about ``CHUNK_BYTES``, breaking only after whitespace."""
    start = 0
    while match := _WHITE_SPACE.search(text, start + CHUNK_BYTES):
        yield text[start : match.end()]
        start = match.end()
    yield text[start:]


def row_bytes(row: tuple) -> int:
    """Estimate the in-memory size of a row of Python values, in bytes."""
    return sum(
        len(value) + 32 if isinstance(value, (bytes, str)) else 32 for value in row
    )


def chunk_by_weight(
    items: Iterable, weight: Callable[[Any], int], limit: int
) -> Iterator[list]:
    """Group consecutive items into chunks, yielding each once its weight reaches ``limit``."""
    chunk, total = [], 0
    for item in items:
        chunk.append(item)
        total += weight(item)
        if total >= limit:
            yield chunk
            chunk, total = [], 0
    if chunk:
        yield chunk


def to_batches(rows: Iterable[tuple], schema: pa.Schema) -> Batches:
    """Convert rows to record batches of about ``CHUNK_BYTES`` each."""
    for chunk in chunk_by_weight(rows, row_bytes, CHUNK_BYTES):
        yield pa.record_batch(list(zip(*chunk)), schema)


def to_structs(rows: Iterable[tuple], kind: pa.StructType) -> pa.StructArray:
    """Convert rows to one struct array without materializing them all as Python objects."""
    chunks = (
        pa.array(chunk, kind) for chunk in chunk_by_weight(rows, row_bytes, CHUNK_BYTES)
    )
    return pa.chunked_array(chunks, kind).combine_chunks()


def to_totals_batch(values: np.ndarray) -> pa.RecordBatch:
    """Flatten a task's partial sums into a batch for element-wise aggregation across tasks."""
    return pa.record_batch([np.arange(values.size), values.ravel()], TOTALS_SCHEMA)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def position_in_run(starts: np.ndarray) -> np.ndarray:
    """Return each row's zero-based position within its run."""
    index = np.arange(len(starts))
    return index - np.maximum.accumulate(np.where(starts, index, 0))


def is_in_multi_row_run(starts: np.ndarray) -> np.ndarray:
    """Return a mask of the rows whose run contains more than one row."""
    return ~(starts & np.roll(starts, -1))
