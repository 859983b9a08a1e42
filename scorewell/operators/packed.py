"""Many numbers of one group as one binary value, so that Spark moves a few rows and not one per number."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Rows that a task sorts at once.
BLOCK_ROWS = 1 << 17


def blocks(batches: Iterator[pa.RecordBatch], rows: int = BLOCK_ROWS) -> Iterator[pa.Table]:
    """Batches joined to blocks of about `rows` rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield pa.Table.from_batches(held)
            held = []
    if any(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def pack(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The parts of an array of 64-bit integers up to each of `ends`, as binary values."""
    offsets = np.concatenate([[0], ends]).astype(np.int32) * 8
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def unpack(column: pa.ChunkedArray) -> np.ndarray:
    """All integers of a packed column back to back."""
    return np.frombuffer(b"".join(column.to_pylist()), np.int64)
