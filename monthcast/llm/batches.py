"""Arrow batches in parts of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def cuts(texts: pa.Array, most: int = 4_000_000) -> Iterator[tuple[int, int]]:
    """(start, count) of consecutive parts of about ``most`` bytes, or of one longer text."""
    sizes = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64))
    start = 0
    while start < len(texts):
        base = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, base + most, "right")))
        yield start, stop - start
        start = stop


def parts_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The texts of all batches in order, in parts of bounded size.

    Spark fills batches by row count; this keeps a task's memory from
    following the length of the texts.
    """
    for texts in batches:
        for start, count in cuts(texts):
            yield texts.slice(start, count)


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in one array, and where each text starts and the last one ends."""
    whole = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(whole.buffers()[1], np.int64)[whole.offset : whole.offset + len(whole) + 1]
    if not whole.buffers()[2] or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(whole.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
