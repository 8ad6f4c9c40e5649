"""Split Arrow batches of text by size so that task memory usage does not depend on Spark's batch size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 * 1024 * 1024

Item = TypeVar("Item")


def slices_by_size(
    sizes: np.ndarray, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split rows of the given sizes into consecutive slices of at most ``slice_bytes``, excluding their first row."""
    slice_ids = np.cumsum(sizes, dtype=np.int64) // slice_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Apply :func:`slices_by_size` to the byte lengths of a string array."""
    return slices_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), slice_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], text_col: str
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of a text column, releasing unused Arrow memory after each input batch."""
    for batch in batches:
        yield from (batch[rows] for rows in text_slices(batch[text_col]))
        pa.default_memory_pool().release_unused()


def batch_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Group consecutive items into batches, yielding each as soon as it reaches ``target_size``."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_fn(item)
        if size >= target_size:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its run, given the lengths of consecutive runs."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
