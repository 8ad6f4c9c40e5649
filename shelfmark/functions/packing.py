"""Lossless compression for sparse vectors whose values are term counts times per-term weights, as in TF-IDF.

Term ids are repeated once per occurrence, delta-encoded and stored as varints (seven bits per byte), along with
a scale factor, ``unit``, for the counts. This takes about two bytes per entry instead of twelve.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from shelfmark.functions.sparse import SparseRows

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNPACKED_ENTRY_BYTES = 12
# Relative tolerance for floating-point error when checking that a ratio of weights is an integer.
ROUNDING_TOLERANCE = 16 * np.finfo(float).eps


def _offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)])


def _with_entries(vectors: pa.Table, term_ids: pa.Array, weights: pa.Array) -> pa.Table:
    for name, list_array in (("term_ids", term_ids), ("weights", weights)):
        field = vectors.schema.field(name).with_nullable(True)
        vectors = vectors.set_column(
            vectors.column_names.index(name), field, list_array.cast(field.type)
        )
    return vectors


def pack_entries(vectors: pa.Table, term_weights: np.ndarray) -> pa.Table:
    """Encode ``term_ids, weights`` into new columns ``packed, unit`` and set the originals to null.

    A vector is left unchanged, with ``packed`` null, unless its counts are integer multiples of its minimum count
    and packing saves space.
    """
    matrix = SparseRows(vectors["term_ids"], vectors["weights"])
    row_starts = matrix.starts[:-1]
    deltas = np.diff(matrix.columns, prepend=0)
    deltas[row_starts] = matrix.columns[row_starts] + 1
    with np.errstate(divide="ignore", invalid="ignore"):
        ratios = matrix.values / term_weights[matrix.columns]
        scales = np.minimum.reduceat(ratios, row_starts)
        ratios /= scales[matrix.rows]
        counts = ratios.round()
        is_encodable = (np.abs(ratios - counts) < ROUNDING_TOLERANCE * counts) & (
            deltas > 0
        )
    saves_space = np.add.reduceat(counts, row_starts) < UNPACKED_ENTRY_BYTES * np.diff(
        matrix.starts
    )
    is_packed = np.logical_and.reduceat(is_encodable, row_starts) & saves_space

    # A repeated term has delta 0, so only each term's first delta needs writing to the zero-filled buffer.
    varint_sizes = 1 + sum(deltas >> bits > 0 for bits in range(7, 32, 7))
    byte_offsets = _offsets(
        np.where(is_packed[matrix.rows], varint_sizes + counts - 1, 0).astype(np.intp)
    )
    buffer = np.zeros(byte_offsets[-1], np.uint8)
    for i in range(varint_sizes.max()):
        entries = np.flatnonzero(is_packed[matrix.rows] & (varint_sizes > i))
        buffer[byte_offsets[entries] + i] = (deltas[entries] >> 7 * i) % 128 + 128 * (
            varint_sizes[entries] > i + 1
        )
    payloads = [
        chunk.tobytes() or None
        for chunk in np.split(buffer, byte_offsets[row_starts[1:]])
    ]

    masked = _with_entries(
        vectors,
        *(
            pc.if_else(is_packed, None, vectors[name])
            for name in ("term_ids", "weights")
        )
    )
    return masked.append_column(
        "packed", pa.array(payloads, pa.binary())
    ).append_column("unit", pa.array(scales))


def unpack_entries(vectors: pa.Table, term_weights: np.ndarray) -> pa.Table:
    """Restore the ``term_ids, weights`` encoded by :func:`pack_entries`. Row order may change."""
    packed, uncompressed = (
        vectors.filter(predicate(vectors["packed"]))
        for predicate in (pc.is_valid, pc.is_null)
    )
    if not len(packed):
        return vectors
    buffer = np.frombuffer(b"".join(packed["packed"].to_pylist()), np.uint8).astype(
        np.intp
    )
    ends = np.flatnonzero(buffer < 128) + 1
    varint_sizes = np.diff(ends, prepend=0)
    byte_positions = np.arange(len(buffer)) - np.repeat(
        ends - varint_sizes, varint_sizes
    )
    deltas = np.add.reduceat((buffer % 128) << 7 * byte_positions, ends - varint_sizes)

    entries = np.flatnonzero(deltas)
    row_starts = np.searchsorted(
        ends[entries],
        _offsets(pc.binary_length(packed["packed"]).to_numpy()),
        side="right",
    )
    row_ids = np.repeat(np.arange(len(packed)), np.diff(row_starts))
    prefix_sums = _offsets(deltas[entries])
    term_ids = prefix_sums[1:] - prefix_sums[row_starts[row_ids]] - 1
    weights = (
        np.diff(entries, append=len(deltas))
        * term_weights[term_ids]
        * packed["unit"].to_numpy()[row_ids]
    )
    decoded = _with_entries(
        packed,
        *(
            pa.ListArray.from_arrays(row_starts, values)
            for values in (term_ids, weights)
        )
    )
    return pa.concat_tables([uncompressed, decoded])
