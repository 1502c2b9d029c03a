"""Exact keys for a segment's supporting line (``carrier``), the infinite line through it."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from trailweave.kernels.arrays import (
    Lines,
    get_chunk_slices,
    list_array,
    counts_to_offsets,
)

_MANTISSA_BITS = 53


def carrier_names(ax: pa.Array, ay: pa.Array, bx: pa.Array, by: pa.Array) -> pa.Array:
    """Encode each segment's line equation p x + q y = r as coprime integers. Requires a < b.

    Every double is an integer times a power of two, so arbitrary-precision integers avoid any
    rounding. Two segments get the same key if and only if they are collinear.
    """
    fractions, exponents = np.frexp([np.asarray(axis) for axis in (ax, ay, bx, by)])
    min_exponent = exponents.min(axis=0, initial=0)
    mantissas = np.ldexp(fractions, _MANTISSA_BITS).astype(np.int64)
    x1, y1, x2, y2 = mantissas.astype(object) << (exponents - min_exponent).astype(
        object
    )
    shift = (_MANTISSA_BITS - min_exponent).astype(object)
    coefficients = np.array([y2 - y1 << shift, x1 - x2 << shift, x1 * y2 - x2 * y1])
    coefficients //= np.gcd.reduce(coefficients)
    return pa.array(
        map("{:x} {:x} {:x}".format, *coefficients), pa.string(), size=len(ax)
    )


def are_collinear(*ends: pa.Array) -> pa.Array:
    """Check whether two segments, each passed as in ``carrier_names``, are collinear."""
    left, right = np.array([np.asarray(axis) for axis in ends]).reshape(
        2, 4, len(ends[0])
    )
    is_match = (left == right).all(axis=0)
    keys = (
        np.asarray(carrier_names(*segment[:, ~is_match])) for segment in (left, right)
    )
    is_match[~is_match] = np.equal(*keys)
    return pa.array(is_match)


def unite_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``geometry`` with ``stretches``: merged collinear segments as ``carrier, a, b``."""
    for batch in batches:
        for chunk in get_chunk_slices(batch["geometry"].value_lengths().to_numpy()):
            merged = _merge_collinear_segments(
                Lines.from_arrow(batch["geometry"][chunk]).without_repeats()
            )
            yield batch[chunk].drop_columns("geometry").append_column(
                "stretches", merged
            )


def _merge_collinear_segments(lines: Lines) -> pa.ListArray:
    """Merge each line's overlapping or touching segments with a sweep per supporting line."""
    # Adding zero normalizes -0.0 to 0.0.
    x, y, (row_idx, start) = lines.x + 0.0, lines.y + 0.0, lines.segments()
    is_reversed = np.where(
        x[start] == x[start + 1], y[start] > y[start + 1], x[start] > x[start + 1]
    )
    a, b = start + is_reversed, start + ~is_reversed
    keys = carrier_names(x[a], y[a], x[b], y[b])
    key_codes = keys.dictionary_encode().indices.to_numpy()
    vertex_idx = np.append(a, b)
    # The sort is stable, so start events precede end events at the same point.
    order = np.lexsort(
        [y[vertex_idx], x[vertex_idx], np.tile(key_codes, 2), np.tile(row_idx, 2)]
    )
    is_interval_end = np.cumsum(np.where(order < len(a), 1, -1)) == 0
    first = order[np.roll(is_interval_end, 1)]
    last = order[is_interval_end]
    ends = (
        pa.StructArray.from_arrays([x[idx], y[idx]], ["x", "y"])
        for idx in vertex_idx[[first, last]]
    )
    values = pa.StructArray.from_arrays(
        [keys.take(first), *ends], ["carrier", "a", "b"]
    )
    return list_array(
        counts_to_offsets(np.bincount(row_idx[first], minlength=len(lines.sizes))),
        values,
    )
