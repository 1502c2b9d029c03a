"""Vectorized Douglas-Peucker (1973) line simplification over Arrow batches."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from trailweave.kernels.arrays import (
    Lines,
    get_chunk_slices,
    expand_ranges,
    counts_to_offsets,
)


class SimplifyStage(NamedTuple):
    """One step of a cascade: keep lines longer than ``min_length``, then simplify them."""

    min_length: float
    tolerance: float


def cascade(
    batches: Iterable[pa.RecordBatch], stages: Sequence[SimplifyStage], with_input: bool
) -> Iterator[pa.RecordBatch]:
    """Apply the simplification stages in order, yielding the remaining lines after each one.

    The input ``stage`` column limits how many stages apply to each line. In the output, ``stage``
    is the number of stages applied and ``geometry`` is their result. With ``with_input``, the
    original lines are also emitted as stage 0.
    """
    for batch in _rebatch_by_vertices(batches):
        lines = Lines.from_arrow(batch["geometry"])
        max_stage = batch["stage"].to_numpy()
        row_indices = np.arange(batch.num_rows)
        results = (
            [_build_result_batch(batch, row_indices, lines, 0)] if with_input else []
        )
        for stage_number, stage in enumerate(stages, 1):
            is_eligible = (max_stage[row_indices] >= stage_number) & (
                lines.lengths() > stage.min_length
            )
            lines = _simplify(lines.keep_lines(is_eligible), stage.tolerance)
            is_valid = lines.without_repeats().sizes > 1
            lines = lines.keep_lines(is_valid)
            row_indices = row_indices[is_eligible][is_valid]
            results.append(_build_result_batch(batch, row_indices, lines, stage_number))
        yield from (result for result in results if result.num_rows)


def simplify_all(
    batches: Iterable[pa.RecordBatch], tolerance: float
) -> Iterator[pa.RecordBatch]:
    """Simplify the ``geometry`` of every row without dropping short or degenerate lines."""
    for batch in _rebatch_by_vertices(batches):
        lines = _simplify(Lines.from_arrow(batch["geometry"]), tolerance)
        yield batch.set_column(
            batch.column_names.index("geometry"), "geometry", lines.to_arrow()
        )


def _rebatch_by_vertices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by vertex count, as simplification uses many times the memory of its input."""
    for batch in batches:
        yield from (
            batch[chunk]
            for chunk in get_chunk_slices(batch["geometry"].value_lengths())
        )


def _build_result_batch(
    batch: pa.RecordBatch, row_indices: np.ndarray, lines: Lines, stage: int
) -> pa.RecordBatch:
    overrides = {
        "geometry": lines.to_arrow(),
        "stage": np.full(len(row_indices), stage, np.int32),
    }
    return pa.record_batch(
        {
            name: (
                overrides[name] if name in overrides else batch[name].take(row_indices)
            )
            for name in batch.column_names
        }
    )


def _simplify(lines: Lines, tolerance: float) -> Lines:
    """Run Douglas-Peucker on all lines at once, processing one recursion level per iteration."""
    keep = np.zeros(len(lines.x), bool)
    start, end = lines.first, lines.last
    keep[start] = keep[end] = True
    while (has_interior := end - start > 1).any():
        start = start[has_interior]
        end = end[has_interior]
        counts = end - start - 1
        interior = expand_ranges(start + 1, counts)
        offsets = counts_to_offsets(counts)[:-1]
        dist_sq = _squared_segment_distance(
            lines, interior, np.repeat(start, counts), np.repeat(end, counts)
        )
        max_dist_sq = np.maximum.reduceat(dist_sq, offsets)
        candidates = np.where(
            dist_sq == np.repeat(max_dist_sq, counts), interior, len(keep)
        )
        needs_split = np.sqrt(max_dist_sq) > tolerance
        farthest = np.minimum.reduceat(candidates, offsets)[needs_split]
        keep[farthest] = True
        start = np.append(start[needs_split], farthest)
        end = np.append(farthest, end[needs_split])
    return lines.keep_vertices(keep)


def _squared_segment_distance(
    lines: Lines, vertex: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Return squared vertex-to-segment distances. Equidistant points on a grid tie exactly."""
    x, y = lines.x, lines.y
    dx, dy = x[end] - x[start], y[end] - y[start]
    px = x[vertex] - x[start]
    py = y[vertex] - y[start]
    dot = px * dx + py * dy
    length_sq = dx * dx + dy * dy
    perp_dist_sq = (px * dy - py * dx) ** 2 / np.where(length_sq > 0, length_sq, 1)
    end_dist_sq = (x[vertex] - x[end]) ** 2 + (y[vertex] - y[end]) ** 2
    return np.where(
        dot <= 0,
        px * px + py * py,
        np.where(dot >= length_sq, end_dist_sq, perp_dist_sq),
    )
