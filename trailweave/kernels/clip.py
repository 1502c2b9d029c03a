"""Clip the lines in an Arrow batch to buffered tile boundaries."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from trailweave.kernels.arrays import Lines, get_chunk_slices, expand_ranges
from trailweave.kernels.vector_tile import EXTENT, encode_geometry_commands


def clip_lines(
    batches: Iterable[pa.RecordBatch], half_world: float, buffer: float
) -> Iterator[pa.RecordBatch]:
    """Explode each ``geometry`` into one ``tile_x, tile_y, commands`` row per tile it is drawn in.

    Tiles are taken at the row's ``zoom`` and expanded by ``buffer`` times the tile size.
    """
    for batch in batches:
        lines = Lines.from_arrow(batch["geometry"])
        tiles_per_axis = 2.0 ** batch["zoom"].to_numpy()
        for chunk in get_chunk_slices(
            lines.sizes + lines.lengths() * tiles_per_axis / half_world
        ):
            yield _clip(batch[chunk], tiles_per_axis[chunk], half_world, buffer)


def _clip(
    batch: pa.RecordBatch, tiles_per_axis: np.ndarray, half_world: float, buffer: float
) -> pa.RecordBatch:
    lines = Lines.from_arrow(batch["geometry"])
    row_idx, start = lines.segments()
    ax, ay, bx, by = (
        axis[start + end] for end in (0, 1) for axis in (lines.x, lines.y)
    )
    tile_size = 2 * half_world / tiles_per_axis[row_idx]
    margin = buffer * tile_size

    def expand_tile_ranges(
        seg_idx: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a position in ``seg_idx`` and a tile index for each column or row in range."""
        first, last = (
            np.clip(
                bound / tile_size[seg_idx], 0, tiles_per_axis[row_idx[seg_idx]] - 1
            ).astype(np.int64)
            for bound in (low, high)
        )
        return np.repeat(np.arange(len(seg_idx)), last - first + 1), expand_ranges(
            first, last - first + 1
        )

    west, east = np.minimum(ax, bx) - margin, np.maximum(ax, bx) + margin
    seg_idx, tile_x = expand_tile_ranges(
        np.arange(len(row_idx)), west + half_world, east + half_world
    )
    west, east = (
        column * tile_size[seg_idx] - half_world for column in (tile_x, tile_x + 1)
    )
    t_range = _clip_to_strip(
        (0, 1), ax[seg_idx], bx[seg_idx], west - margin[seg_idx], east + margin[seg_idx]
    )

    clipped_y = ay[seg_idx] + t_range * (by - ay)[seg_idx]
    north, south = (
        clipped_y.max(axis=0) + margin[seg_idx],
        clipped_y.min(axis=0) - margin[seg_idx],
    )
    strip_idx, tile_y = expand_tile_ranges(
        seg_idx, half_world - north, half_world - south
    )
    seg_idx, tile_x, west = seg_idx[strip_idx], tile_x[strip_idx], west[strip_idx]
    north, south = (
        half_world - tile_row * tile_size[seg_idx] for tile_row in (tile_y, tile_y + 1)
    )
    t_range = _clip_to_strip(
        t_range[:, strip_idx],
        ay[seg_idx],
        by[seg_idx],
        south - margin[seg_idx],
        north + margin[seg_idx],
    )

    x, y = (
        a[seg_idx] * (1 - t_range) + b[seg_idx] * t_range
        for a, b in ((ax, bx), (ay, by))
    )
    x, y = (
        np.rint(offset / tile_size[seg_idx] * EXTENT)
        for offset in (x - west, north - y)
    )
    visible_idx = np.flatnonzero(
        (t_range[0] < t_range[1]) & ((x[0] != x[1]) | (y[0] != y[1]))
    )
    group_keys = np.array([tile_y, tile_x, row_idx[seg_idx]], np.int32)
    visible_idx = visible_idx[np.lexsort(group_keys[:, visible_idx])]
    group_starts = np.flatnonzero(
        np.diff(group_keys[:, visible_idx], prepend=-1).any(axis=0)
    )
    segment_coords = (
        axis[end, visible_idx].astype(np.int64) for end in (0, 1) for axis in (x, y)
    )
    commands = encode_geometry_commands(
        *segment_coords, np.append(group_starts, len(visible_idx))
    )
    tile_y, tile_x, row_idx = group_keys[:, visible_idx[group_starts]]
    attributes = batch.drop_columns("geometry").take(row_idx)
    return pa.record_batch(
        [
            *attributes.columns,
            pa.array(tile_x),
            pa.array(tile_y),
            pa.array(commands, pa.binary()),
        ],
        [*attributes.column_names, "tile_x", "tile_y", "commands"],
    )


def _clip_to_strip(
    t_range: np.ndarray | tuple,
    a: np.ndarray,
    b: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Clip the parametric range of segment a-b to a strip. Parallel segments are left unchanged."""
    t_low, t_high = (np.array([low, high]) - a) / np.where(a == b, np.nan, b - a)
    t_enter, t_exit = t_range
    return np.array(
        [
            np.fmax(t_enter, np.fmin(t_low, t_high)),
            np.fmin(t_exit, np.fmax(t_low, t_high)),
        ]
    )
