"""Quadtree cell aggregation over items sorted in Z-order."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# The aggregate function applied to each column within a cell.
AGGREGATIONS = {
    "feature_count": "sum",
    "vertex_count": "sum",
    "release_no": "max",
    "xmin": "min",
    "ymin": "min",
    "xmax": "max",
    "ymax": "max",
}

_REDUCERS = {"sum": np.add, "min": np.minimum, "max": np.maximum}


def sum_cells(
    batches: Iterable[pa.RecordBatch], max_vertices: int, deepest: int
) -> Iterator[pa.RecordBatch]:
    """Yield per-batch partial ``AGGREGATIONS`` for every cell whose parent may need to split.

    An item's ``x, y`` are tile coordinates at the ``deepest`` zoom, and it contributes to cells
    down to its ``depth``. Only cells containing a batch's first or last item can span batches. All
    others are pruned locally, so the output has only slightly more cells than the final tree.
    """
    for batch in batches:
        columns = {name: batch[name].to_numpy() for name in batch.column_names}
        active_rows = np.arange(batch.num_rows)
        for depth in range(deepest + 1):
            if not len(active_rows):
                break
            cell_keys = [
                columns["zoom"][active_rows],
                *(columns[axis][active_rows] >> deepest - depth for axis in "xy"),
            ]
            starts = np.flatnonzero(np.diff(cell_keys, prepend=-1).any(axis=0))
            sizes = np.diff(starts, append=len(active_rows))
            aggregates = {
                name: _REDUCERS[AGGREGATIONS[name]].reduceat(
                    columns[name][active_rows], starts
                )
                for name in AGGREGATIONS
            }
            zoom, x, y = (values[starts] for values in cell_keys)
            key_columns = {
                "zoom": zoom,
                "region_zoom": np.full_like(x, depth),
                "tile_x": x,
                "tile_y": y,
            }
            yield pa.record_batch(key_columns | aggregates)

            needs_split = (aggregates["feature_count"] > 1) & (
                aggregates["vertex_count"] > max_vertices
            )
            may_span_batches = (active_rows[starts] == 0) | (
                active_rows[starts + sizes - 1] == batch.num_rows - 1
            )
            active_rows = active_rows[
                np.repeat(needs_split | may_span_batches, sizes)
                & (columns["depth"][active_rows] > depth)
            ]
