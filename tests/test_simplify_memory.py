"""Check that simplification memory stays bounded as the number of long lines per batch grows."""

import numpy as np
import pyarrow as pa

from tests.costs import measure_peak_memory
from trailweave.kernels.arrays import Lines
from trailweave.kernels.simplify import SimplifyStage, cascade


def measure_simplify_memory(num_lines: int) -> int:
    x = np.tile(np.arange(1000.0), num_lines)
    sizes = []
    lines = Lines(x, np.abs(x - 500), 1000 * np.arange(num_lines + 1))
    batch = pa.record_batch(
        {"geometry": lines.to_arrow(), "stage": np.ones(num_lines, np.int32)}
    )
    size_arrays = (
        result["geometry"].value_lengths()
        for result in cascade([batch], [SimplifyStage(0, 1)], False)
    )
    peak_bytes = measure_peak_memory(
        lambda: sizes.extend(
            size for array in size_arrays for size in array.to_pylist()
        )
    )
    assert sizes == [3] * num_lines
    return peak_bytes


def test_peak_memory_does_not_scale_with_batch_vertex_count():
    assert measure_simplify_memory(1000) < 2 * measure_simplify_memory(100)
