"""Check that a graph search within a block uses little more memory than the block's columns."""

import numpy as np
import pyarrow as pa

from tests.costs import measure_peak_memory
from trailweave.kernels.graphs import propagate_labels


def test_propagates_many_labels_without_per_edge_objects():
    def make_nodes(x: np.ndarray) -> pa.Array:
        return pa.StructArray.from_arrays(
            [x.astype(float), np.zeros(len(x))], ["x", "y"]
        )

    ids = np.arange(20_000)
    ones = np.ones(20_000)
    results = []
    block = pa.table(
        {
            "source": make_nodes(ids + 1),
            "target": make_nodes(ids),
            "cost": ones,
            "source_distance": 2.5 * ones,
        }
        | {
            "source_is_kept": ones > 0,
            "target_is_kept": ones > 0,
            "block": ones.astype(np.int32),
        }
    )
    seeds = pa.table({"node": make_nodes(ids), "label": ids, "distance": 0 * ones})
    propagate_labels(block[:1], seeds[:1], False)
    assert measure_peak_memory(
        lambda: results.append(propagate_labels(block, seeds, False))
    ) < 250 * len(ids)
    assert {
        (row["node"]["x"], row["label"], row["distance"])
        for row in results[0].to_pylist()
    } == {
        (label + step, label, step)
        for label in ids.tolist()
        for step in range(3)
        if 0 < label + step <= len(ids)
    }
