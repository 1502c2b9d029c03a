"""Pack rows into distributed matrix blocks and unpack matrix products back into rows."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.mllib.linalg import DenseMatrix

from trailweave.kernels.arrays import list_array
from trailweave.llm.kernels.batches import Batches, to_totals_batch


def pack_blocks(batches: Batches, block_values: int) -> Batches:
    """Pack ``row, embedding`` records into row-major ``dimensions, rows, entries, sums`` blocks."""
    for batch in batches:
        lengths = batch["embedding"].value_lengths().to_numpy()
        for length in np.unique(lengths).tolist():
            same_length_rows = pa.table(batch.filter(lengths == length))
            for block in same_length_rows.to_batches(max(1, block_values // length)):
                entries = block["embedding"].flatten().to_numpy().reshape(-1, length)
                yield pa.record_batch(
                    {
                        "dimensions": pa.array([length], pa.int32()),
                        "rows": list_array([0, len(block)], block["row"]),
                        "entries": [entries.tobytes()],
                        "sums": [entries.sum(axis=0)],
                    }
                )


def centred_blocks(
    blocks: Iterable[tuple[int, int, bytes]], mean: np.ndarray
) -> Iterator[tuple[tuple[int, int], DenseMatrix]]:
    for row, column, entries in blocks:
        yield (row, column), dense(np.frombuffer(entries).reshape(-1, len(mean)) - mean)


def dense(values: np.ndarray) -> DenseMatrix:
    return DenseMatrix(*values.shape, values.ravel(order="F"))


def unpack_blocks(batches: Batches) -> Batches:
    """Explode ``rows, entries`` blocks into ``row, whitened`` records."""
    for batch in batches:
        for rows, entries in zip(batch["rows"], batch["entries"]):
            values = np.frombuffer(entries.as_py())
            offsets = np.arange(0, len(values) + 1, len(values) // len(rows))
            yield pa.record_batch(
                {"row": rows.values, "whitened": list_array(offsets, values)}
            )


def sum_products(batches: Batches, dimensions: int) -> Batches:
    """Prepend a 1 to each vector and sum this task's outer products as ``TOTALS_SCHEMA`` rows."""
    products = np.zeros((dimensions + 1,) * 2)
    for batch in batches:
        vectors = batch.column(0).flatten().to_numpy().reshape(len(batch), dimensions)
        augmented = np.pad(vectors, ((0, 0), (1, 0)), constant_values=1)
        products += augmented.T @ augmented
    yield to_totals_batch(products)
