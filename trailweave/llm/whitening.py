"""PCA whitening of embeddings, producing uncorrelated components with unit variance.

The centred rows form a tall MLlib ``BlockMatrix`` A. The eigenvectors of the scatter matrix
``A.T @ A`` are computed on the driver, and multiplying A by the whitening matrix projects the rows.

``BlockMatrix.multiply`` partitions its work by the blocks of the *result*, and the scatter matrix
is a single block, so one task would receive all of A. To avoid this, A's blocks are staggered over
several block columns, so that each product has a square grid of result blocks and each block of A
contributes to exactly one of them.

Input tables have ``vec_id`` and ``embedding`` columns. A row is dropped if either is null, or if
its vector is empty or contains a null or non-finite entry. Duplicate rows are all counted. Other
columns are ignored unless listed in ``carried``. Vectors of different lengths are rejected because
their covariance is undefined.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate
from operator import add
from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructType

from trailweave.functions.sql import literal, literals, aliased_columns, struct
from trailweave.llm.corpus import sum_partition_arrays
from trailweave.llm.kernels import matrix_blocks
from trailweave.llm.vectors import select_finite_vectors
from trailweave.sources.scratch import snapshot_to_parquet

# Every entry is boxed when sent to the JVM, so larger blocks increase GC pressure.
BLOCK_VALUES = 1 << 15
TASK_BLOCKS = 64
# Multiplication collects block indices on the driver, so larger matrices are processed in panels.
PANEL_BLOCKS = 1 << 18

_VECTOR_TYPE = ArrayType(DoubleType())
# Number of low bits that ``monotonically_increasing_id`` uses for the row index within a partition.
_COUNTER_BITS = 33


class RowBlocks(NamedTuple):
    """A materialized table of numbered blocks, each with up to ``height`` rows."""

    table: DataFrame
    count: int
    height: int
    rows: int
    mean: np.ndarray


class WhiteningModel(NamedTuple):
    """A fitted whitening transform, applied as ``(x - mean) @ matrix``.

    Each column is an eigenvector divided by the square root of its variance. Columns are sorted by
    descending variance, and their largest-magnitude entry is positive. A constant component cannot
    be scaled to unit variance, so its variance and its column are zero.
    """

    mean: np.ndarray
    matrix: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1)


def whiten(
    embeddings: DataFrame, components: int | None = None, carried: Sequence[str] = ()
) -> tuple[DataFrame, WhiteningModel]:
    """Fit a model on all rows and project them. Empty input yields no rows and no components."""
    blocks = build_row_blocks(embeddings, carried)
    model = fit_whitening(blocks, components)
    return project(blocks, model), model


def build_row_blocks(
    embeddings: DataFrame, carried: Sequence[str] = (), block_values: int = BLOCK_VALUES
) -> RowBlocks:
    """Materialize the rows in blocks of at most ``block_values`` entries, without a shuffle."""
    row_expr = f"{struct('vec_id', *carried)} AS row"
    vectors = select_finite_vectors(embeddings, *carried).selectExpr(
        row_expr, "embedding"
    )
    rows_type = ArrayType(vectors.schema["row"].dataType)
    schema = StructType().add("dimensions", "integer").add("rows", rows_type)
    packed = vectors.where("size(embedding) > 0").mapInArrow(
        partial(matrix_blocks.pack_blocks, block_values=block_values),
        schema.add("entries", "binary").add("sums", _VECTOR_TYPE),
    )
    materialized = snapshot_to_parquet(
        packed.selectExpr("*", "monotonically_increasing_id() AS piece"),
        shortest="min(dimensions)",
        longest="max(dimensions)",
        height="coalesce(max(size(rows)), 0)",
        vectors="coalesce(sum(size(rows)), 0)",
    )
    metrics = materialized.measures
    if metrics["shortest"] != metrics["longest"]:
        raise ValueError(
            "vectors have from {shortest} to {longest} entries".format(**metrics)
        )
    sums = (
        materialized.frame.selectExpr("posexplode(sums)")
        .groupBy("pos")
        .sum("col")
        .collect()
    )
    mean = np.array([total / metrics["vectors"] for _, total in sorted(sums)])
    numbered = _with_block_numbers(materialized.frame)
    return RowBlocks(
        numbered, materialized.rows, metrics["height"], metrics["vectors"], mean
    )


def fit_whitening(blocks: RowBlocks, components: int | None = None) -> WhiteningModel:
    """Fit the top ``components`` (default: all) using the population covariance of all rows."""
    if not blocks.rows:
        return WhiteningModel(blocks.mean, np.empty((0, 0)), np.empty(0), 0.0)
    covariance = (
        sum(panel.scatter() for panel in _iter_panels(blocks, blocks.mean))
        / blocks.rows
    )
    variances, eigenvectors = np.linalg.eigh(covariance)
    variances = variances[::-1][:components]
    eigenvectors = eigenvectors[:, ::-1][:, :components]
    signs = np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), np.arange(len(variances))]
    )

    # Treat variances within the rounding error of the decomposition and the centring as zero.
    tolerance = 8 * len(covariance) * np.finfo(float).eps
    has_variance = (
        variances
        > tolerance * variances[0] + (tolerance * np.abs(blocks.mean).max()) ** 2
    )
    scales = has_variance * signs / np.sqrt(np.where(has_variance, variances, 1))
    variances = np.where(has_variance, variances, 0.0)
    return WhiteningModel(
        blocks.mean, eigenvectors * scales, variances, float(covariance.trace())
    )


def project(blocks: RowBlocks, model: WhiteningModel) -> DataFrame:
    """Return ``vec_id``, the ``carried`` columns and ``whitened`` for training or unseen rows."""
    if blocks.rows and len(blocks.mean) != len(model.mean):
        raise ValueError(f"the model is for vectors of {len(model.mean)} entries")
    spark = blocks.table.sparkSession
    panel_products = [
        panel.times(model.matrix) for panel in _iter_panels(blocks, model.mean)
    ]
    product = spark.createDataFrame(
        spark.sparkContext.union(panel_products) if panel_products else [],
        "block bigint, entries binary",
    )
    joined = (
        blocks.table.select("block", "rows")
        .join(product, "block")
        .select("rows", "entries")
    )
    schema = (
        StructType()
        .add("row", joined.schema[0].dataType.elementType)
        .add("whitened", _VECTOR_TYPE)
    )
    return joined.mapInArrow(matrix_blocks.unpack_blocks, schema).select(
        "row.*", "whitened"
    )


def identity_error(projected: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the rows' covariance and the identity.

    Zero-variance components are compared against zero instead.
    """
    num_components = len(model.variances)
    vectors = projected.select("whitened")
    products = sum_partition_arrays(
        vectors, matrix_blocks.sum_products, (num_components + 1,) * 2, num_components
    )
    moments = products / (products[0, 0] or 1)
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    return float(np.abs(covariance - np.diag(model.variances > 0)).max(initial=0))


def build_component_report(projected: DataFrame, model: WhiteningModel) -> DataFrame:
    """Return ``whitened, explained, identity_error`` per vector and 1-based ``component``."""
    materialized = snapshot_to_parquet(projected).frame
    explained_expr = (
        f"CAST(array({literals(model.explained.tolist())}) AS array<double>)"
    )
    return materialized.selectExpr(
        "* EXCEPT (whitened)", "posexplode(whitened)"
    ).selectExpr(
        "* EXCEPT (pos, col)",
        "pos + 1 AS component",
        "col AS whitened",
        f"{explained_expr}[pos] AS explained",
        f"{literal(identity_error(materialized, model))} AS identity_error",
    )


class _Panel(NamedTuple):
    """A slice of ``count`` blocks starting at ``first``, multiplied in ``side * side`` tasks."""

    blocks: RowBlocks
    mean: np.ndarray
    first: int
    count: int
    side: int

    def scatter(self) -> np.ndarray:
        """Compute the panel's scatter matrix.

        Block i contributes to the result block indexed by the last two base-``side`` digits of i.
        """
        left = self._matrix("block", f"block % {self.side}", self.count)
        right = self._matrix(
            "block", f"block div {self.side} % {self.side}", self.count
        )
        partial_sums = left.transpose().multiply(right).blocks
        return partial_sums.map(lambda block: block[1].toArray()).treeReduce(add)

    def times(self, matrix: np.ndarray) -> RDD:
        """Multiply the centred panel by ``matrix`` and return ``block, entries`` pairs.

        The blocks are laid out in row-major order, with ``matrix`` repeated on a block diagonal.
        """
        first, side = self.first, self.side
        left = self._matrix(
            f"block div {side}", f"block % {side}", math.ceil(self.count / side)
        )
        factor = matrix_blocks.dense(matrix)
        indices = self.blocks.table.sparkSession.sparkContext.range(side, numSlices=1)
        diagonal_blocks = indices.map(lambda i: ((i, i), factor))
        diagonal = BlockMatrix(
            diagonal_blocks, *matrix.shape, *(side * size for size in matrix.shape)
        )
        return left.multiply(diagonal).blocks.map(
            lambda block: (
                first + block[0][0] * side + block[0][1],
                block[1].toArray().tobytes(),
            )
        )

    def _matrix(self, row: str, column: str, num_row_blocks: int) -> BlockMatrix:
        reindexed = self.blocks.table.selectExpr(
            f"block - {self.first} AS block", "entries"
        )
        panel_blocks = reindexed.where(f"block >= 0 AND block < {self.count}")
        centre = partial(matrix_blocks.centred_blocks, mean=self.mean)
        centred = panel_blocks.selectExpr(row, column, "entries").rdd.mapPartitions(
            centre
        )
        # Multiplication parallelism follows the operand with more partitions, including empty ones.
        if (missing_partitions := self.side**2 - centred.getNumPartitions()) > 0:
            centred = centred.union(centred.context.parallelize([], missing_partitions))
        height, width = self.blocks.height, len(self.mean)
        return BlockMatrix(
            centred, height, width, num_row_blocks * height, self.side * width
        )


def _iter_panels(blocks: RowBlocks, mean: np.ndarray) -> Iterator[_Panel]:
    for first in range(0, blocks.count, PANEL_BLOCKS):
        num_blocks = min(PANEL_BLOCKS, blocks.count - first)
        yield _Panel(
            blocks,
            mean,
            first,
            num_blocks,
            math.ceil(math.sqrt(num_blocks / TASK_BLOCKS)),
        )


def _with_block_numbers(pieces: DataFrame) -> DataFrame:
    """Assign consecutive block numbers using the block count of each written partition."""
    partition_expr = f"int(shiftright(piece, {_COUNTER_BITS}))"
    counts = dict(
        pieces.groupBy(*aliased_columns(writer=partition_expr)).count().collect()
    )
    offsets = accumulate(
        (counts.get(i, 0) for i in range(max(counts, default=0))), initial=0
    )
    block_expr = (
        f"array({literals(offsets)})[{partition_expr}] + piece % {2**_COUNTER_BITS}"
    )
    return pieces.selectExpr(f"{block_expr} AS block", "rows", "entries")
