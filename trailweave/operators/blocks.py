"""Range partitioning into evenly sized blocks, regardless of key skew."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailweave.functions.sql import aliased_columns, struct
from trailweave.settings import BLOCK_ROWS
from trailweave.sources.scratch import snapshot

# Blocks with fewer rows do not justify the overhead of a separate task.
_MIN_BLOCK_ROWS = 4_000


def count_blocks(spark: SparkSession, num_rows: int, use_all_cores: bool) -> int:
    """Return how many blocks to split ``num_rows`` rows into so that each fits in task memory.

    Set ``use_all_cores`` on the first pass. Later passes benefit from fewer block boundaries.
    """
    cores = spark.sparkContext.defaultParallelism if use_all_cores else 1
    return max(
        1,
        math.ceil(num_rows / BLOCK_ROWS.of(spark)),
        min(cores, num_rows // _MIN_BLOCK_ROWS),
    )


def partition_by_range(
    df: DataFrame, num_partitions: int, *sort_exprs: str
) -> DataFrame:
    """Range-partition rows evenly by ``sort_exprs``, so dense regions get narrower ranges."""
    return df.repartitionByRange(num_partitions, *map(F.expr, sort_exprs))


def partition_by_weighted_range(
    df: DataFrame, num_partitions: int, extra_weight: str, *sort_exprs: str
) -> DataFrame:
    """Like ``partition_by_range``, but count each row as ``extra_weight`` additional rows.

    Range boundaries come from a row sample, so each row is shuffled with that many empty padding
    rows. The output is sorted within partitions.
    """
    sort_fields = (
        f"{expression} AS place_{i}" for i, expression in enumerate(sort_exprs)
    )
    exploded = df.selectExpr("*", f"{struct(*sort_fields)} AS place").selectExpr(
        "*", f"explode(sequence(0, {extra_weight})) AS copy"
    )
    padded = exploded.selectExpr(
        "place", f"IF(copy = 0, {struct(*df.columns)}, NULL) AS row"
    )
    partitioned = partition_by_range(
        padded, num_partitions, "place"
    ).sortWithinPartitions("place.place_0", "place")
    # Drop the padding with a generator, because a filter would be pushed below the shuffle.
    return partitioned.selectExpr("inline(IF(row IS NULL, NULL, array(row)))")


def with_previous(
    df: DataFrame, key: str, order_column: str, value_expr: str
) -> DataFrame:
    """Add ``previous``, the lag of a value per key, without sending all of a key's rows to one task.

    Rows are range-partitioned by ``key`` and ``order_column``. Each partition gets a copy of the
    previous partition's last row, which is the only outside row its window needs.
    """
    partitioned = df.repartitionByRange(key, order_column).selectExpr(
        "*", "spark_partition_id() AS part"
    )
    partitioned = snapshot(partitioned).frame
    boundary_rows = (
        partitioned.groupBy("part")
        .agg(
            *aliased_columns(
                last=f"max_by({struct(*df.columns)}, {struct(key, order_column)})"
            )
        )
        .selectExpr("last.*", "part + 1", "true")
    )
    lag_expr = f"lag({value_expr}) OVER (PARTITION BY part, {key} ORDER BY {order_column}) AS previous"
    combined = partitioned.selectExpr("*", "false AS is_copy").union(boundary_rows)
    return (
        combined.selectExpr("*", lag_expr).where("NOT is_copy").drop("part", "is_copy")
    )
