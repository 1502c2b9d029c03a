"""Helpers for normalizing a documents table and running Arrow kernels over it."""

from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from trailweave.llm.kernels.batches import TOTALS_SCHEMA, Batches
from trailweave.sources.scratch import Snapshot

BATCH_BYTES = 2 * 1024 * 1024

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to ``BATCH_BYTES``, unless a limit is already set.

    The kernels process about a megabyte at a time, so larger batches only waste memory.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def drop_null_ids(documents: DataFrame) -> DataFrame:
    return documents.where("doc_id IS NOT NULL")


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and UTF-8 encoded ``text``. Drops null ids and treats null text as empty."""
    return drop_null_ids(documents).selectExpr(
        "bigint(doc_id) AS doc_id", "binary(coalesce(text, '')) AS text"
    )


def exclude_ids(documents: DataFrame, excluded: Snapshot) -> DataFrame:
    """Anti-join documents against the ``excluded`` ids. No text is shuffled if that set is small."""
    ids = excluded.keys("doc_id")
    return drop_null_ids(documents).join(
        ids, documents["doc_id"] == ids["doc_id"], "left_anti"
    )


def map_batches(
    df: DataFrame, kernel: Callable[..., Batches], schema: pa.Schema, *args: Any
) -> DataFrame:
    """Run ``kernel(batches, *args)`` on each partition."""
    return df.mapInArrow(
        lambda batches: kernel(batches, *args), from_arrow_schema(schema)
    )


def map_groups(
    df: DataFrame,
    key: str,
    kernel: Callable[..., pa.Table],
    schema: pa.Schema,
    *args: Any
) -> DataFrame:
    """Group by ``key`` and run ``kernel(table, *args)`` per group. Group sizes must be bounded."""
    groups = repartition_for_compute(df, key).groupBy(key)
    return groups.applyInArrow(
        lambda group: kernel(group, *args), from_arrow_schema(schema)
    )


def sum_partition_arrays(
    df: DataFrame, kernel: Callable[..., Batches], shape: tuple[int, ...], *args: Any
) -> np.ndarray:
    """Sum the fixed-shape arrays that ``kernel`` emits per partition via ``to_totals_batch``."""
    result = np.zeros(shape)
    partial_sums = map_batches(df, kernel, TOTALS_SCHEMA, *args)
    for index, value in partial_sums.groupBy("cell").sum("value").collect():
        result.flat[index] = value
    return result


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition for a stage that is compute-heavy relative to its input size.

    The explicit partition count stops adaptive query execution from coalescing small partitions.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
