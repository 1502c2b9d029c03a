"""Bucket an extract to speed up repeated imports."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trailweave.plans.extract.imports import EXTRACT_TABLES, way_geometry
from trailweave.session import run_concurrently
from trailweave.sources import inputs
from trailweave.sources.buckets import write_buckets
from trailweave.sources.releases import Release, publish

_BUCKET_BYTES = 128 * 1024 * 1024
# The largest power of two within Spark's limit of 100,000 buckets per table.
_MAX_BUCKETS = 2**16
_BUCKETED_FROM_KEY = "bucketed_from"


def bucketed_way_geometry(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish an extract bucketed by id, and assemble way geometries without shuffling the nodes.

    The node table is by far the largest, and every import joins it. Import jobs that use ``output``
    as their source shuffle only the ways' node ids for that join. Bucketing is skipped if the
    source has not changed.
    """
    return way_geometry(spark, bucket_extract(spark, source, output))


def bucket_extract(spark: SparkSession, source: str, output: str | None = None) -> str:
    """Publish bucketed extract tables unless they are up to date, and return the output folder."""
    table_names = [
        name for name in EXTRACT_TABLES if inputs.has_input(spark, source, name)
    ]
    source_fingerprint = inputs.fingerprint(spark, source, *table_names)
    if (
        output
        and Release(spark, output).facts.get(_BUCKETED_FROM_KEY) == source_fingerprint
    ):
        return output

    def write_table(name: str) -> None:
        min_buckets = inputs.input_bytes(spark, source, name) / _BUCKET_BYTES
        num_buckets = 2 ** math.ceil(
            math.log2(max(min_buckets, spark.sparkContext.defaultParallelism))
        )
        write_buckets(
            draft,
            name,
            inputs.read_input(spark, source, name),
            min(num_buckets, _MAX_BUCKETS),
        )

    with publish(spark, output) as draft:
        run_concurrently(spark, *(partial(write_table, name) for name in table_names))
        draft.facts[_BUCKETED_FROM_KEY] = source_fingerprint
    return draft.folder
