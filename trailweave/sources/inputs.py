"""Read input tables from a source directory.

A source either holds each table as ``<name>.parquet`` (a file or directory) or is the output of a
job that published the table, with or without bucketing. In the latter case, append a partition
path, as in ``out/tile_x=3/tile_y=5``, to read only that partition.
"""

import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trailweave.session import run_concurrently
from trailweave.sources import files
from trailweave.sources.buckets import bucketed_table, read_buckets
from trailweave.sources.releases import Release
from trailweave.sources.schemas import SCHEMAS
from trailweave.sources.tables import TableSpec

_OUTPUT_AND_PARTITION = re.compile(r"(.*?)((?:/tile_[xy]=\d+)*)")


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from an input table or has the wrong type."""


def input_path(source: str, name: str, file_format: str = "parquet") -> str:
    return f"{source}/{name}.{file_format}"


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Validate column types against an input's declared schema and select the declared columns."""
    actual_types = dict(df.dtypes)
    expected_types = SCHEMAS[name]
    mismatches = [
        f"{column} should be {dtype} but is {actual_types.get(column, 'missing')}"
        for column, dtype in expected_types.items()
        if actual_types.get(column) != dtype
    ]
    if mismatches:
        raise SchemaMismatchError(f"{name}: {'; '.join(mismatches)}")
    return (
        df if list(actual_types) == list(expected_types) else df.select(*expected_types)
    )


def read_input(
    spark: SparkSession, source: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Read an input table in any self-describing file format.

    The stored schema is validated against the declared one. Passing the declared schema to the
    reader instead would silently fill missing columns with nulls.
    """
    if published := _published(spark, source, name):
        release, partitions = published
        if TableSpec(name) not in release:
            return conform_to_schema(read_buckets(release, name), name)
        return conform_to_schema(release.read(TableSpec(name), partitions), name)
    return conform_to_schema(
        spark.read.load(input_path(source, name, file_format), file_format), name
    )


def has_input(spark: SparkSession, source: str, name: str) -> bool:
    return bool(_published(spark, source, name)) or files.exists(
        spark, input_path(source, name)
    )


def read_inputs(spark: SparkSession, source: str, *names: str) -> list[DataFrame]:
    return run_concurrently(
        spark, *(partial(read_input, spark, source, name) for name in names)
    )


def fingerprint(spark: SparkSession, source: str, *names: str) -> str:
    """Return a short digest that changes when any of the input tables changes."""
    paths = (
        path for name in names for path in _resolve_input_paths(spark, source, name)
    )
    return files.fingerprint(spark, *paths)


def input_bytes(spark: SparkSession, source: str, name: str) -> int:
    return sum(
        files.get_size_bytes(spark, path)
        for path in _resolve_input_paths(spark, source, name)
    )


def _resolve_input_paths(spark: SparkSession, source: str, name: str) -> list[str]:
    if not (published := _published(spark, source, name)):
        return [input_path(source, name)]
    release, partitions = published
    return release.paths(
        TableSpec(name) if TableSpec(name) in release else bucketed_table(name),
        partitions,
    )


def _published(
    spark: SparkSession, source: str, name: str
) -> tuple[Release, list[str] | None] | None:
    """Return a table's release and the partitions selected by ``source``; None if unpublished."""
    output, partition = _OUTPUT_AND_PARTITION.fullmatch(source).groups()
    release = Release(spark, output)
    is_published = TableSpec(name) in release or bucketed_table(name) in release
    return (release, [partition[1:]] if partition else None) if is_published else None
