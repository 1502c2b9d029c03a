"""Utilities for small metadata files on any Hadoop-compatible file system."""

import hashlib
import json
from collections.abc import Iterable
from itertools import accumulate
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Parquet compression codec. Coordinates rarely repeat, so Snappy compresses them poorly.
COMPRESSION = "zstd"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_entry_sizes(
    spark: SparkSession, directory: str, names: Iterable[str]
) -> dict[str, int]:
    """Return the size in bytes of each named directory entry. Intended for a few entries only."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    return {
        name: fs.getContentSummary(hadoop_path.suffix(f"/{name}")).getLength()
        for name in names
    }


def input_size_exceeds(df: DataFrame, max_bytes: int) -> bool:
    """Return whether the total size of a DataFrame's input files exceeds ``max_bytes``."""
    sizes = (get_size_bytes(df.sparkSession, unquote(uri)) for uri in df.inputFiles())
    return any(total > max_bytes for total in accumulate(sizes))


def partition_sizes(
    spark: SparkSession, table_path: str, partition_expr: str
) -> dict[str, int]:
    """Return the total bytes for each value of an expression over a table's partition columns."""
    file_sizes = spark.read.load(table_path, "binaryFile").selectExpr(
        f"{partition_expr} AS name", "length"
    )
    return dict(file_sizes.groupBy("name").sum("length").collect())


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """List the non-hidden entries of a small directory; return an empty list if it is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    names = (status.getPath().getName() for status in statuses)
    return sorted(name for name in names if not name.startswith(("_", ".")))


def list_partitions(spark: SparkSession, directory: str, depth: int) -> list[str]:
    """List partition paths at a depth, such as ``zoom=9/region=4``. Depth 0 returns ``['']``."""
    if not depth:
        return [""]
    return [
        f"{name}/{subpath}".rstrip("/")
        for name in list_names(spark, directory)
        for subpath in list_partitions(spark, f"{directory}/{name}", depth - 1)
    ]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Normalize a path to its fully qualified form."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_json(spark: SparkSession, path: str) -> dict:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, content: dict) -> None:
    """Create a JSON file atomically. The path must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/_{uuid4().hex}.pending"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content, indent=1).encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"another writer has already created {path}")


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. The destination must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if exists(spark, new_path) or not fs.rename(
        hadoop_path, _resolve_hadoop_path(spark, new_path)[1]
    ):
        raise FileExistsError(f"cannot rename {path} to {new_path}")


def create_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a randomly named directory that is deleted when Spark exits."""
    directory = f"{parent}/temporary-{uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return directory


def remove_unpublished_folder(spark: SparkSession, directory: str) -> None:
    """Recursively delete a randomly named directory that this run wrote but never published."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    fs.delete(hadoop_path, True)


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a short digest of the paths, their modification times and their sizes."""
    file_stats = []
    for path in paths:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        mtime = fs.getFileStatus(hadoop_path).getModificationTime()
        file_stats.append((hadoop_path.toString(), mtime, get_size_bytes(spark, path)))
    return hashlib.sha256(repr(file_stats).encode()).hexdigest()[:16]


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
