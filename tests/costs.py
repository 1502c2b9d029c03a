"""Helpers for measuring shuffle size, bytes written and peak memory usage."""

import tracemalloc
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from pathlib import Path

from pyspark.sql import SparkSession


def measure_shuffle_bytes(spark: SparkSession, func: Callable[[], object]) -> int:
    """Return the total size of the shuffle files a local session writes while ``func`` runs."""
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(root) for root in disk_manager.localDirsString()]
    file_sizes = {}

    def record_file_sizes() -> None:
        for path in (
            file for root in local_dirs for file in root.glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                file_sizes[path] = file_sizes.get(path) or path.stat().st_size

    record_file_sizes()
    bytes_before = sum(file_sizes.values())
    # Spark may delete shuffle files as soon as they have been read, so poll while func runs.
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(func)
        while not wait([future], timeout=0.1).done:
            record_file_sizes()
    future.result()
    record_file_sizes()
    return sum(file_sizes.values()) - bytes_before


def measure_written_bytes(spark: SparkSession, func: Callable[[], object]) -> int:
    """Return the bytes a local session writes to tables and checkpoints while ``func`` runs."""
    get_fs_statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics

    def get_bytes_written() -> int:
        return sum(stats.getBytesWritten() for stats in get_fs_statistics())

    bytes_before = get_bytes_written()
    func()
    return get_bytes_written() - bytes_before


def get_parquet_bytes(dirs: Iterable[str]) -> int:
    """Return the total size of the Parquet files under the given local directories."""
    return sum(
        file.stat().st_size for root in dirs for file in Path(root).rglob("*.parquet")
    )


def measure_peak_memory(func: Callable[[], object]) -> int:
    """Return the peak bytes allocated to Python objects and NumPy arrays while ``func`` runs."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
