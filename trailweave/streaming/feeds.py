"""Streaming sources, sinks and query execution for the input tables."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from trailweave.settings import BATCH_BYTES
from trailweave.sources import files
from trailweave.sources.inputs import input_path, read_input
from trailweave.sources.releases import Draft, Release, amend
from trailweave.sources.schemas import SCHEMAS, to_ddl
from trailweave.sources.scratch import Snapshot, snapshot
from trailweave.sources.tables import TableSpec

# State grows unbounded without a watermark, so use RocksDB to keep it off the executor heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()
_WAIT_SECONDS = 1


def read_stream(
    spark: SparkSession, source: str, table_name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, limiting the bytes per micro-batch.

    The input directory may be empty. If it contains files, their schema is validated first.
    """
    path = input_path(source, table_name)
    if files.list_names(spark, path) or not files.exists(spark, path):
        read_input(spark, source, table_name)
    reader = spark.readStream.schema(to_ddl(SCHEMAS[table_name]))
    reader = reader.option("maxBytesPerTrigger", batch_bytes or BATCH_BYTES.of(spark))
    # Use a glob pattern so the path can be either a single file or a directory.
    return reader.parquet(input_path(source, f"{{{table_name}}}"))


def release_sink(
    stream: DataFrame,
    output: str,
    checkpoint_name: str,
    apply_batch: Callable[[Draft, DataFrame], object],
) -> DataStreamWriter:
    """Build a sink that publishes one release per batch. ``apply_batch`` must tolerate replays."""

    def publish_batch(batch_df: DataFrame, _: int) -> None:
        with amend(stream.sparkSession, output) as draft:
            apply_batch(draft, batch_df)

    return _batch_sink(stream, output, checkpoint_name, publish_batch)


def idempotent_release_sink(
    stream: DataFrame,
    output: str,
    checkpoint_name: str,
    apply_batch: Callable[[Draft, Snapshot], object],
) -> DataStreamWriter:
    """Like ``release_sink``, but record the batch ID in the release and skip replayed batches."""
    batch_id_key = f"{checkpoint_name}_batch"

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Skipped batches must still be materialized so the query can commit its state.
        batch_snapshot = snapshot(batch_df)
        with amend(stream.sparkSession, output) as draft:
            if batch_snapshot.rows and batch_id > draft.facts.get(batch_id_key, -1):
                apply_batch(draft, batch_snapshot)
                draft.facts[batch_id_key] = batch_id

    return _batch_sink(stream, output, checkpoint_name, publish_batch)


def upsert_sink(stream: DataFrame, output: str, table: TableSpec) -> DataStreamWriter:
    """Build a sink that upserts a stream's changed rows into a published table."""

    def upsert_batch(draft: Draft, batch_df: DataFrame) -> None:
        changes = snapshot(batch_df)
        draft.replace(table, changes, changes.frame)

    return release_sink(stream, output, table.name, upsert_batch).outputMode("update")


def read_published_rows(
    spark: SparkSession, output: str, table: TableSpec, schema: StructType | str
) -> DataFrame:
    """Return a stream's published rows, or an empty DataFrame before its first batch."""
    release = Release(spark, output)
    return (
        release.read(table) if table in release else spark.createDataFrame([], schema)
    )


def run(
    spark: SparkSession, *writers: DataStreamWriter, interval: str | None = None
) -> None:
    """Run streaming queries concurrently until each has processed all available data.

    With a trigger ``interval`` such as "30 seconds", keep polling for new files instead, until
    any query is stopped or fails.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    should_stop = any if interval else all
    queries = []
    try:
        with _QUERY_START_LOCK, _temporary_conf_defaults(spark, _STATE_STORE_DEFAULTS):
            for writer in writers:
                queries.append(writer.trigger(**trigger).start())
        while not should_stop(
            [query.awaitTermination(_WAIT_SECONDS) for query in queries]
        ):
            continue
    finally:
        for query in queries:
            query.stop()


def _batch_sink(
    stream: DataFrame,
    output: str,
    checkpoint_name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    writer = stream.writeStream.foreachBatch(process_batch)
    return writer.option(
        "checkpointLocation", f"{output}/checkpoints/{checkpoint_name}"
    )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset Spark configs. Queries retain their startup values."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
