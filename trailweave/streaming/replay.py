"""Replay a single-file feed in micro-batches. Spark would otherwise read it as one batch."""

import math

from pyspark.sql import DataFrame, SparkSession

from trailweave.settings import BATCH_BYTES
from trailweave.sources import files
from trailweave.sources.inputs import input_path, read_input
from trailweave.streaming.feeds import read_stream

DEFAULT_BATCHES = 3

_MAX_BATCH_BYTES = 128 * 1024 * 1024


def replay_feed(
    spark: SparkSession, source: str, feed_name: str, batches: int, staging_dir: str
) -> DataFrame:
    """Range-partition a recorded feed by arrival time and read the staged files as a stream.

    Produces approximately ``batches`` micro-batches, or more if they would exceed the byte limit.
    A source file that changed since the last run is staged again; consumers tolerate duplicates.
    """
    feed_path = input_path(source, feed_name)
    staged_path = input_path(staging_dir, feed_name)
    marker_path = (
        f"{staging_dir}/{feed_name}-{files.fingerprint(spark, feed_path)}.json"
    )
    if not files.exists(spark, marker_path):
        num_partitions = batches * math.ceil(
            files.get_size_bytes(spark, feed_path) / batches / _MAX_BATCH_BYTES
        )
        events = read_input(spark, source, feed_name).repartitionByRange(
            num_partitions, "received_at", "seq"
        )
        events.write.parquet(staged_path, mode="append")
        files.create_json(spark, marker_path, {"deliveries": num_partitions})
    batch_bytes = math.ceil(files.get_size_bytes(spark, staged_path) / batches)
    return read_stream(
        spark, staging_dir, feed_name, min(batch_bytes, BATCH_BYTES.of(spark))
    )
