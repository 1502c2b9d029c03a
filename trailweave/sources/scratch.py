"""Intermediate results, stored in the shared checkpoint directory to survive executor loss."""

import tempfile
from dataclasses import dataclass, field, replace
from pathlib import Path
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession

from trailweave.functions.sql import aliased_columns
from trailweave.settings import BROADCAST_BYTES
from trailweave.sources import files

_BYTES_PER_VALUE = 16


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave that unset. It gets a new folder that lasts as long as it does.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        local_temp_dir = Path(tempfile.gettempdir()).as_uri()
        context.setCheckpointDir(
            configured_dir or files.create_temporary_folder(spark, local_temp_dir)
        )
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid4().hex}"


@dataclass(frozen=True)
class KeySet:
    """Join keys, with measured upper bounds on their row count and string size in bytes.

    Spark cannot tell at planning time that a batch has few keys, and would shuffle the large side
    of the join before finding out.
    """

    frame: DataFrame
    count: int
    text_bytes: int = 0

    @property
    def is_small(self) -> bool:
        estimated_bytes = (
            self.count * len(self.frame.columns) * _BYTES_PER_VALUE + self.text_bytes
        )
        return estimated_bytes <= BROADCAST_BYTES.of(self.frame.sparkSession)

    def join_side(self) -> DataFrame:
        """Return the keys hinted for a broadcast join if small enough, else a sort-merge join."""
        if self.is_small:
            return self.frame.hint("broadcast")
        # AQE splits a skewed partition only if no aggregate feeds the join directly.
        return self.frame.distinct().hint("rebalance").hint("merge")


@dataclass(frozen=True)
class Snapshot:
    """A materialized DataFrame and the metrics observed while computing it."""

    frame: DataFrame
    measures: dict[str, Any]
    distinct_values: dict[str, list] = field(default_factory=dict)
    own_folder: str | None = None

    @property
    def rows(self) -> int:
        return self.measures["row_count"]

    def where(self, condition: str) -> "Snapshot":
        """Filter the rows. The metrics are not recomputed, so they become upper bounds."""
        return Snapshot(self.frame.where(condition), self.measures)

    def keys(self, *columns: str) -> DataFrame:
        """Select scalar columns as join keys, broadcast if they are small enough."""
        return self.key_set(*columns).join_side()

    def key_set(self, *columns: str) -> KeySet:
        """Build a ``KeySet`` from scalar columns, for filtering a larger table."""
        text_bytes = sum(
            self.measures.get(f"bytes_of_{column}") or 0 for column in columns
        )
        return KeySet(self.frame.selectExpr(*columns), self.rows, text_bytes)

    def succeeded_by(self, frame: DataFrame, **measures: str) -> "Snapshot":
        """Store the next iteration with ``snapshot_to_parquet`` and delete this snapshot's files."""
        next_snapshot = snapshot_to_parquet(frame, **measures)
        if self.own_folder:
            files.remove_unpublished_folder(frame.sparkSession, self.own_folder)
        return next_snapshot


def snapshot(frame: DataFrame, *listed: str, **measures: str) -> Snapshot:
    """Checkpoint a DataFrame, computing its row count and other metrics in the same pass.

    Also collects the distinct values of the ``listed`` expressions, which must be low-cardinality.
    """
    get_scratch_dir(frame.sparkSession)
    distinct_aggs = {
        f"values_{index}": f"collect_set({expr})" for index, expr in enumerate(listed)
    }
    observed_df, observation = _observe_metrics(frame, measures | distinct_aggs)
    checkpointed_df = observed_df.checkpoint()
    metrics = observation.get
    return Snapshot(
        checkpointed_df,
        metrics,
        {expr: metrics[name] for expr, name in zip(listed, distinct_aggs)},
    )


def snapshot_to_parquet(frame: DataFrame, **measures: str) -> Snapshot:
    """Like ``snapshot``, but backed by a temporary Parquet table that is deleted when Spark exits.

    Iterative joins need this. A checkpoint inherits the size estimate of its plan, which grows
    without bound across iterations, while a table reports its true size.
    """
    folder = files.create_temporary_folder(
        frame.sparkSession, get_scratch_dir(frame.sparkSession)
    )
    return replace(
        write_with_metrics(frame, f"{folder}/rows", **measures), own_folder=folder
    )


def write_with_metrics(frame: DataFrame, path: str, **measures: str) -> Snapshot:
    """Write a new Parquet table, collecting the same metrics as ``snapshot``."""
    observed_df, observation = _observe_metrics(frame, measures)
    observed_df.write.parquet(path, compression=files.COMPRESSION)
    return Snapshot(
        frame.sparkSession.read.schema(frame.schema).parquet(path), observation.get
    )


def _observe_metrics(
    frame: DataFrame, measures: dict[str, str]
) -> tuple[DataFrame, Observation]:
    text_size_aggs = {
        f"bytes_of_{column}": f"sum(octet_length({column}))"
        for column, data_type in frame.dtypes
        if data_type == "string"
    }
    observation = Observation()
    aggregates = aliased_columns(row_count="count(1)", **text_size_aggs, **measures)
    return frame.observe(observation, *aggregates), observation
