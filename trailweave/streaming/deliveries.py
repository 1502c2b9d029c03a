"""Streaming deduplication that emits each event once, however late or often it is delivered.

Late events are always accepted, so there is no watermark for evicting state. Spark's built-in
deduplication would keep a state row for every event ever seen. Sequence numbers are nearly
contiguous, so one bitmap per range of 16,384 numbers holds the same information in far less state.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from trailweave.kernels.bitmaps import RANGE_BITS, drop_seen

_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``seq``, for a query in append mode."""
    # Serialize the payload as JSON, since pandas would convert nulls to NaN and longs to floats.
    payload_df = events.drop("seq")
    serialized_df = events.select(
        F.shiftright("seq", RANGE_BITS).alias("seq_range"),
        "seq",
        F.to_json(F.struct(*payload_df.columns), _JSON_OPTIONS).alias("rest"),
    )
    deduplicated_df = serialized_df.groupBy("seq_range").applyInPandasWithState(
        drop_seen,
        serialized_df.schema,
        "seen binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    parsed_df = deduplicated_df.select(
        "seq", F.from_json("rest", payload_df.schema, _JSON_OPTIONS).alias("rest")
    )
    return parsed_df.select("seq", "rest.*").select(*events.columns)
