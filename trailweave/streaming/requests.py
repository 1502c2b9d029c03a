"""Monitor the map request stream for tile demand and stale responses."""

from pyspark.sql import DataFrame, SparkSession

from trailweave.functions.sql import hour_start, literal, aliased_columns
from trailweave.layers import FACILITY
from trailweave.operators.changes import HIGHWAY_FEED
from trailweave.operators.history import get_in_flight_edits, find_stale_responses
from trailweave.operators.requests import (
    validate_requests,
    layer_requests,
    with_request_tile,
)
from trailweave.operators.tiles import TILE_COLUMNS
from trailweave.plans import catalog
from trailweave.session import run_concurrently
from trailweave.sources import files
from trailweave.sources.releases import Draft
from trailweave.sources.scratch import new_scratch_path, snapshot
from trailweave.streaming.feeds import (
    release_sink,
    read_stream,
    read_published_rows,
    run,
    upsert_sink,
)

_STALE_COLUMNS = "request_id bigint, seq bigint, osm_id bigint, stale_seconds bigint"


def tile_demand_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count requests per tile and hour to decide which tiles to precompute.

    Requests that are invalid or have no timestamp are published to the ``quarantine`` subdirectory
    with a rejection reason.
    """
    output = output or new_scratch_path(spark, "output")
    validated = validate_requests(
        read_stream(spark, source, "tile_requests")
    ).selectExpr(
        "* EXCEPT (reason)",
        "coalesce(reason, nvl2(requested_at, NULL, 'undated')) AS reason",
    )
    demand = (
        with_request_tile(validated.where("reason IS NULL"))
        .select("request_id", "requested_at", "layer", *TILE_COLUMNS)
        .dropDuplicates(["request_id"])
        .groupBy(
            *aliased_columns(hour_start=hour_start("requested_at")),
            "layer",
            *TILE_COLUMNS,
        )
        .agg(*aliased_columns(request_count="count(1)"))
    )
    rejected = validated.where("reason IS NOT NULL").dropDuplicates(["request_id"])
    run(
        spark,
        upsert_sink(demand, output, catalog.TILE_DEMAND),
        upsert_sink(rejected, f"{output}/quarantine", catalog.REJECTED_REQUESTS),
        interval=interval,
    )
    return read_published_rows(spark, output, catalog.TILE_DEMAND, demand.schema)


def stale_requests_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Find facility requests served while an edit in their bounding box was in flight.

    Late rows must not be dropped, so a stream-stream join could never evict requests from state.
    Instead, both streams are written to logs partitioned by day, and each batch reads only the
    partitions it overlaps.
    """
    output = output or new_scratch_path(spark, "output")
    requests = layer_requests(FACILITY, read_stream(spark, source, "tile_requests"))
    requests = requests.where(
        f"zoom >= {FACILITY.min_zoom} AND requested_at IS NOT NULL"
    )
    edits = get_in_flight_edits(read_stream(spark, source, HIGHWAY_FEED.name))
    events = requests.selectExpr(
        "struct(*, date(requested_at) AS day) AS request"
    ).unionByName(
        edits.selectExpr("struct(*, date(received_at) AS day) AS edit"),
        allowMissingColumns=True,
    )
    sink = release_sink(
        events, output, catalog.STALE_REQUESTS.name, _match_requests_and_edits
    )
    run(spark, sink, interval=interval)
    return read_published_rows(spark, output, catalog.STALE_REQUESTS, _STALE_COLUMNS)


def _match_requests_and_edits(draft: Draft, batch: DataFrame) -> None:
    """Join new requests to all edits and earlier requests to new edits, and log the new rows.

    A replayed batch appends duplicates to the logs, but its matches are upserted idempotently.
    """
    batch_snapshot = snapshot(
        batch.distinct(),
        first_request="string(min(request.day))",
        first_change="string(min(date(edit.changed_at)))",
        last_receipt="string(max(edit.day))",
    )
    requests = batch_snapshot.frame.where("request IS NOT NULL").select("request.*")
    edits = batch_snapshot.frame.where("edit IS NOT NULL").select("edit.*")
    request_log_path = f"{draft.folder}/request_log"
    edit_log_path = f"{draft.folder}/edit_log"

    def date_sql(measure: str) -> str:
        return f"date({literal(batch_snapshot.measures[measure])})"

    join_pairs = [(requests, edits)]
    if files.exists(draft.spark, request_log_path) and files.exists(
        draft.spark, edit_log_path
    ):
        old_requests = draft.spark.read.schema(requests.schema).parquet(
            request_log_path
        )
        old_edits = draft.spark.read.schema(edits.schema).parquet(edit_log_path)
        overlaps_new_edits = (
            f"day BETWEEN {date_sql('first_change')} AND {date_sql('last_receipt')}"
        )
        join_pairs = [
            (
                requests,
                edits.union(old_edits.where(f"day >= {date_sql('first_request')}")),
            ),
            (old_requests.where(overlaps_new_edits), edits),
        ]

    def upsert_matches() -> None:
        for join_pair in join_pairs:
            matches = snapshot(find_stale_responses(*join_pair))
            draft.replace(catalog.STALE_REQUESTS, matches, matches.frame)

    run_concurrently(
        draft.spark,
        upsert_matches,
        lambda: _append_by_day(requests, request_log_path),
        lambda: _append_by_day(edits, edit_log_path),
    )


def _append_by_day(df: DataFrame, log_path: str) -> None:
    df.hint("rebalance", "day").write.parquet(
        log_path, mode="append", partitionBy="day"
    )
