"""Incrementally refresh the stored layers from edit streams, once per micro-batch.

A single edit can change the geometry of distant lines, so state is kept in the published tables
rather than a state store. All tables changed by a batch are published in one release. A feed
recorded as a single file is replayed in approximately ``batches`` micro-batches.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from itertools import repeat

from pyspark.sql import DataFrame, SparkSession

from trailweave.functions.sql import literals
from trailweave.layers import FACILITY_FIELDS, LAYERS, ROUTE_FIELDS
from trailweave.operators.changes import HIGHWAY_FEED, MEMBER_FEED, ChangeFeed
from trailweave.operators.windows import WORLD
from trailweave.plans import catalog
from trailweave.plans.facilities.refresh import apply_highway_edits, seed_facilities
from trailweave.plans.routes.refresh import apply_member_edits, seed_routes
from trailweave.plans.tiles.serving import register_layer_functions
from trailweave.plans.whole_map import ensure_map
from trailweave.session import run_concurrently
from trailweave.sources import files
from trailweave.sources.inputs import input_path
from trailweave.sources.releases import Draft, Release, amend
from trailweave.streaming.feeds import release_sink, read_stream, run
from trailweave.streaming.replay import DEFAULT_BATCHES, replay_feed

_union_by_name = partial(
    reduce, partial(DataFrame.unionByName, allowMissingColumns=True)
)


def route_layer_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
    interval: str | None = None,
) -> DataFrame:
    """Apply the member feed to members, merged lines and all zooms; return the route layer."""
    output = seed_routes(spark, source, output)
    release = process_feeds(
        spark, source, output, {MEMBER_FEED: apply_member_edits}, batches, interval
    )
    return release.read(catalog.ROUTE_LAYER).drop("bbox")


def facility_layer_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
    interval: str | None = None,
) -> DataFrame:
    """Apply the highway feed to the highways, facility table and layer; return the layer.

    Features use the highways' own geometry, so they reflect every geometry edit.
    """
    output = seed_facilities(spark, source, output)
    release = process_feeds(
        spark, source, output, {HIGHWAY_FEED: apply_highway_edits}, batches, interval
    )
    return release.read(catalog.FACILITY_LAYER).drop("bbox")


def live_map_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
    interval: str | None = None,
    window: Sequence[float] = WORLD,
    zooms: Sequence[int] = range(4, 14),
) -> DataFrame:
    """Update both map layers, then query their SQL functions for the features in ``window``."""
    maintain_layers(spark, source, output, batches, interval)
    bounds_sql = literals(map(float, window))

    def query_layer(layer: str) -> DataFrame:
        template = f"SELECT '{layer}' AS layer, {{0}} AS zoom, * FROM {layer}_layer({bounds_sql}, {{0}})"
        return spark.sql(" UNION ALL ".join(map(template.format, zooms)))

    features = _union_by_name(query_layer(layer.name) for layer in LAYERS)
    return features.select(
        "layer", "zoom", "osm_id", "geometry", *ROUTE_FIELDS, *FACILITY_FIELDS
    )


def maintain_layers(
    spark: SparkSession,
    source: str,
    output: str | None,
    batches: int = DEFAULT_BATCHES,
    interval: str | None = None,
) -> Release:
    """Apply both feeds to a single map whose facilities use the base map's road geometry.

    The SQL functions ``route_layer`` and ``facility_layer`` are registered before the first edit
    and reflect each batch as soon as it is published.
    """
    with amend(spark, output) as draft:
        ensure_map(draft, source)
    register_layer_functions(spark, draft.folder)
    handlers = {MEMBER_FEED: apply_member_edits, HIGHWAY_FEED: apply_highway_edits}
    return process_feeds(spark, source, draft.folder, handlers, batches, interval)


def process_feeds(
    spark: SparkSession,
    source: str,
    output: str,
    handlers: Mapping[ChangeFeed, Callable[[Draft, DataFrame], object]],
    batches: int,
    interval: str | None,
) -> Release:
    """Process each feed with its handler in micro-batches and return the resulting release.

    The feeds are unioned into one query so the output has a single writer. The checkpoint is scoped
    to the latest full build, so rebuilding the output reprocesses the feeds from the beginning.
    """
    checkpoint_name = "-".join(
        [*(feed.name for feed in handlers), str(Release(spark, output).build)]
    )

    def read_events(feed_name: str) -> DataFrame:
        if files.is_folder(spark, input_path(source, feed_name)):
            events = read_stream(spark, source, feed_name)
        else:
            events = replay_feed(
                spark, source, feed_name, batches, f"{output}/staged/{checkpoint_name}"
            )
        return events.selectExpr(f"struct(*) AS {feed_name}")

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        feed_dfs = (
            batch_df.where(f"{feed.name} IS NOT NULL").select(f"{feed.name}.*")
            for feed in handlers
        )
        run_concurrently(
            spark, *map(partial, handlers.values(), repeat(draft), feed_dfs)
        )

    events = _union_by_name(read_events(feed.name) for feed in handlers)
    run(
        spark,
        release_sink(events, output, checkpoint_name, apply_batch),
        interval=interval,
    )
    return Release(spark, output)
