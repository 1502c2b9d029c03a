"""Propagate a stream of raw diffs through the import and both layers to the stored tiles."""

from pyspark.sql import DataFrame, SparkSession

from trailweave.operators.changes import DIFF_FEED
from trailweave.plans import catalog
from trailweave.plans.extract.diffs import apply_diffs, current_extract, store_extract
from trailweave.plans.tiles.tileset import extract_to_tileset
from trailweave.sources.releases import Release, amend
from trailweave.sources.scratch import new_scratch_path
from trailweave.streaming.layers import process_feeds
from trailweave.streaming.replay import DEFAULT_BATCHES


def tileset_update_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
    interval: str | None = None,
) -> DataFrame:
    """Update a tileset from raw diffs, rebuilding only affected tiles; return its manifest.

    If ``output`` has no tileset yet, one is first built from the source. The first run copies the
    source extract to the output, so that extract must be the one the tiles were built from.
    """
    output = output or new_scratch_path(spark, "output")
    if catalog.MANIFEST not in Release(spark, output):
        extract_to_tileset(spark, source, output)
    with amend(spark, output) as draft:
        store_extract(draft, current_extract(draft, source))
    release = process_feeds(
        spark, source, output, {DIFF_FEED: apply_diffs}, batches, interval
    )
    return release.read(catalog.MANIFEST)
