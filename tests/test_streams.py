"""Tests for stream restarts, late and duplicate events, and batch replay."""

import math
import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.rough_map import MessyMapGenerator
from tests.support import edit, highway, line, member, write_file, write_source
from trailweave.jobs import discover_jobs
from trailweave.operators.changes import HIGHWAY_FEED
from trailweave.operators.tiles import build_manifest
from trailweave.plans import catalog
from trailweave.sources.inputs import read_input
from trailweave.sources.releases import Draft, Release
from trailweave.streaming import layers
from trailweave.streaming.deliveries import deduplicate_events
from trailweave.streaming.feeds import release_sink, read_stream, run
from trailweave.streaming.logs import changed_ways_stream
from trailweave.streaming.replay import replay_feed

# Streaming inputs by job name.
STREAM_INPUTS = {
    "tileset_update_stream": ["osm_diffs"],
    "route_layer_stream": ["member_changes"],
    "facility_layer_stream": ["highway_changes"],
    "stale_requests_stream": ["tile_requests", "highway_changes"],
    "tile_demand_stream": ["tile_requests"],
    "edit_activity_stream": ["member_changes", "highway_changes"],
    "changed_ways_stream": ["highway_changes"],
    "member_change_capture_stream": ["member_changes"],
}
STREET = line((0, 0), (500, 0))


@pytest.fixture(scope="module")
def resumed(spark, tmp_path_factory):
    """Run each job twice, on overlapping halves of its randomly ordered input.

    Return a dict mapping each job name to a future of (source, output, result).
    """
    tables = MessyMapGenerator(3).tables()
    job_dirs = {name: tmp_path_factory.mktemp(name) for name in STREAM_INPUTS}

    def run_twice(name):
        job_dir = job_dirs[name]
        feeds = STREAM_INPUTS[name]
        source = write_source(
            job_dir, **{table: tables[table] for table in tables if table not in feeds}
        )
        for run_index in range(2):
            for feed in feeds:
                midpoint = len(tables[feed]) // 2
                rows = (
                    tables[feed][midpoint - 10 :]
                    if run_index
                    else tables[feed][:midpoint]
                )
                write_file(
                    job_dir / f"{feed}.parquet" / f"{run_index}.parquet", feed, rows
                )
            result_df = discover_jobs()[name](spark, source, str(job_dir / "output"))
        return source, str(job_dir / "output"), result_df

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_twice, name) for name in STREAM_INPUTS}


def test_every_request_is_either_counted_or_quarantined(spark, resumed):
    _, output, demand_df = resumed["tile_demand_stream"].result()
    rejected = (
        Release(spark, f"{output}/quarantine").read(catalog.REJECTED_REQUESTS).collect()
    )
    request_ids = {
        row["request_id"] for row in MessyMapGenerator(3).tables()["tile_requests"]
    }
    assert sum(row.request_count for row in demand_df.collect()) + len(rejected) == len(
        request_ids
    )
    reasons = {
        "unknown_layer",
        "incomplete_window",
        "flipped_window",
        "bad_scale",
        "undated",
    }
    assert {row.reason for row in rejected} == reasons


def test_unbounded_state_is_stored_on_disk(resumed):
    _, output, _ = resumed["changed_ways_stream"].result()
    assert any(Path(output, "checkpoints").rglob("*.changelog"))


def test_deduplicates_out_of_order_events_with_few_state_rows(spark, tmp_path, output):
    rng = random.Random(0)
    seq_numbers = [-(2**63), -1, *range(0, 60_000, 3), 2**63 - 1]
    edge_case_way = highway(
        2**62 + 1, [{"x": math.nan, "y": None}, None, {"x": -0.0, "y": 0.1 + 0.2}]
    )
    events = [
        edit(seq, None, edge_case_way if seq < 9 else highway(seq))
        for seq in seq_numbers
    ]
    events += rng.sample(events, 5_000)
    rng.shuffle(events)
    for run_index in range(2):
        input_file = tmp_path / "highway_changes.parquet" / f"{run_index}.parquet"
        write_file(input_file, HIGHWAY_FEED.name, events[run_index::2])
        deduplicated_df = deduplicate_events(
            read_stream(spark, str(tmp_path), HIGHWAY_FEED.name)
        )
        writer = deduplicated_df.writeStream.trigger(availableNow=True)
        query = writer.start(output, checkpointLocation=f"{tmp_path}/state")
        query.awaitTermination()

    output_df = spark.read.parquet(output)
    input_df = read_input(spark, str(tmp_path), HIGHWAY_FEED.name)
    assert sorted(row.seq for row in output_df.select("seq").collect()) == seq_numbers
    assert repr(output_df.where("seq = -1").first()) == repr(
        input_df.where("seq = -1").first()
    )
    assert query.lastProgress.stateOperators[0].numRowsTotal == 7


def test_replayed_batch_is_not_counted_twice(spark, tmp_path, output):
    source = write_source(
        tmp_path, highway_changes=[edit(seq, None, highway(1)) for seq in (4, 5)]
    )
    changed_ways_stream(spark, source, output)
    # Clear the checkpoint's commit log to simulate a job that stopped right after publishing.
    for commit_file in Path(output, "checkpoints", "changed_ways", "commits").iterdir():
        commit_file.unlink()
    assert changed_ways_stream(spark, source, output).collect() == [(1, 1, 2, 5)]


def test_batch_replay_after_crash_is_idempotent(spark, tmp_path, output, monkeypatch):
    lane = highway(1, STREET, cycleway="lane")
    track = highway(2, STREET, cycleway="track")
    source = write_source(tmp_path, highways=[lane])
    feed_dir = tmp_path / "highway_changes.parquet"
    write_file(
        feed_dir / "1.parquet",
        HIGHWAY_FEED.name,
        [edit(9, lane, None), edit(5, None, track)],
    )
    layers.seed_facilities(spark, source, output)
    original_commit = Draft.commit

    def crash_after_publishing(draft):
        original_commit(draft)
        if catalog.applied_edits(HIGHWAY_FEED) in draft:
            raise OSError("made-up failure before the checkpoint is written")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Draft, "commit", crash_after_publishing)
        layers.facility_layer_stream(spark, source, output)
    release_number = Release(spark, output).number

    # A late update that predates the delete must not restore the way.
    write_file(feed_dir / "2.parquet", HIGHWAY_FEED.name, [edit(8, lane, lane)])
    layer_df = layers.facility_layer_stream(spark, source, output)
    assert [row.osm_id for row in layer_df.collect()] == [2]
    assert Release(spark, output).number == release_number


@pytest.mark.parametrize("name", list(STREAM_INPUTS)[3:])
def test_stream_starts_with_empty_input_directories(spark, tmp_path, resumed, name):
    for feed in STREAM_INPUTS[name]:
        (tmp_path / f"{feed}.parquet").mkdir()
    result_df = discover_jobs()[name](spark, str(tmp_path))
    assert result_df.isEmpty() and result_df.dtypes == resumed[name].result()[2].dtypes


def test_micro_batches_respect_byte_limit_and_replay_batch_count(spark, tmp_path):
    events = [edit(seq, None, highway(seq, STREET)) for seq in range(6)]
    feed_dir = tmp_path / "highway_changes.parquet"
    for i, event in enumerate(events):
        write_file(feed_dir / f"{i}.parquet", HIGHWAY_FEED.name, [event])
    file_bytes = (feed_dir / "0.parquet").stat().st_size
    replay_source = write_source(tmp_path / "recording", highway_changes=events)

    def collect_batch_sizes(stream, name):
        sizes = []
        sink = release_sink(
            stream, str(tmp_path), name, lambda _, df: sizes.append(df.count())
        )
        run(spark, sink)
        return sizes

    file_stream = read_stream(
        spark, str(tmp_path), HIGHWAY_FEED.name, batch_bytes=int(4.5 * file_bytes)
    )
    replay_stream = replay_feed(
        spark, replay_source, HIGHWAY_FEED.name, 3, str(tmp_path / "staging")
    )
    assert collect_batch_sizes(file_stream, "delivered") == [4, 2]
    assert collect_batch_sizes(replay_stream, "replayed") == [2, 2, 2]


def test_maintain_layers_updates_both_layers(spark, tmp_path, output):
    lane = highway(1, STREET, cycleway="lane")
    route_member = member(7, 1, STREET)
    source = write_source(
        tmp_path,
        highways=[],
        roads=[lane],
        route_members=[],
        highway_changes=[edit(1, None, lane)],
        member_changes=[edit(1, None, route_member)],
    )
    layers.maintain_layers(spark, source, output)
    for layer, table in catalog.LAYER_TABLES.items():
        layer_df = Release(spark, output).read(table)
        assert {row[layer.feature_id] for row in layer_df.collect()} == {1}
