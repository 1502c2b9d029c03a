"""Test on synthetic maps that partitions and regions stay small to limit write amplification."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.scenarios import ScenarioRegistry
from tests.support import (
    assert_matches_sql,
    edit,
    highway,
    line,
    member,
    collect_sorted_rows,
    write_source,
)
from trailweave.functions.mercator import HALF_WORLD
from trailweave.layers import FACILITY
from trailweave.operators.windows import Window
from trailweave.plans import catalog
from trailweave.plans.edits import read_nearby_features
from trailweave.plans.facilities.build import facility_layer_build
from trailweave.plans.facilities.refresh import facility_layer_refresh, seed_facilities
from trailweave.plans.tiles.regions import read_regions, store_regions
from trailweave.plans.whole_map import balanced_map_regions
from trailweave.settings import MAX_PARTITIONS, PARTITION_BYTES
from trailweave.sources import files
from trailweave.sources.ranges import (
    RangeOrder,
    find_mergeable_ranges,
    quantile_boundaries,
)
from trailweave.sources.releases import Release, amend, publish
from trailweave.sources.schemas import BBOX_TYPE
from trailweave.sources.scratch import snapshot
from trailweave.sources.tables import TableSpec

NUMBERS_TABLE = TableSpec("numbers", ("id",), order=RangeOrder("id"))

scenario = ScenarioRegistry()


@pytest.fixture(scope="module")
def outcomes(request):
    yield from scenario.run(request)


def numbers(spark, start: int, end: int):
    return spark.range(start, end, numPartitions=2).selectExpr(
        "id", "md5(string(id)) AS value"
    )


def make_street(index: int, num_vertices: int = 8) -> list[dict]:
    """Build a jittered street geometry on a grid of disjoint streets, 100 per row."""
    rng, (row, column) = random.Random(index), divmod(index, 100)
    x_offsets = range(0, 100 * num_vertices, 100)
    return line(
        *((1000 * column + dx, 1000 * row + rng.uniform(0, 90)) for dx in x_offsets)
    )


def expected_regions(
    geometries: list[list[dict]], max_vertices: int, zoom=0, x=0, y=0
) -> list[tuple]:
    """Compute the expected regions by top-down quadtree splitting."""
    num_vertices = sum(map(len, geometries))
    if len(geometries) < 2 or num_vertices <= max_vertices or zoom == 22:
        return [(zoom, x, y, len(geometries), num_vertices)] if geometries else []
    quadrants, width = {}, HALF_WORLD / 2**zoom
    for geometry in geometries:
        center_x, center_y = (
            (min(coords) + max(coords)) / 2
            for coords in zip(*(point.values() for point in geometry))
        )
        tile = int((center_x + HALF_WORLD) / width), int(
            (HALF_WORLD - center_y) / width
        )
        quadrants.setdefault(tile, []).append(geometry)
    child_regions = (
        expected_regions(group, max_vertices, zoom + 1, *tile)
        for tile, group in quadrants.items()
    )
    return sorted(region for regions in child_regions for region in regions)


@given(st.sets(st.integers(-(2**63), 2**63 - 1), min_size=1), st.integers(2, 9))
def test_quantile_boundaries_produce_balanced_partitions(positions, num_partitions):
    positions = np.array(sorted(positions))
    boundaries = np.array(
        sorted(quantile_boundaries(positions, np.ones(len(positions)), num_partitions)),
        np.int64,
    )
    sizes = np.bincount(boundaries.searchsorted(positions, "right"))
    assert sizes[0] and sizes.max() <= 1.25 * len(positions) / num_partitions + 1


def test_quantile_boundaries_are_rounded_and_isolate_hot_keys():
    assert quantile_boundaries(np.arange(1000), np.ones(1000), 2) == {512}
    assert quantile_boundaries(
        np.arange(9), np.array([1, 1, 1, 1, 1, 99, 1, 1, 1]), 2
    ) == {5, 6}


def test_only_small_adjacent_ranges_at_same_zoom_are_mergeable():
    sizes = {(9, 0): 20, (9, 10): 30, (9, 20): 9, (9, 40): 9, (10, 50): 9, (10, 60): 99}
    sizes_by_path = {
        "zoom={}/range_start={}".format(*key): size for key, size in sizes.items()
    }
    assert find_mergeable_ranges(sizes_by_path, [10, 20, 30, 40, 60], limit=100) == [
        list(sizes_by_path)[:2]
    ]


@scenario
def the_rows_that_edits_rewrite_do_not_grow_with_the_map(spark, folder, output):
    spark.conf.set(PARTITION_BYTES.key, "150000")

    def count_rewritten_rows(num_ways: int, *batches: range) -> list[dict[str, int]]:
        ways = [highway(i, make_street(i), cycleway="lane") for i in range(num_ways)]
        members = [member(i, i, way["geometry"]) for i, way in enumerate(ways)]
        source, reports = folder / str(num_ways), []
        write_source(source, highways=ways, roads=ways, route_members=members)
        for edited_ids in batches:
            write_source(
                source,
                highway_changes=[
                    edit(i, None, ways[i] | {"cycleway": "track"}) for i in edited_ids
                ],
                member_changes=[
                    edit(i, None, members[i] | {"name": "new"}) for i in edited_ids
                ],
            )
            balanced_map_regions(spark, str(source), f"{output}/{num_ways}")
            reports.append(
                Release(spark, f"{output}/{num_ways}").document(catalog.REWRITTEN_ROWS)
            )
        return reports

    [small_counts] = count_rewritten_rows(2_000, range(777, 778))
    large_counts, scattered_counts = count_rewritten_rows(
        16_000, range(777, 778), range(5, 16_000, 4_000)
    )
    assert small_counts["roads"] == large_counts["roads"] == 0
    route_tables = "route_members", "route_lines", "route_layer"
    for table in ("highways", "facilities", "facility_layer", *route_tables):
        assert 0 < large_counts[table] <= 2 * small_counts[table]
        assert (
            2 * large_counts[table] < scattered_counts[table] <= 8 * small_counts[table]
        )


@scenario
def regions_that_split_and_fuse_equal_a_rebuild(spark, folder, output):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "11")
    spark.conf.set(PARTITION_BYTES.key, "9000")
    rng = random.Random(1)
    geometries = {
        i: make_street(rng.randrange(400), rng.randint(2, 9)) for i in range(150)
    }
    geometries |= dict.fromkeys(range(150, 160), make_street(5)) | {
        160: make_street(7, 60)
    }
    ways = [
        highway(i, geometry, highway="cycleway") for i, geometry in geometries.items()
    ]
    source = write_source(folder, highways=ways, roads=[])
    with amend(spark, seed_facilities(spark, source, output, on_roads=True)) as draft:
        store_regions(draft, FACILITY, 40)

    deletes_and_moves = dict.fromkeys(range(40, 157)) | {
        i: make_street(9000 + i % 3) for i in range(25)
    }
    for batch_index, batch in enumerate(
        [deletes_and_moves, dict.fromkeys(range(1, 161))]
    ):
        after_images = {
            i: geometry and highway(i, geometry, highway="cycleway")
            for i, geometry in batch.items()
        }
        events = [
            edit(1000 * batch_index + i, ways[i], row)
            for i, row in after_images.items()
        ]
        facility_layer_refresh(
            spark, write_source(folder, highway_changes=events), output
        )
        geometries |= batch
        regions_df = read_regions(Release(spark, output), FACILITY).drop(
            "zoom", "bbox", "release_no"
        )
        assert collect_sorted_rows(regions_df) == expected_regions(
            [geometry for geometry in geometries.values() if geometry], 40
        )


@scenario
def files_of_kept_regions_stay_and_repeated_edits_rewrite_nothing(
    spark, folder, output
):
    spark.conf.set(PARTITION_BYTES.key, "60000")
    ways = [highway(i, make_street(i), highway="cycleway") for i in range(1_500)]
    events = [edit(1, None, ways[3] | {"oneway": "yes"}), edit(2, None, ways[1_400])]
    feeds = {"highway_changes": events, "member_changes": []}
    source = write_source(folder, highways=ways, roads=[], route_members=[], **feeds)

    def get_partition_paths() -> set[str]:
        release = Release(spark, output)
        return set(
            release.paths(table := catalog.FACILITY_LAYER, release.partitions(table))
        )

    seed_facilities(spark, source, output, on_roads=True)
    initial_paths = get_partition_paths()
    regions_df = balanced_map_regions(spark, source, output)
    updated_paths = get_partition_paths()
    assert_matches_sql(regions_df, "balanced_map_regions", source)
    assert Counter(row.status for row in regions_df.collect())["rewritten"] == 1
    assert len(initial_paths) > 4 and len(initial_paths - updated_paths) == 1

    assert {
        row.status for row in balanced_map_regions(spark, source, output).collect()
    } == {"kept"}
    assert get_partition_paths() == updated_paths
    assert not any(Release(spark, output).document(catalog.REWRITTEN_ROWS).values())


@scenario
def ranges_split_as_they_fill_and_fuse_as_they_empty(spark, folder, output):
    spark.conf.set(PARTITION_BYTES.key, "40000")

    def replace_and_get_sizes(changed_df, replacement_df) -> list[int]:
        with amend(spark, output) as draft:
            draft.replace(NUMBERS_TABLE, snapshot(changed_df), replacement_df)
        return [
            files.get_size_bytes(spark, path)
            for path in draft.paths(NUMBERS_TABLE, draft.partitions(NUMBERS_TABLE))
        ]

    initial_df = numbers(spark, -3_000, 0)
    added_df = numbers(spark, 0, 3_000)
    initial_sizes = replace_and_get_sizes(initial_df, initial_df)
    updated_sizes = replace_and_get_sizes(added_df, added_df)
    assert (
        3 < len(initial_sizes) < len(updated_sizes)
        and max(initial_sizes + updated_sizes) <= 40_000
    )
    assert len(Release(spark, output).superseded_paths()) == 2

    retained_df = added_df.where("id % 500 = 0 AND id < 2000")
    assert len(replace_and_get_sizes(added_df, retained_df)) <= len(initial_sizes) + 1
    assert (
        max(
            replace_and_get_sizes(
                reinserted_df := numbers(spark, 2_900, 2_901), reinserted_df
            )
        )
        <= 40_000
    )
    assert collect_sorted_rows(
        Release(spark, output).read(NUMBERS_TABLE)
    ) == collect_sorted_rows(initial_df.union(retained_df).union(reinserted_df))


@scenario
def a_hot_key_gets_its_own_range_and_ranges_stay_countable(spark, folder, output):
    spark.conf.set(PARTITION_BYTES.key, "1")
    spark.conf.set(MAX_PARTITIONS.key, "10")
    skewed_df = numbers(spark, 0, 9_000).selectExpr(
        "IF(id % 3 = 0, 4321, id) AS id", "value"
    )
    with publish(spark, output) as draft:
        draft.write(NUMBERS_TABLE, skewed_df)
    assert 5 < len(draft.partitions(NUMBERS_TABLE)) <= 12
    assert (
        collect_sorted_rows(
            draft.read_for(NUMBERS_TABLE, spark.range(4321, 4322)), "id"
        )
        == [(4321,)] * 3_001
    )
    ranges_df = spark.sql("SELECT 100L AS first, 4400L AS last")
    pruned_df = draft.read_between(NUMBERS_TABLE, ranges_df)
    assert pruned_df.count() < 9_000
    assert collect_sorted_rows(
        pruned_df.where(predicate := "id BETWEEN 100 AND 4400")
    ) == collect_sorted_rows(skewed_df.where(predicate))


@scenario
def long_lines_lie_apart_and_distant_places_read_nothing_between_them(
    spark, folder, output
):
    spark.conf.set(PARTITION_BYTES.key, "1")
    geometries = [line((3e6 * i, 0), (3e6 * i + 2e6, 2e6)) for i in range(-5, 5)]
    ways = [
        highway(i, geometry, highway="cycleway")
        for i, geometry in enumerate(geometries)
    ]
    facility_layer_build(spark, write_source(folder, highways=ways, roads=[]), output)
    bboxes_df = spark.createDataFrame(
        [[Window(x, 5.0, x, 9.0)] for x in (-14e6, 13e6)], f"bbox {BBOX_TYPE}"
    )
    nearby_df = read_nearby_features(
        Release(spark, output), catalog.FACILITY_LAYER, bboxes_df
    )
    assert (
        collect_sorted_rows(nearby_df, "osm_id") == [(0,), (9,)]
        and len(nearby_df.inputFiles()) == 2
    )
