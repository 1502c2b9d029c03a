"""Check that applying a new roads snapshot shuffles only changed rows, using synthetic roads."""

from random import Random

from tests.costs import measure_shuffle_bytes, get_parquet_bytes, measure_written_bytes
from tests.support import (
    assert_matches_sql,
    frame,
    highway,
    line,
    collect_sorted_rows,
    write_source,
)
from trailweave.layers import FACILITY
from trailweave.operators.differences import compute_block_digests, find_differences
from trailweave.plans import catalog
from trailweave.plans.facilities.roads import seed_facility_tiles
from trailweave.plans.tiles.redraw import apply_layer_changes
from trailweave.sources.releases import amend

WAYS, VERTICES = 500, 100
GEOMETRY_BYTES = 16 * VERTICES * WAYS


def make_winding_streets() -> list[dict]:
    """Generate winding streets that all fall within a single tile at every zoom level."""
    uniform = Random(0).uniform
    paths = (
        [(uniform(500, 900), uniform(500, 900)) for _ in range(VERTICES)]
        for _ in range(WAYS)
    )
    return [
        highway(osm_id, line(*path), cycleway="lane")
        for osm_id, path in enumerate(paths)
    ]


def collect_changed_rows(
    spark, old_rows: list[dict], new_rows: list[dict]
) -> list[tuple]:
    old_df, new_df = (frame(spark, "roads", rows) for rows in (old_rows, new_rows))
    diff = find_differences(
        compute_block_digests(old_df, "osm_id"), lambda _: old_df, new_df, "osm_id"
    )
    return collect_sorted_rows(diff.rows.frame, "osm_id", "is_old")


def test_unchanged_roads_in_changed_block_are_not_shuffled(spark):
    old_rows, changes = make_winding_streets(), []
    new_rows = [
        row | {"highway": "track"} if row["osm_id"] % 256 == 3 else row
        for row in old_rows
    ]
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: changes.extend(collect_changed_rows(spark, old_rows, new_rows * 2)),
    )
    assert changes == [(3, False), (3, True), (259, False), (259, True)]
    assert shuffle_bytes < GEOMETRY_BYTES / 4


def test_diff_distinguishes_null_x_from_null_y(spark):
    null_x = [{"x": None, "y": 1.0}]
    null_y = [{"x": 1.0, "y": None}]
    old_rows = [highway(1, null_x), highway(2, null_x)]
    new_rows = [highway(1, null_y), old_rows[1], highway(3)]
    assert collect_changed_rows(spark, old_rows, new_rows) == [
        (1, False),
        (1, True),
        (3, False),
    ]


def test_delete_preserves_other_tile_features_including_duplicates(
    spark, tmp_path, output
):
    streets = make_winding_streets()
    duplicate = streets[0] | {"osm_id": WAYS}
    seed_facility_tiles(
        spark, write_source(tmp_path, highways=[*streets, duplicate]), output
    )
    with amend(spark, output) as draft:
        deleted_df = draft.read(catalog.FACILITY_LAYER).where(f"osm_id = {WAYS}")
        changes_df = deleted_df.selectExpr("*", "true AS is_old")
        written_bytes = measure_written_bytes(
            spark, lambda: apply_layer_changes(draft, FACILITY, changes_df)
        )
    expected_source = write_source(
        tmp_path / "rebuilt", highways=streets, roads=streets
    )
    tileset = catalog.TILESET_TABLES[FACILITY]
    assert_matches_sql(draft.read(tileset), "facility_tiles", expected_source)
    assert written_bytes < 1.2 * get_parquet_bytes(
        draft.paths(tileset) + draft.paths(catalog.FACILITY_LAYER)
    )
