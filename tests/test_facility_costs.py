"""Test that a large base map of synthetic roads is stored in a single write."""

from tests.costs import get_parquet_bytes, measure_written_bytes
from tests.support import highway, line, collect_sorted_rows, write_source
from trailweave.plans import catalog
from trailweave.plans.facilities.refresh import ensure_facilities
from trailweave.sources.releases import publish


def test_large_roads_table_is_written_once(spark, tmp_path, output):
    source = write_source(
        tmp_path, highways=[highway(7, line((0, 0), (9, 9)), cycleway="lane")]
    )
    geometry_expr = "transform(sequence(1, 8), at -> struct(rand(1) AS x, rand(99) AS y)) AS geometry"
    ids_df = spark.range(60_000, numPartitions=2)
    ids_df.selectExpr(
        "id AS osm_id", "'primary' AS highway", geometry_expr
    ).write.parquet(roads_path := f"{source}/roads.parquet")
    with publish(spark, output) as draft:
        bytes_written = measure_written_bytes(
            spark, lambda: ensure_facilities(draft, source, on_roads=True)
        )
    assert bytes_written < 1.2 * get_parquet_bytes(draft.paths(catalog.ROADS))
    assert len(draft.partitions(catalog.ROADS)) > 1
    expected = spark.read.parquet(roads_path).toArrow().sort_by("osm_id")
    assert (
        draft.read(catalog.ROADS)
        .select(expected.column_names)
        .toArrow()
        .sort_by("osm_id")
        == expected
    )
    assert collect_sorted_rows(
        draft.read(catalog.FACILITY_LAYER), "osm_id", "highway"
    ) == [(7, "primary")]
