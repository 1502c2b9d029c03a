"""Tests that table writes shuffle only the rows that need to be repartitioned."""

import pytest

from tests.costs import measure_shuffle_bytes
from trailweave.functions.geometry import point_box
from trailweave.operators.joins import drop_sparse_duplicates
from trailweave.operators.quadtree import build_regions, update_regions
from trailweave.settings import PARTITION_BYTES
from trailweave.sources.ranges import RangeOrder
from trailweave.sources.releases import publish
from trailweave.sources.scratch import snapshot
from trailweave.sources.tables import TableSpec

NUMBERS_TABLE = TableSpec("numbers", ("id",), order=RangeOrder("id"), sort_by="id")
ROWS = 40_000


@pytest.mark.parametrize("stride, tasks, bytes_per_row", [(1, 4, 3), (7919, 20, 100)])
def test_range_partitioning_shuffles_only_unclustered_rows(
    spark, output, stride, tasks, bytes_per_row
):
    session = spark.newSession()
    session.conf.set(PARTITION_BYTES.key, "400000")
    ids_df = session.range(ROWS, numPartitions=tasks).selectExpr(
        f"id * {stride} % {ROWS} AS id"
    )
    input_df = ids_df.selectExpr("id", "sha2(string(id), 256) AS value")
    with publish(session, output) as draft:
        assert (
            measure_shuffle_bytes(spark, lambda: draft.write(NUMBERS_TABLE, input_df))
            < bytes_per_row * ROWS
        )
    stored_df = draft.read(NUMBERS_TABLE)
    num_partitions = len(draft.partitions(NUMBERS_TABLE))
    assert 4 < num_partitions <= len(stored_df.inputFiles()) < 2 * num_partitions
    assert sorted(stored_df.collect()) == sorted(input_df.collect())


def test_region_update_does_not_shuffle_descendant_tiles(spark):
    point_expr = "struct(1000D * (id % 100) AS x, 1000D * (id div 100) AS y) AS point"
    feature_exprs = (
        "13 AS zoom",
        "array(point) AS geometry",
        f"{point_box('point')} AS bbox",
    )
    features_df = (
        spark.range(10_000)
        .selectExpr(point_expr)
        .selectExpr(*feature_exprs, "true AS is_old")
    )
    tree = snapshot(build_regions(features_df, 1000, 1))
    change_rows = []

    def delete_all_features() -> None:
        read_regions = lambda _: tree.frame
        read_empty_features = lambda _: features_df.limit(0)
        change_rows.extend(
            update_regions(
                read_regions, read_empty_features, features_df, 1000, 2
            ).collect()
        )

    assert measure_shuffle_bytes(spark, delete_all_features) < 10 * 10_000
    assert [row.is_old for row in change_rows] == [True] * tree.rows


def test_deduplication_shuffles_only_duplicate_rows(spark):
    ids_df = spark.range(2020).selectExpr("nullif(id % 2000, 7) AS id")
    payload_expr = "array_join(transform(sequence(1, 20), n -> md5(concat(id, '-', n))), '') AS value"
    input_df = ids_df.selectExpr("id", payload_expr)
    result = []
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: result.extend(drop_sparse_duplicates(input_df, ["id"]).collect())
    )
    assert shuffle_bytes < 100 * 2000
    assert len(result) == 2000 and set(result) == set(input_df.collect())
