"""Tests for the query plan properties that let jobs scale to large and skewed inputs."""

import re
from unittest.mock import Mock

import pytest

from tests.support import frame, line, member
from trailweave.operators.blocks import partition_by_weighted_range, with_previous
from trailweave.operators.facilities import build_highway_features
from trailweave.operators.joins import keep_keys, lookup_join, spread_join
from trailweave.operators.shapes import join_containing_lines
from trailweave.operators.similarity import find_similar_routes
from trailweave.plans.extract.imports import tag_mapping
from trailweave.plans.facilities.rules import side_resolution
from trailweave.plans.routes.build import route_mode_overlay
from trailweave.plans.routes.reports import route_visibility
from trailweave.plans.tiles.reports import heaviest_tiles
from trailweave.settings import PAIRS_PER_KEY
from trailweave.sources.inputs import read_input
from trailweave.sources.scratch import get_scratch_dir, snapshot


@pytest.fixture
def source(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def largest_task_share(df):
    task_counts = (
        df.selectExpr("spark_partition_id() AS task").groupBy("task").count().collect()
    )
    return max(count for _, count in task_counts) / sum(
        count for _, count in task_counts
    )


def test_row_wise_jobs_do_not_shuffle(spark, source, plan_of):
    assert count_shuffles(plan_of(tag_mapping(spark, source))) == 0
    assert (
        count_shuffles(
            plan_of(build_highway_features(read_input(spark, source, "highways")))
        )
        == 0
    )


def test_ranking_pushes_down_filters_and_shuffles_once_after_partial_aggregation(
    spark, source, plan_of
):
    plan = plan_of(route_mode_overlay(spark, source))
    assert count_shuffles(plan) == 1 and "partial_min_by" in plan
    assert re.search(r"PushedFilters: .*EqualTo\(member_type,1\).*In\(network", plan)


@pytest.mark.parametrize("job", [side_resolution, route_visibility])
def test_tag_only_jobs_prune_geometry_column(spark, source, plan_of, job):
    assert "geometry" not in plan_of(job(spark, source))


def test_heaviest_tiles_applies_limit_before_shuffle(spark, source, plan_of):
    assert re.search(
        r"row_number\(\), 20, Partial", plan_of(heaviest_tiles(spark, source))
    )


@pytest.mark.parametrize(
    ("session", "join"), [("spark", "Broadcast"), ("cramped", "SortMerge")]
)
def test_keys_are_broadcast_only_within_threshold(request, plan_of, session, join):
    spark = request.getfixturevalue(session)
    keys = snapshot(spark.range(10**9).where("id < 5").limit(5)).keys("id")
    assert join in plan_of(keep_keys(spark.range(10**9), keys))


def test_scratch_dir_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_scratch_dir(spark)


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster = Mock()
    cluster.sparkContext.master = "yarn"
    cluster.sparkContext.getCheckpointDir.return_value = (
        cluster.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(cluster)


def test_lookup_join_with_own_aggregate_splits_skewed_partition(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1000"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1000")
    df = session.range(20_000, numPartitions=8).selectExpr(
        "IF(id % 9 = 0, id, 1) AS key", "id"
    )
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"]).groupBy("key").sum()
    joined_df.collect()
    assert "skew=true" in plan_of(joined_df)


def test_spread_join_distributes_hot_key_and_matches_plain_join(spark):
    session = spark.newSession()
    session.conf.set(PAIRS_PER_KEY.key, "400")
    key_expr = "CASE WHEN id < 300 THEN 0 WHEN id > 500 THEN -1 ELSE id END AS key"
    left_df = session.range(1000).selectExpr(key_expr, "id AS a")
    right_df = session.range(400).selectExpr("IF(id < 200, 0, id) AS key", "id AS b")
    pairs_df = spread_join(left_df, right_df, ["key"])

    assert largest_task_share(pairs_df) < 0.25
    assert sorted(pairs_df.collect()) == sorted(left_df.join(right_df, "key").collect())


def test_pairs_of_identical_routes_and_shapes_are_distributed_across_tasks(spark):
    session = spark.newSession()
    session.conf.set(PAIRS_PER_KEY.key, "100")
    members = [member(i, 1, line((0, 0), (9, 0))) for i in range(80)]
    members_df = frame(session, "route_members", members)
    lines_df = members_df.selectExpr("relation_id AS line_id", "geometry")

    similar_df = find_similar_routes(members_df, 0.8)
    contained_df = join_containing_lines(members_df, lines_df)
    assert similar_df.count() == 80 * 79 / 2 and largest_task_share(similar_df) < 0.3
    assert contained_df.count() == 80 * 80 and largest_task_share(contained_df) < 0.3


def test_weighted_range_partitioning_balances_clustered_heavy_rows(spark):
    df = spark.range(2_000).selectExpr("id", "IF(id < 100, 200, 1) AS weight")
    partitioned_df = partition_by_weighted_range(df, 10, "weight div 11", "id")
    assert sorted(partitioned_df.collect()) == df.collect()
    assert (
        largest_task_share(partitioned_df.selectExpr("explode(sequence(1, weight))"))
        < 0.25
    )


def test_lag_distributes_hot_key_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    df = session.range(3000).selectExpr(
        "IF(id % 10 = 0, id % 70, 1) AS key", "id AS seq", "nullif(id % 7, 0) AS value"
    )
    lagged_df = with_previous(df, "key", "seq", "value")

    assert largest_task_share(snapshot(lagged_df).frame) < 0.25
    expected_df = df.selectExpr("*", "lag(value) OVER (PARTITION BY key ORDER BY seq)")
    assert sorted(lagged_df.collect()) == sorted(expected_df.collect())
