"""Test joins that use Bloom filters or bucketing to avoid shuffling the large side."""

import re

import pytest

from tests.support import (
    assert_matches_sql,
    node,
    make_relation,
    collect_sorted_rows,
    way,
    write_source,
)
from trailweave.operators.bloom import split_by_bloom_filter
from trailweave.operators.joins import drop_keys, keep_keys
from trailweave.plans.extract.bucketing import bucket_extract
from trailweave.plans.extract.imports import (
    highway_import,
    route_member_import,
    way_geometry,
)
from trailweave.settings import BLOOM_BYTES, BROADCAST_BYTES
from trailweave.sources.releases import Release
from trailweave.sources.scratch import snapshot


def get_operators_up_to_join(plan: str, leaf_pattern: str) -> list[list[str]]:
    """Return the operators from each matching leaf up to its first join in an explain plan."""
    lines = [re.match(r"([ :+-]*)(.*)", line).groups() for line in plan.splitlines()]
    paths = []
    for i, (indent, text) in enumerate(lines):
        if re.match(leaf_pattern, text):
            paths.append([])
            for prev_indent, prev_text in reversed(lines[:i]):
                if len(prev_indent) < len(indent) and not any(
                    "Join" in op for op in paths[-1]
                ):
                    indent = prev_indent
                    paths[-1].append(prev_text.split()[0])
    return paths


@pytest.mark.parametrize("bloom_bytes", [0, 2_000, 10**6])
def test_semi_and_anti_joins_match_plain_joins_above_broadcast_threshold(
    spark, bloom_bytes
):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES.key, "0")
    session.conf.set(BLOOM_BYTES.key, str(bloom_bytes))
    df = session.range(20_000).selectExpr(
        "id div 2 AS id", "nullif(string(id % 3), '0') AS role"
    )
    keys = snapshot(df.where("id % 9 = 0").selectExpr("role", "int(id) AS id"))
    for join in (keep_keys, drop_keys):
        actual_df = join(df, keys.key_set("role", "id"))
        expected_df = join(df, keys.frame)
        assert (
            sorted(actual_df.collect(), key=repr)
            == sorted(expected_df.collect(), key=repr)
            != []
        )


def test_only_bloom_filter_candidates_are_shuffled(cramped, capsys):
    df = cramped.range(1_000_000)
    keys = snapshot(cramped.range(0, 10**6, 100)).key_set("id")
    candidate_count, unmatched_count = (
        split_df.count() for split_df in split_by_bloom_filter(df, keys)
    )
    assert (
        10_000 <= candidate_count < 12_000
        and candidate_count + unmatched_count == 1_000_000
    )
    for join in (keep_keys, drop_keys):
        join(df, keys).explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan
        operator_paths = get_operators_up_to_join(plan, "Range")
        assert {operators[-1] for operators in operator_paths} == {"BroadcastHashJoin"}
        assert not any("Exchange" in operators for operators in operator_paths)


def test_bucketed_imports_avoid_node_shuffle_and_isolate_hot_key(
    cramped, tmp_path, capsys
):
    ways = [way(i, [0, i, i + 1], highway="path") for i in range(1, 100)] + [
        way(100, [])
    ]
    source = write_source(
        tmp_path,
        osm_nodes=[node(i, i / 100, 0.5) for i in range(100)],
        osm_ways=ways,
        osm_relations=[make_relation(1, nodes=[0, 7], ways=range(90, 101))],
    )
    output = bucket_extract(cramped, source)
    assert bucket_extract(cramped, source, output) == output
    assert Release(cramped, output).number == 1
    # Simulate a new application, whose catalog would not contain these tables.
    for table in cramped.catalog.listTables(pattern="osm_*"):
        cramped.sql(f"DROP TABLE {table.name}")

    for job in (way_geometry, highway_import, route_member_import):
        assert_matches_sql(job(cramped, output), job.__name__, source)
    lines_df = way_geometry(cramped, output)
    assert collect_sorted_rows(lines_df) == collect_sorted_rows(
        way_geometry(cramped, source)
    )
    lines_df.explain()
    plan = capsys.readouterr().out
    [operators] = get_operators_up_to_join(plan, "FileScan.*osm_nodes.*Bucketed: true")
    assert operators[-1] == "SortMergeJoin" and "Exchange" not in operators
    assert "Union" in plan
