"""Find routes that use almost the same ways with an exact set-similarity join.

Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): under a global ordering of ways, two
similar routes must share a way in their prefixes. Rare ways sort first, so a way that many routes
use generates very few candidate pairs.
"""

from pyspark.sql import DataFrame

from trailweave.functions.sql import literal, aliased_columns, struct
from trailweave.operators.joins import lookup_join, materialize_and_join, spread_join
from trailweave.sources.scratch import snapshot

# Ways are grouped into classes, ordered by the log2 of their frequency and then by hash bucket.
# A route's prefix is derived from its class counts, so no task sorts a whole route.
_HASH_BUCKETS = 4096
_ROUTE_KEY = ["route", "relation_id"]


def find_similar_routes(members: DataFrame, threshold: float) -> DataFrame:
    """Return same-mode relation pairs whose way sets have a Jaccard similarity >= ``threshold``.

    Routes with identical way sets are compared once, through their lowest id (``original``).
    """
    ways = snapshot(members.select(*_ROUTE_KEY, "osm_id").distinct()).frame
    routes = snapshot(_with_canonical_routes(ways)).frame
    canonical_routes = routes.where("relation_id = original").drop("original")
    ways = lookup_join(ways, canonical_routes, _ROUTE_KEY)

    similarity = "shared_ways / (size_a + size_b - shared_ways) AS similarity"
    candidates = _candidate_pairs(snapshot(_prefixes(ways, threshold)).frame, threshold)
    similar_pairs = (
        materialize_and_join(
            candidates,
            ways.selectExpr("route", "relation_id AS a", "osm_id"),
            ["route", "a"],
        )
        .join(
            ways.selectExpr("route", "relation_id AS b", "osm_id"),
            ["route", "b", "osm_id"],
        )
        .groupBy("route", "a", "b", "size_a", "size_b")
        .agg(*aliased_columns(shared_ways="count(1)"))
        .selectExpr("route", "a", "b", "shared_ways", similarity)
        .where(f"similarity >= {literal(threshold)}")
    )
    self_pairs = canonical_routes.selectExpr(
        "route", "relation_id", "relation_id", "size", "1D"
    )
    pairs = similar_pairs.union(self_pairs)
    for canonical_column, relation_column in (("a", "one"), ("b", "other")):
        route_mapping = routes.selectExpr(
            "route",
            f"original AS {canonical_column}",
            f"relation_id AS {relation_column}",
        )
        pairs = spread_join(
            snapshot(pairs).frame, route_mapping, ["route", canonical_column]
        )
    return pairs.where("a != b OR one < other").selectExpr(
        "route",
        "least(one, other) AS relation_a",
        "greatest(one, other) AS relation_b",
        "shared_ways",
        "similarity",
    )


def _with_canonical_routes(ways: DataFrame) -> DataFrame:
    """Return each route's ``size`` and ``original``, matching equal way sets by 128-bit digest."""
    digest = struct(
        high="bit_xor(xxhash64(osm_id))", low="bit_xor(xxhash64(1, osm_id))"
    )
    routes = ways.groupBy(*_ROUTE_KEY).agg(
        *aliased_columns(size="count(1)", digest=digest)
    )
    way_set_key = ["route", "size", "digest"]
    canonical_routes = routes.groupBy(*way_set_key).agg(
        *aliased_columns(original="min(relation_id)")
    )
    return lookup_join(routes, canonical_routes, way_set_key).drop("digest")


def _prefixes(ways: DataFrame, threshold: float) -> DataFrame:
    """Return each route's prefix: enough leading ways that any similar route must contain one.

    ``is_early`` marks the shorter prefix that suffices when the other route is at least as large.
    """
    # Subtract an epsilon so that floating-point error can only lengthen a prefix.
    min_overlap_with_larger = 2 * threshold / (1 + threshold) - 1e-9
    way_class = f"int(log2(count(1))) * {_HASH_BUCKETS} + pmod(xxhash64(osm_id), {_HASH_BUCKETS})"
    classes = ways.groupBy("route", "osm_id").agg(
        *aliased_columns(class_id=way_class, uses="count(1)")
    )
    classified_ways = lookup_join(ways, classes, ["route", "osm_id"])
    preceding_count = (
        "sum(count) OVER (PARTITION BY route, relation_id ORDER BY class_id) - count"
    )
    prefix_bounds = (
        classified_ways.groupBy(*_ROUTE_KEY, "size", "class_id")
        .count()
        .selectExpr("*", f"(size - ({preceding_count})) / size AS share_left")
        .where(f"share_left >= {literal(threshold)}")
        .groupBy(*_ROUTE_KEY)
        .agg(
            *aliased_columns(
                last="max(class_id)",
                last_early=f"max(class_id) FILTER (WHERE share_left >= {literal(min_overlap_with_larger)})",
            )
        )
    )
    prefixes = lookup_join(
        classified_ways.where("uses > 1"), prefix_bounds, _ROUTE_KEY
    ).where("class_id <= last")
    return prefixes.selectExpr(
        *_ROUTE_KEY, "osm_id", "size", "class_id <= last_early AS is_early"
    )


def _candidate_pairs(prefixes: DataFrame, threshold: float) -> DataFrame:
    """Return route pairs ``a, b``, smaller first, with overlapping prefixes and similar sizes."""
    pairs = spread_join(
        prefixes.where("is_early")
        .drop("is_early")
        .toDF("route", "a", "osm_id", "size_a"),
        prefixes.drop("is_early").toDF("route", "b", "osm_id", "size_b"),
        ["route", "osm_id"],
        f"array(size_a, a) < array(size_b, b) AND size_a / size_b >= {literal(threshold)}",
    )
    return pairs.drop("osm_id").distinct()
