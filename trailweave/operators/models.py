"""Models that suggest likely missing tags to mappers.

Both models are cross-fitted: rows are assigned to folds by hashing their id, and each fold is
scored by a model trained without its labels, so every prediction is out-of-fold.
"""

from functools import partial, reduce

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from trailweave.functions.geometry import bounding_box, end_points, is_sound, length
from trailweave.functions.sql import aliased_columns
from trailweave.functions.tags import (
    CYCLEWAY_COLUMNS,
    NETWORK_LEVELS,
    WAY,
    parse_cycleway,
)
from trailweave.operators.facilities import IS_CYCLEWAY
from trailweave.operators.joins import lookup_join
from trailweave.operators.routes import with_network_level
from trailweave.session import run_concurrently
from trailweave.sources.schemas import HIGHWAY_TAGS
from trailweave.sources.scratch import snapshot

FOLDS = range(5)

_ROAD_TAGS = [tag for tag in HIGHWAY_TAGS if tag not in CYCLEWAY_COLUMNS]
# Grouping keys, coarse to fine. Each level uses the previous one as a prior, weighted in roads.
_PEER_GROUPS = ([], ["highway"], ["highway", "neighbours"], [*_ROAD_TAGS, "neighbours"])
_PRIOR_WEIGHT = 20
_SCORE_BINS = 10_000

_LOCAL_LEVEL = max(NETWORK_LEVELS.values())
_ROUTE_FEATURES = {
    "way_count": "count(1)",
    "length": "sum(length)",
    "mean_way_length": "avg(length)",
    "vertices_per_way": "avg(vertices)",
    "extent": "hypot(max(bbox.xmax) - min(bbox.xmin), max(bbox.ymax) - min(bbox.ymin))",
    "is_bicycle": "int(bool_or(route = 'bicycle'))",
    "has_name": "int(bool_or(has_name))",
    "has_ref": "int(bool_or(has_ref))",
}


def score_facilities(highways: DataFrame) -> DataFrame:
    """Estimate the probability that each road has a cycle lane, track or busway.

    Returns ``osm_id, has_facility, score``. The score is the facility rate among similar roads,
    shrunk towards the rate of a coarser group when the sample is small. Roads are grouped by their
    other tags and by the labels of adjacent roads of the same class, since a facility rarely ends
    where a way happens to be split. Training is a single aggregation whose output scales with the
    tag vocabulary rather than the size of the map.
    """
    facility_exprs = ", ".join(
        f"{parse_cycleway(tag)}.facility" for tag in CYCLEWAY_COLUMNS
    )
    roads = highways.where(f"NOT {IS_CYCLEWAY}").selectExpr(
        "osm_id",
        *_ROAD_TAGS,
        f"int(coalesce({facility_exprs}) IS NOT NULL) AS label",
        _fold_expr("osm_id"),
        f"explode_outer(IF({is_sound('geometry')}, {end_points('geometry')}, NULL)) AS point",
    )
    road_features = _with_neighbour_counts(roads.distinct())
    group_keys = ["model", *_PEER_GROUPS[-1]]
    counts = road_features.groupBy(*group_keys).agg(
        *aliased_columns(
            seen="count_if(fold != model)",
            found="count_if(fold != model AND label = 1)",
        )
    )
    score = "0.5D"
    for peer_keys in _PEER_GROUPS:
        window = f"OVER (PARTITION BY {', '.join(['model', *peer_keys])})"
        positives = f"sum(found) {window}"
        total = f"sum(seen) {window}"
        score = (
            f"(({positives} + {_PRIOR_WEIGHT} * {score}) / ({total} + {_PRIOR_WEIGHT}))"
        )
    scores = counts.selectExpr(*group_keys, f"{score} AS score")
    scored = lookup_join(road_features.where("fold = model"), scores, group_keys)
    return scored.selectExpr("osm_id", "label = 1 AS has_facility", "score")


def predict_network_levels(members: DataFrame) -> DataFrame:
    """Return ``relation_id, level, suggested_level`` using a random forest on route features."""
    ways = with_network_level(
        members.where(f"member_type = {WAY} AND {is_sound('geometry')}")
    )
    routes = snapshot(
        ways.selectExpr(
            "relation_id",
            "osm_id",
            "level",
            "route",
            "name != '' AS has_name",
            "ref != '' AS has_ref",
            "size(geometry) AS vertices",
            f"{length('geometry')} AS length",
            f"{bounding_box('geometry')} AS bbox",
        )
        .distinct()
        .groupBy("relation_id")
        .agg(*aliased_columns(level="min(level)", **_ROUTE_FEATURES))
        .selectExpr("*", "double(level - 1) AS label", _fold_expr("relation_id")),
        labelled_folds="collect_set(nvl2(level, fold, NULL))",
    )
    assembler = VectorAssembler(inputCols=list(_ROUTE_FEATURES), outputCol="features")
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": _LOCAL_LEVEL}}
    route_features = assembler.transform(routes.frame).withMetadata(
        "label", label_metadata
    )

    def predict_fold(fold: int) -> DataFrame:
        held_out = route_features.where(f"fold = {fold}")
        if set(routes.measures["labelled_folds"]) <= {fold}:
            # No training data: default to the local level, which is the most likely.
            return held_out.selectExpr("relation_id", "level", str(_LOCAL_LEVEL))
        classifier = RandomForestClassifier(maxDepth=5, minInstancesPerNode=5, seed=1)
        model = classifier.fit(
            route_features.where(f"level IS NOT NULL AND fold != {fold}")
        )
        return model.transform(held_out).selectExpr(
            "relation_id", "level", "int(prediction) + 1"
        )

    predictions = run_concurrently(
        members.sparkSession, *(partial(predict_fold, fold) for fold in FOLDS)
    )
    return reduce(DataFrame.union, predictions).toDF(
        "relation_id", "level", "suggested_level"
    )


def score_quality(scores: DataFrame) -> DataFrame:
    """Return one row of facility metrics: way count, ROC AUC, mean score and observed rate."""
    bins = scores.groupBy(*aliased_columns(bin=f"int(score * {_SCORE_BINS})")).agg(
        *aliased_columns(
            yes="count_if(has_facility)",
            no="count_if(NOT has_facility)",
            total="sum(score)",
        )
    )
    # Each positive outranks the negatives in lower bins; ties within a bin count as half.
    concordant_pairs = """aggregate(
        sort_array(collect_list(struct(bin, yes, no))),
        struct(0D AS pairs, 0D AS below),
        (so_far, next) -> struct(
            so_far.pairs + next.yes * (so_far.below + next.no / 2) AS pairs,
            so_far.below + next.no AS below)).pairs"""
    return bins.selectExpr(
        "coalesce(sum(yes + no), 0) AS way_count",
        f"try_divide({concordant_pairs}, double(sum(yes)) * sum(no)) AS area_under_roc",
        "sum(total) / sum(yes + no) AS mean_score",
        "sum(yes) / sum(yes + no) AS true_share",
    )


def level_quality(suggestions: DataFrame) -> DataFrame:
    """Return one row of level metrics: route count, accuracy and the majority-class baseline."""
    per_level = suggestions.where("level IS NOT NULL").groupBy("level")
    return per_level.agg(
        *aliased_columns(n="count(1)", hits="count_if(suggested_level = level)")
    ).selectExpr(
        "coalesce(sum(n), 0) AS route_count",
        "sum(hits) / sum(n) AS accuracy",
        "max(n) / sum(n) AS commonest_share",
    )


def _fold_expr(id_column: str) -> str:
    return f"pmod(xxhash64({id_column}), {len(FOLDS)}) AS fold"


def _with_neighbour_counts(road_endpoints: DataFrame) -> DataFrame:
    """Return one row per road and model, counting adjacent roads with and without a facility.

    Each model's held-out fold is excluded from the counts to prevent label leakage.
    """
    road_endpoints = snapshot(road_endpoints).frame
    road_columns = [column for column in road_endpoints.columns if column != "point"]
    indicators = {
        f"seen_{label}_{model}": f"int(label = {label} AND fold != {model})"
        for label in (0, 1)
        for model in FOLDS
    }
    per_endpoint = road_endpoints.where("point IS NOT NULL").groupBy("highway", "point")
    per_endpoint = per_endpoint.agg(
        *aliased_columns(**{name: f"sum({expr})" for name, expr in indicators.items()})
    )
    neighbour_counts = {
        name: f"least(coalesce(sum({name} - {expr}), 0), 2)"
        for name, expr in indicators.items()
    }
    per_road = lookup_join(
        road_endpoints, per_endpoint, ["highway", "point"], "left"
    ).groupBy(*road_columns)
    per_model = ", ".join(
        f"concat(seen_1_{model}, ':', seen_0_{model})" for model in FOLDS
    )
    return snapshot(
        per_road.agg(*aliased_columns(**neighbour_counts))
    ).frame.selectExpr(
        *road_columns, f"posexplode(array({per_model})) AS (model, neighbours)"
    )
