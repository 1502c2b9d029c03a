"""Tests comparing approximate aggregates to exact values and models to baselines on holdout data."""

import math

import pytest

from tests.rough_map import MessyMapGenerator
from tests.support import connect_duckdb, frame, line, member
from trailweave import duckdb_sql
from trailweave.functions.tags import CYCLEWAY_COLUMNS
from trailweave.operators import models
from trailweave.plans import catalog
from trailweave.plans.models import missing_facility_model, route_level_model
from trailweave.plans.routes.reports import line_length_quantiles
from trailweave.plans.tiles.serving import tile_viewers_approx
from trailweave.sources.releases import Release


@pytest.fixture(scope="module")
def source(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="module")
def exact(source):
    connection = connect_duckdb(source)
    return lambda sql: connection.sql(duckdb_sql.expand_includes(sql))


def area_under_roc(labels, scores):
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (len(labels) - num_positives))


def test_length_quantile_rank_error_is_within_half_a_percent(spark, source, exact):
    exact_lengths = exact(
        """SELECT least(bicycle_network, hiking_network), list_sort(list($planar_length))
        FROM $route_lines_build GROUP BY ALL"""
    )
    lengths_by_level = dict(exact_lengths.fetchall())
    rows = line_length_quantiles(spark, source).collect()
    assert {row.level: row.line_count for row in rows} == {
        k: len(v) for k, v in lengths_by_level.items()
    }
    for row in rows:
        lengths = lengths_by_level[row.level]
        count = row.line_count
        for percentile in (10, 50, 90, 99):
            min_rank = max(1, math.floor((percentile / 100 - 0.005) * count))
            max_rank = min(count, math.ceil((percentile / 100 + 0.005) * count))
            assert (
                lengths[min_rank - 1] - 1e-6
                <= row[f"p{percentile}"]
                <= lengths[max_rank - 1] + 1e-6
            )


def test_viewer_estimates_are_within_five_percent(spark, source, exact):
    expected = exact("""SELECT zoom, tile_x, tile_y, count(*), count(DISTINCT viewer_id)
        FROM $requests_with_tile GROUP BY ALL ORDER BY ALL""").fetchall()
    rows = sorted(tile_viewers_approx(spark, source).collect())
    assert [row[:4] for row in rows] == [row[:4] for row in expected]
    assert [row[4] for row in rows] == pytest.approx(
        [row[4] for row in expected], rel=0.05
    )


def test_facility_model_beats_road_class_baseline(spark, source, exact, output):
    labels_pdf = exact("""SELECT DISTINCT osm_id, highway,
            [cycleway, cycleway_left, cycleway_right, cycleway_both] && classed AS label
        FROM highways, (SELECT list(value) AS classed FROM $cycleway_values WHERE class NOT NULL)
        WHERE highway != 'cycleway'""").df()
    roads_pdf = (
        missing_facility_model(spark, source, output)
        .toPandas()
        .merge(labels_pdf, how="outer")
    )
    assert len(roads_pdf) == len(labels_pdf) and roads_pdf.has_facility.equals(
        roads_pdf.label
    )
    assert roads_pdf.score.between(0, 1).all()
    assert roads_pdf.score.mean() == pytest.approx(roads_pdf.label.mean(), abs=0.01)
    auc = area_under_roc(roads_pdf.label, roads_pdf.score)
    baseline_scores = roads_pdf.groupby("highway").label.transform("mean")
    assert auc > area_under_roc(roads_pdf.label, baseline_scores) + 0.05

    metrics = Release(spark, output).read(catalog.MODEL_QUALITY).first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=1e-3)


def test_own_cycleway_tags_do_not_leak_into_road_score(spark):
    def score_way(rows, osm_id):
        scores_df = models.score_facilities(frame(spark, "highways", rows))
        return scores_df.where(scores_df.osm_id == osm_id).first()

    rows = MessyMapGenerator(1).tables()["highways"]
    way = next(
        row
        for row in rows
        if (row["highway"], row["cycleway"]) == ("residential", "lane")
    )
    masked_rows = [
        row | dict.fromkeys(CYCLEWAY_COLUMNS, "") if row is way else row for row in rows
    ]
    before = score_way(rows, way["osm_id"])
    after = score_way(masked_rows, way["osm_id"])
    assert (before.has_facility, after.has_facility) == (True, False)
    assert before.score == after.score


def test_level_model_beats_majority_class_baseline(spark, source, exact, output):
    expected_levels = exact(
        """SELECT relation_id, min($network_level) FROM route_members
        WHERE member_type = 1 AND $is_sound GROUP BY ALL"""
    )
    rows = route_level_model(spark, source, output).collect()
    assert sorted(row[:2] for row in rows) == sorted(expected_levels.fetchall())
    assert {row.suggested_level for row in rows} <= {1, 2, 3, 4}
    labels = [row.level for row in rows if row.level]
    accuracy = sum(row.level == row.suggested_level for row in rows) / len(labels)
    baseline_accuracy = max(map(labels.count, set(labels))) / len(labels)
    assert accuracy >= baseline_accuracy + 0.05

    metrics = Release(spark, output).read(catalog.MODEL_QUALITY).first()
    assert tuple(metrics) == pytest.approx((len(labels), accuracy, baseline_accuracy))


@pytest.mark.parametrize("networks", [["xcn"], ["icn"], ["icn"] * 9 + ["xcn"]])
def test_levels_are_predicted_with_little_or_no_training_data(spark, networks):
    rows = [
        member(i, 1, line((0, 0), (9, 9)), network=network)
        for i, network in enumerate(networks)
    ]
    predictions = models.predict_network_levels(
        frame(spark, "route_members", rows)
    ).collect()
    assert len(predictions) == len(networks)
    assert all(1 <= row.suggested_level <= 4 for row in predictions)
