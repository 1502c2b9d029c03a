"""Model jobs. Each publishes its predictions and a one-row table of holdout metrics."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trailweave.operators import models
from trailweave.plans import catalog
from trailweave.sources.inputs import read_input
from trailweave.sources.releases import publish


def missing_facility_model(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Score each road's facility probability. High scores with no facility suggest missing tags."""
    scores = models.score_facilities(read_input(spark, source, "highways"))
    return _publish_predictions(spark, output, scores, models.score_quality)


def route_level_model(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Predict route levels from geometry, to help fix routes dropped for invalid network codes."""
    predictions = models.predict_network_levels(
        read_input(spark, source, "route_members")
    )
    return _publish_predictions(spark, output, predictions, models.level_quality)


def _publish_predictions(
    spark: SparkSession,
    output: str | None,
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    with publish(spark, output) as draft:
        draft.write(catalog.PREDICTIONS, predictions)
        stored_predictions = draft.read(catalog.PREDICTIONS)
        draft.write(catalog.MODEL_QUALITY, evaluate(stored_predictions))
    return stored_predictions
