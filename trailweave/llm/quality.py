"""Score document quality with a regularised quadratic discriminant over text statistics.

Training uses every labelled row: tasks sum moments, and only those fixed-size sums are collected.
Scoring needs no shuffle. A document's score depends only on its text.
"""

from collections.abc import Sequence
from itertools import product, starmap
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from trailweave.llm.corpus import (
    sum_partition_arrays,
    map_batches,
    select_texts,
    exclude_ids,
)
from trailweave.llm.kernels.discriminant import (
    SCORES_SCHEMA,
    Discriminant,
    Shrinkage,
    score_rows,
    sum_errors,
    sum_losses,
    sum_moments,
)
from trailweave.llm.kernels.text_statistics import (
    STATISTIC_NAMES,
    STATISTICS_SCHEMA,
    measure_texts,
)
from trailweave.sources.scratch import snapshot_to_parquet

THRESHOLD = 0.3
NUM_FOLDS = 4
SHRINKAGES = tuple(
    starmap(Shrinkage, product((0.6, 0.3, 0.1, 0.03, 0.01), (0.003, 0.03, 0.1)))
)
CALIBRATION_SLOPES = 2 ** np.linspace(-3, 3, 25)


class FeaturizedDocuments(NamedTuple):
    """Documents paired with their precomputed ``doc_id, statistics`` features.

    The training, scoring and filtering functions accept this in place of a documents DataFrame.
    """

    documents: DataFrame
    statistics: DataFrame


def featurize_documents(documents: DataFrame) -> FeaturizedDocuments:
    """Compute and materialise the features once, for reuse in both training and scoring."""
    return FeaturizedDocuments(
        documents, snapshot_to_parquet(_ensure_featurized(documents).statistics).frame
    )


def fit_quality_model(
    documents: DataFrame | FeaturizedDocuments,
    labels: DataFrame,
    shrinkages: Sequence[Shrinkage] = SHRINKAGES,
) -> Discriminant:
    """Fit a classifier on ``labels``, where ``quality`` is 1 (good) or 0 (bad) per ``doc_id``.

    Selects the shrinkage with the lowest cross-validated squared error, taking the first on ties,
    then calibrates the scores on the same folds. Null and other label values are ignored, and
    labels are deduplicated. Unless both classes have examples, every text scores the smoothed
    fraction of good labels, or 0.5 if there are no labels.
    """
    valid_labels = labels.where("quality IN (0, 1)").selectExpr(
        "doc_id", "int(quality) AS label"
    )
    # Computing features for unlabelled texts too is cheaper than shuffling all texts to join first.
    features = _ensure_featurized(documents).statistics
    examples = snapshot_to_parquet(
        features.join(valid_labels.distinct(), "doc_id").selectExpr(
            f"pmod(xxhash64(statistics), {NUM_FOLDS}) AS fold", "label", "statistics"
        )
    ).frame
    shape = (NUM_FOLDS, 2, len(STATISTIC_NAMES) + 1, len(STATISTIC_NAMES) + 1)
    moments_by_fold = sum_partition_arrays(examples, sum_moments, shape, shape)
    moments = moments_by_fold.sum(axis=0)
    candidates = [
        [
            Discriminant.fit(moments - held_out, shrinkage)
            for held_out in moments_by_fold
        ]
        for shrinkage in shrinkages
    ]
    errors = sum_partition_arrays(examples, sum_errors, (len(candidates),), candidates)
    best_index = errors.round(9).argmin()
    slope = _calibrate(examples, candidates[best_index], *moments[:, 0, 0])
    return Discriminant.fit(moments, shrinkages[best_index])._replace(slope=slope)


def score_documents(
    documents: DataFrame | FeaturizedDocuments, model: Discriminant
) -> DataFrame:
    """Return ``doc_id, score`` with each row's probability of being good, even for empty texts."""
    return map_batches(
        _ensure_featurized(documents).statistics, score_rows, SCORES_SCHEMA, model
    )


def drop_low_quality(
    documents: DataFrame | FeaturizedDocuments,
    model: Discriminant,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the documents that score at least ``threshold``."""
    scores = score_documents(documents, model)
    rejected_ids = snapshot_to_parquet(
        scores.where(scores["score"] < threshold).select("doc_id")
    )
    return exclude_ids(_ensure_featurized(documents).documents, rejected_ids)


def _calibrate(
    examples: DataFrame,
    fold_models: Sequence[Discriminant],
    num_negative: float,
    num_positive: float,
) -> float | None:
    """Return the slope with the lowest cross-validated log loss, or None if a class is missing.

    Targets are smoothed (Platt, 1999) so that error-free folds do not lead to overconfident scores.
    """
    if not (num_negative and num_positive):
        return None
    targets = np.array(
        [1 / (num_negative + 2), (num_positive + 1) / (num_positive + 2)]
    )
    losses = sum_partition_arrays(
        examples,
        sum_losses,
        CALIBRATION_SLOPES.shape,
        fold_models,
        CALIBRATION_SLOPES,
        targets,
    )
    return float(CALIBRATION_SLOPES[losses.round(9).argmin()])


def _ensure_featurized(
    documents: DataFrame | FeaturizedDocuments,
) -> FeaturizedDocuments:
    if isinstance(documents, FeaturizedDocuments):
        return documents
    return FeaturizedDocuments(
        documents,
        map_batches(select_texts(documents), measure_texts, STATISTICS_SCHEMA),
    )
