"""Regularized quadratic discriminant analysis (Friedman, 1989) for the class labels 0 and 1.

The model is fitted from *moments*: the per-class sum of outer products x x', where x is a feature
row with a 1 prepended. This single matrix holds the count, sums and cross products, and can be
summed across any number of tasks.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from trailweave.llm.kernels.batches import Batches, to_totals_batch

SCORES_SCHEMA = pa.schema({"doc_id": pa.int64(), "score": pa.float64()})

# Prevents a singular covariance matrix when a feature is constant in the training data.
_MIN_VARIANCE = 1e-4


class Shrinkage(NamedTuple):
    """Weights for shrinking a class covariance toward the pooled covariance, then its diagonal."""

    pooled: float
    diagonal: float


class Gaussian(NamedTuple):
    """Per-class Gaussian. ``whitening`` is the inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to a constant shared by all classes."""
        mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(axis=1)
        return self.log_weight - mahalanobis / 2


class Discriminant(NamedTuple):
    """Binary Gaussian classifier with an optional calibration ``slope``.

    Gaussian log odds grow quadratically with distance and quickly become overconfident. Calibration
    replaces them with ``slope * arcsinh(log_odds)``, which preserves their order and sign.
    """

    negative: Gaussian
    positive: Gaussian
    shrinkage: Shrinkage
    slope: float | None = None

    @classmethod
    def fit(cls, moments: np.ndarray, shrinkage: Shrinkage) -> "Discriminant":
        """Fit the model from per-class moments.

        If either class has no rows, both get the same distribution and differ only in their prior.
        """
        priors = (moments[:, 0, 0] + 1) / (moments[:, 0, 0].sum() + 2)
        if not moments[:, 0, 0].all():
            moments = np.broadcast_to(np.eye(moments.shape[1]), moments.shape)
        counts = moments[:, :1, :1]
        means = moments[:, :1, 1:] / counts
        covariances = moments[:, 1:, 1:] / counts - means.mT @ means
        pooled = (covariances * counts).sum(axis=0) / counts.sum()
        diagonal = np.diag(pooled.diagonal() + _MIN_VARIANCE)

        classes = []
        for mean, covariance, prior in zip(means[:, 0], covariances, priors):
            covariance = covariance + shrinkage.pooled * (pooled - covariance)
            factor = np.linalg.cholesky(
                covariance + shrinkage.diagonal * (diagonal - covariance)
            )
            log_weight = np.log(prior) - np.log(factor.diagonal()).sum()
            classes.append(Gaussian(mean, np.linalg.inv(factor), log_weight))
        return cls(*classes, shrinkage)

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return self.positive.log_density(features) - self.negative.log_density(features)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted probability of class 1 for each row."""
        log_odds = self.log_odds(features)
        if self.slope is not None:
            log_odds = self.slope * np.arcsinh(log_odds)
        return np.exp(-np.logaddexp(0, -log_odds))


def sum_moments(batches: Batches, shape: tuple[int, ...]) -> Batches:
    """Sum the moments for each fold and label.

    Reads ``fold, label, statistics`` rows and yields this task's partial sums as ``TOTALS_SCHEMA``.
    """
    moments = np.zeros(shape)
    for batch in batches:
        rows = np.insert(_matrix(batch), 0, 1.0, axis=1)
        folds = batch["fold"].to_numpy()
        labels = batch["label"].to_numpy()
        for fold, label in np.ndindex(shape[:2]):
            group_rows = rows[(folds == fold) & (labels == label)]
            moments[fold, label] += group_rows.T @ group_rows
    yield to_totals_batch(moments)


def sum_errors(
    batches: Batches, candidates: Sequence[Sequence[Discriminant]]
) -> Batches:
    """Sum the squared errors for each candidate, which has one model per fold.

    Reads ``fold, label, statistics`` rows and yields this task's partial sums as ``TOTALS_SCHEMA``.
    """
    errors = np.zeros(len(candidates))
    for batch in batches:
        rows = _matrix(batch)
        folds = batch["fold"].to_numpy()
        labels = batch["label"].to_numpy()
        for fold in np.unique(folds):
            fold_rows, fold_labels = rows[folds == fold], labels[folds == fold]
            errors += [
                np.square(models[fold].score(fold_rows) - fold_labels).sum()
                for models in candidates
            ]
    yield to_totals_batch(errors)


def sum_losses(
    batches: Batches,
    models: Sequence[Discriminant],
    slopes: np.ndarray,
    targets: np.ndarray,
) -> Batches:
    """Sum the log loss for each calibration slope against the per-label ``targets``.

    Reads ``fold, label, statistics`` rows and yields this task's partial sums as ``TOTALS_SCHEMA``.
    """
    losses = np.zeros(len(slopes))
    for batch in batches:
        rows = _matrix(batch)
        folds = batch["fold"].to_numpy()
        labels = batch["label"].to_numpy()
        for fold in np.unique(folds):
            log_odds = np.outer(
                slopes, np.arcsinh(models[fold].log_odds(rows[folds == fold]))
            )
            fold_targets = targets[labels[folds == fold]]
            losses += (np.logaddexp(0, log_odds) - fold_targets * log_odds).sum(axis=1)
    yield to_totals_batch(losses)


def score_rows(batches: Batches, model: Discriminant) -> Batches:
    """Score ``doc_id, statistics`` rows and return ``SCORES_SCHEMA`` batches."""
    return (
        pa.record_batch([batch["doc_id"], model.score(_matrix(batch))], SCORES_SCHEMA)
        for batch in batches
    )


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["statistics"].flatten().to_numpy().reshape(batch.num_rows, -1)
