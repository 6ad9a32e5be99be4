"""Binary regularised quadratic discriminant analysis, fitted from moments aggregated in Spark.

Each class is a Gaussian. Its covariance is shrunk towards the pooled one, and then towards the
features' overall variances. See Friedman, "Regularized Discriminant Analysis" (JASA 1989).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keeps covariances positive definite even when a feature is constant.
MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class Gaussian:
    """A weighted normal density, stored as the inverse of its covariance's Cholesky factor."""

    mean: np.ndarray
    factor: np.ndarray
    log_scale: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, weight: float) -> Gaussian:
        factor = np.linalg.inv(np.linalg.cholesky(covariance)).T
        return cls(mean, factor, np.log(weight) + np.log(factor.diagonal()).sum())

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density up to a constant, using the squared Mahalanobis distance."""
        whitened = np.einsum("nf,fg->ng", features - self.mean, self.factor)
        return self.log_scale - 0.5 * np.square(whitened).sum(axis=1)


@dataclass(frozen=True)
class Discriminant:
    negative: Gaussian
    positive: Gaussian

    @classmethod
    def fit(cls, moments: np.ndarray, pooling: float, shrinkage: float) -> Discriminant:
        """Fit to the output of ``compute_class_moments``. Pooling and shrinkage must be in [0, 1].

        If either class has no examples, the model always predicts the smoothed positive prior.
        """
        if not (0 <= pooling <= 1 and 0 <= shrinkage <= 1):
            raise ValueError("Pooling and shrinkage must lie between 0 and 1.")
        counts = moments[:, 0, 0]
        overall = moments.sum(axis=0)
        priors = (counts + 1) / (counts.sum() + 2)
        means, covariances = zip(
            *(
                _mean_and_covariance(per_class if counts.all() else overall)
                for per_class in moments
            )
        )
        pooled = np.average(covariances, axis=0, weights=priors)
        ridge = np.diag(
            shrinkage * _mean_and_covariance(overall)[1].diagonal() + MIN_VARIANCE
        )
        blended = (1 - pooling) * np.array(covariances) + pooling * pooled
        return cls(*map(Gaussian.of, means, (1 - shrinkage) * blended + ridge, priors))

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of features."""
        log_odds = self.positive.log_density(features) - self.negative.log_density(
            features
        )
        return np.exp(-np.logaddexp(0, -log_odds))


def compute_class_moments(
    examples: DataFrame,
    extract_features: Callable[[pa.RecordBatch], np.ndarray],
    num_features: int,
) -> np.ndarray:
    """Sum the outer products of ``[1, *features]`` for each ``label``, 0 and 1.

    Each matrix holds the count, sums and cross products. Its size is fixed, and each partition is
    reduced to it before the shuffle. Features are extracted in the same pass, since a separate
    UDF would double the Python workers that every executor keeps alive afterwards.
    """
    shape = (2, num_features + 1, num_features + 1)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            features = extract_features(batch)
            for label in (0, 1):
                augmented = np.insert(
                    features[batch["label"].to_numpy() == label], 0, 1, axis=1
                )
                sums[label] += augmented.T @ augmented
        yield pa.record_batch({"cell": np.arange(sums.size), "total": sums.ravel()})

    partial_sums = examples.mapInArrow(aggregate_partition, "cell bigint, total double")
    moments = np.zeros(shape)
    for cell, total in partial_sums.groupBy("cell").agg(F.sum("total")).collect():
        moments.flat[cell] = total
    return moments


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and covariance from a moment matrix."""
    averages = moments / max(moments[0, 0], 1)
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)
