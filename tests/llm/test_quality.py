"""Test the discriminant against the Gaussian formula and the classifier on held-out documents."""

from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.discriminant import (
    MIN_VARIANCE,
    Discriminant,
    compute_class_moments,
)
from tallyhouse.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    score_quality,
    extract_text_features,
)
from tests.helpers import bag_of, make_df, rows_of, collect_column
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_text

LABEL_SCHEMA = "doc_id bigint, quality int"
# Deliberate corruptions used to generate synthetic low-quality text.
TEXT_CORRUPTIONS = (
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(word for word in text.split() for _ in range(6)),
)
HIGH_QUALITY_DOCS = [
    (doc_id, generate_text(doc_id, 30 + 3 * doc_id)) for doc_id in range(120)
]
LOW_QUALITY_DOCS = [
    (doc_id, TEXT_CORRUPTIONS[doc_id % 3](generate_text(doc_id, 80)))
    for doc_id in range(120, 160)
]
LABELS = [(doc_id, int(doc_id < 120)) for doc_id in range(0, 160, 2)]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [(None, 0), (1, None), (3, 7), (999, 0), LABELS[0]]
    return fit_quality_model(
        make_documents(spark, HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS),
        make_df(spark, LABELS + edge_case_labels, LABEL_SCHEMA),
    )


def test_probabilities_match_gaussian_posterior(spark):
    rng = np.random.default_rng(0)
    class_samples = [
        rng.normal(size=(size, 3)) @ rng.normal(size=(3, 3)) for size in (40, 90)
    ]
    rows = [
        (label, point.tolist())
        for label, samples in enumerate(class_samples)
        for point in samples
    ]
    train_df = make_df(spark, rows, "label int, features array<double>").repartition(5)
    moments = compute_class_moments(
        train_df, lambda batch: np.array(batch["features"].to_pylist()), 3
    )
    fitted_model = Discriminant.fit(moments, pooling=0.3, shrinkage=0.1)

    priors = np.array([41, 91]) / 132
    class_covs = [np.cov(samples.T, bias=True) for samples in class_samples]
    pooled_cov = priors[0] * class_covs[0] + priors[1] * class_covs[1]
    ridge = np.diag(0.1 * np.vstack(class_samples).var(axis=0) + MIN_VARIANCE)
    points, densities = rng.normal(size=(20, 3)), []
    for samples, class_cov, prior in zip(class_samples, class_covs, priors):
        shrunk_cov = 0.9 * (0.7 * class_cov + 0.3 * pooled_cov) + ridge
        centred = points - samples.mean(axis=0)
        mahalanobis_sq = (centred @ np.linalg.inv(shrunk_cov) * centred).sum(axis=1)
        densities.append(
            prior * np.exp(-mahalanobis_sq / 2) / np.sqrt(np.linalg.det(shrunk_cov))
        )
    assert fitted_model.probability(points) == pytest.approx(
        densities[1] / sum(densities)
    )


def test_drops_low_quality_documents_and_preserves_others(spark, model):
    filtered_df = drop_low_quality(
        make_documents(spark, HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS), model
    )
    assert bag_of(filtered_df) == bag_of(make_documents(spark, HIGH_QUALITY_DOCS))


def test_edge_case_rows_are_scored_on_text_only(spark, model):
    scores = rows_of(score_quality(make_documents(spark, EDGE_CASE_ROWS), model))
    assert Counter(doc_id for doc_id, _ in scores) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[-1] == dict(scores)[-2]
    assert rows_of(score_quality(make_documents(spark, []), model)) == []


def test_feature_extraction_does_not_truncate_long_text():
    prefix = generate_text(1, 50_000).encode()
    assert extract_text_features(prefix + b" ###") != extract_text_features(
        prefix + b" abc"
    )


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.5), ([(doc_id, 1) for doc_id in range(8)], 0.9)]
)
def test_scores_equal_smoothed_prior_when_a_class_is_missing(spark, labels, expected):
    docs_df = make_documents(spark, HIGH_QUALITY_DOCS[:10] + LOW_QUALITY_DOCS[:3])
    scores_df = score_quality(
        docs_df, fit_quality_model(docs_df, make_df(spark, labels, LABEL_SCHEMA))
    )
    assert collect_column(scores_df, "score") == pytest.approx([expected] * 13)


def test_training_respects_max_examples(spread_spark):
    labels_df = make_df(
        spread_spark, [(doc_id, 1) for doc_id, _ in HIGH_QUALITY_DOCS], LABEL_SCHEMA
    )
    fitted_model = fit_quality_model(
        make_documents(spread_spark, HIGH_QUALITY_DOCS), labels_df, max_examples=18
    )
    [smoothed_prior] = fitted_model.probability(np.array([extract_text_features(b"")]))
    assert 0.5 < smoothed_prior <= 19 / 20 + 1e-9


def test_held_out_accuracy(spark, larger_data):
    labels_df = queries.read_table(spark, larger_data, "labels")
    held_out_df = (
        queries.quality_scores(spark, larger_data)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    confusion = bag_of(held_out_df.select("quality", "predicted"))
    for label in (0, 1):
        assert (
            confusion[label, label]
            >= 0.9 * (confusion[label, 0] + confusion[label, 1])
            > 0
        )
