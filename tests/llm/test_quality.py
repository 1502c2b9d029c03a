import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    collect_sorted_tuples,
    normalize_rows,
)
from trailweave.llm import queries
from trailweave.llm.kernels.discriminant import Discriminant, Shrinkage
from trailweave.llm.kernels.text_statistics import TextStatisticsExtractor
from trailweave.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    featurize_documents,
    score_documents,
)


def generate_low_quality_text(seed: int) -> str:
    """Generate synthetic low-quality text: all caps, repetitive or symbol-heavy."""
    words = generate_text(seed, 40 + seed % 50).split()
    return [" ".join(words).upper(), " ".join(words[:2] * 30), "### ".join(words)][
        seed % 3
    ]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


def logistic(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def log_odds(
    classes: list[np.ndarray], shrinkage: Shrinkage, points: np.ndarray
) -> np.ndarray:
    pooled = sum(np.cov(rows.T, bias=True) * len(rows) for rows in classes) / sum(
        map(len, classes)
    )
    diagonal = np.diag(pooled.diagonal() + 1e-4)
    log_probs = []
    for rows in classes:
        cov = (1 - shrinkage.pooled) * np.cov(
            rows.T, bias=True
        ) + shrinkage.pooled * pooled
        cov = (1 - shrinkage.diagonal) * cov + shrinkage.diagonal * diagonal
        centered = points - rows.mean(axis=0)
        distances = (centered @ np.linalg.inv(cov) * centered).sum(axis=1)
        log_probs.append(
            np.log(len(rows) + 1) - (distances + np.linalg.slogdet(cov).logabsdet) / 2
        )
    return log_probs[1] - log_probs[0]


def test_scores_match_gaussian_posterior_with_shrinkage():
    rng = np.random.default_rng(0)
    classes = [
        rng.normal(size=(size, 3)) @ rng.normal(size=(3, 3)) + 1 for size in (30, 90)
    ]
    augmented = [np.insert(rows, 0, 1, axis=1) for rows in classes]
    model = Discriminant.fit(
        np.array([rows.T @ rows for rows in augmented]), Shrinkage(0.25, 0.1)
    )
    points = rng.normal(size=(20, 3))
    expected = logistic(log_odds(classes, model.shrinkage, points))
    assert model.score(points) == pytest.approx(expected)


def test_query_matches_locally_fitted_model(spark, sample, sample_rows):
    extractor = TextStatisticsExtractor()
    classes = [[], []]
    features = {
        doc_id: extractor.measure(text.encode()) for doc_id, text in sorted(sample_rows)
    }
    for label in pq.read_table(f"{sample}/labels.parquet").to_pylist():
        if zlib.crc32(str(label["doc_id"]).encode()) % 5:
            classes[label["quality"]].append(features[label["doc_id"]])
    model = queries.quality_model(spark, sample)[1]
    logits = log_odds(
        [*map(np.array, classes)], model.shrinkage, np.array([*features.values()])
    )
    expected = logistic(model.slope * np.arcsinh(logits))
    scores = [
        row[2] for row in collect_sorted_tuples(queries.quality_scores(spark, sample))
    ]
    assert scores == pytest.approx(expected, abs=1e-6)


def test_scores_are_calibrated_for_label_noise(spark):
    texts = [
        (
            n,
            (
                generate_low_quality_text(n)
                if n % 4 == 0
                else generate_text(n, 20 + n % 300)
            ),
        )
        for n in range(1200)
    ]
    noisy_labels = np.array([(n % 4 > 0) != (n % 21 == 0) for n in range(1200)])
    labels_df = labels(spark, [(n, int(noisy_labels[n])) for n in range(800)])
    model = fit_quality_model(documents(spark, texts), labels_df)
    extractor = TextStatisticsExtractor()
    test_features = np.array(
        [extractor.measure(text.encode()) for _, text in texts[800:]]
    )

    def log_loss(scores: np.ndarray) -> float:
        return -np.log(
            np.where(noisy_labels[800:], scores, 1 - scores).clip(1e-15)
        ).mean()

    calibrated = model.score(test_features)
    raw = logistic(model.log_odds(test_features))
    assert log_loss(calibrated) < log_loss(raw)
    assert ((calibrated > 0.5) == (raw > 0.5)).all()
    assert 0.001 < calibrated.min() and calibrated.max() < 0.999


def test_scores_are_not_overconfident_on_very_short_texts(spark, sample):
    model = queries.quality_model(spark, sample)[1]
    extractor = TextStatisticsExtractor()
    # Synthetic low-quality texts. The first one's features resemble those of any two-word phrase.
    texts = b"asdf qwer", b"", b"### $$$", b"AAA AAA"
    scores = model.score(np.array([extractor.measure(text) for text in texts]))
    assert scores[0] < 0.99 and scores[1:].max() < 0.3


def test_empty_input_fits_model_and_returns_no_scores(spark):
    empty_df = featurize_documents(documents(spark, []))
    assert score_documents(
        empty_df, fit_quality_model(empty_df, labels(spark, [(1, 1)]))
    ).isEmpty()


def test_drops_unseen_low_quality_documents_and_scores_edge_cases(spark):
    training_rows = [
        (
            n,
            (
                generate_low_quality_text(n)
                if n % 4 == 0
                else generate_text(n, 20 + 3 * n)
            ),
        )
        for n in range(120)
    ]
    label_rows = [(n, int(n % 4 > 0)) for n in range(120)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (3, 7),
    ]
    model = fit_quality_model(
        documents(spark, training_rows), labels(spark, label_rows)
    )

    df = documents(
        spark,
        [
            (n, generate_low_quality_text(n) if n < 206 else generate_text(n, 150))
            for n in range(200, 212)
        ],
    )
    filtered_df = drop_low_quality(df, model)
    assert filtered_df.dtypes == df.dtypes
    assert [row[0] for row in collect_sorted_tuples(filtered_df)] == list(
        range(206, 212)
    )

    scores = collect_sorted_tuples(
        score_documents(documents(spark, make_edge_case_documents()), model)
    )
    assert [doc_id for doc_id, _ in scores] == [
        doc_id for doc_id, _ in normalize_rows(make_edge_case_documents())
    ]
    assert all(0 <= score <= 1 for _, score in scores)
    assert scores[0][1] == scores[1][1]


@pytest.mark.parametrize(("marks", "score"), [([], 0.5), ([(1, 1), (3, 1)], 0.75)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, marks, score):
    df = documents(spark, make_edge_case_documents())
    scores = score_documents(df, fit_quality_model(df, labels(spark, marks))).collect()
    assert [row.score for row in scores] == pytest.approx([score] * 8)


def test_query_is_accurate_on_held_out_labels(spark, sample, sample_rows):
    rows = queries.quality_scores(spark, sample).collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        doc_id for doc_id, _ in sample_rows
    )
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert row.predicted == (row.score >= 0.3)

    label_columns = pq.read_table(f"{sample}/labels.parquet").to_pydict()
    y_true = dict(zip(label_columns["doc_id"], label_columns["quality"]))
    correct = [
        r.predicted == y_true[r.doc_id]
        for r in rows
        if r.held_out and r.doc_id in y_true
    ]
    assert len(correct) > 50 and np.mean(correct) >= 0.97
