"""Tests for classifier optimality and the held-out accuracy of co-training."""

from pathlib import Path

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_edge_cases,
    create_documents_df,
    create_df,
    generate_low_quality_text,
    collect_sorted,
    generate_prose,
)
from tickerlake.llm.cotraining import CoTraining, build_feature_views, score_quality
from tickerlake.llm.logistic import (
    Calibration,
    SparseRows,
    encode_features,
    fit_logistic,
    sigmoid,
)
from tickerlake.llm.tables import DOCUMENTS_SCHEMA, SCHEMAS, read_table


def test_sparse_fit_matches_dense_optimum():
    rng = np.random.default_rng(1)
    rows = np.arange(300).repeat(6)
    buckets = rng.integers(20, size=1800).astype(np.uint64)
    counts = np.bincount(20 * rows + buckets.astype(int), minlength=6000).reshape(
        300, 20
    )
    dense = np.column_stack([np.sqrt(counts / 6), np.ones(300)])
    labels = rng.random(300) < sigmoid(dense @ rng.normal(0, 2, 21))
    weights = np.zeros(21)
    for _ in range(30):
        p = sigmoid(dense @ weights)
        hessian = dense.T * (p * (1 - p)) @ dense + 0.1 * np.eye(21)
        weights -= np.linalg.solve(hessian, dense.T @ (p - labels) + 0.1 * weights)
    sparse = SparseRows(encode_features(rows, buckets << 48, 300))
    margins = sparse.margins(fit_logistic(sparse, labels))
    np.testing.assert_allclose(sigmoid(margins), sigmoid(dense @ weights), atol=0.02)


def test_calibration_corrects_overconfidence():
    rng = np.random.default_rng(2)
    log_odds = rng.normal(0, 2, 20_000)
    calibration = Calibration.fit(
        4 * log_odds - 2, rng.random(20_000) < sigmoid(log_odds)
    )
    assert (calibration.slope, calibration.intercept) == pytest.approx(
        (0.25, 0.5), abs=0.04
    )


def test_metadata_pseudo_labels_train_content_view_on_unlabeled_vocabulary(spark):
    """Source separates good from bad documents; some bad ones use vocabulary with no labels."""
    lang_sources = [("en", "good"), ("de", "bad")] * 100
    rows = [
        (n, generate_prose(n, 80, lang), "xx", source)
        for n, (lang, source) in enumerate(lang_sources)
    ]
    unlabeled_texts = [generate_prose(n, 80, "ru") for n in range(100)]
    rows += [(1000 + n, text, "xx", "bad") for n, text in enumerate(unlabeled_texts)]
    docs = create_df(spark, rows, DOCUMENTS_SCHEMA)
    labels = create_df(spark, [(n, 1 - n % 2) for n in range(120)], SCHEMAS["labels"])

    def mean_content_score(rounds):
        scores = score_quality(docs, labels, CoTraining(rounds=rounds, confidence=0.8))
        return scores.filter("doc_id >= 1000").agg({"content_score": "avg"}).first()[0]

    assert mean_content_score(0) > 0.3 and mean_content_score(2) < 0.1


def test_accuracy_on_held_out_labels(spark, sample_dir):
    # A 50% split of the smaller sample's labels has only two examples of one low-quality type.
    larger_sample_dir = str(Path(sample_dir).with_name("sf0.1"))
    docs, labels = (
        read_table(spark, larger_sample_dir, name) for name in ("documents", "labels")
    )
    scores = score_quality(docs, labels.filter("doc_id % 2 = 0"))
    held_out = scores.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    label_scores = np.array(collect_sorted(held_out, "quality", "score"))
    for quality in 0, 1:
        assert (
            np.mean(label_scores[label_scores[:, 0] == quality, 1].round() == quality)
            >= 0.97
        )
    assert np.mean((label_scores[:, 0] - label_scores[:, 1]) ** 2) < 0.005


def test_pseudo_labeling_skips_duplicates_and_labeled_documents(spark):
    texts = [
        generate_low_quality_text(n) if n % 2 else generate_prose(n) for n in range(80)
    ] + [generate_prose(99)] * 200
    labels = create_df(spark, [(n, 1 - n % 2) for n in range(80)], SCHEMAS["labels"])
    trainer = CoTraining(rounds=2, confidence=0.6, max_labeled=60)
    model = trainer.fit(build_feature_views(create_documents_df(spark, texts)), labels)
    assert model.pseudo_labels == {"content": 1, "metadata": 1}


def test_handles_edge_case_rows_and_labels(spark):
    texts = (
        [
            generate_low_quality_text(n) if n % 2 else generate_prose(n)
            for n in range(40)
        ]
        + EDGE_CASE_TEXTS
        + [generate_prose(1, 100_000)]
    )
    docs = create_df(
        spark, [(n, text, None, None) for n, text in enumerate(texts)], DOCUMENTS_SCHEMA
    )
    edge_case_labels = [(0, 1), (1, 1), (2, None), (3, 7), (None, 1), (999, 0)]
    labels = create_df(
        spark, [(n, 1 - n % 2) for n in range(40)] + edge_case_labels, SCHEMAS["labels"]
    )
    docs = add_edge_cases(docs, "score", "content", "label", "quality")
    scores = collect_sorted(
        score_quality(docs, labels, CoTraining(rounds=1)), "doc_id", "score", "kept"
    )
    assert [row[0] for row in scores] == [0, *range(len(texts))] and scores[
        0
    ] == scores[1]
    assert all(0 < row[1] < 1 for row in scores)
    assert [row[2] for row in scores[1:41]] == [True, False] * 20


def test_handles_empty_labels_and_empty_input(spark):
    labels = create_df(spark, [], SCHEMAS["labels"])
    assert (
        collect_sorted(
            score_quality(create_documents_df(spark, ["a", None]), labels), "score"
        )
        == [(0.5,)] * 2
    )
    assert score_quality(create_documents_df(spark, []), labels).collect() == []
