"""Test text statistics against a brute-force reference and robust estimates on injected outliers."""

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_edge_cases,
    create_documents_df,
    create_df,
    generate_low_quality_text,
    collect_sorted,
    generate_prose,
)
from tickerlake.llm.mcd import RobustCovariance, chi_square_cdf, chi_square_quantile
from tickerlake.llm.quality_rules import (
    COUNT_COLUMNS,
    evaluate_documents,
    compute_text_statistics,
)
from tickerlake.llm.tables import DOCUMENTS_SCHEMA

POINTS_SCHEMA = "group string, point array<double>, group_rows long"


def reference_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated_positions),
        len(set(words)),
        len(re.findall("[A-Z]", text)),
        len(re.findall("[0-9]", text)),
    )


def assert_counts(spark, texts):
    actual = collect_sorted(
        compute_text_statistics(create_documents_df(spark, texts)),
        "doc_id",
        *COUNT_COLUMNS,
    )
    assert actual == [
        (doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)
    ]


def test_counts_match_reference_for_edge_case_and_long_texts(spark):
    assert_counts(
        spark,
        [
            *EDGE_CASE_TEXTS,
            generate_prose(1, 150_000),
            generate_low_quality_text(1),
            generate_prose(2),
            generate_prose(2),
        ],
    )


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text("ab é\n\t#", max_size=60), min_size=20, max_size=60))
def test_counts_match_reference_for_random_texts(spark, texts):
    assert_counts(spark, texts)


def test_chi_square_matches_published_tables():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(0.999, 7) == pytest.approx(24.322, abs=1e-3)


def fit_robust_covariance(spark, points, **options):
    points_df = create_df(
        spark, [("g", point, len(points)) for point in points.tolist()], POINTS_SCHEMA
    )
    estimate = RobustCovariance(points.shape[1], **options).fit(points_df).first()
    whitening = np.reshape(estimate.whitening, (points.shape[1], -1))
    return np.array(estimate.center), np.linalg.inv(whitening.T @ whitening)


def test_mcd_estimate_matches_exhaustive_subset_search(spark):
    points = 10 * np.random.default_rng(1).standard_t(2, (12, 2))
    consistency_factor = 0.75 / chi_square_cdf(chi_square_quantile(0.75, 2), 4)

    def compute_scatter_matrix(subset):
        return consistency_factor * np.cov(np.array(subset).T, bias=True) + np.eye(2)

    best_subset = min(
        combinations(points, 9),
        key=lambda subset: np.linalg.det(compute_scatter_matrix(subset)),
    )
    center, covariance = fit_robust_covariance(spark, points, support=0.75)
    np.testing.assert_allclose(center, np.mean(best_subset, axis=0))
    np.testing.assert_allclose(covariance, compute_scatter_matrix(best_subset))


def test_distributed_estimate_matches_single_task_estimate(spark):
    rng = np.random.default_rng(2)
    true_covariance = np.array([[400.0, 300.0], [300.0, 400.0]])
    inliers = rng.multivariate_normal([5, -5], true_covariance, 3000)
    points = np.vstack([inliers, rng.normal([80, -80], 5, (1200, 2))])
    single_task, distributed = (
        fit_robust_covariance(spark, points, task_rows=task_rows)
        for task_rows in (len(points), 200)
    )
    for center, covariance in (single_task, distributed):
        np.testing.assert_allclose(center, [5, -5], atol=2)
        np.testing.assert_allclose(covariance[0, 1] / covariance[0, 0], 0.75, atol=0.06)
    np.testing.assert_allclose(distributed[0], single_task[0], atol=0.3)
    np.testing.assert_allclose(distributed[1], single_task[1], rtol=0.03)


def rejected(spark, rows):
    docs_df = create_df(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], DOCUMENTS_SCHEMA
    )
    return {row.doc_id for row in evaluate_documents(docs_df).collect() if not row.kept}


def test_outliers_are_detected_per_origin_with_fallback_to_broader_group(spark):
    markup = [generate_low_quality_text(3 * n) for n in range(60)]
    outliers = [(generate_low_quality_text(n), "en", "blog") for n in range(900, 909)]
    outliers += [
        (generate_prose(1), "de", "markup"),
        (generate_low_quality_text(3), "en", "tiny"),
        (generate_low_quality_text(6), None, None),
    ]
    inliers = [(generate_prose(n, 60 + 9 * n), "en", "blog") for n in range(150)]
    inliers += [(text, "de", "markup") for text in markup]
    inliers += [
        (generate_prose(500), "en", "tiny"),
        (generate_prose(501), None, None),
        (generate_prose(2, 4000), "en", "blog"),
    ]
    assert rejected(spark, outliers + inliers) == set(range(len(outliers)))


def test_near_duplicate_majority_does_not_skew_baseline(spark):
    near_duplicates = [
        (f"{generate_low_quality_text(2)} {n:x}z", "en", "blog") for n in range(300)
    ]
    clean_docs = [(generate_prose(n), "en", "blog") for n in range(60)]
    assert rejected(spark, near_duplicates + clean_docs) == set(range(300))


def test_small_corpus_uses_only_base_rules(spark):
    unique_words = [f"w{n}" for n in range(50)]
    word_lists = [
        unique_words,
        unique_words[:49],
        unique_words + ["x"] * 50,
        unique_words[:49] + ["x"] * 50,
        [],
    ]
    docs_df = create_documents_df(spark, [*map(" ".join, word_lists), None])
    evaluated_df = evaluate_documents(
        add_edge_cases(docs_df, "kept", "point", "origin", "n_words", "group")
    )
    expected_kept = [True, True, False, True, False, False, False]
    expected = [
        (doc_id, not kept, kept, None)
        for doc_id, kept in zip([0, *range(6)], expected_kept)
    ]
    assert (
        collect_sorted(evaluated_df, "doc_id", "base_failed", "kept", "distance")
        == expected
    )


def test_empty_input(spark):
    assert evaluate_documents(create_documents_df(spark, [])).collect() == []
