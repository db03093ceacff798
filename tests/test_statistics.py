"""Tests for trends, correlations, ranks and quantiles against independently computed values."""

from datetime import date

import numpy as np
import pytest

from tests.compare import run_sql
from tests.rows import (
    CLOSES_SCHEMA,
    split_closes_by_index,
    create_df,
    create_closes_df,
    values,
)
from tickerlake.operators import index, ranking, trends
from tickerlake.plans.market import approx_return_quantiles
from tickerlake.plans.market_sql import RETURNS_BY_INDUSTRY_AND_YEAR
from tickerlake.session import setting

PANEL_DAYS = [date(2023, 9, d) for d in (26, 27, 28, 29)] + [
    date(2023, 10, d) for d in (2, 3)
]
PANEL = {
    "AAA": [10, 11, 11, 9, 12, 15],
    "QQQ": [100, 102, 101, 99, 103, 106],
    "FLAT": [5, 5, 5, 5, 5, 5],
    "ONE": [None, None, None, 7, 8, None],
    "NEW": [None, None, None, None, None, 3],
}


def approx_rows(rows: list[tuple]) -> list:
    return [pytest.approx(row, abs=1e-6) for row in rows]


@pytest.fixture
def panel(spark):
    rows = [(t, d, float(c)) for t in PANEL for d, c in zip(PANEL_DAYS, PANEL[t]) if c]
    return create_df(spark, rows, CLOSES_SCHEMA)


def test_trends_match_hand_computed_values(panel):
    assert values(trends.evaluate_trends(panel)) == approx_rows(
        [
            ("AAA", 4, 2, -0.3, 10.7, 25.285, -10.237778),
            ("FLAT", 4, 2, 0, 5, 0, None),
            ("ONE", 1, 1, 0, 7, 1, None),
            ("QQQ", 4, 2, -0.4, 101.1, 38.89, -16.284444),
        ]
    )


def test_index_statistics_match_hand_computed_values(panel):
    pairs = index.join_index_closes(*split_closes_by_index(panel))
    assert values(index.compute_close_correlations(pairs)) == approx_rows(
        [("AAA", 6, 0.987763), ("FLAT", 6, None), ("NEW", 1, None), ("ONE", 2, 1)]
    )
    assert values(
        index.compute_betas(index.with_paired_returns(pairs)), "ticker", "beta"
    ) == approx_rows([("AAA", 7.672694), ("FLAT", 0), ("NEW", None), ("ONE", None)])


def test_constant_series_has_null_correlation_across_partitions(spark):
    closes = create_closes_df(spark, QQQ=[float(i) for i in range(99)], FLAT=[0.1] * 99)
    pairs = index.join_index_closes(*split_closes_by_index(closes)).repartition(7)
    assert values(index.compute_close_correlations(pairs)) == [("FLAT", 99, None)]


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so small tables span several partitions, like large ones."""
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield


def test_row_numbers_are_consecutive_across_partitions_with_skew(
    spark, many_slices, monkeypatch
):
    monkeypatch.setattr(ranking, "_RUN", 7)
    numbers = [*range(200, 0, -1), *[77] * 100, None]
    numbered = ranking.with_row_number(
        create_df(spark, [(n,) for n in numbers], "value int"), "id"
    )
    assert values(numbered) == list(enumerate([None, *sorted(numbers[:-1])], start=1))


def test_ties_share_a_rank_across_partitions(spark, many_slices):
    scores = [float(i % 40) for i in range(100)] + [0.0] * 50
    df = create_df(spark, list(enumerate(scores)), "id int, x double")
    ranked = ranking.with_rank(df, "x", "rank")
    assert values(ranked) == [
        (i, x, 1 + sum(y < x for y in scores)) for i, x in enumerate(scores)
    ]


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_return_quantiles_are_within_rank_error_bound(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact = run_sql(data_dir, RETURNS_BY_INDUSTRY_AND_YEAR)
    returns_by_group = {
        (row["industry"], row["y"]): np.array(row["moves"]) for row in exact.to_pylist()
    }
    estimates = approx_return_quantiles(spark, data_dir).collect()
    assert sorted((row.industry, row.bar_year) for row in estimates) == sorted(
        returns_by_group
    )
    for row in estimates:
        returns = returns_by_group[row.industry, row.bar_year]
        assert row.n == len(returns)
        for q, estimate in [(0.01, row.p01), (0.5, row.p50), (0.99, row.p99)]:
            assert estimate in returns
            assert (returns < estimate).sum() <= (q + 0.001) * row.n + 1
            assert (returns <= estimate).sum() >= (q - 0.001) * row.n - 1
