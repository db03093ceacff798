"""Test that audit partition sizes stay bounded as the price history grows."""

from tests.rows import day, create_df, stored, values
from tickerlake.operators import audit
from tickerlake.session import estimate_shuffle_partitions


def test_audit_partition_count_scales_with_history_size(spark, monkeypatch):
    monkeypatch.setattr(audit, "ROWS_PER_TASK", 20)
    for num_tickers, expected_partitions in ((20, 10), (40, 20)):
        tickers = [f"T{i:02d}" for i in range(num_tickers)]
        rows = [
            stored(ticker, day(i), float(i)) for ticker in tickers for i in range(9)
        ]
        rows += [
            stored(ticker, day(3), 7.0, load_id=2, volume=None) for ticker in tickers
        ]
        counts_df = audit.compute_quality_counts(
            create_df(spark, rows, "price_history")
        )
        assert counts_df.rdd.getNumPartitions() == expected_partitions
        assert values(counts_df) == [(ticker, 10, 9, 1, 1, 1, 0) for ticker in tickers]


def test_shuffle_partitions_exceed_bypass_threshold_only_to_bound_partition_size(spark):
    row_counts = [0, 1_000, 5_000, 32_000, 64_000]
    assert [
        estimate_shuffle_partitions(spark.range(num_rows), 10)
        for num_rows in row_counts
    ] == [8, 100, 200, 200, 400]
