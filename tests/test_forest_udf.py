"""Test that forests fitted in the JVM use no Python UDFs and match NumPy predictions exactly."""

import numpy as np
import pyarrow as pa
import pytest

from tests.rows import day, create_df, stored, values, write_tables
from tickerlake.operators.splits import split_holdout
from tickerlake.plans import refresh
from tickerlake.settings import Study
from tickerlake.sources.warehouse import ParquetTable

FEATURES = ["x", "y"]


def uses_python_udf(df) -> bool:
    return "InArrow" in df._jdf.queryExecution().executedPlan().toString()


def generate_feature_tables(num_tables: int, max_rows: int):
    """Yield (features, labels) pairs with ties, constants, NaNs and extreme values.

    The last 20 rows of each feature matrix are unlabeled.
    """
    rng = np.random.default_rng(num_tables)
    extremes = [0.0, -0.0, 1.0, np.nextafter(1, 2), -3.0, 1e18]
    for i in range(num_tables):
        n, num_features = [1, 2, max_rows, rng.integers(1, max_rows)][
            min(i, 3)
        ], i % 12 + 1
        random_walk = rng.normal(size=n + 20).cumsum()
        feature_candidates = [
            *((random_walk + rng.normal(0, 0.2, n + 20)).round(1) for _ in range(4)),
            rng.integers(3, size=n + 20),
            np.ones(n + 20),
            rng.choice([*extremes, np.inf], n + 20),
            np.where(rng.random(n + 20) < 0.05, np.nan, random_walk),
        ]
        label_candidates = [
            rng.integers(2, size=n),
            (40 + random_walk[:n]).round(2),
            rng.choice(extremes, n),
        ]
        features = np.column_stack(
            [
                feature_candidates[k]
                for k in rng.integers(len(feature_candidates), size=num_features)
            ]
        )
        yield features, label_candidates[rng.integers(3)].astype(float)


def get_allocated_bytes(spark) -> int:
    """Return the total bytes allocated by the JVM thread serving the current Python thread."""
    management_factory = spark._jvm.java.lang.management.ManagementFactory
    interface = spark._jvm.java.lang.Class.forName("com.sun.management.ThreadMXBean")
    method = interface.getMethod("getCurrentThreadAllocatedBytes", None)
    return method.invoke(management_factory.getThreadMXBean(), None)


@pytest.fixture
def examples(spark):
    """Return labeled rows in random date order for four tickers: one long, one always rising, two short."""
    rng = np.random.default_rng(8)
    rows = [
        (
            ticker,
            day(i),
            rng.normal(),
            None if i == 70 else i % 7,
            int(rng.random() < up_probability),
        )
        for ticker, num_bars, up_probability in [
            ("A", 83, 0.5),
            ("UP", 40, 1),
            ("B", 20, 0.5),
            ("C", 3, 0.5),
        ]
        for i in rng.permutation(num_bars).tolist()
    ]
    return create_df(
        spark, rows, "ticker string, bar_date date, x double, y long, target int"
    )


def test_refresh_and_backtest_runs_without_python_udfs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("pyspark.sql.GroupedData.applyInArrow", None)
    history_rows = [stored("A", day(i), 10.0 + i % 2) for i in range(401)]
    data_dir = write_tables(tmp_path, {"price_history": history_rows})
    scores_df = refresh.refresh_and_backtest(
        spark, data_dir, study=Study(first_fold=300, step=20)
    )
    assert values(scores_df) == [("A", 5, 100, day(399), 0.5, 1.0, True)]


def test_max_partition_bytes_is_lowered_only_during_backtest(
    spark, tmp_path, monkeypatch
):
    conf_key = "spark.sql.files.maxPartitionBytes"
    append_run = ParquetTable.append_run
    observed_values = []

    def spy_append_run(table, df):
        observed_values.append(spark.conf.get(conf_key))
        return append_run(table, df)

    monkeypatch.setattr(ParquetTable, "append_run", spy_append_run)
    data_dir = write_tables(tmp_path, {"price_history": [stored("A", day(400), 10.0)]})
    original_value = spark.conf.get(conf_key)
    refresh.refresh_and_backtest(spark, data_dir)
    assert observed_values == [str(32 << 20)]
    assert spark.conf.get(conf_key) == original_value
