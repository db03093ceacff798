"""Tests for the physical plans of jobs when tables are too large to broadcast."""

import re

import pytest
from tickerlake.operators.bars import current_bars
from tickerlake.operators.per_ticker import backtest_direction
from tickerlake.plans import evaluation, forecasting, market, modeling, refresh
from tickerlake.session import setting
from tickerlake.sources.inputs import read_price_history


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        yield


def find_plan_operators(df, pattern: str) -> list:
    """Return the physical plan operators whose node name matches the regex `pattern`."""
    matches = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        matches += [node] if re.match(pattern, node.nodeName()) else []
    return matches


@pytest.mark.parametrize(
    "job",
    [
        modeling.direction_labels,
        modeling.rolling_features,
        modeling.walk_forward_folds,
        market.industry_correlation,
        market.index_beta,
        market.rolling_index_correlation,
        forecasting.linear_walk_forward,
        forecasting.training_window_comparison,
    ],
)
def test_bars_are_shuffled_once_without_index_duplicates_or_python_udfs(
    spark, awkward_dir, job
):
    result = job(spark, awkward_dir)
    result.collect()
    shuffle_counts = [
        op.metrics().apply("shuffleRecordsWritten").value()
        for op in find_plan_operators(result, "Exchange")
    ]
    history = read_price_history(spark, awkward_dir)
    assert (
        0 < sum(shuffle_counts) < 1.25 * current_bars(history).count() < history.count()
    )
    assert not find_plan_operators(
        result, ".*(Python|Arrow|Pandas|Cartesian|NestedLoop)"
    )


@pytest.mark.parametrize(
    "job",
    [
        market.top_sustained_correlation,
        forecasting.linear_trend_evaluation,
        evaluation.forecast_errors,
    ],
)
def test_scans_push_down_date_filters_and_prune_columns(spark, awkward_dir, job):
    scans = [
        scan.metadata()
        for scan in find_plan_operators(job(spark, awkward_dir), "Scan parquet")
    ]
    history_scans = [scan for scan in scans if "run_id" not in scan.apply("ReadSchema")]
    assert history_scans
    for scan in history_scans:
        assert "bar_date" in scan.apply("DataFilters")
        assert not re.search("open_price|volume|dividends", scan.apply("ReadSchema"))


def count_history_scans(spark, run_job) -> int:
    """Count price history scans in all queries that `run_job` triggers, including eager ones."""
    store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_queries() -> dict:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        recent = store.executionsList(max(store.executionsCount() - 30, 0), 30)
        return {
            recent.apply(i).executionId(): recent.apply(i) for i in range(recent.size())
        }

    last_id = max(get_recent_queries(), default=-1)
    with setting(spark, "spark.sql.maxMetadataStringLength", 10_000):
        run_job().collect()
    plans = (
        query.physicalPlanDescription()
        for query_id, query in get_recent_queries().items()
        if query_id > last_id
    )
    return sum(
        len(re.findall(r"Location: .*price_history\.parquet", plan)) for plan in plans
    )


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        (modeling.direction_labels, ["summary", "stocks", "heavy index"]),
        (modeling.model_set_load, ["summary", "stocks", "heavy index"]),
        (market.index_correlation_job, ["summary", "stocks", "index"]),
        (
            refresh.refresh_and_analyze,
            ["load", "summary", "stocks", "heavy index", "index"],
        ),
    ],
)
def test_history_has_no_redundant_scans(spark, awkward_dir, job, scans):
    assert count_history_scans(spark, lambda: job(spark, awkward_dir)) == len(scans)
