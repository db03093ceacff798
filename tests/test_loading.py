"""Test that loads can be rerun, interrupted or disabled without losing or duplicating bars."""

from datetime import datetime
from pathlib import Path

import pytest

from tests.compare import assert_tables_equal, run_sql
from tests.rows import day, make_feed_row, create_df, stored, values, write_tables
from tests.work import collect_io_metrics
from tickerlake import cli
from tickerlake.operators import bars, loading
from tickerlake.operators.bars import ordered_bars
from tickerlake.operators.features import with_labels
from tickerlake.plans import forecasting_sql, ingest, ingest_sql, market_sql
from tickerlake.plans.refresh import StageFlags, refresh_and_analyze
from tickerlake.schemas import BAR_KEY, WAREHOUSE_SCHEMAS
from tickerlake.sources.database import DatabaseTable, get_jdbc_url
from tickerlake.sources.files import FileSystemClient
from tickerlake.sources.inputs import read_price_feed
from tickerlake.sources.warehouse import Warehouse


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


@pytest.fixture(params=["parquet", "database"])
def history(request, spark, warehouse):
    if request.param == "parquet":
        return warehouse.table("price_history")
    url = get_jdbc_url(spark, warehouse.folder("database"))
    return DatabaseTable(spark, url, "history", WAREHOUSE_SCHEMAS["price_history"])


@pytest.fixture
def feed(spark):
    rows = [make_feed_row(i, "A", day(i), 10.0 + i) for i in range(4)] + [
        make_feed_row(9, "B", day(0), 5.0)
    ]
    return create_df(spark, rows * 2, "price_feed")


def list_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("*"))


def test_incremental_load_skips_gaps_and_backfill_fills_them(spark, history, feed):
    rows_with_gap = [stored("A", day(0), 1.0), stored("A", day(2), None)]
    history.append(create_df(spark, rows_with_gap, "price_history"))
    assert loading.load_new_bars(history, feed) == 2
    assert loading.load_missing_bars(history, feed) == 1
    assert values(history.read(), "ticker", "bar_date", "close_price", "load_id") == [
        ("A", day(0), 1.0, 1),
        ("A", day(1), 11.0, 3),
        ("A", day(2), None, 1),
        ("A", day(3), 13.0, 2),
        ("B", day(0), 5.0, 2),
    ]


def test_initial_load_creates_table_from_feed_with_missing_columns(history, feed):
    assert not history.exists()
    assert loading.load_new_bars(history, feed.drop("px_dividends", "px_volume")) == 5
    assert values(
        history.read().select("dividends", "volume", "stock_splits").distinct()
    ) == [(None, None, 0.0)]


@pytest.mark.parametrize(
    ("load", "name"),
    [
        (loading.load_new_bars, "price_history"),
        (loading.load_missing_bars, "price_history"),
        (loading.load_by_fetch, "price_history"),
        (loading.upsert_bars, "price_history"),
        (loading.refresh_labels, "labels"),
    ],
)
def test_load_is_idempotent(warehouse, feed, load, name):
    load(warehouse.table(name), feed)
    files_before = list_files(warehouse.root)
    load(warehouse.table(name), feed)
    assert list_files(warehouse.root) == files_before
    assert warehouse.table(name).read().count() == 5


@pytest.mark.parametrize(
    ("heavy_rows", "max_heavy", "scans"),
    [
        (10_000, 1, ["sizes", "comparison", "bars"]),
        (1000, 1, ["sizes", "comparison", "light bars", "heavy bars"]),
        (10, 1, ["sizes", "comparison", "bars"]),
    ],
    ids=["none heavy", "one heavy", "too many to name"],
)
def test_upsert_computes_load_id_and_skewed_tickers_in_one_scan(
    spark, tmp_path, monkeypatch, heavy_rows, max_heavy, scans
):
    monkeypatch.setattr(bars, "HEAVY_ROWS", heavy_rows)
    monkeypatch.setattr(bars, "MAX_HEAVY_TICKERS", max_heavy)
    rows = [
        stored("M", day(i), float(load_id), load_id)
        for load_id in range(30)
        for i in range(100)
    ]
    rows += [stored("A", day(i), 29.0) for i in range(100)]
    tables = {"price_history": rows, "price_feed": [make_feed_row(1, "M", day(5), 1.0)]}
    data_dir = write_tables(tmp_path, tables)
    merged_rows = []
    io_metrics = collect_io_metrics(
        spark,
        lambda: merged_rows.extend(
            ingest.price_history_upsert(spark, data_dir).collect()
        ),
    )
    outcomes = sorted((row.close_price, row.change_type) for row in merged_rows)
    assert outcomes == [(1.0, "updated")] + [(29.0, "unchanged")] * 199
    assert io_metrics["scanned"] // len(rows) == len(scans)


def test_upsert_handles_duplicates_and_nulls_and_assigns_next_load_id(spark, tmp_path):
    rows = [
        stored(None, day(0), 1.0, 7),
        stored("A", None, 2.0),
        stored("A", day(0), 3.0, None),
    ]
    feed_rows = [
        make_feed_row(1, "A", day(0), 4.0),
        make_feed_row(2, None, day(0), 5.0),
        make_feed_row(3, "", day(0), 6.0),
    ]
    feed_rows += [make_feed_row(4, "A", None, 7.0)]
    data_dir = write_tables(
        tmp_path, {"price_history": rows * 2, "price_feed": feed_rows * 2}
    )
    merged_df = ingest.price_history_upsert(spark, data_dir, data_dir)
    assert values(merged_df, *BAR_KEY, "close_price", "change_type") == [
        (None, day(0), 5.0, "inserted"),
        ("", day(0), 6.0, "inserted"),
        ("A", None, 2.0, "unchanged"),
        ("A", day(0), 4.0, "updated"),
    ]
    table = Warehouse(spark, data_dir).table("price_history")
    assert (
        values(table.read().filter("change_type IS NOT NULL"), "load_id") == [(8,)] * 3
    )


def test_upsert_inserts_into_empty_history_and_is_idempotent(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {"price_feed": [make_feed_row(1, "A", day(0), 1.0)]}
    )
    for change_type in ("inserted", "unchanged"):
        merged_df = ingest.price_history_upsert(spark, data_dir, data_dir)
        assert values(merged_df, "close_price", "change_type") == [(1.0, change_type)]


def test_load_and_verify_raises_when_rows_are_not_written(warehouse, feed, monkeypatch):
    table = warehouse.table("price_history")
    monkeypatch.setattr(table, "append", lambda df: None)
    with pytest.raises(RuntimeError, match="still missing"):
        loading.load_and_verify(table, feed, loading.load_new_bars)


def test_restart_after_partial_write_loads_each_batch_exactly_once(
    spark, awkward_dir, warehouse, monkeypatch
):
    table = warehouse.copy_of(awkward_dir, "price_history")
    feed_df = read_price_feed(spark, awkward_dir)
    initial_folders = table.folders()
    original_move = FileSystemClient.move

    def fail_before_second_commit(fs, source, target):
        if len(table.folders()) > len(initial_folders):
            raise OSError("the machine is gone")
        original_move(fs, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="gone"):
        patch.setattr(FileSystemClient, "move", fail_before_second_commit)
        loading.load_by_fetch(table, feed_df)
    assert (
        table.added_since(initial_folders).select("batch_date").distinct().count() == 1
    )

    loading.load_by_fetch(table, feed_df)
    expected = run_sql(awkward_dir, ingest_sql.PRICE_HISTORY_LOAD_RESTART)
    assert_tables_equal(
        table.added_since(initial_folders).select(expected.column_names), expected
    )


def test_later_batch_skips_bars_at_or_before_high_water_mark(spark, warehouse):
    monday = datetime(2024, 4, 1, 23, 59)
    tuesday = datetime(2024, 4, 2)
    rows = [make_feed_row(1, "A", day(5), 1.0, monday)]
    rows += [make_feed_row(i, "A", day(i), 2.0, tuesday) for i in (4, 5, 6)]
    table = warehouse.table("price_history")
    loading.load_by_fetch(table, create_df(spark, rows, "price_feed"))
    assert values(table.read(), "bar_date", "close_price", "batch_date", "load_id") == [
        (day(5), 1.0, monday.date(), 1),
        (day(6), 2.0, tuesday.date(), 2),
    ]


def test_validation_routes_every_feed_row_to_exactly_one_table(
    spark, awkward_dir, warehouse
):
    ingest.feed_validation(spark, awkward_dir, warehouse.root)
    accepted_df, rejected_df = (
        warehouse.table(name).read().select("feed_id")
        for name in ("accepted_feed", "quarantine")
    )
    feed_ids_df = read_price_feed(spark, awkward_dir).select("feed_id").distinct()
    assert_tables_equal(accepted_df.union(rejected_df), feed_ids_df)


def test_capture_report_matches_landing_table_row_counts(spark, awkward_dir, warehouse):
    outcomes_df = ingest.price_fetch_capture(spark, awkward_dir, warehouse.root)
    landing_counts_df = warehouse.table("landing").read().groupBy("ticker").count()
    assert values(landing_counts_df) == values(
        outcomes_df.filter("status = 'captured'"), "symbol", "rows_kept"
    )


def test_refresh_with_load_disabled_analyzes_existing_history(
    spark, awkward_dir, warehouse
):
    summary_df = refresh_and_analyze(
        spark, awkward_dir, warehouse.root, StageFlags(load=False)
    )
    assert values(summary_df.select("bars_added").distinct()) == [(0,)]
    reference_queries = {
        "coefficients": market_sql.INDEX_CORRELATION_JOB,
        "predicted_prices": forecasting_sql.LINEAR_FORECAST_JOB,
    }
    for name, sql in reference_queries.items():
        expected = run_sql(awkward_dir, f"SELECT *, 1::BIGINT AS run_id FROM ({sql})")
        assert_tables_equal(
            warehouse.table(name).read().select(expected.column_names), expected
        )


def test_cli_toggles_stages_and_exports_csv(spark, awkward_dir, warehouse):
    stage_flags = [
        "--directory",
        "--industries",
        "--forest",
        "--no-correlate",
        "--no-forecast",
    ]
    export_dir = warehouse.folder("summary")
    path_args = [awkward_dir, "--out-dir", warehouse.root, "--csv", export_dir]
    cli.main(["refresh_and_analyze", *path_args, *stage_flags])
    written_tables = {
        name for name in WAREHOUSE_SCHEMAS if warehouse.table(name).exists()
    }
    assert written_tables == {
        "symbols",
        "industries",
        "price_history",
        "predicted_prices",
    }
    forecasts_df = (
        warehouse.table("predicted_prices").read().filter("bar_date > '2024-03-28'")
    )
    assert values(forecasts_df.select("model_name").distinct()) == [
        ("Random Forest Regressor",)
    ]
    summary_df = spark.read.csv(export_dir, header=True).select(
        "correlation", "last_forecast"
    )
    assert values(summary_df.distinct()) == [(None, None)]
