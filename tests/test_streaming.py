"""Tests that streaming matches batch despite late data, restatements, duplicates and a crash."""

from datetime import datetime
from math import nan

import pyarrow.parquet as pq
import pytest
from tests.rows import day, make_feed_row, create_df, values
from tickerlake.operators.forecasts import get_current_forecasts
from tickerlake.sources.warehouse import Warehouse
from tickerlake.streaming.features import StreamingFeatures
from tickerlake.streaming.monitors import (
    StreamingForecastErrors,
    StreamingIndexCorrelation,
)
from tickerlake.streaming.prices import StreamingPrices

# SPARSE trades every 100 days, so its adjacent bars span block and year boundaries.
INITIAL_ROWS = [
    make_feed_row(1000 + i, "SPARSE", day(100 * i), 10.0 + i * 7 % 5)
    for i in range(-9, 9)
]
INITIAL_ROWS += [
    make_feed_row(2000 + i, "DENSE", day(i), 20.0 + i * 3 % 7)
    for i in range(-90, 90)
    if i != 30
]
INITIAL_ROWS += [make_feed_row(3000, "GONE", day(200), 1.0)]
INDEX_ROWS = [
    make_feed_row(4000 + i, "QQQ", day(i), 300.0 + i * 5 % 11)
    for i in range(-200, 201, 10)
]
LATE_ROWS = [
    make_feed_row(1, "DENSE", day(89), 99.0),
    make_feed_row(2, "DENSE", day(30), 5.0),
    make_feed_row(5000, "SPARSE", day(-50), 1.0),
    make_feed_row(5001, "GONE", day(200), nan),
    make_feed_row(5002, "DENSE", day(88), 77.0),
]
FEED_BATCHES = [
    INITIAL_ROWS,
    INDEX_ROWS,
    [make_feed_row(6000, "DENSE", "junk", 1.0)],
    LATE_ROWS + INITIAL_ROWS[:1],
]
FORECASTS = [
    (ticker, day(i), 21.0, "1", None, 1)
    for ticker in ("DENSE", "GONE")
    for i in (-5, 30, 88, 89, 200)
]
REQUEST_BATCHES = [
    [
        (1, "A", datetime(2024, 4, 2, 23, 59, 59), "timeout"),
        (2, "B", datetime(2024, 4, 3), None),
    ],
    [(3, "A", datetime(2024, 4, 2, 23), ""), (4, "", datetime(2024, 4, 3), "timeout")],
    [
        (5, "A", datetime(2001, 1, 1), None),
        (6, "a", datetime(2024, 4, 2, 23, 30), "timeout"),
    ],
]


def create_forecast_monitor(warehouse: Warehouse) -> StreamingForecastErrors:
    past_forecasts = create_df(warehouse.spark, FORECASTS, "past_forecasts")
    return StreamingForecastErrors(warehouse, get_current_forecasts(past_forecasts))


def test_late_bar_rewrites_only_affected_features(spark, tmp_path):
    job = StreamingFeatures(Warehouse(spark, str(tmp_path)))
    job.update(create_df(spark, INITIAL_ROWS, "price_feed"))
    feature_dirs = job.features.table.folders()
    day_mask_dirs = job.days.table.folders()
    job.update(
        create_df(spark, [make_feed_row(2, "DENSE", day(30), 5.0)], "price_feed")
    )
    written_df = job.features.table.added_since(feature_dirs)
    assert values(written_df, "ticker", "bar_date") == [
        ("DENSE", day(i)) for i in range(29, 36)
    ]
    assert values(job.days.table.added_since(day_mask_dirs), "ticker") == [("DENSE",)]


def test_index_bar_recomputes_only_its_month(spark, tmp_path):
    job = StreamingIndexCorrelation(Warehouse(spark, str(tmp_path)))
    job.update(create_df(spark, INITIAL_ROWS + INDEX_ROWS, "price_feed"))
    dirs_before = job.summaries.table.folders()
    job.update(
        create_df(spark, [make_feed_row(9000, "QQQ", day(3), 5.0)], "price_feed")
    )
    written_df = job.summaries.table.added_since(dirs_before)
    assert values(written_df, "ticker", "month_start") == [
        ("DENSE", day(0)),
        ("SPARSE", day(0)),
    ]


def test_restated_price_appends_one_row_without_rewriting_existing_data(
    spark, tmp_path
):
    job = StreamingPrices(Warehouse(spark, str(tmp_path)))
    job.update(create_df(spark, INITIAL_ROWS, "price_feed"))
    dirs_before = job.bars.table.folders()
    job.update(
        create_df(spark, [make_feed_row(9000, "GONE", day(200), 5.0)], "price_feed")
    )
    assert job.bars.table.folders()[:-1] == dirs_before
    assert job.bars.table.added_since(dirs_before).count() == 1
    assert values(job.result().filter("ticker = 'GONE'"), "close_price") == [(5.0,)]
