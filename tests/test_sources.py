"""Tests for lossless file and database round trips, and for provider failure isolation."""

from datetime import date, datetime
from itertools import product

import pandas as pd
import pytest
from py4j.protocol import Py4JJavaError

from tests.awkward_market import EDGE_CASE_SYMBOLS, EDGE_CASE_NAMES
from tests.compare import assert_tables_equal
from tests.rows import create_df, values, write_tables
from tickerlake.operators import feed
from tickerlake.operators.directory import get_listed_symbols
from tickerlake.operators.industries import look_up_industries
from tickerlake.plans.refresh import StageFlags, refresh_and_analyze
from tickerlake.sources import delimited
from tickerlake.sources.database import DatabaseTable, get_jdbc_url
from tickerlake.sources.provider import fetch_prices, fetch_profiles
from tickerlake.sources.warehouse import Warehouse

SCHEMA = "ticker string, bar_date date, price double, volume long"
NUMBERS = [
    (0.1 + 0.2, 2**63 - 1),
    (1e-300, -1),
    (1.7976931348623157e308, 0),
    (None, None),
]
DATES = [
    date(1901, 1, 1),
    date(1969, 12, 31),
    date(2023, 12, 31),
    date(2024, 1, 1),
    None,
]


def test_csv_round_trip_preserves_strings_and_numeric_precision(spark, tmp_path):
    char_combos = ["".join(chars) for chars in product('a ,"\\\r\n\t#', repeat=3)]
    texts = [
        text
        for text in [*EDGE_CASE_SYMBOLS, *EDGE_CASE_NAMES, *char_combos, None]
        if text != ""
    ]
    df = create_df(
        spark, [(t, DATES[i % 5], *NUMBERS[i % 4]) for i, t in enumerate(texts)], SCHEMA
    )
    delimited.write_csv(df, str(tmp_path / "export"))
    assert_tables_equal(
        delimited.read_csv(spark, str(tmp_path / "export"), SCHEMA), df, tolerance=0
    )
    for path in (tmp_path / "export").glob("*.csv"):
        assert path.read_text("utf-8").startswith("ticker,bar_date,price,volume\n")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_symbol_directory_keeps_na_symbol_and_drops_header_and_footer(
    spark, tmp_path, line_end
):
    # All entries, including the malformed ones, are synthetic.
    lines = [
        "Symbol|Security Name|Tier|Test|Lot|Fund",
        'NA|"Half quoted |A|N|100|N',
        "|No symbol|A|N|100|N",
        "1E5|Odd lot||N|1,000|",
        "Page written 2024-03-01|||||",
    ]
    (tmp_path / "listed.txt").write_bytes(line_end.join(lines).encode())
    assert values(
        delimited.read_symbol_directory(spark, str(tmp_path / "listed.txt"))
    ) == [
        ("1E5", "Odd lot", None, "N", None, None),
        ("NA", '"Half quoted ', "A", "N", 100, "N"),
    ]


def test_database_round_trip_preserves_rows_across_year_partitions(spark, tmp_path):
    table = DatabaseTable(
        spark, get_jdbc_url(spark, str(tmp_path)), "bars", SCHEMA, connections=3
    )
    texts = [*EDGE_CASE_SYMBOLS, *EDGE_CASE_NAMES, None]
    df = create_df(
        spark, [(t, d, *n) for t, d, n in product(texts, DATES, NUMBERS)], SCHEMA
    )
    table.append(df.limit(3))
    table.replace(df)
    table.append(df)
    assert table.read().rdd.getNumPartitions() == 3
    assert_tables_equal(table.read(), df.union(df), tolerance=0)


def test_exists_raises_when_database_is_unreachable(spark, tmp_path):
    get_jdbc_url(spark, str(tmp_path))
    with pytest.raises(Py4JJavaError):
        DatabaseTable(spark, f"jdbc:derby:{tmp_path}/nowhere", "bars", SCHEMA).exists()


@pytest.fixture
def provider():
    class FakeProvider:
        def history(self, symbol, start):
            if symbol == "DOWN":
                raise TimeoutError("no answer")
            if symbol == "QUIET":
                return pd.DataFrame()
            days = pd.DatetimeIndex(
                [start, "2024-04-02", None], name="Date", tz="Asia/Tokyo"
            )
            response = {
                "Close": [1.0, 2.0, 3.0],
                "Volume": [10, None, 30],
                "Extra": "ignored",
            }
            return pd.DataFrame(response, days)

        def profile(self, symbol):
            return {"NA": {"industry": "Banks", "staff": 12}, "QUIET": {}}[symbol]

    return FakeProvider()


@pytest.fixture
def directory(spark):
    return create_df(
        spark, [("NA",), ("NA",), ("DOWN",), ("QUIET",), (None,)], "symbol string"
    )


def test_fetch_records_empty_and_failing_symbols(directory, provider):
    requests, feed_df = fetch_prices(
        directory, provider, datetime(2024, 4, 3), 50, connections=2
    )
    assert values(requests, "request_id", "symbol") == [
        (50, "DOWN"),
        (51, "NA"),
        (52, "QUIET"),
    ]
    latest_requests = feed.get_latest_requests(get_listed_symbols(directory), requests)
    assert values(
        feed.summarize_fetch_outcomes(
            latest_requests, feed.get_response_rows(latest_requests, feed_df)
        )
    ) == [
        ("DOWN", "error", 0, 0, None, None, "TimeoutError('no answer')"),
        ("NA", "captured", 2, 1, date(1990, 1, 1), date(2024, 4, 2), None),
        ("QUIET", "empty", 0, 0, None, None, None),
    ]
    assert values(
        feed.get_latest_feed_bars(feed_df), "close_price", "volume", "dividends"
    ) == [
        (1.0, 10, None),
        (2.0, None, None),
    ]


def test_industries_are_looked_up_from_profiles(directory, provider):
    profiles = fetch_profiles(directory, provider, datetime(2024, 4, 3), connections=2)
    assert values(look_up_industries(get_listed_symbols(directory), profiles)) == [
        ("DOWN", None),
        ("NA", "Banks"),
        ("QUIET", "N/A"),
    ]


def test_refresh_pipeline_loads_from_live_provider(spark, tmp_path, provider):
    symbols = [(symbol, "A company", "A", "N", 100, "N") for symbol in ("NA", "DOWN")]
    data_dir = write_tables(tmp_path, {"symbols": symbols})
    stages = StageFlags(industries=True, correlate=False, forecast=False)
    refresh_and_analyze(spark, data_dir, data_dir, stages, provider)
    warehouse = Warehouse(spark, data_dir)
    assert values(warehouse.table("price_history").read(), "ticker", "close_price") == [
        ("NA", 1.0),
        ("NA", 2.0),
    ]
    assert values(warehouse.table("industries").read()) == [
        ("DOWN", None, 1),
        ("NA", "Banks", 1),
    ]
