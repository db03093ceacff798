"""Helpers for building small test tables."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerlake.schemas import INPUT_SCHEMAS

CLOSES_SCHEMA = "ticker string, bar_date date, close_price double"


def day(number: int) -> date:
    """Return the date `number` days after 2023-01-01."""
    return date(2023, 1, 1) + timedelta(days=number)


def stored(ticker, bar_date, close, load_id=1, volume=100) -> tuple:
    """Build a `price_history` row with all OHLC prices set to `close`."""
    return (
        ticker,
        bar_date,
        close,
        close,
        close,
        close,
        volume,
        0.0,
        0.0,
        None,
        load_id,
    )


def make_feed_row(
    feed_id, symbol, date_text, close, fetched_at=datetime(2024, 4, 2), request_id=1
) -> tuple:
    """Build a `price_feed` row with all OHLC prices set to `close`."""
    date_str = None if date_text is None else str(date_text)
    prices = (close, close, close, close)
    return (
        feed_id,
        request_id,
        symbol,
        date_str,
        *prices,
        100,
        0.0,
        0.0,
        None,
        fetched_at,
    )


def create_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    """Create an Arrow table from rows; `schema` is a DDL string or the name of an input table."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows; see `create_arrow_table` for `schema`."""
    return spark.createDataFrame(
        create_arrow_table(rows, schema), INPUT_SCHEMAS.get(schema, schema)
    )


def create_closes_df(spark, **closes_by_ticker: list) -> DataFrame:
    """Create a DataFrame of each ticker's close prices on consecutive days."""
    rows = [
        (ticker, day(i), close)
        for ticker, closes in closes_by_ticker.items()
        for i, close in enumerate(closes)
    ]
    return create_df(spark, rows, CLOSES_SCHEMA)


def split_closes_by_index(closes_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split close prices into stock rows and market index (QQQ) rows."""
    return closes_df.where("ticker != 'QQQ'"), closes_df.where("ticker = 'QQQ'")


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted by those columns."""
    columns = columns or df.columns
    return [
        tuple(row)
        for row in df.select(*columns).coalesce(1).orderBy(*columns).collect()
    ]


def write_tables(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every input table as Parquet and return the directory; omitted tables are empty."""
    for name in INPUT_SCHEMAS:
        pq.write_table(
            create_arrow_table(rows_by_table.get(name, []), name),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
