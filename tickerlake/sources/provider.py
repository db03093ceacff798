"""Fetch data for every listed symbol from a market data provider, running on the executors.

Results use the `price_requests`, `price_feed` and `company_profiles` schemas, so downstream
processing is the same for live requests and landed files.
"""

from collections.abc import Iterator, Mapping
from datetime import date, datetime
from typing import Protocol

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerlake.operators.directory import get_listed_symbols, assign_record_ids
from tickerlake.schemas import FEED_VALUES_DDL, INPUT_SCHEMAS
from tickerlake.session import materialize
from tickerlake.settings import FETCH_START

# Maps column names in the provider response to feed column names.
PROVIDER_TO_FEED_COLUMNS = {
    "Date": "date_text",
    "Open": "px_open",
    "High": "px_high",
    "Low": "px_low",
    "Close": "px_close",
    "Volume": "px_volume",
    "Dividends": "px_dividends",
    "Stock Splits": "px_stock_splits",
    "Capital Gains": "px_capital_gains",
}

# Size of the feed ID range reserved per request; exceeds the number of representable dates.
_IDS_PER_REQUEST = 10_000_000


class MarketDataProvider(Protocol):
    """A market data service client. It is pickled, so it should connect lazily."""

    def history(self, symbol: str, start: date) -> pd.DataFrame:
        """Return daily bars from `start`, with `Date` as a column or as the index."""

    def profile(self, symbol: str) -> Mapping[str, object]:
        """Return company profile attributes, such as `industry`."""


def _build_requests(
    directory_df: DataFrame, id_col: str, first_id: int, connections: int
) -> DataFrame:
    """Build one request with an ID per symbol, repartitioned to the provider's concurrency limit."""
    symbols_with_ids = assign_record_ids(get_listed_symbols(directory_df))
    requests = symbols_with_ids.selectExpr(
        f"record_id + {first_id - 1} AS {id_col}", "symbol"
    )
    return requests.repartition(connections, "symbol")


def fetch_prices(
    directory_df: DataFrame,
    provider: MarketDataProvider,
    fetched_at: datetime,
    first_request_id: int = 1,
    start: date = FETCH_START,
    connections: int = 32,
) -> tuple[DataFrame, DataFrame]:
    """Fetch each symbol's price history and return the request log and the feed rows.

    Failed symbols are recorded and skipped. Responses are checkpointed before use, because
    recomputing them would call the provider again and could return different rows.
    """
    schema = (
        "request_id long, symbol string, error_text string, "
        f"bars array<struct<date_text string, {FEED_VALUES_DDL}>>"
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def fetch_history(request: dict) -> pa.RecordBatch:
        try:
            response = provider.history(request["symbol"], start).reset_index()
            response = response if response.empty else response.astype({"Date": str})
            bars = pa.Table.from_pandas(
                response.rename(columns=PROVIDER_TO_FEED_COLUMNS)
            ).to_pylist()
            return pa.RecordBatch.from_pylist([request | {"bars": bars}], arrow_schema)
        except Exception as error:
            return pa.RecordBatch.from_pylist(
                [request | {"error_text": repr(error)}], arrow_schema
            )

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            fetch_history(request) for batch in batches for request in batch.to_pylist()
        )

    requests = _build_requests(
        directory_df, "request_id", first_request_id, connections
    )
    responses = materialize(requests.mapInArrow(fetch_partition, schema))
    fetch_timestamp = F.expr(f"TIMESTAMP_NTZ '{fetched_at}'")
    request_log = responses.withColumn("requested_at", fetch_timestamp)
    feed = (
        responses.selectExpr("request_id", "symbol", "posexplode(bars) AS (line, bar)")
        .selectExpr(f"request_id * {_IDS_PER_REQUEST} + line AS feed_id", "*", "bar.*")
        .withColumn("fetched_at", fetch_timestamp)
    )
    return (
        request_log.to(StructType.fromDDL(INPUT_SCHEMAS["price_requests"])),
        feed.to(StructType.fromDDL(INPUT_SCHEMAS["price_feed"])),
    )


def fetch_profiles(
    directory_df: DataFrame,
    provider: MarketDataProvider,
    looked_up_at: datetime,
    first_lookup_id: int = 1,
    connections: int = 32,
) -> DataFrame:
    """Fetch each symbol's company profile. Failed lookups populate `error_text` instead."""
    schema = INPUT_SCHEMAS["company_profiles"]
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def fetch_profile(request: dict) -> dict:
        try:
            profile_items = provider.profile(request["symbol"]).items()
            result = {
                "profile": {
                    str(k): None if v is None else str(v) for k, v in profile_items
                }
            }
        except Exception as error:
            result = {"error_text": repr(error)}
        return request | result | {"looked_up_at": looked_up_at}

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [fetch_profile(request) for request in batch.to_pylist()], arrow_schema
            )

    requests = _build_requests(directory_df, "lookup_id", first_lookup_id, connections)
    return materialize(requests.mapInArrow(fetch_partition, schema))
