"""Price tables updated incrementally from the feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.signals import price_increased
from tickerlake.operators.bars import (
    ticker_date_window,
    get_last_n_rows,
    get_latest_records,
)
from tickerlake.operators.feed import get_latest_feed_bars, get_feed_closes
from tickerlake.schemas import BAR_KEY
from tickerlake.sources.changelog import Changelog
from tickerlake.sources.warehouse import Warehouse
from tickerlake.streaming.runner import StreamJob


class StreamingPrices(StreamJob):
    """Maintain one bar per ticker and day, deduplicated by highest `feed_id`, not arrival order."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, "prices")
        self.bars = Changelog(warehouse.table("live_prices"), BAR_KEY, "feed_id")

    def update(self, batch_df: DataFrame) -> None:
        self.bars.add(get_latest_feed_bars(batch_df))

    def result(self) -> DataFrame:
        return self.bars.current()


class StreamingLatestBars(StreamJob):
    """Maintain each ticker's latest close and whether it rose from the previous bar.

    Dates are never deleted, so an older date can't become one of the latest two again. Only two
    rows per ticker need to be retained.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, "latest_bars")
        self.table = warehouse.table("live_last_closes")

    def update(self, batch_df: DataFrame) -> None:
        combined_df = self.table.read().unionByName(get_feed_closes(batch_df))
        self.table.replace(
            get_last_n_rows(
                get_latest_records(combined_df, BAR_KEY, "feed_id"), count=2
            )
        )

    def result(self) -> DataFrame:
        lagged_df = self.table.read().select(
            *BAR_KEY,
            "close_price",
            F.lag("bar_date").over(ticker_date_window()).alias("previous_date"),
            F.lag("close_price").over(ticker_date_window()).alias("previous_close"),
        )
        return get_last_n_rows(lagged_df).withColumn(
            "rose", price_increased("previous_close", "close_price")
        )
