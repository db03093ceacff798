"""Labels and short-window rolling predictors, updated incrementally from the feed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.operators.bars import ticker_date_window
from tickerlake.operators.days import get_block_years, get_day_block, build_day_bitmasks
from tickerlake.operators.features import with_labels, with_predictors
from tickerlake.operators.feed import get_feed_closes
from tickerlake.schemas import BAR_KEY
from tickerlake.session import materialize
from tickerlake.settings import SHORT_WINDOW_SIZES
from tickerlake.sources.changelog import Changelog
from tickerlake.sources.warehouse import Warehouse
from tickerlake.streaming.runner import StreamJob

# A close affects the previous bar's label and the predictors of this many subsequent bars.
_MAX_WINDOW_SIZE = max(SHORT_WINDOW_SIZES)


def _any_arrived() -> Column:
    return F.bool_or("arrived").alias("arrived")


def _select_blocks_near_arrivals(blocks_df: DataFrame, max_bars: int) -> DataFrame:
    """Return each ticker's day blocks within `max_bars` bars of a block flagged as `arrived`."""
    block_window = Window.partitionBy("ticker").orderBy("block")
    offsets_df = blocks_df.withColumn(
        "last", F.sum(F.bit_count("mask")).over(block_window)
    )
    offsets_df = offsets_df.withColumn("first", F.expr("last - bit_count(mask) + 1"))
    prev_arrival = F.max(F.expr("if(arrived, last, NULL)")).over(
        block_window.rowsBetween(-max_bars, 0)
    )
    next_arrival = F.min(F.expr("if(arrived, first, NULL)")).over(
        block_window.rowsBetween(0, max_bars)
    )
    distance = F.least(
        F.col("first") - prev_arrival, next_arrival - F.col("last")
    ).alias("distance")
    return offsets_df.select("ticker", "block", distance).filter(
        f"distance <= {max_bars}"
    )


class StreamingFeatures(StreamJob):
    """Maintain each bar's target, close ratios and trends, handling late and restated bars.

    All closes go to a changelog partitioned by year, and a small bitmask table indexes the days
    present for each ticker. The bitmasks locate a new bar's neighbors, even across a multi-year
    trading halt. Only those closes are read, and only rows the batch can affect are written.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, "features")
        closes_table = warehouse.table("live_feature_closes", by_year=True)
        self.closes = Changelog(closes_table, BAR_KEY, "feed_id")
        self.days = Changelog(warehouse.table("live_feature_days"), ["ticker", "block"])
        self.features = Changelog(warehouse.table("live_features"), BAR_KEY)

    def update(self, batch_df: DataFrame) -> None:
        incoming_df = self.closes.add(get_feed_closes(batch_df)).withColumn(
            "arrived", F.lit(True)
        )
        blocks_df = materialize(
            _select_blocks_near_arrivals(
                self._note_days(incoming_df), _MAX_WINDOW_SIZE + 1
            )
        )
        neighbors_df = (
            self.closes.table.read(years=get_block_years(blocks_df))
            .withColumn("block", get_day_block())
            .join(blocks_df, ["ticker", "block"], "left_semi")
        )
        bars_df = (
            neighbors_df.unionByName(incoming_df, allowMissingColumns=True)
            .groupBy(*BAR_KEY)
            .agg(F.expr("max_by(close_price, feed_id) AS close_price"), _any_arrived())
        )
        is_affected = F.bool_or("arrived").over(
            ticker_date_window().rowsBetween(-_MAX_WINDOW_SIZE, 1)
        )
        labeled_df = with_labels(bars_df.withColumn("affected", is_affected))
        features_df = with_predictors(labeled_df, SHORT_WINDOW_SIZES, volume=False)
        self.features.add(features_df.filter("affected"))

    def result(self) -> DataFrame:
        return self.features.current()

    def _note_days(self, incoming_df: DataFrame) -> DataFrame:
        """Upsert day bitmasks and return all masks for the batch's tickers, flagging updates `arrived`."""
        existing_df = self.days.table.read().join(
            incoming_df.select("ticker"), "ticker", "left_semi"
        )
        masks_df = materialize(
            existing_df.unionByName(
                build_day_bitmasks(incoming_df, "arrived"), allowMissingColumns=True
            )
            .groupBy("ticker", "block")
            .agg(F.bit_or("mask").alias("mask"), _any_arrived())
        )
        self.days.add(masks_df.filter("arrived"))
        return masks_df
