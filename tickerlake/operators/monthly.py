"""Aggregate daily bars to calendar months."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def aggregate_monthly_bars(bars: DataFrame) -> DataFrame:
    """Aggregate daily bars into one bar per ticker and month, ignoring null values.

    `close_growth` is the ratio of the close to the previous calendar month's close, if both are
    positive. `volume` is null if the sum overflows a long.
    """
    monthly_bars = bars.groupBy(
        "ticker", F.trunc("bar_date", "month").alias("month_start")
    ).agg(
        F.expr("count(*) AS bar_count"),
        F.expr(
            "min_by(open_price, if(open_price IS NULL, NULL, bar_date)) AS open_price"
        ),
        F.expr("max(high_price) AS high_price"),
        F.expr("min(low_price) AS low_price"),
        F.expr(
            "max_by(close_price, if(close_price IS NULL, NULL, bar_date)) AS close_price"
        ),
        F.expr("try_cast(sum(cast(volume AS decimal(20))) AS long) AS volume"),
        F.expr("sum(dividends) AS dividends"),
    )
    window = Window.partitionBy("ticker").orderBy("month_start")
    close = F.col("close_price")
    previous_close = F.lag("close_price").over(window)
    is_consecutive = F.add_months(F.lag("month_start").over(window), 1) == F.col(
        "month_start"
    )
    growth = F.when(
        is_consecutive & (close > 0) & (previous_close > 0), close / previous_close
    )
    return monthly_bars.withColumn("close_growth", growth)
