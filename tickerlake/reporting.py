"""Run summaries, written to the `tickerlake` logger."""

import logging

from pyspark.sql import DataFrame

log = logging.getLogger("tickerlake")


def log_summary(title: str, summary_df: DataFrame) -> None:
    """Collect and log a summary, e.g. one row per year. Its size must not grow with ticker count."""
    for row in sorted(summary_df.collect(), key=str):
        log.info(
            "%s: %s", title, ", ".join(f"{k}={v}" for k, v in row.asDict().items())
        )
