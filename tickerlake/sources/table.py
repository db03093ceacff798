"""The storage-agnostic table interface used by the load jobs."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class Table(Protocol):
    """A persisted table with an explicit schema."""

    def exists(self) -> bool:
        """Return whether the table exists."""

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table doesn't exist."""

    def append(self, df: DataFrame) -> object:
        """Append `df`, creating the table if it doesn't exist."""

    def replace(self, df: DataFrame) -> object:
        """Overwrite the table with `df`."""


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    null_exprs = [
        f"cast(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")
