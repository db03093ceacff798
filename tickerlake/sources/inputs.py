"""Readers for the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tickerlake.schemas import INPUT_SCHEMAS
from tickerlake.sources.warehouse import Warehouse


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema; missing columns are read as null."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        *Warehouse(spark, data_dir).input_paths(table_name)
    )


def read_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored price history, including duplicates and restatements."""
    return read_input(spark, data_dir, "price_history")


def read_price_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw price feed as received from the provider."""
    return read_input(spark, data_dir, "price_feed")
