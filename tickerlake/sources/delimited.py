"""Delimited text I/O: symbol directory ingestion and CSV exports for spreadsheets."""

from pyspark.sql import DataFrame, SparkSession

from tickerlake.operators.directory import parse_directory

# Use RFC 4180 quoting, which spreadsheets expect, and preserve whitespace in values.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spreadsheets are limited to just over one million rows per sheet.
_MAX_ROWS_PER_FILE = 1_000_000


def write_lines(lines_df: DataFrame, path: str, line_sep: str) -> None:
    """Write a single string column as text files in a new directory, skipping nulls."""
    lines_df.dropna().write.text(path, lineSep=line_sep)


def read_symbol_directory(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read and parse a pipe-delimited symbol directory from a file or a folder of files."""
    return parse_directory(
        spark.read.schema("line_text string").text(path, lineSep=line_sep)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files to a new directory, each with a header and within the spreadsheet row limit."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_MAX_ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read `write_csv` output, failing on any record or header that doesn't match the schema."""
    options = {"multiLine": True, "enforceSchema": False, "mode": "FAILFAST"}
    return spark.read.schema(schema).options(**_CSV_OPTIONS, **options).csv(path)
