"""Jobs that maintain the symbol directory and each symbol's industry."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators import directory
from tickerlake.operators.industries import look_up_industries
from tickerlake.operators.loading import get_next_id
from tickerlake.sources.delimited import read_symbol_directory, write_lines
from tickerlake.sources.inputs import read_price_history, read_input
from tickerlake.sources.provider import MarketDataProvider, fetch_profiles
from tickerlake.sources.warehouse import Warehouse


def symbol_directory_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the latest directory download as text and overwrite the `symbols` table from it.

    This is a full refresh that loads every well-formed line, including duplicates. If the download
    can't be read, the existing table is left unchanged.
    """
    warehouse = Warehouse(spark, out_dir)
    table = warehouse.copy_of(data_dir, "symbols")
    lines = directory.get_latest_download(
        read_input(spark, data_dir, "symbol_file_lines")
    )
    download_dir = warehouse.new_folder("downloads")
    line_sep = "\r\n"
    write_lines(lines, download_dir, line_sep)
    return table.replace(read_symbol_directory(spark, download_dir, line_sep))


def symbol_directory_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which symbols the latest download would add, remove or rename.

    A load overwrites the whole directory, so use this to catch a truncated download beforehand.
    """
    lines = directory.get_latest_download(
        read_input(spark, data_dir, "symbol_file_lines")
    )
    existing_symbols = read_input(spark, data_dir, "symbols")
    return directory.diff_directories(
        existing_symbols, directory.parse_directory(lines)
    )


def symbol_list_numbered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential record IDs in symbol order to build the work list for a fetch.

    Duplicate symbols are kept and sorted by their remaining columns, so the IDs are deterministic.
    """
    return directory.assign_record_ids(read_input(spark, data_dir, "symbols")).orderBy(
        "record_id"
    )


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each known symbol is listed, has price history and has an industry.

    The three tables are loaded independently, so a symbol may be missing from any of them.
    """
    return directory.compute_symbol_coverage(
        read_input(spark, data_dir, "symbols"),
        read_price_history(spark, data_dir),
        read_input(spark, data_dir, "industries"),
    )


def industry_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    provider: MarketDataProvider | None = None,
) -> DataFrame:
    """Append each listed symbol's industry to `industries` and report its row count in that table.

    Profiles are fetched from `provider` if given, otherwise read from the `company_profiles` input.
    """
    warehouse = Warehouse(spark, out_dir)
    table = warehouse.copy_of(data_dir, "industries")
    listed_symbols = directory.get_listed_symbols(
        warehouse.copy_of(data_dir, "symbols").read()
    )
    if provider:
        profiles = fetch_profiles(listed_symbols, provider, datetime.now())
    else:
        profiles = read_input(spark, data_dir, "company_profiles")
    industries = look_up_industries(listed_symbols, profiles)
    appended_df = table.append(
        industries.withColumn(
            "append_id", F.lit(get_next_id(table.read(), "append_id"))
        )
    )
    row_counts = table.read().groupBy("symbol").agg(F.count("*").alias("rows_stored"))
    return appended_df.drop("append_id").join(row_counts, "symbol")
