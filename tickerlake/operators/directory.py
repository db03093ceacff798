"""Parse, query and reconcile the exchange's symbol directory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.values import parse_integer
from tickerlake.operators.days import count_distinct_days
from tickerlake.operators.industries import get_current_industries
from tickerlake.operators.ranking import with_row_number
from tickerlake.schemas import DIRECTORY_FIELDS


def get_latest_download(lines: DataFrame) -> DataFrame:
    """Return the `line_text` rows of the latest download."""
    latest_date = lines.select(F.max("file_date")).scalar()
    return lines.filter(F.col("file_date") == latest_date).select("line_text")


def parse_directory(lines: DataFrame) -> DataFrame:
    """Parse raw directory lines into records with the `DIRECTORY_FIELDS` schema.

    Lines are split on every pipe, with no quoting or trimming. Only empty fields are read as null,
    because NA and NULL are real symbols. Page headers, footers and malformed lines are dropped.
    """
    field_exprs = [
        f"nullif(fields[{i}], '') AS {name}" for i, name in enumerate(DIRECTORY_FIELDS)
    ]
    int_columns = [name for name, dtype in DIRECTORY_FIELDS.items() if dtype == "int"]
    return (
        lines.selectExpr("split(line_text, '[|]') AS fields")
        .filter(f"size(fields) = {len(DIRECTORY_FIELDS)}")
        .filter("get(fields, 0) NOT IN ('', 'Symbol') AND get(fields, 1) != ''")
        .selectExpr(*field_exprs)
        .withColumns({name: parse_integer(name) for name in int_columns})
    )


def get_listed_symbols(directory: DataFrame) -> DataFrame:
    """Return the distinct non-null symbols in the directory."""
    return directory.select("symbol").filter("symbol IS NOT NULL").distinct()


def assign_record_ids(directory: DataFrame) -> DataFrame:
    """Drop records with a null symbol and assign a 1-based `record_id` in sorted order."""
    return with_row_number(directory.filter("symbol IS NOT NULL"), "record_id")


def _get_security_names(directory: DataFrame, output_column: str) -> DataFrame:
    """Return one security name per symbol, taking the lexicographically smallest of several."""
    named_df = directory.dropna(subset=["symbol", "security_name"])
    return named_df.groupBy("symbol").agg(F.min("security_name").alias(output_column))


def with_security_name(df: DataFrame, directory: DataFrame) -> DataFrame:
    """Add each ticker's `security_name`, or null if the directory has none."""
    names_df = _get_security_names(
        directory.filter("security_name != ''"), "security_name"
    )
    return df.join(names_df.withColumnRenamed("symbol", "ticker"), "ticker", "left")


def diff_directories(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the symbols that were added, removed or renamed in the new directory."""
    change_type_expr = (
        "CASE WHEN old_name IS NULL THEN 'added' WHEN new_name IS NULL THEN 'removed' "
        "ELSE 'renamed' END AS change_type"
    )
    return (
        _get_security_names(old_df, "old_name")
        .join(_get_security_names(new_df, "new_name"), "symbol", "full")
        .filter("old_name IS DISTINCT FROM new_name")
        .selectExpr("symbol", change_type_expr, "old_name", "new_name")
    )


def compute_symbol_coverage(
    directory: DataFrame, history: DataFrame, industries: DataFrame
) -> DataFrame:
    """Report whether each symbol in any input is listed, has prices and has an industry lookup."""
    listed_df = get_listed_symbols(directory).withColumn("listed", F.lit(True))
    date_counts_df = count_distinct_days(history).withColumnRenamed("ticker", "symbol")
    current_industries_df = get_current_industries(industries).selectExpr(
        "symbol", "true AS looked_up", "industry"
    )
    return (
        listed_df.join(date_counts_df, "symbol", "full")
        .join(current_industries_df, "symbol", "full")
        .fillna({"listed": False, "stored_dates": 0, "looked_up": False})
    )
