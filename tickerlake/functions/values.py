"""Column expressions that clean raw values from the data provider and the symbol directory."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerlake.settings import UNKNOWN_INDUSTRY


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.expr(f"if(abs({col_name}) < double('inf'), {col_name}, NULL)")


def parse_trading_date(col_name: str) -> Column:
    """Parse the leading yyyy-MM-dd date of a string, returning null if it is invalid.

    Any trailing time or offset is ignored: converting it to another time zone would move the bar
    off the exchange's trading day.
    """
    date_expr = f"substring({col_name}, 1, 10)"
    date_pattern = "^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    return F.expr(
        f"if({date_expr} RLIKE '{date_pattern}', try_cast({date_expr} AS date), NULL)"
    )


def parse_integer(col_name: str) -> Column:
    """Parse a string of one to nine ASCII digits as an integer, returning null otherwise."""
    return F.expr(
        f"if(length({col_name}) <= 9 AND {col_name} NOT RLIKE '[^0-9]', try_cast({col_name} AS int), NULL)"
    )


def extract_industry(profile_col: str, error_col: str) -> Column:
    """Return the profile's industry: `UNKNOWN_INDUSTRY` if absent, null if the lookup failed."""
    return (
        F.when(F.isnotnull(error_col) | F.isnull(profile_col), None)
        .when(
            F.map_contains_key(profile_col, "industry"), F.col(profile_col)["industry"]
        )
        .otherwise(UNKNOWN_INDUSTRY)
    )
