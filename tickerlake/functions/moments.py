"""Correlation and least-squares regression from the sufficient statistics of (x, y) pairs.

A moments struct holds the count `n`, the means `mean_x` and `mean_y`, and the centered sums of
squares and cross products `xx`, `yy` and `xy`. It is computed by partial aggregation and is
mergeable, so fitting a regression and scoring it on held-out dates takes one pass over the bars.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerlake.schemas import MOMENTS_DDL
from tickerlake.settings import T_CRITICAL_VALUE

# Statistics equal to this many decimal places are treated as ties. Further digits depend on
# floating-point summation order, which must not affect a ranking.
TIE_DECIMALS = 12


def moments(x: str, y: str, where: str | None = None) -> Column:
    """Aggregate rows matching `where` into a moments struct; `x` and `y` must be non-null in them.

    Merging partial aggregates gives a constant series a tiny nonzero variance, so constants are
    detected by min = max and assigned their exact mean and centered sums of exactly zero.
    """
    filter_sql = f" FILTER (WHERE {where})" if where else ""
    n = f"count(*){filter_sql}"
    x_is_constant, y_is_constant = (
        f"min({col}){filter_sql} = max({col}){filter_sql}" for col in (x, y)
    )
    return F.expr(
        f"""named_struct(
            'n', {n},
            'mean_x', if({x_is_constant}, min({x}){filter_sql}, avg({x}){filter_sql}),
            'mean_y', if({y_is_constant}, min({y}){filter_sql}, avg({y}){filter_sql}),
            'xx', if({x_is_constant}, 0D, var_pop({x}){filter_sql} * {n}),
            'yy', if({y_is_constant}, 0D, var_pop({y}){filter_sql} * {n}),
            'xy', if({x_is_constant} OR {y_is_constant}, 0D, covar_pop({x}, {y}){filter_sql} * {n}))"""
    )


def point_moments(x: str, y: str) -> Column:
    """Return the moments struct for a single (x, y) observation."""
    return F.expr(f"cast(struct(1, {x}, {y}, 0, 0, 0) AS {MOMENTS_DDL})")


def merge_moments(parts: list[str]) -> Column:
    """Merge a small number of moments columns into one struct.

    Means are shifted by the first part's mean, so a constant series' sums stay exactly zero.
    """
    n = " + ".join(f"{part}.n" for part in parts)

    def shifted_sum(axes: str) -> str:
        shifts = " * ".join(
            f"({{0}}.mean_{axis} - {parts[0]}.mean_{axis})" for axis in axes
        )
        return (
            " + ".join(f"{part}.n * {shifts.format(part)}" for part in parts[1:]) or "0"
        )

    fields = [f"{n} AS n"]
    fields += [
        f"{parts[0]}.mean_{a} + ({shifted_sum(a)}) / ({n}) AS mean_{a}" for a in "xy"
    ]
    for a, b in ("xx", "yy", "xy"):
        within = " + ".join(f"{part}.{a}{b}" for part in parts)
        between = (
            f"{shifted_sum(a + b)} - ({shifted_sum(a)}) * ({shifted_sum(b)}) / ({n})"
        )
        fields.append(f"{within} + {between} AS {a}{b}")
    return F.expr(f"struct({', '.join(fields)})")


def merge_moments_array(parts: str) -> Column:
    """Merge an array of moments structs, each with n > 0, into one (Chan et al., 1979)."""
    weight = "(b.n / (a.n + b.n))"
    dx = "(b.mean_x - a.mean_x)"
    dy = "(b.mean_y - a.mean_y)"
    return F.expr(
        f"""aggregate({parts}, cast(struct(0, 0, 0, 0, 0, 0) AS {MOMENTS_DDL}), (a, b) -> named_struct(
            'n', a.n + b.n,
            'mean_x', a.mean_x + {weight} * {dx},
            'mean_y', a.mean_y + {weight} * {dy},
            'xx', a.xx + b.xx + a.n * {weight} * {dx} * {dx},
            'yy', a.yy + b.yy + a.n * {weight} * {dy} * {dy},
            'xy', a.xy + b.xy + a.n * {weight} * {dx} * {dy}))"""
    )


def correlation(stats: str) -> Column:
    """Return the Pearson correlation, or null if x or y is constant."""
    r = f"{stats}.xy / sqrt({stats}.xx) / sqrt({stats}.yy)"
    return F.expr(
        f"if({stats}.xx > 0 AND {stats}.yy > 0, greatest(-1D, least(1D, {r})), NULL)"
    )


def beta(stats: str) -> Column:
    """Return cov(x, y) / var(x), or null if x is constant."""
    return F.expr(f"try_divide({stats}.xy, {stats}.xx)")


def is_significant(r: str, n: str, critical_t: float = T_CRITICAL_VALUE) -> Column:
    """Return whether the t-statistic of correlation `r` exceeds `critical_t`.

    The inequality is squared and cross-multiplied to avoid division by zero when r = 1.
    """
    exceeds_critical = f"{r} * {r} * ({n} - 2) > {critical_t**2}D * (1 - {r} * {r})"
    return F.expr(f"coalesce({n} >= 3 AND {r} > 0 AND {exceeds_critical}, false)")


def _slope_sql(stats: str) -> str:
    return f"coalesce(try_divide({stats}.xy, {stats}.xx), 0D)"


def _prediction_sql(stats: str, x: str) -> str:
    return f"({stats}.mean_y + {_slope_sql(stats)} * ({x} - {stats}.mean_x))"


def regression_slope(train: str) -> Column:
    """Return the least-squares slope of y on x; a single observation gives a slope of 0."""
    return F.expr(_slope_sql(train))


def regression_prediction(train: str, x: str) -> Column:
    """Return the least-squares prediction at `x`, or null if the training set is empty."""
    return F.expr(_prediction_sql(train, x))


def regression_mse(train: str, test: str) -> Column:
    """Return the mean squared error on `test` of the regression fitted to `train`.

    The error decomposes into three terms: the residuals of the test set's own regression, the
    difference between the two slopes, and the squared bias at the test set's mean x.
    """
    residual_ss = f"greatest({test}.yy - {_slope_sql(test)} * {test}.xy, 0D)"
    slope_diff_ss = f"pow({_slope_sql(train)} - {_slope_sql(test)}, 2) * {test}.xx"
    squared_bias = f"pow({test}.mean_y - {_prediction_sql(train, f'{test}.mean_x')}, 2)"
    return F.expr(
        f"try_divide({residual_ss} + {slope_diff_ss}, {test}.n) + {squared_bias}"
    )


def r_squared(mse: str, test: str) -> Column:
    """Return out-of-sample R-squared: negative if worse than the mean, null if y is constant."""
    return F.expr(f"1 - try_divide({mse} * {test}.n, {test}.yy)")
