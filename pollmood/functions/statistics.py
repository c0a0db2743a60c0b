"""Aggregates that return null, rather than NaN or an error, when the statistic is undefined."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Means of equal values can differ by rounding error. A relative range below this is treated as zero.
_FLOAT_TOLERANCE = 1e-11


def _apply_window(aggregate: Column, window: WindowSpec | None) -> Column:
    return aggregate if window is None else aggregate.over(window)


def has_variance(value: Column, window: WindowSpec | None = None) -> Column:
    """Aggregate: check whether the values differ by more than floating-point noise."""
    value_range = _apply_window(F.max(value), window) - _apply_window(
        F.min(value), window
    )
    return value_range > _FLOAT_TOLERANCE * _apply_window(F.max(F.abs(value)), window)


def pearson(x: Column, y: Column, window: WindowSpec | None = None) -> Column:
    """Aggregate: return the Pearson correlation over non-null pairs, or null unless both columns vary across them."""
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    stddev_product = F.sqrt(
        _apply_window(F.var_pop(x), window) * _apply_window(F.var_pop(y), window)
    )
    correlation = F.try_divide(_apply_window(F.covar_pop(x, y), window), stddev_product)
    return F.when(
        has_variance(x, window) & has_variance(y, window),
        clip(correlation, F.lit(-1.0), F.lit(1.0)),
    )


def slope(y: Column, x: Column) -> Column:
    """Aggregate: return the least-squares slope of `y` on `x` with an intercept, or null unless `x` varies."""
    return F.when(has_variance(F.when(y.isNotNull(), x)), F.regr_slope(y, x))


def clip(value: Column, low: Column, high: Column) -> Column:
    """Clip a non-null value to the inclusive range [`low`, `high`]."""
    return F.greatest(low, F.least(high, value))


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform integer division without converting to floating point."""
    return F.call_function("div", dividend, divisor)


def sample_std(count: Column, total: Column, sum_squares: Column) -> Column:
    """Compute the sample standard deviation of integers from exact sums, or null with under two distinct values."""
    remainder = total % count
    shifted_sum_squares = (
        sum_squares - integer_divide(total, count) * (total + remainder)
    ).cast("double")
    centered_sum_squares = shifted_sum_squares - F.pow(remainder, 2) / count
    return F.when(shifted_sum_squares > 0, F.sqrt(centered_sum_squares / (count - 1)))


def error_metrics(label: Column, prediction: Column) -> list[Column]:
    """Return `mse`, `mae`, `rmse` and `r2` aggregates over non-null pairs. `r2` is null for a constant label."""
    error = prediction - label
    label = F.when(prediction.isNotNull(), label)
    mse = F.avg(error * error)
    return [
        mse.alias("mse"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(mse).alias("rmse"),
        F.when(has_variance(label), 1 - F.try_divide(mse, F.var_pop(label))).alias(
            "r2"
        ),
    ]
