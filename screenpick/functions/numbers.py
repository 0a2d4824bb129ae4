"""Column expressions for rounding, scaling, hashing and aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    isnotnull,
    lit,
    nanvl,
    pmod,
    signum,
    try_divide,
    when,
    xxhash64,
)

# Doubles of this magnitude or greater have no fractional part.
_MIN_INTEGRAL_DOUBLE = 2.0**52


def round_half_up(value: Column | str, decimals: int) -> Column:
    """Round half away from zero in floating point, never returning -0.0.

    The built-in ``round`` converts every value to a decimal string, which dominates the cost of a large sort.
    """
    scale = 10.0**decimals
    scaled = F.abs(value) * scale
    rounded = signum(value) * floor(scaled + 0.5) / scale + 0.0
    return coalesce(when(scaled < _MIN_INTEGRAL_DOUBLE, rounded), value)


def min_max_scale(value_col: str, min_value: Column, max_value: Column) -> Column:
    """Scale a column to [0, 1] using the given bounds. Return 1 if the bounds are equal."""
    return coalesce(
        try_divide(col(value_col) - min_value, max_value - min_value),
        when(isnotnull(value_col), 1.0),
    )


def product(value_col: str) -> Column:
    """Return the product of a group's finite values. Any zero makes the result zero, even if the other factors overflow."""
    return nanvl(F.product(value_col), lit(0.0))


def hash_bucket(key: Column | str, n_buckets: Column | int) -> Column:
    """Hash keys uniformly and deterministically into buckets 0 to ``n_buckets - 1``."""
    return pmod(xxhash64(key), lit(n_buckets)).cast("int")


def fingerprint(*columns: str) -> Column:
    """Return an order-independent hash of a group's rows, including duplicates."""
    return xxhash64(F.sum(xxhash64(*columns).cast("decimal(38, 0)")))


def correlation(x_col: str, y_col: str) -> Column:
    """Return a group's Pearson correlation, or null if either column is constant up to floating-point noise."""
    stddevs_sql = f"stddev_pop({x_col}), stddev_pop({y_col})"
    pearson_sql = (
        f"covar_pop({x_col}, {y_col}) / stddev_pop({x_col}) / stddev_pop({y_col})"
    )
    return expr(f"if(least({stddevs_sql}) > 1e-12, {pearson_sql}, NULL)")
