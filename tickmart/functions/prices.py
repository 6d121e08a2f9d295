"""Arithmetic on prices, which are stored as ``DECIMAL(20, 8)``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickmart.schemas import PRICE, PRICE_SUM

# Ticks (minimum price increments) per dollar, and the exclusive upper bound on stored prices.
TICKS_PER_DOLLAR = 10**8
PRICE_LIMIT = 1e12


def to_price(value: Column) -> Column:
    """Cast to the price type, rounding half up. Return null for overflow, infinity or NaN."""
    return value.try_cast(PRICE)


def to_double(price_col: str) -> Column:
    """Cast a price to double, replacing null with NaN.

    Spark's sliding window aggregates run faster on non-nullable columns.
    """
    return F.coalesce(F.col(price_col).cast("double"), F.lit(float("nan")))


def not_finite(value: Column) -> Column:
    return F.isnan(value) | (F.abs(value) == float("inf"))


def exact_mean(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded half up to the price type.

    At this precision Spark rounds the quotient once, directly to eight decimal places. ``avg``
    rounds to twelve places first, and that double rounding can change the eighth digit.
    """
    return (total.cast(PRICE_SUM) / count).cast(PRICE)


def price_summary_aggregates(price_col: str) -> list[Column]:
    """Build the aggregates for a summary mart. Volatility is exactly 0 if all prices are equal."""
    min_price = F.min(price_col)
    max_price = F.max(price_col)
    count = F.count("*")
    return [
        min_price.alias("min_price"),
        max_price.alias("max_price"),
        exact_mean(F.sum(price_col), count).alias("avg_price"),
        F.when(min_price < max_price, F.stddev_samp(price_col))
        .otherwise(0.0)
        .alias("volatility"),
        count.alias("records_count"),
    ]


def ticks(price: Column) -> Column:
    """Convert a price to a tick count, as a double. Exact up to 22 million dollars."""
    return F.rint(price.cast("double") * TICKS_PER_DOLLAR)


def relative_change(current: Column, previous: Column) -> Column:
    """Return ``current / previous - 1``, or null if the previous price is not positive.

    Dividing integer tick counts rounds only once, so equal ratios produce identical doubles
    and ties are preserved.
    """
    current_ticks = ticks(current)
    previous_ticks = ticks(previous)
    return F.when(previous_ticks > 0, (current_ticks - previous_ticks) / previous_ticks)


def percent_change(current: Column, previous: Column) -> Column:
    return relative_change(current, previous) * 100


def log_ratio(current: Column, previous: Column) -> Column:
    """Return the natural log of ``current / previous`` for positive prices."""
    return F.log(current.cast("double") / previous.cast("double"))


def ratio_sort_key(numerator: str, denominator: str) -> Column:
    """Build an exact sort key for a non-negative price difference divided by a positive price.

    Two such ratios can agree to 40 decimal places, beyond any Spark numeric type's precision, so
    the key is a struct built by long division: the integer part, then three groups of 14 digits.
    """
    divisor = f"CAST({denominator} * 100000000 AS DECIMAL(21, 0))"
    dividend = f"CAST({numerator} * 100000000 AS DECIMAL(21, 0))"
    quotient_parts = [
        f"CAST(({dividend} - {dividend} % {divisor}) / {divisor} AS DECIMAL(21, 0))"
    ]
    for _ in range(3):
        dividend = f"({dividend} % {divisor} * 100000000000000BD)"
        quotient_parts.append(f"{dividend} DIV {divisor}")
    return F.expr(f"struct({', '.join(quotient_parts)})")
