"""Moving statistics and signals for every observation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickmart.functions.clock import DAY, floor_div
from tickmart.functions.prices import TICKS_PER_DOLLAR
from tickmart.layers.analytics import LONG_WINDOW, SHORT_WINDOW, WINDOWS
from tickmart.layers.silver import to_price_series
from tickmart.operators.batches import Columns, GroupedBatch, map_groups, result_schema
from tickmart.operators.cuts import IS_OWN_ROW
from tickmart.operators.frames import moving_count, moving_sum
from tickmart.operators.series import running_last
from tickmart.operators.smoothing import with_exponential_averages
from tickmart.operators.trailing import with_trailing_statistics
from tickmart.schemas import REAL

_OBSERVATION_COLUMNS = ["coin", "extracted_at", "price_usd"]

# Doubles represent integers below this limit exactly. Above it, allow for this relative error.
_MAX_EXACT_DOUBLE_INT = 2.0**53
_ROUNDING_TOLERANCE = 1e-12


def compute_trailing_stats(prices_df: DataFrame) -> DataFrame:
    """Compute trailing 24-hour and 7-day statistics, which are comparable across polling rates."""
    week_micros = 7 * DAY
    return with_trailing_statistics(
        prices_df,
        ["coin"],
        "extracted_at",
        "price_usd",
        rows_24h=("count", DAY),
        rows_7d=("count", week_micros),
        mean_24h=("mean", DAY),
        mean_7d=("mean", week_micros),
        low_24h=("min", DAY),
        high_24h=("max", DAY),
        volatility_7d=("stddev", week_micros),
    )


def compute_exponential_averages(prices_df: DataFrame) -> DataFrame:
    """Compute exponential moving averages (EMAs) with spans of 7 and 30 rows."""
    decay_factors = {f"ema_{span}": 1 - 2 / (span + 1) for span in WINDOWS}
    return with_exponential_averages(
        to_price_series(prices_df), "price_usd", decay_factors
    )


def detect_crossovers(prices_df: DataFrame) -> DataFrame:
    """Return the rows where the short moving average crosses the long one.

    The comparison uses exact sums, so rounding cannot cause false crossovers on a flat price.
    """
    return (
        to_price_series(prices_df)
        .with_neighbours(_add_means_and_side, before=LONG_WINDOW)
        .where("side NOT IN (0, previous_side)")
        .settled()
        .with_running(earlier_side=running_last(F.col("side"), exclusive=True))
        .to_frame()
        .where("side = -earlier_side")
        .withColumn("direction", F.expr("if(side > 0, 'up', 'down')"))
        .select(
            *_OBSERVATION_COLUMNS,
            *(f"ma_{window_size}" for window_size in WINDOWS),
            "direction",
        )
    )


def detect_band_breakouts(
    prices_df: DataFrame, window_size: int = LONG_WINDOW, num_std: int = 2
) -> DataFrame:
    """Return prices more than ``num_std`` standard deviations from the trailing mean.

    The band is computed from the preceding ``window_size`` prices. Low-priced coins move in whole
    ticks and can fall exactly on its boundary. Squared prices overflow Spark's decimals, so each
    task compares sums of integer tick offsets from the previous price.
    """
    series = to_price_series(prices_df).padded(before=window_size)
    rows = series.rows

    def compute_breakouts(groups: GroupedBatch) -> Iterator[Columns]:
        breakout_indices, mean, volatility, z_score = _find_breakouts(
            groups, window_size, num_std
        )
        band_cols = {
            "band_mean": mean,
            "band_volatility": volatility,
            "z_score": z_score,
        }
        yield groups.take(_OBSERVATION_COLUMNS, breakout_indices) | band_cols

    schema = result_schema(
        rows, _OBSERVATION_COLUMNS, band_mean=REAL, band_volatility=REAL, z_score=REAL
    )
    return map_groups(
        rows, series.slice_keys, [series.order], compute_breakouts, schema
    )


def _add_means_and_side(rows: DataFrame, window: WindowSpec) -> DataFrame:
    """Add both moving averages, the sign of their difference as ``side``, and ``previous_side``.

    Each price is split into hundreds of dollars and a remainder in ticks. Summing these ten-digit
    integers separately is exact and much faster than summing high-precision decimals.
    """
    dollars = F.col("price_usd").cast("bigint")
    fraction_ticks = ((F.col("price_usd") - dollars) * TICKS_PER_DOLLAR).cast("bigint")
    price_parts = {
        "hundreds": floor_div(dollars, 100),
        "ticks": F.pmod(dollars, F.lit(100)) * TICKS_PER_DOLLAR + fraction_ticks,
    }
    sum_cols, output_cols = {}, {}
    for window_size in WINDOWS:
        sum_cols |= {
            f"{name}_{window_size}": moving_sum(name, window, window_size)
            for name in price_parts
        }
        sum_cols[f"rows_{window_size}"] = moving_count(window, window_size)
        output_cols[f"ma_{window_size}"] = F.expr(
            f"(hundreds_{window_size} * 100 + ticks_{window_size} / {TICKS_PER_DOLLAR}) / rows_{window_size}"
        )
    short, long = SHORT_WINDOW, LONG_WINDOW
    diff_sql = {
        name: f"{name}_{short} * rows_{long} - {name}_{long} * rows_{short}"
        for name in price_parts
    }
    total_diff_sql = f"double({diff_sql['hundreds']}) * {100 * TICKS_PER_DOLLAR} + ({diff_sql['ticks']})"
    output_cols["side"] = F.expr(f"int(sign({total_diff_sql}))")
    with_side_df = (
        rows.withColumns(price_parts)
        .withColumns(sum_cols)
        .withColumns(output_cols)
        .drop(*price_parts, *sum_cols)
    )
    return with_side_df.withColumn(
        "previous_side", F.lag("side", default=0).over(window)
    )


def _find_breakouts(
    groups: GroupedBatch, window_size: int, num_std: int
) -> tuple[np.ndarray, ...]:
    """Return the row indices, band means, band volatilities and z-scores of the breakouts."""
    decimal_prices = groups.batch["price_usd"]
    float_prices = groups["price_usd"]
    change_counts = np.cumsum(
        np.append(False, pc.not_equal(decimal_prices[1:], decimal_prices[:-1]))
    )
    position_in_group = np.arange(len(float_prices)) - groups.per_row(groups.starts)
    indices = np.flatnonzero(groups[IS_OWN_ROW] & (position_in_group >= window_size))
    indices = indices[change_counts[indices - 1] > change_counts[indices - window_size]]

    # Subtracting the low 64-bit words of two decimal128 values is exact unless the difference
    # overflows int64.
    words = np.frombuffer(decimal_prices.buffers()[1], np.int64).reshape(-1, 2)[
        decimal_prices.offset :
    ]
    low_words = words[:, 0]
    prev_low_words = words[indices - 1, 0]
    prev_prices = float_prices[indices - 1]

    def compute_tick_offsets(lag: int) -> np.ndarray:
        approx_offsets = (float_prices[indices - lag] - prev_prices) * TICKS_PER_DOLLAR
        return np.where(
            np.abs(approx_offsets) < 2.0**62,
            low_words[indices - lag] - prev_low_words,
            approx_offsets,
        )

    offset_sum, sum_squares = np.zeros((2, len(indices)))
    for offsets in map(compute_tick_offsets, range(2, window_size + 1)):
        offset_sum += offsets
        sum_squares += offsets**2
    scaled_deviation = window_size * compute_tick_offsets(0) - offset_sum
    scaled_variance = window_size * sum_squares - offset_sum**2
    margin = (
        window_size - 1
    ) * scaled_deviation**2 - num_std**2 * window_size * scaled_variance
    magnitude = (window_size - 1) * scaled_deviation**2 + (
        num_std * window_size
    ) ** 2 * sum_squares
    is_breakout = margin > 0

    # Use arbitrary-precision integers only for borderline cases whose sums exceed double precision.
    borderline = np.flatnonzero(
        (magnitude >= _MAX_EXACT_DOUBLE_INT)
        & (np.abs(margin) <= _ROUNDING_TOLERANCE * magnitude)
    )
    window_words = words[indices[borderline, None] - np.arange(window_size + 1)].astype(
        object
    )
    ticks = window_words[..., 1] * 2**64 + window_words[..., 0] % 2**64
    band_sum = ticks[:, 1:].sum(axis=1)
    band_sum_squares = (ticks[:, 1:] ** 2).sum(axis=1)
    threshold = (
        num_std**2 * window_size * (window_size * band_sum_squares - band_sum**2)
    )
    is_breakout[borderline] = (window_size - 1) * (
        window_size * ticks[:, 0] - band_sum
    ) ** 2 > threshold

    mean = prev_prices + offset_sum / window_size / TICKS_PER_DOLLAR
    volatility = np.sqrt(scaled_variance / (window_size * (window_size - 1)))
    z_score = scaled_deviation / window_size / volatility
    return (
        indices[is_breakout],
        mean[is_breakout],
        volatility[is_breakout] / TICKS_PER_DOLLAR,
        z_score[is_breakout],
    )
