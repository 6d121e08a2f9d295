"""Jobs that compute per-coin technical indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickmart.indicators import calendar, moving, risk
from tickmart.sources.inputs import read_prices


def daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute open, high, low and close (OHLC) prices per coin and UTC date."""
    return calendar.compute_daily_ohlc(read_prices(spark, data_dir))


def period_summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily summary metrics at weekly, monthly and quarterly grain."""
    return calendar.compute_period_summaries(read_prices(spark, data_dir))


def calendar_day_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns, moving averages and volatility over calendar days from daily closes."""
    return calendar.compute_daily_analytics(read_prices(spark, data_dir))


def schedule_grid_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each coin's prices to the 12-hour schedule, forward-filling missed runs."""
    return calendar.resample_to_schedule(read_prices(spark, data_dir))


def time_weighted_daily_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily time-weighted average price (TWAP) to avoid bias from polling bursts."""
    return calendar.compute_daily_twap(read_prices(spark, data_dir))


def time_window_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 24-hour and 7-day statistics for each observation."""
    return moving.compute_trailing_stats(read_prices(spark, data_dir))


def exponential_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages with spans 7 and 30 for each observation."""
    return moving.compute_exponential_averages(read_prices(spark, data_dir))


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect crossovers between each coin's 7-row and 30-row moving averages."""
    return moving.detect_crossovers(read_prices(spark, data_dir))


def volatility_band_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices more than two standard deviations from the mean of the preceding 30 prices."""
    return moving.detect_band_breakouts(read_prices(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's maximum drawdown and its recovery timestamp."""
    return risk.compute_max_drawdowns(read_prices(spark, data_dir))


def clipped_return_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's mean return and volatility, sigma-clipping outliers from bad prices."""
    return risk.compute_sigma_clipped_stats(read_prices(spark, data_dir))


def price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each coin's median price and typical price range using approximate quantiles."""
    return risk.price_ranges(read_prices(spark, data_dir))
