"""Jobs for market-wide and cross-coin analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickmart.market import benchmark, breadth, comovement
from tickmart.plans.marts import LEADING_COIN
from tickmart.sources.inputs import read_prices


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each date."""
    return breadth.daily_top_movers(read_prices(spark, data_dir))


def market_daily_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily advance/decline counts, the median return and an index compounded from it."""
    return breadth.daily_index(read_prices(spark, data_dir))


def active_coins_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of priced coins per date and over the trailing 7 and 30 days."""
    return breadth.estimate_active_coins(read_prices(spark, data_dir))


def return_tails_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate market-wide tail percentiles of daily returns per week to set alert thresholds."""
    return breadth.weekly_return_percentiles(read_prices(spark, data_dir))


def benchmark_beta(
    spark: SparkSession, data_dir: str, coin: str = LEADING_COIN
) -> DataFrame:
    """Compute the beta of each coin's daily returns against a benchmark coin."""
    return benchmark.compute_betas(read_prices(spark, data_dir), coin)


def benchmark_cross_rates(
    spark: SparkSession, data_dir: str, coin: str = LEADING_COIN
) -> DataFrame:
    """Convert all other coins' prices to units of a benchmark coin."""
    return benchmark.compute_cross_rates(read_prices(spark, data_dir), coin)


def correlated_coin_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coin pairs with highly correlated daily returns, such as wrapped tokens."""
    return comovement.find_correlated_pairs(read_prices(spark, data_dir))


def comoving_coin_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group highly correlated coins to avoid double-counting the same asset."""
    return comovement.find_comoving_groups(read_prices(spark, data_dir))


def similar_coins_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each coin's five approximate nearest neighbours by daily return similarity."""
    return comovement.find_similar_coins(read_prices(spark, data_dir))


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's loading on the first principal component of daily returns."""
    return comovement.factor_loadings(read_prices(spark, data_dir))
