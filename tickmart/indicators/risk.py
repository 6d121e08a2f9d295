"""Per-coin risk metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.functions.prices import percent_change, ratio_sort_key, relative_change
from tickmart.layers.silver import to_positive_price_series, to_price_series
from tickmart.operators.clipping import sigma_clipped_statistics
from tickmart.operators.lookup import LookupTable
from tickmart.operators.quantiles import decimal_quantiles
from tickmart.operators.series import running_max


def compute_max_drawdowns(prices: DataFrame) -> DataFrame:
    """Return each coin's maximum drawdown and the time the price recovered to its prior peak."""
    positive_prices = to_positive_price_series(prices)
    # Each new running maximum starts a group: its first row is the peak, its lowest the trough.
    drawdowns = (
        positive_prices.with_running(peak_price=running_max(F.col("price_usd")))
        .to_frame()
        .groupBy("coin", "peak_price")
        .agg(
            F.min("extracted_at").alias("peak_time"),
            F.min("price_usd").alias("trough_price"),
            F.min(F.struct("price_usd", "extracted_at"))["extracted_at"].alias(
                "trough_time"
            ),
        )
    )
    drawdown_cols = ["peak_time", "peak_price", "trough_time", "trough_price"]
    sort_key = F.struct(ratio_sort_key("trough_price", "peak_price"), "trough_time")
    nonzero_drawdown = F.when(
        F.expr("trough_price < peak_price"), F.struct(*drawdown_cols)
    )
    largest = drawdowns.groupBy("coin").agg(
        F.min_by(nonzero_drawdown, sort_key).alias("fall")
    )
    max_drawdowns = LookupTable(largest.select("coin", "fall.*"), ["coin"])
    recoveries = (
        max_drawdowns.attach(positive_prices.to_frame())
        .where("extracted_at > trough_time AND price_usd >= peak_price")
        .groupBy("coin")
        .agg(F.min("extracted_at").alias("recovered_at"))
    )
    drawdown_pct = F.zeroifnull(
        F.abs(percent_change(F.col("trough_price"), F.col("peak_price")))
    )
    return max_drawdowns.table.join(recoveries, "coin", "left").select(
        "coin", drawdown_pct.alias("drawdown_pct"), *drawdown_cols, "recovered_at"
    )


def compute_sigma_clipped_stats(prices: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Compute the mean and volatility of each coin's returns, sigma-clipped until convergence."""
    returns = (
        to_price_series(prices)
        .with_shifted(previous=("price_usd", -1))
        .where("previous > 0")
        .with_columns(step=relative_change(F.col("price_usd"), F.col("previous")))
    )
    return (
        sigma_clipped_statistics(returns, "step", sigmas)
        .where("total >= 2")
        .selectExpr(
            "coin",
            "total AS total_returns",
            "kept AS kept_returns",
            "rounds",
            "mean AS mean_return",
            "stddev AS volatility",
        )
    )


def price_ranges(prices: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Return each coin's approximate 5th, 50th and 95th price percentiles."""
    return decimal_quantiles(
        prices,
        ["coin"],
        "price_usd",
        rank_error,
        p05_price=0.05,
        median_price=0.5,
        p95_price=0.95,
    )
