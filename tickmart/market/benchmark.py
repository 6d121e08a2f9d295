"""Compare each coin with a benchmark coin."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.indicators.calendar import compute_daily_returns
from tickmart.operators.asof import join_as_of
from tickmart.sources.workspace import materialize


def compute_betas(prices: DataFrame, benchmark: str, min_days: int = 30) -> DataFrame:
    """Compute the beta and correlation of each coin's daily returns against the benchmark."""
    # The benchmark has only one return per date, so it is small enough to broadcast.
    benchmark_returns = compute_daily_returns(
        prices.where(F.col("coin") == benchmark)
    ).selectExpr("day", "daily_return AS lead")
    return (
        compute_daily_returns(prices)
        .join(F.broadcast(benchmark_returns), "day")
        .groupBy("coin")
        .agg(
            F.count("*").alias("days"),
            F.covar_pop("daily_return", "lead").alias("covariance"),
            F.expr("if(min(lead) < max(lead), var_pop(lead), NULL) AS lead_variance"),
            F.expr(
                "if(min(daily_return) < max(daily_return), var_pop(daily_return), NULL)"
            ).alias("own_variance"),
        )
        .where(F.col("days") >= min_days)
        .withColumn(
            "pearson",
            F.expr("try_divide(covariance, sqrt(lead_variance * own_variance))"),
        )
        .selectExpr(
            "coin",
            "days",
            "try_divide(if(own_variance IS NULL, 0, covariance), lead_variance) AS beta",
            "if(abs(pearson) > 1, sign(pearson), pearson) AS correlation",
        )
    )


def compute_cross_rates(prices: DataFrame, benchmark: str) -> DataFrame:
    """Convert all other coins' prices to benchmark units with an as-of join on its latest price."""
    is_benchmark = F.col("coin") == benchmark
    benchmark_prices = prices.where(is_benchmark).selectExpr(
        "extracted_at", "extracted_at AS benchmark_time", "price_usd AS benchmark_price"
    )
    other_prices = prices.where(~is_benchmark).select(
        "coin", "extracted_at", "price_usd"
    )
    return join_as_of(
        other_prices, materialize(benchmark_prices), [], "extracted_at"
    ).selectExpr(
        *other_prices.columns,
        "benchmark_time",
        "benchmark_price",
        "if(benchmark_price > 0, double(price_usd) / double(benchmark_price), NULL) AS cross_rate",
    )
