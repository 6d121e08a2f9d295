"""Per-coin calendar aggregations and resampling.

These jobs first aggregate each coin to one row per date or run. This bounds the size of later
window partitions by the number of calendar periods, regardless of polling frequency.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmart.functions.clock import (
    DAY,
    SECOND,
    explode_range,
    floor_div,
    run_at_or_after,
    run_at_or_before,
    run_time,
    utc_date,
    utc_day,
)
from tickmart.functions.prices import exact_mean, relative_change, to_double
from tickmart.layers.analytics import WINDOWS
from tickmart.layers.silver import to_price_series
from tickmart.operators.asof import latest_by_key


def compute_daily_ohlc(prices_df: DataFrame) -> DataFrame:
    """Compute open, high, low and close prices per coin and UTC date."""
    return prices_df.groupBy(
        utc_date("extracted_at").alias("summary_date"), "coin"
    ).agg(
        F.min_by("price_usd", "extracted_at").alias("open_price"),
        F.max("price_usd").alias("high_price"),
        F.min("price_usd").alias("low_price"),
        F.max_by("price_usd", "extracted_at").alias("close_price"),
        F.min("extracted_at").alias("open_time"),
        F.max("extracted_at").alias("close_time"),
        F.count("*").alias("records_count"),
    )


def compute_period_summaries(
    prices_df: DataFrame, periods: Sequence[str] = ("week", "month", "quarter")
) -> DataFrame:
    """Compute the daily summary metrics over longer calendar periods.

    Prices are aggregated once into segments that cross no period boundary. These partial
    aggregates are then merged for each period.
    """
    period_starts = [
        F.trunc(utc_date("extracted_at"), period).alias(period) for period in periods
    ]
    partials_df = prices_df.groupBy("coin", *period_starts).agg(
        F.min("price_usd").alias("low"),
        F.max("price_usd").alias("high"),
        F.sum("price_usd").alias("total"),
        F.count("*").alias("count"),
        F.avg(to_double("price_usd")).alias("mean"),
        F.var_pop(to_double("price_usd")).alias("variance"),
    )
    partition_keys = ["coin", "period", "period_start"]
    period_window = Window.partitionBy(*partition_keys)
    period_mean = F.sum(F.col("mean") * F.col("count")).over(period_window) / F.sum(
        "count"
    ).over(period_window)
    variance_sql = "sum(count * (variance + pow(mean - centre, 2))) / (sum(count) - 1)"
    return (
        partials_df.unpivot(
            partials_df.drop(*periods).columns, list(periods), "period", "period_start"
        )
        .withColumn("centre", period_mean)
        .groupBy("period", "period_start", "coin")
        .agg(
            F.min("low").alias("min_price"),
            F.max("high").alias("max_price"),
            exact_mean(F.sum("total"), F.sum("count")).alias("avg_price"),
            F.expr(f"if(min(low) < max(high), sqrt({variance_sql}), 0) AS volatility"),
            F.sum("count").alias("records_count"),
        )
    )


def compute_daily_closes(prices_df: DataFrame) -> DataFrame:
    """Compute the closing price, previous close and daily return per coin and UTC date.

    ``day`` is ``summary_date`` in epoch days, and ``close`` is ``close_price`` as a double, so
    jobs that do not need exact prices avoid shuffling decimals. ``previous_close`` and
    ``daily_return`` are null if the previous date has no price.
    """
    coin_window = Window.partitionBy("coin").orderBy("day")
    is_consecutive_day = F.lag("day").over(coin_window) == F.col("day") - 1
    return (
        prices_df.withColumn("close", to_double("price_usd"))
        .groupBy("coin", utc_day("extracted_at").cast("int").alias("day"))
        .agg(
            F.max_by("price_usd", "extracted_at").alias("close_price"),
            F.max_by("close", "extracted_at").alias("close"),
        )
        .withColumns(
            {
                "previous_close": F.when(
                    is_consecutive_day, F.lag("close_price").over(coin_window)
                ),
                "previous": F.when(
                    is_consecutive_day, F.lag("close").over(coin_window)
                ),
            }
        )
        .withColumns(
            {
                "summary_date": F.date_from_unix_date("day"),
                "daily_return": relative_change(F.col("close"), F.col("previous")),
            }
        )
    )


def compute_daily_returns(prices_df: DataFrame) -> DataFrame:
    """Return the rows of :func:`compute_daily_closes` that have a daily return."""
    return compute_daily_closes(prices_df).where("previous > 0")


def compute_daily_analytics(prices_df: DataFrame) -> DataFrame:
    """Compute daily returns, plus 7- and 30-day moving averages and volatility of the close."""
    coin_window = Window.partitionBy("coin").orderBy("day")
    frames = {
        window_size: coin_window.rangeBetween(1 - window_size, 0)
        for window_size in WINDOWS
    }
    moving_avg_cols = [
        F.avg("close").over(frame).alias(f"ma_{n}d") for n, frame in frames.items()
    ]
    volatility_cols = [
        F.zeroifnull(F.stddev_samp("close").over(frame)).alias(f"volatility_{n}d")
        for n, frame in frames.items()
    ]
    closes_df = compute_daily_closes(prices_df).withColumn("close", to_double("close"))
    return closes_df.select(
        "coin",
        "summary_date",
        "close_price",
        "daily_return",
        *moving_avg_cols,
        *volatility_cols,
    )


def compute_run_closes(prices_df: DataFrame) -> DataFrame:
    """Return each coin's latest row in the 12 hours up to and including each scheduled ``run``."""
    with_run_df = prices_df.withColumn("run", run_at_or_after("extracted_at"))
    return latest_by_key(with_run_df, ["coin", "run"], "extracted_at", "price_usd")


def resample_to_schedule(prices_df: DataFrame) -> DataFrame:
    """Forward-fill each coin's price to every scheduled time within its history."""
    next_run = F.lead("run").over(Window.partitionBy("coin").orderBy("run"))
    return (
        compute_run_closes(prices_df)
        .withColumn(
            "last_run", F.coalesce(next_run - 1, run_at_or_before("extracted_at"))
        )
        .withColumn("filled", explode_range(F.col("run"), F.col("last_run")))
        .select(
            "coin",
            run_time(F.col("filled")).alias("grid_time"),
            "price_usd",
            F.col("extracted_at").alias("observed_at"),
        )
        .withColumn("carried", F.expr("observed_at < grid_time"))
    )


def compute_daily_twap(prices_df: DataFrame) -> DataFrame:
    """Compute the daily time-weighted average price (TWAP) per coin.

    Each price applies until the next observation.
    """
    intervals_df = (
        to_price_series(prices_df)
        .with_shifted(until=("extracted_at", 1))
        .to_frame()
        .selectExpr(
            "coin",
            "price_usd",
            "unix_micros(extracted_at) AS start",
            "unix_micros(until) AS stop",
        )
    )
    covered_days = explode_range(
        floor_div(F.col("start"), DAY), floor_div(F.col("stop") - 1, DAY)
    )
    overlap_micros = F.expr(
        f"least(stop, (day + 1) * {DAY}) - greatest(start, day * {DAY})"
    )
    return (
        intervals_df.withColumn("day", covered_days)
        .withColumn("held", overlap_micros)
        .groupBy("coin", F.date_from_unix_date("day").alias("summary_date"))
        .agg(
            F.expr(
                "double(sum(price_usd * CAST(held AS DECIMAL(11, 0)))) / sum(held)"
            ).alias("weighted_price"),
            (F.sum("held") / SECOND).alias("covered_seconds"),
        )
    )
