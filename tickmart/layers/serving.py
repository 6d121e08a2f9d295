"""Serving layer: consumer-facing reports built on the gold marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.functions.prices import ratio_sort_key
from tickmart.operators.series import Series
from tickmart.operators.top import leaderboard
from tickmart.sources.tables import Table
from tickmart.sources.workspace import materialize


def rank_coins_by_price(latest: DataFrame) -> DataFrame:
    """Rank all coins by descending price, breaking ties by name."""
    rank_key = F.struct(F.expr("-1 * price_usd AS cheapness"), "coin")
    df = materialize(latest).withColumn("rank_key", rank_key)
    ranked = Series(df, [], "rank_key").numbered("position").to_frame()
    return ranked.select("coin", "position", "price_usd", "extracted_at")


def get_coin_history(daily: DataFrame, coin: str, days: int = 30) -> DataFrame:
    """Return a coin's most recent daily summaries, latest first."""
    recent = leaderboard(
        daily.where(F.col("coin") == coin), days, F.desc("summary_date")
    )
    stat_cols = ["min_price", "max_price", "avg_price", "volatility", "records_count"]
    return recent.select("summary_date", "coin", "position", *stat_cols)


def read_coin_history(mart: Table, coin: str, days: int = 30) -> DataFrame:
    """Run :func:`get_coin_history` on the stored mart, scanning older partitions only as needed."""
    dates, num_dates = mart.dates(), max(days, 1)
    while num_dates < len(dates):
        recent = mart.read(dates[-num_dates:]).where(
            F.col("summary_date") >= dates[-num_dates]
        )
        if recent.where(F.col("coin") == coin).count() >= days:
            return get_coin_history(recent, coin, days)
        num_dates *= 4
    return get_coin_history(mart.read(), coin, days)


def top_movers(changes: DataFrame, count: int = 10) -> DataFrame:
    """Return the coins with the highest 24-hour change, compared exactly, with nulls last."""
    growth = F.when(
        F.col("price_24h_ago") > 0, ratio_sort_key("current_price", "price_24h_ago")
    )
    top_coins = leaderboard(
        changes.withColumn("growth", growth),
        count,
        F.desc_nulls_last("growth"),
        F.asc("coin"),
    )
    return top_coins.select(
        "position",
        "coin",
        "current_price",
        "change_24h_pct",
        "change_7d_pct",
        "change_30d_pct",
    )
