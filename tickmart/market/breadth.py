"""Daily and weekly market breadth. Each date spans all coins, so no date is sent to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmart.functions.clock import utc_day
from tickmart.functions.prices import ratio_sort_key
from tickmart.indicators.calendar import compute_daily_returns
from tickmart.operators.quantiles import exact_medians
from tickmart.sources.workspace import materialize

# 2^14 HyperLogLog registers keep the standard error of distinct counts below 1 percent.
_SKETCH_BITS = 14
# Approximate quantiles have a relative rank error of at most 1/10,000.
_QUANTILE_ACCURACY = 10_000


def daily_top_movers(prices: DataFrame, count: int = 10) -> DataFrame:
    """Return the top gainers and losers per date. Each task emits only its local top rows.

    Candidates are preselected by a rounded ratio, including ties. Many duplicate coins may tie,
    so this ranking is salted by coin hash. Only the candidates are then ranked exactly.
    """
    num_buckets = int(prices.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    side_window = Window.partitionBy("summary_date", "side")
    salted_window = Window.partitionBy(
        "summary_date", "side", F.pmod(F.hash("coin"), F.lit(num_buckets))
    )
    approx_rank = F.rank().over(
        salted_window.orderBy(F.try_divide("move", "previous_close").desc())
    )
    exact_rank = F.row_number().over(
        side_window.orderBy(ratio_sort_key("move", "previous_close").desc(), "coin")
    )
    return (
        compute_daily_returns(prices)
        .where("close_price != previous_close")
        .withColumns(
            {
                "side": F.expr("if(close_price > previous_close, 'gainer', 'loser')"),
                "move": F.expr("abs(close_price - previous_close)"),
            }
        )
        .withColumn("contender", approx_rank)
        .where(F.col("contender") <= count)
        .withColumn("position", exact_rank)
        .where(F.col("position") <= count)
        .select(
            "summary_date", "side", "position", "coin", "close_price", "daily_return"
        )
    )


def daily_index(prices: DataFrame, base: float = 100.0) -> DataFrame:
    """Return daily advance/decline counts, the exact median return and its compounded index."""
    returns = materialize(
        compute_daily_returns(prices).selectExpr(
            "summary_date",
            "daily_return",
            "sign(close_price - previous_close) AS direction",
        )
    )
    daily_stats = exact_medians(
        returns,
        ["summary_date"],
        "daily_return",
        F.count("*").alias("coins"),
        F.expr("count_if(direction > 0) AS risers"),
        F.expr("count_if(direction < 0) AS fallers"),
        F.expr("count_if(direction = 0) AS unchanged"),
    ).withColumnRenamed("median", "median_return")
    # An unpartitioned window is safe here: there is only one row per date.
    growth = F.product(F.col("median_return") + 1).over(Window.orderBy("summary_date"))
    return daily_stats.withColumn("index_level", growth * base)


def estimate_active_coins(prices: DataFrame) -> DataFrame:
    """Estimate the number of distinct coins priced over trailing 1, 7 and 30-day windows."""
    sketches = prices.groupBy(utc_day("extracted_at").alias("day")).agg(
        F.count("*").alias("records_count"),
        F.hll_sketch_agg(F.xxhash64("coin"), _SKETCH_BITS).alias("sketch"),
    )
    # Unpartitioned windows are safe here: there is only one fixed-size sketch per date.
    windows = {
        days: Window.orderBy("day").rangeBetween(1 - days, 0) for days in (1, 7, 30)
    }
    return sketches.select(
        F.date_from_unix_date("day").alias("summary_date"),
        "records_count",
        *(
            F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window)).alias(
                f"coins_{days}d"
            )
            for days, window in windows.items()
        ),
    )


def weekly_return_percentiles(prices: DataFrame) -> DataFrame:
    """Return the approximate 1st, 5th, 95th and 99th percentiles of daily returns per week."""
    levels = {
        "p01_return": 0.01,
        "p05_return": 0.05,
        "p95_return": 0.95,
        "p99_return": 0.99,
    }
    percentiles = F.percentile_approx(
        "daily_return", list(levels.values()), _QUANTILE_ACCURACY
    )
    return (
        compute_daily_returns(prices)
        .groupBy(F.trunc("summary_date", "week").alias("week_start"))
        .agg(
            F.count("*").alias("total_returns"),
            *(percentiles[index].alias(name) for index, name in enumerate(levels)),
        )
    )
