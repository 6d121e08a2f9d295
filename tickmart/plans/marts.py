"""Jobs that refresh the marts and build reports from them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart import schemas
from tickmart.layers import analytics, gold, incremental, serving
from tickmart.quality import feed_errors
from tickmart.sources.inputs import open_seeded_table, read_prices
from tickmart.sources.tables import Table
from tickmart.sources.workspace import materialize

LEADING_COIN = "velquorin"
REPORTING_ZONE = "America/New_York"
MONTH_STARTS = tuple(datetime(2024, month, 1, tzinfo=UTC) for month in range(2, 8))
LAST_REFRESH = datetime(2024, 6, 24, tzinfo=UTC)


def gold_latest_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert each coin's latest price into a copy of the stored mart."""
    mart = open_seeded_table(spark, data_dir, schemas.STORED_LATEST, root)
    gold.refresh_latest(mart, read_prices(spark, data_dir))
    return mart.read().drop("updated_at")


def gold_daily_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the summary for each coin and UTC date into a copy of the stored mart."""
    mart = open_seeded_table(spark, data_dir, schemas.STORED_DAILY, root)
    gold.refresh_daily(mart, read_prices(spark, data_dir))
    return mart.read()


def gold_changes_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert each coin's 24-hour, 7-day and 30-day changes into a copy of the stored mart."""
    mart = open_seeded_table(spark, data_dir, schemas.STORED_CHANGES, root)
    gold.refresh_changes(mart, read_prices(spark, data_dir))
    return mart.read().drop("updated_at")


def coin_metrics_rebuild(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild the table of all-time mean, minimum and maximum price and row count per coin."""
    table = Table.open(spark, schemas.METRICS, root)
    analytics.rebuild_metrics(table, read_prices(spark, data_dir))
    return table.read()


def rolling_analytics_rebuild(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild the table of returns, moving averages and volatility per observation."""
    table = Table.open(spark, schemas.ANALYTICS, root)
    analytics.rebuild_rolling(table, read_prices(spark, data_dir))
    return table.read()


def daily_summary_incremental(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    since: datetime = LAST_REFRESH,
) -> DataFrame:
    """Build the daily mart as of ``since``, then refresh only the rows affected by later loads."""
    prices = read_prices(spark, data_dir)
    mart = Table.open(spark, incremental.TRACKED_DAILY, root)
    mart.replace(
        incremental.tracked_daily_summary(prices.where(F.col("loaded_at") < since))
    )
    incremental.refresh_daily(mart, prices, since)
    is_refreshed = F.col("last_loaded_at") >= since
    return mart.read().select(
        *schemas.DAILY.schema.names, is_refreshed.alias("refreshed")
    )


def rolling_analytics_incremental(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    since: datetime = LAST_REFRESH,
) -> DataFrame:
    """Build the rolling analytics as of ``since``, refresh them, and return the restated rows."""
    prices = read_prices(spark, data_dir)
    table = Table.open(spark, schemas.ANALYTICS, root)
    analytics.rebuild_rolling(table, prices.where(F.col("loaded_at") < since))
    restated = materialize(incremental.restated_rolling(prices, since))
    table.upsert(restated)
    return restated


def latest_prices_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank coins by latest price in descending order."""
    return serving.rank_coins_by_price(gold.latest_prices(read_prices(spark, data_dir)))


def coin_daily_history(
    spark: SparkSession, data_dir: str, coin: str = LEADING_COIN
) -> DataFrame:
    """Return a coin's daily summary for its 30 most recent dates."""
    return serving.get_coin_history(
        gold.daily_summary(read_prices(spark, data_dir)), coin
    )


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten coins with the highest 24-hour percentage change."""
    return serving.top_movers(gold.price_changes(read_prices(spark, data_dir)))


def daily_summary_zoned(
    spark: SparkSession, data_dir: str, zone: str = REPORTING_ZONE
) -> DataFrame:
    """Compute the daily summary by calendar date in the reporting time zone."""
    return gold.daily_summary(read_prices(spark, data_dir), zone)


def despiked_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily summary excluding price spikes, which distort its min, max and mean."""
    return gold.daily_summary(feed_errors.remove_spikes(read_prices(spark, data_dir)))


def price_changes_as_known(
    spark: SparkSession, data_dir: str, moments: Sequence[datetime] = MONTH_STARTS
) -> DataFrame:
    """Reconstruct the price change mart as of each timestamp, excluding rows loaded later."""
    return gold.compute_price_changes_as_of(read_prices(spark, data_dir), moments)


def price_changes_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 24-hour, 7-day and 30-day price changes for each observation."""
    return gold.compute_price_change_history(read_prices(spark, data_dir))
