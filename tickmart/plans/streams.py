"""Streaming jobs that read an input table as a file source.

Each job processes all available files, stops, and returns its output table. Rerunning with the
same ``root`` resumes the stream and processes only newly arrived files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickmart import schemas
from tickmart.sources.inputs import open_seeded_table, stream_input
from tickmart.sources.tables import Table
from tickmart.streaming import ingest, marts, monitors


def stream_snapshots_to_silver(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream snapshots into bronze and a seeded copy of silver, and return the inserted prices."""
    silver = open_seeded_table(spark, data_dir, schemas.SILVER_PRICES, root)
    bronze = silver.beside(schemas.BRONZE).create()
    snapshots_df = stream_input(spark, data_dir, schemas.PRICE_SNAPSHOTS)
    ingest.start_silver_stream(snapshots_df, bronze, silver).awaitTermination()
    return silver.read_added().select("coin", "extracted_at", "price_usd", "source")


def stream_latest_prices(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update each coin's latest valid price directly from the staged rows."""
    mart = Table.open(spark, marts.LIVE_LATEST, root)
    staged_df = stream_input(spark, data_dir, schemas.STAGED_PRICES)
    marts.start_latest_price_stream(staged_df, mart).awaitTermination()
    return mart.read().select("coin", "price_usd", "extracted_at")


def stream_daily_summary(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update the daily summary incrementally, including late-arriving prices."""
    mart = Table.open(spark, marts.LIVE_DAILY, root)
    prices_df = stream_input(spark, data_dir, schemas.SILVER_PRICES)
    marts.start_daily_summary_stream(prices_df, mart).awaitTermination()
    return mart.read().select(*schemas.DAILY.schema.names)


def stream_price_changes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update the 24-hour, 7-day and 30-day price changes, handling out-of-order input."""
    mart = Table.open(spark, marts.LIVE_CHANGES, root)
    prices_df = stream_input(spark, data_dir, schemas.SILVER_PRICES)
    marts.start_price_changes_stream(prices_df, mart).awaitTermination()
    return mart.read().select(*schemas.CHANGES.schema.names).drop("updated_at")


def stream_rolling_latest(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update each coin's latest return, moving averages and rolling volatilities."""
    mart = Table.open(spark, marts.LIVE_ROLLING, root)
    prices_df = stream_input(spark, data_dir, schemas.SILVER_PRICES)
    marts.start_rolling_stats_stream(prices_df, mart).awaitTermination()
    return mart.read().select(*schemas.ANALYTICS.schema.names)


def stream_feed_health(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count delivered, valid, rejected and late staged rows per 12-hour window."""
    health_table = Table.open(spark, monitors.FEED_HEALTH, root)
    staged_df = stream_input(spark, data_dir, schemas.STAGED_PRICES)
    monitors.start_feed_health_monitor(staged_df, health_table).awaitTermination()
    return health_table.read()


def stream_swing_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Emit alerts for price swings of 20 percent or more within a sliding 24-hour window."""
    alerts_table = Table.open(spark, monitors.SWING_ALERTS, root)
    prices_df = stream_input(spark, data_dir, schemas.SILVER_PRICES)
    monitors.start_price_swing_monitor(prices_df, alerts_table).awaitTermination()
    return alerts_table.read()
