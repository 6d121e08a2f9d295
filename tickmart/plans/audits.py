"""Data quality audits for the price feed, loads, price history and stored marts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart import schemas
from tickmart.layers import bronze
from tickmart.quality import coverage, feed_errors, loads, names, tables
from tickmart.sources.inputs import read_input, read_prices, read_snapshots

# Tables to audit for constraint violations, each with the price column that must be positive.
AUDITED_PRICES = (
    (schemas.STAGED_PRICES, "price"),
    (schemas.SILVER_PRICES, "price_usd"),
    (schemas.STORED_LATEST, "price_usd"),
    (schemas.STORED_DAILY, "min_price"),
    (schemas.STORED_CHANGES, "current_price"),
)


def run_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received and rejected snapshots and entries, and rows new to silver, per run."""
    snapshots = bronze.to_bronze_rows(read_snapshots(spark, data_dir))
    return loads.run_counts(snapshots, read_prices(spark, data_dir))


def silver_validate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count snapshot entries and staged rows by arrival date and validation result."""
    snapshots = bronze.to_bronze_rows(read_snapshots(spark, data_dir))
    return loads.verdict_counts(
        snapshots, read_input(spark, data_dir, schemas.STAGED_PRICES)
    )


def bronze_silver_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching, mismatched, bronze-only and silver-only prices per date."""
    snapshots = bronze.to_bronze_rows(read_snapshots(spark, data_dir))
    return loads.reconcile(snapshots, read_prices(spark, data_dir))


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in API responses to detect schema drift."""
    return loads.field_profile(bronze.to_bronze_rows(read_snapshots(spark, data_dir)))


def retry_conflict_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys where first-write-wins deduplication discards a conflicting price."""
    staged = read_input(spark, data_dir, schemas.STAGED_PRICES)
    return loads.find_retry_conflicts(staged, read_prices(spark, data_dir))


def price_rounding_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged prices per coin that lose precision when rounded to eight decimal places."""
    return loads.rounding_loss(read_input(spark, data_dir, schemas.STAGED_PRICES))


def load_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late and out-of-order arrivals in silver per load date."""
    return loads.delay_profile(read_prices(spark, data_dir))


def table_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count not-null, positive-price and unique-key constraint violations per table."""
    checks = [
        tables.check_constraints(
            read_input(spark, data_dir, spec), spec.name, spec.key, price_col
        )
        for spec, price_col in AUDITED_PRICES
    ]
    return reduce(DataFrame.unionByName, checks)


def key_uniqueness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys to help repair tables that fail the constraint audit."""
    duplicate_dfs = [
        tables.repeated_keys(read_input(spark, data_dir, spec), spec.key).select(
            F.lit(spec.name).alias("table_name"), "row_count", *spec.key
        )
        for spec, _ in AUDITED_PRICES
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), duplicate_dfs
    )


def latest_mart_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find latest-price mart rows that the next upsert would insert, update or leave orphaned."""
    stored = read_input(spark, data_dir, schemas.STORED_LATEST)
    return tables.latest_mart_drift(stored, read_prices(spark, data_dir))


def daily_mart_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows where the stored daily mart has drifted from silver."""
    stored = read_input(spark, data_dir, schemas.STORED_DAILY)
    return tables.daily_mart_drift(stored, read_prices(spark, data_dir))


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the watchlist with loaded prices to detect misspelt, inactive and unlisted coins."""
    watchlist = read_input(spark, data_dir, schemas.COIN_WATCHLIST)
    return coverage.watchlist_coverage(watchlist, read_prices(spark, data_dir))


def missed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active and priced coins per scheduled run to identify runs that need a backfill."""
    return coverage.missed_runs(read_prices(spark, data_dir))


def backfill_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build API requests to backfill all missing scheduled prices for watchlist coins."""
    watchlist = read_input(spark, data_dir, schemas.COIN_WATCHLIST)
    return coverage.build_backfill_requests(watchlist, read_prices(spark, data_dir))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each coin's history, which make row-based returns and windows span more time."""
    return coverage.find_series_gaps(read_prices(spark, data_dir))


def stale_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coins whose latest price is over a day old but still shown as current in the marts."""
    return coverage.find_stale_coins(read_prices(spark, data_dir))


def lookback_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each lookback price in the price change mart lags its target time."""
    return coverage.lookback_staleness(read_prices(spark, data_dir))


def frozen_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least a day in which a coin's feed repeated the same price."""
    return feed_errors.find_frozen_runs(read_prices(spark, data_dir))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find isolated prices that are at least double or at most half of both adjacent prices."""
    return feed_errors.find_spikes(read_prices(spark, data_dir))


def staged_price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag staged prices that at least double or halve the prior price, for pre-load review."""
    staged = read_input(spark, data_dir, schemas.STAGED_PRICES)
    return feed_errors.find_staged_jumps(staged, read_prices(spark, data_dir))


def lookalike_coin_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible duplicate coins whose names differ only in case, whitespace or Unicode form."""
    return names.find_lookalike_names(read_prices(spark, data_dir))
