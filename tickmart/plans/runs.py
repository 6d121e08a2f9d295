"""End-to-end batch jobs, from raw snapshots to marts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.layers import bronze, incremental
from tickmart.layers.lake import Lake
from tickmart.schemas import SILVER_PRICES, STORED_CHANGES, STORED_DAILY, STORED_LATEST
from tickmart.sources.inputs import read_snapshots, seed_paths
from tickmart.sources.workspace import new_scratch_path


def scheduled_run(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Seed the lake with the stored history and marts, load the snapshots, and refresh all marts.

    Returns one row per coin with a key metric from each mart. Rerunning with the same ``root``
    is idempotent apart from the update timestamps.
    """
    seeds = seed_paths(
        data_dir, SILVER_PRICES, STORED_LATEST, STORED_DAILY, STORED_CHANGES
    )
    lake = Lake(spark, root or new_scratch_path(spark, "lake")).create(seeds)
    lake.run(read_snapshots(spark, data_dir))
    return lake.coin_overview()


def scheduled_run_incremental(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    second_run: str = "2024-07-15",
) -> DataFrame:
    """Run a full load, then an incremental load of the later snapshots.

    The incremental run recomputes only the affected data. Returns one row per coin with the
    number of rows that run added (``new_rows``) and a reconciliation metric from each mart.
    """
    seeds = seed_paths(
        data_dir, SILVER_PRICES, STORED_LATEST, STORED_DAILY, STORED_CHANGES
    )
    lake = Lake(spark, root or new_scratch_path(spark, "lake")).create(seeds)
    initial_df, later_df = bronze.split_by_landing_time(
        read_snapshots(spark, data_dir), second_run
    )
    lake.run(initial_df)
    lake.run_incremental(later_df)

    def agg_by_coin(df: DataFrame, agg_expr: str) -> DataFrame:
        return df.groupBy("coin").agg(F.expr(agg_expr))

    mart_dfs = [
        lake["metrics"].read().select("coin", "records_count"),
        lake["latest"].read().select("coin", "price_usd"),
        lake["changes"].read().select("coin", "change_24h_pct"),
        agg_by_coin(
            lake["daily"].read(),
            "CAST(sum(max_price) AS DECIMAL(38, 8)) AS daily_max_sum",
        ),
        agg_by_coin(lake["analytics"].read(), "sum(ma_30) AS ma_30_sum"),
    ]
    metrics_df = reduce(lambda left, right: left.join(right, "coin"), mart_dfs)
    new_counts_df = agg_by_coin(
        incremental.prices_from(lake["silver"].read(), later_df), "count(*) AS new_rows"
    )
    joined_df = metrics_df.join(new_counts_df, "coin", "left").fillna(0, "new_rows")
    return joined_df.select("coin", "new_rows", *metrics_df.columns[1:])


def standalone_run(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Populate an empty lake without a scheduler, using ingestion time as the price timestamp.

    Returns the row count and a price total for each of the seven output tables.
    """
    lake = Lake(spark, root or new_scratch_path(spark, "lake")).create()
    lake.run(read_snapshots(spark, data_dir), wall_clock=True)
    return lake.table_totals()


def run_restart(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Simulate a failure after the silver load, retry the run, and return the daily mart.

    The persisted tables are the only state shared between attempts. The retry builds the marts
    even though it finds no new prices.
    """
    root = root or new_scratch_path(spark, "lake")
    snapshots_df = read_snapshots(spark, data_dir)
    Lake(spark, root).create(seed_paths(data_dir, SILVER_PRICES)).load(snapshots_df)

    retry_lake = Lake(spark, root)
    retry_lake.run(snapshots_df)
    return retry_lake["daily"].read()
