"""Individual ETL steps that move data into and out of the silver layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickmart import schemas
from tickmart.layers import bronze, entries, quarantine, silver
from tickmart.layers.lake import Lake
from tickmart.sources import landing
from tickmart.sources.inputs import (
    open_seeded_table,
    read_input,
    read_prices,
    read_snapshots,
    seed_paths,
)
from tickmart.sources.tables import Table
from tickmart.sources.workspace import new_scratch_path


def bronze_append(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    second_load: str = "2024-07-01",
) -> DataFrame:
    """Append API responses to bronze in two batches split by landing time, and return the table."""
    table = Table.open(spark, schemas.BRONZE, root)
    snapshots = bronze.to_bronze_rows(
        read_input(spark, data_dir, schemas.PRICE_SNAPSHOTS)
    )
    for batch in bronze.split_by_landing_time(snapshots, second_load):
        bronze.append(table, batch)
    return table.read().drop(*schemas.RUN_TIME_COLUMNS)


def snapshot_flatten(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write one unvalidated row per snapshot and coin. The write reports the row count."""
    table = Table.open(spark, schemas.SNAPSHOT_ENTRIES, root)
    table.replace(
        entries.flatten(bronze.to_bronze_rows(read_snapshots(spark, data_dir)))
    )
    return table.read()


def silver_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Insert valid staged rows with new keys into a copy of silver and return the table."""
    table = open_seeded_table(spark, data_dir, schemas.SILVER_PRICES, root)
    silver.load_staged(table, read_input(spark, data_dir, schemas.STAGED_PRICES))
    return table.read().select("coin", "extracted_at", "price_usd", "source")


def bronze_replay(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild silver from raw snapshots only, recording each price's source snapshot ID."""
    table = Table.open(spark, schemas.SILVER, root)
    silver.rebuild_from_bronze(
        table, bronze.to_bronze_rows(read_snapshots(spark, data_dir))
    )
    return table.read().select("coin", "extracted_at", "price_usd", "snapshot_id")


def staged_quarantine(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine staged rows that fail silver validation and return them with rejection reasons."""
    table = Table.open(spark, schemas.STAGED_QUARANTINE, root)
    quarantine.set_aside_staged(
        table, read_input(spark, data_dir, schemas.STAGED_PRICES)
    )
    return table.read().select("row_id", "coin", "price_time", "reason")


def snapshot_quarantine(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine malformed payloads and invalid entries and return them with rejection reasons."""
    table = Table.open(spark, schemas.SNAPSHOT_QUARANTINE, root)
    quarantine.set_aside_snapshots(
        table, bronze.to_bronze_rows(read_snapshots(spark, data_dir))
    )
    return table.read().select("snapshot_id", "coin", "snapshot_ts", "reason")


def load_reject_ledger(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    second_load: str = "2024-07-01",
) -> DataFrame:
    """Load the snapshots in two batches, then the staged rows, and return all rejected records.

    Each record appears once, with its raw value and the number of the load that first rejected it.
    """
    lake = Lake(spark, root or new_scratch_path(spark, "lake"))
    lake.create(seed_paths(data_dir, schemas.SILVER_PRICES))
    for batch in bronze.split_by_landing_time(
        read_snapshots(spark, data_dir), second_load
    ):
        lake.load(batch)
    silver.load_staged(
        lake["silver"], read_input(spark, data_dir, schemas.STAGED_PRICES)
    )
    return (
        lake["rejects"]
        .read()
        .select("load_no", "record_id", "coin", "raw_value", "raw_price")
    )


def silver_compaction(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compact silver into sorted date partitions and return control totals from the result."""
    table = open_seeded_table(spark, data_dir, schemas.SILVER_PRICES, root)
    silver.compact(table)
    return silver.compute_control_totals(table.read())


def snapshot_export(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export the price history as JSON documents in the price API's format and read them back."""
    export_dir = f"{root}/export" if root else new_scratch_path(spark, "export")
    landing.write_export(silver.to_documents(read_prices(spark, data_dir)), export_dir)
    return landing.read_export(spark, export_dir)
