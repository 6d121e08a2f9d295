"""Streaming ingestion of snapshots into the bronze and silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickmart.layers import bronze, silver
from tickmart.sources.inputs import repartition_snapshots
from tickmart.sources.tables import Batch, Table
from tickmart.streaming.runner import start


def start_bronze_stream(
    snapshots_df: DataFrame, table: Table, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that appends each snapshot to bronze exactly once."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        bronze.append(table, bronze.to_bronze_rows(batch_df), batch)

    return start(snapshots_df, table, process_batch, trigger_interval)


def start_silver_stream(
    snapshots_df: DataFrame,
    bronze_table: Table,
    silver_table: Table,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Stream each snapshot into bronze exactly once and insert its new valid prices into silver.

    If several of the stream's snapshots share a new key, the price from the lowest ``snapshot_id``
    is kept, regardless of which batch it arrives in. Prices written by other loads are never updated.
    """

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        bronze_df = bronze.append(
            bronze_table, bronze.to_bronze_rows(repartition_snapshots(batch_df)), batch
        )
        silver.load_snapshots(silver_table, bronze_df, batch.stream)

    return start(snapshots_df, silver_table, process_batch, trigger_interval)
