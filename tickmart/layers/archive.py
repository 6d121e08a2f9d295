"""Archive retired coins from silver and the gold marts, since upserts never delete rows."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.layers.lake import Lake
from tickmart.operators.lookup import LookupTable
from tickmart.sources.tables import Table
from tickmart.sources.workspace import materialize_with_metrics

# Archive silver first, so that a refresh after an interrupted run cannot restore retired rows.
ARCHIVED_TABLES = ("silver", "latest", "daily", "changes")


def get_retired_coins(watchlist: DataFrame, as_of: datetime) -> DataFrame:
    """Return the coins whose watchlist periods have all ended by ``as_of``."""
    has_ended = F.coalesce(F.col("removed_at") <= as_of, F.lit(False))
    coin_status = watchlist.groupBy("coin").agg(F.bool_and(has_ended).alias("retired"))
    return coin_status.where("retired").select("coin")


def get_archive_table(table: Table) -> Table:
    """Get or create the sibling table that stores a live table's retired rows unchanged."""
    spec = replace(
        table.spec, name=f"{table.spec.name}_archive", rule="true", dated_by=None
    )
    return table.beside(spec).create()


def archive_coins(lake: Lake, coins: DataFrame) -> dict[str, int]:
    """Archive all rows for the given coins and return the number of rows moved per table.

    Rows are appended to the archive before they are deleted from the live table, and rows already
    archived are skipped, so an interrupted run is safe to retry. The coins are removed from the
    two analytics tables on the next full refresh.
    """
    retired_coins = LookupTable(coins, ["coin"])
    return {
        name: _move_to_archive(lake[name], retired_coins) for name in ARCHIVED_TABLES
    }


def _move_to_archive(table: Table, retired_coins: LookupTable) -> int:
    archive = get_archive_table(table)
    df = table.read()
    retired_df, metrics = materialize_with_metrics(
        retired_coins.attach(df, "semi").select(*df.columns), rows=F.count("*")
    )
    if metrics["rows"]:
        archive.append(
            retired_df.exceptAll(archive.read()) if archive.has_files() else retired_df
        )
        # Preserve the date partitioning of a compacted silver table.
        partition_col = table.spec.dated_by or (
            "extracted_at" if table.dates() else None
        )
        target = table.beside(replace(table.spec, rule="true", dated_by=partition_col))
        target.replace(
            retired_coins.attach(df, "anti"), expected_rows=df.count() - metrics["rows"]
        )
    return metrics["rows"]
