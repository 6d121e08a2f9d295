"""Streaming monitors for feed health and price swings."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickmart.functions.clock import (
    RUN_INTERVAL,
    micros_between,
    run_at_or_before,
    run_time,
)
from tickmart.functions.prices import percent_change
from tickmart.layers.entries import validate_staged
from tickmart.operators.lookup import LookupTable
from tickmart.quality.loads import LATENESS_THRESHOLD
from tickmart.schemas import COUNT, TIMESTAMP, PRICE, REAL, TEXT, TableSpec, columns
from tickmart.sources.tables import Batch, Table
from tickmart.streaming.runner import start

_COUNT_COLUMNS = ("deliveries", "valid_rows", "rejected_rows", "late_rows")

FEED_HEALTH = TableSpec(
    "feed_health",
    columns(window_start=TIMESTAMP, **dict.fromkeys(_COUNT_COLUMNS, COUNT)),
    key=("window_start",),
)
SWING_ALERTS = TableSpec(
    "swing_alerts",
    columns(
        coin=TEXT,
        window_start=TIMESTAMP,
        low_price=PRICE,
        high_price=PRICE,
        records_count=COUNT,
        swing_pct=REAL,
    ),
    key=("coin", "window_start"),
).in_date_folders("window_start", days=28)

# State for late-arriving rows. A batch reads and rewrites only the partitions of affected runs.
SEEN_ROWS = TableSpec(
    "seen_rows", columns(run=COUNT, run_start=TIMESTAMP, row_id=COUNT), key=("row_id",)
).in_date_folders("run_start")
PRICE_RANGES = TableSpec(
    "price_ranges",
    columns(
        coin=TEXT,
        run=COUNT,
        run_start=TIMESTAMP,
        low_price=PRICE,
        high_price=PRICE,
        records_count=COUNT,
    ),
    key=("coin", "run"),
).in_date_folders("run_start", days=7)


def start_feed_health_monitor(
    staged_df: DataFrame, health_table: Table, trigger_interval: str | None = None
) -> StreamingQuery:
    """Count delivered, valid, rejected and late rows per 12-hour window of ``received_at``.

    Only ``deliveries`` includes duplicates. Other counts exclude them, however late they arrive.
    """
    seen_table = health_table.beside(SEEN_ROWS).create()
    merge_exprs = {name: F.expr(f"old.{name} + new.{name}") for name in _COUNT_COLUMNS}

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        counts_df = (
            _flag_redelivered_rows(
                batch_df.groupBy(*batch_df.columns).count(), seen_table
            )
            .groupBy(run_time(F.col("run")).alias("window_start"))
            .agg(
                F.sum("count").alias("deliveries"),
                F.expr("count_if(NOT repeated AND valid) AS valid_rows"),
                F.expr("count_if(NOT repeated AND NOT valid) AS rejected_rows"),
                F.expr("count_if(NOT repeated AND late) AS late_rows"),
            )
        )
        # Write the counts first so a replayed batch never treats its own rows as duplicates.
        health_table.upsert(counts_df, batch, merge_exprs)
        seen_table.upsert(
            _with_run_start(batch_df.select("run", "row_id").distinct()), batch
        )

    deliveries_df = validate_staged(staged_df).select(
        "row_id",
        run_at_or_before("received_at").alias("run"),
        F.isnull("reason").alias("valid"),
        (micros_between("price_time", "received_at") > LATENESS_THRESHOLD).alias(
            "late"
        ),
    )
    return start(deliveries_df, health_table, process_batch, trigger_interval)


def start_price_swing_monitor(
    prices_df: DataFrame,
    alerts_table: Table,
    min_ratio: Decimal = Decimal("1.2"),
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Alert when a coin's high/low ratio in a sliding 24-hour window is at least ``min_ratio``.

    A window starts at every scheduled run. New silver rows can only widen a price range, so
    a late row can create or update an alert but never retract one.
    """
    ranges_table = alerts_table.beside(PRICE_RANGES).create()
    low = F.col("low_price")
    high = F.col("high_price")
    alert_columns = {
        "window_start": run_time(F.col("window")),
        "swing_pct": percent_change(high, low),
    }
    merge_exprs = {
        "low_price": F.least("old.low_price", "new.low_price"),
        "high_price": F.greatest("old.high_price", "new.high_price"),
        "records_count": F.expr("old.records_count + new.records_count"),
    }

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        is_first_batch = not ranges_table.has_files()
        ranges_table.upsert(
            _with_run_start(_aggregate_price_ranges(batch_df, "run")),
            batch,
            merge_exprs,
        )
        windowed_df = (
            _assign_sliding_windows(ranges_table.read())
            if is_first_batch
            else _get_ranges_in_affected_windows(ranges_table, batch_df)
        )
        swings_df = _aggregate_price_ranges(windowed_df, "window").where(
            (low > 0) & (high >= low * min_ratio)
        )
        alerts_table.upsert(swings_df.withColumns(alert_columns), batch)

    initial_ranges_df = prices_df.select(
        "coin",
        run_at_or_before("extracted_at").alias("run"),
        F.col("price_usd").alias("low_price"),
        F.col("price_usd").alias("high_price"),
        F.lit(1).alias("records_count"),
    )
    return start(initial_ranges_df, alerts_table, process_batch, trigger_interval)


def _flag_redelivered_rows(df: DataFrame, seen_table: Table) -> DataFrame:
    """Flag rows seen in an earlier batch as ``repeated``. Duplicates always share the same run."""
    if not seen_table.has_files():
        return df.withColumn("repeated", F.lit(False))
    batch_lookup = LookupTable(df, ["row_id"], runs=F.collect_set("run"))
    seen_df = batch_lookup.matches_in(
        _read_runs(seen_table, batch_lookup.measured["runs"])
    )
    duplicates_df = seen_df.selectExpr("row_id", "true AS repeated").distinct()
    return batch_lookup.table.join(duplicates_df, "row_id", "left").fillna(
        False, "repeated"
    )


def _with_run_start(df: DataFrame) -> DataFrame:
    return df.withColumn("run_start", run_time(F.col("run")))


def _read_runs(table: Table, runs: Iterable[int]) -> DataFrame:
    runs = sorted(runs)
    dates = {
        date(1970, 1, 1) + timedelta(microseconds=run * RUN_INTERVAL) for run in runs
    }
    return table.read(dates).where(F.col("run").isin(runs))


def _aggregate_price_ranges(ranges_df: DataFrame, period_column: str) -> DataFrame:
    return ranges_df.groupBy("coin", period_column).agg(
        F.min("low_price").alias("low_price"),
        F.max("high_price").alias("high_price"),
        F.sum("records_count").alias("records_count"),
    )


def _assign_sliding_windows(ranges_df: DataFrame) -> DataFrame:
    """Explode each 12-hour range into its two sliding windows, each keyed by its first run."""
    return ranges_df.withColumn("window", F.expr("explode(array(run - 1, run))"))


def _get_ranges_in_affected_windows(
    ranges_table: Table, batch_df: DataFrame
) -> DataFrame:
    """Return all price ranges for the (coin, window) pairs affected by ``batch_df``."""
    join_keys = ["coin", "window"]
    affected_windows = LookupTable(
        _assign_sliding_windows(batch_df).select(*join_keys).distinct(),
        join_keys,
        starts=F.collect_set("window"),
    )
    runs = {
        first_run + offset
        for first_run in affected_windows.measured["starts"]
        for offset in (0, 1)
    }
    return affected_windows.matches_in(
        _assign_sliding_windows(_read_runs(ranges_table, runs))
    )
