"""Streaming versions of the marts. Each micro-batch is merged without rescanning the full history.

Results match the batch jobs regardless of arrival order or micro-batch size.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType
from pyspark.sql.streaming import StreamingQuery

from tickmart import schemas
from tickmart.functions.clock import DAY, micros_between, utc_date
from tickmart.functions.prices import (
    exact_mean,
    price_summary_aggregates,
    relative_change,
)
from tickmart.layers.analytics import LONG_WINDOW, WINDOWS
from tickmart.layers.entries import validate_staged
from tickmart.layers.gold import (
    HORIZONS,
    change_columns,
    get_lookback_prices,
    with_updated_at,
)
from tickmart.operators.lookup import LookupTable
from tickmart.operators.top import first_rows
from tickmart.schemas import COUNT, TIMESTAMP, PRICE, TEXT, TableSpec, columns
from tickmart.sources.tables import Batch, Table
from tickmart.sources.workspace import materialize, materialize_with_metrics
from tickmart.streaming.runner import start

# Precision is high enough to sum a day of maximum prices, and low enough to add without rounding.
_DAILY_SUM_TYPE = DecimalType(32, 8)
_QUOTE_SCHEMA = columns(extracted_at=TIMESTAMP, price_usd=PRICE)

# Each streaming mart extends its batch schema with the state needed for incremental merges.
LIVE_LATEST = schemas.LATEST.extended("live_latest", row_id=COUNT)
LIVE_DAILY = schemas.DAILY.extended(
    "live_daily", price_sum=_DAILY_SUM_TYPE
).in_date_folders("summary_date", days=7)
LIVE_CHANGES = schemas.CHANGES.extended(
    "live_changes", **{f"time_{name}": TIMESTAMP for name in HORIZONS}
)
LIVE_ROLLING = replace(
    schemas.ANALYTICS.extended("live_rolling", recent=ArrayType(_QUOTE_SCHEMA)),
    key=("coin",),
    order=(),
    dated_by=None,
)

# State table of prices that are still newer than their coin's longest lookback cutoff.
PENDING_PRICES = TableSpec(
    "waiting_prices",
    columns(coin=TEXT, extracted_at=TIMESTAMP, price_usd=PRICE),
    order=("extracted_at",),
).in_date_folders("extracted_at", days=3)
_OBSERVATION_COLUMNS = PENDING_PRICES.schema.names
_MAX_HORIZON = max(HORIZONS.values())


def start_latest_price_stream(
    staged_df: DataFrame, mart: Table, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest valid staged price per coin, breaking ties by the lowest ``row_id``."""
    is_newer_sql = "(new.extracted_at, old.row_id) > (old.extracted_at, new.row_id)"
    update_columns = ["price_usd", "extracted_at", "updated_at", "row_id"]
    merge_exprs = {
        name: F.expr(f"if({is_newer_sql}, new.{name}, old.{name})")
        for name in update_columns
    }

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        latest_df = first_rows(
            batch_df, ["coin"], 1, F.desc("extracted_at"), F.asc("row_id")
        )
        mart.upsert(with_updated_at(latest_df), batch, merge_exprs)

    valid_df = validate_staged(staged_df).where("reason IS NULL")
    prices_df = valid_df.selectExpr(
        "coin", "price_usd", "price_time AS extracted_at", "row_id"
    )
    return start(prices_df, mart, process_batch, trigger_interval)


def start_daily_summary_stream(
    prices_df: DataFrame, mart: Table, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain the daily summary. A late row updates its date, rewriting one weekly partition."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        summary_df = batch_df.groupBy(
            utc_date("extracted_at").alias("summary_date"), "coin"
        ).agg(
            *price_summary_aggregates("price_usd"),
            F.sum("price_usd").cast(_DAILY_SUM_TYPE).alias("price_sum"),
        )
        mart.upsert(summary_df, batch, _build_summary_merge_exprs())

    return start(
        prices_df.select(*_OBSERVATION_COLUMNS), mart, process_batch, trigger_interval
    )


def start_price_changes_stream(
    prices_df: DataFrame, mart: Table, trigger_interval: str | None = None
) -> StreamingQuery:
    """Update the 24-hour, 7-day and 30-day price changes for the coins in each micro-batch.

    A coin's lookback cutoffs only advance, so each as-of match is the previous match, a row in
    the batch, or a pending row that the cutoff has just passed. Each batch reads only the date
    partitions containing those rows and evicts rows at or before the longest lookback cutoff.
    """
    pending_table = mart.beside(PENDING_PRICES).create()
    within_max_horizon = micros_between("extracted_at", "newest") < _MAX_HORIZON

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        candidates_df, eviction_dates = batch_df, set()
        if mart.has_files():
            history_df, eviction_dates = _read_lookback_candidates(
                batch_df, mart.read(), pending_table
            )
            candidates_df = batch_df.unionByName(history_df)
        lookback_df = materialize(get_lookback_prices(candidates_df))
        time_columns = [f"time_{name}" for name in HORIZONS]
        # Write the mart first: once it commits this batch, a replay won't need rows evicted below.
        mart.upsert(
            with_updated_at(
                lookback_df.select("coin", *change_columns(), *time_columns)
            ),
            batch,
        )

        latest_time_lookup = LookupTable(
            lookback_df.selectExpr("coin", "extracted_at AS newest"), ["coin"]
        )
        new_pending_df, metrics = materialize_with_metrics(
            latest_time_lookup.attach(batch_df).where(within_max_horizon),
            dates=F.collect_set(utc_date("extracted_at")),
        )

        def update_pending(stored_df: DataFrame) -> DataFrame:
            retained_df = latest_time_lookup.attach(stored_df, "left").where(
                F.isnull("newest") | within_max_horizon
            )
            return retained_df.unionByName(new_pending_df)

        pending_table.rewrite(
            eviction_dates.union(metrics["dates"]), update_pending, batch
        )

    return start(
        prices_df.select(*_OBSERVATION_COLUMNS), mart, process_batch, trigger_interval
    )


def start_rolling_stats_stream(
    prices_df: DataFrame, table: Table, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain the latest rolling statistics per coin, using its 30 most recent prices."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        new_quotes_df = (
            first_rows(batch_df, ["coin"], LONG_WINDOW, F.desc("extracted_at"))
            .groupBy("coin")
            .agg(F.collect_list(F.struct(*_QUOTE_SCHEMA.names)).alias("arrived"))
        )
        all_quotes = F.array_union("arrived", F.coalesce("recent", F.array()))
        recent_quotes = F.slice(F.sort_array(all_quotes, asc=False), 1, LONG_WINDOW)
        joined_df = new_quotes_df.join(
            table.read().select("coin", "recent"), "coin", "left"
        )
        table.upsert(
            _compute_latest_rolling_stats(
                joined_df.select("coin", recent_quotes.alias("recent"))
            ),
            batch,
        )

    return start(
        prices_df.select(*_OBSERVATION_COLUMNS), table, process_batch, trigger_interval
    )


def _build_summary_merge_exprs() -> dict[str, Column]:
    """Build expressions that merge the ``old`` and ``new`` summaries (Chan et al., 1979)."""
    count = F.expr("old.records_count + new.records_count")
    total = F.expr("old.price_sum + new.price_sum")
    sum_squared_deviations = F.expr("""pow(old.volatility, 2) * (old.records_count - 1)
           + pow(new.volatility, 2) * (new.records_count - 1)
           + pow(old.price_sum / old.records_count - new.price_sum / new.records_count, 2)
             / (1 / old.records_count + 1 / new.records_count)""")
    return {
        "min_price": F.least("old.min_price", "new.min_price"),
        "max_price": F.greatest("old.max_price", "new.max_price"),
        "avg_price": exact_mean(total, count),
        "volatility": F.sqrt(sum_squared_deviations / (count - 1)),
        "records_count": count,
        "price_sum": total,
    }


def _read_lookback_candidates(
    batch_df: DataFrame, mart_df: DataFrame, pending_table: Table
) -> tuple[DataFrame, set[date]]:
    """Read as-of match candidates from earlier batches for the coins in ``batch_df``.

    Also return the dates crossed by any coin's longest lookback cutoff, for state eviction.
    """
    affected_coins = LookupTable(
        batch_df.groupBy("coin")
        .agg(F.max("extracted_at").alias("arrived"))
        .join(mart_df, "coin"),
        ["coin"],
        steps=F.collect_set(
            F.when(
                F.col("arrived") > F.col("snapshot_time"),
                F.array(utc_date("snapshot_time"), utc_date("arrived")),
            )
        ),
    )
    column_pairs = [
        "snapshot_time, current_price",
        *(f"time_{name}, price_{name}_ago" for name in HORIZONS),
    ]
    previous_matches_df = affected_coins.table.selectExpr(
        "coin",
        f"stack({len(column_pairs)}, {', '.join(column_pairs)}) AS (extracted_at, price_usd)",
    )

    def get_crossed_dates(horizon_micros: int) -> set[date]:
        """Return the dates crossed by this horizon's cutoff, capped at the stored snapshot date.

        No pending row is newer than its coin's snapshot, however long the gap between updates.
        """
        horizon_days = horizon_micros // DAY
        return {
            old_date + timedelta(days=offset - horizon_days)
            for old_date, new_date in affected_coins.measured["steps"]
            for offset in range(min((new_date - old_date).days, horizon_days) + 1)
        }

    dates = set().union(*map(get_crossed_dates, HORIZONS.values()))
    pending_df = affected_coins.attach(pending_table.read(dates), "semi")
    return previous_matches_df.dropna().unionByName(pending_df), get_crossed_dates(
        _MAX_HORIZON
    )


def _compute_latest_rolling_stats(df: DataFrame) -> DataFrame:
    """Compute rolling statistics for the latest quote in ``recent`` (sorted newest first)."""
    price = F.col("price_usd")
    previous_price = F.get("recent", 1)["price_usd"]
    # Use exact offsets from the latest price so that constant prices have a volatility of 0.
    price_offsets = F.expr(
        "transform(recent, quote -> double(quote.price_usd - price_usd))"
    )
    mean_offset_exprs = {}
    stat_exprs = {"daily_return": relative_change(price, previous_price)}
    for window_size in WINDOWS:
        window_sql = f"slice(distances, 1, {window_size})"
        mean_offset_name = f"drift_{window_size}"
        mean_offset_exprs[mean_offset_name] = F.expr(
            f"reduce({window_sql}, 0D, (sum, x) -> sum + x) / size({window_sql})"
        )
        sum_squares_sql = f"reduce({window_sql}, 0D, (sum, x) -> sum + pow(x - {mean_offset_name}, 2))"
        stat_exprs[f"ma_{window_size}"] = price.cast("double") + F.col(mean_offset_name)
        stat_exprs[f"volatility_{window_size}"] = F.expr(
            f"sqrt({sum_squares_sql} / greatest(size({window_sql}) - 1, 1))"
        )
    return (
        df.withColumns({name: F.col("recent")[0][name] for name in _QUOTE_SCHEMA.names})
        .withColumn("distances", price_offsets)
        .withColumns(mean_offset_exprs)
        .withColumns(stat_exprs)
    )
