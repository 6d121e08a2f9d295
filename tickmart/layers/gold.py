"""Gold marts: latest prices, daily summaries and price changes.

The marts are refreshed by upsert, so a key deleted from silver retains its last row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tickmart.functions.clock import DAY, local_date
from tickmart.functions.prices import percent_change, price_summary_aggregates
from tickmart.operators.asof import (
    LATEST_TIME,
    latest_by_key,
    latest_with_lookbacks,
    lookbacks_from_latest,
    with_lookbacks,
)
from tickmart.operators.lookup import LookupTable
from tickmart.sources.tables import GroupedAggregation, Table

# Lookback horizons for the price change mart, in microseconds.
HORIZONS = {"24h": DAY, "7d": 7 * DAY, "30d": 30 * DAY}


def latest_prices(prices: DataFrame) -> DataFrame:
    """Return the latest price and its timestamp for each coin."""
    return latest_by_key(prices, ["coin"], "extracted_at", "price_usd")


def daily_summary(prices: DataFrame, zone: str = "UTC") -> DataFrame:
    """Compute min, max and mean price, volatility and row count per coin and date in ``zone``."""
    return _aggregate_prices(
        _select_prices_with_date(prices, zone).groupBy("summary_date", "coin")
    )


def get_lookback_prices(
    prices: DataFrame, latest: DataFrame | None = None
) -> DataFrame:
    """Return each coin's latest price with the as-of price and timestamp for each horizon.

    Pass precomputed :func:`latest_prices` as ``latest`` to avoid an extra scan.
    """
    return latest_with_lookbacks(
        prices, ["coin"], "extracted_at", "price_usd", HORIZONS, latest
    )


def change_columns() -> list[Column]:
    """Build the price change mart's value columns from :func:`get_lookback_prices` output."""
    current_price = F.col("price_usd").alias("current_price")
    return [
        current_price,
        F.col("extracted_at").alias("snapshot_time"),
        *_horizon_columns(),
    ]


def price_changes(prices: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """Compare each coin's latest price with its prices as of 24 hours, 7 and 30 days earlier."""
    return get_lookback_prices(prices, latest).select("coin", *change_columns())


def compute_price_changes_as_of(
    prices: DataFrame, as_of_times: Sequence[datetime]
) -> DataFrame:
    """Reconstruct the price change mart at each as-of time from the rows loaded by then.

    The history is first reduced to the few rows per coin that can match at any as-of time. Only
    those candidates are replicated for each as-of time.
    """
    as_of_by_col = {
        f"newest_{i}": as_of for i, as_of in enumerate(sorted(set(as_of_times)))
    }
    latest_time_aggs = [
        F.max(F.when(F.col("loaded_at") <= as_of, F.col("extracted_at"))).alias(name)
        for name, as_of in as_of_by_col.items()
    ]
    latest_times = LookupTable(prices.groupBy("coin").agg(*latest_time_aggs), ["coin"])
    history = prices.select("coin", "extracted_at", "price_usd", "loaded_at")
    candidates = _find_lookback_candidates(latest_times.attach(history), as_of_by_col)

    as_of_structs = [
        F.struct(F.lit(as_of).alias("known_at"), F.col(name).alias(LATEST_TIME))
        for name, as_of in as_of_by_col.items()
    ]
    exploded = latest_times.attach(candidates).select(
        "*", F.inline(F.array(*as_of_structs))
    )
    visible = exploded.where("known_since <= known_at")
    keys = ["known_at", "coin"]
    matches = lookbacks_from_latest(
        visible, keys, "extracted_at", "price_usd", HORIZONS
    )
    return matches.select(*keys, *change_columns())


def compute_price_change_history(prices: DataFrame) -> DataFrame:
    """Compute the mart's price changes for every observation, not only the latest."""
    matched = with_lookbacks(prices, ["coin"], "extracted_at", "price_usd", HORIZONS)
    return matched.select("coin", "extracted_at", "price_usd", *_horizon_columns())


def with_updated_at(df: DataFrame) -> DataFrame:
    """Add ``updated_at``, which is the same for all rows in a write."""
    return df.withColumn("updated_at", F.current_timestamp())


def refresh_latest(mart: Table, prices: DataFrame) -> int:
    """Upsert each coin's latest price, overwriting the stored row even if that row is newer."""
    return mart.upsert(with_updated_at(latest_prices(prices)))


def refresh_daily(mart: Table, prices: DataFrame) -> int:
    """Upsert the summary for every coin and UTC date in ``prices``."""
    return mart.upsert(
        GroupedAggregation(_select_prices_with_date(prices, "UTC"), _aggregate_prices)
    )


def refresh_changes(
    mart: Table, prices: DataFrame, latest: DataFrame | None = None
) -> int:
    """Upsert each coin's price changes. Unmatched horizons overwrite stored values with null."""
    return mart.upsert(with_updated_at(price_changes(prices, latest)))


def _select_prices_with_date(prices: DataFrame, zone: str) -> DataFrame:
    summary_date = local_date("extracted_at", zone).alias("summary_date")
    return prices.select(summary_date, "coin", "price_usd")


def _aggregate_prices(groups: GroupedData) -> DataFrame:
    return groups.agg(*price_summary_aggregates("price_usd"))


def _find_lookback_candidates(
    df: DataFrame, as_of_by_col: Mapping[str, datetime]
) -> DataFrame:
    """Return candidate lookback rows, each with the first as-of time at which it was visible.

    ``as_of_by_col`` maps each column holding a coin's latest timestamp to its as-of time, in
    chronological order. A coin's lookback cutoffs split its history into a few intervals. Among
    rows in one interval that became visible at the same as-of time, only the latest can match.
    """
    known_since = [
        F.when(F.col("loaded_at") <= as_of, as_of) for as_of in as_of_by_col.values()
    ]
    cutoff_flags = [
        f"if(unix_micros({name}) - unix_micros(extracted_at) >= {horizon_micros}, 1, 0)"
        for name in as_of_by_col
        for horizon_micros in HORIZONS.values()
    ]
    keys = {
        "known_since": F.coalesce(*known_since),
        "stretch": F.expr("+".join(cutoff_flags)),
    }
    return latest_by_key(
        df.withColumns(keys), ["coin", *keys], "extracted_at", "price_usd"
    )


def _horizon_columns() -> list[Column]:
    price = F.col("price_usd")
    prior = {name: F.col(f"value_{name}") for name in HORIZONS}
    return [
        *(col.alias(f"price_{name}_ago") for name, col in prior.items()),
        *(
            percent_change(price, col).alias(f"change_{name}_pct")
            for name, col in prior.items()
        ),
    ]
