"""Anomaly detection for erroneous prices that pass validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmart.functions.clock import DAY, micros_between, in_time_range
from tickmart.functions.prices import percent_change
from tickmart.layers.entries import validate_staged
from tickmart.layers.silver import to_price_series
from tickmart.operators.asof import join_as_of, latest_by_key
from tickmart.operators.lookup import LookupTable
from tickmart.operators.series import Series, running_max
from tickmart.sources.workspace import materialize


def find_frozen_runs(
    prices_df: DataFrame, min_rows: int = 3, min_span: int = DAY
) -> DataFrame:
    """Find runs of consecutive identical prices for each coin.

    A run must have at least ``min_rows`` rows and last at least ``min_span`` microseconds.
    """
    change_time = F.expr("if(price_usd <=> previous_price, NULL, extracted_at)")
    repeated_series = _with_adjacent_prices(prices_df).where(
        "price_usd IN (previous_price, next_price)"
    )
    return (
        repeated_series.settled()
        .with_running(run_start=running_max(change_time))
        .to_frame()
        .groupBy("coin", "run_start")
        .agg(
            F.max("extracted_at").alias("run_end"),
            F.max("price_usd").alias("price_usd"),
            F.count("*").alias("records_count"),
            F.expr("bool_or(next_price IS NULL) AS ongoing"),
        )
        .where(F.col("records_count") >= min_rows)
        .where(micros_between("run_start", "run_end") >= min_span)
    )


def find_spikes(prices_df: DataFrame, factor: int = 2) -> DataFrame:
    """Find prices that are at least ``factor`` times higher or lower than both adjacent prices."""
    return _with_spike_direction(prices_df, factor).where("direction IS NOT NULL")


def remove_spikes(prices_df: DataFrame, factor: int = 2) -> DataFrame:
    """Return the coin, timestamp and price of every row not flagged by :func:`find_spikes`."""
    clean_df = _with_spike_direction(prices_df, factor).where("direction IS NULL")
    return clean_df.select("coin", "extracted_at", "price_usd")


def find_staged_jumps(
    staged_df: DataFrame, prices_df: DataFrame, factor: int = 2
) -> DataFrame:
    """Find valid staged prices at least ``factor`` times higher or lower than the silver price.

    Each row is compared with the coin's silver price as of its own timestamp, so backfills get
    the correct baseline. Exact duplicates are dropped, and a coin's first price is never flagged.
    """
    incoming_df = materialize(
        validate_staged(staged_df)
        .where("reason IS NULL")
        .selectExpr("row_id", "coin", "price_time AS extracted_at", "price_usd")
        .distinct()
    )
    baseline_df = materialize(
        prune_as_of_candidates(prices_df, incoming_df)
    ).selectExpr(
        "coin",
        "extracted_at",
        "extracted_at AS silver_time",
        "price_usd AS silver_price",
    )
    price = F.col("price_usd")
    baseline = F.col("silver_price")
    return (
        join_as_of(incoming_df, baseline_df, ["coin"], "extracted_at")
        .where(
            _exceeds_by_factor(price, baseline, factor)
            | _exceeds_by_factor(baseline, price, factor)
        )
        .select(*incoming_df.columns, "silver_time", "silver_price")
        .withColumn("change_pct", percent_change(price, baseline))
    )


def prune_as_of_candidates(prices_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the prices that could match an incoming row in an as-of join.

    History before a coin's first incoming row is reduced to its latest row ahead of the shuffle.
    """
    time_ranges = LookupTable(
        incoming_df.groupBy("coin").agg(
            F.min("extracted_at").alias("start"), F.max("extracted_at").alias("end")
        ),
        ["coin"],
        first=F.zeroifnull(F.min(F.unix_micros("start"))),
        last=F.zeroifnull(F.max(F.unix_micros("end"))),
    )
    min_micros = time_ranges.measured["first"]
    max_micros = time_ranges.measured["last"]
    ts = F.col("extracted_at")
    history_df = prices_df.select("coin", "extracted_at", "price_usd")
    before_range_df = history_df.where(ts < F.timestamp_micros(F.lit(min_micros)))
    in_range_df = time_ranges.attach(
        history_df.where(in_time_range("extracted_at", min_micros, max_micros))
    )
    dedup_key = F.when(ts > F.col("start"), ts).alias("own_time")
    keyed_df = in_range_df.where(ts <= F.col("end")).select(
        *history_df.columns, dedup_key
    )
    candidates_df = keyed_df.unionByName(before_range_df, allowMissingColumns=True)
    return latest_by_key(
        candidates_df, ["coin", "own_time"], "extracted_at", "price_usd"
    ).drop("own_time")


def _with_spike_direction(prices_df: DataFrame, factor: int) -> DataFrame:
    price, prev_price, next_price = map(
        F.col, ["price_usd", "previous_price", "next_price"]
    )
    is_up = _exceeds_by_factor(price, prev_price, factor) & _exceeds_by_factor(
        price, next_price, factor
    )
    is_down = _exceeds_by_factor(prev_price, price, factor) & _exceeds_by_factor(
        next_price, price, factor
    )
    direction = F.when(is_up, "up").when(is_down, "down")
    return (
        _with_adjacent_prices(prices_df).to_frame().withColumn("direction", direction)
    )


def _exceeds_by_factor(high: Column, low: Column, factor: int) -> Column:
    return (high > low) & (high >= factor * low)


def _with_adjacent_prices(prices_df: DataFrame) -> Series:
    return to_price_series(prices_df).with_shifted(
        previous_price=("price_usd", -1), next_price=("price_usd", 1)
    )
