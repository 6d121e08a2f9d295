"""Completeness and freshness checks: missed runs, missing coins, gaps and stale lookbacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmart.functions.clock import (
    DAY,
    RUN_INTERVAL,
    SECOND,
    explode_range,
    floor_div,
    micros_between,
    is_on_schedule,
    run_at_or_after,
    run_at_or_before,
    run_time,
    add_micros,
)
from tickmart.layers.gold import HORIZONS, latest_prices, get_lookback_prices
from tickmart.layers.silver import REQUEST_SIZE, to_price_series
from tickmart.operators.series import Series, group_into_chunks, running_sum
from tickmart.sources.workspace import materialize

# Sentinel for open-ended intervals, larger than any timestamp in epoch microseconds.
_UNBOUNDED_MICROS = 2**62


def watchlist_coverage(watchlist_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Count each coin's expected and priced runs while listed, and its prices while unlisted.

    Listing start and end events are unioned with the prices into one timeline per coin. A
    running sum counts the active listing intervals, which handles any number of overlaps.
    """
    first_run, end_run = _run_index_range(prices_df)
    events_df = (
        watchlist_df.selectExpr(
            "coin",
            f"coalesce(unix_micros(added_at), -{_UNBOUNDED_MICROS}) AS opens",
            f"coalesce(unix_micros(removed_at), {_UNBOUNDED_MICROS}) AS closes",
        )
        .withColumn("valid", F.expr("int(opens < closes)"))
        .selectExpr("coin", "stack(2, opens, valid, closes, -valid) AS (micros, step)")
        .groupBy("coin", "micros")
        .agg(F.sum("step").alias("step"))
    )
    timeline_df = events_df.unionByName(
        prices_df.selectExpr("coin", "unix_micros(extracted_at) AS micros"),
        allowMissingColumns=True,
    )
    active_counts = Series(timeline_df, ["coin"], "micros").with_running(
        open=running_sum(F.zeroifnull("step"))
    )
    # Count the runs in each merged interval by adding its end index and subtracting its start.
    next_run = floor_div(F.col("micros") + (RUN_INTERVAL - 1), RUN_INTERVAL)
    clamped_run = F.greatest(F.lit(first_run), F.least(F.lit(end_run), next_run))
    boundary_sign = F.expr("int(open - step > 0) - int(open > 0)")
    return (
        active_counts.to_frame()
        .groupBy("coin")
        .agg(
            F.expr("count(step) > 0 AS listed"),
            F.zeroifnull(F.sum(boundary_sign * clamped_run)).alias("expected_runs"),
            F.expr(
                f"count_if(step IS NULL AND open > 0 AND micros % {RUN_INTERVAL} = 0)"
            ).alias("priced_runs"),
            F.expr("count_if(step IS NULL AND open = 0) AS uncovered_rows"),
        )
    )


def build_backfill_requests(
    watchlist_df: DataFrame, prices_df: DataFrame, batch_size: int = REQUEST_SIZE
) -> DataFrame:
    """Build requests to backfill the scheduled prices that are missing while a coin is listed.

    Each request covers up to ``batch_size`` coins for one run, given in ``ids`` as a JSON array.
    """
    first_run, end_run = map(F.lit, _run_index_range(prices_df))
    # Grouping leaves at most one interval per coin and start run, so the date range bounds the
    # size of each window partition.
    prior_window = (
        Window.partitionBy("coin")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = (
        watchlist_df.groupBy(
            "coin", F.greatest(run_at_or_after("added_at"), first_run).alias("first")
        )
        .agg(F.max(F.least(run_at_or_after("removed_at"), end_run)).alias("end"))
        .withColumn("first_new", F.greatest("first", F.max("end").over(prior_window)))
        .select(
            "coin", explode_range(F.col("first_new"), F.col("end") - 1).alias("run")
        )
    )
    priced_df = prices_df.where(is_on_schedule("extracted_at")).select(
        "coin", run_at_or_before("extracted_at").alias("run")
    )
    missing_df = materialize(expected_df.join(priced_df, ["coin", "run"], "anti"))
    return (
        group_into_chunks(missing_df, ["run"], "coin", batch_size, "request_no")
        .agg(
            F.count("*").cast("int").alias("coins"),
            F.to_json(F.sort_array(F.collect_list("coin"))).alias("ids"),
        )
        .select(run_time(F.col("run")).alias("run_ts"), "request_no", "coins", "ids")
    )


def missed_runs(prices_df: DataFrame) -> DataFrame:
    """Count active and priced coins for each scheduled run, and flag runs with no prices."""
    active_ranges_df = prices_df.groupBy("coin").agg(
        run_at_or_after(F.min("extracted_at")).alias("joins"),
        (run_at_or_before(F.max("extracted_at")) + 1).alias("leaves"),
    )
    events_df = active_ranges_df.selectExpr(
        "stack(2, joins, 1, leaves, -1) AS (run, step)", "0 AS priced"
    )
    priced_df = prices_df.where(is_on_schedule("extracted_at")).select(
        run_at_or_before("extracted_at").alias("run"),
        F.expr("0 AS step"),
        F.expr("1 AS priced"),
    )
    # An unpartitioned window is safe: grouping by run leaves at most two rows per calendar day.
    run_window = Window.orderBy("run")
    return (
        events_df.unionByName(priced_df)
        .groupBy("run")
        .agg(F.sum("step").alias("step"), F.sum("priced").alias("priced"))
        .withColumns(
            {
                "live_coins": F.sum("step").over(run_window),
                "next": F.lead("run").over(run_window),
            }
        )
        .withColumn("filled", explode_range(F.col("run"), F.col("next") - 1))
        .select(
            run_time(F.col("filled")).alias("run_ts"),
            "live_coins",
            F.expr("if(filled = run, priced, 0) AS priced_coins"),
        )
        .withColumn("missed", F.col("priced_coins") == 0)
    )


def find_series_gaps(prices_df: DataFrame) -> DataFrame:
    """Find gaps longer than one run interval between a coin's consecutive prices."""
    lagged_series = to_price_series(prices_df).with_shifted(
        gap_start=("extracted_at", -1), price_before=("price_usd", -1)
    )
    missed_run_count = (
        run_at_or_after("extracted_at") - run_at_or_before("gap_start") - 1
    )
    return (
        lagged_series.to_frame()
        .where(micros_between("gap_start", "extracted_at") > RUN_INTERVAL)
        .select(
            "coin",
            "gap_start",
            F.col("extracted_at").alias("gap_end"),
            "price_before",
            F.col("price_usd").alias("price_after"),
            missed_run_count.alias("missed_runs"),
        )
    )


def find_stale_coins(prices_df: DataFrame, max_age_micros: int = DAY) -> DataFrame:
    """Find coins last priced more than ``max_age_micros`` before the latest price of any coin."""
    latest_df = materialize(latest_prices(prices_df))
    return (
        latest_df.withColumn("now", latest_df.select(F.max("extracted_at")).scalar())
        .where(micros_between("extracted_at", "now") > max_age_micros)
        .select(
            "coin",
            F.col("extracted_at").alias("last_seen"),
            F.col("price_usd").alias("last_price"),
            (run_at_or_before("now") - run_at_or_before("extracted_at")).alias(
                "missed_runs"
            ),
        )
    )


def lookback_staleness(prices_df: DataFrame) -> DataFrame:
    """Measure how far each lookback price in the changes mart lags its target timestamp."""
    horizon_structs = [
        F.struct(
            F.lit(horizon).alias("horizon"),
            add_micros("extracted_at", -offset_micros).alias("target_time"),
            F.col(f"time_{horizon}").alias("matched_time"),
            F.col(f"value_{horizon}").alias("matched_price"),
        )
        for horizon, offset_micros in HORIZONS.items()
    ]
    lag_micros = micros_between("matched_time", "target_time")
    return (
        get_lookback_prices(prices_df)
        .select("coin", F.inline(F.array(*horizon_structs)))
        .withColumns(
            {"slack_seconds": lag_micros / SECOND, "stale": lag_micros > RUN_INTERVAL}
        )
    )


def _run_index_range(prices_df: DataFrame) -> tuple[int, int]:
    """Return the half-open range of run indexes covered by the price history."""
    return prices_df.select(
        F.zeroifnull(run_at_or_after(F.min("extracted_at"))),
        F.zeroifnull(run_at_or_before(F.max("extracted_at")) + 1),
    ).first()
