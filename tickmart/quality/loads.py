"""Load audits covering accepted, rejected and silently dropped or altered data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmart.functions import payloads
from tickmart.functions.clock import (
    DAY,
    SECOND,
    date_pruning_filter,
    micros_between,
    utc_date,
)
from tickmart.functions.prices import PRICE_LIMIT
from tickmart.layers.entries import (
    explode_members,
    validate_entries,
    validate_members,
    validate_staged,
)
from tickmart.layers.silver import KEY
from tickmart.operators.lookup import LookupTable
from tickmart.operators.series import Series, running_min

# A row is late if it arrives more than this many microseconds after its event time.
LATENESS_THRESHOLD = DAY


def run_counts(bronze_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Count each run's received and rejected snapshots and entries, and rows new to silver."""
    valid_coin = F.when(F.isnull("reason"), F.col("coin"))
    # Rows without a valid coin share one group per run, so the payloads are parsed only once.
    incoming_df = (
        validate_members(bronze_df)
        .groupBy(F.col("snapshot_ts").alias("extracted_at"), valid_coin.alias("coin"))
        .agg(
            F.expr("count_if(coalesce(place, 0) = 0) AS snapshots"),
            F.expr("count_if(NOT readable) AS bad_payloads"),
            F.expr("count(place) AS offers"),
        )
    )
    return (
        _with_stored_price(incoming_df, prices_df)
        .groupBy(F.col("extracted_at").alias("run_ts"))
        .agg(
            F.sum("snapshots").alias("snapshots"),
            F.sum("bad_payloads").alias("bad_payloads"),
            F.sum("offers").alias("entries"),
            F.expr("sum(if(coin IS NULL, 0, offers)) AS valid_entries"),
            F.expr("sum(if(coin IS NULL, offers, 0)) AS rejected_entries"),
            F.expr("count_if(coin IS NOT NULL AND price_usd IS NULL) AS new_rows"),
        )
    )


def verdict_counts(bronze_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Return the row count and share of each validation result per input and arrival date.

    ``verdict`` is 'valid' or the rejection reason. A malformed payload counts as one row.
    """
    members_df = validate_members(bronze_df).where("coin IS NOT NULL OR NOT readable")
    inputs = {
        "snapshots": members_df.withColumn("arrival_date", F.to_date("loaded_at")),
        "staged": validate_staged(staged_df).withColumn(
            "arrival_date", utc_date("received_at")
        ),
    }
    validation_dfs = [
        df.selectExpr(
            f"'{name}' AS input", "arrival_date", "nvl(reason, 'valid') AS verdict"
        )
        for name, df in inputs.items()
    ]
    daily_total = F.sum("row_count").over(Window.partitionBy("input", "arrival_date"))
    return (
        reduce(DataFrame.unionByName, validation_dfs)
        .groupBy("input", "arrival_date", "verdict")
        .agg(F.count("*").alias("row_count"))
        .withColumn("share", F.col("row_count") / daily_total)
    )


def reconcile(bronze_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Count matching, mismatched, bronze-only and silver-only keys per UTC date."""
    bronze_prices_df = (
        validate_entries(bronze_df)
        .where("reason IS NULL")
        .groupBy("coin", F.col("price_time").alias("extracted_at"))
        .agg(F.min_by("price_usd", "snapshot_id").alias("raw_price"))
    )
    price_date = utc_date("extracted_at").alias("price_date")
    match_counts_df = (
        _with_stored_price(bronze_prices_df, prices_df)
        .groupBy(price_date)
        .agg(
            F.expr("count_if(raw_price = price_usd) AS equal_keys"),
            F.expr("count_if(raw_price != price_usd) AS different_keys"),
            F.expr("count_if(price_usd IS NULL) AS bronze_only_keys"),
        )
    )
    joined_df = match_counts_df.join(
        prices_df.groupBy(price_date).count(), "price_date", "full"
    ).fillna(0)
    return joined_df.selectExpr(
        *match_counts_df.columns,
        "count - equal_keys - different_keys AS silver_only_keys",
    )


def field_profile(bronze_df: DataFrame) -> DataFrame:
    """Profile entry fields by name and JSON type, with counts and first and last seen times."""
    objects_df = explode_members(bronze_df).where(
        payloads.json_type("member") == "object"
    )
    fields_df = objects_df.select(
        "coin", "loaded_at", F.inline(payloads.members(F.col("member")))
    )
    group_cols = F.col("name").alias("field_name"), payloads.json_type("value").alias(
        "json_type"
    )
    return fields_df.groupBy(*group_cols).agg(
        F.count("*").alias("entries"),
        F.count_distinct("coin").alias("coins"),
        F.min("loaded_at").alias("first_seen"),
        F.max("loaded_at").alias("last_seen"),
    )


def find_retry_conflicts(staged_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Find keys with conflicting prices across valid staged rows and silver.

    ``kept_price`` is the price retained after deduplication.
    """
    incoming_df = (
        validate_staged(staged_df)
        .where("reason IS NULL")
        .groupBy("coin", F.col("price_time").alias("extracted_at"), "price_usd")
        .agg(
            F.count_distinct("row_id").alias("staged_rows"),
            F.min("row_id").alias("first_row"),
        )
    )
    lookup = LookupTable(incoming_df, KEY)
    existing_df = lookup.matches_in(prices_df).selectExpr(
        *KEY, "price_usd", "price_usd AS silver_price"
    )
    return (
        lookup.table.unionByName(existing_df, allowMissingColumns=True)
        .groupBy(*KEY)
        .agg(
            F.expr("count(silver_price) > 0 AS in_silver"),
            F.expr(
                "coalesce(max(silver_price), min_by(price_usd, first_row)) AS kept_price"
            ),
            F.sum("staged_rows").alias("staged_rows"),
            F.count_distinct("price_usd").alias("distinct_prices"),
            F.min("price_usd").alias("min_price"),
            F.max("price_usd").alias("max_price"),
        )
        .where("distinct_prices > 1")
    )


def rounding_loss(staged_df: DataFrame) -> DataFrame:
    """Measure the precision lost by rounding prices to eight decimal places.

    For each coin, counts the prices that change, change by more than 1 percent, or round to zero.
    """
    # Only prices below 0.000001 can change by 1 percent, and a scale of 30 fits all their digits.
    unrounded_price = F.expr("if(price < 1E-6, CAST(price AS DECIMAL(31, 30)), NULL)")
    abs_error = "abs(try_cast(price_usd AS DECIMAL(9, 8)) - unrounded)"
    return (
        validate_staged(staged_df)
        .where(
            (F.col("coin") != "")
            & (F.col("price") > 0)
            & (F.col("price") < PRICE_LIMIT)
        )
        .select("row_id", "coin", "price", "price_usd")
        .distinct()
        .withColumn("unrounded", unrounded_price)
        .groupBy("coin")
        .agg(
            F.count("*").alias("prices"),
            F.expr(
                "count_if(double(price_usd) IS DISTINCT FROM price) AS changed_prices"
            ),
            F.expr(
                f"count_if(price_usd = 0 OR {abs_error} * 100 > unrounded) AS coarse_prices"
            ),
            F.expr("count_if(price_usd = 0) AS zeroed_prices"),
        )
    )


def delay_profile(prices_df: DataFrame) -> DataFrame:
    """Summarise late and out-of-order arrivals in silver per load date."""
    arrivals_df = prices_df.selectExpr(
        *KEY, "loaded_at", "-unix_micros(extracted_at) AS newest_first"
    )
    series = Series(arrivals_df, ["coin"], "newest_first")
    delay_micros = micros_between("extracted_at", "loaded_at")
    return (
        series.with_running(first_load_since=running_min(F.col("loaded_at")))
        .to_frame()
        .groupBy(utc_date("loaded_at").alias("load_date"))
        .agg(
            F.count("*").alias("loaded_rows"),
            F.count_if(delay_micros > LATENESS_THRESHOLD).alias("late_rows"),
            F.expr("count_if(first_load_since < loaded_at) AS out_of_order_rows"),
            F.count_distinct(utc_date("extracted_at")).alias("price_dates"),
            (F.max(delay_micros) / SECOND).alias("max_delay_seconds"),
        )
    )


def _with_stored_price(incoming_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Left join silver's ``price_usd`` by key, reading only the dates in ``incoming_df``."""
    lookup = LookupTable(
        incoming_df, KEY, dates=F.collect_set(utc_date("extracted_at"))
    )
    pruned_df = prices_df.where(
        date_pruning_filter("extracted_at", lookup.measured["dates"])
    )
    return lookup.join(pruned_df.select(*KEY, "price_usd"), "left")
