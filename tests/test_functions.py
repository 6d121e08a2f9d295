import random
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.support import DAY, MICRO, START, TICK, price, collect_sorted_rows
from tickmart.functions import clock, prices


def test_date_and_run_rounding_ignores_session_timezone(spark, at_scale):
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    timestamps_df = spark.createDataFrame(
        [(epoch - MICRO,), (epoch,), (epoch + MICRO,)], "t timestamp"
    )
    result_df = timestamps_df.select(
        clock.utc_date("t").alias("date"),
        clock.run_at_or_before("t").alias("before"),
        clock.run_at_or_after("t").alias("after"),
        clock.is_on_schedule("t").alias("scheduled"),
    )
    assert collect_sorted_rows(result_df) == [
        (date(1969, 12, 31), -1, 0, False),
        (date(1970, 1, 1), 0, 0, True),
        (date(1970, 1, 1), 0, 1, False),
    ]


def test_local_dates_follow_daylight_saving_time(spark, at_scale):
    hours_df = spark.range(24 * 300).select(
        F.timestamp_seconds(F.col("id") * 3600 + int(START.timestamp())).alias("t")
    )
    daily_counts_df = hours_df.groupBy(
        clock.local_date("t", "America/New_York").alias("day")
    ).count()
    hours_per_day = dict(collect_sorted_rows(daily_counts_df))
    assert [hours_per_day[date(2024, *day)] for day in [(3, 9), (3, 10), (11, 3)]] == [
        24,
        23,
        25,
    ]


@pytest.mark.parametrize(
    "wanted, most_gaps, passed",
    [
        ([], 2, []),
        ([9, 1, 2, 4, 20], 3, [1, 2, 4, 9, 20]),
        ([9, 1, 2, 4, 20], 2, [1, 2, 3, 4, 9, 20]),
    ],
)
def test_date_pruning_filter_keeps_full_days_and_merges_closest_ranges(
    spark, at_scale, wanted, most_gaps, passed
):
    day_bounds = [
        (day, START + day * DAY + offset)
        for day in range(22)
        for offset in (0 * DAY, DAY - MICRO)
    ]
    df = spark.createDataFrame(day_bounds, "day int, t timestamp")
    dates = [(START + day * DAY).date() for day in wanted]
    result_df = df.where(clock.date_pruning_filter("t", dates, most_gaps))
    assert collect_sorted_rows(result_df, "day") == [
        (day,) for day in sorted(passed * 2)
    ]


def test_to_price_rounds_half_up_from_shortest_repr(spark):
    rng = random.Random(3)
    midpoints = [
        float(f"{rng.randrange(10 ** rng.randint(1, 14))}5e-9") for _ in range(3000)
    ]
    random_values = [rng.random() * 10 ** rng.randint(-9, 11) for _ in range(3000)]
    values = midpoints + random_values + [2.0**exponent for exponent in range(-30, 39)]
    df = spark.createDataFrame(zip(values), "x double")
    for value, rounded in df.select("x", prices.to_price(F.col("x"))).collect():
        assert rounded == Decimal(repr(value)).quantize(TICK, ROUND_HALF_UP)


def test_exact_mean_avoids_double_rounding(spark):
    # The first mean is 0.49999 ticks, which would become a whole tick if rounded twice.
    totals_and_counts = [(49_999 * TICK, 100_000), (3 * TICK, 2)]
    df = spark.createDataFrame(totals_and_counts, "total decimal(30, 8), count bigint")
    means_df = df.select(
        prices.exact_mean(F.col("total"), F.col("count")).alias("mean")
    )
    assert collect_sorted_rows(means_df) == [(0,), (2 * TICK,)]


def test_relative_change_is_identical_for_equal_ratios(spark):
    pairs = [
        (price(base) * Decimal("1.1"), price(base)) for base in (1e-7, 0.3, 7, 12345.67)
    ]
    df = spark.createDataFrame(
        [*pairs, (TICK, price(0))], "a decimal(20, 8), b decimal(20, 8)"
    )
    changes_df = df.select(
        prices.relative_change(F.col("a"), F.col("b")).alias("change")
    )
    assert set(collect_sorted_rows(changes_df)) == {(0.1,), (None,)}


def test_ratio_sort_key_is_exact_beyond_double_precision(spark):
    max_ticks = 10**20 - 1
    tick_pairs = [(max_ticks - n - 1, max_ticks - n) for n in range(5)] + [
        (max_ticks, 1),
        (1, max_ticks),
        (0, 5),
        (1, 3),
    ]
    df = spark.createDataFrame(
        [(a * TICK, b * TICK) for a, b in tick_pairs],
        "a decimal(20, 8), b decimal(20, 8)",
    )
    ordered = df.orderBy(prices.ratio_sort_key("a", "b")).collect()
    assert [Fraction(a) / Fraction(b) for a, b in ordered] == sorted(
        Fraction(*pair) for pair in tick_pairs
    )
