"""Tests for indicators that SQL cannot express (using Python references) and exact comparisons."""

import statistics
from bisect import bisect_left, bisect_right
from fractions import Fraction

import numpy as np
import pytest

from tests.support import (
    RUN_INTERVAL,
    START,
    TICK,
    build_scheduled_quotes,
    price,
    create_prices_df,
    read_price_history,
    collect_sorted_rows,
)
from tickmart.indicators import moving, risk
from tickmart.plans import indicators

MAX_PRICE = price("999999999999.99999999")


def test_exponential_moving_averages_match_pandas(spark, awkward_dir, either_plan):
    history = read_price_history(awkward_dir)
    actual = (
        indicators.exponential_moving_averages(spark, awkward_dir).toArrow().to_pandas()
    )
    actual = actual.sort_values(["coin", "extracted_at"], ignore_index=True)
    assert actual.price_usd.equals(history.price_usd)
    for span in (7, 30):
        expected = history.groupby("coin").price.ewm(span=span, adjust=False).mean()
        np.testing.assert_allclose(actual[f"ema_{span}"], expected, rtol=1e-12)
        assert set(actual[actual.coin == "pegged"][f"ema_{span}"]) == {0.1}


def clip(values):
    remaining, iterations = list(values), 0
    while True:
        mean, stddev = statistics.mean(remaining), statistics.stdev(remaining)
        inliers = [value for value in remaining if abs(value - mean) <= 3 * stddev]
        if len(inliers) == len(remaining):
            return len(values), len(remaining), iterations, mean, stddev
        remaining, iterations = inliers, iterations + 1


def test_clipped_return_stats_match_reference(spark, awkward_dir, either_plan):
    expected = {
        coin: pytest.approx(clip(rows.price.pct_change().dropna()), rel=1e-9, abs=1e-14)
        for coin, rows in read_price_history(awkward_dir).groupby("coin")
        if len(rows) >= 3
    }
    actual = collect_sorted_rows(indicators.clipped_return_stats(spark, awkward_dir))
    assert {row[0]: row[1:] for row in actual} == expected


def test_sigma_clipping_converges_on_heavy_tailed_returns(spark, either_plan):
    log_returns = np.random.default_rng(6).standard_normal(4000) ** 5 / 2000
    values = [price(value) for value in 1e5 * np.exp(log_returns.cumsum())]
    expected = clip(
        [float(current / previous - 1) for previous, current in zip(values, values[1:])]
    )
    [(_, *actual)] = collect_sorted_rows(
        risk.compute_sigma_clipped_stats(
            create_prices_df(spark, build_scheduled_quotes("wild", values))
        )
    )
    assert expected[2] > 20
    assert actual == pytest.approx(expected, rel=1e-9, abs=1e-18)


def test_approx_quantiles_are_observed_prices_within_rank_tolerance(spark, sample_dir):
    prices_by_coin = (
        read_price_history(sample_dir).groupby("coin").price_usd.apply(sorted)
    )
    actual = collect_sorted_rows(indicators.price_quantiles_approx(spark, sample_dir))
    assert {coin: count for coin, count, *_ in actual} == prices_by_coin.map(
        len
    ).to_dict()
    for coin, count, *estimates in actual:
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            min_rank = bisect_left(prices_by_coin[coin], estimate) + 1
            max_rank = bisect_right(prices_by_coin[coin], estimate)
            tolerance = 0.01 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_price_quantiles_are_exact_beyond_double_precision(spark):
    values = [MAX_PRICE - offset * TICK for offset in reversed(range(100))]
    result_df = risk.price_ranges(
        create_prices_df(
            spark,
            build_scheduled_quotes("long", values)
            + build_scheduled_quotes("short", [2]),
        )
    )
    assert collect_sorted_rows(result_df) == [
        ("long", 100, values[4], values[49], values[94]),
        ("short", 1, 2, 2, 2),
    ]


@pytest.mark.parametrize("centre", [10 * TICK, price("0.3"), MAX_PRICE - 10 * TICK])
def test_price_on_band_boundary_is_not_a_breakout(spark, centre):
    # These 30 tick offsets have a mean of 0 and a sample standard deviation of exactly 2.
    window_offsets = [7, -7, 3, -3] + [0] * 26
    quotes = [
        quote
        for last_offset in (-5, -4, 4, 5)
        for quote in build_scheduled_quotes(
            str(last_offset),
            [centre + offset * TICK for offset in [*window_offsets, last_offset]],
        )
    ]
    actual = collect_sorted_rows(
        moving.detect_band_breakouts(create_prices_df(spark, quotes)), "coin", "z_score"
    )
    assert actual == [("-5", pytest.approx(-2.5)), ("5", pytest.approx(2.5))]


@pytest.mark.parametrize(
    "step", [TICK, price("12345.67891234"), price("70000000000.00000001")]
)
def test_band_breakouts_match_exact_arithmetic_for_any_step_size(spark, step):
    offsets = np.random.default_rng(18).integers(-5, 6, 400) ** 3 // 25
    values = [1 + (7 + int(n)) * step for n in [7, -7, 3, -3, *[0] * 26, 4, *offsets]]
    exact_prices = [Fraction(value) for value in values]
    expected = [
        (START + i * RUN_INTERVAL,)
        for i in range(30, len(exact_prices))
        for window in [exact_prices[i - 30 : i]]
        if (exact_prices[i] - statistics.mean(window)) ** 2
        > 4 * statistics.variance(window)
    ]
    result_df = moving.detect_band_breakouts(
        create_prices_df(spark, build_scheduled_quotes("a", values))
    )
    assert collect_sorted_rows(result_df, "extracted_at") == expected != []


def test_detects_single_tick_crossover_after_flat_period(spark, either_plan):
    values = [MAX_PRICE - TICK] * 200 + [MAX_PRICE] * 300 + [MAX_PRICE - TICK] * 100
    result_df = moving.detect_crossovers(
        create_prices_df(spark, build_scheduled_quotes("a", values))
    )
    assert collect_sorted_rows(result_df, "extracted_at", "direction") == [
        (START + 500 * RUN_INTERVAL, "down")
    ]


def test_max_drawdown_ties_resolve_to_earliest(spark):
    values = ["0.3", "0.3", "0.1", "0.2", "0.1", "0.3", "0.9", "0.3"]
    [actual] = collect_sorted_rows(
        risk.compute_max_drawdowns(
            create_prices_df(spark, build_scheduled_quotes("a", values))
        )
    )
    trough_at = START + 2 * RUN_INTERVAL
    recovered_at = START + 5 * RUN_INTERVAL
    assert actual == (
        "a",
        pytest.approx(200 / 3),
        START,
        price(0.3),
        trough_at,
        price(0.1),
        recovered_at,
    )
