"""Test the marts on datasets small enough to verify by hand."""

import math
from datetime import UTC, datetime

import pytest

from tests.support import (
    DAY,
    MICRO,
    RUN_INTERVAL,
    START,
    assert_same_rows,
    create_df,
    build_scheduled_quotes,
    price,
    create_prices_df,
    collect_sorted_rows,
)
from tickmart import schemas
from tickmart.layers import analytics, gold, serving
from tickmart.plans import marts
from tickmart.sources.inputs import read_prices
from tickmart.sources.tables import Table

NOW = datetime(2024, 3, 31, 12, tzinfo=UTC)
QUOTES = [
    ("a", NOW, 110),
    ("a", NOW - DAY, 100),
    ("a", NOW - 7 * DAY + MICRO, 50),
    ("a", NOW - 7 * DAY - MICRO, 55),
    ("a", NOW - 400 * DAY, 22),
    ("b", NOW - 3 * DAY, 4),
    ("c", NOW, 4),
    ("c", NOW - RUN_INTERVAL, 2),
]


@pytest.fixture
def prices(spark):
    return create_prices_df(spark, QUOTES)


def test_price_changes_look_back_from_latest_timestamp_per_coin(prices):
    assert collect_sorted_rows(gold.price_changes(prices)) == [
        ("a", 110, NOW, 100, 55, 22, 10.0, 100.0, 400.0),
        ("b", 4, NOW - 3 * DAY, *[None] * 6),
        ("c", 4, NOW, *[None] * 6),
    ]


def test_daily_volatility_is_sample_stddev_and_zero_for_single_row(prices):
    assert collect_sorted_rows(
        gold.daily_summary(prices).where("coin != 'a'").drop("summary_date")
    ) == [
        ("b", 4, 4, 4, 0.0, 1),
        ("c", 2, 4, 3, pytest.approx(math.sqrt(2)), 2),
    ]


def test_rolling_windows_start_with_a_single_row(prices):
    stddev = pytest.approx(math.sqrt(2))
    assert collect_sorted_rows(
        analytics.compute_rolling_analytics(prices).where("coin = 'c'")
    ) == [
        ("c", NOW - RUN_INTERVAL, 2, None, 2.0, 2.0, 0.0, 0.0),
        ("c", NOW, 4, 1.0, 3.0, 3.0, stddev, stddev),
    ]


def test_reports_sort_nulls_last_and_break_ties_by_name(prices):
    expected = [(1, "a"), (2, "b"), (3, "c")]
    assert (
        collect_sorted_rows(
            serving.top_movers(gold.price_changes(prices)), "position", "coin"
        )
        == expected
    )
    ranked = serving.rank_coins_by_price(gold.latest_prices(prices))
    assert collect_sorted_rows(ranked, "position", "coin") == expected


def test_coin_history_returns_latest_dates_and_is_case_sensitive(prices):
    daily = gold.daily_summary(prices)
    recent = serving.get_coin_history(daily, "a", days=2)
    assert collect_sorted_rows(recent, "position", "max_price") == [(1, 110), (2, 100)]
    assert serving.get_coin_history(daily, "A").isEmpty()


def test_upsert_sets_same_updated_at_and_preserves_unmatched_rows(spark, prices):
    mart = Table.open(spark, schemas.LATEST)
    existing_rows = [(coin, price(1), NOW + DAY, START) for coin in ("a", "retired")]
    mart.replace(create_df(spark, schemas.LATEST, existing_rows))
    gold.refresh_latest(mart, prices)
    *refreshed, retired = collect_sorted_rows(mart.read())
    assert refreshed[0][:3] == ("a", 110, NOW)
    assert len({updated_at for *_, updated_at in refreshed} - {START}) == 1
    assert retired == existing_rows[1]


def test_empty_silver_clears_metrics_and_preserves_rolling_table(spark, prices):
    metrics, rolling = (
        Table.open(spark, spec) for spec in (schemas.METRICS, schemas.ANALYTICS)
    )
    for source in (prices, prices.limit(0)):
        analytics.rebuild_metrics(metrics, source)
        analytics.rebuild_rolling(rolling, source)
    assert (metrics.read().count(), rolling.read().count()) == (0, len(QUOTES))


def test_incremental_rolling_analytics_match_full_rebuild(spark, awkward_dir, tmp_path):
    marts.rolling_analytics_incremental(spark, awkward_dir, str(tmp_path))
    table = Table(spark, str(tmp_path), schemas.ANALYTICS)
    assert_same_rows(
        table.read(),
        analytics.compute_rolling_analytics(read_prices(spark, awkward_dir)),
    )


def test_high_priced_coins_with_equal_changes_rank_by_name(spark):
    start_prices = {f"c{i:02}": price("123456789.1234567") * (i + 1) for i in range(12)}
    quotes = [
        quote
        for coin, start_price in start_prices.items()
        for quote in build_scheduled_quotes(
            coin, [start_price, start_price * 11 / 10], step=DAY
        )
    ]
    movers = serving.top_movers(gold.price_changes(create_prices_df(spark, quotes)))
    assert collect_sorted_rows(movers, "position", "coin") == list(
        enumerate(list(start_prices)[:10], 1)
    )
