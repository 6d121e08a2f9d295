"""Test the physical plan properties that determine how jobs scale."""

import re

import pytest

from tests.support import (
    DAY,
    START,
    build_scheduled_quotes,
    create_prices_df,
    collect_sorted_rows,
)
from tickmart.layers import analytics, gold
from tickmart.plans import audits, indicators, marts
from tickmart.quality.feed_errors import prune_as_of_candidates
from tickmart.session import BROADCAST_THRESHOLD_BYTES, configured
from tickmart.sources.inputs import read_prices


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def test_coin_history_pushes_down_filter_and_prunes_columns(spark, sample_dir, plan_of):
    plan = plan_of(marts.coin_daily_history(spark, sample_dir, "x"))
    assert "EqualTo(coin,x)" in plan and "TakeOrderedAndProject" in plan
    assert "struct<coin:string,price_usd:decimal(20,8),extracted_at:timestamp>" in plan


@pytest.mark.parametrize(
    "mart",
    [
        gold.latest_prices,
        gold.daily_summary,
        gold.price_changes,
        analytics.coin_metrics,
    ],
)
def test_marts_partially_aggregate_before_single_shuffle(
    spark, sample_dir, plan_of, mart
):
    plan = plan_of(mart(read_prices(spark, sample_dir)))
    assert shuffles(plan) == 1 and "partial_" in plan and "Sort" not in plan


def test_rolling_analytics_use_one_scan_and_one_shuffle(
    spark, sample_dir, either_plan, plan_of
):
    plan = plan_of(analytics.compute_rolling_analytics(read_prices(spark, sample_dir)))
    assert (plan.count("FileScan"), shuffles(plan), plan.count("Window [")) == (1, 1, 1)
    assert "Python" not in plan and "Arrow" not in plan


def test_per_coin_lookup_is_not_broadcast_above_threshold(
    spark, awkward_dir, at_scale, plan_of
):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1g"}):
        plan = plan_of(gold.price_changes(read_prices(spark, awkward_dir)))
    assert re.search(r"SortMergeJoin \[coin#\d+, _pieces#\d+\]", plan)


@pytest.mark.parametrize(
    "job", [marts.price_changes_history, indicators.time_window_analytics]
)
def test_time_windows_avoid_self_joins(spark, awkward_dir, at_scale, plan_of, job):
    assert not re.search(
        "Cartesian|NestedLoop|SortMergeJoin", plan_of(job(spark, awkward_dir))
    )


@pytest.mark.parametrize(
    "job", [audits.run_load_counts, audits.bronze_silver_reconcile]
)
def test_load_audits_scan_keys_only_for_incoming_dates(
    spark, awkward_dir, plan_of, job
):
    with configured(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        plan = plan_of(job(spark, awkward_dir))
    scans = [
        line for line in plan.splitlines() if "silver_prices" in line and "coin" in line
    ]
    assert scans and all("GreaterThanOrEqual(extracted_at" in scan for scan in scans)


def test_history_before_first_incoming_quote_is_pruned_to_one_row_per_coin(spark):
    prices = create_prices_df(
        spark,
        [
            q
            for coin in "ab"
            for q in build_scheduled_quotes(coin, range(1, 41), step=DAY)
        ],
    )
    incoming_df = create_prices_df(
        spark, [(c, START + d * DAY, 1) for c, d in [("a", 9.5), ("b", 29), ("b", 31)]]
    )
    actual = collect_sorted_rows(
        prune_as_of_candidates(prices, incoming_df), "coin", "price_usd"
    )
    assert actual == [("a", 10), ("b", 30), ("b", 31), ("b", 32)]


def test_coins_with_same_latest_timestamp_avoid_sort_merge_join(spark, plan_of):
    quotes = [
        q
        for n in range(50)
        for q in build_scheduled_quotes(str(n), [1, 2, 3][: 2 + bool(n)], step=DAY)
    ]
    with configured(spark, {BROADCAST_THRESHOLD_BYTES.key: 200}):
        changes = gold.price_changes(create_prices_df(spark, quotes))
    assert "SortMergeJoin" not in plan_of(changes)
    assert collect_sorted_rows(changes, "change_24h_pct") == [(50,)] * 49 + [(100,)]
