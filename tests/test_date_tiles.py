"""Tests that date-partitioned marts are computed in the same tasks that write them."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    DAY,
    HOUR,
    START,
    assert_same_rows,
    build_scheduled_quotes,
    create_prices_df,
)
from tickmart import schemas
from tickmart.layers import analytics, gold
from tickmart.session import TILE_ROWS, configured
from tickmart.sources.tables import Table

QUOTES = [
    *build_scheduled_quotes("hourly", range(1, 1_000), step=HOUR),
    *build_scheduled_quotes("steady", range(1, 90)),
    *build_scheduled_quotes("weekly", range(1, 35), step=7 * DAY),
    *build_scheduled_quotes(
        "paused", [1, 2, 3], start=START - 400 * DAY, step=200 * DAY
    ),
]


@pytest.fixture
def last_plan(spark, monkeypatch, capsys):
    """Provide a callable that returns the physical plan of the latest Parquet write."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        writer._df.explain("formatted")
        plans.append(capsys.readouterr().out)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return lambda: plans[-1]


def get_shuffled_columns(plan):
    exchange_inputs = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def test_rolling_statistics_are_not_shuffled_before_write(
    spark, either_plan, last_plan
):
    prices_df = create_prices_df(spark, QUOTES)
    table = Table.open(spark, schemas.ANALYTICS)
    with configured(spark, {TILE_ROWS.key: 100}):
        analytics.rebuild_rolling(table, prices_df)
    shuffles = get_shuffled_columns(last_plan())
    assert shuffles and not any("ma_30" in columns for columns in shuffles)
    assert_same_rows(table.read(), analytics.compute_rolling_analytics(prices_df))


@pytest.mark.parametrize(
    ("tile_rows", "shuffles"), [(1_000, 2), (10, 3)], ids=["even", "burst"]
)
def test_daily_refresh_adds_shuffle_only_when_a_date_exceeds_tile_size(
    spark, last_plan, tile_rows, shuffles
):
    delisted_quotes = build_scheduled_quotes("gone", [7, 8, 9])
    quotes = build_scheduled_quotes("hourly", range(1, 60), step=HOUR)
    mart = Table.open(spark, schemas.DAILY)
    gold.refresh_daily(mart, create_prices_df(spark, delisted_quotes + quotes[:3]))
    with configured(spark, {TILE_ROWS.key: tile_rows}):
        gold.refresh_daily(mart, create_prices_df(spark, quotes))
    assert len(get_shuffled_columns(last_plan())) == shuffles
    assert_same_rows(
        mart.read(),
        gold.daily_summary(create_prices_df(spark, delisted_quotes + quotes)),
    )
    assert all(".zstd." in path for path in mart.read().inputFiles())
