"""Edge-case tests for audits and reports, checked against hand-calculated results.

Times are given as hours after 1 March 2024, 00:00 UTC. All rows are synthetic.
"""

import math
from datetime import date, datetime

import pytest

from tests.support import (
    HOUR,
    MICRO,
    START,
    create_df,
    build_silver_rows,
    price,
    collect_sorted_rows,
    build_snapshot,
)
from tickmart import schemas
from tickmart.layers import bronze

FIRST, SECOND, THIRD = (date(2024, 3, day) for day in (1, 2, 3))


def at(hours, micros=0):
    return START + hours * HOUR + micros * MICRO


def landing_time(hours):
    return at(hours).replace(tzinfo=None)


def silver(**prices_by_coin):
    """Build silver rows from each coin's prices, keyed by hour offset or timestamp."""
    quotes = [
        (coin, time if isinstance(time, datetime) else at(time), value)
        for coin, prices in prices_by_coin.items()
        for time, value in prices.items()
    ]
    return {"silver_prices": build_silver_rows(quotes)}


def staged(*rows):
    """Build staged rows from ``(row_id, coin, price, hour)`` tuples."""
    return {"staged_prices": [(*row[:3], at(row[3]), at(row[3])) for row in rows]}


def daily(*values):
    return {24 * day: value for day, value in enumerate(values)}


SNAPSHOTS = {
    "price_snapshots": [
        build_snapshot(
            2, '{"a": {"usd": 9, "USD": "x"}, "c": {"usd": 3}, "d": 5}', at(0)
        ),
        build_snapshot(
            1, '{"a": {"usd": 1}, "b": {"usd": 2}, "c": {"usd": 0, "usd": null}}', at(0)
        ),
        build_snapshot(3, None, at(0)),
        build_snapshot(4, "{}", at(24)),
    ]
}
LOADED_TABLES = silver(a={0: 1, 12: 1, 48: 1}, b={0: 7})
WATCHLIST_TABLES = silver(
    a={0: 1, 13: 1, 24: 1, 36: 1}, swapped={12: 1}, unlisted={12: 1}
) | {
    "coin_watchlist": [
        ("a", None, at(24)),
        ("a", at(12), at(24)),
        ("swapped", at(36), at(0)),
        ("typo", at(12), None),
    ]
}
PRICE_SPIKE_TABLES = silver(a={0: 9, 1: 2, 2: 4, 3: 2, 4: "3.99999999", 5: 2, 6: 9})
STAGED_DUPLICATES = staged(
    (1, "a", 1.0, 0), (1, "a", 1.0, 0), (2, None, math.nan, 0), (3, None, 1.0, 0)
)


def test_ingestion_stats_are_grouped_by_load_date(spark):
    snapshots = [
        build_snapshot(1, "é", at(0)),
        build_snapshot(2, None, at(11)),
        build_snapshot(3, None, at(12)),
    ]
    assert collect_sorted_rows(
        bronze.compute_ingestion_stats(
            bronze.to_bronze_rows(create_df(spark, schemas.PRICE_SNAPSHOTS, snapshots))
        )
    ) == [
        (FIRST, 2, 1, 2, landing_time(12), landing_time(23)),
        (SECOND, 1, 1, 0, landing_time(24), landing_time(24)),
    ]
