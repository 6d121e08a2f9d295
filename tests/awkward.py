"""A small edge-case dataset. All coins, prices and malformed payloads are synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, datetime

from tests.support import (
    DAY,
    HOUR,
    MICRO,
    RUN_INTERVAL,
    START,
    TICK,
    build_silver_rows,
    build_scheduled_quotes,
    price,
    build_snapshot,
)
from tickmart.plans.marts import LAST_REFRESH, LEADING_COIN

RUN_COUNT = 240
END = START + (RUN_COUNT - 1) * RUN_INTERVAL

# Names that are distinct only under exact comparison, or that sort differently in UTF-16.
SIMILAR_COIN_NAMES = ["twin", "Twin", "twin ", "café", "café", "～", "\U0001fa99", " "]
SPECIAL_CHARS_COIN = 'a.b/c,"d"\\\n[0]'

# One JSON payload member for each kind of valid or invalid price.
MEMBERS = {
    "long": '{"usd": 64000.12345678912}',
    "exponent": '{"usd": 1.2e-05}',
    "whole": '{"usd": 1, "eur": 0.9, "tags": ["a"], "meta": {"usd": 7}}',
    "half": '{"usd": 0.000000005}',
    "largest": '{"usd": 999999999999.9}',
    "missing": "{}",
    "upper": '{"USD": 3}',
    "null": '{"usd": null}',
    "zero": '{"usd": 0}',
    "negative": '{"usd": -1e13}',
    "tiny": '{"usd": 1e-9}',
    "huge": '{"usd": 1000000000000}',
    "text": '{"usd": "12"}',
    "truth": '{"usd": true}',
    "nested": '{"usd": {"usd": 1}}',
    "list": '{"usd": [1]}',
    "scalar": '"oops"',
    "array": '[{"usd": 1}]',
    "nothing": "null",
    "": '{"usd": 1}',
    " ": '{"usd": 1}',
}
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "[]",
    "null",
    "7",
    "<html>",
    '{"a": {"usd": 1',
    '{"a": {"usd": 1}} x',
]


def build_payload(members: dict[str, str]) -> str:
    return (
        "{"
        + ", ".join(
            f"{json.dumps(name)}: {raw_json}" for name, raw_json in members.items()
        )
        + "}"
    )


def tables() -> dict[str, list[tuple]]:
    return {
        "silver_prices": build_silver_rows(_with_load_times(_build_quotes())),
        "price_snapshots": _build_snapshots(),
        "staged_prices": _build_staged_rows(),
        "coin_watchlist": _build_watchlist(),
        **_build_stored_marts(),
    }


def _build_quotes() -> list[tuple]:
    rng = random.Random(1)
    market_returns = [rng.gauss(0, 0.03) for _ in range(RUN_COUNT)]

    def random_walk(level: float, beta: float, noise: float) -> list[float]:
        return [
            level := level * math.exp(beta * ret + rng.gauss(0, noise))
            for ret in market_returns
        ]

    leading_prices = random_walk(60_000, 1, 0.005)
    quotes = build_scheduled_quotes(LEADING_COIN, leading_prices)
    # Skew the data: the leading coin gets a third of all rows, from random polls and a dense burst.
    poll_offsets = {
        rng.randrange(1, (RUN_COUNT - 1) * 720) * 60_000_000 + 7 for _ in range(900)
    }
    burst_offsets = [DAY + micros * MICRO for micros in range(8, 308)]
    for offset in [*(micros * MICRO for micros in poll_offsets), *burst_offsets]:
        value = leading_prices[offset // RUN_INTERVAL] * rng.uniform(1, 1.01)
        quotes.append((LEADING_COIN, START + offset, value))

    base_prices = random_walk(1, 0.5, 0.05)
    for i, name in enumerate(SIMILAR_COIN_NAMES):
        values = (
            [value * (i + 1) for value in base_prices]
            if i < 4
            else random_walk(3, 1, 0.03)
        )
        quotes += (
            build_scheduled_quotes(name, values)[i:]
            if i < 6
            else build_scheduled_quotes(name, values)[-70:]
        )
    quotes += build_scheduled_quotes("pegged", ["0.1"] * 150)
    quotes += build_scheduled_quotes(
        "dust", [TICK * rng.choice([2, 3, 3, 3, 3, 4, 6]) for _ in range(RUN_COUNT)]
    )
    quotes += build_scheduled_quotes(
        "dear", [round(value, -3) for value in random_walk(2e11, 0.3, 0.01)[:80]]
    )
    quotes += [
        quote
        for quote in build_scheduled_quotes("sparse", random_walk(5, 1, 0.08))
        if rng.random() < 0.4
    ]
    quotes += build_scheduled_quotes(
        "zigzag", [4, 8, 4, 2, 4, 4, 4, 9, 9, 4.5, 10, 5, 5, 5, 6, 6, 6]
    )
    quotes += build_scheduled_quotes("rising", range(1, 12))
    quotes += [
        (SPECIAL_CHARS_COIN, END - DAY, 5),
        ("off schedule", END - DAY - MICRO, 5),
    ]
    boundary_offsets = [
        -30 * DAY - MICRO,
        -30 * DAY + MICRO,
        -7 * DAY,
        -DAY,
        -DAY + MICRO,
        0 * DAY,
    ]
    quotes += [
        ("edges", END + offset, 10 + i) for i, offset in enumerate(boundary_offsets)
    ]
    missed_run = START + 50 * RUN_INTERVAL
    return [quote for quote in quotes if quote[1] != missed_run]


def _with_load_times(quotes: list[tuple]) -> list[tuple]:
    rng = random.Random(2)
    rng.shuffle(quotes)

    def sample_load_time(ts: datetime) -> datetime:
        outliers = [
            ts - HOUR,
            ts + DAY,
            ts + 40 * DAY,
            datetime(2024, 5, 1, tzinfo=UTC),
        ]
        return (
            rng.choice([*outliers, LAST_REFRESH]) if rng.random() < 0.04 else ts + HOUR
        )

    return [(coin, ts, value, sample_load_time(ts)) for coin, ts, value in quotes]


def _build_snapshots() -> list[tuple]:
    def build_price_payload(value: float, *coins: str) -> str:
        return json.dumps({coin: {"usd": value} for coin in coins}, indent=1)

    # This wall-clock time does not exist in the session time zone used by the time zone tests.
    ingested_at = datetime(2024, 9, 29, 3, 0, 0, 123456)
    snapshots = [
        build_snapshot(20, build_payload(MEMBERS), END + RUN_INTERVAL),
        build_snapshot(21, build_payload(MEMBERS), END + RUN_INTERVAL),
        build_snapshot(
            22,
            build_price_payload(
                2, "zero", "long", SPECIAL_CHARS_COIN, *SIMILAR_COIN_NAMES
            ),
            END + RUN_INTERVAL,
        ),
        build_snapshot(19, build_price_payload(3, "long"), END + RUN_INTERVAL),
        build_snapshot(23, build_price_payload(15, "edges", LEADING_COIN), END),
        build_snapshot(
            24, build_price_payload(4, "edges", "backfilled"), START - 50 * DAY
        ),
        build_snapshot(
            25, '{"a": {"usd": 1}, "\\u0061": {"usd": 2}, "b": {"usd": 1}, "b": 0}', END
        ),
        build_snapshot(
            30, '{"c": {"usd": 1, "usd": 2}, "d": {"usd": 1, "usd": null}}', END
        ),
        build_snapshot(26, '{"status": {"error_code": 429}}', END + 2 * RUN_INTERVAL),
        build_snapshot(27, "{}", END + 3 * RUN_INTERVAL),
        (28, build_price_payload(6, "twin"), None, END + 4 * RUN_INTERVAL, ingested_at),
        (29, build_price_payload(7, "twin"), None, None, ingested_at),
    ]
    return snapshots + [
        build_snapshot(n, payload, END + n * RUN_INTERVAL)
        for n, payload in enumerate(MALFORMED_PAYLOADS)
    ]


def _build_staged_rows() -> list[tuple]:
    next_run = END + RUN_INTERVAL
    invalid_prices = [
        None,
        0.0,
        -0.0,
        -1.0,
        math.nan,
        math.inf,
        -math.inf,
        4.9e-9,
        1e-300,
        1e12,
        1e300,
    ]
    valid_prices = [
        5e-9,
        1.5e-8,
        1.005e-6,
        0.123456785,
        1.000000005,
        999999999999.9,
        2.0,
    ]
    rows = [
        (f"coin {n}", value, next_run, next_run + RUN_INTERVAL)
        for n, value in enumerate(invalid_prices + valid_prices)
    ]
    rows += [
        (coin, 1.0, next_run, next_run + DAY)
        for coin in [None, "", SPECIAL_CHARS_COIN, *SIMILAR_COIN_NAMES]
    ]
    rows += [
        ("retried", value, next_run, next_run + DAY + MICRO)
        for value in (-1.0, 3.0, 2.0, 3.0)
    ]
    rows += [
        ("agreeing", value, next_run, next_run - HOUR) for value in (1.0, 1.000000001)
    ]
    rows += [("edges", 99.0, END, next_run), ("edges", 13.0, END - DAY, next_run)]
    rows += [
        ("by hand", 4.0, None, next_run + MICRO),
        ("by hand", 5.0, START, next_run + HOUR),
    ]
    rows_with_ids = [(row_id, *row) for row_id, row in enumerate(rows)]
    return rows_with_ids[::-1] + rows_with_ids[::3]


def _build_watchlist() -> list[tuple]:
    return [
        (LEADING_COIN, START + 3 * DAY, START + 40 * DAY),
        (LEADING_COIN, START + 30 * DAY + HOUR, START + 60 * DAY + MICRO),
        (LEADING_COIN, START + 90 * DAY, None),
        ("twin", None, None),
        ("twin", None, None),
        ("Twin", None, START + 9 * DAY),
        ("Twin", START + 9 * DAY, START + 20 * DAY),
        ("dust", END, START),
        ("dear", START, START),
        ("pegged", START - 9 * DAY, END + 9 * DAY),
        ("sparse", START + MICRO, END),
        ("misspelt", START + 100 * DAY, None),
        ("gone before", None, START - DAY),
    ]


def _build_stored_marts() -> dict[str, list[tuple]]:
    one = price(1)
    tenth = price("0.1")
    future_ts = END + 90 * DAY
    coins = ["retired", SPECIAL_CHARS_COIN, "twin"]
    first_day = START.date()
    next_day = (START + DAY).date()
    return {
        "stored_latest": [(coin, one, future_ts, START) for coin in coins],
        "stored_changes": [
            (coin, one, future_ts, one, one, None, 0.0, 0.0, None, START)
            for coin in coins
        ],
        "stored_daily": [
            *((first_day, coin, one, one, one, 0.0, 1) for coin in coins),
            (first_day, "pegged", tenth, tenth, tenth, 9.0, 2),
            (next_day, "pegged", tenth, tenth, tenth, 0.0, 3),
        ],
    }
