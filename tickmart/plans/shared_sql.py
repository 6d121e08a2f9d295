"""Shared DuckDB SQL fragments, mostly common table expressions (CTEs)."""

from tickmart.functions.clock import DAY, RUN_INTERVAL


def utc_date(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def floor_div(dividend: str, divisor: int) -> str:
    """Build a floor division expression, since DuckDB's integer division truncates towards zero."""
    return f"({dividend} // {divisor} - ({dividend} % {divisor} < 0)::INT)"


def prices_from(table: str) -> str:
    """Build the ``prices`` CTE, adding derived time and price columns to ``table``."""
    return f"""
prices AS (
    SELECT *, epoch_us(extracted_at) AS micros, {utc_date("extracted_at")} AS summary_date,
           (price_usd * 100000000)::HUGEINT AS ticks, price_usd::DOUBLE AS price
    FROM {table})"""


def lookback_joins(
    table: str, join_keys: str = "coin", history_table: str = "prices"
) -> str:
    """Build as-of joins from ``table`` to its history 1, 7 and 30 days earlier.

    The table is aliased as ``r`` and the matches as ``d1``, ``d7`` and ``d30``.
    """
    key_condition = " AND ".join(
        f"r.{key} = d{{days}}.{key}" for key in join_keys.split(", ")
    )
    joins = [
        f"ASOF LEFT JOIN {history_table} d{days} ON {key_condition.format(days=days)}"
        f" AND r.micros - {days * DAY} >= d{days}.micros"
        for days in (1, 7, 30)
    ]
    return f"{table} r " + " ".join(joins)


def volatility(window: str = "") -> str:
    over = f"OVER {window}" if window else ""
    return f"if(min(price) {over} < max(price) {over}, stddev_samp(price) {over}, 0)"


PRICES = prices_from("silver_prices")

LATEST_PRICES = """
newest AS (SELECT * FROM prices QUALIFY micros = max(micros) OVER (PARTITION BY coin))"""

NEIGHBOURS = """
neighbours AS (
    SELECT *, lag(price_usd) OVER w AS previous_price, lead(price_usd) OVER w AS next_price,
           lag(extracted_at) OVER w AS previous_time, lead(micros) OVER w AS next_micros,
           row_number() OVER w AS place
    FROM prices WINDOW w AS (PARTITION BY coin ORDER BY micros))"""

SUMMARY = f"""
    min(price_usd) AS min_price, max(price_usd) AS max_price,
    (((2 * sum(ticks) + count(*)) // (2 * count(*)))::DECIMAL(20, 0) * 0.00000001)::DECIMAL(20, 8)
        AS avg_price,
    {volatility()} AS volatility, count(*) AS records_count"""

DAILY = f"""
daily AS (SELECT summary_date, coin, {SUMMARY} FROM prices GROUP BY summary_date, coin)"""

HORIZON_COLUMNS = """
    d1.price_usd AS price_24h_ago, d7.price_usd AS price_7d_ago, d30.price_usd AS price_30d_ago,
    (r.ticks - d1.ticks) / d1.ticks * 100 AS change_24h_pct,
    (r.ticks - d7.ticks) / d7.ticks * 100 AS change_7d_pct,
    (r.ticks - d30.ticks) / d30.ticks * 100 AS change_30d_pct"""

CHANGES = f"""{LATEST_PRICES},
changes AS (
    SELECT r.coin, r.price_usd AS current_price, r.extracted_at AS snapshot_time, {HORIZON_COLUMNS}
    FROM {lookback_joins("newest")})"""

ROLLING = f"""
rolling AS (
    SELECT coin, extracted_at, price_usd,
           (ticks - lag(ticks) OVER w7) / lag(ticks) OVER w7 AS daily_return,
           avg(price) OVER w7 AS ma_7, avg(price) OVER w30 AS ma_30,
           {volatility("w7")} AS volatility_7, {volatility("w30")} AS volatility_30
    FROM prices
    WINDOW w7 AS (PARTITION BY coin ORDER BY micros ROWS 6 PRECEDING),
           w30 AS (PARTITION BY coin ORDER BY micros ROWS 29 PRECEDING))"""

CLOSES = """
day_ends AS (
    SELECT * FROM prices QUALIFY micros = max(micros) OVER (PARTITION BY coin, summary_date)),
closes AS (
    SELECT c.coin, c.summary_date, c.price_usd AS close_price, c.price,
           (c.ticks - p.ticks) / p.ticks AS daily_return
    FROM day_ends c
    LEFT JOIN day_ends p ON p.coin = c.coin AND p.summary_date = c.summary_date - 1),
returns AS (SELECT * FROM closes WHERE daily_return IS NOT NULL)"""

SCHEDULE = f"""
schedule AS (
    SELECT run_micros, make_timestamptz(run_micros) AS run_ts
    FROM (SELECT min(micros) AS low, max(micros) AS high FROM prices),
         generate_series(low - low % {RUN_INTERVAL}, high, {RUN_INTERVAL}) runs(run_micros)
    WHERE run_micros >= low)"""

ENTRIES = """
snapshots AS (
    SELECT *, coalesce(logical_date, interval_start, loaded_at AT TIME ZONE 'UTC') AS snapshot_ts,
           CASE WHEN json_valid(raw_json) THEN json_type(raw_json) = 'OBJECT' ELSE false END
               AS readable
    FROM price_snapshots),
members AS (
    SELECT snapshot_id, snapshot_ts, loaded_at, m.key AS coin, m.value AS member
    FROM snapshots, json_each(if(readable, raw_json, '{}')) m
    QUALIFY m.id = max(m.id) OVER (PARTITION BY snapshot_id, m.key)),
quoted AS (
    SELECT *, list_position(list_reverse(json_keys(member)), 'usd') AS usd_from_end,
           json_extract(member, '$.*')[-usd_from_end] AS usd, json_type(usd) AS usd_type,
           if(usd_type IN ('BIGINT', 'UBIGINT', 'DOUBLE'), usd::VARCHAR, NULL) AS number
    FROM members),
entries AS (
    SELECT *, number::DOUBLE AS price,
           TRY_CAST(round(TRY_CAST(number AS DECIMAL(38, 25)), 8) AS DECIMAL(20, 8)) AS price_usd,
           CASE WHEN coin = '' THEN 'empty_coin'
                WHEN json_type(member) IS DISTINCT FROM 'OBJECT' THEN 'not_an_object'
                WHEN usd_type IS NULL OR usd_type = 'NULL' THEN 'null_price'
                WHEN number IS NULL THEN 'not_a_number'
                WHEN price <= 0 OR price_usd = 0 THEN 'non_positive'
                WHEN price_usd IS NULL THEN 'out_of_range' END AS reason
    FROM quoted),
first_entries AS (
    SELECT coin, snapshot_ts AS extracted_at, arg_min(price_usd, snapshot_id) AS price_usd,
           min(snapshot_id) AS snapshot_id
    FROM entries WHERE reason IS NULL GROUP BY ALL)"""

STAGED = """
staged AS (
    SELECT DISTINCT *, coalesce(extracted_at, received_at) AS price_time,
           TRY_CAST(price::VARCHAR AS DECIMAL(38, 25)) AS unrounded,
           TRY_CAST(round(unrounded, 8) AS DECIMAL(20, 8)) AS price_usd,
           CASE WHEN coin IS NULL OR coin = '' THEN 'empty_coin'
                WHEN price IS NULL THEN 'null_price'
                WHEN NOT isfinite(price) THEN 'not_finite'
                WHEN price <= 0 THEN 'non_positive'
                WHEN price_usd = 0 THEN 'rounds_to_zero'
                WHEN price_usd IS NULL THEN 'out_of_range' END AS reason
    FROM staged_prices)"""
