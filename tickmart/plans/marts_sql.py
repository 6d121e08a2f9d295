"""DuckDB reference queries for the marts and their reports."""

from tickmart.plans.marts import (
    LAST_REFRESH,
    LEADING_COIN,
    MONTH_STARTS,
    REPORTING_ZONE,
)
from tickmart.plans.shared_sql import (
    CHANGES,
    DAILY,
    HORIZON_COLUMNS,
    NEIGHBOURS,
    LATEST_PRICES,
    PRICES,
    ROLLING,
    SUMMARY,
    lookback_joins,
)

_IS_NEW = f"loaded_at >= TIMESTAMPTZ '{LAST_REFRESH}'"

UPSERTED_LATEST = f"""
WITH {PRICES}, {LATEST_PRICES}
SELECT coin, price_usd, extracted_at FROM newest
UNION ALL
SELECT coin, price_usd, extracted_at FROM stored_latest ANTI JOIN newest USING (coin)
"""

UPSERTED_DAILY = f"""
WITH {PRICES}, {DAILY}
SELECT * FROM daily
UNION ALL BY NAME
SELECT * FROM stored_daily ANTI JOIN daily USING (summary_date, coin)
"""

UPSERTED_CHANGES = f"""
WITH {PRICES}, {CHANGES}
SELECT * FROM changes
UNION ALL BY NAME
SELECT * EXCLUDE (updated_at) FROM stored_changes ANTI JOIN changes USING (coin)
"""

COIN_METRICS = f"""
WITH {PRICES}
SELECT coin, avg_price, min_price, max_price, records_count
FROM (SELECT coin, {SUMMARY} FROM prices GROUP BY coin)
"""

ROLLING_ANALYTICS = f"WITH {PRICES}, {ROLLING} SELECT * FROM rolling"

REFRESHED_DAILY = f"""
WITH {PRICES}
SELECT summary_date, coin, {SUMMARY}, bool_or({_IS_NEW}) AS refreshed
FROM prices GROUP BY summary_date, coin
"""

RESTATED_ROLLING = f"""
WITH {PRICES}, {ROLLING},
affected AS (
    SELECT coin, extracted_at, price_usd, {_IS_NEW} AS is_new
    FROM prices
    QUALIFY bool_or(is_new) OVER (PARTITION BY coin ORDER BY micros ROWS 29 PRECEDING))
SELECT * FROM affected JOIN rolling USING (coin, extracted_at, price_usd)
"""

RANKED_PRICES = f"""
WITH {PRICES}, {LATEST_PRICES}
SELECT coin, row_number() OVER (ORDER BY price_usd DESC, coin) AS position, price_usd, extracted_at
FROM newest
"""

COIN_HISTORY = f"""
WITH {PRICES}, {DAILY}
SELECT summary_date, coin, row_number() OVER (ORDER BY summary_date DESC)::INT AS position,
       min_price, max_price, avg_price, volatility, records_count
FROM daily WHERE coin = '{LEADING_COIN}' QUALIFY position <= 30
"""

TOP_MOVERS = f"""
WITH {PRICES}, {CHANGES}
SELECT row_number() OVER (ORDER BY change_24h_pct DESC NULLS LAST, coin)::INT AS position,
       coin, current_price, change_24h_pct, change_7d_pct, change_30d_pct
FROM changes QUALIFY position <= 10
"""

ZONED_DAILY = f"""
WITH {PRICES}
SELECT (extracted_at AT TIME ZONE '{REPORTING_ZONE}')::DATE AS summary_date, coin, {SUMMARY}
FROM prices GROUP BY 1, 2
"""

DESPIKED_DAILY = f"""
WITH {PRICES}, {NEIGHBOURS}
SELECT summary_date, coin, {SUMMARY}
FROM neighbours
WHERE (price_usd >= 2 * previous_price AND price_usd >= 2 * next_price
       OR 2 * price_usd <= previous_price AND 2 * price_usd <= next_price) IS NOT TRUE
GROUP BY summary_date, coin
"""

CHANGES_AS_KNOWN = f"""
WITH {PRICES},
known AS (
    SELECT * FROM prices, unnest({list(map(str, MONTH_STARTS))}::TIMESTAMPTZ[]) moments(known_at)
    WHERE loaded_at <= known_at),
newest AS (SELECT * FROM known QUALIFY micros = max(micros) OVER (PARTITION BY known_at, coin))
SELECT r.known_at, r.coin, r.price_usd AS current_price, r.extracted_at AS snapshot_time,
       {HORIZON_COLUMNS}
FROM {lookback_joins("newest", "known_at, coin", "known")}
"""

CHANGE_HISTORY = f"""
WITH {PRICES}
SELECT r.coin, r.extracted_at, r.price_usd, {HORIZON_COLUMNS} FROM {lookback_joins("prices")}
"""
