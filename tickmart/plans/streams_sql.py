"""DuckDB reference queries for the streaming output tables after all input is processed."""

from tickmart.functions.clock import DAY, RUN_INTERVAL
from tickmart.plans.shared_sql import (
    CHANGES,
    DAILY,
    ENTRIES,
    PRICES,
    ROLLING,
    STAGED,
    floor_div,
)

ADDED_PRICES = f"""
WITH {ENTRIES}
SELECT coin, extracted_at, price_usd, 'price_api' AS source
FROM first_entries ANTI JOIN silver_prices USING (coin, extracted_at)
"""

LATEST_STAGED_PRICES = f"""
WITH {STAGED}
SELECT coin, price_usd, price_time AS extracted_at
FROM staged WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY coin ORDER BY price_time DESC, row_id) = 1
"""

DAILY_SUMMARY = f"WITH {PRICES}, {DAILY} SELECT * FROM daily"

PRICE_CHANGES = f"WITH {PRICES}, {CHANGES} SELECT * FROM changes"

LATEST_ROLLING = f"""
WITH {PRICES}, {ROLLING}
SELECT * FROM rolling QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY coin)
"""

FEED_HEALTH = f"""
WITH {STAGED}
SELECT make_timestamptz({floor_div("epoch_us(received_at)", RUN_INTERVAL)} * {RUN_INTERVAL})
           AS window_start,
       sum(copies)::BIGINT AS deliveries, count(*) - count(reason) AS valid_rows,
       count(reason) AS rejected_rows,
       count(*) FILTER (epoch_us(received_at) - epoch_us(extracted_at) > {DAY}) AS late_rows
FROM staged JOIN (SELECT row_id, count(*) AS copies FROM staged_prices GROUP BY ALL) USING (row_id)
GROUP BY 1
"""

SWING_ALERTS = f"""
WITH {PRICES}
SELECT coin,
       make_timestamptz(({floor_div("micros", RUN_INTERVAL)} - back) * {RUN_INTERVAL})
           AS window_start,
       min(price_usd) AS low_price, max(price_usd) AS high_price, count(*) AS records_count,
       (max(ticks) - min(ticks)) / min(ticks) * 100 AS swing_pct
FROM prices, unnest([0, 1]) halves(back)
GROUP BY 1, 2 HAVING 5 * max(ticks) >= 6 * min(ticks)
"""
