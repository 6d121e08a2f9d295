"""DuckDB reference queries for the load jobs."""

from tickmart.plans.shared_sql import ENTRIES, PRICES, STAGED

BRONZE_ROWS = f"""
WITH {ENTRIES}
SELECT snapshot_id, raw_json, snapshot_ts,
       CASE WHEN logical_date IS NOT NULL THEN 'logical_date'
            WHEN interval_start IS NOT NULL THEN 'interval_start'
            ELSE 'loaded_at' END AS time_source,
       loaded_at
FROM snapshots
"""

FLAT_ENTRIES = (
    f"WITH {ENTRIES} SELECT snapshot_id, coin, price, snapshot_ts FROM entries"
)

SILVER_AFTER_STAGED_LOAD = f"""
WITH {STAGED},
offers AS (
    SELECT coin, price_time AS extracted_at, arg_min(price_usd, row_id) AS price_usd
    FROM staged WHERE reason IS NULL GROUP BY coin, price_time)
SELECT coin, extracted_at, price_usd, source FROM silver_prices
UNION ALL
SELECT *, 'price_api' FROM offers ANTI JOIN silver_prices USING (coin, extracted_at)
"""

REPLAYED_SILVER = f"WITH {ENTRIES} SELECT * FROM first_entries"

REJECTED_STAGED_ROWS = f"""
WITH {STAGED} SELECT row_id, coin, price_time, reason FROM staged WHERE reason IS NOT NULL
"""

REJECTED_ENTRIES = f"""
WITH {ENTRIES}
SELECT snapshot_id, coin, snapshot_ts, reason FROM entries WHERE reason IS NOT NULL
UNION ALL
SELECT snapshot_id, NULL, snapshot_ts, 'bad_payload' FROM snapshots WHERE NOT readable
"""

DATE_TOTALS = f"""
WITH {PRICES}
SELECT summary_date AS price_date, count(*) AS row_count, count(DISTINCT coin) AS coins,
       sum(price_usd) AS price_sum, min(extracted_at) AS first_time, max(extracted_at) AS last_time
FROM prices GROUP BY ALL
"""
