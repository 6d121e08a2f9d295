"""DuckDB reference queries for the results of the end-to-end batch jobs."""

from tickmart.plans.shared_sql import (
    CHANGES,
    DAILY,
    ENTRIES,
    LATEST_PRICES,
    ROLLING,
    prices_from,
)

_LOADED_PRICES = f"""{ENTRIES},
loaded AS (
    SELECT coin, extracted_at, price_usd FROM silver_prices
    UNION ALL
    SELECT coin, extracted_at, price_usd
    FROM first_entries ANTI JOIN silver_prices USING (coin, extracted_at)),
{prices_from("loaded")}"""

COIN_OVERVIEW = f"""
WITH {_LOADED_PRICES}, {CHANGES}, {ROLLING},
sizes AS (SELECT coin, count(*) AS records_count FROM prices GROUP BY coin),
days AS (
    SELECT coin, count(*) AS summary_days
    FROM (SELECT coin, summary_date FROM prices UNION SELECT coin, summary_date FROM stored_daily)
    GROUP BY coin)
SELECT coin, price_usd, extracted_at, change_24h_pct, records_count, ma_7, summary_days
FROM rolling JOIN changes USING (coin) JOIN sizes USING (coin) JOIN days USING (coin)
WHERE extracted_at = snapshot_time
"""

TABLE_TOTALS = f"""
WITH {ENTRIES},
loaded AS (
    SELECT coin, loaded_at AS extracted_at, arg_min(price_usd, snapshot_id) AS price_usd
    FROM entries WHERE reason IS NULL GROUP BY ALL),
{prices_from("loaded")}, {LATEST_PRICES}, {DAILY}
SELECT 'bronze' AS table_name, count(*) AS row_count, NULL::DECIMAL(38, 8) AS price_sum
FROM price_snapshots
UNION ALL SELECT 'silver', count(*), sum(price_usd) FROM prices
UNION ALL SELECT 'analytics', count(*), sum(price_usd) FROM prices
UNION ALL SELECT 'latest', count(*), sum(price_usd) FROM newest
UNION ALL SELECT 'changes', count(*), sum(price_usd) FROM newest
UNION ALL SELECT 'daily', count(*), sum(max_price) FROM daily
UNION ALL SELECT 'metrics', count(*), sum(low)
          FROM (SELECT min(price_usd) AS low FROM prices GROUP BY coin)
"""

DAILY_MART_AFTER_LOAD = f"WITH {_LOADED_PRICES}, {DAILY} SELECT * FROM daily"

METRICS_AFTER_TWO_RUNS = f"""
WITH {ENTRIES},
offers AS (
    SELECT coin, snapshot_ts AS extracted_at, price_usd, loaded_at >= '2024-07-15' AS is_new
    FROM entries WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY coin, snapshot_ts ORDER BY is_new, snapshot_id) = 1),
loaded AS (
    SELECT coin, extracted_at, price_usd, false AS is_new FROM silver_prices
    UNION ALL
    SELECT * FROM offers ANTI JOIN silver_prices USING (coin, extracted_at)),
{prices_from("loaded")}, {CHANGES}, {ROLLING}, {DAILY},
sizes AS (
    SELECT coin, count(*) FILTER (is_new) AS new_rows, count(*) AS records_count
    FROM prices GROUP BY coin),
highs AS (
    SELECT coin, sum(max_price) AS daily_max_sum
    FROM (FROM daily UNION ALL FROM stored_daily ANTI JOIN daily USING (summary_date, coin))
    GROUP BY coin),
averages AS (SELECT coin, sum(ma_30) AS ma_30_sum FROM rolling GROUP BY coin)
SELECT coin, new_rows, records_count, current_price AS price_usd, change_24h_pct, daily_max_sum,
       ma_30_sum
FROM sizes JOIN changes USING (coin) JOIN highs USING (coin) JOIN averages USING (coin)
"""
