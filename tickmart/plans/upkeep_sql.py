"""DuckDB reference queries for the results of the table maintenance jobs."""

from pyspark.sql.types import StructField

from tickmart import schemas
from tickmart.plans.shared_sql import DAILY, PRICES


def _column_stats_sql(table: str, field: StructField) -> str:
    name, data_type = field.name, field.dataType
    text_expr = name if data_type == schemas.TEXT else "NULL::VARCHAR"
    price_expr = name if data_type == schemas.PRICE else "NULL::DECIMAL(20, 8)"
    is_temporal = data_type in (schemas.TIMESTAMP, schemas.TIMESTAMP_NTZ, schemas.DATE)
    time_expr = (
        f"make_timestamptz(epoch_us({name}))" if is_temporal else "NULL::TIMESTAMPTZ"
    )
    return f"""
SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
       count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
       sum(strlen({text_expr}))::BIGINT AS text_bytes, sum({price_expr}) AS decimal_sum,
       min({time_expr}) AS first_time, max({time_expr}) AS last_time
FROM {table}
"""


COLUMN_STATS = "UNION ALL".join(
    _column_stats_sql(spec.name, field)
    for spec in (
        schemas.PRICE_SNAPSHOTS,
        schemas.SILVER_PRICES,
        schemas.STORED_LATEST,
        schemas.STORED_DAILY,
        schemas.STORED_CHANGES,
    )
    for field in spec.schema
)

PARTITION_STATS = f"""
WITH {PRICES}, {DAILY},
written(table_name, folder_date, coin, observations, price) AS (
    SELECT 'daily', summary_date, coin, records_count, max_price FROM daily
    UNION ALL
    SELECT 'daily', summary_date, coin, records_count, max_price
    FROM stored_daily ANTI JOIN daily USING (summary_date, coin)
    UNION ALL
    SELECT 'analytics', summary_date, coin, 1, price_usd FROM prices)
SELECT table_name, folder_date, count(*) AS row_count, count(DISTINCT coin) AS coins,
       min(coin) AS first_coin, max(coin) AS last_coin, sum(observations)::BIGINT AS observations,
       sum(price) AS price_sum
FROM written GROUP BY ALL
"""

COIN_PRESENCE_BY_TABLE = """
WITH stored(table_name, coin, price) AS (
    SELECT 'silver_prices', coin, price_usd FROM silver_prices
    UNION ALL SELECT 'stored_latest', coin, price_usd FROM stored_latest
    UNION ALL SELECT 'stored_daily', coin, max_price FROM stored_daily
    UNION ALL SELECT 'stored_changes', coin, current_price FROM stored_changes),
retired AS (
    SELECT coin FROM coin_watchlist
    EXCEPT
    SELECT coin FROM coin_watchlist
    WHERE removed_at IS NULL OR removed_at > TIMESTAMPTZ '2024-07-01 00:00:00+00')
SELECT table_name, coin, coin IN (FROM retired) AS archived, count(*) AS row_count,
       sum(price) AS price_sum
FROM stored GROUP BY table_name, coin
"""
