"""DuckDB reference queries for the indicator jobs."""

from tickmart.functions.clock import DAY
from tickmart.plans.shared_sql import (
    CLOSES,
    NEIGHBOURS,
    PRICES,
    SCHEDULE,
    SUMMARY,
    floor_div,
    volatility,
)

CANDLES = f"""
WITH {PRICES}
SELECT summary_date, coin, arg_min(price_usd, micros) AS open_price, max(price_usd) AS high_price,
       min(price_usd) AS low_price, arg_max(price_usd, micros) AS close_price,
       min(extracted_at) AS open_time, max(extracted_at) AS close_time, count(*) AS records_count
FROM prices GROUP BY ALL
"""

PERIOD_SUMMARIES = f"""
WITH {PRICES}
SELECT period, date_trunc(period, summary_date)::DATE AS period_start, coin, {SUMMARY}
FROM prices, unnest(['week', 'month', 'quarter']) periods(period) GROUP BY 1, 2, 3
"""

DAY_ANALYTICS = f"""
WITH {PRICES}, {CLOSES}
SELECT coin, summary_date, close_price, daily_return,
       avg(price) OVER w7 AS ma_7d, avg(price) OVER w30 AS ma_30d,
       {volatility("w7")} AS volatility_7d, {volatility("w30")} AS volatility_30d
FROM closes
WINDOW w7 AS (PARTITION BY coin ORDER BY summary_date RANGE INTERVAL 6 DAYS PRECEDING),
       w30 AS (PARTITION BY coin ORDER BY summary_date RANGE INTERVAL 29 DAYS PRECEDING)
"""

SCHEDULE_GRID = f"""
WITH {PRICES}, {SCHEDULE},
grid AS (
    SELECT coin, run_ts
    FROM (SELECT coin, min(micros) AS low, max(micros) AS high FROM prices GROUP BY coin)
    JOIN schedule ON run_micros BETWEEN low AND high)
SELECT g.coin, run_ts AS grid_time, price_usd, extracted_at AS observed_at,
       extracted_at < run_ts AS carried
FROM grid g ASOF JOIN prices p ON g.coin = p.coin AND run_ts >= extracted_at
"""

TIME_WEIGHTED_PRICES = f"""
WITH {PRICES}, {NEIGHBOURS},
holds AS (
    SELECT coin, price, DATE '1970-01-01' + day::INT AS summary_date,
           least(next_micros, (day + 1) * {DAY}) - greatest(micros, day * {DAY}) AS held
    FROM neighbours,
         generate_series({floor_div("micros", DAY)}, {floor_div("next_micros", DAY)}) days(day))
SELECT coin, summary_date, sum(price * held) / sum(held) AS weighted_price,
       sum(held) / 1e6 AS covered_seconds
FROM holds WHERE held > 0 GROUP BY ALL
"""

TIME_WINDOWS = f"""
WITH {PRICES}
SELECT coin, extracted_at, price_usd, count(*) OVER d1 AS rows_24h, count(*) OVER d7 AS rows_7d,
       avg(price) OVER d1 AS mean_24h, avg(price) OVER d7 AS mean_7d,
       min(price_usd) OVER d1 AS low_24h, max(price_usd) OVER d1 AS high_24h,
       {volatility("d7")} AS volatility_7d
FROM prices
WINDOW d1 AS (PARTITION BY coin ORDER BY micros RANGE {DAY - 1} PRECEDING),
       d7 AS (PARTITION BY coin ORDER BY micros RANGE {7 * DAY - 1} PRECEDING)
"""

CROSSOVERS = f"""
WITH {PRICES},
sides AS (
    SELECT *, avg(price) OVER w7 AS ma_7, avg(price) OVER w30 AS ma_30,
           sign(sum(ticks) OVER w7 * count(*) OVER w30 - sum(ticks) OVER w30 * count(*) OVER w7)
               AS side
    FROM prices
    WINDOW w7 AS (PARTITION BY coin ORDER BY micros ROWS 6 PRECEDING),
           w30 AS (PARTITION BY coin ORDER BY micros ROWS 29 PRECEDING))
SELECT coin, extracted_at, price_usd, ma_7, ma_30, if(side > 0, 'up', 'down') AS direction
FROM sides WHERE side != 0 QUALIFY side != lag(side) OVER (PARTITION BY coin ORDER BY micros)
"""

# Let S be the sum and Q the sum of squares of the window's deviations from the current price.
# Then |z| > 2 iff 149 S^2 > 3600 Q. Use exact integer arithmetic unless it could overflow.
BAND_BREAKS = f"""
WITH {PRICES},
bands AS (
    SELECT *, avg(price) OVER w AS band_mean,
           [earlier - ticks FOR earlier IN list(ticks) OVER w] AS distances
    FROM prices
    WINDOW w AS (PARTITION BY coin ORDER BY micros ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER w = 30 AND min(ticks) OVER w < max(ticks) OVER w)
SELECT coin, extracted_at, price_usd, band_mean,
       list_stddev_samp(distances) / 1e8 AS band_volatility,
       -list_avg(distances) / list_stddev_samp(distances) AS z_score
FROM bands
WHERE CASE WHEN list_max([abs(d) FOR d IN distances]) > 1e16 THEN abs(z_score) > 2
           ELSE 149 * list_sum(distances) * list_sum(distances)
                > 3600 * list_sum([d * d FOR d IN distances]) END
"""

DRAWDOWNS = f"""
WITH {PRICES},
falls AS (
    SELECT *, max(price_usd) OVER w AS high, 1 - ticks / max(ticks) OVER w AS fall
    FROM prices WINDOW w AS (PARTITION BY coin ORDER BY micros)),
worst AS (
    SELECT * FROM falls WHERE price_usd < high
    QUALIFY row_number() OVER (PARTITION BY coin ORDER BY fall DESC, micros) = 1)
SELECT coin, coalesce(fall * 100, 0) AS drawdown_pct,
       (SELECT min(extracted_at) FROM prices p WHERE p.coin = w.coin AND p.price_usd = high)
           AS peak_time,
       high AS peak_price, extracted_at AS trough_time, price_usd AS trough_price,
       (SELECT min(extracted_at) FROM prices p
        WHERE p.coin = w.coin AND p.micros > w.micros AND p.price_usd >= high) AS recovered_at
FROM (SELECT DISTINCT coin FROM prices) LEFT JOIN worst w USING (coin)
"""
