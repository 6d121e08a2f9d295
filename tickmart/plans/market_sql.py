"""DuckDB reference queries for the market jobs."""

from tickmart.plans.marts import LEADING_COIN
from tickmart.plans.shared_sql import CLOSES, PRICES

_PAIRS = """
centred AS (
    SELECT coin, summary_date, daily_return - avg(daily_return) OVER w AS value
    FROM returns WINDOW w AS (PARTITION BY coin)
    QUALIFY count(*) OVER w >= 30 AND min(daily_return) OVER w < max(daily_return) OVER w),
vectors AS (
    SELECT *, value / sqrt(sum(value * value) OVER (PARTITION BY coin)) AS weight FROM centred),
pairs AS (
    SELECT a.coin AS coin_a, b.coin AS coin_b, sum(a.weight * b.weight) AS similarity,
           count(*) AS shared_days
    FROM vectors a JOIN vectors b ON a.summary_date = b.summary_date AND a.coin < b.coin
    GROUP BY ALL HAVING similarity >= 0.95)"""

DAILY_TOP_MOVERS = f"""
WITH {PRICES}, {CLOSES}
SELECT summary_date, if(daily_return > 0, 'gainer', 'loser') AS side,
       row_number() OVER (PARTITION BY summary_date, side
                          ORDER BY abs(daily_return) DESC, coin)::INT AS position,
       coin, close_price, daily_return
FROM returns WHERE daily_return != 0 QUALIFY position <= 10
"""

DAILY_INDEX = f"""
WITH {PRICES}, {CLOSES}
SELECT summary_date, count(*) AS coins, count(*) FILTER (daily_return > 0) AS risers,
       count(*) FILTER (daily_return < 0) AS fallers,
       count(*) FILTER (daily_return = 0) AS unchanged, median(daily_return) AS median_return,
       100 * product(1 + median(daily_return)) OVER (ORDER BY summary_date) AS index_level
FROM returns GROUP BY summary_date
"""

BETAS = f"""
WITH {PRICES}, {CLOSES},
paired AS (
    SELECT r.coin, r.daily_return AS y, b.daily_return AS x
    FROM returns r JOIN returns b USING (summary_date) WHERE b.coin = '{LEADING_COIN}')
SELECT coin, count(*) AS days,
       if(min(x) < max(x), if(min(y) < max(y), regr_slope(y, x), 0), NULL) AS beta,
       if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS correlation
FROM paired GROUP BY coin HAVING days >= 30
"""

CROSS_RATES = f"""
WITH {PRICES}
SELECT r.coin, r.extracted_at, r.price_usd, b.extracted_at AS benchmark_time,
       b.price_usd AS benchmark_price, r.price / b.price AS cross_rate
FROM prices r
ASOF LEFT JOIN (SELECT * FROM prices WHERE coin = '{LEADING_COIN}') b ON r.micros >= b.micros
WHERE r.coin != '{LEADING_COIN}'
"""

CORRELATED_PAIRS = f"WITH {PRICES}, {CLOSES}, {_PAIRS} SELECT * FROM pairs"

COMOVING_GROUPS = f"""
WITH RECURSIVE {PRICES}, {CLOSES}, {_PAIRS},
links AS MATERIALIZED (SELECT coin_a, coin_b FROM pairs UNION SELECT coin_b, coin_a FROM pairs),
reached(coin, other) AS (
    SELECT DISTINCT coin, coin FROM prices
    UNION
    SELECT coin, coin_b FROM reached JOIN links ON other = coin_a)
SELECT coin, min(other) AS group_coin, count(*) AS group_size FROM reached GROUP BY coin
"""
