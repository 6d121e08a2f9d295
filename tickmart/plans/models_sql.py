"""DuckDB reference query for the growth trend model, the only model expressible in DuckDB SQL.

The other models are tested against NumPy or held-out data.
"""

from tickmart.functions.clock import DAY
from tickmart.plans.shared_sql import PRICES

GROWTH_TRENDS = f"""
WITH {PRICES},
points AS (
    SELECT *, (micros - max(micros) OVER (PARTITION BY coin)) / {DAY} AS x, ln(price) AS y
    FROM prices)
SELECT coin, count(*) AS records_count, if(min(y) < max(y), regr_slope(y, x), 0) AS daily_growth,
       if(min(y) < max(y), regr_r2(y, x), NULL) AS r_squared,
       arg_max(price_usd, micros) AS last_price, exp(regr_intercept(y, x)) AS trend_price
FROM points GROUP BY coin HAVING count(*) >= 3
"""
