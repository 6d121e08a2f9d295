"""DuckDB reference queries for the audit jobs."""

from tickmart.functions.clock import DAY, RUN_INTERVAL
from tickmart.plans.audits import AUDITED_PRICES
from tickmart.plans.shared_sql import (
    DAILY,
    ENTRIES,
    NEIGHBOURS,
    LATEST_PRICES,
    PRICES,
    SCHEDULE,
    STAGED,
    utc_date,
)

RUN_COUNTS = f"""
WITH {ENTRIES}
SELECT snapshot_ts AS run_ts, count(*) AS snapshots,
       count(*) FILTER (NOT readable) AS bad_payloads,
       (SELECT count(*) FROM entries e WHERE e.snapshot_ts = s.snapshot_ts) AS entries,
       (SELECT count(*) - count(reason) FROM entries e WHERE e.snapshot_ts = s.snapshot_ts)
           AS valid_entries,
       (SELECT count(reason) FROM entries e WHERE e.snapshot_ts = s.snapshot_ts)
           AS rejected_entries,
       (SELECT count(*) FROM first_entries ANTI JOIN silver_prices USING (coin, extracted_at)
        WHERE extracted_at = s.snapshot_ts) AS new_rows
FROM snapshots s GROUP BY snapshot_ts
"""

VERDICT_COUNTS = f"""
WITH {ENTRIES}, {STAGED},
verdicts(input, arrival_date, verdict) AS (
    SELECT 'snapshots', loaded_at::DATE, coalesce(reason, 'valid') FROM entries
    UNION ALL SELECT 'snapshots', loaded_at::DATE, 'bad_payload' FROM snapshots WHERE NOT readable
    UNION ALL SELECT 'staged', {utc_date("staged.received_at")}, coalesce(reason, 'valid')
              FROM staged JOIN staged_prices USING (row_id))
SELECT input, arrival_date, verdict, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY input, arrival_date) AS share
FROM verdicts GROUP BY 1, 2, 3
"""

RECONCILED_KEYS = f"""
WITH {ENTRIES}
SELECT {utc_date("extracted_at")} AS price_date,
       count(*) FILTER (b.price_usd = s.price_usd) AS equal_keys,
       count(*) FILTER (b.price_usd != s.price_usd) AS different_keys,
       count(*) FILTER (s.price_usd IS NULL) AS bronze_only_keys,
       count(*) FILTER (b.price_usd IS NULL) AS silver_only_keys
FROM first_entries b FULL JOIN silver_prices s USING (coin, extracted_at) GROUP BY 1
"""

FIELD_PROFILE = f"""
WITH {ENTRIES},
fields AS (
    SELECT coin, loaded_at, f.key AS field_name,
           CASE WHEN f.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN f.type = 'VARCHAR' THEN 'string' ELSE lower(f.type) END AS json_type
    FROM entries, json_each(if(json_type(member) = 'OBJECT', member, '{{}}')) f
    QUALIFY f.id = max(f.id) OVER (PARTITION BY snapshot_id, coin, f.key))
SELECT field_name, json_type, count(*) AS entries, count(DISTINCT coin) AS coins,
       min(loaded_at) AS first_seen, max(loaded_at) AS last_seen
FROM fields GROUP BY ALL
"""

RETRY_CONFLICTS = f"""
WITH {STAGED},
pool AS (
    SELECT coin, price_time AS extracted_at, price_usd, row_id FROM staged WHERE reason IS NULL
    UNION ALL SELECT coin, extracted_at, price_usd, NULL FROM silver_prices)
SELECT coin, extracted_at, bool_or(row_id IS NULL) AS in_silver,
       first(price_usd ORDER BY row_id NULLS FIRST) AS kept_price, count(row_id) AS staged_rows,
       count(DISTINCT price_usd) AS distinct_prices,
       min(price_usd) AS min_price, max(price_usd) AS max_price
FROM pool GROUP BY ALL HAVING distinct_prices > 1
"""

ROUNDING_LOSS = f"""
WITH {STAGED}
SELECT coin, count(*) AS prices,
       count(*) FILTER (price_usd = 0 OR price_usd != unrounded) AS changed_prices,
       count(*) FILTER (price_usd = 0 OR abs(price_usd - unrounded) * 100 > unrounded)
           AS coarse_prices,
       count(*) FILTER (price_usd = 0) AS zeroed_prices
FROM staged WHERE coin != '' AND price > 0 AND price < 1e12 GROUP BY coin
"""

DELAY_PROFILE = f"""
WITH {PRICES},
delays AS (
    SELECT *, epoch_us(loaded_at) - micros AS delay,
           min(loaded_at) OVER (PARTITION BY coin ORDER BY micros
                                ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS overtaken_at
    FROM prices)
SELECT {utc_date("loaded_at")} AS load_date, count(*) AS loaded_rows,
       count(*) FILTER (delay > {DAY}) AS late_rows,
       count(*) FILTER (overtaken_at < loaded_at) AS out_of_order_rows,
       count(DISTINCT summary_date) AS price_dates, max(delay) / 1e6 AS max_delay_seconds
FROM delays GROUP BY 1
"""

_VIOLATION_COUNTS = "UNION ALL".join(f"""
SELECT '{spec.name}' AS table_name, count(*) AS row_count,
       count(*) FILTER ({" IS NULL OR ".join([*spec.key, price_col])} IS NULL) AS null_rows,
       count(*) FILTER ({price_col} <= 0 OR NOT isfinite({price_col}::DOUBLE)) AS bad_price_rows,
       (SELECT count(*) FROM (
            SELECT 1 FROM {spec.name} WHERE {" IS NOT NULL AND ".join(spec.key)} IS NOT NULL
            GROUP BY {", ".join(spec.key)} HAVING count(*) > 1)) AS repeated_keys
FROM {spec.name}
""" for spec, price_col in AUDITED_PRICES)
CONSTRAINT_VIOLATIONS = f"""
SELECT *, null_rows + bad_price_rows + repeated_keys = 0 AS passed FROM ({_VIOLATION_COUNTS})
"""

DUPLICATE_KEYS = "UNION ALL BY NAME".join(f"""
SELECT '{spec.name}' AS table_name, count(*) AS row_count, {", ".join(spec.key)}
FROM {spec.name} WHERE {" IS NOT NULL AND ".join(spec.key)} IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
""" for spec, _ in AUDITED_PRICES)

LATEST_MART_DRIFT = f"""
WITH {PRICES}, {LATEST_PRICES}
SELECT coin, m.extracted_at AS stored_time, m.price_usd AS stored_price,
       n.extracted_at AS silver_time, n.price_usd AS silver_price,
       CASE WHEN stored_time IS NULL THEN 'missing' WHEN silver_time IS NULL THEN 'orphan'
            WHEN stored_time = silver_time THEN 'different'
            ELSE if(stored_time < silver_time, 'behind', 'ahead') END AS status
FROM stored_latest m FULL JOIN newest n USING (coin)
WHERE (stored_time, stored_price) IS DISTINCT FROM (silver_time, silver_price)
"""

DAILY_MART_DRIFT = f"""
WITH {PRICES}, {DAILY}
SELECT summary_date, coin,
       CASE WHEN m.records_count IS NULL THEN 'missing'
            WHEN d.records_count IS NULL THEN 'orphan' ELSE 'different' END AS status,
       m.records_count AS stored_count, d.records_count AS silver_count,
       m.avg_price AS stored_avg_price, d.avg_price AS silver_avg_price
FROM stored_daily m FULL JOIN daily d USING (summary_date, coin)
WHERE (m.min_price, m.max_price, m.avg_price, m.records_count)
      IS DISTINCT FROM (d.min_price, d.max_price, d.avg_price, d.records_count)
"""

_EXPECTED_PRICES = f"""{PRICES}, {SCHEDULE},
periods AS (
    SELECT coin, coalesce(added_at, '-infinity') AS opens, coalesce(removed_at, 'infinity') AS shuts
    FROM coin_watchlist),
expected AS (
    SELECT DISTINCT coin, run_ts AS extracted_at
    FROM periods JOIN schedule ON opens <= run_ts AND run_ts < shuts)"""

BACKFILL_REQUESTS = f"""
WITH {_EXPECTED_PRICES},
lacking AS (
    SELECT *, (row_number() OVER (PARTITION BY extracted_at ORDER BY coin) + 14) // 15 AS request_no
    FROM expected ANTI JOIN prices USING (coin, extracted_at))
SELECT extracted_at AS run_ts, request_no, count(*)::INT AS coins,
       to_json(list(coin ORDER BY coin))::VARCHAR AS ids
FROM lacking GROUP BY ALL
"""

WATCHLIST_COVERAGE = f"""
WITH {_EXPECTED_PRICES},
uncovered AS (
    SELECT p.coin FROM prices p
    ANTI JOIN periods w ON w.coin = p.coin AND opens <= extracted_at AND extracted_at < shuts)
SELECT coin, coin IN (SELECT coin FROM periods) AS listed,
       (SELECT count(*) FROM expected WHERE coin = c.coin) AS expected_runs,
       (SELECT count(*) FROM expected SEMI JOIN prices USING (coin, extracted_at)
        WHERE coin = c.coin) AS priced_runs,
       (SELECT count(*) FROM uncovered WHERE coin = c.coin) AS uncovered_rows
FROM (SELECT coin FROM periods UNION SELECT coin FROM prices) c
"""

RUN_COVERAGE = f"""
WITH {PRICES}, {SCHEDULE},
lives AS (SELECT min(micros) AS low, max(micros) AS high FROM prices GROUP BY coin),
counts AS (
    SELECT run_ts,
           (SELECT count(*) FROM lives WHERE run_micros BETWEEN low AND high) AS live_coins,
           (SELECT count(*) FROM prices WHERE micros = run_micros) AS priced_coins
    FROM schedule)
SELECT *, priced_coins = 0 AS missed FROM counts
"""

SERIES_GAPS = f"""
WITH {PRICES}, {NEIGHBOURS}, {SCHEDULE}
SELECT coin, previous_time AS gap_start, extracted_at AS gap_end,
       previous_price AS price_before, price_usd AS price_after,
       (SELECT count(*) FROM schedule WHERE previous_time < run_ts AND run_ts < extracted_at)
           AS missed_runs
FROM neighbours WHERE micros - epoch_us(previous_time) > {RUN_INTERVAL}
"""

STALE_COINS = f"""
WITH {PRICES}, {LATEST_PRICES}, {SCHEDULE}
SELECT coin, extracted_at AS last_seen, price_usd AS last_price,
       (SELECT count(*) FROM schedule WHERE run_micros > micros) AS missed_runs
FROM newest WHERE micros < (SELECT max(micros) FROM prices) - {DAY}
"""

LOOKBACK_STALENESS = f"""
WITH {PRICES}, {LATEST_PRICES},
targets AS (
    SELECT coin, horizon, micros - days * {DAY} AS target
    FROM newest, (VALUES ('24h', 1), ('7d', 7), ('30d', 30)) horizons(horizon, days))
SELECT t.coin, horizon, make_timestamptz(target) AS target_time,
       extracted_at AS matched_time, price_usd AS matched_price,
       (target - micros) / 1e6 AS slack_seconds, target - micros > {RUN_INTERVAL} AS stale
FROM targets t ASOF LEFT JOIN prices p ON t.coin = p.coin AND target >= micros
"""

FROZEN_RUNS = f"""
WITH {PRICES}, {NEIGHBOURS},
stretches AS (
    SELECT *, place - row_number() OVER (PARTITION BY coin, price_usd ORDER BY micros) AS stretch
    FROM neighbours)
SELECT coin, min(extracted_at) AS run_start, max(extracted_at) AS run_end, price_usd,
       count(*) AS records_count, bool_or(next_price IS NULL) AS ongoing
FROM stretches GROUP BY coin, price_usd, stretch
HAVING count(*) >= 3 AND max(micros) - min(micros) >= {DAY}
"""

SPIKES = f"""
WITH {PRICES}, {NEIGHBOURS}
SELECT coin, extracted_at, price_usd, previous_price, next_price,
       CASE WHEN price_usd >= 2 * previous_price AND price_usd >= 2 * next_price THEN 'up'
            WHEN 2 * price_usd <= previous_price AND 2 * price_usd <= next_price THEN 'down'
       END AS direction
FROM neighbours WHERE direction IS NOT NULL
"""

STAGED_JUMPS = f"""
WITH {STAGED}
SELECT row_id, s.coin, price_time AS extracted_at, s.price_usd,
       p.extracted_at AS silver_time, p.price_usd AS silver_price,
       (s.price_usd - p.price_usd) / p.price_usd * 100 AS change_pct
FROM (SELECT * FROM staged WHERE reason IS NULL) s
ASOF JOIN silver_prices p ON s.coin = p.coin AND price_time >= p.extracted_at
WHERE s.price_usd >= 2 * p.price_usd OR 2 * s.price_usd <= p.price_usd
"""

# DuckDB has no case folding, so the sharp s is the only special case this query handles.
LOOKALIKE_NAMES = r"""
SELECT coin, first_value(coin) OVER (family ORDER BY count(*) DESC, coin) AS main_coin,
       count(*) OVER family AS spellings, count(*) AS records_count, max(extracted_at) AS last_seen
FROM silver_prices GROUP BY coin
WINDOW family AS (
    PARTITION BY regexp_replace(
        replace(lower(nfc_normalize(coin)), 'ß', 'ss'), '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))
QUALIFY spellings > 1
"""
