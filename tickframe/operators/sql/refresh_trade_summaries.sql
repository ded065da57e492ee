-- Bar table after upserting bars recomputed from 13:00 UTC (two hours before 2026-03-04 15:02:30, floored to its bar).
WITH fresh AS (
WITH t AS (
  SELECT symbol, price, volume, trade_timestamp,
         (epoch_us(trade_timestamp) // 3600000000) * 3600000000
           + ((epoch_us(trade_timestamp) % 3600000000) // 60000000 // 5) * 5 * 60000000 AS bar_us,
         CAST(price * 10000 AS HUGEINT) * CAST(volume * 10000 AS HUGEINT) AS nu,
         CAST(volume * 10000 AS HUGEINT) AS vu
  FROM trade_ticks WHERE trade_timestamp >= TIMESTAMPTZ '2026-03-04 13:00:00+00'
), g AS (
  SELECT symbol, bar_us,
         first(price ORDER BY trade_timestamp, price, volume) AS open_price,
         last(price ORDER BY trade_timestamp, price, volume) AS close_price,
         max(price) AS high_price, min(price) AS low_price,
         CAST(sum(volume) AS DECIMAL(18,4)) AS total_volume, count(*) AS trade_count,
         sum(nu) AS n, sum(vu) AS v
  FROM t GROUP BY symbol, bar_us
)
SELECT symbol, make_timestamp(bar_us) AS window_start, make_timestamp(bar_us + 300000000) AS window_end,
       open_price, close_price, high_price, low_price, total_volume, trade_count,
       CASE WHEN v = 0 THEN NULL
            ELSE CAST(CAST(sign(n) * sign(v) * ((2 * abs(n) + abs(v)) // (2 * abs(v))) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(12,4)) END AS vwap
FROM g
)
SELECT symbol, window_start, window_end, open_price, close_price, high_price, low_price, total_volume, trade_count, vwap,
       TIMESTAMPTZ '2026-03-04 15:02:30+00' AS created_at
FROM fresh
UNION ALL
SELECT h.symbol, timezone('UTC', h.window_start), timezone('UTC', h.window_end), h.open_price, h.close_price, h.high_price,
       h.low_price, h.total_volume, h.trade_count, h.vwap, h.created_at
FROM bar_history h
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.symbol = h.symbol AND f.window_start = timezone('UTC', h.window_start)
                  AND f.window_end = timezone('UTC', h.window_end))
