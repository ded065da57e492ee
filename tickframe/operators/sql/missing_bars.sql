-- Session slots of trading days without a trade of a watchlist symbol.
WITH t AS (
  SELECT symbol, trade_timestamp, CAST(timezone('UTC', trade_timestamp) AS DATE) AS day,
         (hour(timezone('UTC', trade_timestamp)) * 60 + minute(timezone('UTC', trade_timestamp))) AS m
  FROM trade_ticks
), days AS (
  SELECT DISTINCT day FROM t WHERE m >= 870 AND m < 1260
), grid AS (
  SELECT w.symbol, CAST(d.day AS TIMESTAMP) + (870 + s.range * 5) * INTERVAL 1 MINUTE AS window_start
  FROM (SELECT DISTINCT symbol FROM watchlist WHERE symbol IS NOT NULL) w, days d, range(78) s
)
SELECT g.symbol, g.window_start FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM trade_ticks x WHERE x.symbol = g.symbol
                  AND timezone('UTC', x.trade_timestamp) >= g.window_start
                  AND timezone('UTC', x.trade_timestamp) < g.window_start + INTERVAL 5 MINUTE)
