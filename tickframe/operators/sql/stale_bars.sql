-- Stored bars that differ from a recomputation over the trades of their own interval.
WITH f AS (
  SELECT h.symbol, h.window_start, h.window_end, count(t.price) AS c,
         first(t.price ORDER BY t.trade_timestamp, t.price, t.volume) AS o,
         last(t.price ORDER BY t.trade_timestamp, t.price, t.volume) AS cl,
         max(t.price) AS hi, min(t.price) AS lo, sum(t.volume) AS v,
         sum(CAST(t.price * 10000 AS HUGEINT) * CAST(t.volume * 10000 AS HUGEINT)) AS n,
         sum(CAST(t.volume * 10000 AS HUGEINT)) AS vu
  FROM bar_history h LEFT JOIN trade_ticks t
    ON t.symbol = h.symbol AND t.trade_timestamp >= h.window_start AND t.trade_timestamp < h.window_end
  GROUP BY h.symbol, h.window_start, h.window_end
), g AS (
  SELECT f.*, CASE WHEN vu IS NULL OR vu = 0 THEN NULL
                   ELSE CAST(CAST(sign(n) * sign(vu) * ((2 * abs(n) + abs(vu)) // (2 * abs(vu))) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(12,4)) END AS fv
  FROM f
)
SELECT h.symbol, h.window_start, h.trade_count AS stored_trade_count, g.c AS fresh_trade_count,
       h.vwap AS stored_vwap, g.fv AS fresh_vwap
FROM bar_history h JOIN g ON g.symbol = h.symbol AND g.window_start = h.window_start AND g.window_end = h.window_end
WHERE h.open_price IS DISTINCT FROM g.o OR h.close_price IS DISTINCT FROM g.cl OR h.high_price IS DISTINCT FROM g.hi
   OR h.low_price IS DISTINCT FROM g.lo OR h.total_volume IS DISTINCT FROM CAST(g.v AS DECIMAL(18,4))
   OR h.trade_count IS DISTINCT FROM g.c OR h.vwap IS DISTINCT FROM g.fv
