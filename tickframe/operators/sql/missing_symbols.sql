-- Watchlist symbols without a trade in the day before 2026-03-04 15:02:30 UTC.
SELECT w.symbol, w.symbol_rank,
       (SELECT max(t.trade_timestamp) FROM trade_ticks t WHERE t.symbol = w.symbol
         AND t.trade_timestamp < TIMESTAMPTZ '2026-03-04 15:02:30+00') AS last_trade
FROM watchlist w
WHERE NOT EXISTS (SELECT 1 FROM trade_ticks t WHERE t.symbol = w.symbol
                  AND t.trade_timestamp >= TIMESTAMPTZ '2026-03-04 15:02:30+00' - INTERVAL 1 DAY
                  AND t.trade_timestamp < TIMESTAMPTZ '2026-03-04 15:02:30+00')
