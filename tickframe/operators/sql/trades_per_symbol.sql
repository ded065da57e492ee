-- Row count per symbol.
SELECT symbol, count(*) AS trade_count FROM trade_ticks GROUP BY symbol
