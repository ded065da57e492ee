-- Stored trades of watchlist symbols.
SELECT t.* FROM trade_ticks t WHERE t.symbol IN (SELECT symbol FROM watchlist)
