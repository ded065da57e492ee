-- Trades that only the landed files or only the stored table holds, on the days the files cover.
WITH l AS (
  SELECT DISTINCT symbol, trade_timestamp, price, volume FROM trade_landings
), s AS (
  SELECT DISTINCT symbol, trade_timestamp, price, volume FROM trade_ticks
  WHERE CAST(timezone('UTC', trade_timestamp) AS DATE) IN (SELECT CAST(timezone('UTC', trade_timestamp) AS DATE) FROM l)
)
SELECT 'landed' AS side, * FROM (SELECT * FROM l EXCEPT SELECT * FROM s)
UNION ALL SELECT 'stored', * FROM (SELECT * FROM s EXCEPT SELECT * FROM l)
