-- Trades with a non-positive price or more than 5 percent from their bar's volume-weighted price.
WITH t AS (
  SELECT symbol, trade_timestamp, price, volume,
         (epoch_us(trade_timestamp) // 3600000000) * 3600000000
           + ((epoch_us(trade_timestamp) % 3600000000) // 60000000 // 5) * 5 * 60000000 AS bar_us
  FROM trade_ticks
), b AS (
  SELECT symbol, bar_us, sum(CAST(price * 10000 AS HUGEINT) * CAST(volume * 10000 AS HUGEINT)) AS n,
         sum(CAST(volume * 10000 AS HUGEINT)) AS v
  FROM t GROUP BY ALL
), j AS (
  SELECT t.*, CASE WHEN b.v <> 0 THEN CAST(b.n AS DOUBLE) / CAST(b.v AS DOUBLE) / 10000 END AS bar_vwap
  FROM t JOIN b USING (symbol, bar_us)
), d AS (
  SELECT *, CASE WHEN bar_vwap > 0 THEN abs(CAST(price AS DOUBLE) - bar_vwap) / bar_vwap * 100 END AS deviation_pct FROM j
)
SELECT symbol, trade_timestamp, price, volume,
       CASE WHEN price <= 0 THEN 'non_positive_price' ELSE 'off_vwap' END AS reason, deviation_pct
FROM d WHERE price <= 0 OR deviation_pct > 5
