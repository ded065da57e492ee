-- Seven-minute hour-anchored OHLCV bars with exact half-away VWAP, as a plain GROUP BY with ordered aggregates.
WITH t AS (
  SELECT symbol, price, volume, trade_timestamp,
         (epoch_us(trade_timestamp) // 3600000000) * 3600000000
           + ((epoch_us(trade_timestamp) % 3600000000) // 60000000 // 7) * 7 * 60000000 AS bar_us,
         CAST(price * 10000 AS HUGEINT) * CAST(volume * 10000 AS HUGEINT) AS nu,
         CAST(volume * 10000 AS HUGEINT) AS vu
  FROM trade_ticks
), g AS (
  SELECT symbol, bar_us,
         first(price ORDER BY trade_timestamp, price, volume) AS open_price,
         last(price ORDER BY trade_timestamp, price, volume) AS close_price,
         max(price) AS high_price, min(price) AS low_price,
         CAST(sum(volume) AS DECIMAL(18,4)) AS total_volume, count(*) AS trade_count,
         sum(nu) AS n, sum(vu) AS v
  FROM t GROUP BY symbol, bar_us
)
SELECT symbol, make_timestamp(bar_us) AS window_start, make_timestamp(bar_us + 420000000) AS window_end,
       open_price, close_price, high_price, low_price, total_volume, trade_count,
       CASE WHEN v = 0 THEN NULL
            ELSE CAST(CAST(sign(n) * sign(v) * ((2 * abs(n) + abs(v)) // (2 * abs(v))) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(12,4)) END AS vwap
FROM g
