-- Close-to-close returns between consecutive five-minute bars of a symbol.
WITH b AS (
  SELECT symbol, (epoch_us(trade_timestamp) // 3600000000) * 3600000000
           + ((epoch_us(trade_timestamp) % 3600000000) // 60000000 // 5) * 5 * 60000000 AS bar_us,
         last(price ORDER BY trade_timestamp, price, volume) AS close_price
  FROM trade_ticks GROUP BY 1, 2
), l AS (
  SELECT symbol, make_timestamp(bar_us) AS window_start,
         make_timestamp(lag(bar_us) OVER (PARTITION BY symbol ORDER BY bar_us)) AS prev_window_start,
         close_price, lag(close_price) OVER (PARTITION BY symbol ORDER BY bar_us) AS prev_close
  FROM b
)
SELECT symbol, window_start, prev_window_start, close_price, prev_close,
       CASE WHEN prev_close <> 0 THEN CAST(close_price AS DOUBLE) / CAST(prev_close AS DOUBLE) - 1 END AS bar_return
FROM l WHERE prev_window_start IS NOT NULL
